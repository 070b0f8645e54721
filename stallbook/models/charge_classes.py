"""Classify charge labels by cost type, to suggest classes for charges that no keyword rule matches."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    when,
)

from stallbook.functions.text import normalize_name
from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import materialize

NO_CLASS = "NONE"


def _build_classifier() -> Pipeline:
    """Build a Naive Bayes pipeline on character 4-grams, which generalize across spellings and languages."""
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text", outputCol="characters", pattern="(?s).", gaps=False
            ),
            NGram(inputCol="characters", outputCol="grams", n=4),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=2**16),
            NaiveBayes(labelCol="class_no", weightCol="examples", smoothing=0.1),
        ]
    )


def predict_charge_classes(classified_charges: DataFrame, test_from: date) -> DataFrame:
    """Predict every labelled charge's class from its label, training on periods before `test_from`.

    Charges classified by type code provide training examples for labels that no keyword matches.
    Labels are highly repetitive, so training and scoring run on distinct labels, with their counts
    as training weights.
    """
    charges = materialize(
        classified_charges.where("label IS NOT NULL").select(
            "fetch_seq",
            "position",
            "tenant",
            "label",
            when(col("period") < test_from, "train").otherwise("test").alias("split"),
            coalesce("cost_type", lit(NO_CLASS)).alias("rule_class"),
            normalize_name("label").alias("text"),
        )
    )
    text_counts = materialize(
        charges.groupBy("text", "rule_class").agg(
            expr("count_if(split = 'train') AS examples")
        )
    )
    train_df = text_counts.where("examples > 0")
    classes = sorted(train_df.agg(collect_set("rule_class")).first()[0])
    if not classes:
        return charges.withColumn("predicted_class", lit(NO_CLASS)).drop("text")

    class_index = array_position(lit(classes), col("rule_class")) - 1
    model = _build_classifier().fit(train_df.withColumn("class_no", class_index))
    predicted_class = get(lit(classes), col("prediction").cast("int")).alias(
        "predicted_class"
    )
    predictions = model.transform(text_counts.select("text").distinct()).select(
        "text", predicted_class
    )
    return skew_aware_join(charges, predictions, ["text"]).drop("text")
