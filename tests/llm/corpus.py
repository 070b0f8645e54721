"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "?!... ---",
    "\x00nul\x00 and\x1fcontrols\x7f",
    "ÉCOLE École école \u212aelvin İstanbul straße",
    "no\xa0break\u2003wide\u2028line\x85end",
    "😀 emoji 👩‍👩‍👧 and 漢字かな交じり文 e\u0301",
    "  leading, double  and trailing   \n\n",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def tokenize_for_search(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def assert_no_python_operators(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|RDD", df._jdf.queryExecution().executedPlan().toString()
    )
