"""Consolidate listings into products and assign their unit costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from stallbook.functions.money import to_money
from stallbook.functions.text import clean_sku, valid_product_sku
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.operators.merge import keep_latest
from stallbook.sources import cost_files
from stallbook.sources.inputs import RUN_KEY
from stallbook.transforms.orders import CHANNEL_RUN_KEY, POSITION_COLUMNS
from stallbook.warehouse.tables import DIM_PRODUCT

PRODUCT_KEY = ["tenant", "product_id"]
SKU_KEY = ["tenant", "sku"]


def consolidate_products(listings: DataFrame) -> DataFrame:
    """Return one product per run and normalized SKU across channels, with the max title as its description.

    Listings are deduplicated to their latest record in each run. Those without a valid SKU are dropped.
    """
    return (
        keep_latest(
            listings, [*CHANNEL_RUN_KEY, "listing_id"], [*POSITION_COLUMNS, "line_no"]
        )
        .withColumn("product_id", valid_product_sku("sku"))
        .where("product_id IS NOT NULL")
        .groupBy(*RUN_KEY, "product_id")
        .agg(
            F.max("title").alias("description"),
            count("*").alias("listings"),
            size(collect_set("channel_id")).cast("bigint").alias("channels"),
        )
    )


def build_initial_products(stored_products: DataFrame) -> DataFrame:
    """Conform products that predate this warehouse to the product dimension's schema."""
    provenance = dict.fromkeys(DIM_PRODUCT.provenance, lit(None)) | {
        "cost_source": lit("stored")
    }
    return DIM_PRODUCT.conform(stored_products.withColumns(provenance))


def merge_products(products: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Upsert sold products, updating the SKU and description but never the cost. New products cost 0."""
    sold_products = consolidated.groupBy(*PRODUCT_KEY).agg(
        F.max(struct("run_id", "description")).alias("sold"),
        F.min("run_id").alias("first_sold"),
    )
    is_new = isnull("cost_source")
    should_update = col("sold.run_id") >= coalesce("run_id", "sold.run_id")
    source_columns = {
        "sku": "product_id",
        "description": "sold.description",
        "run_id": "sold.run_id",
    }
    updates = {
        name: when(should_update, col(source)).otherwise(col(name))
        for name, source in source_columns.items()
    }
    updates["unit_cost"] = when(is_new, to_money(lit(0))).otherwise(col("unit_cost"))
    updates["cost_source"] = coalesce("cost_source", lit("default"))
    updates["first_run_id"] = when(
        is_new | isnotnull("first_run_id"), least("first_run_id", "first_sold")
    )
    return (
        products.join(sold_products, PRODUCT_KEY, "full")
        .withColumns(updates)
        .drop("sold", "first_sold")
    )


def preserve_stored_costs(products: DataFrame, stored: DataFrame) -> DataFrame:
    """Carry costs over from `stored` to recomputed products with the same product key and SKU."""
    cost_columns = ["unit_cost", "cost_source", "cost_file", "cost_pass"]
    updates = {
        name: when(isnull("before"), col(name)).otherwise(col("before")[name])
        for name in cost_columns
    }
    stored_costs = stored.select(
        *PRODUCT_KEY, "sku", struct(*cost_columns).alias("before")
    )
    return (
        products.join(stored_costs, [*PRODUCT_KEY, "sku"], "left")
        .withColumns(updates)
        .drop("before")
    )


def read_latest_cost_entries(files: DataFrame) -> DataFrame:
    """Parse only each store's latest workbook and JSON list, with no fallback to older files."""
    latest_files = cost_files.get_latest_files(files)
    return cost_files.parse_cost_files(latest_files, cost_files.SHEET, cost_files.JSON)


def merge_cost_sources(entries: DataFrame) -> DataFrame:
    """Deduplicate `read_latest_cost_entries` output by SKU, preferring JSON over the workbook, then the last row."""
    cost_rows = cost_files.cost_rows(entries).withColumn(
        "_is_json", col("kind") == cost_files.JSON
    )
    return keep_latest(cost_rows, SKU_KEY, ["_is_json", "row_no"]).drop("_is_json")


def get_latest_costs(entries: DataFrame) -> DataFrame:
    """Return one cost per SKU, taken from its last row in the most recently saved file that contains it."""
    return keep_latest(
        cost_files.cost_rows(entries),
        SKU_KEY,
        [*cost_files.FILE_VERSION_COLUMNS, "row_no"],
    )


def apply_costs(
    products: DataFrame,
    costs: DataFrame,
    keep_newer: bool = False,
    pass_no: int | None = None,
) -> DataFrame:
    """Update product costs by exact match on the stored SKU. Never adds or drops a product.

    `costs` must have one row per SKU. With `keep_newer`, a cost from a newer file is not overwritten.
    `pass_no` identifies the scan of the stores' cost folders that produced the costs, if any.
    """
    cost_fields = {
        "unit_cost": to_money(col("cost")),
        "cost_source": col("kind"),
        "cost_file": struct(*cost_files.FILE_VERSION_COLUMNS),
        "cost_pass": lit(pass_no).cast("int"),
    }
    new_cost = struct(
        *[value.alias(name) for name, value in cost_fields.items()]
    ).alias("offer")
    should_update = isnotnull("offer")
    if keep_newer:
        should_update &= isnull("cost_file") | (
            col("offer.cost_file") >= col("cost_file")
        )
    updates = {
        name: when(should_update, col("offer")[name]).otherwise(col(name))
        for name in cost_fields
    }
    return (
        skew_aware_join(
            products, disable_broadcast(costs.select(*SKU_KEY, new_cost)), SKU_KEY
        )
        .withColumns(updates)
        .drop("offer")
    )


def preview_cost_matches(products: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Join products to cost rows on the *normalized* SKU. Unmatched products keep their cost, with `row_no` 0.

    Duplicate SKUs fan out intentionally, since the preview is meant to expose these conflicts.
    """
    candidate_costs = cost_rows.select(
        "tenant", col("sku").alias("clean"), "row_no", "cost"
    )
    return skew_aware_join(
        products.withColumn("clean", clean_sku("sku")),
        candidate_costs,
        ["tenant", "clean"],
    ).select(
        *PRODUCT_KEY,
        coalesce("row_no", lit(0)).alias("row_no"),
        "sku",
        coalesce(to_money(col("cost")), "unit_cost").alias("unit_cost"),
    )
