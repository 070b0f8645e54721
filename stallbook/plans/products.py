"""Entry points for cost files and the product table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs import products as product_job
from stallbook.jobs.quarantine import quarantine_cost_files
from stallbook.plans.common import (
    read_landed_orders,
    create_temp_warehouse,
    read_published_table,
)
from stallbook.scratch import materialize
from stallbook.sources import cost_files
from stallbook.sources.cost_files import BULK, JSON, SHEET
from stallbook.sources.inputs import COST_FILES, STORED_PRODUCTS
from stallbook.sources.landing import Landing
from stallbook.transforms import products
from stallbook.transforms.products import PRODUCT_KEY
from stallbook.warehouse.tables import DIM_PRODUCT


def check_cost_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each cost file is readable and has the required columns, and flag the latest files."""
    return cost_files.validate_files(Landing(spark, folder).read(COST_FILES))


def _scan_costs(spark: SparkSession, folder: str, *file_kinds: str) -> DataFrame:
    files_df = Landing(spark, folder).read(COST_FILES)
    entries_df = materialize(cost_files.parse_cost_files(files_df, *file_kinds))
    quarantine_cost_files(create_temp_warehouse(spark), entries_df)
    return cost_files.cost_rows(entries_df).select(
        "file_id", "row_no", "tenant", "kind", "sku", "cost"
    )


def scan_cost_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid SKU and cost rows from all workbooks, and quarantine invalid files."""
    return _scan_costs(spark, folder, SHEET, BULK)


def scan_cost_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid SKU and cost rows from all JSON cost lists, and quarantine invalid files."""
    return _scan_costs(spark, folder, JSON).drop("kind")


def merge_cost_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each store's latest workbook and JSON list into one cost per SKU."""
    entries_df = products.read_latest_cost_entries(
        Landing(spark, folder).read(COST_FILES)
    )
    costs_df = products.merge_cost_sources(entries_df)
    return costs_df.selectExpr(
        "tenant", "sku", "cost", "kind AS source", "file_id", "row_no"
    )


def consolidate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate each run's listings into products."""
    return products.consolidate_products(read_landed_orders(spark, folder).listings)


def enrich_product_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how stored products match their store's latest cost workbook."""
    landing = Landing(spark, folder)
    entries_df = cost_files.parse_cost_files(
        cost_files.get_latest_files(landing.read(COST_FILES)), SHEET
    )
    return products.preview_cost_matches(
        landing.read(STORED_PRODUCTS), cost_files.cost_rows(entries_df)
    )


def refresh_products(spark: SparkSession, folder: str) -> DataFrame:
    """Run the product job and return the product table with the source of each cost."""
    warehouse = create_temp_warehouse(spark)
    listings_df = read_landed_orders(spark, folder).listings
    product_job.refresh_products(warehouse, Landing(spark, folder), listings_df)
    return read_published_table(warehouse, DIM_PRODUCT, "cost_source")


def bulk_cost_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all bulk price workbooks and return each product's cost before and after the update."""
    landing = Landing(spark, folder)
    warehouse = create_temp_warehouse(spark)
    product_job.import_products(warehouse, landing)
    before_df = warehouse.read(DIM_PRODUCT).selectExpr(
        *PRODUCT_KEY, "sku", "unit_cost AS old_cost"
    )
    product_job.apply_bulk_costs(warehouse, landing.read(COST_FILES))
    after_df = warehouse.read(DIM_PRODUCT).select(
        *PRODUCT_KEY, "unit_cost", "cost_file.file_id"
    )
    return before_df.join(after_df, PRODUCT_KEY)
