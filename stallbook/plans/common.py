"""Shared helpers for the entry points."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.channels import MARKETPLACES, Channel, ChannelRegistry
from stallbook.scratch import create_scratch_folder
from stallbook.sources.landing import Landing
from stallbook.transforms.orders import OrderBatch
from stallbook.transforms.star import LandingTableReader
from stallbook.warehouse import Warehouse
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import Table


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts for the lifetime of the Spark application."""
    return Warehouse(spark, create_scratch_folder(spark))


def read_landed_orders(
    spark: SparkSession, folder: str, *channels: type[Channel]
) -> OrderBatch:
    """Read all landed orders for the given channels, defaulting to both marketplaces."""
    registry = ChannelRegistry(*channels) if channels else MARKETPLACES
    return OrderBatch.landed(Landing(spark, folder), registry)


def build_landed_tables(spark: SparkSession, folder: str) -> LandingTableReader:
    """Expose a landing folder as a star schema, for reports that join several tables."""
    return LandingTableReader(Landing(spark, folder))


def read_published_table(
    reader: TableReader, table: Table, *provenance_cols: str
) -> DataFrame:
    """Read the columns that a table exposes to dashboards, plus the given provenance columns."""
    return reader.read(table).select(*table.columns, *provenance_cols)
