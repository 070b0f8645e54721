"""Publish the star schema to the relational database that backs each store's dashboards."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from stallbook.functions.dates import format_utc_timestamp
from stallbook.operators.frames import union_all
from stallbook.scratch import materialize
from stallbook.warehouse import database
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import (
    FACT_AD_COST,
    FACT_FEE,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    STAR_SCHEMA,
    Table,
)

cloudpickle.register_pickle_by_value(database)

# Tables that can have stale rows, mapped to the table and key columns that identify the republished scope.
_REPLACEMENT_SCOPES = {
    FACT_ORDER_ITEM: (FACT_ORDER, "order_id"),
    FACT_FEE: (FACT_ORDER, "order_id"),
    FACT_AD_COST: (FACT_AD_COST, "channel_id, metric_date"),
}


def _exclude_tenant_column(columns) -> list[str]:
    """Return the column names without `tenant`, which is redundant in a per-store database."""
    return [name for name in columns if name != "tenant"]


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax. Text keys must use exact (binary) comparison, as in Spark."""

    begin: str
    placeholder: str
    key_text: str
    on_conflict: str
    new_value: str
    creates_in_transaction: bool = False

    def create(self, table: Table) -> str:
        sql_types = {"string": "TEXT", "timestamp": "DATETIME(6)"}
        columns = {
            name: sql_types.get(spark_type, spark_type.upper())
            for name, spark_type in table.columns.items()
        }
        columns |= {
            name: self.key_text for name in table.key if columns[name] == "TEXT"
        }
        columns_ddl = ", ".join(
            f"{name} {columns[name]}" for name in _exclude_tenant_column(columns)
        )
        primary_key = ", ".join(_exclude_tenant_column(table.key))
        return (
            f"CREATE TABLE IF NOT EXISTS {table.name} "
            f"({columns_ddl}, publication CHAR(32) NOT NULL, PRIMARY KEY ({primary_key}))"
        )

    def upsert(self, table: Table) -> str:
        columns = [*_exclude_tenant_column(table.columns), "publication"]
        assignments = [
            f"{name} = {self.new_value.format(name)}"
            for name in columns
            if name not in table.key
        ]
        return (
            f"INSERT INTO {table.name} ({', '.join(columns)}) "
            f"VALUES ({', '.join([self.placeholder] * len(columns))}) "
            f"{self.on_conflict.format(', '.join(_exclude_tenant_column(table.key)))} {', '.join(assignments)}"
        )


MYSQL = Dialect(
    begin="START TRANSACTION",
    placeholder="%s",
    key_text="VARCHAR(255) COLLATE utf8mb4_0900_bin",
    on_conflict="ON DUPLICATE KEY UPDATE",
    new_value="VALUES({})",
)
SQLITE = Dialect(
    begin="BEGIN IMMEDIATE",
    placeholder="?",
    key_text="TEXT",
    on_conflict="ON CONFLICT ({}) DO UPDATE SET",
    new_value="excluded.{}",
    creates_in_transaction=True,
)


def publish(
    reader: TableReader,
    connect: database.ConnectionFactory,
    dialect: Dialect,
    connections: int,
) -> DataFrame:
    """Upsert the nine star schema tables into each store's database, using up to `connections` at a time.

    Rows are tagged with a publication id. Afterwards, items and fees of published orders, and ad
    costs of published days, are deleted if they lack this id. All other rows are retained.
    Tasks are idempotent and safe to retry. Returns each database's `row_count` per table.
    """
    table_dfs = {table: reader.read(table) for table in STAR_SCHEMA}
    publication_id = uuid.uuid4().hex
    tenants = union_all(df.select("tenant") for df in table_dfs.values()).distinct()
    stores = materialize(tenants.repartition(connections))
    row_count_sql = " UNION ALL ".join(
        f"SELECT '{table.name}', COUNT(*) FROM {table.name}" for table in table_dfs
    )

    def execute_on_all_stores(statements: list[str]) -> DataFrame:
        execute_partition = partial(
            database.run_per_store, connect, dialect.begin, [*statements, row_count_sql]
        )
        return materialize(
            stores.mapInPandas(
                execute_partition, "tenant string, table_name string, row_count long"
            )
        )

    create_statements = [dialect.create(table) for table in table_dfs]
    if not dialect.creates_in_transaction:
        execute_on_all_stores(create_statements)
        create_statements = []

    # Range partitioning keeps each task to a few databases while still splitting a large store across tasks.
    sort_columns = ["tenant", "table_name", "cells"]
    upsert_statements = {table.name: dialect.upsert(table) for table in table_dfs}
    materialize(
        union_all(
            _serialize_rows(table, df, publication_id)
            for table, df in table_dfs.items()
        )
        .repartitionByRange(connections, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInPandas(
            partial(
                database.upsert_rows,
                connect,
                dialect.begin,
                create_statements,
                upsert_statements,
            ),
            "row_count long",
        )
    )
    return execute_on_all_stores(
        [
            _build_delete_stale_sql(table, publication_id)
            for table in _REPLACEMENT_SCOPES
        ]
    )


def _serialize_rows(table: Table, df: DataFrame, publication_id: str) -> DataFrame:
    """Serialize rows as string arrays, which every database converts losslessly. Timestamps are in UTC."""
    values = [
        (
            format_utc_timestamp(name)
            if table.columns[name] == "timestamp"
            else col(name).cast("string")
        )
        for name in _exclude_tenant_column(table.columns)
    ]
    table_name = lit(table.name).alias("table_name")
    return df.select(
        "tenant", table_name, array(*values, lit(publication_id)).alias("cells")
    )


def _build_delete_stale_sql(table: Table, publication_id: str) -> str:
    scope_table, key_columns = _REPLACEMENT_SCOPES[table]
    published_keys_sql = f"SELECT DISTINCT {key_columns} FROM {scope_table.name} WHERE publication = '{publication_id}'"
    return (
        f"DELETE FROM {table.name} WHERE publication <> '{publication_id}' "
        f"AND ({key_columns}) IN (SELECT * FROM ({published_keys_sql}) AS restated)"
    )
