"""Read store product cost lists from the binary content of Excel and JSON files."""

from collections.abc import Mapping
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    exists,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode_outer,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    try_validate_utf8,
    unix_micros,
    when,
    xxhash64,
)

from stallbook.files import glob_exists, escape_glob, qualify_path
from stallbook.functions import loose_json as js
from stallbook.functions.money import parse_decimal_comma
from stallbook.functions.text import clean_sku, normalize_name, matches_store
from stallbook.operators.frames import empty_frame, union_all
from stallbook.operators.joins import skew_aware_join
from stallbook.operators.merge import keep_latest
from stallbook.sources import workbook

cloudpickle.register_pickle_by_value(workbook)

SHEET, BULK, JSON = "sheet", "bulk", "json"

# Cost column header for each file kind. Every kind also requires a "sku" column.
COST_HEADERS = {SHEET: "custo", BULK: "preco_custo", JSON: "preco_custo"}

# Default file names of a store's cost workbook and JSON cost list.
COST_LIST_FILE_NAMES = {SHEET: "custo.xlsx", JSON: "produtos_custo.json"}

# Prefix of the lock file that Excel creates next to an open workbook.
LOCK_PREFIX = "~$"

FILE_METADATA_COLUMNS = ["file_id", "tenant", "kind", "saved_at"]
FILE_VERSION_COLUMNS = ["saved_at", "file_id"]


def list_cost_folder(
    spark: SparkSession,
    folder: str,
    file_patterns: Mapping[str, str] = COST_LIST_FILE_NAMES,
) -> DataFrame:
    """List the `tenant`, `kind`, `saved_at`, `path` and `length` of the files in `<folder>/<store name>/`.

    `file_patterns` maps each kind to a file name or glob pattern. Subfolders, non-matching files and
    spreadsheet lock files are excluded. File contents are not read.
    """
    stores_glob = f"{escape_glob(qualify_path(spark, folder).rstrip('/'))}/*"
    listing_dfs = [
        _read_binary_files(spark, [f"{stores_glob}/{pattern}"]).withColumn(
            "kind", lit(kind)
        )
        for kind, pattern in file_patterns.items()
    ]
    path_parts = split("path", "/")
    expected_depth = stores_glob.count("/") + 2
    return (
        union_all(listing_dfs)
        .where(
            (size(path_parts) == expected_depth)
            & ~element_at(path_parts, -1).startswith(LOCK_PREFIX)
        )
        .select(
            normalize_name(element_at(path_parts, -2)).alias("tenant"),
            "kind",
            "saved_at",
            "path",
            "length",
        )
    )


def read_listed_files(listing_df: DataFrame) -> DataFrame:
    """Read exactly the files in a materialized listing and return them in the cost file schema.

    The paths are collected to the driver, which already held all of them to build the listing.
    """
    paths = [
        escape_glob(path) for path in listing_df.agg(collect_list("path")).first()[0]
    ]
    files_df = _read_binary_files(listing_df.sparkSession, paths).join(
        listing_df.select("path", "tenant", "kind"), "path"
    )
    return files_df.select(
        xxhash64("path", "saved_at").alias("file_id"),
        "tenant",
        "kind",
        "saved_at",
        "content",
    )


def read_bulk_folder(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Read the workbooks in `<folder>/<store name>/` as bulk price files, optionally for one store.

    Each file's `saved_at` is its modification time.
    """
    listing_df = list_cost_folder(spark, folder, {BULK: "*.xlsx"})
    return read_listed_files(
        listing_df if store is None else listing_df.where(matches_store(store))
    )


def _read_binary_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read files by path or glob.

    Matching files directly also finds those in folders that Spark treats as hidden, such as `_shop`.
    """
    if not patterns or not glob_exists(spark, patterns[0]):
        return empty_frame(
            spark,
            {
                "path": "string",
                "saved_at": "timestamp",
                "length": "bigint",
                "content": "binary",
            },
        )
    files_df = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    return files_df.withColumnRenamed("modificationTime", "saved_at")


def find_changed_files(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the latest incoming file per store and kind if it differs from the latest stored version.

    Both inputs must have a `sha256` content hash. A deleted or emptied file (Spark cannot distinguish
    the two) produces a tombstone version with no content, which supersedes the previous version.
    A new version is always timestamped after its predecessor, even if an old file was restored.
    """
    previous_df = get_latest_files(stored_df).selectExpr(
        "tenant", "kind", "saved_at AS known_at", "sha256 AS known_sha256"
    )
    min_saved_at = timestamp_micros(unix_micros("known_at") + 1)
    return (
        get_latest_files(incoming_df)
        .join(previous_df, ["tenant", "kind"], "full")
        .where("sha256 IS DISTINCT FROM known_sha256")
        .withColumn("saved_at", greatest("saved_at", min_saved_at))
        .withColumn("file_id", xxhash64("tenant", "kind", "saved_at"))
    )


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the latest file per store and kind, whether or not it is valid."""
    return keep_latest(files_df, ["tenant", "kind"], FILE_VERSION_COLUMNS)


def parse_cost_files(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Parse files, optionally filtered to `kinds`, into entries with `row_no`, `sku` and `cost`.

    Each entry has its file's status in `verdict`: 'unreadable', 'missing_column' or 'ok'. A file with
    no rows, such as a corrupt one, produces a single placeholder entry that carries the status.
    """
    if kinds:
        files_df = files_df.where(col("kind").isin(*kinds))
    entry_dfs = []
    if kinds != (JSON,):
        entry_dfs.append(_parse_workbook_entries(files_df.where(col("kind") != JSON)))
    if not kinds or JSON in kinds:
        entry_dfs.append(_parse_json_entries(files_df.where(col("kind") == JSON)))
    return union_all(entry_dfs).withColumn("sku", clean_sku("sku"))


def cost_rows(entries_df: DataFrame) -> DataFrame:
    """Return the valid entries that have both a SKU and a cost.

    Zero and negative costs are kept. A SKU of 'nan' is an exported blank cell and is dropped.
    """
    return entries_df.where(
        "verdict = 'ok' AND cost IS NOT NULL AND sku != 'nan'"
    ).drop("verdict")


def get_file_statuses(entries_df: DataFrame) -> DataFrame:
    """Return one row per parsed file, with its status in `verdict`."""
    return entries_df.select(*FILE_METADATA_COLUMNS, "verdict").distinct()


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status and whether it is the latest for its store and kind."""
    latest_df = files_df.groupBy("tenant", "kind").agg(
        F.max(struct(*FILE_VERSION_COLUMNS)).alias("newest")
    )
    statuses_df = get_file_statuses(parse_cost_files(files_df))
    is_latest = col("file_id") == col("newest.file_id")
    return skew_aware_join(statuses_df, latest_df, ["tenant", "kind"]).select(
        "file_id", "tenant", "kind", "verdict", is_latest.alias("is_latest")
    )


def _parse_workbook_entries(files_df: DataFrame) -> DataFrame:
    cost_header = when(col("kind") == SHEET, COST_HEADERS[SHEET]).otherwise(
        COST_HEADERS[BULK]
    )
    # pandas receives timestamps in local time, which is ambiguous when DST ends, so pass epoch microseconds.
    return (
        files_df.select(
            *FILE_METADATA_COLUMNS, "content", cost_header.alias("cost_header")
        )
        .withColumn("saved_at", unix_micros("saved_at"))
        .mapInPandas(workbook.parse_workbook_batches, workbook.CELL_SCHEMA)
        .withColumn("saved_at", timestamp_micros("saved_at"))
        .withColumn("cost", parse_decimal_comma(col("cost")))
    )


def _find_first_entry(record: Column, key: str) -> Column:
    """Return the first key-value pair of a JSON object that matches `key`, ignoring case and surrounding whitespace."""
    return get(
        F.filter(map_entries(record), lambda entry: normalize_name(entry.key) == key), 0
    )


@cache
def _extract_json_records() -> Column:
    """Extract the SKU and cost entries of each object, or null if the file is not a valid JSON array of objects."""
    is_readable = js.is_whole(col("text")) & forall(
        js.extract_path("$", js.record_array_schema("sku")), isnotnull
    )
    # Parse as maps to preserve key order, which breaks ties between duplicate names. Variants sort their keys.
    records = transform(
        from_json("text", "array<map<string, variant>>"),
        lambda record: struct(
            _find_first_entry(record, "sku").alias("sku"),
            _find_first_entry(record, COST_HEADERS[JSON]).alias("cost"),
        ),
    )
    return when(is_readable, records)


def _parse_json_entries(files_df: DataFrame) -> DataFrame:
    has_required_columns = exists("records.sku", isnotnull) & exists(
        "records.cost", isnotnull
    )
    status = (
        when(isnull("records"), "unreadable")
        .when(has_required_columns, "ok")
        .otherwise("missing_column")
    )
    return (
        files_df.withColumn("text", try_validate_utf8(col("content").cast("string")))
        .withColumn("document", js.parse_document(col("text")))
        .withColumn("records", _extract_json_records())
        .withColumn("verdict", status)
        .select(
            *FILE_METADATA_COLUMNS,
            "verdict",
            posexplode_outer("records").alias("place", "record"),
        )
        .select(
            *FILE_METADATA_COLUMNS,
            "verdict",
            (col("place") + 1).alias("row_no"),
            js.text(col("record.sku.value")).alias("sku"),
            js.amount(col("record.cost.value")).alias("cost"),
        )
    )
