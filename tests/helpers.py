"""Helpers for reading test tables and comparing DataFrames with expected rows."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stallbook import files


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class LazyParquetTables(dict):
    """Lazily loaded rows of the Parquet tables in a folder, keyed by table name. Missing tables are empty."""

    def __init__(self, folder):
        self.folder = Path(folder)

    def __missing__(self, name):
        path = self.folder / f"{name}.parquet"
        self[name] = pq.read_table(path).to_pylist() if path.exists() else []
        return self[name]


def collect_dicts(frame: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting via Arrow to keep timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


class CollectedResult:
    """A DataFrame's column types, collected rows and physical plan."""

    def __init__(self, frame: DataFrame):
        self.types = dict(frame.dtypes)
        self.rows = collect_dicts(frame)
        self.plan = get_physical_plan(frame)


def assert_rows_equal(
    result: DataFrame | CollectedResult, expected: list[dict]
) -> None:
    """Assert that `result` has exactly the expected rows, in any order.

    Only the columns of `result` are compared. Doubles are compared with a relative tolerance.
    """
    result = result if isinstance(result, CollectedResult) else CollectedResult(result)
    double_columns = [name for name, dtype in result.types.items() if dtype == "double"]
    exact_columns = [name for name in result.types if name not in double_columns]
    actual = result.rows

    def get_row_key(row):
        return tuple(row[name] for name in exact_columns)

    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{exact_columns}: {len(unexpected)} unexpected, such as {sorted(unexpected, key=_nulls_first_key)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=_nulls_first_key)[:3]}"
    )
    expected_by_key = {get_row_key(row): row for row in expected}
    for row in actual:
        for name in double_columns:
            a = row[name]
            b = expected_by_key[get_row_key(row)][name]
            assert a == b or (
                None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)
            ), (row, name, b)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


class UnscalablePlanError(BaseException):
    """Raised when a plan has a Cartesian or nested loop join, a single partition or a row-at-a-time Python UDF.

    Extends BaseException so that job error handlers do not catch it.
    """


def assert_plan_scales(plan: str) -> None:
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        if operator in plan:
            raise UnscalablePlanError(f"{operator} in\n{plan}")


@contextmanager
def check_plans_on_write(spark: SparkSession):
    """Run `assert_plan_scales` on every Parquet write and checkpoint, in any thread."""
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def checked_write(writer, *args, **kwargs):
        assert_plan_scales(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def checked_checkpoint(frame):
        assert_plan_scales(get_physical_plan(frame))
        return original_checkpoint(frame)

    with (
        patch.object(DataFrameWriter, "parquet", checked_write),
        patch.object(dataframe_cls, "checkpoint", checked_checkpoint),
    ):
        yield


def count_rows_read(spark: SparkSession, action) -> int:
    """Run `action` and return the total number of rows its tasks read from files."""
    events = capture_spark_events(spark, action)
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def capture_query_plans(spark: SparkSession, action) -> list[str]:
    """Return the physical plan of every query executed while `action` runs."""
    events = capture_spark_events(spark, action)
    return [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]


def capture_spark_events(spark: SparkSession, action) -> list[dict]:
    """Return the Spark listener events logged while `action` runs."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]


@contextmanager
def temporarily_corrupt_files(paths):
    """Temporarily overwrite files with zero bytes, preserving their sizes and timestamps."""
    originals = {path: (path.read_bytes(), path.stat()) for path in paths}
    assert originals

    def overwrite(transform):
        for path, (content, stat) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))

    overwrite(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        overwrite(lambda content: content)


def run_duckdb_query(query: str, folder: str) -> list[dict]:
    """Run a DuckDB query over the Parquet files in a folder, treating result timestamps as UTC."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return [
            {
                name: (
                    value.replace(tzinfo=timezone.utc)
                    if isinstance(value, datetime)
                    else value
                )
                for name, value in zip(result.columns, row)
            }
            for row in result.fetchall()
        ]


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates the application being killed. Extends BaseException so that job error handlers do not catch it."""


_INJECTED_FAILURES: dict[tuple[str, str], type[BaseException]] = {}


@contextmanager
def inject_write_failure(
    warehouse, table_name: str, error: type[BaseException] = SimulatedCrash
):
    """Make writes to a table fail after the data files are written but before the write is committed."""
    _INJECTED_FAILURES[warehouse.folder, table_name] = error
    try:
        yield
    finally:
        del _INJECTED_FAILURES[warehouse.folder, table_name]


@contextmanager
def enable_failure_injection():
    """Patch the write methods so that `inject_write_failure` takes effect in any thread."""
    original_publish = files.publish_text
    original_write = DataFrameWriter.parquet

    def get_injected_failure(path):
        failures = dict(_INJECTED_FAILURES).items()
        return next(
            (
                error(name)
                for (folder, name), error in failures
                if folder in path and f"/{name}/" in path
            ),
            None,
        )

    def write_or_fail(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        if failure := get_injected_failure(path):
            Path(path.removeprefix("file:"), "_SUCCESS").unlink()
            raise failure

    def publish_or_fail(spark, path, text):
        if failure := get_injected_failure(path):
            raise failure
        original_publish(spark, path, text)

    with patch.object(files, "publish_text", publish_or_fail), patch.object(
        DataFrameWriter, "parquet", write_or_fail
    ):
        yield


"""Marks a test that touches nothing outside its own folders, so that it can run beside others."""
