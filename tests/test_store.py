import random
import re
import shutil
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stallbook import files, scratch
from stallbook.operators.frames import to_ddl
from stallbook.warehouse import Warehouse
from stallbook.warehouse.pruning import RANGE_GROUP_COLUMN
from stallbook.warehouse.tables import Table
from tests.helpers import (
    SimulatedCrash,
    capture_spark_events,
    get_physical_plan,
    capture_query_plans,
    count_rows_read,
    override_spark_conf,
    inject_write_failure,
    collect_sorted_tuples,
    temporarily_corrupt_files,
)

PRICES = Table(
    "prices",
    key=("tenant", "sku"),
    columns={"tenant": "string", "sku": "string", "price": "int"},
    provenance={"run_id": "int"},
    version=("run_id",),
)
SALES = Table(
    "sales",
    key=("tenant", "order_id"),
    columns={"tenant": "string", "order_id": "string", "day": "date"},
    dated_by="day",
)


@pytest.fixture
def prices(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "tenant string, sku string, price int, run_id int"
    )


@pytest.fixture
def sales(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "tenant string, order_id string, day date"
    )


def list_stored_files(warehouse, pattern="*"):
    return set(
        Path(warehouse.folder).glob(f"*/load_no=*/*/*/period={pattern}/*.parquet")
    )


def test_upsert_keeps_latest_run_even_with_null_value(warehouse, prices):
    warehouse.upsert(PRICES, prices(("a", "x", 1, 2), ("a", "y", 1, 2)))
    warehouse.upsert(
        PRICES, prices(("a", "x", None, 3), ("a", "y", 9, 1), ("b", "x", 5, 1))
    )
    assert collect_sorted_tuples(warehouse.read(PRICES)) == [
        ("a", "x", None, 3),
        ("a", "y", 1, 2),
        ("b", "x", 5, 1),
    ]


def test_replace_with_empty_batch_deletes_rows_in_scope(warehouse, prices):
    warehouse.upsert(PRICES, prices(("a", "x", 1, 1), ("b", "x", 2, 1)))
    warehouse.replace(PRICES, prices(("a", "", 0, 0)).select("tenant"), prices())
    assert collect_sorted_tuples(warehouse.read(PRICES)) == [("b", "x", 2, 1)]


def test_upsert_writes_only_batch_rows_without_reading_existing_files(
    spark, tmp_path, prices
):
    folder = str(tmp_path / "a folder's [odd] name")
    initial_df = prices(
        *[(tenant, f"sku{n}", 1, 1) for n in range(500) for tenant in "abc"]
    )
    Warehouse(spark, folder, store_buckets=64).upsert(PRICES, initial_df)
    warehouse = Warehouse(spark, folder, store_buckets=5)
    existing_files = list_stored_files(warehouse)
    with temporarily_corrupt_files(existing_files):
        warehouse.upsert(PRICES, prices(*[(tenant, "sku0", 2, 2) for tenant in "abc"]))

    assert [
        pq.read_metadata(path).num_rows
        for path in list_stored_files(warehouse) - existing_files
    ] == [1, 1, 1]
    assert collect_sorted_tuples(warehouse.read(PRICES).groupBy("price").count()) == [
        (1, 1497),
        (2, 3),
    ]


def test_replace_writes_and_counts_only_changes_without_extra_query(
    spark, warehouse, prices
):
    warehouse.upsert(
        PRICES, prices(*[("a", sku, 1, 5) for sku in ("same", "changed", "gone")])
    )
    replacement_df = prices(
        ("a", "same", 1, 5), ("a", "changed", None, 4), ("a", "new", 1, 1)
    )
    counting_warehouse = warehouse.counting()
    plans = capture_query_plans(
        spark,
        lambda: counting_warehouse.replace(
            PRICES, replacement_df.select("tenant"), replacement_df
        ),
    )
    assert counting_warehouse.counts == {
        "prices": {"received": 3, "written": 2, "deleted": 1}
    }
    assert sum("FileScan" in plan for plan in plans) == 1
    assert collect_sorted_tuples(warehouse.read(PRICES)) == collect_sorted_tuples(
        replacement_df
    )
    assert warehouse.replace(
        PRICES, replacement_df.select("tenant"), replacement_df
    ) == {"received": 3, "written": 0, "deleted": 0}
    assert warehouse.counts["prices"]["written"] == 5


def test_read_prunes_partitions_by_tenant_and_month(spark, tmp_path, sales):
    warehouse = Warehouse(spark, str(tmp_path), store_buckets=64)
    warehouse.upsert(
        SALES,
        sales(
            *[
                (tenant, f"{n}", date(2026, n // 10, 9))
                for n in (10, 20, 30)
                for tenant in "ab"
            ]
        ),
    )
    warehouse.upsert(
        SALES, sales(("a", "21", date(2026, 2, 28)), ("b", "22", date(2026, 2, 1)))
    )
    february_df = warehouse.read(SALES, " A", (date(2026, 2, 1), date(2026, 2, 28)))
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        partition_filters = re.findall(
            r"PartitionFilters: (.*?), PushedFilters", get_physical_plan(february_df)
        )
    [bucket] = {
        re.search(r"store_bucket#\d+ = (\d+)", filters)[1]
        for filters in partition_filters
    }
    partition_files = {
        path
        for path in list_stored_files(warehouse, "2026-02")
        if f"store_bucket={bucket}/" in str(path)
    }
    with temporarily_corrupt_files(list_stored_files(warehouse) - partition_files):
        assert collect_sorted_tuples(february_df, "tenant", "order_id") == [
            ("a", "20"),
            ("a", "21"),
        ]


def test_read_matching_scans_only_matching_partitions(spark, tmp_path, prices):
    warehouse = Warehouse(spark, str(tmp_path), store_buckets=64)
    warehouse.upsert(
        PRICES, prices(*[(tenant, sku, 1, 1) for sku in "xy" for tenant in "abc"])
    )
    scope_df = prices(("a", "x", 0, 0), ("c", "y", 0, 0)).select("tenant", "sku")
    matching_df = warehouse.read_matching(PRICES, scope_df)
    assert count_rows_read(spark, matching_df.collect) == 4
    assert collect_sorted_tuples(matching_df) == [("a", "x", 1, 1), ("c", "y", 1, 1)]
    assert warehouse.read_matching(PRICES, scope_df.limit(0)).isEmpty()


def test_read_matching_on_non_key_columns_returns_only_current_rows(warehouse, prices):
    warehouse.upsert(PRICES, prices(("a", "x", 1, 1), ("a", "y", 1, 1)))
    warehouse.upsert(PRICES, prices(("a", "x", 2, 2)))
    scope_df = prices(("a", "", 0, 1)).select("tenant", "run_id")
    assert collect_sorted_tuples(warehouse.read_matching(PRICES, scope_df), "sku") == [
        ("y",)
    ]


def test_scope_too_large_to_broadcast_uses_runtime_bloom_filters(
    spark, warehouse, sales
):
    sales_df = sales(*[("a", f"{n}", date(2026, 1 + n % 4, 1)) for n in range(2000)])
    warehouse.upsert(SALES, sales_df)
    scope_df = scratch.stage(sales_df.where("order_id IN ('4', '1001')").coalesce(1))
    runtime_filter_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    with override_spark_conf(spark, runtime_filter_conf):
        matching_df = warehouse.read_matching(SALES, scope_df)
        assert "might_contain" in get_physical_plan(matching_df)
        assert collect_sorted_tuples(matching_df, "order_id") == [("1001",), ("4",)]


def test_date_change_removes_row_from_old_partition(warehouse, sales):
    january = date(2026, 1, 31)
    march = date(2026, 3, 1)
    warehouse.upsert(
        SALES, sales(("a", "1", january), ("a", "2", march), ("a", "3", None))
    )
    warehouse.upsert(SALES, sales(("a", "1", march)))
    assert collect_sorted_tuples(warehouse.read(SALES), "order_id", "day") == [
        ("1", march),
        ("2", march),
        ("3", None),
    ]
    assert warehouse.read(SALES, days=(january, january)).isEmpty()


def test_lookup_by_id_prunes_unrelated_periods(spark, warehouse, sales):
    prefixes_by_month = enumerate(["11", "12", "13", "S-1", "S-2"], 1)
    rows = [
        ("a", f"{prefix}{n:03}", date(2026, month, 1))
        for month, prefix in prefixes_by_month
        for n in range(50)
    ]
    warehouse.upsert(SALES, sales(*rows))
    mixed_format_ids_df = sales(rows[0], rows[-1]).drop("day")
    grouped_ids_df = sales(rows[0], rows[149]).toDF(*SALES.key, RANGE_GROUP_COLUMN)
    for scope_df in (mixed_format_ids_df, grouped_ids_df):
        assert (
            count_rows_read(spark, warehouse.read_matching(SALES, scope_df).collect)
            == 100
        )


def test_compaction_produces_one_file_readable_without_shuffle(warehouse, prices):
    for run_id, sku in enumerate("wxyzx"):
        warehouse.upsert(PRICES, prices(("a", sku, 1, run_id)))
    warehouse.replace(PRICES, prices(("a", "w", 0, 0)).select(*PRICES.key), prices())
    pre_compaction_df = warehouse.read(PRICES)
    expected = [("a", "x", 1, 4), ("a", "y", 1, 2), ("a", "z", 1, 3)]
    assert warehouse.fold(PRICES) == []
    assert len(
        warehouse.partitions(PRICES)
    ) == 1 and "Exchange" not in get_physical_plan(warehouse.read(PRICES))
    assert (
        collect_sorted_tuples(pre_compaction_df)
        == collect_sorted_tuples(warehouse.read(PRICES))
        == expected
    )

    for folder in warehouse.fold(PRICES):
        shutil.rmtree(Path(folder.removeprefix("file:")).parents[2])
    assert len(list_stored_files(warehouse)) == 1
    warehouse.spark.sql(f"DROP TABLE {warehouse.stored(PRICES).name}")
    assert (
        collect_sorted_tuples(Warehouse(warehouse.spark, warehouse.folder).read(PRICES))
        == expected
    )


def test_large_table_read_shuffles_only_changed_keys(spark, tmp_path, prices):
    warehouse = Warehouse(spark, str(tmp_path), store_buckets=64)
    columns = (
        "if(id % 2 = 0, 'a', 'b') AS tenant",
        "string(id) AS sku",
        "int(id) AS price",
        "5 AS run_id",
    )
    warehouse.upsert(PRICES, spark.range(20_000).selectExpr(*columns))
    warehouse.upsert(
        PRICES,
        prices(
            ("a", "0", None, 6),
            ("a", "2", -1, 4),
            ("b", "1", -1, 5),
            ("b", "new", 1, 1),
        ),
    )
    warehouse.replace(PRICES, prices(("a", "4", 0, 0)).select(*PRICES.key), prices())
    expected = [("ab"[n % 2], f"{n}", n, 5) for n in range(2, 20_000) if n != 4]
    expected = sorted(
        [*expected, ("a", "0", None, 6), ("b", "1", -1, 5), ("b", "new", 1, 1)]
    )

    with override_spark_conf(spark, {"spark.stallbook.largeLoadBytes": "1"}):
        actual = []
        events = capture_spark_events(
            spark, lambda: actual.extend(collect_sorted_tuples(warehouse.read(PRICES)))
        )
        shuffle_metrics = [
            event["Task Metrics"]["Shuffle Write Metrics"]
            for event in events
            if "Task Metrics" in event
        ]
        assert (
            actual == expected
            and sum(task["Shuffle Records Written"] for task in shuffle_metrics) < 20
        )

        tenant_b_files = {
            path
            for path in list_stored_files(warehouse)
            if pq.ParquetFile(path).read()["tenant"][0].as_py() == "b"
        }
        with temporarily_corrupt_files(tenant_b_files):
            assert collect_sorted_tuples(warehouse.read(PRICES, "a")) == [
                row for row in expected if row[0] == "a"
            ]
        warehouse.fold(PRICES)
    assert collect_sorted_tuples(warehouse.read(PRICES)) == expected


def test_large_table_preserves_fixed_columns_and_moves_rows_on_date_change(
    spark, warehouse
):
    columns = {
        "tenant": "string",
        "id": "int",
        "first": "int",
        "day": "date",
        "last": "int",
    }
    table = Table(
        "dated",
        ("tenant", "id"),
        columns,
        version=("last",),
        fixed=("first", "day"),
        dated_by="day",
    )
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    initial_df = spark.range(20_000).selectExpr(
        "'a'", "id", "5", "make_date(2026, int(1 + id % 2), 1)", "5"
    )
    warehouse.upsert(table, initial_df.toDF(*columns))
    updates_df = spark.createDataFrame(
        [("a", 0, 6, february, 6), ("a", 2, 4, february, 4)], to_ddl(columns)
    )
    warehouse.upsert(table, updates_df)
    with override_spark_conf(spark, {"spark.stallbook.largeLoadBytes": "1"}):
        full_df = warehouse.read(table)
        february_df = warehouse.read(table, days=(february, february))
    assert "_marks" in get_physical_plan(full_df) and collect_sorted_tuples(
        full_df
    ) == collect_sorted_tuples(warehouse.read(table))
    assert collect_sorted_tuples(full_df.where("id IN (0, 2)")) == [
        ("a", 0, 5, january, 6),
        ("a", 2, 4, february, 5),
    ]
    with temporarily_corrupt_files(list_stored_files(warehouse, "2026-01")):
        assert february_df.count() == 10_001


def test_compaction_skips_unchanged_periods(warehouse, sales):
    warehouse.upsert(
        SALES, sales(("a", "1", date(2026, 1, 1)), ("a", "2", date(2026, 2, 1)))
    )
    warehouse.upsert(SALES, sales(("a", "3", date(2026, 2, 2))))
    with temporarily_corrupt_files(list_stored_files(warehouse, "2026-01")):
        warehouse.fold(SALES)
    assert [
        (partition.load_no, partition.period)
        for partition in warehouse.partitions(SALES)
    ] == [(1, "2026-01"), (3, "2026-02")]


def test_interrupted_upsert_leaves_table_unchanged(warehouse, prices):
    warehouse.upsert(PRICES, prices(("a", "x", 1, 1)))
    with inject_write_failure(warehouse, "prices"), pytest.raises(SimulatedCrash):
        warehouse.upsert(PRICES, prices(("a", "x", 2, 2)))
    warehouse.upsert(PRICES, prices(("a", "y", 3, 3)))
    assert collect_sorted_tuples(warehouse.read(PRICES)) == [
        ("a", "x", 1, 1),
        ("a", "y", 3, 3),
    ]
    warehouse.spark.sql(f"DROP TABLE {warehouse.stored(PRICES).name}")
    assert collect_sorted_tuples(
        Warehouse(warehouse.spark, warehouse.folder).read(PRICES), "price"
    ) == [(1,), (3,)]


def test_merge_fails_on_concurrent_write_conflict(spark, warehouse, prices):
    def simulate_concurrent_write(stored_df):
        Warehouse(spark, warehouse.folder).upsert(PRICES, prices(("a", "x", 1, 1)))
        return stored_df

    with pytest.raises(FileExistsError):
        warehouse.merge(PRICES, prices().select("tenant"), simulate_concurrent_write)
    assert warehouse.read(PRICES).count() == 1


def test_scratch_folder_is_created_in_shared_folder(spark):
    folder = scratch.create_scratch_folder(spark)
    assert folder.startswith(scratch.get_shared_folder(spark)) and files.exists(
        spark, folder
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_large_scope_is_not_broadcast_when_size_is_underestimated(
    spark, warehouse, prices
):
    warehouse.upsert(PRICES, prices(("a", "7", 1, 1), ("a", "x", 1, 1)))
    numbers_df = spark.range(1).selectExpr(
        "explode(sequence(id, id + 150000)) AS number"
    )
    matching_df = warehouse.read_matching(
        PRICES, numbers_df.selectExpr("'a' AS tenant", "string(number) AS sku")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(matching_df)
    assert collect_sorted_tuples(matching_df, "sku") == [("7",)]


def test_upsert_with_unique_keys_shuffles_only_for_partitioning(
    spark, warehouse, prices, sales
):
    loads = {
        PRICES: (prices(("a", "x", 1, 1)), prices(("a", "x", 2, 2))),
        SALES: (
            sales(("a", "1", date(2026, 1, 1))),
            sales(("a", "1", date(2026, 2, 1))),
        ),
    }
    for table, (initial_df, updates_df) in loads.items():
        plans = capture_query_plans(
            spark, partial(warehouse.upsert, table, initial_df, one_per_key=True)
        )
        assert len(re.findall(r"\bExchange ", "".join(plans))) == 1
        warehouse.upsert(table, updates_df, one_per_key=True)
        assert collect_sorted_tuples(warehouse.read(table)) == collect_sorted_tuples(
            updates_df
        )
