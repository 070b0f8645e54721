"""Merge-on-read Parquet tables backed by appended change rows.

Spark cannot MERGE into Parquet, so a merge appends new rows and tombstones for deleted ones. Its
cost scales with the batch size, not the table size. Reads apply the table's merge rule to each
(bucket, period) that has multiple loads, in large ones only to the changed keys, and scan the rest
directly. `fold` compacts multiple loads into one.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from copy import copy
from datetime import date
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from stallbook import files
from stallbook.functions.text import normalize_name
from stallbook.operators.frames import union_all
from stallbook.operators.joins import (
    skew_aware_join,
    disable_broadcast,
    split_by_bloom_filter,
)
from stallbook.operators.merge import compute_changes, resolve_changes
from stallbook.warehouse.catalog import CHANGES, FOLD, CatalogTable, Partition
from stallbook.warehouse.pruning import (
    RANGE_GROUP_COLUMN,
    SEQUENTIAL_ID_COLUMNS,
    prune_partitions,
)
from stallbook.warehouse.tables import BUCKET_PERIOD_COLUMNS, Table, store_bucket

STORE_BUCKETS = 8

# Scanning a base load twice is cheaper than shuffling it once it reaches this size and this ratio to its changes.
LARGE_LOAD_BYTES = 32 * 1024 * 1024
LARGE_LOAD_RATIO = 4

# About 10 MB of keys. A larger scope is never broadcast, regardless of Spark's size estimate.
MAX_BROADCAST_SCOPE = 100_000

RowCountsByTable = dict[str, Counter]
"""Merge row counts (`received`, `written` and `deleted`), keyed by table name."""


class TableReader(Protocol):
    """Interface for reading a warehouse table, whether or not it is persisted."""

    def read(self, table: Table) -> DataFrame: ...


class Warehouse:
    """The tables under one root directory. Only one application may write to a table at a time.

    Stores are hashed into `store_buckets` buckets. The count is fixed when the warehouse is created.
    """

    def __init__(
        self, spark: SparkSession, root_dir: str, store_buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = root_dir.rstrip("/")
        self._asked_buckets = store_buckets or spark.conf.get(
            "spark.stallbook.storeBuckets", f"{STORE_BUCKETS}"
        )
        self._tables: dict[str, CatalogTable] = {}
        self._tallies: list[RowCountsByTable] = [defaultdict(Counter)]
        self._lock = threading.Lock()

    @property
    def store_buckets(self) -> int:
        path = f"{self.folder}/_store_buckets"
        with self._lock:
            if not files.exists(self.spark, path):
                files.publish_text(self.spark, path, str(self._asked_buckets))
        return int(files.read_text(self.spark, path))

    @property
    def counts(self) -> RowCountsByTable:
        """Row counts for merges run through this instance, observed during the write with no extra Spark job."""
        return self._tallies[-1]

    def counting(self) -> Warehouse:
        """Return a view of this warehouse whose `counts` start at zero."""
        view = copy(self)
        view._tallies = [*self._tallies, defaultdict(Counter)]
        return view

    def stored(self, table: Table) -> CatalogTable:
        with self._lock:
            if table.name not in self._tables:
                self._tables[table.name] = CatalogTable(self.spark, self.folder, table)
            return self._tables[table.name]

    def partitions(self, table: Table) -> list[Partition]:
        return self.stored(table).catch_up()[0]

    def read(
        self,
        table: Table,
        store: str | None = None,
        days: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table, unaffected by later merges. Empty if the table was never written.

        `store` and, for date-partitioned tables, the inclusive `days` range are applied as partition filters.
        """
        partitions = self.partitions(table)
        if not partitions:
            return table.empty(self.spark)
        partition_filter = row_filter = lit(True)
        if store is not None:
            tenant = normalize_name(lit(store))
            partition_filter = col("store_bucket") == store_bucket(
                tenant, self.store_buckets
            )
            row_filter = col("tenant") == tenant
        if days is not None and table.dated_by:
            partition_filter = partition_filter & table.in_periods_of(*days)
            row_filter = row_filter & table.is_within(*days)
        return (
            self._current(table, partitions, partition_filter)
            .where(partition_filter & row_filter)
            .drop(*BUCKET_PERIOD_COLUMNS)
        )

    def read_matching(self, table: Table, scope: DataFrame) -> DataFrame:
        """Semi-join the table to `scope` on its columns, which may include `period`. See `pruning.prune_partitions`."""
        if partitions := self.partitions(table):
            scope = table.placed(scope, self.store_buckets)
            partitions, bounds_filter, scope_size = prune_partitions(scope, partitions)
        if not partitions:
            return table.empty(self.spark)
        df = self._current(table, partitions).where(bounds_filter)
        scope = scope.drop(RANGE_GROUP_COLUMN)
        if scope_size > MAX_BROADCAST_SCOPE:
            scope = disable_broadcast(scope)
        return skew_aware_join(df, scope, scope.columns, "left_semi").drop(
            *BUCKET_PERIOD_COLUMNS
        )

    def upsert(self, table: Table, df: DataFrame, one_per_key: bool = False) -> Counter:
        """Upsert `df` using the table's merge rule. Existing rows are read only if a row's date can change.

        Set `one_per_key` when `df` is already unique by key to skip the deduplication shuffle.
        """
        df = table.conform(df)
        deduplicated_df = df if one_per_key else table.merged(df)
        if table.dated_by and table.dated_by not in table.key:

            def merge_with_existing(existing_df: DataFrame) -> DataFrame:
                return (
                    table.merged(df, existing_df)
                    if self.partitions(table)
                    else deduplicated_df
                )

            return self.merge(
                table,
                df.select(*table.key, table.period_name().alias(RANGE_GROUP_COLUMN)),
                merge_with_existing,
            )
        return self.merge(table, None, lambda _: deduplicated_df)

    def replace(self, table: Table, scope: DataFrame | None, df: DataFrame) -> Counter:
        """Delete the rows that match `scope` on its columns and insert `df`, which must fall within `scope`."""
        return self.merge(table, scope, lambda _: df)

    def merge(
        self,
        table: Table,
        scope: DataFrame | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Counter:
        """Replace the rows that match `scope` with the result of `transform` on them. A None scope matches no rows.

        Only the differences are written. Returns the row counts for this merge (see `RowCountsByTable`).
        """
        with self.stored(table).writing:
            partitions, load_no = self.stored(table).catch_up()
            if partitions and scope is not None:
                existing_df = self.read_matching(table, scope)
                observation = Observation()
                changes_df = compute_changes(
                    existing_df,
                    table.conform(transform(existing_df)),
                    table.key,
                    observation,
                )
                counts = Counter(
                    written=self._append(table, load_no, CHANGES, changes_df),
                    **observation.get,
                )
            else:
                new_df = table.conform(transform(table.empty(self.spark))).withColumn(
                    "withdrawn", lit(False)
                )
                counts = Counter(
                    dict.fromkeys(
                        ("received", "written"),
                        self._append(table, load_no, CHANGES, new_df),
                    )
                )
            for counts_by_table in self._tallies:
                counts_by_table[table.name].update(counts)
            return counts

    def fold(self, table: Table, min_loads: int = 2) -> list[str]:
        """Compact each (bucket, period) with at least `min_loads` loads into one load, without changing any rows.

        Partitions superseded by the previous compaction are only now dropped from the catalog, so that
        DataFrames read before it stay valid. Returns their directories, which are safe to delete.
        """
        with self.stored(table).writing:
            retired_dirs = self.stored(table).retire()
            partitions, load_no = self.stored(table).catch_up()
            load_counts = Counter(partition.place for partition in partitions)
            if to_compact := [
                partition
                for partition in partitions
                if load_counts[partition.place] >= min_loads
            ]:
                compacted_df = self._current(table, to_compact, read_whole=lit(True))
                self._append(
                    table,
                    load_no,
                    FOLD,
                    compacted_df.withColumn("withdrawn", lit(False)),
                )
            return retired_dirs

    def merged_tables(self) -> list[Table]:
        """Return the tables that have an entry in `counts`."""
        return [self._tables[name].table for name in self.counts]

    def record_progress(self, job: str, step: int) -> None:
        """Write a durable completion marker for one step of a long-running job."""
        if not files.exists(
            self.spark, path := f"{self._progress_folder(job)}/{step}.done"
        ):
            files.publish_text(self.spark, path, "")

    def finished_steps(self, job: str) -> set[int]:
        marker_paths = files.list_paths(
            self.spark, f"{files.escape_glob(self._progress_folder(job))}/*.done"
        )
        return {
            int(path.rpartition("/")[2].removesuffix(".done")) for path in marker_paths
        }

    def _progress_folder(self, job: str) -> str:
        return f"{self.folder}/_progress/{quote(job, safe='')}"

    def _current(
        self,
        table: Table,
        partitions: Sequence[Partition],
        read_whole: Column | None = None,
    ) -> DataFrame:
        """Resolve the current rows. `read_whole` selects partitions read in full; omit it for selective lookups."""
        load_counts = Counter(partition.place for partition in partitions)
        scan = self.stored(table).scan
        dfs = []
        if compacted := [
            partition for partition in partitions if load_counts[partition.place] == 1
        ]:
            dfs.append(scan(compacted))
        if uncompacted := {
            partition for partition in partitions if load_counts[partition.place] > 1
        }:
            if read_whole is not None and (
                base_loads := self._large_first_loads(table, uncompacted)
            ):
                changes_df = scan(uncompacted - base_loads).where(read_whole)
                maybe_changed_df, unchanged_df = split_by_bloom_filter(
                    scan(base_loads), changes_df.select(*table.key)
                )
                dfs.append(unchanged_df)
                unresolved_df = maybe_changed_df.unionByName(changes_df)
            else:
                unresolved_df = scan(uncompacted)
            dfs.append(
                resolve_changes(
                    unresolved_df,
                    [*table.key, *BUCKET_PERIOD_COLUMNS],
                    table.version,
                    table.fixed,
                )
            )
        return union_all(dfs).selectExpr(*table.stored_columns, *BUCKET_PERIOD_COLUMNS)

    def _large_first_loads(
        self, table: Table, partitions: set[Partition]
    ) -> set[Partition]:
        """Return the base (first) load of each (bucket, period), or an empty set if they are cheap enough to shuffle."""
        base_loads = set(
            {
                partition.place: partition
                for partition in sorted(partitions, reverse=True)
            }.values()
        )
        min_bytes = int(
            self.spark.conf.get("spark.stallbook.largeLoadBytes", f"{LARGE_LOAD_BYTES}")
        )
        size = self.stored(table).size
        return (
            base_loads
            if size(base_loads)
            >= max(min_bytes, LARGE_LOAD_RATIO * size(partitions - base_loads))
            else set()
        )

    def _append(
        self, table: Table, load_no: int, kind: str, changes_df: DataFrame
    ) -> int:
        """Append a load, rebalanced so that small partitions get one file and large ones are split across tasks."""
        observation = Observation()
        # Spark prunes an empty shuffle from the plan along with any observations below it, so add one sentinel row.
        sentinel_df = self.spark.sql("SELECT CAST(NULL AS boolean) AS withdrawn")
        changes_df = (
            table.placed(union_all([changes_df, sentinel_df]), self.store_buckets)
            .hint("rebalance", *BUCKET_PERIOD_COLUMNS)
            .observe(observation, count_if(~col("withdrawn")).alias("rows"))
            .where("withdrawn IS NOT NULL")
            .sortWithinPartitions(
                *BUCKET_PERIOD_COLUMNS,
                *sorted(table.key, key=lambda name: name not in SEQUENTIAL_ID_COLUMNS),
            )
        )
        self.stored(table).append(load_no, kind, changes_df)
        return observation.get["rows"]
