"""Manage warehouse tables as external, partitioned Parquet tables in Spark's catalog.

Each write creates a new partition folder, `load_no=<n>`, which is registered in the catalog once
Spark has written its `_SUCCESS` marker. Writes are therefore atomic, data files are immutable, and
a non-persistent catalog, such as Spark's default one, can be rebuilt from storage.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallbook import files
from stallbook.operators.frames import to_ddl
from stallbook.warehouse.tables import BUCKET_PERIOD_COLUMNS, Table

PARTITION_COLUMNS = {
    "load_no": "int",
    "load_kind": "string",
    "store_bucket": "int",
    "period": "string",
}

# A load either appends change rows to a bucket and period (CHANGES) or compacts all its earlier loads (FOLD).
CHANGES, FOLD = "changes", "fold"


class Partition(NamedTuple):
    load_no: int
    load_kind: str
    store_bucket: int
    period: str

    @classmethod
    def at(cls, path: str) -> Partition:
        load_no, load_kind, bucket, period = (
            part.partition("=")[2] for part in path.split("/")[-4:]
        )
        return cls(int(load_no), load_kind, int(bucket), period)

    @property
    def path(self) -> str:
        return "/".join(f"{name}={value}" for name, value in self._asdict().items())

    @property
    def clause(self) -> str:
        values = ", ".join(
            f"{name} = {_to_sql_literal(value)}"
            for name, value in self._asdict().items()
        )
        return f"PARTITION ({values})"

    @property
    def place(self) -> tuple[int, str]:
        return self.store_bucket, self.period


class CatalogTable:
    """A table's change log, registered in a database whose name is derived from the warehouse path."""

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        self.spark, self.table = spark, table
        self._root = files.qualify_path(spark, folder)
        self._database = (
            f"stallbook_{hashlib.sha256(self._root.encode()).hexdigest()[:16]}"
        )
        self.name, self.location = (
            f"{self._database}.{table.name}",
            f"{self._root}/{table.name}",
        )
        self.writing = threading.Lock()
        self._registering = threading.RLock()
        self._registered: set[Partition] | None = None
        self._first_unseen = 1
        self._sizes: dict[Partition, int] = {}

    def create(self) -> None:
        files.make_folder(self.spark, self.location)
        columns_ddl = to_ddl(
            {**self.table.stored_columns, "withdrawn": "boolean", **PARTITION_COLUMNS}
        )
        # Dropping a database deletes its location, so point it at a folder that holds no data.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {_to_sql_literal(self._root + '/_catalog')}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {_to_sql_literal(self.location)}"
        )

    def catch_up(self) -> tuple[list[Partition], int]:
        """Register newly committed loads. Return the active partitions and the next load number."""
        with self._registering:
            if not files.exists(self.spark, self.location):
                self._registered = None
                return [], 1
            max_load_no = self._open() if self._registered is None else 0
            known_partitions, load_no = set(self._registered), self._first_unseen
            while (
                files.exists(self.spark, self._folder(load_no)) or load_no < max_load_no
            ):
                pattern, load_no = files.escape_glob(self._folder(load_no)), load_no + 1
                if files.glob_exists(self.spark, f"{pattern}/*/_SUCCESS"):
                    folders = files.list_paths(
                        self.spark, f"{pattern}/*/store_bucket=*/period=*"
                    )
                    known_partitions.update(map(Partition.at, folders))
                    self._first_unseen = load_no
            active_partitions = _get_active_partitions(known_partitions)
            self._alter(
                "ADD IF NOT EXISTS", set(active_partitions) - self._registered, " "
            )
            self._registered.update(active_partitions)
            return active_partitions, load_no

    def scan(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the change rows in the given partitions."""
        buckets, periods = zip(*(partition.place for partition in partitions))
        partition_keys = ["/".join(map(str, partition)) for partition in partitions]
        return self.spark.table(self.name).where(
            f"store_bucket IN {_to_sql_in_list(buckets)} AND period IN {_to_sql_in_list(periods)} "
            f"AND concat_ws('/', {', '.join(PARTITION_COLUMNS)}) IN {_to_sql_in_list(partition_keys)}"
        )

    def size(self, partitions: Collection[Partition]) -> int:
        """Return the partitions' total size in bytes. Sizes are cached, since the files are immutable."""
        for partition in set(partitions).difference(self._sizes):
            self._sizes[partition] = files.get_size_bytes(
                self.spark, f"{self.location}/{partition.path}"
            )
        return sum(self._sizes[partition] for partition in partitions)

    def append(self, load_no: int, load_kind: str, changes: DataFrame) -> None:
        if files.exists(self.spark, self._folder(load_no)):
            raise FileExistsError(
                f"{self.location} was written by someone else in the meantime"
            )
        if load_no == 1:
            with self._registering:
                # The catalog may hold stale partitions if the table's folder has been emptied.
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                self._registered = None
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self._folder(load_no)}/load_kind={load_kind}",
            partitionBy=BUCKET_PERIOD_COLUMNS,
        )
        self.catch_up()

    def retire(self) -> list[str]:
        """Drop partitions superseded by compaction from the catalog and return their paths."""
        with self._registering:
            active_partitions, _ = self.catch_up()
            superseded_partitions = (self._registered or set()).difference(
                active_partitions
            )
            self._alter("DROP IF EXISTS", superseded_partitions, ", ")
            self._registered = None
        return [
            f"{self.location}/{partition.path}"
            for partition in sorted(superseded_partitions)
        ]

    def _open(self) -> int:
        """Load the registered partitions from the catalog. Return the highest load number in storage."""
        self.create()
        self._registered = {
            Partition.at(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        self._first_unseen = max(
            (partition.load_no for partition in self._registered), default=1
        )
        folders = files.list_paths(
            self.spark, f"{files.escape_glob(self.location)}/load_no=*"
        )
        return max((int(folder.rpartition("=")[2]) for folder in folders), default=0)

    def _folder(self, load_no: int) -> str:
        return f"{self.location}/load_no={load_no}"

    def _alter(
        self, action: str, partitions: Iterable[Partition], separator: str
    ) -> None:
        if clauses := separator.join(partition.clause for partition in partitions):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {clauses}")


def _get_active_partitions(partitions: Iterable[Partition]) -> list[Partition]:
    """Return the latest compaction and all subsequent loads for each bucket and period."""
    sorted_partitions = sorted(partitions)
    latest_compactions = {
        partition.place: partition.load_no
        for partition in sorted_partitions
        if partition.load_kind == FOLD
    }
    return [
        partition
        for partition in sorted_partitions
        if partition.load_no >= latest_compactions.get(partition.place, 0)
    ]


def _to_sql_literal(value: str | int) -> str:
    return (
        str(value)
        if isinstance(value, int)
        else "'" + value.replace("\\", r"\\").replace("'", r"\'") + "'"
    )


def _to_sql_in_list(values: Iterable[str | int]) -> str:
    return f"({', '.join(map(_to_sql_literal, sorted(set(values))))})"
