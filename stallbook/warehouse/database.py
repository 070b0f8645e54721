"""Executor-side publishing code that runs SQL statements against each store's database.

This module is pickled by value and shipped with the tasks, so it must not import from the package.
"""

import sqlite3
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pandas as pd

ConnectionFactory = Callable[[str], Any]
"""Opens a DB-API connection to a tenant's database."""

ROWS_PER_TRANSACTION = 100_000

# Sized to hold all pages of a transaction. A cache spill makes SQLite block on disk I/O before the commit as well.
SQLITE_CACHE_KIB = 64 * 1024


@dataclass(frozen=True)
class SqliteConnectionFactory:
    """Connects to one SQLite file per store, in a folder that must be mounted on every executor."""

    folder: str
    lock_wait_seconds: float = 600

    def __call__(self, tenant: str) -> sqlite3.Connection:
        path = f"{self.folder}/{quote(tenant, safe='')}.sqlite"
        connection = sqlite3.connect(
            path, timeout=self.lock_wait_seconds, isolation_level=None
        )
        connection.execute(f"PRAGMA cache_size = -{SQLITE_CACHE_KIB}")
        return connection


@contextmanager
def _transaction(connect: ConnectionFactory, begin: str, tenant: str) -> Iterator[Any]:
    with closing(connect(tenant)) as connection:
        cursor = connection.cursor()
        cursor.execute(begin)
        yield cursor
        connection.commit()


def run_per_store(
    connect: ConnectionFactory,
    begin: str,
    statements: Sequence[str],
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Run `statements` in each tenant's database. The last one must select table names and row counts."""
    for batch in batches:
        row_counts = []
        for tenant in batch["tenant"]:
            with _transaction(connect, begin, tenant) as cursor:
                for statement in statements:
                    cursor.execute(statement)
                row_counts += [(tenant, *row) for row in cursor.fetchall()]
        yield pd.DataFrame(row_counts, columns=["tenant", "table_name", "row_count"])


def upsert_rows(
    connect: ConnectionFactory,
    begin: str,
    creates: Sequence[str],
    upserts: Mapping[str, str],
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Upsert sorted (tenant, table_name, cells) rows. Each transaction runs the `creates` statements first.

    Commits block on disk I/O, so each store commits once per `ROWS_PER_TRANSACTION` rows, regardless of batch boundaries.
    """
    rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    row_count = 0
    for tenant, store_rows in groupby(rows, itemgetter(0)):
        while chunk := list(islice(store_rows, ROWS_PER_TRANSACTION)):
            with _transaction(connect, begin, tenant) as cursor:
                for statement in creates:
                    cursor.execute(statement)
                for table_name, table_rows in groupby(chunk, itemgetter(1)):
                    cursor.executemany(
                        upserts[table_name],
                        [values.tolist() for _, _, values in table_rows],
                    )
            row_count += len(chunk)
    yield pd.DataFrame({"row_count": [row_count]})
