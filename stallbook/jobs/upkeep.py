"""Periodic maintenance job that compacts the change rows appended by loads to keep reads fast."""

from dataclasses import replace
from functools import partial

from stallbook import files
from stallbook.channels import MARKETPLACES, ChannelRegistry
from stallbook.jobs.orders import get_parsed_table
from stallbook.session import run_concurrently
from stallbook.sources.landing import Landing
from stallbook.warehouse import Warehouse, tables
from stallbook.warehouse.tables import Table


def compact_warehouse(
    warehouse: Warehouse, min_loads: int = 2, channels: ChannelRegistry = MARKETPLACES
) -> list[str]:
    """Compact every batch table with `Warehouse.fold`. Run between loads; streams compact their own tables.

    Returns the directories that are no longer referenced.
    """
    compaction_tasks = [
        partial(warehouse.fold, table, min_loads)
        for table in list_stored_tables(warehouse, channels)
    ]
    return [
        directory
        for obsolete_dirs in run_concurrently(warehouse.spark, compaction_tasks)
        for directory in obsolete_dirs
    ]


def list_stored_tables(
    warehouse: Warehouse, channels: ChannelRegistry = MARKETPLACES
) -> list[Table]:
    """List the batch tables that exist in the warehouse. Tables stored per configuration have a name suffix."""
    placeholder_landing = Landing(warehouse.spark, warehouse.folder)
    declared_tables = [
        table for table in vars(tables).values() if isinstance(table, Table)
    ]
    declared_tables += [
        get_parsed_table(placeholder_landing, channel)
        for channel in channels
        if channel.feeds
    ]
    tables_by_name = {table.name: table for table in declared_tables}
    stored_tables = []
    for path in files.list_paths(
        warehouse.spark, f"{files.escape_glob(warehouse.folder)}/*"
    ):
        name = path.rpartition("/")[2]
        if table := tables_by_name.get(name) or tables_by_name.get(
            name.rpartition("_")[0]
        ):
            stored_tables.append(replace(table, name=name))
    return stored_tables
