"""Star schema readers for tables derived from landing data, filtered, or materialized."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from stallbook.channels import MARKETPLACES, ChannelRegistry
from stallbook.scratch import materialize, materialize_all
from stallbook.sources.inputs import COST_FILES, STORED_PRODUCTS
from stallbook.sources.landing import Landing
from stallbook.transforms import ads, billing, products
from stallbook.transforms.orders import OrderBatch
from stallbook.transforms.periods import Period
from stallbook.warehouse.store import TableReader, Warehouse
from stallbook.warehouse.tables import (
    DIM_PRODUCT,
    FACT_AD_COST,
    FACT_OPERATING_COST,
    Table,
)


class LandingTableReader:
    """Computes on demand the tables that a full refresh of a landing folder would write."""

    def __init__(
        self, landing: Landing, channels: ChannelRegistry = MARKETPLACES
    ) -> None:
        self.landing = landing
        self.channels = channels

    @cached_property
    def batch(self) -> OrderBatch:
        return OrderBatch.with_repeats(self.landing, self.channels).ready()

    def read(self, table: Table) -> DataFrame:
        if table is DIM_PRODUCT:
            return self._products
        if table is FACT_AD_COST:
            return ads.merge_costs(
                ads.compute_run_costs(materialize(ads.read_responses(self.landing)))
            )
        if table is FACT_OPERATING_COST:
            return table.merged(billing.run_costs(self.landing))
        return self.batch.read(table)

    @cached_property
    def _products(self) -> DataFrame:
        merged_products = products.merge_products(
            products.build_initial_products(self.landing.read(STORED_PRODUCTS)),
            products.consolidate_products(self.batch.listings),
        )
        cost_entries = products.read_latest_cost_entries(self.landing.read(COST_FILES))
        return products.apply_costs(
            merged_products, products.merge_cost_sources(cost_entries)
        )


class FilteredTableReader:
    """Reads warehouse tables filtered by store, by period (fact tables only), or both.

    Other partitions are pruned. Each fact is filtered on its own date, which is a local date for ML fees.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        store_name: str | None = None,
        period: Period | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.store_name = store_name
        self.period = period

    def read(self, table: Table) -> DataFrame:
        date_range = self.period and (
            self.period.billing_days
            if table is FACT_OPERATING_COST
            else self.period.days
        )
        return self.warehouse.read(table, self.store_name, date_range)


class MaterializedTableReader:
    """Materializes selected tables from another reader once, concurrently, for reuse."""

    def __init__(self, source: TableReader, tables: Sequence[Table]) -> None:
        self.rows = dict(zip(tables, materialize_all(map(source.read, tables))))

    def read(self, table: Table) -> DataFrame:
        return self.rows[table]
