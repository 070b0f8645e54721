"""Replace order items and fees, touching only the monthly partitions that contain them.

An order's month cannot be derived from its id, and a reload can change its date. The narrow
`order_months` index table therefore lists every month in which an order has ever had an item or a
fee. One index lookup avoids searching both large tables.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from stallbook.operators.frames import union_all
from stallbook.scratch import stage
from stallbook.session import run_in_background, run_concurrently
from stallbook.warehouse.pruning import RANGE_GROUP_COLUMN
from stallbook.warehouse.store import Warehouse
from stallbook.warehouse.tables import FACT_ORDER, ORDER_MONTHS, Table


def build_order_scope(orders: DataFrame) -> DataFrame:
    """Build a scope for looking up orders by id. `created_at` is only used to group ids into ranges."""
    return orders.select(
        *FACT_ORDER.key, FACT_ORDER.period_name().alias(RANGE_GROUP_COLUMN)
    )


@contextmanager
def replacing_child_rows(
    warehouse: Warehouse, orders: DataFrame, children: Mapping[Table, DataFrame]
) -> Iterator[None]:
    """Replace all items or fees of `orders` with the materialized `children` after the block writes their parents.

    The month index is updated before the rows are written, so the next load can find them after any failure.
    """

    def find_existing_months() -> DataFrame | None:
        if not has_history:
            return None
        return stage(
            warehouse.read_matching(
                ORDER_MONTHS, build_order_scope(orders)
            ).withColumnRenamed("month", "period")
        )

    has_history = bool(warehouse.partitions(ORDER_MONTHS))
    months = union_all(
        df.select(*FACT_ORDER.key, table.period_name().alias("month"))
        for table, df in children.items()
    )
    with run_in_background(
        warehouse.spark,
        find_existing_months,
        partial(warehouse.upsert, ORDER_MONTHS, months),
    ) as (scope_future, _):
        yield
    replace_tasks = [
        partial(warehouse.replace, table, scope_future.result(), df)
        for table, df in children.items()
    ]
    run_concurrently(warehouse.spark, replace_tasks)


def replace_order_facts(
    warehouse: Warehouse, orders: DataFrame, facts: Mapping[Table, DataFrame]
) -> None:
    """Replace all rows for `orders` with the materialized `facts`, in any subset of the three order fact tables."""
    with replacing_child_rows(
        warehouse,
        orders,
        {table: df for table, df in facts.items() if table is not FACT_ORDER},
    ):
        if FACT_ORDER in facts:
            warehouse.replace(FACT_ORDER, build_order_scope(orders), facts[FACT_ORDER])
