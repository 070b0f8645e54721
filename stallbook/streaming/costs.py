"""Apply bulk price workbooks to the product table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallbook.jobs.products import apply_bulk_costs, import_products
from stallbook.sources.inputs import COST_FILES
from stallbook.sources.landing import Landing
from stallbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream
from stallbook.warehouse import Warehouse


def stream_cost_updates(
    warehouse: Warehouse, landing: Landing, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates product costs from bulk price workbooks.

    Each product records the source file of its cost, so an older file never overwrites a newer cost.
    """
    import_products(warehouse, landing)
    files_df = landing.read_stream(COST_FILES, pace.files_per_batch)

    def process_batch(
        target_warehouse: Warehouse, _: Warehouse, batch_df: DataFrame
    ) -> None:
        apply_bulk_costs(target_warehouse, batch_df, keep_newer=True)

    return start_stream(warehouse, "cost_updates", files_df, process_batch, pace)
