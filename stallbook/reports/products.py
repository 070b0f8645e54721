"""Product sales reports: costs, rankings, prices and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from stallbook.channels import MercadoLivre, Shopee
from stallbook.functions.dates import utc_month
from stallbook.functions.money import to_money, money_sum, safe_divide
from stallbook.operators.cooccurrence import find_frequent_pairs
from stallbook.operators.joins import as_of_join, skew_aware_join
from stallbook.operators.running import add_preceding_sums
from stallbook.reports.common import (
    is_cost_unusable,
    live_orders,
    get_items_with_cost,
    get_items_with_product,
)
from stallbook.scratch import materialize, materialize_all
from stallbook.transforms.orders import ORDER_KEY
from stallbook.transforms.products import PRODUCT_KEY
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import DIM_PRODUCT


def get_live_items_with_cost(tables: TableReader) -> DataFrame:
    """Return the items of live orders with their product, revenue and current cost."""
    return _get_sold_items(
        tables, get_items_with_cost(tables), "unit_cost", "product_cost"
    )


def product_sales(tables: TableReader) -> DataFrame:
    """Return the items of live orders that map to a product, without reading cost data."""
    return _get_sold_items(tables, get_items_with_product(tables)).where(
        "product_id IS NOT NULL"
    )


def _get_sold_items(
    tables: TableReader, items: DataFrame, *extra_cols: str
) -> DataFrame:
    orders = live_orders(tables).select(*ORDER_KEY, "channel_id", "created_at")
    return items.join(orders, ORDER_KEY).select(
        *ORDER_KEY,
        "listing_id",
        "channel_id",
        "created_at",
        "product_id",
        "quantity",
        "revenue",
        *extra_cols,
    )


def cost_at_sale_time(tables: TableReader, cost_rows: DataFrame) -> DataFrame:
    """Return each sold item's cost from the latest list saved before the sale, and the drift since."""
    cost_record = struct("file_id", "row_no", to_money(col("cost")).alias("cost"))
    cost_history = (
        cost_rows.withColumnsRenamed({"sku": "product_id", "saved_at": "valid_from"})
        .groupBy(*PRODUCT_KEY, "valid_from")
        .agg(F.max(cost_record).alias("then"))
    )
    items, cost_history = materialize_all(
        [get_live_items_with_cost(tables), cost_history]
    )
    drift = to_money(col("quantity") * (col("unit_cost") - col("then.cost")))
    return as_of_join(items, cost_history, PRODUCT_KEY, "created_at", "then").select(
        *ORDER_KEY,
        "listing_id",
        "product_id",
        "then.file_id",
        col("then.cost").alias("cost_then"),
        col("unit_cost").alias("cost_now"),
        drift.alias("cost_drift"),
    )


def uncosted_listings(tables: TableReader) -> DataFrame:
    """Return listings with sales but no usable cost, ranked by revenue within each store."""
    reason = (
        when(isnull("product_id"), "no_sku")
        .when(col("unit_cost") < 0, "negative_cost")
        .otherwise("no_cost")
    )
    listings = (
        get_live_items_with_cost(tables)
        .where(is_cost_unusable())
        .groupBy("tenant", "listing_id", "product_id", reason.alias("reason"))
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            money_sum("revenue").alias("revenue"),
            F.max("created_at").alias("last_sold_at"),
        )
    )
    ranked = add_preceding_sums(
        listings, ["tenant"], [desc("revenue"), "listing_id"], ahead=lit(1)
    )
    return ranked.select(*listings.columns, (col("ahead") + 1).alias("priority"))


def abc_classes(
    tables: TableReader, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each store's products by revenue and assign ABC classes by preceding cumulative revenue."""
    revenue = col("revenue")
    products = materialize(
        get_live_items_with_cost(tables)
        .where("product_id IS NOT NULL")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("quantity").alias("units"),
            money_sum(revenue).alias("revenue"),
            money_sum("product_cost").alias("product_cost"),
        )
    )
    store_totals = (
        products.where(revenue > 0).groupBy("tenant").agg(F.sum(revenue).alias("total"))
    )
    ranked = add_preceding_sums(
        products,
        ["tenant"],
        [revenue.desc(), "product_id"],
        ahead=lit(1),
        earned=revenue,
    )

    def is_within_cutoff(percent: int) -> Column:
        return (revenue > 0) & (col("earned") * 100 < col("total") * percent)

    abc_class = when(is_within_cutoff(a_percent), "A").when(
        is_within_cutoff(b_percent), "B"
    )
    return skew_aware_join(ranked, store_totals, ["tenant"]).select(
        *products.columns,
        to_money(revenue - col("product_cost")).alias("gross_margin"),
        (col("ahead") + 1).alias("place"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def monthly_top_products(tables: TableReader, top: int = 10) -> DataFrame:
    """Return the top products by units sold per store and month, with the previous month's units."""
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("month")
    is_consecutive = lag("month").over(product_window) == add_months("month", -1)
    # Spark applies the per-group top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("tenant", "month").orderBy(
        desc("units"), desc("revenue"), "product_id"
    )
    return (
        product_sales(tables)
        .groupBy(*PRODUCT_KEY, utc_month("created_at").alias("month"))
        .agg(F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue"))
        .withColumn(
            "previous_units",
            when(is_consecutive, lag("units").over(product_window)).otherwise(0),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
        .join(
            tables.read(DIM_PRODUCT).select(*PRODUCT_KEY, "description"),
            PRODUCT_KEY,
            "left",
        )
        .select(
            "tenant",
            "month",
            "place",
            "product_id",
            "description",
            "units",
            "revenue",
            "previous_units",
        )
    )


def price_gaps(tables: TableReader) -> DataFrame:
    """Compare each product's average price on the two marketplaces, for months it sold on both."""
    channel_ids = {"ml": MercadoLivre.channel_id, "shopee": Shopee.channel_id}

    def sum_for_channel(col_name: str, channel_id: int) -> Column:
        return F.sum(when(col("channel_id") == channel_id, col(col_name)))

    units = [
        sum_for_channel("quantity", channel_id).alias(f"{name}_units")
        for name, channel_id in channel_ids.items()
    ]
    prices = [
        safe_divide(
            sum_for_channel("revenue", channel_id),
            sum_for_channel("quantity", channel_id),
        ).alias(f"{name}_price")
        for name, channel_id in channel_ids.items()
    ]
    return (
        product_sales(tables)
        .where("quantity > 0 AND revenue > 0")
        .groupBy(*PRODUCT_KEY, utc_month("created_at").alias("month"))
        .agg(*units, *prices)
        .where("ml_units IS NOT NULL AND shopee_units IS NOT NULL")
        .withColumn("price_ratio", col("shopee_price") / col("ml_price"))
    )


def find_product_pairs(tables: TableReader, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` orders and compute their lift."""
    basket_items = materialize(
        product_sales(tables)
        .selectExpr("tenant", "order_id AS basket", "product_id AS item")
        .distinct()
    )
    pairs = find_frequent_pairs(basket_items, ["tenant"], min_baskets)
    item_counts = basket_items.groupBy("tenant", "item").count()
    for side in ("a", "b"):
        side_counts = item_counts.toDF("tenant", f"item_{side}", f"baskets_{side}")
        pairs = skew_aware_join(pairs, side_counts, ["tenant", f"item_{side}"], "inner")
    store_totals = basket_items.groupBy("tenant").agg(
        count_distinct("basket").alias("baskets")
    )
    return skew_aware_join(pairs, store_totals, ["tenant"], "inner").selectExpr(
        "tenant",
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        "double(baskets_both) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )
