"""Entry points that compute reports directly from a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.channels import MercadoLivre
from stallbook.operators.merge import keep_latest
from stallbook.plans.common import read_landed_orders, build_landed_tables
from stallbook.reports import catalogue, fees, products, profit, sales
from stallbook.scratch import stage
from stallbook.sources import cost_files
from stallbook.sources.inputs import COST_FILES
from stallbook.sources.landing import Landing
from stallbook.transforms.orders import ORDER_KEY, get_valid_payloads


def monthly_fees_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate fees by store, channel, month and category."""
    return fees.monthly_fees(build_landed_tables(spark, folder))


def allocate_fees_to_items(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's fees across its items, exact to the cent."""
    return fees.allocate_item_fees(build_landed_tables(spark, folder))


def shared_shipment_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight that is double-counted in the ledger because ML orders share a shipment."""
    channel = MercadoLivre(Landing(spark, folder))
    latest_payloads_df = stage(
        keep_latest(get_valid_payloads(channel), ORDER_KEY, ["run_id"])
    )
    return fees.shared_shipment_freight(
        channel.with_shipping_cost(latest_payloads_df), channel.fees(latest_payloads_df)
    )


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose header, items and fees do not reconcile."""
    return fees.order_reconciliation(build_landed_tables(spark, folder))


def commission_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with unusually high commission for their store and channel."""
    return fees.commission_outliers(build_landed_tables(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by day, month and all time, per channel and overall."""
    return sales.sales_rollup(read_landed_orders(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value."""
    return sales.order_value_quantiles(read_landed_orders(spark, folder))


def approx_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate count of distinct buyers over a rolling 30-day window."""
    return sales.active_buyers(read_landed_orders(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention by cohort, based on the month of first purchase."""
    return sales.customer_cohorts(read_landed_orders(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return sales.customer_rfm_scores(read_landed_orders(spark, folder))


def order_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's margin after fees and product cost."""
    return profit.order_margins(build_landed_tables(spark, folder))


def store_monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's monthly profit and loss statement."""
    return profit.monthly_profit(build_landed_tables(spark, folder))


def campaign_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's monthly click-through rate, cost per click and return on ad spend."""
    return profit.campaign_returns(build_landed_tables(spark, folder))


def rolling_ad_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return ad spend as a share of sales over rolling 7-day and 30-day windows."""
    return profit.ad_spend_share(build_landed_tables(spark, folder))


def costed_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sold item with its product and unit cost."""
    return products.get_live_items_with_cost(build_landed_tables(spark, folder))


def cost_at_sale_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sold item with its cost as of the time of sale."""
    files_df = Landing(spark, folder).read(COST_FILES)
    costs_df = cost_files.cost_rows(
        cost_files.parse_cost_files(files_df, *cost_files.COST_HEADERS)
    )
    return products.cost_at_sale_time(build_landed_tables(spark, folder), costs_df)


def uncosted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings that have sales but no valid cost, for follow-up."""
    return products.uncosted_listings(build_landed_tables(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ABC classification of each store's products by revenue."""
    return products.abc_classes(build_landed_tables(spark, folder))


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per store and month."""
    return products.monthly_top_products(build_landed_tables(spark, folder))


def cross_channel_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's monthly price across the two marketplaces."""
    return products.price_gaps(build_landed_tables(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in orders, as candidates for bundles."""
    return products.find_product_pairs(build_landed_tables(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group SKUs that were renamed or swapped on the same listings into product families."""
    return catalogue.product_families(read_landed_orders(spark, folder).listings)


def suggest_listing_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest SKUs for listings that lack one, based on listings with similar titles."""
    return catalogue.suggest_skus(read_landed_orders(spark, folder))
