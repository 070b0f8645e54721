"""Shopee channel: each run lists order numbers, then fetches each order's details and settlement."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from stallbook.channels.base import (
    COMMISSION,
    FREIGHT,
    PAYLOAD_COLUMN_NAMES,
    Channel,
    map_customers,
    fee_id,
    map_nested_lines,
    explode_page_orders,
)
from stallbook.functions import loose_json as js
from stallbook.functions.dates import epoch_to_timestamp, utc_day
from stallbook.functions.money import to_money, or_zero
from stallbook.functions.text import cut
from stallbook.operators.frames import union_all
from stallbook.sources.inputs import RUN_KEY, SHOPEE_ESCROWS, SHOPEE_ORDER_PAGES
from stallbook.sources.responses import get_latest_responses

# Maps each fee field in a settlement's order_income to its ledger category.
FEE_CATEGORIES = {
    "commission_fee": COMMISSION,
    "seller_transaction_fee": "TAXA_TRANSACAO",
    "service_fee": "TAXA_SERVICO",
    "actual_shipping_fee": FREIGHT,
    "fbs_fee": "CUSTO_FULL",
    "order_ams_commission_fee": "AFILIADOS",
}

_HEADER_SCHEMA = js.record(
    "order_sn",
    "create_time",
    "order_status",
    "total_amount",
    "buyer_user_id",
    "buyer_username",
)
_LINE_SCHEMA = js.record(
    "item_id",
    "item_name",
    "item_sku",
    "model_quantity_purchased",
    "model_discounted_price",
)


def _parse_line(line: Column) -> Column:
    quantity = js.non_blank_integer(line["model_quantity_purchased"])
    return struct(
        js.non_blank_text(line["item_id"]).alias("listing_id"),
        coalesce(quantity, lit(1)).alias("quantity"),
        or_zero(js.amount(line["model_discounted_price"])).alias("unit_price"),
        cut(js.non_blank_text(line["item_sku"]), 100).alias("sku"),
        cut(js.non_blank_text(line["item_name"]), 255).alias("title"),
    )


def _parse_header(order: Column) -> Column:
    return struct(
        js.non_blank_text(order["order_sn"]).alias("order_id"),
        js.non_blank_integer(order["create_time"]).alias("create_time"),
        js.first_present(js.text, [order["order_status"]], "").alias("status"),
        or_zero(js.integer(order["buyer_user_id"])).alias("customer_id"),
        js.non_blank_text(order["buyer_username"]).alias("nickname"),
        or_zero(js.amount(order["total_amount"])).alias("total_amount"),
    )


@cache
def _page_fields() -> dict[str, Column]:
    orders_path = "$.response.order_list"
    return {
        "headers": transform(
            js.extract_path(orders_path, f"array<{_HEADER_SCHEMA}>"), _parse_header
        ),
        "lines": js.parse_nested_arrays(
            orders_path, "item_list", _LINE_SCHEMA, _parse_line
        ),
    }


@cache
def _settlement_fields() -> dict[str, Column]:
    buyer_totals = [
        js.non_blank_amount(js.extract_path(f"$.response.{section}.buyer_total_amount"))
        for section in ("buyer_payment_info", "order_income")
    ]
    fees = {
        name: js.amount(js.extract_path(f"$.response.order_income.{name}"))
        for name in FEE_CATEGORIES
    }
    return {"buyer_total": coalesce(*buyer_totals), **fees}


class Shopee(Channel):
    """Shopee channel. Orders load with or without a settlement, but only settled orders have fees."""

    channel_id = 2
    name = "Shopee"
    feeds = (SHOPEE_ORDER_PAGES, SHOPEE_ESCROWS)
    supplement_key = "order_id"
    first_load_days = 15

    def payloads(self) -> DataFrame:
        pages = get_latest_responses(
            self.landing, SHOPEE_ORDER_PAGES, "order_detail", **_page_fields()
        )
        orders = explode_page_orders(pages, self.channel_id, "lines")
        return orders.withColumn("created_at", epoch_to_timestamp(col("create_time")))

    def order_lists(self) -> DataFrame:
        """Return each run's order search pages, with each page's order numbers in `numbers`."""
        order_numbers = transform(
            js.extract_path(
                "$.response.order_list", js.record_array_schema("order_sn")
            ),
            lambda entry: js.non_blank_text(entry["order_sn"]),
        )
        return get_latest_responses(
            self.landing,
            SHOPEE_ORDER_PAGES,
            "order_list",
            numbers=array_compact(order_numbers),
        )

    def listed_orders(self) -> DataFrame:
        """Count how many times each order number was listed in each run."""
        return (
            self.order_lists()
            .select(*RUN_KEY, explode("numbers").alias("order_id"))
            .groupBy(*RUN_KEY, "order_id")
            .agg(count("*").alias("times_listed"))
        )

    def supplements(self) -> DataFrame:
        """Return the buyer's total payment and Shopee's fees for each settled order, per run."""
        responses = get_latest_responses(
            self.landing, SHOPEE_ESCROWS, **_settlement_fields()
        )
        return responses.withColumnsRenamed(
            {"order_sn": "order_id", "fetch_seq": "supplement_seq"}
        )

    def settlements(self) -> DataFrame:
        return self.supplements().drop("supplement_seq")

    def side_responses(self) -> dict[str, DataFrame]:
        return {"escrow_order": self.settlements().select(*RUN_KEY, "order_id")}

    def customers(self, orders: DataFrame) -> DataFrame:
        return map_customers(orders)

    def headers(self, orders: DataFrame) -> DataFrame:
        """Sum `goods_amount` from the lines. For `paid_amount`, prefer the settlement over the order total."""
        goods_amount = aggregate(
            "lines",
            lit(0).cast("decimal(38,6)"),
            lambda acc, line: acc + line["quantity"] * line["unit_price"],
        )
        return (
            self.completed(
                orders.withColumn("goods_amount", to_money(or_zero(goods_amount)))
            )
            .withColumn(
                "paid_amount", to_money(coalesce("buyer_total", "total_amount"))
            )
            .withColumn("origin", lit(self.name.upper()))
        )

    def items(self, orders: DataFrame) -> DataFrame:
        return map_nested_lines(orders)

    def listings(self, orders: DataFrame) -> DataFrame:
        return map_nested_lines(orders).withColumn("listing_type", lit(""))

    def fees(self, orders: DataFrame) -> DataFrame:
        """Return one row per non-zero fee in the settlement fetched in the same run as the order."""
        fee_columns = [
            col(name).alias(category) for name, category in FEE_CATEGORIES.items()
        ]
        return (
            self.completed(orders)
            .where("supplement_seq IS NOT NULL")
            .withColumn("fee_date", utc_day("created_at"))
            .unpivot(
                [*PAYLOAD_COLUMN_NAMES, "fee_date"], fee_columns, "category", "amount"
            )
            .where("amount != 0")
            .withColumns({"amount": to_money(col("amount")), "fee_id": fee_id("SHP")})
        )

    def detail_gaps(self, payloads: DataFrame) -> DataFrame:
        """Return listed orders with no valid detail in the same run, and whether another run has one."""
        orders_per_run = (
            union_all(
                [
                    self.listed_orders(),
                    payloads.select(*RUN_KEY, "order_id", "created_at"),
                ]
            )
            .where("order_id IS NOT NULL")
            .groupBy(*RUN_KEY, "order_id")
            .agg(
                F.max("times_listed").alias("times_listed"),
                bool_or(isnull("times_listed")).alias("detailed"),
                bool_or(isnotnull("created_at")).alias("kept"),
            )
        )
        newest_first = Window.partitionBy("tenant", "order_id").orderBy(desc("run_id"))
        later_runs_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        all_runs_window = newest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        valid_run_id = when(col("kept"), col("run_id"))
        loaded_before = F.min(valid_run_id).over(all_runs_window) < col("run_id")
        return (
            orders_per_run.withColumns(
                {
                    "reason": when(col("detailed"), "bad_time").otherwise("no_detail"),
                    "recovered_run_id": F.min(valid_run_id).over(later_runs_window),
                    "loaded_before": coalesce(loaded_before, lit(False)),
                }
            )
            .where("times_listed IS NOT NULL AND NOT kept")
            .drop("detailed", "kept")
        )
