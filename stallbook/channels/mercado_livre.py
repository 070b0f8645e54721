"""Mercado Livre (ML): orders come in search pages, and their freight in shipments."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    substring,
    transform,
    upper,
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
from stallbook.functions.dates import parse_iso_timestamp
from stallbook.functions.money import to_money, or_zero
from stallbook.functions.text import cut, strip
from stallbook.sources.inputs import ML_ORDER_PAGES, ML_SHIPMENTS, RUN_KEY
from stallbook.sources.responses import get_latest_responses

# Fee types that count as freight (exact match), and the default category for fees with no type.
FREIGHT_TYPES = ("shipping_fee", "shipping_cost")
DEFAULT_FEE_TYPE = "OUTROS"

_SUM_TYPE = "decimal(28,6)"

_HEADER_SCHEMA = """struct<
    id: variant, date_created: variant, status: variant,
    total_amount: variant, paid_amount: variant,
    buyer: struct<id: variant, nickname: variant>,
    shipping: struct<id: variant>>"""
_LINE_SCHEMA = """struct<
    item: struct<id: variant, title: variant, seller_sku: variant, listing_type_id: variant>,
    quantity: variant, unit_price: variant, sale_fee: variant>"""
_FEE_SCHEMA = js.record("type", "amount")


def _parse_line(line: Column) -> Column:
    item = line["item"]
    return struct(
        js.non_blank_text(item["id"]).alias("listing_id"),
        coalesce(js.non_blank_integer(line["quantity"]), lit(1)).alias("quantity"),
        or_zero(js.amount(line["unit_price"])).alias("unit_price"),
        js.amount(line["sale_fee"]).alias("sale_fee"),
        cut(js.non_blank_text(item["seller_sku"]), 100).alias("sku"),
        cut(js.non_blank_text(item["title"]), 255).alias("title"),
        cut(js.non_blank_text(item["listing_type_id"]), 50).alias("listing_type"),
    )


def _parse_fee(fee: Column) -> Column:
    return struct(
        coalesce(js.non_blank_text(fee["type"]), lit(DEFAULT_FEE_TYPE)).alias("type"),
        or_zero(js.amount(fee["amount"])).alias("amount"),
    )


def _parse_header(order: Column) -> Column:
    return struct(
        js.non_blank_text(order["id"]).alias("order_id"),
        strip(js.text(order["date_created"])).alias("date_created"),
        js.first_present(js.text, [order["status"]], "").alias("status"),
        or_zero(js.integer(order["buyer"]["id"])).alias("customer_id"),
        js.non_blank_text(order["buyer"]["nickname"]).alias("nickname"),
        to_money(or_zero(js.amount(order["total_amount"]))).alias("goods_amount"),
        to_money(or_zero(js.amount(order["paid_amount"]))).alias("paid_amount"),
        js.non_blank_text(order["shipping"]["id"]).alias("shipment_id"),
    )


@cache
def _page_fields() -> dict[str, Column]:
    orders_path = "$.results"
    return {
        "headers": transform(
            js.extract_path(orders_path, f"array<{_HEADER_SCHEMA}>"), _parse_header
        ),
        "lines": js.parse_nested_arrays(
            orders_path, "order_items", _LINE_SCHEMA, _parse_line
        ),
        "fee_details": js.parse_nested_arrays(
            orders_path, "fee_details", _FEE_SCHEMA, _parse_fee
        ),
    }


@cache
def _created_at() -> Column:
    return parse_iso_timestamp(col("date_created"))


def _sum_amounts(amounts: Column) -> Column:
    zero = lit(0).cast(_SUM_TYPE)
    return coalesce(
        aggregate(
            amounts, zero, lambda acc, amount: (acc + or_zero(amount)).cast(_SUM_TYPE)
        ),
        zero,
    )


def _charge_struct(category: Column, amount: Column) -> Column:
    return struct(category.alias("category"), amount.alias("amount"))


@cache
def _non_freight_fees() -> Column:
    """Return the non-freight fees, using each upper-cased fee type as the category."""
    other_fees = F.filter(
        coalesce("fee_details", array()), lambda fee: ~fee["type"].isin(*FREIGHT_TYPES)
    )
    return transform(
        other_fees, lambda fee: _charge_struct(upper(fee["type"]), fee["amount"])
    )


@cache
def _aggregate_charges() -> Column:
    """Sum an order's charges by category, using array functions to avoid a shuffle."""
    freight_total = _sum_amounts(
        F.filter("fee_details", lambda fee: fee["type"].isin(*FREIGHT_TYPES))["amount"]
    )

    def build_charge(category: Column) -> Column:
        category_fees = F.filter("stated", lambda fee: fee["category"] == category)
        amount = (
            when(size(category_fees) > 0, _sum_amounts(category_fees["amount"]))
            .when(category == COMMISSION, _sum_amounts(col("lines.sale_fee")))
            .otherwise(greatest(freight_total, "shipping_cost"))
        )
        return _charge_struct(category, amount)

    return transform(
        array_union(lit([COMMISSION, FREIGHT]), "stated.category"), build_charge
    )


class MercadoLivre(Channel):
    """Mercado Livre channel. Orders load with or without a shipment, which only affects freight."""

    channel_id = 1
    name = "Mercado Livre"
    feeds = (ML_ORDER_PAGES, ML_SHIPMENTS)
    supplement_key = "shipment_id"

    def payloads(self) -> DataFrame:
        pages = get_latest_responses(self.landing, ML_ORDER_PAGES, **_page_fields())
        orders = explode_page_orders(pages, self.channel_id, "lines", "fee_details")
        return orders.withColumn("created_at", _created_at())

    def supplements(self) -> DataFrame:
        """Return the cost of each shipment per run: the list cost if positive, otherwise the base cost."""
        list_cost = js.amount(js.extract_path("$.shipping_option.list_cost"))
        cost = when(list_cost > 0, list_cost).otherwise(
            or_zero(js.amount(js.extract_path("$.base_cost")))
        )
        responses = get_latest_responses(self.landing, ML_SHIPMENTS, shipping_cost=cost)
        return responses.withColumnRenamed("fetch_seq", "supplement_seq")

    def shipments(self) -> DataFrame:
        return self.supplements().drop("supplement_seq")

    def with_shipping_cost(self, orders: DataFrame) -> DataFrame:
        """Add each order's shipping cost from the same run, and a `found` flag for a matched shipment.

        Orders that share a shipment each get its full cost.
        """
        return self.completed(orders).withColumns(
            {
                "found": isnotnull("shipping_cost"),
                "shipping_cost": or_zero("shipping_cost"),
            }
        )

    def side_responses(self) -> dict[str, DataFrame]:
        return {"shipment_order": self.shipments().select(*RUN_KEY, "shipment_id")}

    def customers(self, orders: DataFrame) -> DataFrame:
        return map_customers(orders)

    def headers(self, orders: DataFrame) -> DataFrame:
        return orders.withColumn("origin", lit(self.name.upper()))

    def items(self, orders: DataFrame) -> DataFrame:
        return map_nested_lines(orders)

    def listings(self, orders: DataFrame) -> DataFrame:
        return map_nested_lines(orders)

    def fees(self, orders: DataFrame) -> DataFrame:
        """Reconcile the fees that ML reports in order lines, fee details and shipments.

        Commission is the sum of the lines' sale fees, not multiplied by quantity. Freight is the
        greater of the summed freight fees and the shipment's cost. Other fees are summed by
        upper-cased type, and override commission or freight if the category name matches. Fee dates
        use the order's own time zone.
        """
        fee_date = substring("date_created", 1, 10).try_cast("date").alias("fee_date")
        return (
            self.with_shipping_cost(orders)
            .withColumn("stated", _non_freight_fees())
            .select(*PAYLOAD_COLUMN_NAMES, fee_date, inline(_aggregate_charges()))
            .where("amount != 0")
            .withColumns({"amount": to_money(col("amount")), "fee_id": fee_id("ML")})
        )
