"""Brute-force reference implementations of the reports."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from itertools import combinations

from tests.brute_force.values import (
    ONE_DAY,
    round_to_cents,
    date_range,
    distinct,
    group_rows,
    groups,
    index_by_key,
    get_key,
    start_of_month,
    sort_rows,
    select_columns,
    sku_to_product_id,
    safe_divide,
    total,
)


def _is_not_cancelled(order):
    return order["status"] not in ("cancelled", "CANCELLED")


def _sum_columns(rows, columns):
    return {column: total(rows, column) for column in columns.split()}


def _add_month_column(rows, column):
    return [dict(row, month=start_of_month(row[column])) for row in rows]


def _get_fee_amount(order, category):
    return next(
        (fee["amount"] for fee in order["fees"] if fee["category"] == category), None
    )


class ExpectedReports:
    @cached_property
    def live_orders(self):
        return [order for order in self.upsert_orders if _is_not_cancelled(order)]

    @property
    def buyer_orders(self):
        return [order for order in self.live_orders if order["customer_id"] != 0]

    @cached_property
    def costed_order_items(self):
        products = index_by_key(self.refresh_products, "tenant product_id")
        result = []
        for order in self.live_orders:
            for item in order["items"]:
                sku = sku_to_product_id(
                    self.loaded.listings[get_key(item, "tenant listing_id")]["sku"]
                )
                cost = products.get((item["tenant"], sku), {}).get("unit_cost")
                row = dict(
                    item,
                    **select_columns(order, "channel_id created_at"),
                    product_id=sku,
                )
                row.update(
                    units=item["quantity"], month=start_of_month(order["created_at"])
                )
                result.append(
                    dict(
                        row, unit_cost=cost, product_cost=item["quantity"] * (cost or 0)
                    )
                )
        return result

    @property
    def product_sales(self):
        return [
            item for item in self.costed_order_items if item["product_id"] is not None
        ]

    @property
    def cost_at_sale_time(self):
        cost_versions = group_rows(
            self.cost_rows("sheet", "bulk", "json"), "tenant sku"
        )
        result = []
        for item in self.costed_order_items:
            row = dict(
                item,
                file_id=None,
                cost_then=None,
                cost_now=item["unit_cost"],
                cost_drift=None,
            )
            for version in cost_versions[get_key(item, "tenant product_id")]:
                if version["saved_at"] <= item["created_at"]:
                    row.update(
                        file_id=version["file_id"],
                        cost_then=round_to_cents(version["cost"]),
                    )
            if row["cost_then"] is not None and row["cost_now"] is not None:
                row["cost_drift"] = row["quantity"] * (
                    row["cost_now"] - row["cost_then"]
                )
            result.append(row)
        return result

    @property
    def uncosted_listings(self):
        uncosted_items = [
            item for item in self.costed_order_items if (item["unit_cost"] or 0) <= 0
        ]
        result = []
        for row, items in groups(
            uncosted_items, "tenant listing_id product_id unit_cost"
        ):
            reason = "negative_cost" if row["unit_cost"] else "no_cost"
            row.update(
                reason="no_sku" if row["product_id"] is None else reason,
                order_count=len(items),
            )
            row.update(
                _sum_columns(items, "units revenue"),
                last_sold_at=max(x["created_at"] for x in items),
            )
            result.append(row)
        for rows in group_rows(result, "tenant").values():
            rows.sort(key=lambda row: (-row["revenue"], row["listing_id"]))
            for priority, row in enumerate(rows, 1):
                row["priority"] = priority
        return result

    @property
    def monthly_fees_by_category(self):
        result = []
        fees = _add_month_column(self.replace_order_fees, "fee_date")
        for month_key, month_fees in groups(fees, "tenant channel_id month"):
            month_key["channel_name"] = {1: "Mercado Livre", 2: "Shopee"}[
                month_key["channel_id"]
            ]
            for row, category_fees in groups(month_fees, "category"):
                row.update(
                    month_key,
                    fee_rows=len(category_fees),
                    amount=total(category_fees, "amount"),
                )
                result.append(
                    dict(
                        row,
                        share=safe_divide(row["amount"], total(month_fees, "amount")),
                    )
                )
        return result

    @property
    def sales_rollup(self):
        expanded_orders = [
            dict(order, channel_id=channel_id, period=period)
            for order in self.upsert_orders
            for channel_id in (0, order["channel_id"])
            for period in (
                str(order["created_at"])[:10],
                str(order["created_at"])[:7],
                "all",
            )
        ]
        result = []
        for row, orders in groups(expanded_orders, "tenant channel_id period"):
            live_orders = [order for order in orders if _is_not_cancelled(order)]
            row.update(
                _sum_columns(live_orders, "goods_amount paid_amount"),
                order_count=len(orders),
            )
            row.update(cancelled=len(orders) - len(live_orders))
            row.update(
                buyers=len({order["customer_id"] for order in live_orders} - {0})
            )
            result.append(
                dict(
                    row,
                    average_order=safe_divide(row["goods_amount"], len(live_orders)),
                )
            )
        return result

    @cached_property
    def order_margins(self):
        items_by_order = group_rows(self.costed_order_items, "tenant order_id")
        result = []
        for order in self.live_orders:
            items = items_by_order[get_key(order, "tenant order_id")]
            row = dict(order, product_cost=total(items, "product_cost"))
            row["uncosted_units"] = sum(
                x["quantity"] for x in items if (x["unit_cost"] or 0) <= 0
            )
            row["margin"] = (
                row["goods_amount"] - row["fee_amount"] - row["product_cost"]
            )
            result.append(
                dict(row, margin_rate=safe_divide(row["margin"], row["goods_amount"]))
            )
        return result

    @property
    def allocate_fees_to_items(self):
        result = []
        for order in self.upsert_orders:
            items = sort_rows(order["items"], "listing_id")
            weights = [max(item["revenue"], 0) for item in items]
            weights = weights if any(weights) else [1] * len(items)
            allocated = 0
            for position, item in enumerate(items, 1):
                cumulative_fee = round_to_cents(
                    Decimal(order["fee_amount"])
                    * sum(weights[:position])
                    / sum(weights)
                )
                fee_share = cumulative_fee - allocated
                allocated = cumulative_fee
                result.append(
                    dict(
                        item,
                        fee_share=fee_share,
                        net_revenue=item["revenue"] - fee_share,
                    )
                )
        return result

    @property
    def store_monthly_profit(self):
        sales = group_rows(
            _add_month_column(self.order_margins, "created_at"), "tenant month"
        )
        ad_costs = group_rows(
            _add_month_column(self.ad_costs, "metric_date"), "tenant month"
        )
        operating_costs = group_rows(
            _add_month_column(self.refresh_operating_costs, "metric_date"),
            "tenant month",
        )
        result, cumulative_profit = [], Counter()
        for key in sorted({*sales, *ad_costs, *operating_costs}):
            costs = _sum_columns(sales[key], "fee_amount product_cost")
            costs.update(
                ad_cost=total(ad_costs[key], "cost"),
                operating_cost=total(operating_costs[key], "amount"),
            )
            row = dict(
                costs,
                tenant=key[0],
                month=key[1],
                **_sum_columns(sales[key], "goods_amount"),
            )
            row.update(
                order_count=len(sales[key]),
                profit=row["goods_amount"] - sum(costs.values()),
            )
            cumulative_profit[key[0]] += row["profit"]
            result.append(dict(row, profit_to_date=cumulative_profit[key[0]]))
        return result

    @property
    def campaign_returns(self):
        daily_metrics = _add_month_column(
            sort_rows(self.ad_costs, "metric_date"), "metric_date"
        )
        result = []
        for row, rows in groups(daily_metrics, "tenant channel_id campaign_id month"):
            row.update(
                _sum_columns(rows, "impressions clicks cost revenue"), days=len(rows)
            )
            row["click_rate"] = safe_divide(row["clicks"], row["impressions"])
            row["cost_per_click"] = safe_divide(row["cost"], row["clicks"])
            row["return_on_spend"] = safe_divide(row["revenue"], row["cost"])
            result.append(dict(row, campaign_name=rows[-1]["campaign_name"]))
        return result

    @property
    def rolling_ad_spend_share(self):
        daily_sales, daily_spend = Counter(), Counter()
        for order in self.live_orders:
            daily_sales[order["tenant"], order["created_at"].date()] += order[
                "goods_amount"
            ]
        for row in self.ad_costs:
            daily_spend[row["tenant"], row["metric_date"]] += row["cost"] or 0
        active_days = sorted({*daily_sales, *daily_spend})
        first_days = dict(reversed(active_days))
        last_days = dict(active_days)
        result = []
        for tenant, first_day in first_days.items():
            for day in date_range(first_day, last_days[tenant]):
                row = {"tenant": tenant, "day": day}
                row.update(
                    goods_amount=daily_sales[tenant, day],
                    ad_cost=daily_spend[tenant, day],
                )
                for window_days in (7, 30):
                    window_keys = [
                        (tenant, day - ONE_DAY * offset)
                        for offset in range(window_days)
                    ]
                    window_sums = [
                        sum(amounts[key] for key in window_keys)
                        for amounts in (daily_spend, daily_sales)
                    ]
                    row[f"share_{window_days}"] = safe_divide(*window_sums)
                result.append(row)
        return result

    @property
    def shared_shipment_freight(self):
        latest_orders = index_by_key(self.ml_order_headers, "tenant order_id").values()
        result = []
        for row, orders in groups(latest_orders, "tenant shipment_id"):
            if row["shipment_id"] is not None and len(orders) > 1:
                row.update(
                    order_count=len(orders),
                    first_order_id=min(x["order_id"] for x in orders),
                )
                row["shipment_cost"] = round_to_cents(
                    max(order["shipping_cost"] for order in orders)
                )
                row["booked_freight"] = sum(
                    _get_fee_amount(order, "FRETE") or 0 for order in orders
                )
                result.append(
                    dict(row, excess=row["booked_freight"] - row["shipment_cost"])
                )
        return result

    @property
    def order_reconciliation(self):
        return [
            dict(order, issue=issue)
            for order in self.live_orders
            for issue, has_issue in (
                ("no_items", not order["items"]),
                (
                    "items_differ",
                    order["items"] and order["items_amount"] != order["goods_amount"],
                ),
                ("no_fees", not order["fees"]),
                ("fees_exceed_goods", order["fee_amount"] > order["goods_amount"]),
            )
            if has_issue
        ]

    @property
    def commission_outliers(self):
        orders_with_rate = []
        for order in self.live_orders:
            commission = _get_fee_amount(order, "COMISSAO")
            if commission is not None and order["goods_amount"] > 0:
                rate_bp = math.floor(
                    10_000 * Fraction(commission) / Fraction(order["goods_amount"])
                )
                orders_with_rate.append(
                    dict(order, commission=commission, rate_bp=rate_bp)
                )
        result = []
        for peers in group_rows(
            sort_rows(orders_with_rate, "rate_bp"), "tenant channel_id"
        ).values():
            median_bp = peers[math.ceil(len(peers) / 2) - 1]["rate_bp"]
            result += [
                dict(order, median_bp=median_bp, peers=len(peers))
                for order in peers
                if len(peers) >= 5 and order["rate_bp"] > 1.5 * median_bp
            ]
        return result

    @property
    def product_abc_classes(self):
        products = [
            dict(key, **_sum_columns(items, "units revenue product_cost"))
            for key, items in groups(self.product_sales, "tenant product_id")
        ]
        for rows in group_rows(products, "tenant").values():
            rows.sort(key=lambda row: (-row["revenue"], row["product_id"]))
            total_revenue = sum(max(row["revenue"], 0) for row in rows)
            cumulative = 0
            for rank, row in enumerate(rows, 1):
                abc_class = (
                    "A"
                    if cumulative * 100 < total_revenue * 80
                    else "B" if cumulative * 100 < total_revenue * 95 else "C"
                )
                row.update(
                    place=rank, abc_class=abc_class if row["revenue"] > 0 else "C"
                )
                row.update(gross_margin=row["revenue"] - row["product_cost"])
                cumulative += row["revenue"]
        return products

    @property
    def monthly_top_products(self):
        monthly_sales = [
            dict(key, **_sum_columns(items, "units revenue"))
            for key, items in groups(self.product_sales, "tenant product_id month")
        ]
        monthly_units = {
            get_key(row, "tenant product_id month"): row["units"]
            for row in monthly_sales
        }
        products = index_by_key(self.refresh_products, "tenant product_id")
        result = []
        for rows in group_rows(monthly_sales, "tenant month").values():
            rows.sort(
                key=lambda row: (-row["units"], -row["revenue"], row["product_id"])
            )
            for rank, row in enumerate(rows[:10], 1):
                product_key = get_key(row, "tenant product_id")
                row["previous_units"] = monthly_units.get(
                    (*product_key, start_of_month(row["month"] - ONE_DAY)), 0
                )
                result.append(
                    dict(
                        row,
                        place=rank,
                        description=products[product_key]["description"],
                    )
                )
        return result

    @property
    def cross_channel_price_gaps(self):
        priced_items = [
            x for x in self.product_sales if x["quantity"] > 0 and x["revenue"] > 0
        ]
        result = []
        for row, items in groups(priced_items, "tenant product_id month"):
            if distinct(items, "channel_id") == 2:
                for prefix, channel_id in (("ml", 1), ("shopee", 2)):
                    totals = _sum_columns(
                        [x for x in items if x["channel_id"] == channel_id],
                        "units revenue",
                    )
                    row[f"{prefix}_units"] = totals["units"]
                    row[f"{prefix}_price"] = safe_divide(
                        totals["revenue"], totals["units"]
                    )
                result.append(
                    dict(row, price_ratio=row["shopee_price"] / row["ml_price"])
                )
        return result

    @property
    def products_bought_together(self):
        result = []
        for row, items in groups(self.product_sales, "tenant"):
            baskets = [
                {x["product_id"] for x in rows}
                for rows in group_rows(items, "order_id").values()
            ]
            counts = Counter(product for basket in baskets for product in basket)
            pair_counts = Counter(
                pair for basket in baskets for pair in combinations(sorted(basket), 2)
            )
            for (a, b), pair_count in pair_counts.items():
                pair = dict(
                    row,
                    product_a=a,
                    product_b=b,
                    baskets_a=counts[a],
                    baskets_b=counts[b],
                )
                pair.update(
                    baskets_both=pair_count,
                    lift=pair_count * len(baskets) / (counts[a] * counts[b]),
                )
                result += [pair] if pair_count >= 2 else []
        return result

    @property
    def product_families(self):
        component_by_node = {}
        for line in self.flatten_order_lines:
            if (sku := sku_to_product_id(line["sku"])) is not None:
                edge = [
                    (line["tenant"], "sku", sku),
                    (line["tenant"], "listing", line["listing_id"]),
                ]
                merged = set(edge).union(
                    *(component_by_node.get(node, ()) for node in edge)
                )
                component_by_node.update(dict.fromkeys(merged, merged))
        result = []
        for (tenant, node_type, sku), component in component_by_node.items():
            skus = [
                member_id
                for _, member_type, member_id in component
                if member_type == "sku"
            ]
            row = {
                "tenant": tenant,
                "sku": sku,
                "family_id": min(skus),
                "family_skus": len(skus),
            }
            result += (
                [dict(row, family_listings=len(component) - len(skus))]
                if node_type == "sku"
                else []
            )
        return result

    @property
    def customer_cohorts(self):
        orders_with_cohort = []
        for orders in group_rows(
            _add_month_column(self.buyer_orders, "created_at"), "tenant customer_id"
        ).values():
            first_month = min(order["month"] for order in orders)
            for order in orders:
                age_months = (
                    (order["month"].year - first_month.year) * 12
                    + order["month"].month
                    - first_month.month
                )
                orders_with_cohort.append(
                    dict(order, cohort_month=first_month, months_since=age_months)
                )
        result = []
        for cohort_key, cohort_orders in groups(
            orders_with_cohort, "tenant cohort_month"
        ):
            cohort_size = distinct(cohort_orders, "customer_id")
            for row, orders in groups(cohort_orders, "months_since"):
                n_active = distinct(orders, "customer_id")
                row.update(
                    cohort_key,
                    cohort_size=cohort_size,
                    active_customers=n_active,
                    retention=n_active / cohort_size,
                )
                result.append(
                    dict(
                        row,
                        order_count=len(orders),
                        **_sum_columns(orders, "goods_amount"),
                    )
                )
        return result

    @property
    def customer_rfm_scores(self):
        result = []
        for store_orders in group_rows(self.buyer_orders, "tenant").values():
            as_of_date = max(order["created_at"] for order in store_orders).date()
            customers = [
                dict(
                    key,
                    recency_days=(
                        as_of_date - max(order["created_at"] for order in orders).date()
                    ).days,
                    order_count=len(orders),
                    spend=total(orders, "goods_amount"),
                )
                for key, orders in groups(store_orders, "tenant customer_id")
            ]
            for score_column, metric, sign in (
                ("recency_score", "recency_days", -1),
                ("frequency_score", "order_count", 1),
                ("spend_score", "spend", 1),
            ):
                for row in customers:
                    n_ranked_lower = sum(
                        sign * other[metric] < sign * row[metric] for other in customers
                    )
                    row[score_column] = 1 + 5 * n_ranked_lower // len(customers)
            result += customers
        return result

    @property
    def suggest_listing_skus(self):
        result = []
        for listings in group_rows(self.upsert_listings, "tenant").values():
            candidates = [
                x for x in listings if sku_to_product_id(x["sku"]) is not None
            ]
            for listing_without_sku in (
                x for x in listings if sku_to_product_id(x["sku"]) is None
            ):
                for candidate in candidates:
                    a, b = (
                        set(x["title"].lower().split())
                        for x in (listing_without_sku, candidate)
                    )
                    if a and 5 * len(a & b) >= 3 * len(a | b):
                        row = dict(
                            listing_without_sku,
                            match_listing_id=candidate["listing_id"],
                        )
                        row.update(suggested_sku=sku_to_product_id(candidate["sku"]))
                        result.append(dict(row, similarity=len(a & b) / len(a | b)))
        return result
