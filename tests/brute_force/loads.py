"""Reference implementations of load modes, warehouse control totals and data quality audits."""

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from tests.brute_force.orders import DEFAULT_CUSTOMER_NAME, OrderTables
from tests.brute_force.values import (
    ONE_DAY,
    round_to_cents,
    date_range,
    group_rows,
    groups,
    index_by_key,
    get_key,
    start_of_day,
    start_of_month,
    sku_to_product_id,
    total,
)

MIN_TIMESTAMP = start_of_day(date.min)
CONTROL_TOTAL_COLUMNS = {
    "dim_product": "unit_cost",
    "fact_order": "goods_amount",
    "fact_order_item": "revenue",
    "fact_fee": "amount",
    "fact_ad_cost": "cost",
    "fact_operating_cost": "amount",
}


def _compute_control_totals(table_name, rows):
    control_total = (
        total(rows, CONTROL_TOTAL_COLUMNS[table_name])
        if table_name in CONTROL_TOTAL_COLUMNS
        else 0
    )
    return {"table_name": table_name, "row_count": len(rows), "total": control_total}


def _round_float_or_zero(value):
    return (
        round_to_cents(Decimal(repr(value)))
        if value is not None and math.isfinite(value)
        else 0
    )


class ExpectedLoads:
    @property
    def filter_order_period(self):
        runs = index_by_key(self.valid_runs, "tenant run_id")
        result = []
        for order in self.sightings:
            if run := runs.get(get_key(order, "tenant run_id")):
                default_start = (
                    run["order_to"] - ONE_DAY * 15
                    if order["channel_id"] == 2
                    else order["created_at"]
                )
                if (
                    (run["order_from"] or default_start)
                    <= order["created_at"]
                    <= run["order_to"]
                ):
                    result.append(dict(order, mode=run["mode"]))
        return result

    @property
    def order_cursors(self):
        orders = group_rows(self.upsert_orders, "tenant")
        result = []
        for tenant in {
            row["tenant"] for row in self.resolve_run_periods + self.upsert_orders
        }:
            for channel_id in (0, 1, 2):
                timestamps = [
                    x["created_at"]
                    for x in orders[tenant,]
                    if channel_id in (0, x["channel_id"])
                ]
                last_created_at = max(timestamps, default=None)
                row = {
                    "tenant": tenant,
                    "channel_id": channel_id,
                    "order_rows": len(timestamps),
                }
                row["cursor_text"] = (
                    last_created_at and last_created_at.isoformat()[:19] + ".000-00:00"
                )
                result.append(dict(row, last_created_at=last_created_at))
        return result

    @property
    def order_fetch_windows(self):
        orders = group_rows(self.shopee_order_headers, "tenant")
        result = []
        for run in self.valid_runs:
            prior_times = [
                x["created_at"]
                for x in orders[run["tenant"],]
                if x["run_id"] < run["run_id"]
            ]
            start = run["order_from"] or max(
                prior_times, default=run["order_to"] - ONE_DAY * 15
            )
            window_no, end = 0, None
            while end != run["order_to"]:
                window_no = window_no + 1
                end = min(start + ONE_DAY * 15, run["order_to"])
                result.append(
                    dict(run, window_no=window_no, window_from=start, window_to=end)
                )
                start = end
        return result

    @property
    def track_order_completeness(self):
        responses = group_rows(self.responses, "feed tenant run_id")
        intervals = []
        orders = group_rows(self.sightings, "tenant channel_id")
        for run in self.valid_runs:
            for channel_id, feed in ((1, "ml_order_pages"), (2, "shopee_order_pages")):
                run_responses = responses[feed, run["tenant"], run["run_id"]]
                prior_times = [
                    x["created_at"]
                    for x in orders[run["tenant"], channel_id]
                    if x["run_id"] < run["run_id"]
                ]
                default = (
                    MIN_TIMESTAMP if channel_id == 1 else run["order_to"] - ONE_DAY * 15
                )
                start = run["order_from"] or max(prior_times, default=default)
                end = min(run["order_to"], run["started_at"])
                if (
                    run_responses
                    and all(row["recovered"] for row in run_responses)
                    and start <= end
                ):
                    intervals.append(
                        {
                            "tenant": run["tenant"],
                            "channel_id": channel_id,
                            "start": start,
                            "end": end,
                        }
                    )
        result = []
        for key, channel_intervals in groups(intervals, "tenant channel_id"):
            merged = []
            for start, end in sorted(
                get_key(interval, "start end") for interval in channel_intervals
            ):
                if not merged or start > merged[-1]["covered_to"] + timedelta(
                    seconds=1
                ):
                    merged.append(
                        dict(key, covered_from=start, covered_to=end, searches=0)
                    )
                merged[-1].update(
                    covered_to=max(end, merged[-1]["covered_to"]),
                    stretch_no=len(merged),
                )
                merged[-1]["searches"] += 1
            for row, next_row in zip(merged, [*merged[1:], {}]):
                row.update(
                    gap_to=next_row.get("covered_from"),
                    complete_until=merged[0]["covered_to"],
                )
                result.append(
                    dict(row, covered_from=None)
                    if row["covered_from"] == MIN_TIMESTAMP
                    else row
                )
        return result

    @property
    def plan_gap_backfills(self):
        result = []
        for key, gaps in groups(
            [row for row in self.track_order_completeness if row["gap_to"]], "tenant"
        ):
            days = {
                day
                for gap in gaps
                for day in date_range(gap["covered_to"].date(), gap["gap_to"].date())
            }
            starts, ends = (
                sorted(day for day in days if day + step not in days)
                for step in (-ONE_DAY, ONE_DAY)
            )
            for start, end in zip(starts, ends):
                gap_count = sum(start <= gap["gap_to"].date() <= end for gap in gaps)
                result.append(
                    dict(
                        key,
                        day_from=start,
                        day_to=end,
                        gaps=gap_count,
                        period_choice=f"{start},{end}",
                    )
                )
        return result

    def _load_incrementally(self):
        batches = group_rows(self.sightings, "tenant run_id channel_id")
        tables, cursors = OrderTables(), {}
        for run in self.resolve_run_periods:
            for channel_id, default_start in (
                (1, None),
                (2, run["started_at"] - ONE_DAY * 15),
            ):
                start = cursors.get((run["tenant"], channel_id), default_start)
                batch = batches[run["tenant"], run["run_id"], channel_id]
                if orders_to_load := [
                    x for x in batch if start is None or x["created_at"] >= start
                ]:
                    tables.load(orders_to_load)
                    cursors[run["tenant"], channel_id] = max(
                        x["created_at"] for x in orders_to_load
                    )
        return tables

    @property
    def load_orders_incremental(self):
        return self._load_incrementally().summaries()

    def taken_in_turn(self, snapshots):
        batches = group_rows(snapshots, "tenant run_id channel_id")
        selected_orders = []
        cursors = {}
        for run in self.valid_runs:
            for channel_id, default_start in (
                (1, None),
                (2, run["started_at"] - ONE_DAY * 15),
            ):
                key = (run["tenant"], channel_id)
                start = run["order_from"] or cursors.get(key, default_start)
                for order in batches[run["tenant"], run["run_id"], channel_id]:
                    created = order["created_at"]
                    if created >= (start or created) and (
                        run["mode"] == "incremental" or created <= run["order_to"]
                    ):
                        selected_orders.append(order)
                        cursors[key] = max(cursors.get(key, created), created)
        return selected_orders

    @property
    def run_log(self):
        orders_by_run = group_rows(self.sightings, "run_id")
        products_by_run = group_rows(self.consolidate_products, "run_id")
        costs = index_by_key(self.merge_cost_sources, "tenant sku")
        orders = {}
        products = set(
            index_by_key(self.tables["stored_products"], "tenant product_id")
        )
        result = []
        for run in self.resolve_run_periods:
            run_orders = sorted(
                orders_by_run[run["run_id"],], key=lambda order: order["channel_id"]
            )
            new_orders = [
                x
                for x in run_orders
                if orders.setdefault(get_key(x, "tenant order_id"), x) is x
            ]
            new_products = (
                set(index_by_key(products_by_run[run["run_id"],], "tenant product_id"))
                - products
            )
            products |= new_products
            row = dict(
                run,
                taken=len(run_orders),
                new_orders=len(new_orders),
                new_products=len(new_products),
            )
            row["new_goods_amount"] = total(new_orders, "goods_amount")
            row["new_unit_costs"] = sum(
                round_to_cents(costs[key]["cost"])
                for key in new_products
                if key in costs
            )
            result.append(row)
        return result

    @property
    def restate_lookback(self):
        tables = self._load_incrementally()
        runs = group_rows(self.resolve_run_periods, "tenant")
        actions = defaultdict(lambda: "untouched")
        for key, order in index_by_key(self.sightings, "tenant order_id").items():
            as_of = max(
                (run["started_at"] for run in runs[order["tenant"],]), default=None
            )
            if as_of and as_of - ONE_DAY * 90 <= order["created_at"] <= as_of:
                actions[key] = "inserted"
                if existing := tables.orders.get(key):
                    is_unchanged = all(
                        existing[column] == order[column]
                        for column in ("status", "paid_amount")
                    )
                    actions[key] = "same" if is_unchanged else "changed"
                tables.load([order])
        return [
            dict(x, action=actions[get_key(x, "tenant order_id")])
            for x in tables.summaries()
        ]

    @property
    def refresh_single_store(self):
        first_runs = index_by_key(reversed(self.resolve_run_periods), "tenant")
        snapshots = group_rows(self.sightings, "tenant")
        result = []
        for (tenant,), run in first_runs.items():
            is_refreshed = tenant == self.resolve_run_periods[-1]["tenant"]
            tables = OrderTables(
                [
                    x
                    for x in snapshots[tenant,]
                    if is_refreshed or x["run_id"] == run["run_id"]
                ]
            )
            row = {
                "tenant": tenant,
                "refreshed": is_refreshed,
                "order_rows": len(tables.orders),
            }
            row.update(
                item_rows=len(tables.rows("items")), fee_rows=len(tables.rows("fees"))
            )
            result.append(
                dict(row, paid_amount=total(tables.orders.values(), "paid_amount"))
            )
        return result

    @property
    def star_schema(self):
        tables = {
            "dim_customer": self.upsert_customers,
            "dim_listing": self.upsert_listings,
            "dim_product": self.refresh_products,
            "fact_order": self.upsert_orders,
            "fact_order_item": self.replace_order_items,
            "fact_fee": self.replace_order_fees,
            "fact_ad_cost": self.ad_costs,
            "fact_operating_cost": self.refresh_operating_costs,
        }
        tenants = {
            x["tenant"]
            for rows in (self.resolve_run_periods, *tables.values())
            for x in rows
        }
        tables["dim_channel"] = [
            {"tenant": tenant, "channel_id": channel_id, "channel_name": name}
            for tenant in tenants
            for channel_id, name in ((1, "Mercado Livre"), (2, "Shopee"))
        ]
        return tables

    @property
    def channel_dimension(self):
        tenants_with_runs = {run["tenant"] for run in self.resolve_run_periods}
        return [
            row
            for row in self.star_schema["dim_channel"]
            if row["tenant"] in tenants_with_runs
        ]

    @property
    def refresh_warehouse(self):
        by_tenant = {
            name: group_rows(rows, "tenant") for name, rows in self.star_schema.items()
        }
        return [
            dict(_compute_control_totals(name, rows[tenant,]), tenant=tenant)
            for (tenant,) in by_tenant["dim_channel"]
            for name, rows in by_tenant.items()
        ]

    @property
    def backfill_date_range(self):
        start, end = date(2025, 12, 15), date(2026, 3, 15)
        end_timestamp = start_of_day(end) + timedelta(seconds=86399)
        snapshots = [
            x
            for x in self.sightings
            if start_of_day(start) <= x["created_at"] <= end_timestamp
        ]
        orders = [
            dict(x, day=x["created_at"].date())
            for x in OrderTables(snapshots).orders.values()
        ]

        def filter_by_date(rows, date_from, date_to):
            return [
                dict(x, day=x["metric_date"])
                for x in rows
                if date_from <= x["metric_date"] <= date_to
            ]

        tables = {
            "fact_order": orders,
            "fact_order_item": [
                dict(item, day=x["day"]) for x in orders for item in x["items"]
            ],
            "fact_fee": [
                dict(fee, day=fee["fee_date"]) for x in orders for fee in x["fees"]
            ],
            "fact_ad_cost": filter_by_date(self.ad_costs, start, end),
            "fact_operating_cost": filter_by_date(
                self.refresh_operating_costs, start_of_month(start), start_of_month(end)
            ),
        }
        return [
            dict(key, **_compute_control_totals(name, rows))
            for name, table in tables.items()
            for key, rows in groups(table, "tenant day")
        ]

    @property
    def load_custom_channel(self):
        customer_names = {
            row["c_custkey"]: row["c_name"] for row in self.tables["customer"]
        }
        prices = {
            row["p_partkey"]: _round_float_or_zero(row["p_retailprice"])
            for row in self.tables["part"]
        }
        valid_lines = [
            line for line in self.tables["lineitem"] if line["l_partkey"] is not None
        ]
        lines_by_order = group_rows(valid_lines, "l_orderkey")
        result = []
        for order in self.tables["orders"]:
            lines = lines_by_order[order["o_orderkey"],]
            part_quantities = [
                (x["l_partkey"], int(_round_float_or_zero(x["l_quantity"])) or 1)
                for x in lines
            ]
            fee = sum(
                _round_float_or_zero(x["l_extendedprice"])
                * _round_float_or_zero(x["l_discount"])
                for x in lines
            )
            row = {
                "tenant": "partner",
                "order_id": str(order["o_orderkey"]),
                "channel_id": 3,
                "customer_id": order["o_custkey"] or 0,
                "nickname": (
                    customer_names.get(order["o_custkey"]) or DEFAULT_CUSTOMER_NAME
                )[:100],
                "goods_amount": _round_float_or_zero(order["o_totalprice"]),
                "item_rows": len(dict(part_quantities)),
                "units": sum(units for _, units in part_quantities),
                "items_amount": sum(
                    units * prices.get(part_key, 0)
                    for part_key, units in part_quantities
                ),
                "fee_amount": round_to_cents(fee),
            }
            result += [row] if order["o_orderdate"] else []
        return result

    @property
    def constraint_violations(self):
        violations = defaultdict(list)
        constraint_by_outcome = {
            "repeat": ("order_id", "duplicate_key"),
            "no_id": ("order_id", "not_null"),
            "bad_time": ("created_at", "not_null"),
        }
        for row in self.scan_order_payloads:
            if row["outcome"] in constraint_by_outcome:
                violations[
                    (
                        row["tenant"],
                        "fact_order",
                        *constraint_by_outcome[row["outcome"]],
                    )
                ].append(0)
        for row in self.upsert_orders:
            if row["status"] is None:
                violations[row["tenant"], "fact_order", "status", "not_null"].append(0)
        products = index_by_key(self.consolidate_products, "tenant product_id").values()
        for table, rows, column, max_length in [
            ("fact_order", self.upsert_orders, "order_id", 50),
            ("fact_order", self.upsert_orders, "status", 50),
            ("dim_listing", self.upsert_listings, "listing_id", 50),
            ("fact_fee", self.replace_order_fees, "category", 50),
            ("dim_product", products, "product_id", 50),
            ("fact_ad_cost", self.ad_costs, "campaign_id", 50),
            ("fact_ad_cost", self.ad_costs, "campaign_name", 255),
        ]:
            for row in rows:
                if len(row[column] or "") > max_length:
                    violations[row["tenant"], table, column, "too_long"].append(
                        len(row[column])
                    )
        key_columns = ["tenant", "table_name", "column_name", "rule"]
        return [
            dict(
                zip(key_columns, key),
                violations=len(lengths),
                longest=max(lengths) or None,
            )
            for key, lengths in violations.items()
        ]

    @property
    def orphan_rows(self):
        listings = [
            dict(x, product_id=sku_to_product_id(x["sku"]))
            for x in self.upsert_listings
        ]
        listings_with_sku = [
            listing for listing in listings if listing["product_id"] is not None
        ]
        escrows = [
            dict(x, order_id=x["order_sn"]) for x in self.current("shopee_escrows")
        ]
        shipments = self.current("ml_shipments")
        result = []
        for relationship, children, parents, join_key in [
            (
                "order_customer",
                self.upsert_orders,
                self.upsert_customers,
                "customer_id",
            ),
            ("item_order", self.replace_order_items, self.upsert_orders, "order_id"),
            (
                "item_listing",
                self.replace_order_items,
                self.upsert_listings,
                "listing_id",
            ),
            (
                "listing_product",
                listings_with_sku,
                self.tables["stored_products"],
                "product_id",
            ),
            ("shipment_order", shipments, self.ml_order_headers, "run_id shipment_id"),
            ("escrow_order", escrows, self.shopee_order_headers, "run_id order_id"),
        ]:
            parents_by_key = index_by_key(parents, f"tenant {join_key}")
            for tenant_key, rows in groups(children, "tenant"):
                orphan_count = sum(
                    get_key(row, f"tenant {join_key}") not in parents_by_key
                    for row in rows
                )
                result.append(
                    dict(
                        tenant_key,
                        link=relationship,
                        children=len(rows),
                        orphans=orphan_count,
                    )
                )
        return result
