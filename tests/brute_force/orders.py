"""Reference implementations of per-run order snapshots and the order tables built by loading runs sequentially."""

from collections import Counter
from functools import cached_property
from itertools import groupby, pairwise

from tests.brute_force.responses import ExpectedResponses
from tests.brute_force.values import (
    MISSING,
    parse_amount,
    round_to_cents,
    distinct,
    list_or_empty,
    parse_epoch_seconds,
    parse_or_default,
    first,
    get,
    group_rows,
    groups,
    index_by_key,
    parse_iso_timestamp,
    get_key,
    sort_rows,
    select_columns,
    sku_to_product_id,
    text,
    to_date,
    total,
    parse_integer,
)

ORDER_SNAPSHOT_KEY = "tenant run_id channel_id order_id"
LOAD_SORT_COLUMNS = "run_id channel_id fetch_seq position"
DEFAULT_CUSTOMER_NAME = "CLIENTE NÃO INFORMADO"
SHOPEE_FEE_CATEGORIES = {
    "commission_fee": "COMISSAO",
    "seller_transaction_fee": "TAXA_TRANSACAO",
    "service_fee": "TAXA_SERVICO",
    "actual_shipping_fee": "FRETE",
    "fbs_fee": "CUSTO_FULL",
    "order_ams_commission_fee": "AFILIADOS",
}


def _parse_line_item(listing_id, quantity, price, sku, title, listing_type):
    return {
        "listing_id": parse_or_default(text, listing_id),
        "quantity": parse_or_default(parse_integer, quantity, 1),
        "unit_price": parse_or_default(parse_amount, price, 0),
        "sku": parse_or_default(text, sku, "")[:100],
        "title": parse_or_default(text, title, "")[:255],
        "listing_type": parse_or_default(text, listing_type, "")[:50],
    }


def _parse_buyer_and_status(buyer_id, nickname, status):
    return {
        "customer_id": parse_or_default(parse_integer, buyer_id, 0),
        "nickname": parse_or_default(text, nickname, DEFAULT_CUSTOMER_NAME)[:100],
        "full_name": "",
        "status": "" if status is MISSING else text(status),
    }


def _get_shipping_cost(shipment):
    list_cost = parse_or_default(
        parse_amount, get(shipment, "document", "shipping_option", "list_cost"), 0
    )
    return (
        list_cost
        if list_cost > 0
        else parse_or_default(parse_amount, get(shipment, "document", "base_cost"), 0)
    )


def _parse_ml_order(row, shipments):
    raw = row["raw"]
    shipment_id = parse_or_default(text, get(raw, "shipping", "id"))
    shipment = shipments.get((row["tenant"], row["run_id"], shipment_id))
    shipping_cost = _get_shipping_cost(shipment)
    lines = list_or_empty(get(raw, "order_items"))
    shipping_fees, other_fees = 0, Counter()
    for fee in list_or_empty(get(raw, "fee_details")):
        fee_type = parse_or_default(text, get(fee, "type"), "OUTROS")
        amount = parse_or_default(parse_amount, get(fee, "amount"), 0)
        if fee_type in ("shipping_fee", "shipping_cost"):
            shipping_fees += amount
        else:
            other_fees[fee_type.upper()] += amount
    commission = sum(
        parse_or_default(parse_amount, get(line, "sale_fee"), 0) for line in lines
    )
    return {
        **_parse_buyer_and_status(
            get(raw, "buyer", "id"), get(raw, "buyer", "nickname"), get(raw, "status")
        ),
        "goods_amount": round_to_cents(
            parse_or_default(parse_amount, get(raw, "total_amount"), 0)
        ),
        "paid_amount": round_to_cents(
            parse_or_default(parse_amount, get(raw, "paid_amount"), 0)
        ),
        "origin": "MERCADO LIVRE",
        "shipment_id": shipment_id,
        "found": shipment is not None,
        "shipping_cost": shipping_cost,
        "lines": [
            _parse_line_item(
                get(line, "item", "id"),
                get(line, "quantity"),
                get(line, "unit_price"),
                *(
                    get(line, "item", key)
                    for key in ("seller_sku", "title", "listing_type_id")
                ),
            )
            for line in lines
        ],
        "charges": {
            "COMISSAO": commission,
            "FRETE": max(shipping_fees, shipping_cost),
            **other_fees,
        },
        "fee_prefix": "ML",
        "fee_date": to_date(raw["date_created"].strip()[:10]),
    }


def _get_buyer_total(settlement):
    sections = ("buyer_payment_info", "order_income")
    return first(
        *(
            parse_or_default(
                parse_amount, get(settlement, section, "buyer_total_amount")
            )
            for section in sections
        )
    )


def _parse_shopee_order(row, escrows):
    raw = row["raw"]
    settlement = get(
        escrows.get(get_key(row, "tenant run_id order_id")), "document", "response"
    )
    item_keys = "item_id model_quantity_purchased model_discounted_price item_sku item_name".split()
    lines = [
        _parse_line_item(*(get(line, key) for key in item_keys), "")
        for line in list_or_empty(get(raw, "item_list"))
    ]
    paid_amount = first(
        _get_buyer_total(settlement),
        parse_or_default(parse_amount, get(raw, "total_amount"), 0),
    )
    buyer_and_status = (
        get(raw, key) for key in ("buyer_user_id", "buyer_username", "order_status")
    )
    return {
        **_parse_buyer_and_status(*buyer_and_status),
        "goods_amount": round_to_cents(
            sum(line["quantity"] * line["unit_price"] for line in lines)
        ),
        "paid_amount": round_to_cents(paid_amount),
        "origin": "SHOPEE",
        "lines": lines,
        "charges": {
            category: parse_amount(get(settlement, "order_income", key))
            for key, category in SHOPEE_FEE_CATEGORIES.items()
        },
        "fee_prefix": "SHP",
        "fee_date": row["created_at"].date(),
    }


class OrderTables:
    """In-memory customer, listing, order, item and fee tables, upserted one order at a time."""

    def __init__(self, orders=()):
        self.customers = {}
        self.listings = {}
        self.orders = {}
        self.children = {}
        self.load(orders)

    def load(self, orders):
        for order in sort_rows(orders, LOAD_SORT_COLUMNS):
            key = get_key(order, "tenant order_id")
            self.customers[get_key(order, "tenant customer_id")] = order
            for line in order["lines"]:
                stored = self.listings.setdefault(
                    get_key(line, "tenant listing_id"), dict(line)
                )
                stored.update(select_columns(line, "sku title listing_type"))
            stored = self.orders.setdefault(key, dict(order))
            stored.update(select_columns(order, "status paid_amount origin items fees"))
            stored["last_run_id"] = order["run_id"]

    def rows(self, child_table):
        return [row for order in self.orders.values() for row in order[child_table]]

    def summaries(self):
        return [
            dict(
                order,
                nickname=self.customers[get_key(order, "tenant customer_id")][
                    "nickname"
                ],
                item_rows=len(order["items"]),
                units=total(order["items"], "quantity"),
                items_amount=total(order["items"], "revenue"),
                fee_amount=total(order["fees"], "amount"),
            )
            for order in self.orders.values()
        ]


class ExpectedOrders(ExpectedResponses):
    @cached_property
    def scan_order_payloads(self):
        rows = []
        for page in self.current("ml_order_pages") + self.current(
            "shopee_order_pages", "order_detail"
        ):
            is_ml = page["feed"] == "ml_order_pages"
            path = ["results"] if is_ml else ["response", "order_list"]
            for position, raw in enumerate(list_or_empty(get(page["document"], *path))):
                order_id = parse_or_default(
                    text, get(raw, "id" if is_ml else "order_sn")
                )
                if is_ml:
                    created_at = parse_iso_timestamp(text(get(raw, "date_created")))
                else:
                    created_at = parse_epoch_seconds(
                        parse_or_default(parse_integer, get(raw, "create_time"))
                    )
                row = dict(
                    select_columns(page, "tenant run_id fetch_seq"),
                    position=position,
                    raw=raw,
                )
                row.update(
                    channel_id=1 if is_ml else 2,
                    order_id=order_id,
                    created_at=created_at,
                )
                row["outcome"] = (
                    "no_id"
                    if order_id is None
                    else "repeat" if created_at else "bad_time"
                )
                rows.append(row)
        for row in index_by_key(
            [row for row in rows if row["outcome"] == "repeat"], ORDER_SNAPSHOT_KEY
        ).values():
            row["outcome"] = "kept"
        return rows

    @cached_property
    def sightings(self):
        shipments = index_by_key(
            self.current("ml_shipments"), "tenant run_id shipment_id"
        )
        escrows = index_by_key(self.current("shopee_escrows"), "tenant run_id order_sn")
        result = []
        for row in sort_rows(self.scan_order_payloads, LOAD_SORT_COLUMNS):
            if row["outcome"] != "kept":
                continue
            parsed = (
                _parse_ml_order(row, shipments)
                if row["channel_id"] == 1
                else _parse_shopee_order(row, escrows)
            )
            order, parent_fields = {**row, **parsed}, select_columns(
                row, f"{ORDER_SNAPSHOT_KEY} fetch_seq position"
            )
            numbered_lines = [
                dict(parent_fields, line_no=line_no, **line)
                for line_no, line in enumerate(order["lines"])
            ]
            order["lines"] = [
                line for line in numbered_lines if line["listing_id"] is not None
            ]
            order["items"] = []
            for item, lines in groups(
                order["lines"], f"{ORDER_SNAPSHOT_KEY} listing_id"
            ):
                units = total(lines, "quantity")
                price = round_to_cents(max(x["unit_price"] for x in lines))
                item.update(quantity=units, unit_price=price, revenue=units * price)
                order["items"].append(item)
            prefix = f"{order['fee_prefix']}-{order['order_id']}-"
            parent_fields["fee_date"] = order["fee_date"]
            order["fees"] = [
                dict(
                    parent_fields,
                    category=category,
                    fee_id=prefix + category,
                    amount=round_to_cents(amount),
                )
                for category, amount in order["charges"].items()
                if amount
            ]
            result.append(order)
        return result

    @property
    def ml_order_headers(self):
        return [order for order in self.sightings if order["channel_id"] == 1]

    ml_shipping_costs = ml_order_headers

    @property
    def shopee_order_headers(self):
        return [order for order in self.sightings if order["channel_id"] == 2]

    @cached_property
    def flatten_order_lines(self):
        return [line for order in self.sightings for line in order["lines"]]

    @property
    def ml_fee_ledger(self):
        return [fee for order in self.ml_order_headers for fee in order["fees"]]

    @property
    def shopee_fee_ledger(self):
        return [fee for order in self.shopee_order_headers for fee in order["fees"]]

    @property
    def consolidate_items(self):
        return [item for order in self.sightings for item in order["items"]]

    @property
    def scan_ml_shipments(self):
        return [
            dict(x, shipping_cost=_get_shipping_cost(x))
            for x in self.current("ml_shipments")
        ]

    @property
    def scan_shopee_escrow(self):
        result = []
        for row in self.current("shopee_escrows"):
            settlement = get(row["document"], "response")
            fees = {
                key: parse_amount(get(settlement, "order_income", key))
                for key in SHOPEE_FEE_CATEGORIES
            }
            fees["buyer_total"] = _get_buyer_total(settlement)
            result.append(dict(row, order_id=row["order_sn"], **fees))
        return result

    @property
    def scan_shopee_order_ids(self):
        order_id_counts = Counter(
            (
                page["tenant"],
                page["run_id"],
                parse_or_default(text, get(entry, "order_sn")),
            )
            for page in self.current("shopee_order_pages", "order_list")
            for entry in list_or_empty(get(page["document"], "response", "order_list"))
        )
        return [
            {
                "tenant": tenant,
                "run_id": run_id,
                "order_id": order_id,
                "times_listed": count,
            }
            for (tenant, run_id, order_id), count in order_id_counts.items()
            if order_id is not None
        ]

    @property
    def shopee_detail_gaps(self):
        headers_by_order = group_rows(self.shopee_order_headers, "tenant order_id")
        payloads = index_by_key(self.scan_order_payloads, ORDER_SNAPSHOT_KEY)
        result = []
        for row in self.scan_shopee_order_ids:
            tenant, run_id, order_id = get_key(row, "tenant run_id order_id")
            loaded_runs = [
                order["run_id"] for order in headers_by_order[tenant, order_id]
            ]
            if run_id not in loaded_runs:
                row["reason"] = (
                    "bad_time"
                    if (tenant, run_id, 2, order_id) in payloads
                    else "no_detail"
                )
                row["recovered_run_id"] = min(
                    (run for run in loaded_runs if run > run_id), default=None
                )
                result.append(
                    dict(row, loaded_before=any(run < run_id for run in loaded_runs))
                )
        return result

    @property
    def load_counts(self):
        orders_by_batch = group_rows(self.sightings, "tenant run_id channel_id")
        result = []
        for key, rows in groups(self.scan_order_payloads, "tenant run_id channel_id"):
            orders, outcome_counts = orders_by_batch[tuple(key.values())], Counter(
                row["outcome"] for row in rows
            )
            lines = [line for order in orders for line in order["lines"]]
            key.update(
                payloads=len(rows),
                order_rows=outcome_counts["kept"],
                repeats=outcome_counts["repeat"],
                rejected=outcome_counts["no_id"] + outcome_counts["bad_time"],
                item_rows=distinct(lines, "order_id listing_id"),
                listing_rows=distinct(lines, "listing_id"),
                fee_rows=sum(len(order["fees"]) for order in orders),
                customer_rows=distinct(orders, "customer_id"),
            )
            result.append(key)
        return result

    @cached_property
    def loaded(self):
        return OrderTables(self.sightings)

    @property
    def upsert_customers(self):
        return list(self.loaded.customers.values())

    @property
    def upsert_listings(self):
        return list(self.loaded.listings.values())

    @cached_property
    def upsert_orders(self):
        return self.loaded.summaries()

    @property
    def replace_order_items(self):
        return self.loaded.rows("items")

    @property
    def replace_order_fees(self):
        return self.loaded.rows("fees")

    @property
    def load_ml_orders(self):
        return OrderTables(self.ml_order_headers).summaries()

    @property
    def load_shopee_orders(self):
        return OrderTables(self.shopee_order_headers).summaries()

    @property
    def order_status_history(self):
        runs = index_by_key(self.resolve_run_periods, "tenant run_id")
        result = []
        for key, headers in groups(self.sightings, "tenant channel_id order_id"):
            versions = []
            for status, snapshots in groupby(headers, lambda header: header["status"]):
                snapshots = list(snapshots)
                started_at = runs.get(get_key(snapshots[0], "tenant run_id"), {}).get(
                    "started_at"
                )
                if versions:
                    versions[-1].update(valid_to=started_at, is_current=False)
                row = dict(
                    key,
                    version=len(versions) + 1,
                    status=status,
                    runs_seen=len(snapshots),
                )
                versions.append(
                    dict(row, valid_from=started_at, valid_to=None, is_current=True)
                )
            result += versions
        return result

    @property
    def listing_sku_history(self):
        latest_lines = index_by_key(
            self.flatten_order_lines, "tenant listing_id run_id"
        ).values()
        result = []
        for key, lines in groups(latest_lines, "tenant listing_id"):
            valid_lines = [
                line for line in lines if sku_to_product_id(line["sku"]) is not None
            ]
            previous_sku = None
            sku_groups = groupby(
                valid_lines, lambda line: sku_to_product_id(line["sku"])
            )
            for version, (sku, sku_lines) in enumerate(sku_groups, 1):
                run_ids = [line["run_id"] for line in sku_lines]
                row = dict(key, version=version, sku=sku, previous_sku=previous_sku)
                result.append(
                    dict(row, first_run_id=run_ids[0], last_run_id=run_ids[-1])
                )
                previous_sku = sku
        return result

    @property
    def fee_restatements(self):
        result = []
        for key, orders in groups(self.sightings, "tenant channel_id order_id"):
            for previous, current in pairwise(orders):
                old_fees = {fee["category"]: fee["amount"] for fee in previous["fees"]}
                new_fees = {fee["category"]: fee["amount"] for fee in current["fees"]}
                for category in old_fees | new_fees:
                    old_amount = old_fees.get(category)
                    new_amount = new_fees.get(category)
                    if old_amount != new_amount:
                        row = dict(
                            key,
                            run_id=current["run_id"],
                            previous_run_id=previous["run_id"],
                        )
                        row.update(
                            category=category,
                            old_amount=old_amount,
                            new_amount=new_amount,
                        )
                        change_type = (
                            "added"
                            if old_amount is None
                            else "removed" if new_amount is None else "changed"
                        )
                        result.append(
                            dict(
                                row,
                                change=change_type,
                                delta=(new_amount or 0) - (old_amount or 0),
                            )
                        )
        return result
