"""Reference implementations of cost file parsing and the product dimension."""

import io
import re
import zipfile
from functools import cached_property
from xml.dom import minidom

from tests.brute_force.values import (
    parse_amount,
    round_to_cents,
    clean_sku,
    distinct,
    group_rows,
    groups,
    index_by_key,
    get_key,
    sort_rows,
    parse_json,
    select_columns,
    sku_to_product_id,
    text,
)


def _get_inner_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _parse_sheet_records(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(path, tag):
        return minidom.parseString(archive.read(f"xl/{path}")).getElementsByTagName(tag)

    relationships = {
        x.getAttribute("Id"): x
        for x in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = relationships[
        read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = (
        read_elements("sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    cells_by_row = {}
    for cell in read_elements(sheet_path, "c"):
        column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        value = _get_inner_text(cell, "v") + _get_inner_text(cell, "t")
        if cell.getAttribute("t") == "s":
            value = _get_inner_text(shared_strings[int(value)], "t")
        cells_by_row.setdefault(int(row_no), {})[len(column), column] = value or None
    header = sorted(cells_by_row.pop(1, {}).items(), reverse=True)
    columns = {name.strip().lower(): column for column, name in header if name}
    return columns, {
        row_no: {name: cells.get(column) for name, column in columns.items()}
        for row_no, cells in cells_by_row.items()
    }


def _parse_json_records(content):
    objects = parse_json(content.decode())
    if not isinstance(objects, list):
        raise ValueError("not a list")
    records = [
        {key.strip().lower(): value for key, value in reversed(x.items())}
        for x in objects
    ]
    return {name for record in records for name in record}, dict(enumerate(records, 1))


def _parse_cost_file(file):
    is_json = file["kind"] == "json"
    try:
        columns, records = (_parse_json_records if is_json else _parse_sheet_records)(
            file["content"]
        )
    except Exception:
        return "unreadable", []
    cost_column = "custo" if file["kind"] == "sheet" else "preco_custo"
    if "sku" not in columns or cost_column not in columns:
        return "missing_column", []
    rows = []
    for row_no, record in records.items():
        sku = clean_sku(text(record.get("sku")))
        raw_cost = record.get(cost_column)
        cost = parse_amount(
            raw_cost if is_json else (raw_cost or "").strip().replace(",", ".")
        )
        if cost is not None and sku not in (None, "nan"):
            file_metadata = select_columns(file, "file_id tenant kind saved_at")
            rows.append(
                dict(
                    file_metadata,
                    row_no=row_no,
                    sku=sku,
                    cost=cost,
                    source=file["kind"],
                )
            )
    return "ok", rows


class ExpectedProducts:
    @cached_property
    def check_cost_files(self):
        files = [
            dict(file)
            for file in sort_rows(self.tables["cost_files"], "saved_at file_id")
        ]
        latest = index_by_key(files, "tenant kind")
        for file in files:
            file["verdict"], file["rows"] = _parse_cost_file(file)
            file["is_latest"] = latest[get_key(file, "tenant kind")] is file
        return files

    def cost_rows(self, *kinds, latest_only=False):
        return [
            row
            for file in self.check_cost_files
            if file["kind"] in kinds and (file["is_latest"] or not latest_only)
            for row in file["rows"]
        ]

    @property
    def scan_cost_sheets(self):
        return self.cost_rows("sheet", "bulk")

    @property
    def scan_cost_json(self):
        return self.cost_rows("json")

    @property
    def merge_cost_sources(self):
        rows = self.cost_rows("sheet", latest_only=True) + self.cost_rows(
            "json", latest_only=True
        )
        return list(index_by_key(rows, "tenant sku").values())

    @cached_property
    def consolidate_products(self):
        listings = index_by_key(
            self.flatten_order_lines, "tenant run_id channel_id listing_id"
        ).values()
        product_listings = [
            dict(listing, product_id=sku_to_product_id(listing["sku"]))
            for listing in listings
        ]
        return [
            dict(
                key,
                description=max(row["title"] for row in rows),
                listings=len(rows),
                channels=distinct(rows, "channel_id"),
            )
            for key, rows in groups(product_listings, "tenant run_id product_id")
            if key["product_id"] is not None
        ]

    @property
    def enrich_product_costs(self):
        costs = group_rows(self.cost_rows("sheet", latest_only=True), "tenant sku")
        return [
            dict(
                product, row_no=match["row_no"], unit_cost=round_to_cents(match["cost"])
            )
            for product in self.tables["stored_products"]
            for match in costs[product["tenant"], clean_sku(product["sku"])]
            or [{"row_no": 0, "cost": product["unit_cost"]}]
        ]

    @cached_property
    def refresh_products(self):
        stored_products = [
            dict(row, cost_source="stored") for row in self.tables["stored_products"]
        ]
        products = index_by_key(stored_products, "tenant product_id")
        for sold_product in sort_rows(self.consolidate_products, "run_id"):
            new_product = dict(sold_product, unit_cost=0, cost_source="default")
            product = products.setdefault(
                get_key(sold_product, "tenant product_id"), new_product
            )
            product.update(
                sku=sold_product["product_id"], description=sold_product["description"]
            )
        costs = index_by_key(self.merge_cost_sources, "tenant sku")
        for product in products.values():
            if match := costs.get(get_key(product, "tenant sku")):
                product.update(
                    unit_cost=round_to_cents(match["cost"]), cost_source=match["source"]
                )
        return list(products.values())

    def costs_after_passes(self, *cutoffs):
        """Return the stored products after applying the latest cost files saved before each cutoff, in order."""
        products = [
            dict(row, cost_source="stored", last_pass=None)
            for row in self.tables["stored_products"]
        ]
        by_sku = group_rows(products, "tenant sku")
        for pass_no, cutoff in enumerate(cutoffs, 1):
            latest = index_by_key(
                [file for file in self.check_cost_files if file["saved_at"] < cutoff],
                "tenant kind",
            )
            for kind in ("sheet", "json"):
                for row in (
                    row
                    for file in latest.values()
                    if file["kind"] == kind
                    for row in file["rows"]
                ):
                    for product in by_sku[get_key(row, "tenant sku")]:
                        product.update(
                            unit_cost=round_to_cents(row["cost"]),
                            cost_source=kind,
                            last_pass=pass_no,
                        )
        return products

    @property
    def bulk_cost_update(self):
        stored_products = self.tables["stored_products"]
        products = [
            dict(row, old_cost=row["unit_cost"], file_id=None)
            for row in stored_products
        ]
        by_sku = group_rows(products, "tenant sku")
        for row in self.cost_rows("bulk"):
            for product in by_sku[get_key(row, "tenant sku")]:
                product.update(
                    unit_cost=round_to_cents(row["cost"]), file_id=row["file_id"]
                )
        return products
