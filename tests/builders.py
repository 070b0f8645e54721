"""Builders for small landing-folder test data. All stores, buyers and orders in the tests are synthetic."""

import io
import json
import zipfile
from datetime import datetime, timezone
from itertools import count
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_workbook(rows: list[list], shared_strings: bool = True) -> bytes:
    """Build an .xlsx file with `rows` in its first tab, which is stored as sheet2.xml. None gives an empty cell."""
    string_table = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        string_table.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_sheet(sheet_rows):
        xml = ""
        for row_number, row in enumerate(sheet_rows, 1):
            cells = "".join(
                render_cell(f"{column}{row_number}", value)
                for column, value in zip("ABCDEF", row)
            )
            xml += f'<row r="{row_number}">{cells}</row>' if cells else ""
        return f'<worksheet xmlns="{main_ns}"><sheetData>{xml}</sheetData></worksheet>'

    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "worksheets/sheet1.xml": render_sheet(
            [["sku", "custo", "preco_custo"], ["old tab", 1, 1]]
        ),
        "worksheets/sheet2.xml": render_sheet(rows),
        "sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(string_table)}</sst>',
        "workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Now" r:id="b"/><sheet name="Old" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_ml_line_item(listing_id="L1", quantity=1, price=10, sale_fee=0, **item_fields):
    return {
        "item": {"id": listing_id, **item_fields},
        "quantity": quantity,
        "unit_price": price,
        "sale_fee": sale_fee,
    }


def make_ml_order(order_id, *line_items, created="2026-01-10T10:00:00Z", **overrides):
    return {
        "id": order_id,
        "date_created": created,
        "status": "paid",
        "order_items": list(line_items),
        **overrides,
    }


def make_shopee_order(
    order_sn, *line_items, created="2026-01-10T10:00:00", **overrides
):
    return {
        "order_sn": order_sn,
        "create_time": int(parse_utc(created).timestamp()),
        "order_status": "COMPLETED",
        "item_list": list(line_items),
        **overrides,
    }
