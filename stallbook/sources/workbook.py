"""Extract the SKU and cost columns as text from .xlsx files, which Spark cannot read natively.

This module is pickled by value and runs on executors, so it imports nothing from the package.
Cell values are cleaned and validated downstream in Spark.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree

import pandas as pd

CELL_SCHEMA = (
    "file_id bigint, tenant string, kind string, saved_at bigint, "
    "verdict string, row_no int, sku string, cost string"
)

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements of an XML part whose local name is `tag`."""
    get_local_name = cache(_local_name)
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if get_local_name(element.tag) == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    if len(item) == 1 and _local_name(item[0].tag) == "t":
        return item[0].text or ""
    text_elements = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(element.text or "" for element in text_elements)


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, {column number: text}) for each row of the first sheet, omitting empty cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_rel_id, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_rel_id[rel.attrib["Id"]] = part
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item) for item in _iter_elements(archive, part, "si")
                ]
        sheet_rel_ids = [
            rel_id
            for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
            for attr_name, rel_id in sheet.items()
            if attr_name.endswith("}id")
        ]
        # Match child elements by local name: a wildcard path search per cell is slower than parsing the cell.
        row_no, get_local_name, get_column_number = (
            0,
            cache(_local_name),
            cache(_column_number),
        )
        for row in _iter_elements(archive, parts_by_rel_id[sheet_rel_ids[0]], "row"):
            row_no, column, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row:
                if get_local_name(cell.tag) != "c":
                    continue
                column = (
                    get_column_number(cell.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                children = {get_local_name(child.tag): child for child in cell[::-1]}
                text = (
                    _extract_text(children["is"])
                    if "is" in children
                    else children["v"].text if "v" in children else None
                )
                if text and cell.get("t") == "s":
                    text = shared_strings[int(text)]
                if text:
                    cells[column] = text
            yield row_no, cells


def read_cost_cells(content: bytes | None, cost_header: str) -> tuple[str, list[tuple]]:
    """Return a workbook's status and, if it is 'ok', the (row number, SKU, cost) of each row below the header."""
    columns_by_header: dict[str, int] = {}
    rows = []
    try:
        for row_no, cells in iter_first_sheet_rows(content or b""):
            if row_no == 1:
                for column in sorted(cells):
                    columns_by_header.setdefault(cells[column].strip().lower(), column)
            else:
                sku, cost = cells.get(columns_by_header.get("sku")), cells.get(
                    columns_by_header.get(cost_header)
                )
                rows.append((row_no, sku, cost))
    except _CORRUPT_FILE_ERRORS:
        return "unreadable", []
    return (
        ("ok", rows)
        if {"sku", cost_header} <= columns_by_header.keys()
        else ("missing_column", [])
    )


def parse_workbook_batches(
    batches: Iterator[pd.DataFrame], flush_rows: int = 50_000
) -> Iterator[pd.DataFrame]:
    """Parse batches of workbooks into `CELL_SCHEMA` rows, for use with `mapInPandas`.

    A file with no rows produces one placeholder row with null `row_no`, `sku` and `cost`.
    """
    for batch in batches:
        metadata_pdf = batch[["file_id", "tenant", "kind", "saved_at"]]
        buffer = []
        for index, content, cost_header in batch[
            ["content", "cost_header"]
        ].itertuples():
            status, rows = read_cost_cells(content, cost_header)
            buffer.extend((index, status, *row) for row in rows or [(None, None, None)])
            if len(buffer) >= flush_rows or index == batch.index[-1]:
                rows_pdf = pd.DataFrame(
                    buffer, columns=["file", "verdict", "row_no", "sku", "cost"]
                )
                yield metadata_pdf.join(
                    rows_pdf.astype({"row_no": "Int32"}).set_index("file"), how="inner"
                )
                buffer = []
