"""DuckDB SQL equivalents of the entry points, for cross-checking results on small datasets.

Each file contains one SELECT over the landing tables and other files, which it references as tables.
`{macro(expression)}` expands to one of the `READER_MACROS`. Timestamps are returned as naive UTC.
Results that require workbooks, sketches or models have no SQL equivalent.
"""

import re
from functools import cache
from importlib.resources import files

_TEXT_SQL = (
    "(CASE WHEN json_type(@) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN (@ ->> '$') END)"
)
_NUMERAL_SQL = r"regexp_extract(@ ->> '$', '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
_AMOUNT_SQL = f"TRY_CAST({_NUMERAL_SQL} AS DECIMAL(18,6))"
_EXACT_DECIMAL_SQL = f"TRY_CAST({_NUMERAL_SQL} AS DECIMAL(38,18))"
_INTEGER_SQL = f"(CASE WHEN {_EXACT_DECIMAL_SQL} = floor({_EXACT_DECIMAL_SQL}) THEN TRY_CAST({_EXACT_DECIMAL_SQL} AS BIGINT) END)"
_IS_BLANK_SQL = """CAST(@ AS VARCHAR) IN ('""', '0', '-0', '0.0', '-0.0')"""
_STRIP_SQL = r"regexp_replace(@, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
_CLEAN_SKU_SQL = rf"regexp_replace({_STRIP_SQL}, '\.0$', '')"

READER_MACROS = {
    "text": _TEXT_SQL,
    "amount": _AMOUNT_SQL,
    "whole": _INTEGER_SQL,
    "filled_text": f"(CASE WHEN NOT {_IS_BLANK_SQL} THEN {_TEXT_SQL} END)",
    "filled_amount": f"(CASE WHEN NOT {_IS_BLANK_SQL} THEN {_AMOUNT_SQL} END)",
    "filled_whole": f"(CASE WHEN NOT {_IS_BLANK_SQL} THEN {_INTEGER_SQL} END)",
    "elements": "json_extract(@, '$[*]')",
    "strip": _STRIP_SQL,
    "product_sku": f"(CASE WHEN lower({_CLEAN_SKU_SQL}) NOT IN ('', 'nan') THEN {_CLEAN_SKU_SQL} END)",
    "date": r"TRY_CAST(regexp_extract(@, '^\d{4}-\d{2}-\d{2}$') AS DATE)",
    "epoch": "(CASE WHEN @ BETWEEN -62135596800 AND 253402300799 THEN epoch_ms(@ * 1000) END)",
    "utc": "make_timestamp(epoch_us(@))",
    "month": "CAST(date_trunc('month', @) AS DATE)",
    "exported": "TRY_CAST(CAST(@ AS VARCHAR) AS DECIMAL(18,2))",
    "money": "CAST(round(@, 2) AS DECIMAL(18,2))",
    "money_sum": "CAST(round(coalesce(sum(@), 0), 2) AS DECIMAL(18,2))",
}


@cache
def _load_sql_files() -> dict[str, str]:
    sql_paths = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of a SQL file in topological order."""
    table_refs = re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
    chains = (
        [*_resolve_dependencies(ref), ref]
        for ref in table_refs
        if ref in _load_sql_files()
    )
    return list(dict.fromkeys(dependency for chain in chains for dependency in chain))


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named entry point."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    query = (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
    return re.sub(
        r"\{(\w+)\((.*?)\)\}",
        lambda match: READER_MACROS[match[1]].replace("@", f"({match[2]})"),
        query,
    )
