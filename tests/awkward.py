"""Randomized test inputs with a high rate of edge cases and malformed values.

All data is synthetic, and many values are deliberately corrupted. IDs are drawn from small pools so
that they collide across runs, stores and channels.
"""

import json
import math
import random
from datetime import date

from tests.builders import parse_utc

MALFORMED_VALUES = [
    None,
    "",
    " ",
    0,
    "0",
    0.0,
    "0.00",
    True,
    False,
    [],
    [1],
    {},
    {"a": 1},
    "abc",
    " 5",
    "1,5",
]
EDGE_CASE_NUMBERS = [
    2.5,
    3.0,
    "2.0",
    "+4",
    -3,
    "1e1",
    1e-07,
    "0.0000005",
    1.005,
    -0.004,
    1e30,
    "NaN",
]
SKUS = [
    "A",
    "a",
    " A ",
    "A.0",
    "B",
    "C",
    "D",
    "E",
    "7",
    7,
    "7.0.0",
    "007",
    "nan",
    "NaN",
    "S" * 120,
]
WORDS = ["Caneca", "caneca", "azul", "grande", "de", "louça", "İpek", "300ml", "😀"]
TIMESTAMPS = [
    "2026-03-15T23:59:59Z",
    "2026-03-15T23:59:59.000001Z",
    "2025-12-14T21:00:00-03:00",
    "2026-01-31T23:30:00.5-04:00",
    "\t2026-02-01\n",
    "2026-02-01T10:00:00+22:15",
    "2026-02-30",
    "2026-03",
    "2026-02-01 10:00:00",
    "2026-02-01T24:30:00",
    "2026-02-01T10:00:00.1234567",
    "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:00:00-05:00",
]
PERIOD_CHOICES = [
    None,
    "",
    " 45 ",
    "0150",
    "120",
    "12345",
    "٣",
    "7,5",
    "2025-12-01 , 2026-03-31",
    "2026-01-01,2026-01-30",
    "2026-02-20,2026-02-10",
    "2026-02-30,2026-03-01",
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    '{"results":[',
    "{} {}",
    "[]]",
    "5",
    '"x"',
    '{"error":"denied"}',
]
CHARGE_LABELS = [
    "Return to storage",
    "Devolución",
    "DEVOLUÇÃO",
    " Coleta ",
    "Tarifa",
    "tarifa ",
    "Afiliados",
]
