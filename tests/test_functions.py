from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, parse_json

from stallbook.functions import dates, money, text
from stallbook.functions import loose_json as js
from tests.builders import parse_utc
from tests.helpers import collect_dicts


def assert_cases(spark, function, cases: dict, data_type="string"):
    """Assert that `function` maps each key of `cases` (an argument or tuple of arguments) to its value."""
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    column_names = [f"arg{index}" for index in range(len(arguments[0]))]
    df = spark.createDataFrame(
        arguments, ", ".join(f"{name} {data_type}" for name in column_names)
    )
    rows = collect_dicts(df.select(function(*map(col, column_names)).alias("result")))
    assert dict(zip(cases, (row["result"] for row in rows))) == cases


def assert_json_cases(spark, function, cases: dict):
    assert_cases(spark, lambda *values: function(*map(parse_json, values)), cases)


def test_clean_sku_trims_whitespace_and_drops_one_float_suffix(spark):
    cases = {
        "1010003.0": "1010003",
        "  ABC ": "ABC",
        "\tXYZ\n": "XYZ",
        "\xa0999.0\u2003": "999",
        "PROD.5.X": "PROD.5.X",
        "1.0.0": "1.0",
        "10.00": "10.00",
        "007": "007",
        None: None,
    }
    assert_cases(spark, text.clean_sku, cases)


def test_valid_product_sku_returns_null_for_blank_or_nan(spark):
    assert_cases(
        spark,
        text.valid_product_sku,
        {"": None, " NaN ": None, ".0": None, "nano": "nano"},
    )


def test_cut_truncates_by_code_points(spark):
    cases = {"abcdefgh": "abc", None: "", "ab": "ab", "😀😀😀😀": "😀😀😀"}
    assert_cases(spark, lambda value: text.cut(value, 3), cases)


def test_words_are_distinct_and_lower_case(spark):
    assert_cases(
        spark, text.words, {" Azul\xa0azul  CANECA\n": ["azul", "caneca"], " ": []}
    )


def test_parse_strict_date(spark):
    invalid = [
        "2026-02-30",
        "2026-2-3",
        "2026-03",
        " 2026-02-03",
        "2026-02-03\n",
        "0000-01-01",
        "",
    ]
    assert_cases(
        spark,
        dates.parse_strict_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_iso_timestamp(spark):
    cases = {
        "2026-04-20T23:30:00.000-04:00": parse_utc("2026-04-21T03:30"),
        "2026-04-20T10:00:00.000-00:00": parse_utc("2026-04-20T10:00"),
        "2026-04-20T10:00:00.123456Z": parse_utc("2026-04-20T10:00:00.123456"),
        "2026-04-20T10:00:00": parse_utc("2026-04-20T10:00"),
        "2026-04-20": parse_utc("2026-04-20"),
        # The session time zone has a daylight saving transition within these hours.
        "2026-04-04T23:00:00+20:00": parse_utc("2026-04-04T03:00"),
        "2026-04-20Z": None,
        "2026-04-20T10:00": None,
        "2026-04-20T10:00:61": None,
        "0001-01-01T00:00:00+00:01": None,
    }
    assert_cases(spark, dates.parse_iso_timestamp, cases)


def test_epoch_seconds_convert_to_utc_date(spark):
    cases = {1714000000: date(2024, 4, 24), -1: date(1969, 12, 31), 1714000000000: None}
    assert_cases(
        spark,
        lambda seconds: dates.utc_day(dates.epoch_to_timestamp(seconds)),
        cases,
        "bigint",
    )


def test_format_api_timestamp_truncates_fractional_seconds(spark):
    cases = {
        parse_utc("2026-04-20T23:59:59.999999"): "2026-04-20T23:59:59.000-00:00",
        None: None,
    }
    assert_cases(spark, dates.format_api_timestamp, cases, "timestamp")


def test_money_rounds_half_away_from_zero(spark):
    cases = {"1.005": "1.01", "-1.005": "-1.01", "0.004999": "0"}
    assert_cases(
        spark,
        money.to_money,
        {Decimal(a): Decimal(b) for a, b in cases.items()},
        money.AMOUNT_TYPE,
    )


def test_floor_divide_is_exact(spark):
    cases = {(7, 2): 3, (-7, 2): -4, (-8, 2): -4, (10**18 - 1, 10**18): 0}
    assert_cases(spark, money.floor_divide, cases, "bigint")


def test_proportional_share(spark):
    cases = {
        ("1", "1", "3"): "0.33",
        ("0.01", "1", "2"): "0.01",
        ("-0.01", "1", "2"): "-0.01",
    }
    decimal_cases = {
        tuple(map(Decimal, arguments)): Decimal(share)
        for arguments, share in cases.items()
    }
    assert_cases(spark, money.proportional_share, decimal_cases, money.MONEY_TYPE)


def test_json_text_accepts_only_strings_and_integers(spark):
    large_integer = "123456789012345678901234"
    invalid_cases = dict.fromkeys(["12.0", "1e2", "true", "null", "[]", None])
    assert_json_cases(
        spark,
        js.text,
        {'"a"': "a", "12345": "12345", large_integer: large_integer, **invalid_cases},
    )


def test_json_amount_accepts_numbers_and_numeric_strings(spark):
    cases = {"1.5": Decimal("1.5"), '"-1.5e1"': -15, "0.0000005": Decimal("0.000001")}
    invalid = ['"1,5"', '" 1"', '"NaN"', "true", "1e12", "1e400", '"1e-99999999"']
    assert_json_cases(spark, js.amount, cases | dict.fromkeys(invalid))


def test_json_integer_preserves_64_bit_precision(spark):
    cases = {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        '"2.0"': 2,
        "1.7e9": 1_700_000_000,
    }
    assert_json_cases(spark, js.integer, {**cases, "2.5": None})


def test_numeric_zero_is_blank_but_string_zero_is_not(spark):
    cases = {
        None: None,
        "null": None,
        "0": None,
        "0.0": None,
        '""': None,
        '"0"': 0,
        "3": 3,
    }
    assert_json_cases(spark, js.non_blank_integer, cases)


def test_first_present_uses_first_existing_key_even_if_null(spark):
    cases = {("0", "9"): 0, ("null", "9"): None, (None, "9"): 9, (None, None): -1}
    assert_json_cases(
        spark, lambda *values: js.first_present(js.integer, list(values), -1), cases
    )
