"""Test the cleaning rules on explicit cases and against Python's numeric and date arithmetic.

All email addresses, phone numbers and malformed values are synthetic.
"""

import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import cleaning, dates
from ledgerlake.functions.keys import hash_diff, surrogate_key
from ledgerlake.functions.measures import percent_change, count_percentage
from ledgerlake.schema import SILVER_SCHEMA
from ledgerlake.silver.clean import clean_banking
from tests.support import bronze_rows, make_df, collect_rows

CASES = {
    cleaning.clean_text: {
        " Retail ": "Retail",
        "N/A": "N/A",
        "a  b\t": "a  b\t",
        " ": " ",
    },
    cleaning.clean_code: {
        " success ": "SUCCESS",
        "straße": "STRASSE",
        "café": "CAFÉ",
        "title": "TITLE",
    },
    cleaning.clean_title: {
        "united KINGDOM": "United Kingdom",
        "USA": "Usa",
        "New Vel-Marissa": "New Vel-Marissa",
        "Norvenia ": "Norvenia",
        "McKay": "Mckay",
        "VEL-MARISSA": "Vel-Marissa",
        "isle d'ORSANNE": "Isle D'orsanne",
        "'ALI (north)": "'ali (North)",
        "éSKAVIA": "Éskavia",
        "2ND st.quorin\nx": "2nd St.Quorin\nX",
        "ⓐⒷ": "ⓐⒷ",
    },
    dates.clean_timestamp: {
        "2026-04-05 09:03:07": datetime(2026, 4, 5, 9, 3, 7),
        " 2026-3-8 2:30:0 ": datetime(2026, 3, 8, 2, 30),
        "03/04/2026": datetime(2026, 3, 4),
        "13/04/2026": datetime(2026, 4, 13),
        "05-04-2026": datetime(2026, 4, 5),
        "2026-04-05": datetime(2026, 4, 5),
        "0001-01-01": datetime(1, 1, 1),
        "2026-04-05T10:00:00": None,
        "2026-04-05 10:00": None,
        "2026-04-05  10:00:00": None,
        "2026-04-05 24:00:00": None,
        "2026-04-05 23:59:60": None,
        "2026-04-05\n": None,
        "0000-01-01": None,
    },
    dates.clean_date: {
        "3/4/2026": date(2026, 3, 4),
        "29/2/2024": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "2026-02-30": None,
        "3/4/26": None,
        "2026-04-05 09:03:07": None,
        "２０２６-04-05": None,
    },
    cleaning.clean_decimal: {
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "+1e3": Decimal(1000),
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "0e400": Decimal(0),
        "1e-2147483647": Decimal(0),
        "1e2147483647": None,
        "1e" + "9" * 400: None,
        "0." + "0" * 200 + "7e201": Decimal(7),
        **dict.fromkeys(
            [
                "1,200.50",
                "$5",
                "7%",
                "NaN",
                "Infinity",
                "5\t",
                "٣",
                "1d",
                "1e",
                ".",
                "--1",
                "0x10",
            ]
        ),
    },
    cleaning.clean_number: {
        "712.0": Decimal(712),
        "649.5": Decimal(650),
        "9" * 38: Decimal("9" * 38),
        "9" * 39: None,
    },
    cleaning.clean_boolean: {
        "True": True,
        "Y": True,
        "on": True,
        "1": True,
        " no": False,
        "OFF": False,
        "1.0": None,
    },
    cleaning.clean_gender: {
        "male": "M",
        " m ": "M",
        "Female": "F",
        "other": "OTHER",
        "x": None,
    },
    cleaning.clean_email: {
        "Jo_AT_Example.com": "jo@example.com",
        "jo@example.com": "jo@example.com",
        "a_at_at_b": "a@at_b",
        "nathan": "nathan",
        "jo@example": None,
        "jo.x@example": None,
        "jo.example": None,
        "@.": "@.",
        "zoë@é.fr": "zoë@é.fr",
        "ééé.x@y": None,
        "pat": None,
    },
    cleaning.clean_phone: {
        "5550100.0": "5550100",
        "5550100": "5550100",
        "007": "007",
        "+1 555": None,
        "12.00": None,
    },
}


def apply(spark, rule, texts) -> list:
    input_df = make_df(spark, "position int, text string", list(enumerate(texts)))
    return [
        value
        for _, value in collect_rows(
            input_df.select("position", rule(F.col("text")).alias("value"))
        )
    ]


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
@pytest.mark.parametrize("ansi", [True, False])
def test_cleaning_rule_returns_expected_values(spark, configure, rule, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = CASES[rule] | {None: None, "": None, "   ": None}
    assert dict(zip(cases, apply(spark, rule, cases))) == cases


def test_strict_email_rejects_malformed_addresses(spark):
    clean_strict_email = partial(cleaning.clean_email, strict=True)
    assert apply(
        spark, clean_strict_email, ["nathan", "jo_at_example", "jo_at_example.com"]
    ) == [None, None, "jo@example.com"]


def test_date_formats_are_configurable(spark):
    parse_day_first = partial(dates.clean_date, formats=["d/M/yyyy", "d.M.yyyy"])
    assert apply(spark, parse_day_first, ["03/04/2026", "3.4.2026", "3x4x2026"]) == [
        date(2026, 4, 3),
        date(2026, 4, 3),
        None,
    ]
    with pytest.raises(ValueError, match="needs yyyy"):
        dates.clean_date(F.col("text"), formats=["MM/dd/yy"])


def rounded(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{unscaled}e-{scale}")


NUMBER_PATTERN = r"[+-]?([0-9]{1,7}\.?[0-9]{0,7}|\.[0-9]{1,7})([eE][+-]?[0-9]{1,2})?"


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=30, max_size=60)
)
def test_decimal_parsing_matches_exact_fractions(spark, texts):
    expected = [rounded(Fraction(text), 4) for text in texts]
    clean_rate = partial(cleaning.clean_decimal, precision=8, scale=4)
    assert apply(spark, clean_rate, texts) == [
        value if abs(value) < 10_000 else None for value in expected
    ]


def test_date_parsing_matches_strptime_for_all_days_and_months(spark):
    def parse_date(text: str) -> date | None:
        for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%d/%m/%Y"):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
        return None

    templates = ("{y}-{a}-{b}", "{a}/{b}/{y}", "{a:02}-{b:02}-{y}")
    texts = [
        template.format(y=y, a=a, b=b)
        for template, y, a, b in product(templates, (1900, 2024), range(33), range(33))
    ]
    assert apply(spark, dates.clean_date, texts) == [parse_date(text) for text in texts]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(max_size=12), min_size=20, max_size=40))
def test_cleaning_never_raises_or_drops_rows(spark, texts):
    bronze_df = bronze_rows(
        spark, *[dict.fromkeys(SILVER_SCHEMA.names[:45], text) for text in texts]
    )
    silver_df = clean_banking(bronze_df)
    assert silver_df.schema.simpleString() == SILVER_SCHEMA.simpleString()
    assert len(collect_rows(silver_df)) == len(texts)


def test_cleaning_options(spark):
    bronze_df = bronze_rows(
        spark,
        {
            "loan_status": " Open",
            "complaint_status": "Resolved",
            "customer_email": "nathan",
        },
    )
    columns = ("loan_status", "complaint_status", "customer_email")
    assert collect_rows(clean_banking(bronze_df), *columns) == [
        ("Open", "Resolved", "nathan")
    ]
    strict_df = clean_banking(bronze_df, fold_status_case=True, strict_email=True)
    assert collect_rows(strict_df, *columns) == [("OPEN", "RESOLVED", None)]


def test_percentages_avoid_double_rounding(spark):
    counts_df = make_df(
        spark,
        "part long, whole long",
        [(23, 160), (0, 0), (2, 3), (49_999_999_999_999, 10**18)],
    )
    percentages_df = counts_df.select(
        "part", count_percentage(F.col("part"), F.col("whole")).alias("share")
    )
    assert [percentage for _, percentage in collect_rows(percentages_df)] == [
        None,
        Decimal("66.67"),
        Decimal("14.38"),
        Decimal(0),
    ]

    pairs = [
        ("2000100.01", "2000000.01"),
        ("200.01", "200"),
        ("199.99", "200"),
        ("-30", "-10"),
        ("1e15", "0.01"),
    ]
    totals_df = make_df(
        spark,
        "now decimal(28,2), before decimal(28,2)",
        [*pairs, ("5", "0"), ("5", None)],
    )
    for current, previous, change in collect_rows(
        totals_df.withColumn("change", percent_change(F.col("now"), F.col("before")))
    ):
        assert change == (
            rounded(100 * Fraction(current - previous) / Fraction(previous), 2)
            if previous
            else None
        )


def test_surrogate_key_propagates_nulls_but_hash_diff_does_not(spark):
    input_df = make_df(spark, "a string, b string", [("x", None), ("x", "")])
    hashed_df = input_df.select(
        "b",
        surrogate_key("a", "b").alias("key"),
        hash_diff("a", "b").alias("fingerprint"),
    )
    (_, null_key, null_hash_diff), (_, key, empty_hash_diff) = collect_rows(hashed_df)
    assert null_key is None
    assert re.fullmatch("[0-9a-f]{32}", key)
    assert key == null_hash_diff == empty_hash_diff


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    timestamp = datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert collect_rows(spark.range(1).select(dates.timestamp_literal(timestamp))) == [
        (datetime(2026, 3, 8, 2, 30),)
    ]
