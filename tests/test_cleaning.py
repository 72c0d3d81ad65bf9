"""Value cleansing expressions on small hand-built rows, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from donorscope.functions.cleaning import activity_category, is_church, is_closed, parse_amount, whole_year
from donorscope.functions.formatting import grouped_integer, month_name, short_dollars, shortened_id


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_church_flag_matches_whole_stripped_label(spark):
    values = [" Church ", "TEMPLE", "Church of the Open Door", None, " Church", "CHURCH\t", "",
              "religious institution ", "Household Account"]
    assert _values(spark, values, is_church) == [True, True, False, False, True, True, False, True, False]


def test_first_gift_year_truncates_and_rejects_unreadable(spark):
    values = ["2019", "2019.7", "unknown", "NaN", "", None, "2016.0", " 2020 ", "Infinity", "2016d", "2016F", "0x7E0p0", "2.016e3", "1e300"]
    assert _values(spark, values, whole_year) == [2019, 2019, None, None, None, None, 2016, 2020, None, None, None, None, 2016, None]


def test_amount_text_parsing(spark):
    values = ["Currency(11, 12)", "-5.5", "(50)", "$5", "1,234.56", None, " 250 ", "87.13", "Currency(76, 2)", "0", "1\u00a0250", "\u20037\u2028"]
    expected = ["11.12", "-5.50", "50.00", None, None, None, "250.00", "87.13", "76.20", "0.00", "1250.00", "7.00"]
    assert _values(spark, values, parse_amount) == [None if e is None else Decimal(e) for e in expected]


def test_closed_probability(spark):
    values = ["100%", "100", "100.0", "50%", "0%", None, "10%", "100d", "100f", "0x64p0", "1e2"]
    assert _values(spark, values, is_closed) == [True, True, True, False, False, False, False, False, False, False, True]


def test_activity_category_is_exact(spark):
    values = ["Unsubscribed", "unsubscribed", "Opened", None]
    assert _values(spark, values, activity_category) == ["Unsubscribed", "Others", "Others", "Others"]


def test_short_dollar_labels(spark):
    values = [Decimal(v) for v in (999, 1250, 2500000, -5000, 1_500_000_000, 0)]
    got = _values(spark, values, short_dollars, "decimal(38,2)")
    assert got == ["$999", "$1.2K", "$2.5M", "$-5000", "$1.5B", "$0"]


def test_month_names_and_labels(spark):
    assert _values(spark, [1, 9, 12, 0, 13, None], month_name, "int") == \
        ["January", "September", "December", "", "", ""]
    assert _values(spark, [12345, 0, None], grouped_integer, "bigint") == ["12,345", "0", None]
    assert _values(spark, ["001Dq000000000001Z", "short", None], shortened_id) == \
        ["001Dq0000000000...", "short", "nan"]
