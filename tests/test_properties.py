"""Property checks: cleansing expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from donorscope.functions.cleaning import is_church, parse_amount, whole_year

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def amount_rule(text):
    if text is None:
        return None
    cleaned = re.sub(r"[^\W\d_]|[()]|\s", "", text).replace(",", ".")
    if not PLAIN.fullmatch(cleaned):
        return None
    try:
        value = Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,()+- $Cury\t", max_size=12),
    st.builds(lambda a, b: f"Currency({a}, {b})", st.integers(0, 99999), st.integers(0, 99)),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(money_text, min_size=1, max_size=40))
def test_amount_parsing_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_amount(F.col("v"))).collect()]
    assert got == [amount_rule(v) for v in values]


year_text = st.one_of(st.none(), st.sampled_from(["unknown", "NaN", "", "Infinity", "-Infinity"]),
                      st.floats(min_value=1900, max_value=2100, allow_nan=False).map(lambda f: f"{f:.1f}"),
                      st.integers(1900, 2100).map(str))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(year_text, min_size=1, max_size=30))
def test_year_reading_truncates_finite_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_year(F.col("v"))).collect()]

    def rule(text):
        try:
            value = float(text)
        except (TypeError, ValueError):
            return None
        return int(value) if value == value and abs(value) != float("inf") else None
    assert got == [rule(v) for v in values]


labels = st.one_of(st.none(), st.sampled_from(["Church", "temple", "Religious Institution", "Church of X",
                                                "Household", ""]))
padding = st.sampled_from(["", " ", "\t", " ", "   "])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(padding, labels, padding), min_size=1, max_size=30))
def test_church_flag_ignores_case_and_padding(spark, parts):
    values = [None if label is None else f"{a}{label}{b}" for a, label, b in parts]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_church(F.col("v"))).collect()]
    want = [v is not None and v.strip().lower() in ("church", "temple", "religious institution") for v in values]
    assert got == want
