"""The model of giving and dropping out, against its textbook form and simulated donors."""

from __future__ import annotations

import datetime as dt
from math import exp, lgamma, log

import numpy as np
import pytest

from donorscope.plans import lifetime_value as lv

MODEL = np.log([0.8, 400.0, 0.9, 3.0])


def _simulated(donors: int, days: int, ahead: int = 0) -> tuple[np.ndarray, ...]:
    """Made-up donors of the model: repeats, recency, age, and givings in the ``ahead`` days after."""
    rng = np.random.default_rng(3)
    r, alpha, a, b = np.exp(MODEL)
    rows = []
    for rate, chance, age in zip(rng.gamma(r, 1 / alpha, donors), rng.beta(a, b, donors), rng.integers(days // 2, days, donors)):
        now, last, repeats, later = 0.0, 0.0, 0, 0
        while (now := now + rng.exponential(1 / rate)) < age + ahead:
            repeats, last, later = (repeats + 1, now, later) if now < age else (repeats, last, later + 1)
            if rng.random() < chance:
                break
        rows.append((repeats, last, age, later))
    return tuple(np.array(c) for c in zip(*rows))


def test_likelihood_equals_the_textbook_form():
    r, alpha, a, b = np.exp(MODEL)
    for x, recency, age in [(0, 0, 0), (0, 0, 900), (1, 10, 500), (7, 800, 801), (60, 3000, 3000)]:
        def beta(p, q):
            return lgamma(p) + lgamma(q) - lgamma(p + q)
        grown = lgamma(r + x) - lgamma(r) + r * log(alpha)
        active = exp(beta(a, b + x) - beta(a, b) - (r + x) * log(alpha + age))
        gone = exp(beta(a + 1, b + x - 1) - beta(a, b) - (r + x) * log(alpha + recency)) if x else 0
        found = lv.log_likelihood(MODEL, np.array([x]), np.array([recency]), np.array([age]))
        assert found[0] == pytest.approx(grown + log(active + gone))


def test_fit_finds_the_greatest_likelihood():
    history = _simulated(20_000, 4000)[:3]

    def mean(points):
        return np.array([lv.log_likelihood(p, *history).mean() for p in points])

    found = lv.greatest(mean)
    assert found == pytest.approx(MODEL, abs=0.2)
    around = found + np.random.default_rng(1).normal(0, 0.01, (50, 4))
    assert mean(around).max() < mean([found])[0]


def test_expected_givings_come_true():
    *history, later = _simulated(60_000, 3000, 1826)
    expected = lv.expected_givings(MODEL, 1826, *history)
    for few, many in [(0, 0), (1, 1), (2, 4), (5, 1000)]:
        group = (history[0] >= few) & (history[0] <= many)
        assert expected[group].mean() == pytest.approx(later[group].mean(), abs=4 * later[group].std() / group.sum() ** 0.5)


def test_donors_of_a_table(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(f"d{i}", 10.0 + i, day - dt.timedelta(days=i * 37 % 2000 + 90 * n)) for i in range(300) for n in range(1 + i % 4)]
    rows += [("d0", 5.0, day), ("d0", 5.0, day + dt.timedelta(hours=3)), (None, 7.0, day), ("undated", 7.0, None)]
    gifts = spark.createDataFrame(rows, "account_id string, amount double, close_date timestamp_ntz")
    found = {r.account_id: r for r in lv.lifetime_value(gifts, dt.date(2024, 12, 31)).collect()}
    assert set(found) == {f"d{i}" for i in range(300)}
    assert found["d0"].givings == 1 and found["d3"].givings == 4
    assert found["d0"].expected_amount == pytest.approx(found["d0"].expected_givings * 20)
    assert lv.lifetime_value(gifts.where("false"), dt.date(2024, 12, 31)).collect() == []
