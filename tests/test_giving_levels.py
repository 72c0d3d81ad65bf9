"""Levels of giving against trying every way to cut a series."""

from __future__ import annotations

import math
import random
from itertools import combinations

from donorscope.plans.giving_history import giving_levels


def _best(amounts: list[float]) -> list[int]:
    def cost(start: int, end: int) -> float:
        values = [math.log1p(a) for a in amounts[start:end]]
        return sum((v - sum(values) / len(values)) ** 2 for v in values)

    cuts = []
    for changes in range(len(amounts)):
        for inner in combinations(range(1, len(amounts)), changes):
            starts = [0, *inner]
            total = sum(cost(a, b) for a, b in zip(starts, [*inner, len(amounts)])) + 10 * changes
            cuts.append((round(total, 8), changes, starts))
    return min(cuts)[2]


def test_levels_match_trying_all_cuts(spark):
    rng, donors = random.Random(4), {}
    for i in range(60):
        level = rng.choice([20, 500, 9000])
        donors[f"d{i}"] = [level := rng.choice([level, level, 0, 15, 3000]) for _ in range(rng.randrange(1, 11))]
        donors[f"d{i}"][0] = 50
    rows = [(d, a / 2, f"{2025 - len(amounts) + i}-0{half}-10") for d, amounts in donors.items() for i, a in enumerate(amounts)
            for half in (1, 2) if a] + [(None, 5.0, "2020-01-01"), ("d0", 5.0, None)]
    gifts = spark.createDataFrame(rows, "account_id string, amount double, day string").selectExpr(
        "account_id", "cast(amount AS decimal(18,2)) amount", "cast(day AS timestamp_ntz) close_date")
    expected = set()
    for donor, amounts in donors.items():
        first, starts = 2025 - len(amounts), _best(amounts)
        expected |= {(donor, first + a, first + b - 1, round(sum(amounts[a:b]) / (b - a), 6))
                     for a, b in zip(starts, [*starts[1:], len(amounts)])}
    assert {(r[0], r[1], r[2], round(r[3], 6)) for r in giving_levels(gifts, 2024).collect()} == expected
