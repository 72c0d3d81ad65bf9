"""How often and how much each donor will give, from a model of giving and dropping out.

Until dropping out, a donor gives at random at a rate of its own; after each giving but the first it drops out with a
chance of its own. Rates are gamma-distributed over donors (shape r, scale 1 / alpha) and chances beta-distributed (a, b).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.session import checkpoint_root

HISTORY = ("repeats", "recency", "age")
START = np.log([1.0, 1000.0, 1.0, 5.0])
STEP = 1e-3  # distance of the points from which slopes are read
LARGEST = 15.0  # of a parameter's logarithm
PASSES = 60
NODES = 64


def log_likelihood(parameters: np.ndarray, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Per donor, for the logarithms of (r, alpha, a, b): givings after the first, days from first to last, days since the first."""
    r, alpha, a, b = np.exp(parameters)
    i = np.arange(repeats.max(initial=0))
    stayed = np.concatenate([[0.0], np.cumsum(np.log(r + i) + np.log(b + i) - np.log(a + b + i))])
    active = -(r + repeats) * np.log(alpha + age)
    dropped = np.log(a) - np.log(b + np.maximum(repeats, 1) - 1) - (r + repeats) * np.log(alpha + recency)
    return stayed[repeats] + r * np.log(alpha) + np.logaddexp(active, np.where(repeats > 0, dropped, -np.inf))


def greatest(mean_likelihood: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The parameters of the greatest likelihood, by Newton's method; each pass asks for 21 points at once."""
    unit = np.eye(4) * STEP
    first, second = np.triu_indices(4, 1)
    pairs = unit[first] + unit[second]
    stencil = np.concatenate([np.zeros((1, 4)), unit, -unit, pairs, -pairs])
    best, value, move = START, -np.inf, np.zeros(4)
    for _ in range(PASSES):
        at = np.clip(best + move, -LARGEST, LARGEST)
        values = mean_likelihood(at + stencil)
        if values[0] < value:
            if np.abs(move).max() < 1e-7:
                break
            move = move / 4
            continue
        best, value = at, values[0]
        up, down, both_up, both_down = values[1:5], values[5:9], values[9:15], values[15:]
        slope, curve = (up - down) / (2 * STEP), np.diag(up + down - 2 * value)
        sides = up + down
        curve[first, second] = curve[second, first] = (both_up + both_down + 2 * value - sides[first] - sides[second]) / 2
        bend, axes = np.linalg.eigh(curve / STEP ** 2)
        move = axes @ (axes.T @ slope / np.maximum(np.abs(bend), 1e-7))
        move /= max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-6 or slope @ move < 1e-14:
            break
    return best


def _fitted(histories: DataFrame) -> np.ndarray:
    """Parameters for all ``histories`` (repeats, recency, age, donors). Each pass is one job that returns 21 sums."""
    total = histories.agg(F.sum("donors")).first()[0]

    def mean_likelihood(points: np.ndarray) -> np.ndarray:
        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *history, donors = (batch.column(c).to_numpy() for c in (*HISTORY, "donors"))
                found = [float(donors @ log_likelihood(p, *history)) for p in points]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(points)), pa.int32()), pa.array(found)], names=["point", "value"])

        found = histories.mapInArrow(sums, "point int, value double").groupBy("point").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(found)]) / total

    return greatest(mean_likelihood)


def _chances(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that average a smooth function over a beta distribution (Gauss-Jacobi)."""
    n, low, high = np.arange(1, NODES), a - 1, b - 1
    both = 2 * n + low + high
    middle = np.concatenate([[(low - high) / (low + high + 2)], (low ** 2 - high ** 2) / (both * (both + 2))])
    # For n = 1 the factor (n + low + high) / (both - 1) is 1, also where both are 0.
    ratio = np.concatenate([[1.0], (n[1:] + low + high) / (both[1:] - 1)])
    side = np.sqrt(4 * n * (n + low) * (n + high) * ratio / (both ** 2 * (both + 1)))
    points, vectors = np.linalg.eigh(np.diag(middle) + np.diag(side, 1) + np.diag(side, -1))
    return np.clip((points + 1) / 2, 1e-300, 1), vectors[0] ** 2


def expected_givings(parameters: np.ndarray, days: int, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Per donor: the expected number of givings in the next ``days`` days, given its history."""
    r, alpha, a, b = np.exp(parameters)
    result = np.zeros(len(repeats))
    for x in np.unique(repeats):
        same = repeats == x
        since = alpha + age[same]
        chance, weight = _chances(a, b + x)
        while_active = -np.expm1(-(r + x) * np.log1p(np.outer(1 / since, chance * days))) / chance @ weight
        gone = np.exp(np.minimum((r + x) * np.log(since / (alpha + recency[same])), 700)) * a / (b + x - 1) if x else 0.0
        result[same] = while_active / (1 + gone)
    return result


def lifetime_value(gifts: DataFrame, until: dt.date, years: int = 5) -> DataFrame:
    """Per donor: givings so far, and the expected number and amount of givings in the ``years`` after ``until``.

    ``gifts`` has account_id, amount and close_date up to ``until``. Gifts of one day are one giving.
    """
    checkpoint_root(gifts.sparkSession)
    day = F.to_date("close_date")
    daily = gifts.where(F.col("account_id").isNotNull() & (day <= F.lit(until))).groupBy("account_id", day.alias("day")).agg(F.sum("amount").alias("amount"))
    donors = daily.groupBy("account_id").agg(
        F.count("*").alias("givings"), F.sum("amount").cast("double").alias("amount"), (F.count("*") - 1).alias("repeats"),
        F.datediff(F.max("day"), F.min("day")).alias("recency"), F.datediff(F.lit(until), F.min("day")).alias("age")).checkpoint()
    histories = donors.groupBy(*HISTORY).agg(F.count("*").alias("donors")).checkpoint()
    parameters = START if histories.isEmpty() else _fitted(histories)
    ahead = (until.replace(year=until.year + years) - until).days

    @F.pandas_udf("double")
    def expected(repeats: pd.Series, recency: pd.Series, age: pd.Series) -> pd.Series:
        return pd.Series(expected_givings(parameters, ahead, repeats.to_numpy(), recency.to_numpy(), age.to_numpy()))

    return (donors.withColumn("expected_givings", expected(*HISTORY))
            .select("account_id", "givings", "expected_givings", (F.col("expected_givings") * F.col("amount") / F.col("givings")).alias("expected_amount")))
