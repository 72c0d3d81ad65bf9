"""Domain-free operators against brute-force answers on small generated rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorscope.operators.bins import equal_width_bins, equal_width_edges, fixed_bin_counts
from donorscope.operators.gaps import fill_period_gaps
from donorscope.operators.ranking import RankedValues, with_percentile_ranks
from donorscope.operators.trailing import trailing_sums


def _avg_rank_pct(values):
    present = [v for v in values if v is not None]
    n = len(present)
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        below = sum(1 for x in present if x < v)
        ties = sum(1 for x in present if x == v)
        out.append((below + (ties + 1) / 2) / n)
    return out


def test_percentile_rank_example(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 2.0, 3.0, None])], "id int, x double")
    got = {r["id"]: r["x_percentiles"] for r in with_percentile_ranks(df, ["x"]).collect()}
    assert [got[i] for i in range(5)] == [0.25, 0.625, 0.625, 1.0, None]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_ranks_and_quantiles_match_brute_force(spark, rows_per_bucket):
    rng = random.Random(7)
    # Skewed values with many ties and one value held by a third of the rows.
    xs = [rng.choice([None, 5.0, 5.0, 5.0]) if i % 3 == 0 else float(rng.randint(-20, 60)) for i in range(300)]
    ys = [float(rng.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(xs, ys))], "id int, x double, y double")
    ranks = RankedValues(df, ["x", "y"], rows_per_bucket=rows_per_bucket, max_buckets=16)
    if rows_per_bucket == 7:
        assert not ranks.single_bucket
    got = {r["id"]: (r["x_percentiles"], r["y_percentiles"]) for r in with_percentile_ranks(df, ["x", "y"], ranks).collect()}
    want_x, want_y = _avg_rank_pct(xs), _avg_rank_pct(ys)
    for i in range(300):
        assert got[i][0] == pytest.approx(want_x[i]) if want_x[i] is not None else got[i][0] is None
        assert got[i][1] == pytest.approx(want_y[i])
    probs = [0.0, 0.01, 0.33, 0.5, 0.67, 0.99, 1.0]
    table = {r["quantile"]: (r["x"], r["y"]) for r in ranks.quantile_table(probs).collect()}
    present = np.array([x for x in xs if x is not None])
    for q in probs:
        assert table[q][0] == pytest.approx(np.quantile(present, q, method="linear"))
        assert table[q][1] == pytest.approx(np.quantile(np.array(ys), q, method="linear"))


def test_quantiles_of_small_example(spark):
    df = spark.createDataFrame([(v,) for v in [10.0, 20.0, 30.0, 100.0]], "t double")
    ranks = RankedValues(df, ["t"])
    got = {r["quantile"]: r["value"] for r in ranks.quantiles([0.33, 0.67]).collect()}
    assert got[0.33] == pytest.approx(19.9)
    assert got[0.67] == pytest.approx(30.7)


def test_equal_width_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0,), (1,), (10,), (None,)], "x bigint")
    binned, edges = equal_width_bins(df, "x")
    assert [r["bin"] for r in binned.orderBy(F.col("x").asc_nulls_last()).collect()] == [1, 1, 10, None]
    assert edges[0] == pytest.approx(-0.01) and edges[-1] == 10
    assert equal_width_edges(5, 5)[0] == pytest.approx(4.995)
    assert equal_width_edges(0, 0)[-1] == pytest.approx(0.001)


def test_fixed_bins_drop_values_outside(spark):
    df = spark.createDataFrame([(500.0,), (100000.0,), (100001.0,), (None,)], "amount_total double")
    edges = {"amount_total": (0, 500, 1000, 5000, 10000, 100000)}
    got = {r["bin"]: r["count"] for r in fixed_bin_counts(df, edges).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 1}


def test_gap_fill(spark):
    df = spark.createDataFrame([(2018, 1), (2020, 2)], "year int, total bigint")
    got = [tuple(r) for r in fill_period_gaps(df, "year", ["total"]).orderBy("year").collect()]
    assert got == [(2018, 1), (2019, 0), (2020, 2)]
    empty = spark.createDataFrame([], "year int, total bigint")
    assert fill_period_gaps(empty, "year", ["total"]).count() == 0


@pytest.mark.parametrize("days,block_days", [(7, 28), (7, 7), (3, 10), (1, 1)])
def test_trailing_sums_across_blocks_match_brute_force(spark, days, block_days):
    rng = random.Random(3)
    start = dt.datetime(2020, 1, 1)
    stamps = sorted({start + dt.timedelta(days=rng.randint(0, 200), hours=rng.choice([0, 0, 5, 23]))
                     for _ in range(150)})
    rows = [(k, t, rng.randint(1, 9)) for t in stamps for k in ("a", "b") if rng.random() < 0.7]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = {(r["k"], r["t"]): r["v_trailing"]
           for r in trailing_sums(df, ["k"], "t", ["v"], days, block_days).collect()}
    for k, t, _ in rows:
        want = sum(v for k2, t2, v in rows if k2 == k and t - dt.timedelta(days=days) <= t2 <= t)
        assert got[(k, t)] == want


def test_bucketed_ranking_at_moderate_size(spark):
    # Generated skewed values: a third of the rows share one value, the rest are spread widely.
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(42.0))
        .otherwise(F.round(F.exp(F.rand(11) * 12), 2)).alias("v"))
    ranks = RankedValues(df, ["v"], rows_per_bucket=2_000, max_buckets=64)
    assert ranks.buckets["v"] > 10 and not ranks.single_bucket
    values = np.sort(np.array([r.v for r in df.collect()]))
    probs = [0.0, 0.01, 0.25, 0.33, 0.5, 0.67, 0.9, 0.999, 1.0]
    got = {r.quantile: r.v for r in ranks.quantile_table(probs).collect()}
    for q in probs:
        assert got[q] == pytest.approx(np.quantile(values, q, method="linear"), rel=1e-12)
    offsets = ranks.offsets.collect()
    assert sum(r.bucket_rows for r in offsets) == 60_000
    pct = {r.value: r.v_percentiles for r in ranks.percentile_ranks("v").collect()}
    for x in (42.0, float(values[100]), float(values[-1])):
        below = np.searchsorted(values, x, side="left")
        ties = np.searchsorted(values, x, side="right") - below
        assert pct[x] == pytest.approx((below + (ties + 1) / 2) / len(values))
