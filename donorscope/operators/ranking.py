"""Exact ranks and quantiles without sending an unbounded population to one task.

A global sort-based rank (an unpartitioned window, or an exact quantile
aggregate over raw rows) funnels every row into a single task. Here the
values of each measure are first counted per distinct value, so a value
shared by many rows is a single row. A measure with at most
``rows_per_bucket`` distinct values is then ranked in one task, a bounded
amount of work. A measure with more is cut into ordered buckets at
approximate quantile boundaries; running counts are taken inside each bucket
and a small table of per-bucket offsets — at most ``max_buckets`` rows per
measure, so its broadcast is bounded — turns them into global positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1024
# Largest per-measure rank table broadcast to the rows being ranked; beyond it the join shuffles.
BROADCAST_ROWS = 500_000
GRID_ACCURACY = 10_000


def stack_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form ``(measure, value)`` of the non-null values of ``cols``, as doubles."""
    items = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols]
    return (df.select(F.explode(F.array(*items)).alias("_m")).select("_m.*")
            .where(F.col("value").isNotNull()))


class RankedValues:
    """Distinct-value counts of several measures with their global positions.

    Every output (ranks, quantiles, bucket sizing) counts the values of ``df``,
    which callers therefore checkpoint when it is costly. Sizing runs one small aggregate job, and one
    more to place bucket boundaries only for measures that need buckets.
    """

    def __init__(self, df: DataFrame, cols: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET,
                 max_buckets: int = MAX_BUCKETS):
        self.cols = tuple(cols)
        self.counts = (stack_measures(df, cols).groupBy("measure", "value")
                       .agg(F.count(F.lit(1)).alias("cnt")))
        sizes = self.counts.groupBy("measure").agg(F.count(F.lit(1)).alias("distinct"),
                                                   F.sum("cnt").alias("n")).collect()
        self.distinct = {r["measure"]: r["distinct"] for r in sizes}
        self.n = {r["measure"]: r["n"] for r in sizes}
        self.buckets = {m: min(max_buckets, max(1, math.ceil(self.distinct.get(m, 0) / rows_per_bucket)))
                        for m in self.cols}
        self.bounds = self._bounds()

    @property
    def single_bucket(self) -> bool:
        return all(b == 1 for b in self.buckets.values())

    def _bounds(self) -> dict[str, list[float]]:
        split = [m for m, b in self.buckets.items() if b > 1]
        bounds = {m: [] for m in self.cols}
        if not split:
            return bounds
        grid_size = max(self.buckets[m] for m in split)
        probs = [i / grid_size for i in range(1, grid_size)]
        grid = (self.counts.where(F.col("measure").isin(*split)).groupBy("measure")
                .agg(F.percentile_approx("value", probs, GRID_ACCURACY).alias("grid")).collect())
        for row in grid:
            wanted = self.buckets[row["measure"]]
            step = grid_size / wanted
            picked = [row["grid"][int(round(i * step)) - 1] for i in range(1, wanted)]
            bounds[row["measure"]] = sorted({v for v in picked if v is not None and math.isfinite(v)})
        return bounds

    def _bucketed(self) -> DataFrame:
        if not any(self.bounds.values()):
            return self.counts.withColumn("bucket", F.lit(0))
        parts = []
        for measure in self.cols:
            part = self.counts.where(F.col("measure") == measure)
            if self.bounds[measure]:
                splits = [float("-inf")] + self.bounds[measure] + [float("inf")]
                part = Bucketizer(splits=splits, inputCol="value", outputCol="_bucket").transform(part)
                part = part.withColumn("bucket", F.col("_bucket").cast("int")).drop("_bucket")
            else:
                part = part.withColumn("bucket", F.lit(0))
            parts.append(part)
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def offsets(self) -> DataFrame:
        """Small table ``(measure, bucket, offset, bucket_rows, n)``: rows before each bucket."""
        totals = self._bucketed().groupBy("measure", "bucket").agg(F.sum("cnt").alias("bucket_rows"))
        before = Window.partitionBy("measure").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        return totals.withColumns({
            "offset": F.coalesce(F.sum("bucket_rows").over(before), F.lit(0)),
            "n": F.sum("bucket_rows").over(Window.partitionBy("measure")),
        })

    @cached_property
    def ranked(self) -> DataFrame:
        """``(measure, value, cnt, bucket, below, n)``: ``below`` counts rows with a smaller value."""
        if self.single_bucket:
            before = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
            return self.counts.select(
                "measure", "value", "cnt", F.lit(0).alias("bucket"),
                F.sum("cnt").over(Window.partitionBy("measure")).alias("n"),
                F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("below"))
        in_bucket = Window.partitionBy("measure", "bucket").orderBy("value").rowsBetween(
            Window.unboundedPreceding, -1)
        within = self._bucketed().withColumn("below_in_bucket",
                                             F.coalesce(F.sum("cnt").over(in_bucket), F.lit(0)))
        return (within.join(F.broadcast(self.offsets.select("measure", "bucket", "offset", "n")),
                            ["measure", "bucket"])
                .select("measure", "value", "cnt", "bucket", "n",
                        (F.col("offset") + F.col("below_in_bucket")).alias("below")))

    def percentile_ranks(self, measure: str) -> DataFrame:
        """``(value, <measure>_percentiles)``: average rank of ties over the non-null count."""
        return (self.ranked.where(F.col("measure") == measure)
                .select("value", ((F.col("below") + (F.col("cnt") + 1) / 2) / F.col("n"))
                        .alias(f"{measure}_percentiles")))

    def quantiles(self, probs: Sequence[float], measures: Sequence[str] | None = None) -> DataFrame:
        """Interpolated quantiles ``(measure, quantile, value)``; measures without values have no rows.

        With h = q * (n - 1): v[floor h] + (h - floor h) * (v[ceil h] - v[floor h]).
        """
        measures = tuple(measures or self.cols)
        probs = [float(q) for q in probs]
        if all(self.buckets[m] == 1 for m in measures):
            per_measure = (self.counts.where(F.col("measure").isin(*measures)).groupBy("measure")
                           .agg(F.percentile("value", F.array(*[F.lit(q) for q in probs]), F.col("cnt"))
                                .alias("_values")))
            return per_measure.select(
                "measure", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("quantile"),
                                                 F.col("_values").alias("value"))))
        return self._quantiles_by_position(probs, measures)

    def _quantiles_by_position(self, probs: Sequence[float], measures: Sequence[str]) -> DataFrame:
        offsets = self.offsets.where(F.col("measure").isin(*measures))
        totals = offsets.select("measure", "n").dropDuplicates(["measure"])
        targets = (totals.select("measure", "n", F.explode(F.array(*[F.lit(q) for q in probs])).alias("quantile"))
                   .withColumn("h", F.col("quantile") * (F.col("n") - 1))
                   .withColumns({"k_lo": F.floor("h"), "k_hi": F.ceil("h")})
                   .withColumn("k", F.explode(F.array_distinct(F.array("k_lo", "k_hi")))))
        located = targets.alias("t").join(
            offsets.alias("o"),
            (F.col("t.measure") == F.col("o.measure")) & (F.col("t.k") >= F.col("o.offset"))
            & (F.col("t.k") < F.col("o.offset") + F.col("o.bucket_rows")),
        ).select("t.measure", "o.bucket", "t.quantile", "t.h", "t.k_lo", "t.k")
        hits = self.ranked.alias("r").join(
            F.broadcast(located).alias("l"),
            (F.col("r.measure") == F.col("l.measure")) & (F.col("r.bucket") == F.col("l.bucket"))
            & (F.col("l.k") >= F.col("r.below")) & (F.col("l.k") < F.col("r.below") + F.col("r.cnt")),
        ).select("l.measure", "l.quantile", "l.h", "l.k_lo", "l.k", "r.value")
        picked = hits.groupBy("measure", "quantile").agg(
            F.max(F.when(F.col("k") == F.col("k_lo"), F.col("value"))).alias("v_lo"),
            F.max(F.when(F.col("k") != F.col("k_lo"), F.col("value"))).alias("v_hi"),
            F.first("h").alias("h"), F.first("k_lo").alias("k_lo"))
        v_hi = F.coalesce(F.col("v_hi"), F.col("v_lo"))
        return picked.select("measure", "quantile",
                             (F.col("v_lo") + (F.col("h") - F.col("k_lo")) * (v_hi - F.col("v_lo"))).alias("value"))

    def quantile_table(self, probs: Sequence[float]) -> DataFrame:
        """One row per probability, one column per measure; null where a measure has no values."""
        probs = [float(q) for q in probs]
        prob_array = F.array(*[F.lit(q) for q in probs])
        if self.single_bucket:
            # One global aggregate over the distinct values (bounded per measure), zipped into rows.
            arrays = self.counts.agg(*[
                F.percentile(F.when(F.col("measure") == c, F.col("value")), prob_array, F.col("cnt")).alias(c)
                for c in self.cols])
            return arrays.select(F.inline(F.arrays_zip(prob_array.alias("quantile"), *[
                F.coalesce(F.col(c), F.array_repeat(F.lit(None).cast("double"), len(probs))).alias(c)
                for c in self.cols])))
        spark = self.counts.sparkSession
        wide = self.quantiles(probs).groupBy("quantile").agg(*[
            F.max(F.when(F.col("measure") == c, F.col("value"))).alias(c) for c in self.cols])
        grid = spark.range(len(probs)).select(
            F.element_at(prob_array, (F.col("id") + 1).cast("int")).alias("quantile"))
        return grid.join(wide, "quantile", "left").select("quantile", *self.cols)


def with_percentile_ranks(df: DataFrame, cols: Sequence[str], ranks: RankedValues | None = None) -> DataFrame:
    """Add ``<col>_percentiles`` to every row: for 1, 2, 2, 3, null that is 0.25, 0.625, 0.625, 1.0, null."""
    ranks = ranks if ranks is not None else RankedValues(df, cols)
    out = df
    for c in cols:
        key = f"_value_{c}"
        pct = ranks.percentile_ranks(c).withColumnRenamed("value", key)
        if ranks.distinct.get(c, 0) <= BROADCAST_ROWS:
            pct = F.broadcast(pct)
        out = out.join(pct, F.col(c).cast("double") == F.col(key), "left").drop(key)
    return out
