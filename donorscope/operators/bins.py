"""Equal-width and fixed-edge binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscope.operators.literals import literal_frame


def equal_width_edges(lo: float, hi: float, bins: int = 10) -> list[float]:
    """Edges of ``bins`` equal-width, right-closed intervals covering [lo, hi].

    The lowest edge moves down by 0.1% of the range so the minimum falls in
    the first bin. A constant column is widened by 0.1% of its value each way
    (0.001 when it is zero) before splitting.
    """
    if lo == hi:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
        step = (hi - lo) / bins
        edges = [i * step + lo for i in range(bins)] + [hi]
        return edges
    step = (hi - lo) / bins
    edges = [i * step + lo for i in range(bins)] + [hi]
    edges[0] -= (hi - lo) * 0.001
    return edges


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """1-based bin of the interval (edges[i-1], edges[i]] holding ``value``; null outside."""
    inner = [F.when(value > F.lit(e), 1).otherwise(0) for e in edges[1:-1]]
    index = F.lit(1)
    for term in inner:
        index = index + term
    inside = (value > F.lit(edges[0])) & (value <= F.lit(edges[-1]))
    return F.when(inside, index)


def with_equal_width_bins(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    """Add ``bin``, ``bin_lo`` and ``bin_hi`` for the right-closed bins of ``col``."""
    value = F.col(col).cast("double")
    bin_col = right_closed_bin(value, edges)
    edge_array = F.array(*[F.lit(float(e)) for e in edges])
    return df.withColumns({
        "bin": bin_col.cast("int"),
        "bin_lo": F.when(bin_col.isNotNull(), F.element_at(edge_array, bin_col)),
        "bin_hi": F.when(bin_col.isNotNull(), F.element_at(edge_array, bin_col + 1)),
    })


def column_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Min and max of a column's non-null values (one small aggregate job)."""
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"),
                 F.max(F.col(col).cast("double")).alias("hi")).first()
    return row["lo"], row["hi"]


def equal_width_bins(df: DataFrame, col: str, bins: int = 10) -> tuple[DataFrame, list[float] | None]:
    """Assign each row to one of ``bins`` equal-width bins between the column's min and max."""
    lo, hi = column_range(df, col)
    if lo is None:
        null = F.lit(None)
        return df.withColumns({"bin": null.cast("int"), "bin_lo": null.cast("double"),
                               "bin_hi": null.cast("double")}), None
    edges = equal_width_edges(lo, hi, bins)
    return with_equal_width_bins(df, col, edges), edges


def bin_table(spark: SparkSession, edges_by_measure: dict[str, Sequence[float]]) -> DataFrame:
    """Every (measure, bin, bin_lo, bin_hi) of fixed edges, bins numbered from 1."""
    rows = [(m, i + 1, float(e[i]), float(e[i + 1]))
            for m, e in edges_by_measure.items() for i in range(len(e) - 1)]
    schema = T.StructType([T.StructField("measure", T.StringType()), T.StructField("bin", T.IntegerType()),
                           T.StructField("bin_lo", T.DoubleType()), T.StructField("bin_hi", T.DoubleType())])
    return literal_frame(spark, rows, schema)


def half_open_bin(value: Column, edges: Sequence[float]) -> Column:
    """1-based bin of [edges[i-1], edges[i]), the last bin closed; null outside the edges."""
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = F.lit(float(edges[i])), F.lit(float(edges[i + 1]))
        last = i == len(edges) - 2
        cond = (value >= lo) & ((value <= hi) if last else (value < hi))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr


def fixed_bin_counts(df: DataFrame, edges_by_measure: dict[str, Sequence[float]],
                     count_name: str = "count") -> DataFrame:
    """Rows per fixed bin of each measure column; empty bins count 0, values outside count nowhere."""
    spark = df.sparkSession
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 half_open_bin(F.col(m).cast("double"), edges).alias("bin"))
        for m, edges in edges_by_measure.items()])).alias("_m")).select("_m.*")
    counts = stacked.where(F.col("bin").isNotNull()).groupBy("measure", "bin").agg(
        F.count(F.lit(1)).alias(count_name))
    bins = bin_table(spark, edges_by_measure)
    return (F.broadcast(bins).join(counts, ["measure", "bin"], "left")
            .select("measure", "bin", "bin_lo", "bin_hi",
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))
