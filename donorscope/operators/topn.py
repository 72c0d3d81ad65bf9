"""Top-n rows, overall and per group, with explicit tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most n rows per partition, so no task sees more than that.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so even a group holding most rows ships at most n
    rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def distinct_labels(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a label column, compared exactly, null kept as one row."""
    return df.select(col).distinct()
