"""Gap-free series over calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_period_gaps(series: DataFrame, period: str, value_cols: list[str]) -> DataFrame:
    """Extend a series keyed by an integer calendar period (a year or month number) to every
    period from its min to its max; missing periods get 0 in every value column.

    The series holds one row per period, so it is folded into a single row of
    at most (max - min + 1) entries — bounded by the calendar, not the data —
    from which the full range is generated. The series is computed once and no
    join is needed. An empty series stays empty.
    """
    keyed = series.where(F.col(period).isNotNull())
    folded = keyed.agg(
        F.min(period).alias("_lo"), F.max(period).alias("_hi"),
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.struct(*value_cols)))).alias("_by_period"))
    periods = folded.select(F.explode(F.sequence("_lo", "_hi")).alias(period), "_by_period")
    values = periods.select(period, F.element_at("_by_period", F.col(period)).alias("_v"))
    return values.select(
        F.col(period).cast("int").alias(period),
        *[F.coalesce(F.col(f"_v.{c}"), F.lit(0).cast(series.schema[c].dataType)).alias(c) for c in value_cols],
    )
