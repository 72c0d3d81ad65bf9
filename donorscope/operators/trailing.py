"""Trailing time-range sums in linear time that stay parallel on a global time axis.

Each row adds its values at its own time and takes them back once the frame has passed, so one running
sum gives every frame's total. An unpartitioned running sum would run in one task; rows are therefore
grouped into calendar blocks, and each block also receives the previous block's rows, which is enough
because a frame never reaches back further than a block. Sums of whole numbers and decimals are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.functions.cleaning import day_number


def trailing_sums(df: DataFrame, keys: Sequence[str], time_col: str, sum_cols: Sequence[str],
                  days: int = 7, block_days: int = 7, suffix: str = "_trailing") -> DataFrame:
    """For each row, sums of ``sum_cols`` over rows with the same ``keys`` whose
    ``time_col`` lies in [t - days, t], both ends inclusive. Nulls count as 0.

    ``df`` should hold one row per (keys, time) with a non-null time, which
    pre-aggregation gives; the result has the same rows plus ``<col><suffix>``.
    """
    if block_days < days:
        raise ValueError("block_days must be at least days")
    block = F.floor(day_number(F.col(time_col)) / block_days)
    entries = F.array(*[
        F.struct((block + ahead).alias("block"), F.lit(ahead == 0 and sign == 1).alias("own"), F.lit(sign).alias("sign"),
                 (F.col(time_col) + F.expr(f"INTERVAL {0 if sign == 1 else int(days)} DAYS")).alias("at"))
        for ahead in (0, 1) for sign in (1, -1)])
    changes = df.select("*", F.explode(entries).alias("_e"))
    # At equal times, values that come in count before values that drop out.
    frame = (Window.partitionBy(*keys, "_e.block").orderBy("_e.at", F.desc("_e.sign"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = {f"{c}{suffix}": F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("_e.sign")).over(frame) for c in sum_cols}
    return changes.withColumns(sums).where("_e.own").drop("_e")
