"""Display labels for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_integer(col: Column) -> Column:
    """A count as a whole number with comma thousands separators ('12,345')."""
    return F.format_number(F.bround(col, 0), 0)


def short_dollars(col: Column) -> Column:
    """Money as '$1.2B', '$1.2M', '$1.2K' from 1e9, 1e6 and 1e3 up (one decimal,
    half-even), otherwise whole dollars ('$999', '$-5000')."""
    value = col.cast("decimal(38,2)")

    def scaled(unit: int, suffix: str) -> Column:
        # Rounded before dividing: the quotient's own rounding could turn a value just over a half into a tie.
        tenths = F.bround(value, 2 - len(str(unit))) / F.lit(unit)
        return F.concat(F.lit("$"), F.regexp_replace(F.format_number(tenths, 1), ",", ""),
                        F.lit(suffix))

    whole = F.concat(F.lit("$"), F.bround(value, 0).cast("decimal(38,0)").cast("string"))
    return (F.when(value >= 1_000_000_000, scaled(1_000_000_000, "B"))
            .when(value >= 1_000_000, scaled(1_000_000, "M"))
            .when(value >= 1_000, scaled(1_000, "K"))
            .otherwise(whole))


def month_name(month: Column) -> Column:
    """Full English month name for 1 to 12, empty text otherwise."""
    valid_month = F.when(month.between(1, 12), month)
    first_day = F.make_date(F.lit(2000), valid_month, F.lit(1))
    return F.coalesce(F.date_format(first_day, "MMMM"), F.lit(""))


def shortened_id(col: Column, width: int = 15) -> Column:
    """The id, or its first ``width`` characters plus '...' when longer; 'nan' for null."""
    return (F.when(col.isNull(), F.lit("nan"))
            .when(F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit("...")))
            .otherwise(col))
