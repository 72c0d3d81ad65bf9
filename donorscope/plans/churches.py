"""Religious institutions against other donors: acquisition and closed giving over time.

Accounts are flagged as churches from their record type and keep only a
readable first-gift year. Closed, dated gifts are joined to them, and three
series (total, church, not church) are built per first-gift year, per gift
year and per month of the recent years, each over a gap-free period range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.functions.cleaning import is_church, is_closed, parse_amount, whole_year
from donorscope.functions.formatting import month_name, short_dollars
from donorscope.operators.gaps import fill_period_gaps

AS_OF_YEAR = 2024
LOOKBACK_YEARS = 2
SERIES_TOTAL = "decimal(38,2)"
SEGMENTS = ("total", "church", "not_church")


def church_flags(account: DataFrame) -> DataFrame:
    """Every account with ``is_church`` from its record type."""
    return account.select("account_id", "record_type", is_church(F.col("record_type")).alias("is_church"))


def first_gift_year_clean(account: DataFrame) -> DataFrame:
    """Accounts whose first gift year reads as a finite number, truncated to a whole year."""
    flagged = account.select("account_id", "record_type",
                             is_church(F.col("record_type")).alias("is_church"),
                             whole_year(F.col("first_gift_year")).alias("first_gift_year"))
    return flagged.where(F.col("first_gift_year").isNotNull())


def closed_gifts(opportunity: DataFrame) -> DataFrame:
    """Gift rows whose probability marks them closed ('100%' or a number equal to 100)."""
    return opportunity.where(is_closed(F.col("probability")))


def closed_gifts_with_accounts(opportunity: DataFrame, account: DataFrame) -> DataFrame:
    """Closed, dated gifts with parsed amounts, joined to accounts with a valid first-gift year.

    Both filters run before the join, so only closed, dated gifts are shuffled.
    """
    gifts = (closed_gifts(opportunity).where(F.col("close_date").isNotNull() & F.col("account_id").isNotNull())
             .select("account_id", parse_amount(F.col("amount")).alias("amount"), "close_date"))
    accounts = first_gift_year_clean(account).select("account_id", "is_church", "first_gift_year")
    joined = gifts.join(accounts, "account_id", "inner")
    return joined.select("account_id", "amount", "close_date",
                         F.year("close_date").cast("int").alias("year"),
                         F.month("close_date").cast("int").alias("month"),
                         "is_church", "first_gift_year")


def _segment_sums(value: F.Column, church: F.Column, keep: F.Column | None = None):
    kept = value if keep is None else F.when(keep, value)
    return [
        F.sum(kept).alias("total"),
        F.sum(F.when(church, kept)).alias("church"),
        F.sum(F.when(~church, kept)).alias("not_church"),
    ]


def donors_gained_per_year(account: DataFrame) -> DataFrame:
    """Accounts per first-gift year: total, church and not church, over a gap-free year range."""
    accounts = first_gift_year_clean(account)
    church = F.col("is_church")
    series = accounts.groupBy(F.col("first_gift_year").alias("year")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(church).alias("church"), F.count_if(~church).alias("not_church"))
    return fill_period_gaps(series.select("year", *[F.col(c).cast("long").alias(c) for c in SEGMENTS]),
                            "year", list(SEGMENTS))


def monthly_closed_giving(closed: DataFrame) -> DataFrame:
    """Closed amounts per (year, month) for all accounts, churches and others.

    One combinable aggregation over the joined gifts; the result is bounded by
    the calendar (years x 12 rows), so the yearly and monthly series are
    derived from it without another pass over the gifts. Sums over only null
    amounts stay null here and become 0 in the series.
    """
    return closed.groupBy("year", "month").agg(*_segment_sums(F.col("amount"), F.col("is_church")))


def _series(monthly: DataFrame, period: str, keep: F.Column | None = None) -> DataFrame:
    sums = [F.sum(F.col(c) if keep is None else F.when(keep, F.col(c))).alias(c) for c in SEGMENTS]
    series = monthly.groupBy(period).agg(*sums)
    typed = series.select(period, *[F.coalesce(F.col(c), F.lit(0)).cast(SERIES_TOTAL).alias(c) for c in SEGMENTS])
    return fill_period_gaps(typed, period, list(SEGMENTS))


def closed_giving_by_year(closed: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Closed giving per year for all accounts, churches and others, gaps filled with 0."""
    return _series(monthly if monthly is not None else monthly_closed_giving(closed), "year")


def closed_giving_by_month(closed: DataFrame, as_of_year: int = AS_OF_YEAR, lookback: int = LOOKBACK_YEARS,
                           monthly: DataFrame | None = None) -> DataFrame:
    """Seasonality of recent giving: closed amount per month number for years >= as_of_year - lookback.

    The month range comes from all closed gifts, so the year test sits inside
    the sums and one aggregation yields both the range and the series.
    """
    source = monthly if monthly is not None else monthly_closed_giving(closed)
    return _series(source, "month", F.col("year") >= as_of_year - lookback)


def giving_series_report(by_year: DataFrame, by_month: DataFrame) -> DataFrame:
    """Both giving series with short dollar labels and, for months, the month name."""
    def labelled(series: DataFrame, name: str, period: str) -> DataFrame:
        names = month_name(F.col(period)) if name == "month" else F.lit("")
        return series.select(F.lit(name).alias("series"), F.col(period).cast("int").alias("period"),
                             names.alias("month_name"),
                             *[short_dollars(F.col(c)).alias(f"{c}_label") for c in SEGMENTS])
    return labelled(by_year, "year", "year").unionByName(labelled(by_month, "month", "month"))
