"""How giving looked at earlier dates, and how long donors take to give again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope.functions.cleaning import is_closed, parse_amount

MONEY_TOTAL = "decimal(38,2)"


def _month(day: Column) -> Column:
    """Months since year 0, so that consecutive months are consecutive numbers."""
    return F.year(day) * 12 + F.month(day) - 1


def giving_known_at(opportunity: DataFrame) -> DataFrame:
    """Per month end: gifts and amount as a report drawn that day showed them, and as later versions left them.

    ``opportunity`` holds every version of each gift. A version is valid from its month until that of the next one, and
    counts from its closing month on if it is closed and positive. So each one adds to a month and is taken off
    another, and the figures are running sums over months: no version is compared with every month.
    """
    saved = opportunity.where(F.col("opportunity_id").isNotNull() & F.col("last_modified").isNotNull())
    versions = saved.dropDuplicates(["opportunity_id", "last_modified"])
    later = F.lead("last_modified").over(Window.partitionBy("opportunity_id").orderBy("last_modified"))
    amount = parse_amount(F.col("amount"))
    counted = (versions.withColumn("later", later).withColumn("amount", amount)
               .where(is_closed(F.col("probability")) & (F.col("amount") > 0) & F.col("close_date").isNotNull())
               .select("amount", _month(F.col("close_date")).alias("closed"), _month(F.col("last_modified")).alias("saved"),
                       _month(F.col("later")).alias("replaced")))

    none = F.lit(0).cast("decimal(18,2)")
    zero = [F.lit(0).alias("known"), none.alias("known_amount"), F.lit(0).alias("final"), none.alias("final_amount")]
    start = F.greatest("closed", "saved")
    known = counted.where(F.col("replaced").isNull() | (start < F.col("replaced")))
    changes = (known.select(start.alias("month"), F.lit(1).alias("known"), F.col("amount").alias("known_amount"), *zero[2:])
               .unionByName(known.where(F.col("replaced").isNotNull()).select(
                   F.col("replaced").alias("month"), F.lit(-1).alias("known"), (-F.col("amount")).alias("known_amount"), *zero[2:]))
               .unionByName(counted.where(F.col("replaced").isNull()).select(
                   F.col("closed").alias("month"), *zero[:2], F.lit(1).alias("final"), F.col("amount").alias("final_amount")))
               .withColumn("reported", F.lit(False)))
    reported = (saved.agg(F.min(_month(F.col("last_modified"))).alias("first"), F.max(_month(F.col("last_modified"))).alias("last"))
                .select(F.explode(F.sequence("first", "last")).alias("month"), *zero, F.lit(True).alias("reported")))
    monthly = changes.unionByName(reported).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("known", "known_amount", "final", "final_amount")], F.max("reported").alias("reported"))
    so_far = Window.orderBy("month")  # one row per month
    return (monthly.select("reported", F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
                           .alias("month_end"),
                           F.sum("known").over(so_far).alias("known_gifts"), F.sum("known_amount").over(so_far).cast(MONEY_TOTAL).alias("known_amount"),
                           F.sum("final").over(so_far).alias("final_gifts"), F.sum("final_amount").over(so_far).cast(MONEY_TOTAL).alias("final_amount"))
            .where("reported").drop("reported"))


def survival_by_persona(gifts: DataFrame, donors: DataFrame, until: dt.date) -> DataFrame:
    """Per persona and number of days: the share of waits that still had no new giving by then.

    ``gifts`` has account_id and close_date, ``donors`` account_id and persona. Gifts of one day are one giving. The last
    wait of each donor is cut off at ``until`` and counts as open up to its length, so recent donors don't pass for
    lost ones.
    """
    end = F.lit(until)
    givings = (gifts.select("account_id", F.to_date("close_date").alias("day")).where(F.col("account_id").isNotNull() & (F.col("day") <= end))
               .distinct())
    following = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    waits = givings.select("account_id", F.datediff(F.coalesce(following, end), "day").alias("days"), following.isNotNull().alias("ended"))
    lengths = (waits.join(donors.select("account_id", "persona"), "account_id").groupBy("persona", "days")
               .agg(F.count("*").alias("waits"), F.count_if("ended").alias("returned")))
    by_length = Window.partitionBy("persona").orderBy("days")  # at most one row per day of the years covered
    longer = Window.partitionBy("persona").orderBy(F.desc("days"))
    return (lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
            .select("persona", "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_length).alias("survival")))


def _cheapest_levels(values: Column, penalty: float) -> Column:
    """The places (from 0) where levels of an array of values start, so that the squared differences from the levels'
    means plus ``penalty`` for each further level are smallest. Equal costs: fewer levels, then earlier changes.

    The best cut of every longer start of the series is built from the best cuts of the shorter ones.
    """
    def sums(of) -> Column:
        """Sums over the first 0, 1, 2, ... values."""
        return F.aggregate(values, F.array(F.lit(0.0)), lambda so_far, x: F.concat(so_far, F.array(F.element_at(so_far, -1) + of(x))))

    def cut(cost: Column, levels: Column, starts: Column) -> Column:
        # Rounded first, so that costs that differ by rounding errors only count as equal.
        return F.struct(F.round(cost, 8).alias("rounded"), levels.alias("levels"), starts.alias("starts"), cost.alias("cost"))

    first = F.array(cut(F.lit(-penalty), F.lit(0), F.array().cast("array<int>")))

    def extended(done: Column, end: Column) -> Column:
        def last_level(before: Column, start: Column) -> Column:
            total, squares = end["sums"] - end["all_sums"][start], end["squares"] - end["all_squares"][start]
            return cut(before["cost"] + squares - total * total / (F.size(done) - start) + penalty, before["levels"] + 1,
                       F.concat(before["starts"], F.array(start)))
        return F.concat(done, F.array(F.array_min(F.transform(done, last_level))))

    plain, squared = sums(lambda x: x), sums(lambda x: x * x)
    ends = F.transform(F.slice(F.arrays_zip(plain.alias("sums"), squared.alias("squares")), 2, F.size(values)),
                       lambda end: F.struct(end["sums"].alias("sums"), end["squares"].alias("squares"),
                                            plain.alias("all_sums"), squared.alias("all_squares")))
    return F.element_at(F.aggregate(ends, first, extended), -1)["starts"]


def giving_levels(gifts: DataFrame, until_year: int, penalty: float = 10.0) -> DataFrame:
    """Per donor: the runs of years in which it gave at one level, from its first gift year to ``until_year``.

    ``gifts`` has account_id, amount and close_date up to that year. Amounts are compared by their logarithm, so
    doubling counts alike for small and large donors.
    """
    yearly = (gifts.where(F.col("account_id").isNotNull() & F.col("close_date").isNotNull())
              .groupBy("account_id", F.year("close_date").alias("year")).agg(F.sum("amount").cast("double").alias("amount")))
    by_year = yearly.groupBy("account_id").agg(F.min("year").alias("first"), F.map_from_entries(F.collect_list(F.struct("year", "amount"))).alias("given"))
    series = by_year.select("account_id", "first", F.transform(F.sequence("first", F.lit(until_year)), lambda year: F.coalesce(
        F.try_element_at("given", year), F.lit(0.0))).alias("amounts"))
    logs = series.withColumn("logs", F.transform("amounts", lambda a: F.log1p(a)))
    cut = logs.withColumn("starts", _cheapest_levels(F.col("logs"), penalty))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("amounts")))
    levels = cut.select("account_id", "first", "amounts", F.explode(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))).alias("level"))
    years = F.col("level.end") - F.col("level.start")
    total = F.aggregate(F.slice("amounts", F.col("level.start") + 1, years), F.lit(0.0), lambda a, b: a + b)
    return levels.select("account_id", (F.col("first") + F.col("level.start")).alias("from_year"),
                         (F.col("first") + F.col("level.end") - 1).alias("to_year"), (total / years).alias("mean_amount"))
