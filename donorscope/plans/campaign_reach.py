"""Whom campaigns reached: distinct people over any set of sends, and giving against similar donors not reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope.functions.cleaning import OPENED, day_number

SKETCH_BITS = 14  # below one per cent of error; small sets are counted exactly
WINDOW_MONTHS = 12
RESPONSE_DAYS = 30
MANY_GIFTS = 5


def opener_summaries(tracking: DataFrame) -> DataFrame:
    """One mergeable summary (``openers``, a sketch) per campaign of the contacts that opened it."""
    opens = tracking.where((F.col("activity") == OPENED) & F.col("contact_id").isNotNull() & F.col("campaign_id").isNotNull())
    return opens.groupBy("campaign_id").agg(F.hll_sketch_agg("contact_id", SKETCH_BITS).alias("openers"))


def openers_by_month(summaries: DataFrame, campaign: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per month: about how many people opened a campaign sent in it, and in it or the ``months`` - 1 before.

    Only the summaries are read, never the events.
    """
    month = F.trunc("sent_date", "month")
    sent = campaign.where(F.col("sent_date").isNotNull()).select("campaign_id", month.alias("sent"))
    grid = sent.agg(F.min("sent").alias("first"), F.max("sent").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    counted = (sent.join(summaries, "campaign_id").select("openers", "sent", later)
               .groupBy(F.add_months("sent", F.col("later")).alias("month"))
               .agg(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") == 0, F.col("openers")))).alias("openers"),
                    F.hll_sketch_estimate(F.hll_union_agg("openers")).alias(f"openers_{months}m")))
    return grid.join(counted, "month", "left").na.fill(0).select("month", "openers", f"openers_{months}m")


def _alike(year: Column, gifts: Column) -> list[Column]:
    """What makes donors similar: the year of their latest gift and how many they gave."""
    return [year.alias("year"), F.least(gifts, F.lit(MANY_GIFTS)).alias("gifts")]


def _giving_days(gifts: DataFrame) -> DataFrame:
    """Per account and day with gifts: gifts up to then, and the next such day. At most one row a day, however busy the account."""
    order = Window.partitionBy("account_id").orderBy("day")
    return (gifts.where(F.col("account_id").isNotNull() & F.col("close_date").isNotNull())
            .groupBy("account_id", day_number(F.col("close_date")).alias("day"), F.year("close_date").alias("year")).agg(F.count("*").alias("n"))
            .select("account_id", "day", "year", F.sum("n").over(order).alias("so_far"), F.lead("day").over(order).alias("next")))


def _changes_by_day(giving: DataFrame) -> DataFrame:
    """Per kind of donor and day: by how much the donors of that kind, and those who respond to a send of that day, change.

    A donor is of one kind from the day after a gift up to the day of the next one, and responds on the last days of
    that time. So every gift adds to one day and is taken off another.
    """
    after, day = F.col("day") + 1, F.col("change.day")
    changes = giving.select(*_alike(F.col("year"), F.col("so_far")), F.explode(F.array(
        F.struct(after.alias("day"), F.lit(1).alias("donors"), F.lit(0).alias("responded")),
        F.struct((F.col("next") + 1).alias("day"), F.lit(-1).alias("donors"), F.lit(-1).alias("responded")),
        F.struct(F.when(F.col("next").isNotNull(), F.greatest(after, F.col("next") - RESPONSE_DAYS)).alias("day"),
                 F.lit(0).alias("donors"), F.lit(1).alias("responded")))).alias("change"))
    return (changes.where(day.isNotNull()).groupBy("year", "gifts", day.alias("day"))
            .agg(F.sum("change.donors").alias("donors"), F.sum("change.responded").alias("responded")))


def _reached(giving: DataFrame, sent: DataFrame, tracking: DataFrame, contact: DataFrame) -> DataFrame:
    """Per campaign and kind of donor: how many it reached, and how many of them responded."""
    got = (tracking.where(F.coalesce(F.col("activity") != "Bounced", F.lit(True))).select("campaign_id", "contact_id").distinct()
           .join(contact.where(F.col("account_id").isNotNull()).select("contact_id", "account_id"), "contact_id")
           .join(sent, "campaign_id").select("account_id", "campaign_id", "day").distinct())
    # Each send looks up the account's last giving before it: both are put in order once, sends first within a day.
    together = giving.select("account_id", "day", "year", "so_far", "next", F.lit(None).cast("string").alias("campaign_id")).unionByName(
        got, allowMissingColumns=True)
    before = (Window.partitionBy("account_id").orderBy("day", F.col("campaign_id").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last(F.when(F.col("campaign_id").isNull(), F.struct("year", "so_far", "next")), ignorenulls=True).over(before)
    return (together.withColumn("last", last).where(F.col("campaign_id").isNotNull() & F.col("last").isNotNull())
            .groupBy("campaign_id", "day", *_alike(F.col("last.year"), F.col("last.so_far")))
            .agg(F.count("*").alias("reached"), F.count_if(F.col("last.next") <= F.col("day") + RESPONSE_DAYS).alias("reached_responded")))


def matched_lift(gifts: DataFrame, campaign: DataFrame, tracking: DataFrame, contact: DataFrame) -> DataFrame:
    """Per campaign with a sending day: how many reached donors gave soon after, against similar donors not reached.

    ``gifts`` has account_id and close_date. Donors not reached are all similar ones less the reached, so they are
    counted per kind and day, not listed per campaign.
    """
    sent = campaign.where(F.col("sent_date").isNotNull()).select("campaign_id", day_number(F.col("sent_date")).alias("day"))
    giving = _giving_days(gifts)
    so_far = Window.partitionBy("year", "gifts").orderBy("day")  # calendar days and campaigns; a day's own changes included
    groups = (_changes_by_day(giving).unionByName(_reached(giving, sent, tracking, contact), allowMissingColumns=True)
              .withColumns({c: F.sum(c).over(so_far) for c in ("donors", "responded")}).where(F.col("campaign_id").isNotNull())
              .withColumn("others", F.col("donors") - F.col("reached"))
              .withColumn("others_rate", F.try_divide(F.col("responded") - F.col("reached_responded"), "others")))
    compared = F.when(F.col("others") > 0, F.col("reached"))
    rates = groups.groupBy("campaign_id").agg(
        F.sum("reached").alias("reached_donors"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared_donors"),
        F.sum(F.when(F.col("others") > 0, F.col("reached_responded"))).alias("responded"), F.sum(compared * F.col("others_rate")).alias("expected"))
    rate, usual = F.try_divide("responded", "compared_donors"), F.try_divide("expected", "compared_donors")
    return (sent.select("campaign_id").join(rates, "campaign_id", "left")
            .select("campaign_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reached_donors", "compared_donors")],
                    rate.alias("response_rate"), usual.alias("expected_rate"), (rate - usual).alias("lift")))
