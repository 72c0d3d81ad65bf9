"""Whom to write to and what it brings: current giving per account, cohorts of donors, gifts credited
to campaigns, return chances and mailing lists.

"Gifts" here are current, closed and positive: one latest version per opportunity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope.functions.cleaning import OPENED, UNSUBSCRIBED, is_closed, parse_amount, strip_text, whole_year
from donorscope.plans.gift_versions import latest_versions

MONEY_TOTAL = "decimal(38,2)"
CREDIT_DAYS = 7
TOUCHES = (OPENED, "Clicked")
OPT_OUTS = (UNSUBSCRIBED, "Marked as Spam")
# Donors that a group of alike donors is padded with, at the return rate of all donors as long dormant.
PRIOR_DONORS = 20
LONGEST_DORMANCY, MOST_YEARS = 12, 6


def current_closed_gifts(opportunity: DataFrame) -> DataFrame:
    """Latest versions of closed gifts with a positive amount: opportunity_id, account_id, amount, close_date."""
    gifts = latest_versions(opportunity).where(is_closed(F.col("probability")))
    return gifts.select("opportunity_id", "account_id", parse_amount(F.col("amount")).alias("amount"), "close_date").where(
        F.col("amount") > 0)


def _total(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def gifts_without_account(gifts: DataFrame, account: DataFrame) -> DataFrame:
    """Gifts whose account id is null or unknown."""
    return gifts.join(account.select("account_id"), "account_id", "left_anti")


def account_rollups(gifts: DataFrame, account: DataFrame) -> DataFrame:
    """Per account: its gifts' count, total, first and last date, and whether the stored roll-ups agree
    (by year or calendar day; both missing agree)."""
    fresh = gifts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("gift_count"), F.sum("amount").alias("total_amount"),
        F.min("close_date").alias("first"), F.max("close_date").alias("last"))
    day = F.to_date
    return account.join(fresh, "account_id", "left").select(
        "account_id", F.coalesce("gift_count", F.lit(0).cast("long")).alias("gift_count"),
        _total(F.col("total_amount")).alias("total_amount"),
        F.col("first").alias("first_close_date"), F.col("last").alias("last_close_date"),
        F.year("first").eqNullSafe(whole_year(F.col("first_gift_year"))).alias("first_year_agrees"),
        day("first").eqNullSafe(day(account["first_close_date"])).alias("first_date_agrees"),
        day("last").eqNullSafe(day(account["last_close_date"])).alias("last_date_agrees"))


def cohort_value(gifts: DataFrame, as_of_year: int) -> DataFrame:
    """Per year in which donors gave first and years since: active donors and giving, gaps filled with 0."""
    year = F.year("close_date")
    yearly = (gifts.where(F.col("account_id").isNotNull() & (year <= as_of_year))
              .groupBy("account_id", year.alias("year")).agg(F.sum("amount").alias("amount")))
    first = F.min("year").over(Window.partitionBy("account_id"))  # one row per donor and year
    cohorts = (yearly.withColumn("cohort_year", first)
               .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"))
               .agg(F.count(F.lit(1)).alias("active_donors"), F.sum("amount").alias("amount")))
    sizes = cohorts.where("years_since = 0").select("cohort_year", F.col("active_donors").alias("cohort_donors"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(as_of_year) - F.col("cohort_year"))).alias("years_since"))
    so_far = Window.partitionBy("cohort_year").orderBy("years_since")
    return (grid.join(cohorts, ["cohort_year", "years_since"], "left")
            .select("cohort_year", "years_since", "cohort_donors",
                    F.coalesce("active_donors", F.lit(0).cast("long")).alias("active_donors"),
                    _total(F.col("amount")).alias("amount"))
            .withColumn("cumulative_amount", F.sum("amount").over(so_far).cast(MONEY_TOTAL)))


def credited_gifts(gifts: DataFrame, tracking: DataFrame, contact: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Each gift with the campaign its household opened or clicked last, on the gift's day or up to ``days`` before.

    Touches are reduced to the best one per household and day, and each such row is offered to the days it can
    be credited on, so the join is on equal keys and grows with the input, however busy a household is.
    """
    people = contact.where(F.col("account_id").isNotNull()).select("contact_id", "account_id")
    touches = (tracking.where(F.col("activity").isin(*TOUCHES) & F.col("campaign_id").isNotNull()
                              & F.col("activity_date").isNotNull())
               .groupBy("contact_id", "activity_date").agg(F.min("campaign_id").alias("campaign_id"))
               .join(people, "contact_id").groupBy("account_id", "activity_date").agg(F.min("campaign_id").alias("campaign_id")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    best = (touches.select("*", ahead)
            .groupBy("account_id", F.date_add(F.to_date("activity_date"), F.col("ahead")).alias("day"))
            .agg(F.max_by("campaign_id", "activity_date").alias("campaign_id")))
    return (gifts.withColumn("day", F.to_date("close_date")).join(best, ["account_id", "day"], "left")
            .select("opportunity_id", "account_id", "amount", "close_date", "campaign_id"))


def gifts_per_campaign(credited: DataFrame, campaign: DataFrame) -> DataFrame:
    """Gifts, donors and giving credited to each campaign; the row without campaign holds all other gifts."""
    totals = credited.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("gifts"), F.count_distinct("account_id").alias("donors"), _total(F.sum("amount")).alias("amount"))
    return (totals.join(campaign.select("campaign_id", "campaign_name"), "campaign_id", "left")
            .select("campaign_id", "campaign_name", "gifts", "donors", "amount"))


def _donor_history(gifts: DataFrame, year: int) -> DataFrame:
    """Donors with a gift before ``year``: years since the last one, number of years with gifts (both capped)."""
    return (gifts.where(F.col("close_year") < year).groupBy("account_id").agg(
        F.least(F.lit(year) - F.max("close_year"), F.lit(LONGEST_DORMANCY)).alias("dormant"),
        F.least(F.count_distinct("close_year"), F.lit(MOST_YEARS)).alias("years")))


def donor_return_scores(gifts: DataFrame, report_year: int) -> DataFrame:
    """Each past donor's chance of a gift in ``report_year``: how many donors with a like history came back
    in the year before. Only gifts before ``report_year`` are read.

    ``gifts`` has account_id, amount and close_year.
    """
    dated = gifts.where((F.col("amount") > 0) & F.col("account_id").isNotNull() & (F.col("close_year") < report_year))
    last_year = report_year - 1
    returned = dated.where(F.col("close_year") == last_year).select("account_id", F.lit(1).alias("back")).distinct()
    groups = (_donor_history(dated, last_year).join(returned, "account_id", "left").groupBy("dormant", "years")
              .agg(F.count("back").alias("back"), F.count(F.lit(1)).alias("donors")))
    alike = Window.partitionBy("dormant")  # at most a few dozen groups
    rate = F.sum("back").over(alike) / F.sum("donors").over(alike)
    learned = groups.select("dormant", "years", ((F.col("back") + PRIOR_DONORS * rate) / (F.col("donors") + PRIOR_DONORS)).alias("chance"))
    by_dormancy = groups.groupBy("dormant").agg((F.sum("back") / F.sum("donors")).alias("usual"))
    return (_donor_history(dated, report_year).join(F.broadcast(learned), ["dormant", "years"], "left")
            .join(F.broadcast(by_dormancy), "dormant", "left")
            .select("account_id", F.coalesce("chance", "usual", F.lit(0.0)).alias("score")))


def _address(email: Column) -> Column:
    """A mail address without outer white space, in lower case; null if empty."""
    return F.nullif(F.lower(strip_text(email)), F.lit(""))


def mailing_list(contact: DataFrame, tracking: DataFrame, donors: DataFrame) -> DataFrame:
    """One row per mail address of a labelled donor household, without addresses that anyone opted out."""
    holders = contact.select("contact_id", "account_id", "do_not_contact", _address(F.col("email")).alias("email")).where(
        F.col("email").isNotNull())
    opted_out = tracking.where(F.col("activity").isin(*OPT_OUTS))
    barred = (holders.where("do_not_contact").select("email")
              .unionByName(opted_out.select(_address(F.col("email_address")).alias("email")))
              .unionByName(holders.join(opted_out.select("contact_id"), "contact_id", "left_semi").select("email")))
    labelled = donors.where(F.col("account_id").isNotNull()).select("account_id", "persona")
    first = F.min(F.struct("contact_id", "account_id", "persona")).alias("first")
    return (holders.join(labelled, "account_id").groupBy("email").agg(first)
            .join(barred, "email", "left_anti").select("email", "first.*"))
