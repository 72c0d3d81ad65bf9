"""Campaigns seen together: which ones engage the same households, and how much each adds on the way to a gift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorscope.plans.outreach import TOUCHES
from donorscope.plans.path_returns import Steps, followed, mixing, spread_visits
from donorscope.session import checkpoint_root

CLOSEST = 5
WORD_BITS = 64  # busy households counted at once
BUSY_GROUPS = 256
DIRECT = 4000  # campaigns whose paths are solved as one matrix, in about 0.5 GB


def _household_touches(tracking: DataFrame, contact: DataFrame, *columns: str) -> DataFrame:
    """Distinct (account_id, campaign_id, *columns) of opened and clicked campaigns."""
    touches = tracking.where(F.col("activity").isin(*TOUCHES) & F.col("campaign_id").isNotNull())
    people = contact.where(F.col("account_id").isNotNull()).select("contact_id", "account_id")
    return (touches.select("contact_id", "campaign_id", *columns).distinct().join(people, "contact_id")
            .select("account_id", "campaign_id", *columns).distinct())


def _busy_groups(busy: DataFrame) -> DataFrame:
    """Busy households in groups of 64: ``members`` holds each campaign with one bit per household that it engaged."""
    within = Window.partitionBy("part").orderBy("account_id")
    placed = (busy.withColumn("part", F.pmod(F.xxhash64("account_id"), F.lit(BUSY_GROUPS)))
              .withColumn("place", F.row_number().over(within) - 1))
    bits = placed.select("part", F.floor(F.col("place") / WORD_BITS).alias("word"), F.explode("campaigns").alias("campaign_id"),
                         F.expr(f"shiftleft(1L, place % {WORD_BITS})").alias("bit"))
    return (bits.groupBy("part", "word", "campaign_id").agg(F.bit_or("bit").alias("households")).groupBy("part", "word")
            .agg(F.sort_array(F.collect_list(F.struct("campaign_id", "households"))).alias("members")).select("members"))


def campaign_affinity(tracking: DataFrame, contact: DataFrame, closest: int = CLOSEST) -> DataFrame:
    """Per campaign: the ``closest`` others by shared households over households engaged by either one.

    A household's pairs of campaigns are counted where they arise, so what is shuffled grows with pairs of campaigns and
    not with households. Households that most campaigns engage would make most pairs again and again: they are counted
    64 at a time, as bits.
    """
    checkpoint_root(tracking.sparkSession)
    households = (_household_touches(tracking, contact).groupBy("account_id")
                  .agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns")).checkpoint())
    sizes = households.select(F.explode("campaigns").alias("campaign_id")).groupBy("campaign_id").agg(F.count("*").alias("households"))
    # 64 households of k campaigns make 64 * k * k pairs one by one, and at most n * n of all n campaigns together.
    busy = F.size("campaigns") * 8 > sizes.count()
    single = households.where(~busy).select(F.transform("campaigns", lambda c: F.struct(
        c.alias("campaign_id"), F.lit(1).cast("long").alias("households"))).alias("members"))
    members = single.unionByName(_busy_groups(households.where(busy)))
    pairs = (members.select("members", F.posexplode("members").alias("at", "a"))
             .select("a", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("b"))
             .groupBy(F.col("a.campaign_id").alias("a"), F.col("b.campaign_id").alias("b"))
             .agg(F.sum(F.bit_count(F.col("a.households").bitwiseAND(F.col("b.households")))).alias("shared_households"))
             .where("shared_households > 0"))
    ends = [F.struct(F.col(x).alias("campaign_id"), F.col(y).alias("other_campaign_id")) for x, y in ("ab", "ba")]
    both_ways = pairs.select("shared_households", F.inline(F.array(*ends)))
    either = F.col("households") + F.col("other_households") - F.col("shared_households")
    best = Window.partitionBy("campaign_id").orderBy(F.desc("affinity"), "other_campaign_id")
    return (both_ways.join(sizes, "campaign_id")
            .join(sizes.select(F.col("campaign_id").alias("other_campaign_id"), F.col("households").alias("other_households")), "other_campaign_id")
            .withColumn("affinity", F.col("shared_households") / either).withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= closest)
            .select("campaign_id", "position", "other_campaign_id", "shared_households", "affinity"))


def path_steps(gifts: DataFrame, tracking: DataFrame, contact: DataFrame) -> DataFrame:
    """How often households went from one campaign to the next: source (null: a path's start), target (null: its end), gift
    (whether it ended in one) and steps.

    A day with gifts ends a path. Touches are put in order within each day, and days within each household, so a very
    active household's touches are never sorted in one task.
    """
    touches = (_household_touches(tracking, contact, "activity_date").where(F.col("activity_date").isNotNull())
               .withColumn("day", F.to_date("activity_date")))
    in_day = Window.partitionBy("account_id", "day").orderBy("activity_date", "campaign_id")
    within = (touches.select(F.col("campaign_id").alias("source"), F.lead("campaign_id").over(in_day).alias("target"), F.lit(False).alias("gift"))
              .where("target IS NOT NULL"))

    given = gifts.where(F.col("account_id").isNotNull() & F.col("close_date").isNotNull()).select(
        "account_id", F.to_date("close_date").alias("day"), F.lit(True).alias("gift")).distinct()
    touch = F.when(F.col("campaign_id").isNotNull(), F.struct("activity_date", "campaign_id"))
    days = (touches.withColumn("gift", F.lit(False)).unionByName(given, allowMissingColumns=True).groupBy("account_id", "day")
            .agg(F.min(touch)["campaign_id"].alias("first"), F.max(touch)["campaign_id"].alias("last"), F.max("gift").alias("gift")))
    by_day = Window.partitionBy("account_id").orderBy("day")  # at most one row per day
    days = days.select("first", "last", "gift", F.lag("gift", 1, True).over(by_day).alias("starts"),
                       F.lead("first").over(by_day).alias("next"), F.lead("gift", 1, False).over(by_day).alias("next_gift")).where("last IS NOT NULL")
    starts = days.where("starts").select(F.lit(None).cast("string").alias("source"), F.col("first").alias("target"), F.lit(False).alias("gift"))
    onward = F.when(~F.col("gift"), F.col("next"))
    after = days.select(F.col("last").alias("source"), onward.alias("target"),
                        (onward.isNull() & (F.col("gift") | F.col("next_gift"))).alias("gift"))
    return within.unionByName(starts).unionByName(after).groupBy("source", "target", "gift").agg(F.count("*").alias("steps"))


def _numbered_steps(steps: DataFrame, campaigns: list[str], touches: np.ndarray) -> Steps:
    """Steps between campaigns by their place in ``campaigns``."""
    places = steps.sparkSession.createDataFrame(list(enumerate(campaigns)), "place int, campaign_id string")
    found = (steps.join(places.select(F.col("place").alias("i"), F.col("campaign_id").alias("source")), "source")
             .join(places.select(F.col("place").alias("j"), F.col("campaign_id").alias("target")), "target")
             .select("i", "j", "steps").toArrow())
    source, target, root = found["i"].to_numpy(), found["j"].to_numpy(), np.sqrt(touches)
    return Steps(source, target, found["steps"].to_numpy() / (root[source] * root[target]), len(campaigns))


def _removal_effects(spark: SparkSession, steps: Steps, starts: np.ndarray, gifts: np.ndarray, direct: int) -> np.ndarray:
    """Per campaign: the fraction of the chance to get from start to gift that is lost without it.

    What is lost are the ways through the campaign: the chance to reach it at all times the chance of a gift from there.
    ``starts`` and ``gifts`` are, like the steps, over the root of each campaign's touches.
    """
    if steps.size <= direct:
        onward = np.zeros((steps.size, steps.size))
        onward[steps.source, steps.target] = steps.weight
        visits = np.linalg.inv(np.eye(steps.size) - onward)  # expected visits of each campaign from each campaign
        reached, to_gift, again = starts @ visits, visits @ gifts, np.diag(visits)
    else:
        mixed = mixing(steps)
        reached, to_gift = followed(steps.reversed(), mixed.reversed(), starts), followed(steps, mixed, gifts)
        again = spread_visits(spark, steps, mixed)
    return reached * to_gift / again / (starts @ to_gift)


def path_credit(gifts: DataFrame, tracking: DataFrame, contact: DataFrame, direct: int = DIRECT) -> DataFrame:
    """Per touched campaign: removal_effect, and its credit for the paths that ended in a gift; credits add up to their number.

    Paths are counted by Spark. Up to ``direct`` campaigns are solved as one matrix; with more, the returns to each
    campaign are found in many tasks, each of which gets the counts between pairs of campaigns that follow each other.
    """
    spark = gifts.sparkSession
    checkpoint_root(spark)
    steps = path_steps(gifts, tracking, contact).checkpoint()
    left = F.col("source").isNotNull()
    ends = (steps.groupBy(F.coalesce("source", "target").alias("campaign_id"))
            .agg(*[F.sum(F.when(which, F.col("steps")).otherwise(0)).alias(name)
                   for name, which in (("touches", left), ("starts", ~left), ("gifts", left & F.col("gift")))])
            .orderBy(F.desc("touches"), "campaign_id").toArrow())
    campaigns = ends["campaign_id"].to_pylist()
    touches, starts, given = (ends[name].to_numpy() for name in ("touches", "starts", "gifts"))
    effects = np.zeros(len(campaigns))
    if given.any():
        root = np.sqrt(touches)
        effects = _removal_effects(spark, _numbered_steps(steps, campaigns, touches), starts / root, given / root, direct)
    credit = effects * (given.sum() / effects.sum()) if given.any() else effects
    return spark.createDataFrame(list(zip(campaigns, effects.tolist(), credit.tolist())), "campaign_id string, removal_effect double, credit double")
