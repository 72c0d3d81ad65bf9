"""Email campaigns: which sends are opened, clicked, unsubscribed from, and reach donors who give.

Activity events are joined to their campaign (on id and name) and to the
contact who received them; this engagement table carries lifetime giving and
campaign counters on every event, so sums and means over it are
event-weighted. Rankings, gender cohorts, equal-width open bins and
trailing seven-day windows over contacts' last gift dates are built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.functions.cleaning import COHORT_GENDERS, OPENED, activity_category
from donorscope.functions.formatting import grouped_integer
from donorscope.operators.bins import equal_width_bins, equal_width_edges, with_equal_width_bins, column_range
from donorscope.operators.topn import top_n, top_n_per_group
from donorscope.operators.trailing import trailing_sums
from donorscope.session import checkpoint_root

GIFTS_TOTAL = "decimal(38,2)"
TOP_GIFT_CAMPAIGNS = 5
TOP_OPENED_CAMPAIGNS = 10
LEADERBOARD_SIZE = 5
TOP_PER_ACTIVITY = 5
OPEN_BINS = 10
WINDOW_DAYS = 7

COUNTERS = ("num_opens", "num_clicks", "num_recipients", "num_unsubscribed")


def _with_optional(df: DataFrame, column: str, dtype: str) -> DataFrame:
    """``df`` with ``column``, null where the extract lacks it."""
    return df if column in df.columns else df.withColumn(column, F.lit(None).cast(dtype))


def tracking_with_campaigns(tracking: DataFrame, campaign: DataFrame) -> DataFrame:
    """Each activity event with its campaign's name and counters when id and name both match.

    A renamed, re-cased or null name keeps the event but leaves the campaign
    columns null. The campaign table is a small dimension; Spark broadcasts it
    when its size is under the broadcast threshold and shuffles otherwise.
    """
    sends = campaign.select(
        F.col("campaign_id").alias("_cid"), F.col("campaign_name").alias("campaign_name_campaign"), *COUNTERS)
    events = _with_optional(tracking, "activity_date", "timestamp_ntz").select(
        "campaign_id", "campaign_name", "contact_id", "activity", "activity_date")
    joined = events.join(sends, (events.campaign_id == sends._cid)
                         & (events.campaign_name == sends.campaign_name_campaign), "left")
    return joined.drop("_cid")


def engagement(tracking: DataFrame, campaign: DataFrame, contact: DataFrame) -> DataFrame:
    """The engagement table: events with campaign counters and the contact's household,
    gender, last gift date and lifetime giving (null when the contact is unknown).

    A contact that receives a large share of all email is one hot join key;
    adaptive execution splits such a partition across tasks.
    """
    people = _with_optional(contact, "account_id", "string").select(
        F.col("contact_id").alias("_pid"), F.col("account_id").alias("account_id"),
        "gender", "last_gift_date", "total_gifts")
    events = tracking_with_campaigns(tracking, campaign)
    joined = events.join(people, events.contact_id == people._pid, "left")
    return joined.withColumn("contact_found", F.col("_pid").isNotNull()).drop("_pid")


ENGAGEMENT_COLUMNS = ("campaign_id", "campaign_name", "contact_id", "activity", *COUNTERS,
                      "gender", "last_gift_date", "total_gifts")


def _gift_sum(col: str = "total_gifts") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(GIFTS_TOTAL)


def campaign_performance(eng: DataFrame) -> DataFrame:
    """Per campaign: smallest matched name, summed opens and clicks, smallest recipient count."""
    return (eng.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.min("campaign_name_campaign").alias("campaign_name"),
        F.coalesce(F.sum("num_opens"), F.lit(0)).cast("long").alias("num_opens"),
        F.coalesce(F.sum("num_clicks"), F.lit(0)).cast("long").alias("num_clicks"),
        F.min("num_recipients").cast("long").alias("num_recipients")))


def campaign_engagement(eng: DataFrame) -> DataFrame:
    """Per campaign: opens and unsubscribes counters summed over its events."""
    return (eng.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.coalesce(F.sum("num_opens"), F.lit(0)).cast("long").alias("num_opens"),
        F.coalesce(F.sum("num_unsubscribed"), F.lit(0)).cast("long").alias("num_unsubscribed")))


def highest_unsubscribe_campaigns(eng: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """The campaigns with the most unsubscribes summed over events, ties by campaign id."""
    ranked = top_n(campaign_engagement(eng), [F.desc("num_unsubscribed"), F.asc("campaign_id")], n)
    return ranked.select("rank", "campaign_id", "num_opens", "num_unsubscribed")


def opens_per_campaign(tracking: DataFrame) -> DataFrame:
    """Opened events per campaign (exact 'Opened'; repeats counted)."""
    return (tracking.where((F.col("activity") == OPENED) & F.col("campaign_id").isNotNull())
            .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("opened_events")))


def top_campaigns_by_open_events(tracking: DataFrame, n: int = TOP_OPENED_CAMPAIGNS) -> DataFrame:
    """The campaigns with the most Opened events, ties by campaign id."""
    return top_n(opens_per_campaign(tracking), [F.desc("opened_events"), F.asc("campaign_id")], n).select(
        "rank", "campaign_id", "opened_events")


LEADER_COLUMNS = ("campaign_id", "campaign_name", "num_opens", "num_clicks", "num_recipients")


def highest_performing_campaigns(campaign: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top rows of the campaign table by opens, then clicks (nulls last), ties by id."""
    order = [F.desc_nulls_last("num_opens"), F.desc_nulls_last("num_clicks"), F.asc("campaign_id")]
    return top_n(campaign.select(*LEADER_COLUMNS), order, n, "position").select("position", *LEADER_COLUMNS)


def lowest_performing_campaigns(campaign: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Bottom rows by opens, then clicks (nulls last), shown largest first."""
    bottom = campaign.select(*LEADER_COLUMNS).orderBy(
        F.asc_nulls_last("num_opens"), F.asc_nulls_last("num_clicks"), F.asc("campaign_id")).limit(n)
    shown = [F.desc_nulls_last("num_opens"), F.desc_nulls_last("num_clicks"), F.asc("campaign_id")]
    return top_n(bottom, shown, n, "position").select("position", *LEADER_COLUMNS)


def campaign_leaderboard(campaign: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Highest then lowest campaigns in one table; a campaign in both appears twice."""
    high = highest_performing_campaigns(campaign, n).withColumn("side", F.lit("highest"))
    low = lowest_performing_campaigns(campaign, n).withColumn("side", F.lit("lowest"))
    return high.unionByName(low).select("side", "position", *LEADER_COLUMNS)


def leaderboard_report(board: DataFrame) -> DataFrame:
    """The leaderboard with counters as comma-grouped whole numbers (empty for null)."""
    def text(c: str) -> F.Column:
        return F.coalesce(grouped_integer(F.col(c)), F.lit(""))
    return board.select("side", "position", "campaign_id", "campaign_name",
                        text("num_opens").alias("opens"), text("num_clicks").alias("clicks"),
                        text("num_recipients").alias("recipients"))


def with_activity_category(df: DataFrame) -> DataFrame:
    """Add ``activity_cat``: 'Unsubscribed' or 'Others'."""
    return df.withColumn("activity_cat", activity_category(F.col("activity")))


def gifts_by_activity(eng: DataFrame) -> DataFrame:
    """Lifetime giving per (campaign, activity); null keys form their own groups."""
    return eng.groupBy("campaign_id", "activity").agg(_gift_sum().alias("gifts_total"))


def gifts_by_activity_category(eng: DataFrame) -> DataFrame:
    """Lifetime giving per (campaign, activity category)."""
    return with_activity_category(eng).groupBy("campaign_id", "activity_cat").agg(_gift_sum().alias("gifts_total"))


def _gift_order() -> list[F.Column]:
    return [F.desc("gifts_total"), F.asc_nulls_last("campaign_id")]


def top_campaigns_per_activity(eng: DataFrame, n: int = TOP_PER_ACTIVITY) -> DataFrame:
    """Per non-null activity, the campaigns with the most lifetime giving among their events."""
    sums = gifts_by_activity(eng).where(F.col("activity").isNotNull())
    return top_n_per_group(sums, ["activity"], _gift_order(), n).select("activity", "rank", "campaign_id", "gifts_total")


def top_campaigns_per_category(eng: DataFrame, n: int = TOP_PER_ACTIVITY) -> DataFrame:
    """Per activity category, the campaigns with the most lifetime giving among their events."""
    sums = gifts_by_activity_category(eng)
    return top_n_per_group(sums, ["activity_cat"], _gift_order(), n).select(
        "activity_cat", "rank", "campaign_id", "gifts_total")


def top_campaigns_by_count(eng: DataFrame, n: int = TOP_PER_ACTIVITY) -> DataFrame:
    """Per activity category, the campaigns with the most events, ties by campaign id."""
    counts = (with_activity_category(eng.where(F.col("campaign_id").isNotNull()))
              .groupBy("activity_cat", "campaign_id").agg(F.count(F.lit(1)).alias("events")))
    return top_n_per_group(counts, ["activity_cat"], [F.desc("events"), F.asc("campaign_id")], n).select(
        "activity_cat", "rank", "campaign_id", "events")


def filter_engagement(eng: DataFrame, activities: list[str] | None = None,
                      genders: list[str] | None = None) -> DataFrame:
    """Events whose activity and gender are among the given labels (exact, case-sensitive);
    ``None`` keeps every value of that column."""
    out = eng
    if activities is not None:
        out = out.where(F.col("activity").isin(*activities))
    if genders is not None:
        out = out.where(F.col("gender").isin(*genders))
    return out


def gender_cohort(eng: DataFrame) -> DataFrame:
    """Events of contacts whose gender is exactly 'Male' or 'Female'."""
    return filter_engagement(eng, genders=list(COHORT_GENDERS))


def engagement_cohort_filter(eng: DataFrame) -> DataFrame:
    """Opened events of contacts recorded exactly as 'Male' or 'Female'."""
    return filter_engagement(eng, activities=[OPENED], genders=list(COHORT_GENDERS))


def _rounded_mean(col: str) -> F.Column:
    return F.bround(F.try_divide(F.sum(col).cast("double"), F.count(col)), 0).cast("long")


def gender_engagement(eng: DataFrame) -> DataFrame:
    """Per cohort gender: non-null counts and half-even rounded means of opens, giving and clicks."""
    measures = ("num_opens", "total_gifts", "num_clicks")
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"{m}_count"), _rounded_mean(m).alias(f"{m}_mean")]
    return gender_cohort(eng).groupBy("gender").agg(*aggs)


def gender_avg_gifts(eng: DataFrame) -> DataFrame:
    """Mean lifetime giving of each cohort gender's events, rounded half-even to a whole number."""
    return gender_cohort(eng).groupBy("gender").agg(_rounded_mean("total_gifts").alias("avg_total_gifts"))


def top_campaigns_by_gifts(eng: DataFrame, n: int = TOP_GIFT_CAMPAIGNS) -> DataFrame:
    """The campaigns whose events carry the most lifetime giving, ties by campaign id."""
    sums = eng.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(_gift_sum().alias("gifts_total"))
    return top_n(sums, [F.desc("gifts_total"), F.asc("campaign_id")], n).select("rank", "campaign_id", "gifts_total")


def restrict_to_campaigns(eng: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Events of the given campaigns; the campaign list is a top-n result, so its broadcast is bounded."""
    keys = F.broadcast(campaigns.select("campaign_id").distinct())
    return eng.join(keys, "campaign_id", "left_semi")


def top_gift_campaign_events(eng: DataFrame, n: int = TOP_GIFT_CAMPAIGNS) -> DataFrame:
    """Events of the top campaigns by lifetime giving."""
    return restrict_to_campaigns(eng, top_campaigns_by_gifts(eng, n))


def gifts_by_opens_bin(eng: DataFrame, n: int = TOP_GIFT_CAMPAIGNS, bins: int = OPEN_BINS) -> DataFrame:
    """For the top gift campaigns: lifetime giving per campaign and equal-width open-count bin.

    Every (campaign, bin) pair appears, with 0 when no event falls in it.
    """
    # One pass over the events leaves a row per campaign and counter value; all else is derived from those.
    checkpoint_root(eng.sparkSession)
    events = (eng.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id", "num_opens")
              .agg(F.sum("total_gifts").alias("total_gifts")).checkpoint())
    top = top_campaigns_by_gifts(events, n).select("campaign_id")
    events = restrict_to_campaigns(events, top)
    lo, hi = column_range(events, "num_opens")
    if lo is None:
        return (top.select("campaign_id", F.lit(None).cast("int").alias("bin"),
                           F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
                           F.lit(0).cast(GIFTS_TOTAL).alias("gifts_total")).where(F.lit(False)))
    edges = equal_width_edges(lo, hi, bins)
    binned = with_equal_width_bins(events.where(F.col("num_opens").isNotNull()), "num_opens", edges)
    sums = binned.groupBy("campaign_id", "bin").agg(_gift_sum().alias("gifts_total"))
    edge_array = F.array(*[F.lit(float(e)) for e in edges])
    grid = top.select("campaign_id", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).withColumns({
        "bin_lo": F.element_at(edge_array, F.col("bin")),
        "bin_hi": F.element_at(edge_array, F.col("bin") + 1)})
    return (grid.join(sums, ["campaign_id", "bin"], "left")
            .select("campaign_id", "bin", "bin_lo", "bin_hi",
                    F.coalesce(F.col("gifts_total"), F.lit(0).cast(GIFTS_TOTAL)).alias("gifts_total")))


def opens_equal_width_bins(campaign: DataFrame, bins: int = OPEN_BINS) -> DataFrame:
    """Each campaign's equal-width, right-closed open-count bin over the campaign table."""
    binned, _ = equal_width_bins(campaign.select("campaign_id", "num_opens"), "num_opens", bins)
    return binned.select("campaign_id", "num_opens", "bin", "bin_lo", "bin_hi")


# Seven-day windows. Frames compare contacts' last gift dates with each other
# (not email dates): for a date d, the frame is [d - 7 days, d], both ends
# inclusive. Events are first reduced to one row per date (and campaign), so
# the window input is bounded by the calendar rather than by event volume,
# which also removes the skew of a campaign that holds many events.

def opened_count_7d(eng: DataFrame, days: int = WINDOW_DAYS, date_col: str = "last_gift_date") -> DataFrame:
    """For each Opened event, the Opened events of any campaign dated in its trailing frame."""
    opens = eng.where(F.col("activity") == OPENED)
    per_date = (opens.where(F.col(date_col).isNotNull()).groupBy(date_col)
                .agg(F.count(F.lit(1)).alias("opened")))
    trailing = trailing_sums(per_date, [], date_col, ["opened"], days).select(
        F.col(date_col).alias("_d"), F.col("opened_trailing").alias("opened_7d"))
    joined = opens.join(trailing, opens[date_col] == trailing["_d"], "left")
    return joined.select("campaign_id", "contact_id", F.col(date_col).alias("last_gift_date"),
                         F.coalesce(F.col("opened_7d"), F.lit(0)).cast("long").alias("opened_7d"))


def _opened_gift_frames(events: DataFrame, days: int, date_col: str) -> DataFrame:
    """Per (campaign, date) of any event: trailing sum and count of Opened events' gifts."""
    opened = F.col("activity") == OPENED
    per_date = (events.where(F.col(date_col).isNotNull()).groupBy("campaign_id", date_col).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(opened, F.col("total_gifts"))).alias("gift_sum"),
        F.count(F.when(opened, F.col("total_gifts"))).alias("gift_n")))
    framed = trailing_sums(per_date, ["campaign_id"], date_col, ["gift_sum", "gift_n"], days)
    return framed.withColumn("avg_gifts_7d", F.try_divide(F.col("gift_sum_trailing").cast("double"),
                                                          F.col("gift_n_trailing")))


def avg_gifts_7d(eng: DataFrame, tracking: DataFrame, n: int = TOP_OPENED_CAMPAIGNS,
                 days: int = WINDOW_DAYS, date_col: str = "last_gift_date") -> DataFrame:
    """For events of the most-opened campaigns: mean lifetime giving of the campaign's
    Opened events in the trailing frame of the event's date (null without a date)."""
    events = restrict_to_campaigns(eng, top_campaigns_by_open_events(tracking, n))
    frames = _opened_gift_frames(events, days, date_col).select(
        F.col("campaign_id").alias("_cid"), F.col(date_col).alias("_d"), "avg_gifts_7d")
    joined = events.join(frames, (events.campaign_id == frames._cid) & (events[date_col] == frames._d), "left")
    return joined.select("campaign_id", "contact_id", "activity", F.col(date_col).alias("last_gift_date"),
                         "avg_gifts_7d")


def campaign_avg_gifts_7d(eng: DataFrame, tracking: DataFrame, n: int = TOP_OPENED_CAMPAIGNS,
                          days: int = WINDOW_DAYS, date_col: str = "last_gift_date") -> DataFrame:
    """Per most-opened campaign: the event-weighted mean of the seven-day mean giving.

    Each per-date frame value is weighted by its number of events, which equals
    averaging over the events without joining the frames back to them.
    """
    top = top_campaigns_by_open_events(tracking, n).select("campaign_id")
    events = restrict_to_campaigns(eng, top)
    frames = _opened_gift_frames(events, days, date_col)
    weighted = frames.where(F.col("avg_gifts_7d").isNotNull()).groupBy("campaign_id").agg(
        F.try_divide(F.sum(F.col("avg_gifts_7d") * F.col("events")), F.sum("events")).alias("avg_gifts_7d"))
    return top.join(weighted, "campaign_id", "left").select("campaign_id", "avg_gifts_7d")


def campaign_gifts_7d(eng: DataFrame, days: int = WINDOW_DAYS, date_col: str = "last_gift_date") -> DataFrame:
    """Per campaign: the trailing-frame giving of each dated event, added over its events.

    Overlapping frames count a gift repeatedly; a campaign without dated events gives 0.
    """
    keyed = eng.where(F.col("campaign_id").isNotNull())
    per_date = (keyed.where(F.col(date_col).isNotNull()).groupBy("campaign_id", date_col).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("total_gifts"), F.lit(0)).alias("gifts")))
    framed = trailing_sums(per_date, ["campaign_id"], date_col, ["gifts"], days)
    totals = framed.groupBy("campaign_id").agg(
        F.sum(F.col("events") * F.col("gifts_trailing")).alias("gifts_7d_total"))
    campaigns = keyed.select("campaign_id").distinct()
    return campaigns.join(totals, "campaign_id", "left").select(
        "campaign_id", F.coalesce(F.col("gifts_7d_total"), F.lit(0)).cast(GIFTS_TOTAL).alias("gifts_7d_total"))


def top_campaigns_gifts_7d(eng: DataFrame, campaign: DataFrame, n: int = LEADERBOARD_SIZE,
                           days: int = WINDOW_DAYS) -> DataFrame:
    """The highest-performing campaigns ordered by their seven-day gift totals."""
    best = highest_performing_campaigns(campaign, n)
    totals = campaign_gifts_7d(restrict_to_campaigns(eng, best), days)
    joined = best.drop("position").join(totals, "campaign_id", "left").withColumn(
        "gifts_7d_total", F.coalesce(F.col("gifts_7d_total"), F.lit(0).cast(GIFTS_TOTAL)))
    return top_n(joined, [F.desc("gifts_7d_total"), F.asc("campaign_id")], n, "position").select(
        "position", "campaign_id", "campaign_name", "num_opens", "num_clicks", "gifts_7d_total")


def engagement_with_personas(eng: DataFrame, donors: DataFrame, key: str = "account_id") -> DataFrame:
    """Events with the persona of the donor whose account id equals the event's ``key`` column.

    ``key`` defaults to the contact's household account; ``'contact_id'``
    matches contact ids to account ids directly.
    """
    personas = donors.where(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("_aid"), "persona")
    joined = eng.join(personas, eng[key] == personas._aid, "left")
    return joined.drop("_aid")


def opens_by_persona(eng_personas: DataFrame) -> DataFrame:
    """Opened events per persona, largest first; events without a persona are dropped."""
    return (eng_personas.where((F.col("activity") == OPENED) & F.col("persona").isNotNull())
            .groupBy("persona").agg(F.count(F.lit(1)).alias("opened_events"))
            .orderBy(F.desc("opened_events"), F.asc("persona")))


def persona_campaign_activity(eng_personas: DataFrame) -> DataFrame:
    """Events per (persona, activity category) for events with a persona."""
    return (with_activity_category(eng_personas.where(F.col("persona").isNotNull()))
            .groupBy("persona", "activity_cat").agg(F.count(F.lit(1)).alias("events")))


def approx_distinct_openers(tracking: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct contacts who opened each campaign (HyperLogLog++, mergeable partials)."""
    opens = tracking.where((F.col("activity") == OPENED) & F.col("campaign_id").isNotNull()
                           & F.col("contact_id").isNotNull())
    return opens.groupBy("campaign_id").agg(
        F.approx_count_distinct("contact_id", relative_sd).cast("long").alias("openers"))


def campaign_engagement_rates(campaign: DataFrame) -> DataFrame:
    """Per campaign send: open, click, click-to-open and unsubscribe rates from its counters.

    A rate is null when its denominator is null or zero.
    """
    def rate(num: str, den: str) -> F.Column:
        return F.try_divide(F.col(num).cast("double"), F.when(F.col(den) != 0, F.col(den)))
    return campaign.select(
        "campaign_id", "campaign_name",
        rate("num_opens", "num_recipients").alias("open_rate"),
        rate("num_clicks", "num_recipients").alias("click_rate"),
        rate("num_clicks", "num_opens").alias("click_to_open_rate"),
        rate("num_unsubscribed", "num_recipients").alias("unsubscribe_rate"))
