"""One entry point per report table: ``name(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the six extracts (``account``,
``opportunity``, ``address``, ``campaign``, ``contact``, ``tracking``) as
Parquet tables or CRM CSV exports. Each function reads what it needs and
returns a lazy DataFrame; jobs that write tables (the reports, the typed
extract load, the current-gift merge and the streaming jobs) write them to a
new folder under the session's checkpoint root.

Dates are fixed by parameters, never by the clock: ages and dormancy are
measured at ``AS_OF_YEAR`` and the comparison years are that year and the
one before.

Nothing stays cached between calls, so each call reads the extracts as they are.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.functions.cleaning import parse_amount
from donorscope.operators.topn import distinct_labels
from donorscope.plans import audit as AU
from donorscope.plans import campaign_paths as CP
from donorscope.plans import campaign_reach as CR
from donorscope.plans import campaigns as C
from donorscope.plans import churches as CH
from donorscope.plans import gift_versions as GV
from donorscope.plans import giving_history as GH
from donorscope.plans import handover as H
from donorscope.plans import lifetime_value as LV
from donorscope.plans import outreach as O
from donorscope.plans import personas as P
from donorscope.plans import reports as R
from donorscope.session import scratch_path
from donorscope.sources.contract import check_contract
from donorscope.sources.extracts import Tables
from donorscope.sources.extracts import extract_load as _extract_load
from donorscope.sources.extracts import write_table
from donorscope.streaming import feeds as S

AS_OF_YEAR = 2024


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _eng(t: Tables) -> DataFrame:
    return C.engagement(t.tracking, t.campaign, t.contact)


def _persona(t: Tables) -> P.PersonaAnalysis:
    return P.PersonaAnalysis(t.opportunity, AS_OF_YEAR, AS_OF_YEAR)


# ---- persona analysis ---------------------------------------------------

def account_close_months(spark, data_dir):
    """Every account with its last close date and that date's month number."""
    return P.account_close_months(_t(spark, data_dir).account)


def gift_close_periods(spark, data_dir):
    """Every gift row with its parsed amount, close date, close year and close month."""
    return P.gift_close_periods(_t(spark, data_dir).opportunity)


def gift_amount_normalize(spark, data_dir):
    """Each gift's amount text next to the money value read from it (null when unreadable)."""
    gifts = _t(spark, data_dir).opportunity
    return gifts.select("opportunity_id", "amount", parse_amount(F.col("amount")).alias("amount_value"))


def donor_summary(spark, data_dir):
    """One giving-summary row per account: amount, date, count and year-comparison measures plus tenure."""
    return _persona(_t(spark, data_dir)).summary


def donor_amount_stats(spark, data_dir):
    """Per account: smallest, largest, mean and total gift amount, zero and negative gifts included."""
    return _persona(_t(spark, data_dir)).summary.select(*P.AMOUNT_STATS)


def donor_date_stats(spark, data_dir):
    """Per account: first and latest gift year and the min, mean and max gift month number."""
    return _persona(_t(spark, data_dir)).summary.select(*P.DATE_STATS)


def donor_gift_counts(spark, data_dir):
    """Per account: dated gifts with a positive amount."""
    return _persona(_t(spark, data_dir)).summary.select(*P.GIFT_COUNTS)


def donor_year_comparison(spark, data_dir):
    """Per account: gift count, total and mean in the report year and the year before."""
    return _persona(_t(spark, data_dir)).summary.select(*P.YEAR_COMPARISON)


def donor_tenure_metrics(spark, data_dir):
    """Per account: age and dormancy in years, and giving and gifts per year of age."""
    return _persona(_t(spark, data_dir)).summary.select(*P.TENURE)


def yearly_giving_flags(spark, data_dir):
    """Per account: positive gifts in each of the last six years, a flag per year and their sum."""
    return P.yearly_giving_flags(_persona(_t(spark, data_dir)).gifts, AS_OF_YEAR)


def value_donors(spark, data_dir):
    """Accounts with positive total giving, with their gift count and dormancy."""
    return P.value_donors(_persona(_t(spark, data_dir)).summary).select("account_id", "amount_total", "non_zero_counts",
                                                      "dormancy_years")


def potential_donors(spark, data_dir):
    """Accounts with gift rows whose total giving is zero or negative."""
    return _persona(_t(spark, data_dir)).potential.select("account_id", "amount_total", "account_age",
                                                          "dormancy_years")


def address_distribution(spark, data_dir):
    """Mailing addresses per (state, city), values compared exactly as stored."""
    return P.address_distribution(_t(spark, data_dir).address)


def donor_quantile_summary(spark, data_dir):
    """Fourteen interpolated quantiles of value donors' total giving, gift count and dormancy."""
    return _persona(_t(spark, data_dir)).quantile_summary()


def donor_percentile_ranks(spark, data_dir):
    """Each value donor's average-tie percentile rank of total giving, gift count and dormancy."""
    ranked = _persona(_t(spark, data_dir)).percentile_ranks()
    return ranked.select("account_id", *[f"{c}_percentiles" for c in P.SUMMARY_MEASURES])


def persona_thresholds(spark, data_dir):
    """The persona cut-offs: 0.33 and 0.67 giving quantiles and median dormancy of value donors."""
    return _persona(_t(spark, data_dir)).thresholds_frame()


def donor_personas(spark, data_dir):
    """Each value donor with a known dormancy, labelled with one of six personas."""
    return _persona(_t(spark, data_dir)).donors.select("account_id", "amount_total", "dormancy_years", "persona")


def persona_profiles(spark, data_dir):
    """Labelled donors with their persona's colour group, display order and description."""
    donors = _persona(_t(spark, data_dir)).donors
    return P.persona_profiles(donors).select("account_id", "persona", "group", "display_order", "description")


def personas_present(spark, data_dir):
    """The personas that occur among labelled donors, with their display order."""
    return P.personas_present(_persona(_t(spark, data_dir)).donors)


def accounts_with_personas(spark, data_dir):
    """Every account with its close month and, where it is a labelled donor, measures and persona."""
    t = _t(spark, data_dir)
    enriched = P.accounts_with_personas(t.account, _persona(t).donors)
    return enriched.select("account_id", "record_type", "last_close_month", "amount_total", "dormancy_years",
                           "persona", "group")


def donor_histograms(spark, data_dir):
    """Labelled donors per fixed bin of total giving, gift count and dormancy."""
    return P.donor_histograms(_persona(_t(spark, data_dir)).donors)


def persona_stats(spark, data_dir):
    """Per persona: total and mean giving, donors, total and mean gift count, mean dormancy."""
    return P.persona_stats(_persona(_t(spark, data_dir)).donors)


def persona_gift_activity(spark, data_dir):
    """Total positive gift count per persona, most active first."""
    return P.persona_gift_activity(_persona(_t(spark, data_dir)).donors)


def top_donors_per_persona(spark, data_dir):
    """The ten largest donors by total giving in each persona."""
    return P.top_donors_per_persona(_persona(_t(spark, data_dir)).donors)


def top_donors_report(spark, data_dir):
    """Display table of the top donors per persona: '#rank', shortened id, '$1,234', counts, '3.0'."""
    return P.top_donors_report(P.top_donors_per_persona(_persona(_t(spark, data_dir)).donors))


def persona_by_state(spark, data_dir):
    """Distinct labelled donors per mailing state and persona."""
    t = _t(spark, data_dir)
    return P.persona_by_state(_persona(t).donors, t.address)


def church_persona_mix(spark, data_dir):
    """Labelled donors and their giving per persona, split into churches and other accounts."""
    t = _t(spark, data_dir)
    return P.church_persona_mix(_persona(t).donors, CH.church_flags(t.account))


def approx_persona_thresholds(spark, data_dir, accuracy: int = 10_000):
    """Persona cut-offs from approximate quantiles, for very many donors."""
    value = P.value_donors(_persona(_t(spark, data_dir)).summary)
    return value.agg(
        F.percentile_approx(F.col("amount_total").cast("double"), P.LOW_TIER_QUANTILE, accuracy).alias("q33"),
        F.percentile_approx(F.col("amount_total").cast("double"), P.HIGH_TIER_QUANTILE, accuracy).alias("q67"),
        F.percentile_approx(F.col("dormancy_years").cast("double"), P.MEDIAN, accuracy).alias("median_dormancy"))


def approx_donor_quantile_summary(spark, data_dir, accuracy: int = 10_000):
    """The fourteen-quantile summary from approximate quantiles, for very many donors."""
    value = P.value_donors(_persona(_t(spark, data_dir)).summary)
    probs = [float(q) for q in P.SUMMARY_QUANTILES]
    nulls = F.array_repeat(F.lit(None).cast("double"), len(probs))
    arrays = value.agg(
        F.array(*[F.lit(q) for q in probs]).alias("quantile"),
        *[F.coalesce(F.percentile_approx(F.col(c).cast("double"), probs, accuracy), nulls).alias(c)
          for c in P.SUMMARY_MEASURES])
    zipped = arrays.select(F.inline(F.arrays_zip("quantile", *P.SUMMARY_MEASURES)))
    return zipped.select("quantile", *[F.col(c).cast("double").alias(c) for c in P.SUMMARY_MEASURES])


def persona_report(spark, data_dir):
    """Whole persona job: writes its five report tables and returns the classified donors."""
    return R.persona_report(_t(spark, data_dir), scratch_path(spark, "persona_report"), AS_OF_YEAR, AS_OF_YEAR)


# ---- church analysis -----------------------------------------------------

def church_flags(spark, data_dir):
    """Every account with whether its record type marks a religious institution."""
    return CH.church_flags(_t(spark, data_dir).account)


def first_gift_year_clean(spark, data_dir):
    """Accounts whose first gift year reads as a number, truncated to a whole year."""
    return CH.first_gift_year_clean(_t(spark, data_dir).account)


def closed_gifts(spark, data_dir):
    """Gift rows whose probability marks them as closed."""
    return CH.closed_gifts(_t(spark, data_dir).opportunity)


def closed_gifts_with_accounts(spark, data_dir):
    """Closed, dated gifts with parsed amounts joined to accounts with a valid first gift year."""
    t = _t(spark, data_dir)
    return CH.closed_gifts_with_accounts(t.opportunity, t.account)


def donors_gained_per_year(spark, data_dir):
    """Accounts gained per first-gift year: total, churches and others, over a gap-free range."""
    return CH.donors_gained_per_year(_t(spark, data_dir).account)


def closed_giving_by_year(spark, data_dir):
    """Closed giving per year: total, churches and others, over a gap-free range."""
    t = _t(spark, data_dir)
    return CH.closed_giving_by_year(CH.closed_gifts_with_accounts(t.opportunity, t.account))


def closed_giving_by_month(spark, data_dir):
    """Closed giving per month number over the last three calendar years: total, churches, others."""
    t = _t(spark, data_dir)
    return CH.closed_giving_by_month(CH.closed_gifts_with_accounts(t.opportunity, t.account), AS_OF_YEAR)


def giving_series_report(spark, data_dir):
    """Both closed-giving series with short dollar labels and month names."""
    t = _t(spark, data_dir)
    closed = CH.closed_gifts_with_accounts(t.opportunity, t.account)
    monthly = CH.monthly_closed_giving(closed)
    return CH.giving_series_report(CH.closed_giving_by_year(closed, monthly),
                                   CH.closed_giving_by_month(closed, AS_OF_YEAR, monthly=monthly))


def distinct_record_types(spark, data_dir):
    """The distinct account record types, compared exactly, null included."""
    return distinct_labels(_t(spark, data_dir).account, "record_type")


def church_report(spark, data_dir):
    """Whole church job: writes its three series tables and returns closed giving by year."""
    return R.church_report(_t(spark, data_dir), scratch_path(spark, "church_report"), AS_OF_YEAR)


# ---- email campaign analysis -----------------------------------------------

def tracking_with_campaigns(spark, data_dir):
    """Each activity event with its campaign's name and counters when id and name both match."""
    t = _t(spark, data_dir)
    return C.tracking_with_campaigns(t.tracking, t.campaign)


def engagement_events(spark, data_dir):
    """The engagement table: events with campaign counters and the contact's gender, last gift date and giving."""
    return _eng(_t(spark, data_dir)).select(*C.ENGAGEMENT_COLUMNS)


def activity_categories(spark, data_dir):
    """Each activity event categorised as Unsubscribed or Others."""
    tracking = _t(spark, data_dir).tracking
    return C.with_activity_category(tracking.select("campaign_id", "contact_id", "activity"))


def distinct_activities(spark, data_dir):
    """The distinct activity labels, compared exactly, null included."""
    return distinct_labels(_t(spark, data_dir).tracking, "activity")


def engagement_cohort_filter(spark, data_dir):
    """Opened events of contacts recorded exactly as Male or Female."""
    return C.engagement_cohort_filter(_eng(_t(spark, data_dir))).select(
        "campaign_id", "contact_id", "activity", "gender", "total_gifts")


def campaign_performance(spark, data_dir):
    """Per campaign: matched name, summed opens and clicks, recipient count."""
    return C.campaign_performance(_eng(_t(spark, data_dir)))


def campaign_engagement(spark, data_dir):
    """Per campaign: opens and unsubscribes counters summed over its events."""
    return C.campaign_engagement(_eng(_t(spark, data_dir)))


def opens_per_campaign(spark, data_dir):
    """Opened events per campaign."""
    return C.opens_per_campaign(_t(spark, data_dir).tracking)


def top_campaigns_by_open_events(spark, data_dir):
    """The ten campaigns with the most Opened events."""
    return C.top_campaigns_by_open_events(_t(spark, data_dir).tracking)


def highest_performing_campaigns(spark, data_dir):
    """The top five campaign rows by opens, then clicks."""
    return C.highest_performing_campaigns(_t(spark, data_dir).campaign)


def lowest_performing_campaigns(spark, data_dir):
    """The bottom five campaign rows by opens, then clicks, shown largest first."""
    return C.lowest_performing_campaigns(_t(spark, data_dir).campaign)


def highest_unsubscribe_campaigns(spark, data_dir):
    """The five campaigns with the most unsubscribes summed over their events."""
    return C.highest_unsubscribe_campaigns(_eng(_t(spark, data_dir)))


def campaign_leaderboard(spark, data_dir):
    """Highest then lowest five campaigns in one table, duplicates kept."""
    return C.campaign_leaderboard(_t(spark, data_dir).campaign)


def leaderboard_report(spark, data_dir):
    """The leaderboard with counters written as comma-grouped whole numbers."""
    return C.leaderboard_report(C.campaign_leaderboard(_t(spark, data_dir).campaign))


def gifts_by_activity(spark, data_dir):
    """Lifetime giving summed per campaign and activity, null keys kept."""
    return C.gifts_by_activity(_eng(_t(spark, data_dir)))


def gifts_by_activity_category(spark, data_dir):
    """Lifetime giving summed per campaign and activity category."""
    return C.gifts_by_activity_category(_eng(_t(spark, data_dir)))


def top_campaigns_per_activity(spark, data_dir):
    """For each activity, the five campaigns with the most lifetime giving among their events."""
    return C.top_campaigns_per_activity(_eng(_t(spark, data_dir)))


def top_campaigns_per_category(spark, data_dir):
    """For each activity category, the five campaigns with the most lifetime giving."""
    return C.top_campaigns_per_category(_eng(_t(spark, data_dir)))


def top_campaigns_by_count(spark, data_dir):
    """For each activity category, the five campaigns with the most events."""
    return C.top_campaigns_by_count(_eng(_t(spark, data_dir)))


def gender_engagement(spark, data_dir):
    """For Male and Female contacts' events: counts and rounded means of opens, giving and clicks."""
    return C.gender_engagement(_eng(_t(spark, data_dir)))


def gender_avg_gifts(spark, data_dir):
    """Mean lifetime giving of Male and Female contacts' events, as a whole number."""
    return C.gender_avg_gifts(_eng(_t(spark, data_dir)))


def top_campaigns_by_gifts(spark, data_dir):
    """The five campaigns whose events carry the most lifetime giving."""
    return C.top_campaigns_by_gifts(_eng(_t(spark, data_dir)))


def top_gift_campaign_events(spark, data_dir):
    """Engagement events of the five top campaigns by lifetime giving."""
    return C.top_gift_campaign_events(_eng(_t(spark, data_dir))).select(
        "campaign_id", "contact_id", "activity", "num_opens", "total_gifts")


def gifts_by_opens_bin(spark, data_dir):
    """For the top five gift campaigns: lifetime giving per campaign and equal-width open bin."""
    return C.gifts_by_opens_bin(_eng(_t(spark, data_dir)))


def opens_equal_width_bins(spark, data_dir):
    """Each campaign's equal-width, right-closed open-count bin."""
    return C.opens_equal_width_bins(_t(spark, data_dir).campaign)


def opened_count_7d(spark, data_dir):
    """For each Opened event: Opened events of any campaign in the trailing seven days of last gift date."""
    return C.opened_count_7d(_eng(_t(spark, data_dir)))


def avg_gifts_7d(spark, data_dir):
    """For events of the most-opened campaigns: mean giving of the campaign's Opened events in the trailing week."""
    t = _t(spark, data_dir)
    return C.avg_gifts_7d(_eng(t), t.tracking)


def campaign_avg_gifts_7d(spark, data_dir):
    """Per most-opened campaign: the event-weighted mean of the seven-day mean giving."""
    t = _t(spark, data_dir)
    return C.campaign_avg_gifts_7d(_eng(t), t.tracking)


def campaign_gifts_7d(spark, data_dir):
    """Per campaign: trailing seven-day giving of each dated event, added over its events."""
    return C.campaign_gifts_7d(_eng(_t(spark, data_dir)))


def top_campaigns_gifts_7d(spark, data_dir):
    """The five highest-performing campaigns ordered by their seven-day gift totals."""
    t = _t(spark, data_dir)
    return C.top_campaigns_gifts_7d(_eng(t), t.campaign)


def engagement_with_personas(spark, data_dir):
    """Engagement events with the persona of the contact's household account."""
    t = _t(spark, data_dir)
    joined = C.engagement_with_personas(_eng(t), _persona(t).donors)
    return joined.select("campaign_id", "contact_id", "account_id", "activity", "persona")


def opens_by_persona(spark, data_dir):
    """Opened events per donor persona, largest first."""
    t = _t(spark, data_dir)
    return C.opens_by_persona(C.engagement_with_personas(_eng(t), _persona(t).donors))


def persona_campaign_activity(spark, data_dir):
    """Events per donor persona and activity category."""
    t = _t(spark, data_dir)
    return C.persona_campaign_activity(C.engagement_with_personas(_eng(t), _persona(t).donors))


def approx_distinct_openers(spark, data_dir):
    """Approximate distinct contacts who opened each campaign."""
    return C.approx_distinct_openers(_t(spark, data_dir).tracking)


def campaign_report(spark, data_dir):
    """Whole campaign job: writes its report tables and returns the seven-day leaderboard."""
    t = _t(spark, data_dir)
    return R.campaign_report(t, scratch_path(spark, "campaign_report"), lambda: _persona(t).donors)


# ---- whole runs, loading and data quality ------------------------------------

def full_report_run(spark, data_dir):
    """Persona, campaign and church jobs in order, each gated by its input check; one status row each."""
    return R.run_report(spark, data_dir, scratch_path(spark, "full_report_run"), AS_OF_YEAR, AS_OF_YEAR)


def extract_load(spark, data_dir):
    """Typed load of the six extracts with missing-value tokens made null; one count row per table."""
    return _extract_load(spark, data_dir, scratch_path(spark, "extract_load"))


def input_contract_check(spark, data_dir):
    """Every required column of each analysis and whether its table has it."""
    t = _t(spark, data_dir)
    tables = {name: t.try_get(name) for name in ("account", "opportunity", "address",
                                                  "campaign", "contact", "tracking")}
    return check_contract(spark, tables)


def load_audit(spark, data_dir):
    """Rows kept at each join stage of the church and campaign analyses, and values that failed to parse."""
    t = _t(spark, data_dir)
    return AU.load_audit(t.account, t.opportunity, t.tracking, t.campaign, t.contact)


def gift_version_upsert(spark, data_dir):
    """Merge the gift extract into a new current-gift table, then load it again: the
    second load changes nothing, which is what makes reruns safe."""
    gifts = _t(spark, data_dir).opportunity
    table = scratch_path(spark, "current_gifts")
    GV.merge_gift_versions(spark, table, gifts)
    return GV.merge_gift_versions(spark, table, gifts)


# ---- streaming ---------------------------------------------------------------

def tracking_dedup_stream(spark, data_dir):
    """Streams the activity feed into a table of distinct rows; returns the table."""
    base = scratch_path(spark, "tracking_dedup_stream")
    stream = S.file_stream(spark, S.table_glob(data_dir, "tracking"), "tracking")
    S.start_tracking_dedup(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return S.read_tracking_dedup(spark, f"{base}/table")


def campaign_daily_activity_stream(spark, data_dir):
    """Streams the activity feed into per-campaign daily activity counts; returns them."""
    base = scratch_path(spark, "campaign_daily_activity_stream")
    stream = S.file_stream(spark, S.table_glob(data_dir, "tracking"), "tracking")
    S.start_daily_activity(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return S.read_daily_activity(spark, f"{base}/table")


def closed_giving_by_year_stream(spark, data_dir):
    """Streams gift rows into closed giving per year and segment; returns the series."""
    base = scratch_path(spark, "closed_giving_by_year_stream")
    account = _t(spark, data_dir).account
    stream = S.file_stream(spark, S.table_glob(data_dir, "opportunity"), "opportunity")
    S.start_closed_giving(stream, account, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return S.read_closed_giving(spark, f"{base}/table")


# ---- further reports ---------------------------------------------------------

def donor_retention_by_year(spark, data_dir):
    """Per gift year: donors, first-time donors, retained and lapsed donors, retention rate."""
    return P.donor_retention_by_year(_persona(_t(spark, data_dir)).gifts)


def persona_giving_by_year(spark, data_dir):
    """Per persona and gift year: gift rows, distinct donors and total amount."""
    analysis = _persona(_t(spark, data_dir))
    return P.persona_giving_by_year(analysis.gifts, analysis.donors)


def campaign_engagement_rates(spark, data_dir):
    """Per campaign send: open, click, click-to-open and unsubscribe rates."""
    return C.campaign_engagement_rates(_t(spark, data_dir).campaign)


def persona_transitions(spark, data_dir):
    """Labelled donors per (persona a year earlier, persona now) between year-end snapshots."""
    return P.persona_transitions(_persona(_t(spark, data_dir)).gifts, AS_OF_YEAR)


def lapsed_value_donors(spark, data_dir):
    """Labelled donors whose latest gift is two or more years old, as a re-engagement list."""
    return P.lapsed_value_donors(_persona(_t(spark, data_dir)).donors)


# ---- outreach ----------------------------------------------------------------

def account_rollup_refresh(spark, data_dir):
    """Giving roll-ups per account from current gifts, with flags where the stored ones disagree; gifts
    without a known account are written to a table of their own."""
    t = _t(spark, data_dir)
    gifts = O.current_closed_gifts(t.opportunity)
    write_table(O.gifts_without_account(gifts, t.account), scratch_path(spark, "gifts_without_account"), "parquet")
    return O.account_rollups(gifts, t.account)


def acquisition_cohort_value(spark, data_dir):
    """Active donors and cumulative giving per acquisition year and years since."""
    return O.cohort_value(O.current_closed_gifts(_t(spark, data_dir).opportunity), AS_OF_YEAR)


def campaign_gift_attribution(spark, data_dir):
    """Gifts per campaign that the household opened or clicked last in the week before; each gift with its
    campaign is written to a table that the totals are read from."""
    t = _t(spark, data_dir)
    path = scratch_path(spark, "credited_gifts")
    write_table(O.credited_gifts(O.current_closed_gifts(t.opportunity), t.tracking, t.contact), path, "parquet")
    return O.gifts_per_campaign(spark.read.parquet(path), t.campaign)


def donor_return_scores(spark, data_dir):
    """Each past donor's chance of giving in the report year, learned from earlier years."""
    return O.donor_return_scores(_persona(_t(spark, data_dir)).gifts, AS_OF_YEAR)


def outreach_mailing_list(spark, data_dir):
    """Mail addresses of labelled donor households that didn't opt out; written as one list per persona."""
    t = _t(spark, data_dir)
    addresses = O.mailing_list(t.contact, t.tracking, _persona(t).donors)
    path = scratch_path(spark, "mailing_lists")
    addresses.write.partitionBy("persona").parquet(path)
    return spark.read.schema(addresses.schema).parquet(path).select(*addresses.columns)


# ---- giving over time and campaigns' reach ---------------------------------------

def _gifts_to_date(t: Tables) -> DataFrame:
    """Current closed gifts of known accounts up to the end of the as-of year."""
    return O.current_closed_gifts(t.opportunity).where(F.col("account_id").isNotNull() & (F.year("close_date") <= AS_OF_YEAR))


def giving_known_at(spark, data_dir):
    """Closed giving per month end as a report drawn then showed it, and as later changes left it."""
    return GH.giving_known_at(_t(spark, data_dir).opportunity)


def donor_survival_by_persona(spark, data_dir):
    """Share of each persona's donors that had not given again after so many days."""
    t = _t(spark, data_dir)
    return GH.survival_by_persona(_gifts_to_date(t), _persona(t).donors, dt.date(AS_OF_YEAR, 12, 31))


def opener_overlap(spark, data_dir):
    """Distinct people that opened each month's campaigns and those of twelve months, from one stored summary per campaign."""
    t = _t(spark, data_dir)
    path = scratch_path(spark, "opener_summaries")
    CR.opener_summaries(t.tracking).write.parquet(path)
    return CR.openers_by_month(spark.read.parquet(path), t.campaign)


def matched_campaign_lift(spark, data_dir):
    """Giving after each campaign by the donors it reached, against similar donors it did not reach."""
    t = _t(spark, data_dir)
    return CR.matched_lift(_gifts_to_date(t), t.campaign, t.tracking, t.contact)


def giving_change_points(spark, data_dir):
    """Runs of years in which each donor gave at one level."""
    return GH.giving_levels(_gifts_to_date(_t(spark, data_dir)), AS_OF_YEAR)


def campaign_affinity(spark, data_dir):
    """For each campaign, the five others that engaged most nearly the same households."""
    t = _t(spark, data_dir)
    return CP.campaign_affinity(t.tracking, t.contact)


def campaign_path_credit(spark, data_dir):
    """Credit for gifts shared among all campaigns that households opened or clicked on the way."""
    t = _t(spark, data_dir)
    return CP.path_credit(O.current_closed_gifts(t.opportunity), t.tracking, t.contact)


def donor_lifetime_value(spark, data_dir):
    """How often and how much each donor is expected to give in the five years after the as-of year."""
    return LV.lifetime_value(_gifts_to_date(_t(spark, data_dir)), dt.date(AS_OF_YEAR, 12, 31))


# ---- handing over ----------------------------------------------------------------

def persona_writeback(spark, data_dir):
    """Accounts whose persona or total giving changed between the runs of the last two month starts."""
    t = _t(spark, data_dir)
    previous = None
    for start in (dt.date(AS_OF_YEAR, 12, 1), dt.date(AS_OF_YEAR + 1, 1, 1)):
        saved = t.opportunity.where(F.col("last_modified") < F.lit(start))
        folder = scratch_path(spark, "persona_writeback")
        changes = H.write_back(P.PersonaAnalysis(saved, AS_OF_YEAR, AS_OF_YEAR).donors, t.account, folder, previous)
        previous = folder
    return changes


def shareable_extracts(spark, data_dir):
    """Copies of the six extracts without personal data, under a secret of their own; returns what their ids match."""
    t = _t(spark, data_dir)
    folder = scratch_path(spark, "shareable_extracts")
    H.write_shareable(t, folder, secrets.token_bytes(32))
    return H.id_figures(_t(spark, folder), t)
