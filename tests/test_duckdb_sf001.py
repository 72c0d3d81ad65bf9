"""Each query's Spark plan against an independent DuckDB formulation, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from donorscope import jobs
from donorscope.plans import campaigns_sql as CS
from donorscope.plans import churches_sql as HS
from donorscope.plans import giving_history_sql as GS
from donorscope.plans import personas_sql as PS
from tests.conftest import compare_with_sql

CASES = {
    "account_close_months": PS.ACCOUNT_CLOSE_MONTHS,
    "gift_close_periods": PS.GIFT_CLOSE_PERIODS,
    "gift_amount_normalize": PS.GIFT_AMOUNT_NORMALIZE,
    "donor_summary": PS.DONOR_SUMMARY,
    "donor_amount_stats": PS.DONOR_AMOUNT_STATS,
    "donor_date_stats": PS.DONOR_DATE_STATS,
    "donor_gift_counts": PS.DONOR_GIFT_COUNTS,
    "donor_year_comparison": PS.DONOR_YEAR_COMPARISON,
    "donor_tenure_metrics": PS.DONOR_TENURE_METRICS,
    "value_donors": PS.VALUE_DONORS,
    "potential_donors": PS.POTENTIAL_DONORS,
    "yearly_giving_flags": PS.YEARLY_GIVING_FLAGS,
    "address_distribution": PS.ADDRESS_DISTRIBUTION,
    "donor_quantile_summary": PS.DONOR_QUANTILE_SUMMARY,
    "donor_percentile_ranks": PS.DONOR_PERCENTILE_RANKS,
    "persona_thresholds": PS.PERSONA_THRESHOLDS,
    "donor_personas": PS.DONOR_PERSONAS,
    "personas_present": PS.PERSONAS_PRESENT,
    "accounts_with_personas": PS.ACCOUNTS_WITH_PERSONAS,
    "donor_histograms": PS.DONOR_HISTOGRAMS,
    "persona_stats": PS.PERSONA_STATS,
    "persona_gift_activity": PS.PERSONA_GIFT_ACTIVITY,
    "top_donors_per_persona": PS.TOP_DONORS_PER_PERSONA,
    "persona_by_state": PS.PERSONA_BY_STATE,
    "church_persona_mix": PS.CHURCH_PERSONA_MIX,
    "church_flags": HS.CHURCH_FLAGS,
    "first_gift_year_clean": HS.FIRST_GIFT_YEAR_CLEAN,
    "closed_gifts": HS.CLOSED_GIFTS,
    "closed_gifts_with_accounts": HS.CLOSED_GIFTS_WITH_ACCOUNTS,
    "donors_gained_per_year": HS.DONORS_GAINED_PER_YEAR,
    "closed_giving_by_year": HS.CLOSED_GIVING_BY_YEAR,
    "closed_giving_by_month": HS.CLOSED_GIVING_BY_MONTH,
    "distinct_record_types": HS.DISTINCT_RECORD_TYPES,
    "tracking_with_campaigns": CS.TRACKING_WITH_CAMPAIGNS,
    "engagement_events": CS.ENGAGEMENT_EVENTS,
    "activity_categories": CS.ACTIVITY_CATEGORIES,
    "distinct_activities": CS.DISTINCT_ACTIVITIES,
    "engagement_cohort_filter": CS.ENGAGEMENT_COHORT_FILTER,
    "campaign_performance": CS.CAMPAIGN_PERFORMANCE,
    "campaign_engagement": CS.CAMPAIGN_ENGAGEMENT,
    "highest_unsubscribe_campaigns": CS.HIGHEST_UNSUBSCRIBE_CAMPAIGNS,
    "opens_per_campaign": CS.OPENS_PER_CAMPAIGN,
    "top_campaigns_by_open_events": CS.TOP_CAMPAIGNS_BY_OPEN_EVENTS,
    "highest_performing_campaigns": CS.HIGHEST_PERFORMING_CAMPAIGNS,
    "lowest_performing_campaigns": CS.LOWEST_PERFORMING_CAMPAIGNS,
    "campaign_leaderboard": CS.CAMPAIGN_LEADERBOARD,
    "leaderboard_report": CS.LEADERBOARD_REPORT,
    "gifts_by_activity": CS.GIFTS_BY_ACTIVITY,
    "gifts_by_activity_category": CS.GIFTS_BY_ACTIVITY_CATEGORY,
    "top_campaigns_per_activity": CS.TOP_CAMPAIGNS_PER_ACTIVITY,
    "top_campaigns_per_category": CS.TOP_CAMPAIGNS_PER_CATEGORY,
    "top_campaigns_by_count": CS.TOP_CAMPAIGNS_BY_COUNT,
    "gender_engagement": CS.GENDER_ENGAGEMENT,
    "gender_avg_gifts": CS.GENDER_AVG_GIFTS,
    "top_campaigns_by_gifts": CS.TOP_CAMPAIGNS_BY_GIFTS,
    "top_gift_campaign_events": CS.TOP_GIFT_CAMPAIGN_EVENTS,
    "opens_equal_width_bins": CS.OPENS_EQUAL_WIDTH_BINS,
    "gifts_by_opens_bin": CS.GIFTS_BY_OPENS_BIN,
    "opened_count_7d": CS.OPENED_COUNT_7D,
    "avg_gifts_7d": CS.AVG_GIFTS_7D,
    "campaign_avg_gifts_7d": CS.CAMPAIGN_AVG_GIFTS_7D,
    "campaign_gifts_7d": CS.CAMPAIGN_GIFTS_7D,
    "top_campaigns_gifts_7d": CS.TOP_CAMPAIGNS_GIFTS_7D,
    "engagement_with_personas": CS.ENGAGEMENT_WITH_PERSONAS,
    "opens_by_persona": CS.OPENS_BY_PERSONA,
    "persona_campaign_activity": CS.PERSONA_CAMPAIGN_ACTIVITY,
    "donor_retention_by_year": PS.DONOR_RETENTION_BY_YEAR,
    "persona_giving_by_year": PS.PERSONA_GIVING_BY_YEAR,
    "campaign_engagement_rates": CS.CAMPAIGN_ENGAGEMENT_RATES,
    "persona_transitions": PS.PERSONA_TRANSITIONS,
    "lapsed_value_donors": PS.LAPSED_VALUE_DONORS,
    "giving_known_at": GS.GIVING_KNOWN_AT,
    "donor_survival_by_persona": GS.DONOR_SURVIVAL_BY_PERSONA,
    "matched_campaign_lift": GS.MATCHED_CAMPAIGN_LIFT,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    if name == "persona_profiles":
        df = df.drop("description")
    compare_with_sql(df, sf001, CASES[name])
