"""Physical plans: no Python UDFs, no nested-loop or Cartesian joins, filters and pruning at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from donorscope import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = ("donor_summary", "donor_personas", "donor_percentile_ranks", "donor_quantile_summary",
           "engagement_events", "campaign_gifts_7d", "opened_count_7d", "avg_gifts_7d",
           "top_campaigns_per_activity", "top_donors_per_persona", "closed_giving_by_year",
           "closed_giving_by_month", "persona_by_state", "gifts_by_opens_bin", "accounts_with_personas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_nested_loops(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in text]


def test_summary_is_one_aggregation_with_one_shuffle(spark, sf0001):
    text = plan_text(jobs.donor_summary(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "ReadSchema: struct<account_id:string,amount:string,close_date:timestamp_ntz>" in text


def test_closed_filters_reach_the_scan(spark, sf0001):
    text = plan_text(jobs.closed_gifts_with_accounts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(close_date), IsNotNull(account_id)]" in text
    assert "ReadSchema: struct<account_id:string,amount:string,close_date:timestamp_ntz,probability:string>" in text


def test_top_n_per_group_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.top_donors_per_persona(spark, sf0001))
    assert "WindowGroupLimit" in text
