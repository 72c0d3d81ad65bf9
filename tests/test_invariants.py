"""Invariants that hold on any input: segment totals add up, donor groups partition accounts,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from donorscope import jobs
from donorscope.plans import churches as CH
from donorscope.plans import personas as P
from donorscope.sources.extracts import Tables


def test_segments_add_up(spark, sf001):
    for name in ("closed_giving_by_year", "closed_giving_by_month", "donors_gained_per_year"):
        rows = getattr(jobs, name)(spark, sf001).collect()
        assert rows and all(r.total == r.church + r.not_church for r in rows)
        periods = sorted(r[0] for r in rows)
        assert periods == list(range(periods[0], periods[-1] + 1))


def test_value_and_potential_donors_partition_the_summary(spark, sf001):
    summary = {r.account_id for r in jobs.donor_summary(spark, sf001).collect()}
    value = [r.account_id for r in jobs.value_donors(spark, sf001).collect()]
    potential = [r.account_id for r in jobs.potential_donors(spark, sf001).collect()]
    assert len(value) + len(potential) == len(summary)
    assert set(value) | set(potential) == summary and not set(value) & set(potential)


def test_each_donor_has_one_persona(spark, sf001):
    donors = jobs.donor_personas(spark, sf001)
    assert donors.count() == donors.select("account_id").distinct().count()
    assert {r.persona for r in donors.select("persona").distinct().collect()} <= {
        "Gary", "Ryan", "Yara", "Laura", "Peter", "Beth"}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = P.PersonaAnalysis(t.opportunity)
    shuffled = P.PersonaAnalysis(t.opportunity.repartition(13, F.rand(5)))
    assert base.thresholds == shuffled.thresholds
    a = {r.account_id: r.persona for r in base.donors.collect()}
    b = {r.account_id: r.persona for r in shuffled.donors.collect()}
    assert a == b
    closed = CH.closed_giving_by_year(CH.closed_gifts_with_accounts(t.opportunity.repartition(7), t.account.coalesce(1)))
    assert sorted(map(tuple, closed.collect())) == sorted(map(tuple, jobs.closed_giving_by_year(spark, sf001).collect()))
