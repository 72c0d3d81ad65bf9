"""Persona changes sent to the CRM, and extracts without personal data."""

from __future__ import annotations

import hmac
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorscope import jobs
from donorscope.plans import handover
from donorscope.session import scratch_path
from donorscope.sources.extracts import Tables

DONORS = "account_id string, persona string, amount_total decimal(28,2)"


def _run(spark, rows, account, previous=None):
    folder = scratch_path(spark, "test-write-back")
    donors = spark.createDataFrame([(a, p, Decimal(n)) for a, p, n in rows], DONORS)
    return folder, {tuple(r) for r in handover.write_back(donors, account, folder, previous).collect()}


def test_only_changes_are_sent(spark):
    account = spark.createDataFrame([(c,) for c in "ABCDE"], "account_id string")
    first, sent = _run(spark, [("A", "Gary", 9), ("B", "Beth", 1), ("C", "Ryan", 5), ("gone", "Ryan", 5), (None, "Yara", 2)], account)
    assert sent == {("A", "new", "Gary", Decimal(9), None), ("B", "new", "Beth", Decimal(1), None), ("C", "new", "Ryan", Decimal(5), None)}
    assert {r.account_id for r in spark.read.parquet(f"{first}/unknown_accounts").collect()} == {"gone", None}
    now = [("A", "Gary", 9), ("B", "Beth", 2), ("D", "Peter", 4), ("gone", "Gary", 50), (None, "Yara", 3)]
    second, sent = _run(spark, now, account, first)
    assert sent == {("B", "changed", "Beth", Decimal(2), "Beth"), ("C", "removed", None, None, "Ryan"), ("D", "new", "Peter", Decimal(4), None)}
    assert _run(spark, now, account, second)[1] == set()


@pytest.mark.parametrize("secret", [b"k", b"long " * 20])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    ids = ["001A", "001a", "", "é", None]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select(handover.pseudonym(F.col("id"), secret)).collect()
    assert [r[0] for r in found] == [None if i is None else hmac.digest(secret, i.encode(), "sha256").hex() for i in ids]


def test_copies_give_the_same_figures(spark, sf0001):
    tables, folder = Tables(spark, sf0001), scratch_path(spark, "test-shareable")
    handover.write_shareable(tables, folder, b"secret")
    for job in (jobs.persona_stats, jobs.campaign_performance, jobs.gender_engagement, jobs.closed_giving_by_year):
        assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, sf0001).collect()))
    for table, columns in handover.PERSONAL.items():
        assert Tables(spark, folder).get(table).where(" OR ".join(f"{c} IS NOT NULL" for c in columns)).isEmpty()
    given = {(r.table_name, r.column_name): tuple(r)[2:5] for r in handover.id_figures(tables, tables).collect()}
    copied = handover.id_figures(Tables(spark, folder), tables).collect()
    assert {(r.table_name, r.column_name): tuple(r)[2:5] for r in copied} == given and len(copied) == 8
    assert all(r.originals_left == 0 for r in copied)
