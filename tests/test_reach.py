"""Distinct openers from stored summaries, against exact counts."""

from __future__ import annotations

import duckdb

from donorscope import jobs

OPENERS = """
WITH sent AS (SELECT campaign_id, date_trunc('month', sent_date)::DATE AS sent FROM '{0}/campaign.parquet' WHERE sent_date IS NOT NULL),
     opens AS (SELECT DISTINCT sent, contact_id FROM '{0}/tracking.parquet' JOIN sent USING (campaign_id)
               WHERE activity = 'Opened' AND contact_id IS NOT NULL),
     months AS (SELECT unnest(generate_series(min(sent), max(sent), INTERVAL 1 MONTH))::DATE AS month FROM sent)
SELECT month, (SELECT count(DISTINCT contact_id) FROM opens WHERE sent = month),
       (SELECT count(DISTINCT contact_id) FROM opens WHERE sent BETWEEN month - INTERVAL 11 MONTH AND month) FROM months"""


def test_openers_are_close_to_exact_counts(spark, sf001):
    exact = {month: counts for month, *counts in duckdb.sql(OPENERS.format(sf001)).fetchall()}
    found = {month: counts for month, *counts in jobs.opener_overlap(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for month, counts in exact.items():
        assert all(abs(a - b) <= (2 if b < 40 else 0.05 * b) for a, b in zip(found[month], counts)), (month, found[month], counts)
