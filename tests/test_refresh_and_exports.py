"""Refreshed extracts, CRM CSV exports, driver time zones and contract details of the reports."""

from __future__ import annotations

import csv
import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from donorscope import jobs
from donorscope.functions.formatting import short_dollars
from donorscope.plans import campaigns, reports
from donorscope.sources.extracts import Tables, extract_load, read_table
from donorscope.streaming import feeds

# Made-up exports with the CRM's headers and only the columns the analyses need.
EXPORTS = {
    "crm_account.csv": [("Id", "npo02__LastCloseDate__c", "Account Record Type", "First_Gift_Year__c"),
                        ("A1", "2024-05-01", "Church", "2016"), ("A2", "2023-05-01", "Household Account", "2020"),
                        ("C3", "NA", "N/A", "")],
    "crm_opportunity.csv": [("AccountId", "Amount", "CloseDate", "Probability"),
                            ("A1", "100", "2024-05-01", "100%"), ("A2", "50", "2023-05-01", "100"), ("C3", "70", "2024-01-05", "100")],
    "crm_address.csv": [("npsp__Household_Account__c", "npsp__MailingCity__c", "npsp__MailingState__c"),
                        ("A1", "Some,\n\"Town\"", "Ohio"), ("A2", "NA", "null")],
    "campaign_monitor_extract.csv": [("wbsendit__Campaign_ID__c", "Name", "wbsendit__Num_Opens__c", "wbsendit__Num_Clicks__c",
                                      "NUM_RECIPIENTS", "NUM_UNSUBSCRIBED"), ("K1", "News", "5", "1", "9", "0")],
    "contact_extract.csv": [("ID", "goldenapp__Gender__c", "npo02__LastCloseDate__c", "npo02__TotalOppAmount__c"),
                            ("C3", "Female", "2024-01-05 10:30:00", "70"), ("C4", "Male", "NA", "NaN")],
    "email_tracking_extract.csv": [("wbsendit__Campaign_ID__c", "Name", "wbsendit__Contact__c", "wbsendit__Activity__c", "ACTIVITY_DATE"),
                                   ("K1", "News", "C3", "Opened", "2024-02-01 08:00:00"), ("NA", "News", "C4", "Opened", "NA")],
}


@pytest.fixture
def exports(tmp_path):
    for name, rows in EXPORTS.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows(rows)
    return str(tmp_path)


def test_all_analyses_run_from_exports(spark, exports, tmp_path):
    status = reports.run_report(spark, exports, str(tmp_path / "out")).collect()
    assert [(r.analysis, r.status) for r in status] == [("persona", "ok"), ("campaign", "ok"), ("church", "ok")]
    assert spark.read.parquet(str(tmp_path / "out/campaign/opens_by_persona")).first().opened_events == 1
    assert [r.campaign_id for r in campaigns.opens_per_campaign(read_table(spark, exports, "tracking")).collect()] == ["K1"]
    assert read_table(spark, exports, "tracking").first().activity_date == dt.datetime(2024, 2, 1, 8)
    assert read_table(spark, exports, "address").first().city == "Some,\n\"Town\""


def test_load_counts_missing_text_of_exports(spark, exports, tmp_path):
    counts = {r.table_name: r.null_tokens for r in extract_load(spark, exports, str(tmp_path / "typed")).collect()}
    assert counts["account"] == 2 and counts["address"] == 2 and counts["campaign"] == 0


def test_replaced_extract_changes_the_next_answer(spark, sf0001, tmp_path):
    for name in ("account", "opportunity", "address"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    before = jobs.donor_personas(spark, str(tmp_path)).count(), jobs.persona_report(spark, str(tmp_path)).count()
    few = spark.read.parquet(str(tmp_path / "opportunity.parquet")).limit(40).toPandas()
    (tmp_path / "opportunity.parquet").unlink()
    few.to_parquet(tmp_path / "opportunity.parquet", coerce_timestamps="us")
    after = jobs.donor_personas(spark, str(tmp_path)).count(), jobs.persona_report(spark, str(tmp_path)).count()
    assert after[0] == after[1] < before[0] == before[1]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_repeated_feed_rows_are_kept_once_in_any_driver_time_zone(spark, tmp_path, monkeypatch):
    rows = spark.sql("SELECT 'k' campaign_id, 'n' campaign_name, cast(id AS string) contact_id, 'Opened' activity, "
                     "timestamp_ntz'2024-03-10 02:30:00' activity_date, timestamp_ntz'2024-03-10 02:30:00' synced_at, "
                     "'e' email_address, 'u' url_clicked, 'i' ip_address FROM range(3)")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for epoch in (0, 1):
            feeds.new_distinct_rows(rows, str(tmp_path / "t"), epoch).write.parquet(str(tmp_path / f"t/epoch={epoch}"))
        assert feeds.read_tracking_dedup(spark, str(tmp_path / "t")).count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_dollar_labels_round_once(spark):
    values = [("1250000.40", "$1.3M"), ("1250000.00", "$1.2M"), ("1250000400", "$1.3B"), ("1250.01", "$1.3K"), ("999", "$999")]
    df = spark.createDataFrame(values, "v string, label string")
    assert df.where(short_dollars(F.col("v").cast("decimal(38,2)")) != F.col("label")).collect() == []


def test_campaign_report_without_gifts_skips_personas(spark, sf0001, tmp_path):
    for name in ("campaign", "contact", "tracking"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    assert jobs.campaign_report(spark, str(tmp_path)).count() == 5


def test_opens_bins_scan_events_once(spark, sf0001):
    tables = Tables(spark, sf0001)
    eng = campaigns.engagement(tables.tracking, tables.campaign, tables.contact)
    result = campaigns.gifts_by_opens_bin(eng)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan.lower()
