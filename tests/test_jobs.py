"""Whole jobs: input checks, report runs, extract loading and display tables."""

from __future__ import annotations

import os
import shutil
import tempfile
from decimal import Decimal

import pandas as pd
import pytest

from donorscope import jobs
from donorscope.plans import reports as R
from donorscope.sources.contract import check_contract, missing_columns
from donorscope.sources.extracts import NULL_TOKENS, Tables, read_table


def _copy_dir(src: str) -> str:
    dst = tempfile.mkdtemp()
    for name in os.listdir(src):
        if name.split(".")[0] in ("account", "opportunity", "address", "campaign", "contact", "tracking"):
            shutil.copy(os.path.join(src, name), dst)
    return dst


def test_contract_reports_every_problem(spark, sf0001):
    t = Tables(spark, sf0001)
    tables = {n: t.try_get(n) for n in ("account", "opportunity", "address", "campaign", "contact", "tracking")}
    rows = check_contract(spark, tables).collect()
    assert len(rows) == 29 and {r.status for r in rows} == {"present"}
    tables["contact"] = tables["contact"].drop("gender", "total_gifts")
    tables["address"] = None
    assert missing_columns(tables, "campaign") == ["contact.gender", "contact.total_gifts"]
    assert missing_columns(tables, "persona") == ["address.account_id", "address.city", "address.state"]
    statuses = {(r.table_name, r.column_name): r.status for r in check_contract(spark, tables).collect()}
    assert statuses[("address", "city")] == "table missing" and statuses[("contact", "gender")] == "missing"


def test_full_run_isolates_a_skipped_analysis(spark, sf0001):
    folder = _copy_dir(sf0001)
    os.remove(os.path.join(folder, "campaign.parquet"))
    (spark.read.parquet(os.path.join(sf0001, "campaign.parquet")).drop("num_unsubscribed")
     .write.parquet(os.path.join(folder, "campaign.parquet")))
    out = tempfile.mkdtemp()
    status = {r.analysis: (r.status, r.missing) for r in R.run_report(spark, folder, out).collect()}
    assert status == {"persona": ("ok", []), "campaign": ("skipped", ["campaign.num_unsubscribed"]),
                      "church": ("ok", [])}
    assert os.path.isdir(os.path.join(out, "persona", "classified_donors"))
    assert not os.path.exists(os.path.join(out, "campaign"))


def test_full_run_is_ok_on_complete_inputs(spark, sf0001):
    status = {r.analysis: r.status for r in jobs.full_report_run(spark, sf0001).collect()}
    assert status == {"persona": "ok", "campaign": "ok", "church": "ok"}


def test_report_rerun_overwrites(spark, sf0001):
    out = tempfile.mkdtemp()
    t = Tables(spark, sf0001)
    first = sorted(tuple(r) for r in R.church_report(t, out).collect())
    second = sorted(tuple(r) for r in R.church_report(t, out).collect())
    assert first == second and len(first) > 0


def test_extract_load_counts(spark, sf0001):
    out = tempfile.mkdtemp()
    from donorscope.sources.extracts import extract_load
    counts = {r.table_name: r for r in extract_load(spark, sf0001, out).collect()}
    for table, row in counts.items():
        frame = pd.read_parquet(os.path.join(sf0001, f"{table}.parquet"))
        text = frame.select_dtypes(include="object")
        tokens = 0
        for col in text.columns:
            values = text[col].dropna().astype(str)
            tokens += int((values.str.fullmatch(r"\s*") | values.isin(NULL_TOKENS)).sum())
        assert (row.rows, row.columns, row.null_tokens) == (len(frame), frame.shape[1], tokens)
        typed = spark.read.parquet(os.path.join(out, table))
        assert typed.count() == len(frame)


def test_csv_exports_are_read_with_crm_names(spark):
    folder = tempfile.mkdtemp()
    # Made-up CRM export rows for the test, with the alternative spelling of the contact id header.
    with open(os.path.join(folder, "contact_extract.csv"), "w") as fh:
        fh.write(",ID,goldenapp__Gender__c,npo02__LastCloseDate__c,npo02__TotalOppAmount__c,Extra\n")
        fh.write('0,003A,Female,2024-01-05,12.50,"x, y"\n')
        fh.write("1,003B,,7/6/2025,oops,z\n")
    df = read_table(spark, folder, "contact")
    rows = df.orderBy("contact_id").collect()
    assert {"contact_id", "gender", "last_gift_date", "total_gifts", "Extra", "_c0"} <= set(df.columns)
    assert dict(df.dtypes)["total_gifts"] == "decimal(18,2)" and dict(df.dtypes)["last_gift_date"] == "timestamp_ntz"
    assert rows[0].total_gifts == Decimal("12.50") and rows[1].total_gifts is None
    assert rows[1].last_gift_date.year == 2025 and rows[0].Extra == "x, y"


def test_top_donor_labels(spark, sf001):
    rows = jobs.top_donors_report(spark, sf001).collect()
    top = {(r.persona, r.rank): r for r in jobs.top_donors_per_persona(spark, sf001).collect()}
    assert len(rows) == len(top) > 0
    for r in rows:
        source = top[(r.persona, r.rank)]
        assert r.rank_label == f"#{r.rank}"
        ident = source.account_id
        assert r.account_label == ("nan" if ident is None else ident if len(ident) <= 15 else ident[:15] + "...")
        whole = int(source.amount_total.quantize(Decimal(1), rounding="ROUND_HALF_EVEN"))
        assert r.amount_label == f"${whole:,}"
        assert r.dormancy_label == f"{float(source.dormancy_years):.1f}"


def test_giving_series_labels(spark, sf001):
    report = {(r.series, r.period): r for r in jobs.giving_series_report(spark, sf001).collect()}
    by_year = jobs.closed_giving_by_year(spark, sf001).collect()
    assert {p for s, p in report if s == "year"} == {r.year for r in by_year}

    def label(v: Decimal) -> str:
        for unit, suffix in ((10**9, "B"), (10**6, "M"), (10**3, "K")):
            if v >= unit:
                return "$" + str((v / unit).quantize(Decimal("0.1"), rounding="ROUND_HALF_EVEN")) + suffix
        return "$" + str(v.quantize(Decimal(1), rounding="ROUND_HALF_EVEN"))
    for r in by_year:
        got = report[("year", r.year)]
        assert (got.total_label, got.church_label, got.not_church_label) == \
            (label(r.total), label(r.church), label(r.not_church))
        assert got.month_name == ""
    assert report[("month", 1)].month_name == "January"


@pytest.mark.parametrize("name", ["approx_persona_thresholds", "approx_donor_quantile_summary"])
def test_approximate_quantiles_stay_within_rank_error(spark, sf001, name):
    value = jobs.value_donors(spark, sf001).toPandas()
    got = getattr(jobs, name)(spark, sf001).collect()
    checks = []
    if name == "approx_persona_thresholds":
        checks = [("amount_total", 0.33, got[0].q33), ("amount_total", 0.67, got[0].q67),
                  ("dormancy_years", 0.5, got[0].median_dormancy)]
    else:
        for r in got:
            checks += [(c, r.quantile, r[c]) for c in ("amount_total", "non_zero_counts", "dormancy_years")]
    for col, q, v in checks:
        values = sorted(float(x) for x in value[col].dropna())
        n = len(values)
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_approx_distinct_openers_error(spark, sf001):
    tracking = spark.read.parquet(os.path.join(sf001, "tracking.parquet")).toPandas()
    opened = tracking[(tracking.activity == "Opened") & tracking.campaign_id.notna() & tracking.contact_id.notna()]
    exact = opened.groupby("campaign_id").contact_id.nunique().to_dict()
    got = {r.campaign_id: r.openers for r in jobs.approx_distinct_openers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (2 if v < 40 else 0.05 * v)


def test_csv_report_run_feeds_personas_through_files(spark, sf0001):
    out = tempfile.mkdtemp()
    status = {r.analysis: r.status for r in R.run_report(spark, sf0001, out, fmt="csv").collect()}
    assert status == {"persona": "ok", "campaign": "ok", "church": "ok"}
    classified = spark.read.option("header", True).csv(os.path.join(out, "persona", "classified_donors"))
    assert "persona" in classified.columns and classified.count() > 0
    opens = spark.read.option("header", True).csv(os.path.join(out, "campaign", "opens_by_persona"))
    assert set(opens.columns) == {"persona", "opened_events"}


def test_load_audit_counts_match_the_tables(spark, sf001):
    audit = {(r.analysis, r.stage, r.metric): r.value for r in jobs.load_audit(spark, sf001).collect()}
    gifts = pd.read_parquet(os.path.join(sf001, "opportunity.parquet"))
    tracking = pd.read_parquet(os.path.join(sf001, "tracking.parquet"))
    assert audit[("church", "gifts", "rows")] == len(gifts)
    assert audit[("church", "gifts", "null_account_id")] == int(gifts.account_id.isna().sum())
    assert audit[("campaign", "tracking", "rows")] == len(tracking)
    assert audit[("campaign", "engagement", "rows")] == len(tracking)
    closed = jobs.closed_gifts_with_accounts(spark, sf001)
    assert audit[("church", "closed_gifts_with_accounts", "rows")] == closed.count()
    unparsed = jobs.gift_amount_normalize(spark, sf001).where("amount_value IS NULL AND trim(amount) <> ''").count()
    assert audit[("church", "gifts", "unparsed_amount")] == unparsed


def test_persona_job_writes_nothing_when_columns_are_missing(spark, sf0001):
    folder = _copy_dir(sf0001)
    os.remove(os.path.join(folder, "address.parquet"))
    (spark.read.parquet(os.path.join(sf0001, "address.parquet")).drop("state")
     .write.parquet(os.path.join(folder, "address.parquet")))
    out = tempfile.mkdtemp()
    with pytest.raises(R.InputContractError) as err:
        R.persona_report(Tables(spark, folder), os.path.join(out, "persona"))
    assert err.value.missing == ["address.state"]
    assert not os.path.exists(os.path.join(out, "persona"))


def test_report_headlines_equal_their_queries(spark, sf0001):
    t = Tables(spark, sf0001)
    out = tempfile.mkdtemp()
    pairs = [(R.campaign_report(t, os.path.join(out, "c")), jobs.top_campaigns_gifts_7d(spark, sf0001)),
             (R.church_report(t, os.path.join(out, "h")), jobs.closed_giving_by_year(spark, sf0001))]
    for got, want in pairs:
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    persona = R.persona_report(t, os.path.join(out, "p"))
    ranks = {r.account_id: r for r in jobs.donor_percentile_ranks(spark, sf0001).collect()}
    labels = {r.account_id: r.persona for r in jobs.donor_personas(spark, sf0001).collect()}
    rows = persona.collect()
    assert {r.account_id: r.persona for r in rows} == labels
    for r in rows:
        assert r.amount_total_percentiles == pytest.approx(ranks[r.account_id].amount_total_percentiles)


def test_command_line_runs_the_reports(spark, sf0001, capsys):
    from donorscope.__main__ import main
    out = tempfile.mkdtemp()
    assert main([sf0001, out, "--format", "parquet"]) == 0
    printed = capsys.readouterr().out.split("\n")
    assert printed[:3] == ["persona: ok", "campaign: ok", "church: ok"]
    assert os.path.isdir(os.path.join(out, "church", "closed_giving_by_month"))
