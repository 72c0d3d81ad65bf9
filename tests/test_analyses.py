"""Persona, church and campaign steps on small hand-built tables with hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorscope.plans import campaigns as C
from donorscope.plans import churches as CH
from donorscope.plans import personas as P

OPP = "opportunity_id string, account_id string, amount string, close_date timestamp_ntz, probability string"
ENG = ("campaign_id string, contact_id string, activity string, last_gift_date timestamp_ntz, "
       "total_gifts decimal(18,2), num_opens bigint, gender string")


def _d(y, m, d):
    return dt.datetime(y, m, d)


def test_tenure_of_a_first_year_donor(spark):
    gifts = spark.createDataFrame([("o1", "a", "100", _d(2024, 3, 1), "100%")], OPP)
    row = P.donor_summary(P.gift_close_periods(gifts), 2024).first()
    assert (row.account_age, row.dormancy_years) == (0, 0)
    assert row.average_total_donation is None and row.average_time_between_donation is None


def test_zero_gift_counts(spark):
    gifts = spark.createDataFrame([("o1", "a", "0", _d(2024, 3, 1), "100%")], OPP)
    row = P.donor_summary(P.gift_close_periods(gifts), 2024).first()
    assert row.non_zero_counts is None
    assert row.this_year_non_zero_counts == 1 and row.this_year_amount_total == Decimal("0.00")
    assert row.prev_year_non_zero_counts is None and row.prev_year_amount_total is None


def test_gifts_without_account_form_one_group(spark):
    rows = [("o1", None, "10", _d(2020, 1, 1), "100%"), ("o2", None, "5", None, "50%"),
            ("o3", "a", "$5", _d(2021, 1, 1), None)]
    summary = P.donor_summary(P.gift_close_periods(spark.createDataFrame(rows, OPP)), 2024)
    got = {r.account_id: (r.amount_total, r.non_zero_counts) for r in summary.collect()}
    assert got == {None: (Decimal("15.00"), 1), "a": (Decimal("0.00"), None)}


def test_low_tier_wins_when_thresholds_meet(spark):
    donors = spark.createDataFrame([("a", Decimal(10), 0), ("b", Decimal(10), 1), ("c", Decimal(10), 2)],
                                   "account_id string, amount_total decimal(28,2), dormancy_years int")
    got = {r.account_id: r.persona for r in P.assign_personas(donors, 10.0, 10.0, 1.0).collect()}
    assert got == {"a": "Yara", "b": "Beth", "c": "Beth"}


def test_persona_grid(spark):
    donors = spark.createDataFrame(
        [(n, Decimal(a), d) for n, a, d in [("g", 90, 0), ("r", 50, 0), ("y", 5, 0),
                                            ("l", 90, 5), ("p", 50, 5), ("b", 5, 5)]],
        "account_id string, amount_total decimal(28,2), dormancy_years int")
    got = {r.account_id: r.persona for r in P.assign_personas(donors, 10.0, 80.0, 3.0).collect()}
    assert got == {"g": "Gary", "r": "Ryan", "y": "Yara", "l": "Laura", "p": "Peter", "b": "Beth"}


def test_top_donors_break_ties_by_id_with_null_last(spark):
    donors = spark.createDataFrame(
        [(None, Decimal(5), 1, 0, "Gary"), ("b", Decimal(5), 1, 0, "Gary"), ("a", Decimal(5), 1, 0, "Gary"),
         ("c", Decimal(9), 1, 0, "Gary")],
        "account_id string, amount_total decimal(28,2), non_zero_counts bigint, dormancy_years int, persona string")
    got = [r.account_id for r in P.top_donors_per_persona(donors, 3).orderBy("rank").collect()]
    assert got == ["c", "a", "b"]


def test_donors_gained_fills_gap_years(spark):
    account = spark.createDataFrame([("a", "Church", "2018"), ("b", "Household Account", "2020.0"),
                                     ("c", "Church", "unknown")],
                                    "account_id string, record_type string, first_gift_year string")
    got = [tuple(r) for r in CH.donors_gained_per_year(account).orderBy("year").collect()]
    assert got == [(2018, 1, 1, 0), (2019, 0, 0, 0), (2020, 1, 0, 1)]


def test_closed_giving_segments_add_up(spark):
    account = spark.createDataFrame([("a", "Church", "2018"), ("b", "Organization", "2019"), ("c", "Temple", "x")],
                                    "account_id string, record_type string, first_gift_year string")
    gifts = spark.createDataFrame([
        ("1", "a", "Currency(11, 12)", _d(2022, 5, 1), "100%"), ("2", "b", "20", _d(2024, 7, 1), "100"),
        ("3", "b", "20", _d(2024, 7, 1), "50%"), ("4", "c", "99", _d(2023, 1, 1), "100%"),
        ("5", "a", "7", None, "100%"), ("6", None, "7", _d(2023, 1, 1), "100%"), ("7", "a", "$5", _d(2021, 2, 1), "100%")],
        OPP)
    closed = CH.closed_gifts_with_accounts(gifts, account)
    by_year = {r.year: (r.total, r.church, r.not_church) for r in CH.closed_giving_by_year(closed).collect()}
    assert by_year == {2021: (0, 0, 0), 2022: (Decimal("11.12"), Decimal("11.12"), 0), 2023: (0, 0, 0),
                       2024: (Decimal(20), 0, Decimal(20))}
    by_month = {r.month: r.total for r in CH.closed_giving_by_month(closed, 2024).collect()}
    assert sorted(by_month) == [2, 3, 4, 5, 6, 7] and by_month[5] == Decimal("11.12") and by_month[2] == 0


def _eng(spark, rows):
    return spark.createDataFrame(rows, ENG)


def test_opened_count_window(spark):
    rows = [("c1", "p1", "Opened", _d(2024, 1, 1), None, 1, None), ("c2", "p2", "Opened", _d(2024, 1, 8), None, 1, None),
            ("c1", "p3", "Opened", _d(2024, 1, 8), None, 1, None), ("c1", "p4", "Opened", _d(2024, 1, 9), None, 1, None),
            ("c1", "p5", "Opened", None, None, 1, None), ("c1", "p6", "Clicked", _d(2024, 1, 9), None, 1, None)]
    got = sorted((r.contact_id, r.opened_7d) for r in C.opened_count_7d(_eng(spark, rows)).collect())
    assert got == [("p1", 1), ("p2", 3), ("p3", 3), ("p4", 3), ("p5", 0)]


def test_seven_day_gift_frames(spark):
    rows = [("c1", "p1", "Opened", _d(2024, 1, 1), Decimal(10), 1, None),
            ("c1", "p2", "Clicked", _d(2024, 1, 8), Decimal(20), 1, None),
            ("c1", "p3", "Opened", _d(2024, 1, 9), Decimal(40), 1, None)]
    eng = _eng(spark, rows)
    tracking = eng.select("campaign_id", "activity")
    avg = sorted((r.contact_id, r.avg_gifts_7d) for r in C.avg_gifts_7d(eng, tracking).collect())
    assert avg == [("p1", 10.0), ("p2", 10.0), ("p3", 40.0)]
    assert C.campaign_avg_gifts_7d(eng, tracking).first().avg_gifts_7d == pytest.approx(20.0)
    assert C.campaign_gifts_7d(eng).first().gifts_7d_total == Decimal(100)


def test_gender_means_round_half_even(spark):
    rows = [("c", "p", "Opened", None, Decimal(2), 2, "Male"), ("c", "p", "Opened", None, Decimal(3), 3, "Male"),
            ("c", "q", "Opened", None, Decimal(3), 3, "Female"), ("c", "q", "Opened", None, Decimal(4), 4, "Female"),
            ("c", "r", "Opened", None, Decimal(100), 100, "male")]
    eng = _eng(spark, rows).withColumn("num_clicks", F.lit(None).cast("bigint"))
    got = {r.gender: (r.total_gifts_mean, r.num_opens_mean, r.num_clicks_count) for r in C.gender_engagement(eng).collect()}
    assert got == {"Male": (2, 2, 0), "Female": (4, 4, 0)}


def test_leaderboard_repeats_campaigns(spark):
    campaign = spark.createDataFrame([("a", "A", 5, 1, 10), ("b", "B", 5, 2, 10), ("c", "C", None, 3, 10)],
                                     "campaign_id string, campaign_name string, num_opens bigint, "
                                     "num_clicks bigint, num_recipients bigint")
    board = C.campaign_leaderboard(campaign).collect()
    assert len(board) == 6
    high = [r.campaign_id for r in sorted(board, key=lambda r: r.position) if r.side == "highest"]
    low = [r.campaign_id for r in sorted(board, key=lambda r: r.position) if r.side == "lowest"]
    assert high == ["b", "a", "c"] and low == ["b", "a", "c"]


def test_every_persona_has_its_group_and_place(spark):
    donors = spark.createDataFrame([(p,) for p in ("Beth", "Gary", "Laura", "Peter", "Ryan", "Yara")], "persona string")
    profiles = P.persona_profiles(donors).orderBy("display_order").collect()
    assert [(r.persona, r.group, r.display_order) for r in profiles] == [
        ("Gary", "Gold", 1), ("Ryan", "Green", 2), ("Yara", "Light Blue", 3), ("Laura", "Purple", 4), ("Peter", "Dark Blue", 5), ("Beth", "Red", 6)]
