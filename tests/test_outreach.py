"""Outreach analyses on small made-up tables with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from donorscope.plans import outreach

GIFTS = ("opportunity_id string, account_id string, amount string, close_date timestamp_ntz, probability string, "
         "stage_name string, last_modified timestamp_ntz")


def _day(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def gifts(spark):
    rows = [  # id, account, amount, closed on, probability, version
        ("g1", "A", "100", "2022-03-01", "100%", 1), ("g1", "A", "120", "2022-03-02", "100", 2), ("g1", "A", "120", "2022-03-02", "100", 2),
        ("g2", "A", "30", "2024-01-10", "100", 1), ("g3", "B", "50", "2022-05-05", "100%", 1), ("g4", "B", "70", "2024-01-10", "50%", 1),
        ("g5", None, "10", "2024-01-10", "100%", 1), ("g6", "gone", "5", None, "100%", 1), ("g7", "B", "-4", "2023-01-01", "100%", 1)]
    frame = spark.createDataFrame([(i, a, m, _day(d), p, "s", dt.datetime(2024, 1, v)) for i, a, m, d, p, v in rows], GIFTS)
    return outreach.current_closed_gifts(frame)


def test_latest_closed_positive_gifts_count(gifts):
    assert {(r.opportunity_id, r.amount) for r in gifts.collect()} == {
        ("g1", Decimal(120)), ("g2", Decimal(30)), ("g3", Decimal(50)), ("g5", Decimal(10)), ("g6", Decimal(5))}


def test_rollups_and_gifts_without_account(spark, gifts):
    account = spark.createDataFrame(
        [("A", "2022.0", _day("2022-03-02T09:00"), _day("2023-01-01")), ("B", "unknown", None, None), ("C", None, None, _day("2020-01-01"))],
        "account_id string, first_gift_year string, first_close_date timestamp_ntz, last_close_date timestamp_ntz")
    rows = {r[0]: tuple(r)[1:] for r in outreach.account_rollups(gifts, account).collect()}
    assert rows == {"A": (2, Decimal(150), _day("2022-03-02"), _day("2024-01-10"), True, True, False),
                    "B": (1, Decimal(50), _day("2022-05-05"), _day("2022-05-05"), False, False, False),
                    "C": (0, Decimal(0), None, None, True, True, False)}
    assert {r.opportunity_id for r in outreach.gifts_without_account(gifts, account).collect()} == {"g5", "g6"}


def test_cohorts_have_no_gaps(gifts):
    got = [tuple(map(int, r)) for r in outreach.cohort_value(gifts, 2024).orderBy("cohort_year", "years_since").collect()]
    assert got == [(2022, 0, 2, 2, 170, 170), (2022, 1, 2, 0, 0, 170), (2022, 2, 2, 1, 30, 200)]


def test_gifts_go_to_the_last_touch_of_the_week(spark, gifts):
    contact = spark.createDataFrame([("p", "A"), ("q", "B"), ("r", None)], "contact_id string, account_id string")
    touches = [("k1", "p", "Opened", "2024-01-03T00:00"), ("k2", "p", "Clicked", "2024-01-10T23:00"), ("k0", "p", "Clicked", "2024-01-10T23:00"),
               ("k3", "p", "Sent", "2024-01-10T23:30"), ("k4", "p", "Opened", "2024-01-11T00:00"), ("k1", "p", "Opened", "2022-02-22T23:59"),
               ("k5", "q", "Opened", "2022-04-28T00:00"), ("k5", "q", "Opened", "2022-04-28T00:00"), ("k6", "r", "Opened", "2024-01-10T00:00")]
    tracking = spark.createDataFrame([(c, p, a, _day(d)) for c, p, a, d in touches],
                                     "campaign_id string, contact_id string, activity string, activity_date timestamp_ntz")
    credited = outreach.credited_gifts(gifts, tracking, contact)
    assert {r.opportunity_id: r.campaign_id for r in credited.collect()} == {"g1": None, "g2": "k0", "g3": "k5", "g5": None, "g6": None}
    names = spark.createDataFrame([("k0", "News")], "campaign_id string, campaign_name string")
    assert {tuple(r) for r in outreach.gifts_per_campaign(credited, names).collect()} == {
        ("k0", "News", 1, 1, Decimal(30)), ("k5", None, 1, 1, Decimal(50)), (None, None, 3, 2, Decimal(135))}


def test_opted_out_addresses_are_left_out(spark):
    people = [("c2", "A", " Ann@x.org ", False), ("c1", "A", "ann@X.org", False), ("c3", "A", "bob@x.org", True), ("c4", "B", "BOB@x.org", False),
              ("c5", "B", "cy@x.org", False), ("c6", "B", "di@x.org", False), ("c7", "C", "ed@x.org", False), ("c8", "A", " ", False), ("c9", None, "fa@x.org", False)]
    contact = spark.createDataFrame(people, "contact_id string, account_id string, email string, do_not_contact boolean")
    tracking = spark.createDataFrame([("c5", None, "Unsubscribed"), (None, "DI@x.org", "Marked as Spam"), ("c1", "ann@x.org", "Opened")],
                                     "contact_id string, email_address string, activity string")
    donors = spark.createDataFrame([("A", "Gary"), ("B", "Beth")], "account_id string, persona string")
    assert [tuple(r) for r in outreach.mailing_list(contact, tracking, donors).collect()] == [("ann@x.org", "c1", "A", "Gary")]


def test_return_scores_ignore_the_report_year(spark):
    rows = [(f"d{i}", 10.0, y) for i in range(200) for y in range(2015, 2025) if (i * 7 + y) % (2 + i % 4) == 0]
    gifts = spark.createDataFrame(rows, "account_id string, amount double, close_year int")
    scores = {r.account_id: r.score for r in outreach.donor_return_scores(gifts, 2024).collect()}
    assert scores == {r.account_id: r.score for r in outreach.donor_return_scores(gifts.where("close_year < 2024"), 2024).collect()}
    assert set(scores) == {a for a, _, y in rows if y < 2024} and all(0 <= s <= 1 for s in scores.values())
