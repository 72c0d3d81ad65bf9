"""Campaign affinity against SQL, and path credit against paths that are followed one by one."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from donorscope import jobs
from donorscope.plans import campaign_paths
from donorscope.plans.campaign_paths_sql import CAMPAIGN_AFFINITY
from tests.conftest import compare_with_sql

TRACKING = "contact_id string, campaign_id string, activity string, activity_date timestamp_ntz"
CONTACT = "contact_id string, account_id string"


def test_affinity_equals_sql(spark, sf001):
    compare_with_sql(jobs.campaign_affinity(spark, sf001), sf001, CAMPAIGN_AFFINITY)


def test_affinity_of_busy_households_is_exact(spark):
    # 200 households engaged by all three campaigns, one by k1 and k2 only, one twice by k4 alone.
    rows = [(f"p{i}", k, "Opened", None) for i in range(200) for k in ("k1", "k2", "k3")]
    rows += [("q", "k1", "Clicked", None), ("q", "k2", "Opened", None), ("r", "k4", "Opened", None), ("s", "k4", "Opened", None), ("q", "k4", "Sent", None)]
    people = [(f"p{i}", f"A{i}") for i in range(200)] + [("q", "B"), ("r", "C"), ("s", "C"), ("t", None)]
    found = campaign_paths.campaign_affinity(spark.createDataFrame(rows, TRACKING), spark.createDataFrame(people, CONTACT), closest=1)
    assert {tuple(r) for r in found.collect()} == {
        ("k1", 1, "k2", 201, 1.0), ("k2", 1, "k1", 201, 1.0), ("k3", 1, "k1", 200, 200 / 201)}


def _followed(touches: list, gifts: list) -> list[tuple[list[str], bool]]:
    """Each household's paths, one by one."""
    paths = []
    for household in {a for a, *_ in touches}:
        left = sorted({(when, campaign) for a, campaign, when in touches if a == household})
        for day in sorted({day for a, day in gifts if a == household}):
            path = [campaign for when, campaign in left if when.date() <= day]
            left = left[len(path):]
            paths += [(path, True)] if path else []
        paths += [([campaign for _, campaign in left], False)] if left else []
    return paths


def _chance(paths: list, removed: str | None = None) -> float:
    """Chance of a gift, with every step into ``removed`` leading nowhere."""
    names = sorted({c for path, _ in paths for c in path})
    size = len(names) + 3  # the start, campaigns, gift, none
    counts = np.zeros((size, size))
    for path, gift in paths:
        stops = [0, *(names.index(c) + 1 for c in path), size - 2 if gift else size - 1]
        for a, b in zip(stops, stops[1:]):
            counts[a, b] += 1
    counts[-2, -2] = counts[-1, -1] = 1
    step = counts / counts.sum(1, keepdims=True)
    if removed is not None:
        at = names.index(removed) + 1
        step[:, -1] += step[:, at]
        step[:, at] = 0
    return np.linalg.matrix_power(step, 1 << 14)[0, -2]


def test_credit_equals_followed_paths(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    touches = [(f"A{rng.randrange(12)}", f"k{rng.randrange(5)}", start + dt.timedelta(hours=12 * rng.randrange(60))) for _ in range(150)]
    gifts = [(f"A{rng.randrange(14)}", (start + dt.timedelta(days=rng.randrange(32))).date()) for _ in range(20)]
    tracking = spark.createDataFrame([(a, c, "Opened", when) for a, c, when in touches] * 2 + [("A1", "k9", "Sent", start), ("A1", None, "Opened", start)], TRACKING)
    contact = spark.createDataFrame([(f"A{i}", f"A{i}") for i in range(12)], CONTACT)
    given = spark.createDataFrame([(a, dt.datetime.combine(day, dt.time())) for a, day in gifts] + [(None, start), ("A1", None)], "account_id string, close_date timestamp_ntz")
    paths = _followed(touches, gifts)
    effects = {k: 1 - _chance(paths, k) / _chance(paths) for k in {c for _, c, _ in touches}}
    share = sum(gift for _, gift in paths) / sum(effects.values())
    found = campaign_paths.path_credit(given, tracking, contact).collect()
    assert {r.campaign_id for r in found} == set(effects)
    for r in found:
        assert (r.removal_effect, r.credit) == pytest.approx((effects[r.campaign_id], effects[r.campaign_id] * share))
    without_gifts = campaign_paths.path_credit(given.where("false"), tracking, contact).collect()
    assert {(r.removal_effect, r.credit) for r in without_gifts} == {(0.0, 0.0)} and len(without_gifts) == 5
    assert campaign_paths.path_credit(given, tracking.where("false"), contact).collect() == []


def test_credit_is_the_same_without_one_matrix(spark):
    # Two groups of campaigns that share no household, one with many more steps, and paths that come back to a campaign.
    rng, start = random.Random(7), dt.datetime(2024, 1, 1)
    touches = [(f"A{a}", f"k{a % 2}-{min(rng.randrange(40), rng.randrange(40))}", "Opened", start + dt.timedelta(hours=rng.randrange(2000)))
               for a in (rng.choice((rng.randrange(60), 2 * rng.randrange(30))) for _ in range(3000))]
    tracking = spark.createDataFrame(touches, TRACKING)
    contact = spark.createDataFrame([(f"A{i}", f"A{i}") for i in range(60)], CONTACT)
    given = spark.createDataFrame([(f"A{rng.randrange(60)}", start + dt.timedelta(days=rng.randrange(80))) for _ in range(300)],
                                  "account_id string, close_date timestamp_ntz")
    whole, spread = ({r.campaign_id: (r.removal_effect, r.credit) for r in campaign_paths.path_credit(given, tracking, contact, direct).collect()}
                     for direct in (1000, 0))
    assert len(whole) == len(spread) == len({k for _, k, *_ in touches})
    for campaign, found in spread.items():
        assert found == pytest.approx(whole[campaign], rel=1e-6)
