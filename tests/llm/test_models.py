"""Learned operators: held-out accuracy on made-up texts, recall against brute force, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorscope.llm import nearest_vectors, quality, toxicity, url_filter


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up: every third text ends in shouting or in noise (quality 0), every fourth insults the reader (toxic 1)."""
    rng, rows = random.Random(3), []
    for i in range(400):
        words = [rng.choice("the river runs past old stone walls and quiet gardens near town".split()) for _ in range(rng.randrange(30, 250))]
        if i % 3 == 0:
            words[len(words) // 2:] = [w.upper() + "!!" if i % 2 else w + "$$%" for w in words[len(words) // 2:]]
        if i % 4 == 0:
            words[5:5] = ["you", rng.choice(["zorgling", "zorglich", "idiot"]), "you", "zorgler"]
        rows.append((i, " ".join(words), int(i % 3 > 0), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return frame.select("doc_id", "text", F.lit("x").alias("score")), frame.select("doc_id", "quality", "toxic")


def _accuracy(scored, labels, label, held_out) -> float:
    return scored.join(labels, "doc_id").where(held_out).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_held_out_accuracy_and_odd_rows(spark, corpus, label):
    docs, labels = corpus
    fit, score = {"quality": (quality.fit_quality, quality.score_quality), "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity)}[label]
    held_out = quality.fold(F.col("doc_id"), 3) == 1
    model = fit(docs, labels, ~held_out)
    assert _accuracy(score(docs, model), labels, label, held_out) > 0.95
    odd = spark.createDataFrame([(None, "a"), (1, None), (2, ""), (2, ""), (3, "long " * 200_000)], "doc_id long, text string")
    rows = score(odd, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    nothing = fit(docs, labels.where("false"), held_out)
    assert nothing is None and score(odd, nothing).count() == 5


def test_insults_are_found_without_enough_labels(spark, corpus):
    texts = ["You stupid idiot, you pathetic loser!", "Die Katze und die Maus sehen die Sonne, die scheint.", None]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert toxicity.fit_toxicity(docs, corpus[1].where("false"), F.lit(True)) is None
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, None).collect()} == {0: 1, 1: 0, 2: 0}


def test_rare_toxic_labels_all_reach_the_sample(spark, corpus):
    docs, labels = corpus
    rare = labels.where("toxic = 0 OR doc_id < 60")
    assert toxicity.fit_toxicity(docs, rare, F.lit(True), limit=40) is not None


@pytest.mark.parametrize("shift", range(3))
def test_ten_toxic_documents_are_enough(spark, corpus, shift):
    docs, labels = corpus
    few = labels.where("toxic = 0").unionByName(labels.where("toxic = 1").orderBy(F.hash("doc_id", F.lit(shift))).limit(10))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, few, F.lit(True)))
    assert _accuracy(scored, labels, "toxic", F.lit(True)) > 0.9


def test_equally_near_vectors_are_ranked_by_id(spark):
    """The query at the origin's side has 200 neighbours at one distance."""
    rows = [(0, [1.0] + [0.0] * 200)] + [(i, [1.0] + [float(i == j) for j in range(1, 201)]) for i in range(1, 201)]
    found = nearest_vectors.nearest(spark.createDataFrame(rows[::-1], "id long, vector array<double>"), F.col("id") == 0)
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == [(i, i) for i in range(1, 11)]


def test_disguised_insults_are_counted():
    features = toxicity.text_features("You id1ot, i d i o t and m.o.r.o.n!", toxicity.Stems({}, np.zeros((toxicity.FOLDS, 2))))
    named = dict(zip(toxicity.FEATURES, features))
    assert named["disguised"] == 2 and named["spelled_out"] >= 1


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_and_exact_scores(spark, monkeypatch, clustered):
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", 100)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 8)) * 0.1 + (rng.normal(size=(15, 8))[np.arange(1500) % 15] if clustered else 0)
    points[100:400] = points[7]  # one vector holds a fifth of the rows
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0]), (2004, [None] * 8), (None, [1.0] * 8)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    got = nearest_vectors.nearest(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in found] == list(range(1, 11))
        assert all(abs(distance[i] - score) < 1e-12 for _, i, score in found)
        hits += len(set(np.lexsort((np.arange(1500), distance))[:10].tolist()) & {i for _, i, _ in found})
    assert len(got) == 300 and hits >= 0.9 * 300


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "id long, vector array<double>")
    got = nearest_vectors.nearest(few, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 2), (2, 1)]
    assert nearest_vectors.nearest(few.where("false"), F.col("id") == 0).collect() == []


def test_url_parts_rules_and_model(spark):
    urls = [None, "", "no scheme/org", "HTTP://WWW.Example.ORG/es/x?q=1", "http://example.org/en/12#t", "http://a.example.org/fr",
            "http://notexample.org/es/", "http://x.org", "x://y.com/de/1://z", "http://good.net/en/7", "http://good.net/en/7"]
    train = [f"http://good{i}.org/en/{i}" for i in range(150)] + [f"http://casino{i}.com/de/{i}" for i in range(150)]
    rows = list(enumerate(urls)) + [(100 + i, u) for i, u in enumerate(train)] + [(999, "http://casino.net/en/1")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    parts = [(got[i].host, got[i].path, got[i].rule) for i in range(9)]
    assert parts == [("", "", None)] * 3 + [
        ("www.example.org", "/es/x", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("a.example.org", "/fr", "org/"),
        ("notexample.org", "/es/", "org/"), ("x.org", "", None), ("y.com", "/de/1://z", "com/de/")]
    assert (got[9].verdict, got[999].verdict) == ("allow", "block")
