"""Ranked word search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from donorscope.llm import lexical_search as search
from donorscope.llm.tables import ASCII_LOWER

DOCS, ITEMS = "doc_id long, text string, search string, rank int", "item_id long, text string, doc_id long"


def _terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)))


def _expected(docs: dict, items: dict, k: int) -> set[tuple]:
    counts = {i: c for i, text in docs.items() if (c := _terms(text))}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    found_in = Counter(term for c in counts.values() for term in c)
    rows = set()
    for item, text in items.items():
        scores, wanted = [], _terms(text)
        for i, c in counts.items():
            m = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, n in wanted.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made up: frequent and rare words, copies, empty and missing texts, one very long text."""
    rng = random.Random(8)
    words = ["the", "Of", "élan", "x1", *(f"word{i}" for i in range(300))]
    found = {i: " ".join(rng.choices(words, [50, 30, 9, 9, *(300 / (i + 1) for i in range(300))], k=rng.choice([3, 40, 200])))
             for i in range(400)}
    found |= {i: found[7] for i in range(400, 440)}
    return found | {500: None, 501: "", 502: "-- !", 503: " ".join(rng.choices(words, k=60_000)), 504: "ÉLAN_élan"}


@pytest.mark.parametrize("k", [1, 20])
def test_search_matches_scoring_everything(spark, texts, monkeypatch, k):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 7)
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 5)
    docs = spark.createDataFrame([*((i, t, "s", 1) for i, t in texts.items()), (None, "the of", "s", 1)], DOCS).repartition(3)
    items = {1: "the word299 word5", 2: texts[7], 3: "nowhere", 4: None, 5: "Élan X1 x1", 6: texts[503], 7: "the"}
    rows = [(i, t, 9) for i, t in items.items()] + [(1, items[1], 9), (None, "the", 9)]
    found = search.search_documents(docs, spark.createDataFrame(rows, ITEMS), k=k)
    assert {tuple(r) for r in found.collect()} == _expected(texts, items, k)


def test_empty_tables_find_nothing(spark, texts):
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in texts.items()], DOCS)
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search.search_documents(docs, no_items).collect() == []
    assert search.search_documents(no_docs, spark.createDataFrame([(1, "the", 1)], ITEMS)).collect() == []
