"""Line dedup, near-duplicates and decontamination against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from donorscope.llm import decontamination, line_dedup, near_duplicates
from donorscope.llm.components import connected_components
from donorscope.llm.tables import ASCII_LOWER
from tests.test_plans import plan_text

SCHEMA = "doc_id long, text string, spans string, _kept string"


def _words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("lorem ipsum dolor Sit amet élan 42 von der zu ab".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made up: random texts, copies, near copies, shared lines, empty and missing texts, one very long text."""
    rng = random.Random(5)
    found = {i: " ".join(_words(rng, 120)) for i in range(60)}
    for i in range(60, 90):
        words = found[i % 7].split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "changed"
        found[i] = " ".join(words)
    for i in range(0, 60, 3):
        found[i] = "  Shared LINE \n" + found[i] + "\n\nshared line\t"
    found |= {100: None, 101: "", 102: "\n \n", 103: "short text", 104: "Short text", 105: " ".join(_words(rng, 30_000)), 106: "a"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.mark.parametrize("min_docs", [2, 10, 30])
def test_repeated_lines_match_brute_force(docs, texts, min_docs):
    keys = {i: [line.strip(line_dedup.BLANKS).translate(ASCII_LOWER) for line in (t or "").split("\n")] for i, t in texts.items()}
    seen = Counter(k for own in keys.values() for k in set(own) if k)
    expected = set()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i]) if seen[key] < min_docs]
        expected.add((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert {tuple(r) for r in line_dedup.line_report(docs, min_docs=min_docs).collect()} == expected


@pytest.mark.parametrize("keep_first", [False, True])
def test_texts_lose_the_same_lines_with_and_without_a_shuffle(docs, keep_first):
    """Few repeated lines are held by every task; more than it can hold are looked up by shuffling the texts."""
    in_place, shuffled = (line_dedup.with_kept_text(docs, keep_first=keep_first, held_lines=n) for n in (1, 0))
    assert ["Join" in plan_text(df) for df in (in_place, shuffled)] == [False, True]
    found = [{(r.row.doc_id, r.kept, r.n_dropped) for r in df.collect()} for df in (in_place, shuffled)]
    assert found[0] == found[1] and sum(n for *_, n in found[0]) == 40 - keep_first


def test_shuffled_texts_are_cut_in_one_python_worker_and_carried_once(docs):
    shuffled = plan_text(line_dedup.with_kept_text(docs, held_lines=0))
    joined = re.findall(r"Project \[(.*) AS row#\d+(.*)\]", shuffled)
    assert [("text#" in row, re.findall(r", text#", beside)) for row, beside in joined] == [(True, [])]
    assert shuffled.count("ArrowEvalPython") == 1


def test_a_task_cuts_texts_in_one_python_worker(docs):
    kept = line_dedup.without_repeated_lines(docs, keep_first=True, drop_emptied=True)
    assert plan_text(kept).count("ArrowEvalPython") == 1


def test_texts_reach_their_bitmaps_only_once(docs):
    joined = re.findall(r"Project \[(.*) AS row#\d+(.*)\]", plan_text(line_dedup.with_kept_text(docs)))
    assert [("text#" in row, re.findall(r", text#", beside)) for row, beside in joined] == [(True, [])]


def test_first_occurrence_can_stay(docs):
    kept = line_dedup.without_repeated_lines(docs, keep_first=True)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    holders = [r.doc_id for r in kept.collect() if re.search("shared line", r.text or "", re.IGNORECASE)]
    assert holders == [0]
    assert {(r.spans, r._kept) for r in kept.collect()} == {("x", "y")}


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    expected = {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == expected
    assert {r.doc_id for r in near_duplicates.one_per_group(docs).collect()} == {i for i in sets if component[i] == i}


def test_crowded_nodes_branch_until_they_are_small(docs):
    classes = docs.where("text <> ''").selectExpr("doc_id", "text").mapInArrow(
        near_duplicates._sketches, "doc_id long, n_shingles long, set_hash binary, minwise binary")
    nodes = near_duplicates.tree_nodes(classes.where("minwise IS NOT NULL").selectExpr("doc_id id", "minwise"), limit=4)
    sizes = [r["count"] for r in nodes.groupBy("node").count().collect()]
    assert sizes and max(sizes) <= 4


def test_a_shared_text_meets_the_many_that_extend_it(spark):
    """Made up: each text adds words of its own, so it is near the shared text but not near the others."""
    shared = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join([*shared, *(f"own{i}-{j}" for j in range(14 if i else 0))])) for i in range(600)]
    sets = spark.createDataFrame(texts, "doc_id long, text string").repartition(4).mapInArrow(
        near_duplicates._sketches, "doc_id long, n_shingles long, set_hash binary, minwise binary")
    nodes = near_duplicates.tree_nodes(sets.selectExpr("doc_id AS id", "minwise", "n_shingles"), limit=40, smallest=5)
    met = nodes.join(nodes.where("id = 0").select("node").distinct(), "node").select("id").distinct().count()
    assert met >= 0.97 * len(texts)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_runs_of_lines_are_the_same_for_any_batches(size):
    """A run over many batches is written out in parts, and stands for itself at the partition's edges."""
    rng = random.Random(2)
    rows = sorted({(line, 0, doc, 0, place) for line, docs in ((1, 40), (2, 3), (3, 90), (4, 2), (5, 60))
                   for doc in range(docs) for place in range(rng.randrange(1, 4))})
    table = pa.table(dict(zip(line_dedup.COLUMNS, map(pa.array, zip(*rows)))))
    found = [r for b in line_dedup._runs(table.to_batches(max_chunksize=size), 10) for r in b.to_pylist()]
    assert {(r["line"], r["doc"], r["place"]) for r in found} == {(r[0], r[2], r[4]) for r in rows if r[0] in (1, 3, 5)}
    inner = {(r["doc"], r["place"]) for r in found if r["line"] == 3 and r["first"]}
    assert inner == {(0, 0)} and not any(r["edge"] for r in found if r["line"] == 3)
    assert len({r["doc"] for r in found if r["line"] == 1 and r["edge"]}) >= 10
    assert len({r["doc"] for r in found if r["line"] == 5 and r["edge"]}) >= 10


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(50, 60)] + [(70, 70)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 5: 5, **{i: 5 for i in range(50, 60)}}


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    rows = [(1, " ".join(texts[1].split()[5:30])), (2, "; ".join(texts[1].upper().split()[20:40])), (3, "Short, TEXT!"),
            (4, None), (5, "..."), (6, "nothing like this is in any of the documents at all")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_contamination_matches_brute_force(docs, texts, benchmark):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    windows: dict = {}
    for item in benchmark.collect():
        own = words(item.text)
        size = min(10, len(own))
        for j in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[j:j + size]), set()).add(str(item.item_id))
    expected, remaining = set(), {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for window, found in windows.items():
            for j in range(len(own) - len(window) + 1):
                if tuple(own[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    items |= found
        expected.add((i, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
        remaining[i] = [word for j, word in enumerate(own) if j not in hit]
    assert sum(row[-1] for row in expected) >= 4
    assert {tuple(r) for r in decontamination.contamination(docs, benchmark).collect()} == expected
    clean = {row[0] for row in expected if not row[-1]}
    assert {r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()} == clean
    cut = decontamination.without_benchmark_spans(docs, benchmark)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert all(left[i] == texts[i] for i in clean) and left[103] == ""
    assert {i: words(t) for i, t in left.items()} == remaining


def test_empty_inputs(docs, benchmark):
    none = docs.where("false")
    assert line_dedup.line_report(none).collect() == []
    assert near_duplicates.near_duplicates(none).collect() == []
    assert decontamination.contamination(none, benchmark).collect() == []
    assert decontamination.contamination(docs, benchmark.where("false")).where("contaminated").collect() == []
