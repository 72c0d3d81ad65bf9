"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

CLEAN, PASSAGE = "The river runs past old walls.", " ".join(f"question{i}" for i in range(12))  # made up
ODD_ROWS = [(1, CLEAN, "a", "b"), (None, "A text without an id.", None, "b"), (2, None, None, None), (3, "", "a", "b")]
ODD_SCHEMA = "doc_id long, text string, _toxic string, _dropped string"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """A benchmark of one passage, no labels, and documents with odd rows, one of them with the passage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    rows = [*ODD_ROWS, (4, f"Before. {PASSAGE} after.", "a", "b"), (5, CLEAN, "a", "b")]
    spark.createDataFrame(rows, ODD_SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_odd_rows_and_columns(spark, data_dir, name, stage):
    kept = stage(spark, spark.createDataFrame(ODD_ROWS, ODD_SCHEMA), data_dir)
    assert kept.columns == ["doc_id", "text", "_toxic", "_dropped"]
    assert {tuple(r) for r in kept.collect()} == set(ODD_ROWS)
    assert stage(spark, spark.createDataFrame([], ODD_SCHEMA), data_dir).collect() == []


def test_all_stages_run_one_after_another(spark, data_dir):
    encoded = corpus_pipeline.run(spark, data_dir)
    assert sorted(r.doc_id or 0 for r in encoded.select("doc_id").collect()) == [0, 1, 2, 3]


def test_one_of_many_copies_keeps_its_text(spark):
    copied = "first line of a text\nsecond line of it"
    docs = spark.createDataFrame([(i, copied) for i in range(12)] + [(20, "another text")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {0: copied, 20: "another text"}


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    changed = [*words[:50], "other", *words[51:90], "another", *words[91:]]  # 90 of 110 shingles in common
    far = [*words[:20], "x", *words[21:50], "y", *words[51:80], "z", *words[81:]]  # 85 of 115
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, changed, far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_toxic_rows_go_by_id_and_text(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    insults, clean = "You stupid idiot, you pathetic loser!", "The river runs past old walls."  # made up
    docs = spark.createDataFrame([(None, insults), (None, clean), (1, insults), (1, clean), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(None, clean), (1, clean), (2, None)}
