"""Turning raw documents into clean, tokenized training data, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns what it keeps of ``docs``; the last
one returns token ids. Rows without text or id, repeated rows and other columns pass through every stage
as they are, unless a stage says otherwise; an empty table stays empty. ``run`` writes every stage's result before the next one starts, so a lost
executor or a restart never repeats finished stages' work.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.decontamination import without_contaminated
from donorscope.llm.line_dedup import without_repeated_lines
from donorscope.llm.near_duplicates import one_per_group
from donorscope.llm.sentence_pieces import encode_documents
from donorscope.llm.tables import table, written
from donorscope.llm.toxicity import fit_toxicity, score_toxicity

NEAR_COPY = 0.8  # share of common shingles from which on one of two documents is enough


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't find toxic."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"), F.lit(True))
    # Ids can be missing or shared, so a row is known by its id and text together.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    toxic = score_toxicity(rows, model).where("predicted = 1").select(F.col("doc_id").alias("_toxic"))
    return docs.join(toxic, F.xxhash64(docs["doc_id"], docs["text"]) == toxic["_toxic"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of a line that ten or more documents share, only the first occurrence stays; documents that lose all their
    text go with it."""
    return without_repeated_lines(docs, keep_first=True, drop_emptied=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return one_per_group(docs, NEAR_COPY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table; each result is written and read back."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
