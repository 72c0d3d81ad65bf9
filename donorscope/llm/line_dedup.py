"""Dropping lines that many documents share, by a range-partitioned sort of line hashes.

Hashes, not text, are shuffled: sorted by line, document and position over range partitions, so a
line that fills a third of the corpus spreads over as many partitions as it needs. Each partition
is read as a stream of runs of equal lines. Only the runs at its two edges can continue next door;
their document counts are added up in a table of at most two rows per partition.

Different lines that many documents share are mostly few: then every task gets the hashes of all of
them and cuts its texts where they lie. Where they are too many for that, texts are shuffled to a
compressed bitmap per document that tells which of its lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import batched, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscope.llm.tables import column_values, table, written

MIN_DOCS = 10
MIN_CHARS = 1
HELD_LINES = 200_000  # repeated lines that a task can hold, in some 50 MB
BLANKS = " \t\n\x0b\f\r"
NO_ID = -(1 << 63)  # stands for a missing document id
RUN_KEY = ("line", "check")
PLACE = ("doc", "text_hash", "place")
COLUMNS = (*RUN_KEY, *PLACE)
HASH = np.dtype([("line", "<i8"), ("check", "<i4")])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row``, with its text and what identifies it: its id and the hash of its text."""
    return docs.select(F.struct("*").alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def _line_keys(text: str, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Place and hashed key (the line without outer blanks, A-Z in lower case) of lines whose key has ``min_chars`` characters."""
    for place, line in enumerate(text.split("\n")):
        key = line.strip(BLANKS)
        if len(key) >= min_chars:
            yield place, blake2b(key.encode().lower(), digest_size=HASH.itemsize).digest()


def _hashed_lines(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    rows = ((key, doc, text_hash, place) for piece in column_values(batches, "doc", "text_hash", "text")
            for doc, text_hash, text in zip(*piece) if text is not None for place, key in _line_keys(text, min_chars))
    for part in batched(rows, 1 << 16):
        keys, *places = zip(*part)
        hashes = np.frombuffer(b"".join(keys), HASH)
        columns = [np.ascontiguousarray(hashes[c]) for c in RUN_KEY] + [np.array(c) for c in places[:2]] + [np.array(places[2], np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(COLUMNS))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line whose key (the line without outer blanks, A-Z in lower case) has ``min_chars`` characters."""
    return _keyed(docs).select("doc", "text_hash", "text").mapInArrow(
        lambda batches: _hashed_lines(batches, min_chars), "line long, check int, doc long, text_hash long, place int")


def _runs(batches: Iterable[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows of runs with ``min_docs`` documents, and of the partition's first and last run (``edge``).

    A run that goes on in the next batch is written out as soon as it has ``min_docs`` documents; only one row of each
    of them is carried on, and written again, to stand for the run.
    """
    carried, first = None, True

    def rows(columns: list[np.ndarray], last: bool) -> tuple[pa.RecordBatch, list[np.ndarray]]:
        nonlocal first
        line, check, doc = columns[:3]
        new_line = np.append(True, (line[1:] != line[:-1]) | (check[1:] != check[:-1]))
        starts = np.flatnonzero(new_line)
        docs = np.add.reduceat(new_line | np.append(True, doc[1:] != doc[:-1]), starts, dtype=np.int64)
        sure = docs[-1] >= min_docs
        end = len(line) if last or sure else starts[-1]
        edge = np.zeros(len(starts), bool)
        edge[0] |= first
        edge[-1] |= last
        first = first and starts[-1] == 0
        carried = np.arange(starts[-1], len(line))
        if sure:
            own = doc[starts[-1]:]
            carried = starts[-1] + np.flatnonzero(np.append(True, own[1:] != own[:-1]))[:min_docs]
        sizes = np.diff(np.append(starts, len(line)))
        kept = np.flatnonzero(np.repeat((docs >= min_docs) | edge, sizes)[:end])
        found = [pa.array(c[kept]) for c in (*columns, np.repeat(edge, sizes), new_line)]
        return pa.RecordBatch.from_arrays(found, names=[*COLUMNS, "edge", "first"]), [c[carried] for c in columns]

    for batch in batches:
        if batch.num_rows:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in COLUMNS]
            if carried is not None:
                columns = [np.concatenate(pair) for pair in zip(carried, columns)]
            out, carried = rows(columns, last=False)
            yield out
    if carried is not None:
        yield rows(carried, last=True)[0]


def line_runs(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> tuple[DataFrame, DataFrame]:
    """Occurrences of lines whose key occurs in ``min_docs`` documents or more, with the runs at partitions' edges, and
    which of the latter do: their key and ``first_place``.

    Hashes are written before they are put in order, as finding the ranges would otherwise read every text once more.
    """
    ordered = written(line_hashes(docs, min_chars), "line-hashes").repartitionByRange(*COLUMNS).sortWithinPartitions(*COLUMNS)
    found = written(ordered.mapInArrow(
        lambda batches: _runs(batches, min_docs),
        "line long, check int, doc long, text_hash long, place int, edge boolean, first boolean"), "line-runs")
    # At most two runs per partition are edges, so this table is as small as the number of partitions.
    edges = (found.where("edge").groupBy(*RUN_KEY)
             .agg(F.count_distinct("doc").alias("docs"), F.min(F.struct(*PLACE)).alias("first_place")).where(F.col("docs") >= min_docs))
    return found, edges.drop("docs")


def repeated_keys(found: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per repeated line: its hashed key and the place of its occurrence in the smallest document id."""
    inner = found.where("first AND NOT edge").select(*RUN_KEY, F.struct(*PLACE).alias("first_place"))
    return (inner.unionByName(edges).groupBy(*RUN_KEY).agg(F.min("first_place").alias("first_place"))
            .select(*RUN_KEY, "first_place.*"))


def repeated_lines(found: DataFrame, edges: DataFrame, keep_first: bool = False) -> DataFrame:
    """(doc, text_hash, place) of every line to drop.

    With ``keep_first`` the occurrence in the smallest document id stays.
    """
    inner = found.where(~F.col("edge") & ~(F.col("first") & F.lit(keep_first)))
    outer = found.where("edge").join(F.broadcast(edges), [*RUN_KEY]).where(
        (F.struct(*PLACE) != F.col("first_place")) | ~F.lit(keep_first))
    return inner.select(*PLACE).unionByName(outer.select(*PLACE))


@F.pandas_udf(T.BinaryType())
def keep_bitmap(places: pd.Series) -> pd.Series:
    """Compressed bits, one per line up to the last dropped one: 1 keeps the line. Later lines are kept."""
    def bits(dropped: np.ndarray) -> bytes:
        keep = np.ones(int(max(dropped)) + 1, np.uint8)
        keep[np.asarray(dropped, int)] = 0
        return len(keep).to_bytes(4, "little") + zlib.compress(np.packbits(keep).tobytes())
    return places.map(bits)


@F.pandas_udf(T.StringType())
def kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    """The text's kept lines, joined; the whole text where there is no bitmap."""
    def kept(value: str, packed: bytes | None) -> str:
        if packed is None:
            return value
        lines = value.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed[4:]), np.uint8), count=int.from_bytes(packed[:4], "little"))
        return "\n".join([*compress(lines, keep.tolist()), *lines[len(keep):]])
    return pd.Series([kept(t or "", b) for t, b in zip(text, bitmap)], dtype=object)


# Otherwise a condition on the result would put every text together again, in a Python worker of its own.
kept_text = kept_text.asNondeterministic()


def keep_bitmaps(lines: DataFrame) -> DataFrame:
    """(doc, text_hash, keep, n_dropped) of the documents that lose ``lines``. ``doc`` is the id, or the smallest
    long for a missing one; rows that share an id count as one document, and equal rows share a bitmap."""
    return (lines.groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))
            .select("doc", "text_hash", keep_bitmap("places").alias("keep"), F.size("places").cast("long").alias("n_dropped")))


def _cut_in_place(docs: DataFrame, keys: pa.Table, min_chars: int, keep_first: bool) -> DataFrame:
    """``with_kept_text`` by the hashed keys of all repeated lines, without a shuffle."""
    held = docs.sparkSession.sparkContext.broadcast([keys.column(c).to_numpy() for c in COLUMNS])

    @F.pandas_udf("kept string, n_dropped long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        line, check, *places = held.value
        hashes = np.empty(len(line), HASH)
        hashes["line"], hashes["check"] = line, check
        packed, size = hashes.tobytes(), HASH.itemsize
        firsts = zip(*(c.tolist() for c in places)) if keep_first else [None] * len(line)
        first_of = {packed[i * size:(i + 1) * size]: first for i, first in enumerate(firsts)}

        def kept(text: str | None, doc: int, text_hash: int) -> tuple[str, int]:
            dropped = {place for place, key in _line_keys(text, min_chars)
                       if key in first_of and first_of[key] != (doc, text_hash, place)} if text is not None else ()
            if not dropped:
                return text or "", 0
            return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in dropped), len(dropped)

        for columns in batches:
            yield pd.DataFrame([kept(*row) for row in zip(*columns)], columns=["kept", "n_dropped"])

    # Otherwise a condition on the result would cut every text again, in a Python worker of its own.
    return (_keyed(docs).select("row", cut.asNondeterministic()("row.text", "doc", "text_hash").alias("cut"))
            .select("row", "cut.kept", "cut.n_dropped"))


def with_kept_text(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, keep_first: bool = False,
                   held_lines: int = HELD_LINES) -> DataFrame:
    """``docs`` as one column ``row``, with ``kept`` (the text without dropped lines) and ``n_dropped``.

    Texts are cut where they lie if at most ``held_lines`` different lines are repeated. Otherwise they are shuffled to
    their bitmaps, as part of ``row`` only and not once more beside it. The bitmaps are written first, so that a task
    needs one Python worker at a time, not one to pack and one to cut.
    """
    found, edges = line_runs(docs, min_docs, min_chars)
    keys = repeated_keys(found, edges).limit(held_lines + 1).toArrow()
    if keys.num_rows <= held_lines:
        return _cut_in_place(docs, keys, min_chars, keep_first)
    bitmaps = written(keep_bitmaps(repeated_lines(found, edges, keep_first)), "line-bitmaps")
    joined = _keyed(docs).drop("text").join(bitmaps, ["doc", "text_hash"], "left")
    return joined.select("row", kept_text("row.text", "keep").alias("kept"),
                         F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, drop_emptied: bool = False, **options) -> DataFrame:
    """``docs`` with the text of documents that held dropped lines cut to the others; all columns stay, and all rows
    but, with ``drop_emptied``, those that have lost all their text."""
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text"))
    there = (F.col("n_dropped") == 0) | (F.btrim("kept", F.lit(BLANKS)) != "") | F.lit(not drop_emptied)
    return with_kept_text(docs, **options).where(there).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def line_report(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_lines before dropping, n_dropped, kept_sha256 of the text that stays.

    A null or empty text is one empty line; other columns are ignored.
    """
    lines = F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long")
    return with_kept_text(docs.select("doc_id", "text"), **options).select(
        "row.doc_id", lines.alias("n_lines"), "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents lose how many lines that ten or more documents share."""
    return line_report(table(spark, data_dir, "documents"))
