"""Ranked word search with bit-sliced Bloom signatures.

The index holds a Bloom signature of every document's terms, stored by bit: slice i of a block is the
bitmap of the documents that have bit i set. The slices of a term overestimate where it occurs, and
further entries tell how often at most. Weighted sums of slices thus give an upper bound of every
document's score. The best bounds are scored on the texts first; the k-th of these scores excludes all
documents whose bound is below it, and all others are scored on their whole texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorscope.llm.near_duplicates import ODD, mixed
from donorscope.llm.tables import column_values, pieces, table, written

TOP = 20
ITEMS_AT_ONCE = 250
TERMS_AT_ONCE = 5000
HASHES = 3
BITS_PER_ENTRY = 10
BLOCK_DOCS = 512
BLOCK_BITS = 1 << 24
# A term is entered once more for each of these numbers of occurrences that it reaches in a document.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96, 128, 256, 512, 1024, 4096])
INDEX_SCHEMA = "bits long, n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, slices binary"

_BYTES = bytes(range(256))
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in _BYTES).lower()


def terms(text: str | None) -> list[bytes]:
    """A text's terms: letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_hashes(found: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def slice_numbers(hashes: np.ndarray, level: np.ndarray, bits: int) -> np.ndarray:
    """The ``HASHES`` slices, of ``bits``, in which terms (by hash) are entered for a level."""
    h = mixed(hashes + level.astype(np.uint64) * ODD)
    steps = np.arange(HASHES, dtype=np.uint64)
    return ((h[..., None] + steps * ((h >> np.uint64(32)) | np.uint64(1))[..., None]) & np.uint64(bits - 1)).astype(np.int64)


def _signature(counts: Counter) -> tuple[int, np.ndarray]:
    """(signature length, numbers of the bits that are set) for a document's terms."""
    hashes = term_hashes(counts)
    reached = np.searchsorted(LEVELS, np.fromiter(counts.values(), np.int64, len(counts)), "right")
    level = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
    bits = 1 << max(6, int(BITS_PER_ENTRY * len(level) - 1).bit_length())
    return bits, slice_numbers(np.repeat(hashes, reached), level, bits).ravel()


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents whose signatures are equally long."""
    waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}

    def block(bits: int) -> pa.RecordBatch:
        ids, lengths, entries = zip(*waiting.pop(bits))
        marks = np.zeros((bits, len(ids)), bool)
        for i, entry in enumerate(entries):
            marks[entry, i] = True
        values = [bits, len(ids), sum(lengths), ids, lengths, np.packbits(marks, axis=1).tobytes()]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                          names=["bits", "n_docs", "n_terms", "doc_ids", "lengths", "slices"])

    for doc_ids, texts in column_values(batches, "doc_id", "text"):
        for doc_id, text in zip(doc_ids, texts):
            counts = Counter(terms(text))
            if counts:
                bits, entries = _signature(counts)
                waiting.setdefault(bits, []).append((doc_id, counts.total(), entries))
                if len(waiting[bits]) >= min(BLOCK_DOCS, max(1, BLOCK_BITS // bits)):
                    yield block(bits)
    while waiting:
        yield block(next(iter(waiting)))


def signature_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), one row for each block of documents. Write it once, search it often."""
    return _with_ids(docs).mapInArrow(_signed, INDEX_SCHEMA)


def _with_ids(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")


@dataclass
class Weights:
    """What scores need from the collection: its size, and how many documents hold each searched term."""

    n_docs: int
    n_terms: int
    found_in: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * self.found_in.get(term, 0) + 1)))

    def norm(self, length):
        """A document's part in the divisor, from its number of terms."""
        return 75 + 25 * length * self.n_docs // self.n_terms


def gain(tf, norm):
    """A term's share of the score per weight, which grows with its occurrences."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


class Searches:
    """Up to ``ITEMS_AT_ONCE`` searches, ready to be run over blocks of the index and over texts."""

    def __init__(self, items: list[tuple[int, Counter]], weights: Weights):
        self.weights, self.ids = weights, [item_id for item_id, _ in items]
        self.terms = [[(term, n * weights.weight(term)) for term, n in counts.items() if term in weights.found_in] for _, counts in items]
        distinct = list(dict.fromkeys(term for found in self.terms for term, _ in found))
        # By part of the terms: their hashes, and for each search which of them it has and how much they weigh there.
        self.parts: list[tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]] = []
        for start in range(0, len(distinct), TERMS_AT_ONCE):
            part = distinct[start:start + TERMS_AT_ONCE]
            places = {term: i for i, term in enumerate(part)}
            held = [(i, [(places[term], float(w)) for term, w in found if term in places]) for i, found in enumerate(self.terms)]
            self.parts.append((term_hashes(part), [(i, *map(np.array, zip(*own))) for i, own in held if own]))

    def bounds(self, block: dict) -> np.ndarray:
        """No document of the block scores more than this, by search and document."""
        bits, lengths = block["bits"], np.array(block["lengths"])
        slices = np.frombuffer(block["slices"], np.uint8).reshape(bits, -1)
        most = [gain(np.minimum(tf, lengths), self.weights.norm(lengths)) for tf in [*(LEVELS[1:] - 1), lengths]]
        steps = np.diff(most, axis=0, prepend=0).astype(float)
        total = np.zeros((len(self.ids), len(lengths)))
        for hashes, held_by in self.parts:
            gains, left, held = np.zeros((len(hashes), len(lengths))), np.arange(len(hashes)), np.uint8(255)
            for level, step in enumerate(steps):
                held = held & np.bitwise_and.reduce(slices[slice_numbers(hashes[left], np.array(level), bits)], axis=1)
                some = held.any(axis=1)
                left, held = left[some], held[some]
                if not len(left):
                    break
                gains[left] += np.unpackbits(held, axis=1, count=len(lengths)) * step
            for i, at, weight in held_by:
                total[i] += weight @ gains[at]
        return total

    def score(self, counts: Counter, search: int) -> int:
        """The exact score of a document with these terms."""
        norm = self.weights.norm(counts.total())
        return sum(weight * gain(counts[term], norm) for term, weight in self.terms[search] if term in counts)


def _best_bounds(batches: Iterable[pa.RecordBatch], searches: Searches, k: int) -> Iterator[pa.RecordBatch]:
    """(search, doc_id, bound) of the k greatest bounds of each search in this task."""
    bounds, ids = np.zeros((len(searches.ids), 0)), np.zeros((len(searches.ids), 0), np.int64)
    for block in _blocks(batches):
        bounds = np.hstack([bounds, searches.bounds(block)])
        ids = np.hstack([ids, np.broadcast_to(block["doc_ids"], (len(ids), len(block["doc_ids"])))])
        best = np.argsort(-bounds, axis=1, kind="stable")[:, :k]
        bounds, ids = np.take_along_axis(bounds, best, 1), np.take_along_axis(ids, best, 1)
    search, place = np.nonzero(bounds > 0)
    yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(ids[search, place]), pa.array(bounds[search, place])],
                                     names=["search", "doc_id", "bound"])


def _not_excluded(batches: Iterable[pa.RecordBatch], searches: Searches, least: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(doc_id, searches) of the documents whose bound reaches the score ``least`` of a search."""
    for block in _blocks(batches):
        bounds = searches.bounds(block)
        possible = ((bounds >= least[:, None]) & (bounds > 0)).T
        docs = np.flatnonzero(possible.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(block["doc_ids"], np.int64)[docs]),
             pa.array([np.flatnonzero(possible[i]) for i in docs], pa.list_(pa.int64()))], names=["doc_id", "searches"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for piece in pieces(batches):
        for i in range(piece.num_rows):
            yield piece.slice(i, 1).to_pylist()[0]


def _scored(batches: Iterable[pa.RecordBatch], searches: Searches) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts, wanted in column_values(batches, "doc_id", "text", "searches"):
        found = []
        for doc_id, text, own in zip(doc_ids, texts, wanted):
            counts = Counter(terms(text))
            found += [(i, doc_id, searches.score(counts, i)) for i in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                                         names=["search", "doc_id", "score"])


def _found_in(batches: Iterable[pa.RecordBatch], wanted: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """(term, found_in): in how many of this task's documents each wanted term occurs."""
    found: Counter = Counter()
    for (texts,) in column_values(batches, "text"):
        for text in texts:
            found.update(wanted.intersection(terms(text)))
    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                     names=["term", "found_in"])


def _ranked(scores: DataFrame, k: int, by: str) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.col(by).desc(), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, index: DataFrame, items: list[tuple[int, Counter]], totals: tuple[int, int], k: int) -> DataFrame:
    """The k best documents for each of a bounded number of items."""
    wanted = frozenset(term for _, counts in items for term in counts)
    found_in = docs.mapInArrow(lambda b: _found_in(b, wanted), "term binary, found_in long").groupBy("term").agg(F.sum("found_in"))
    searches = Searches(items, Weights(*totals, {bytes(term): n for term, n in found_in.collect()}))

    def scores(pairs: DataFrame) -> DataFrame:
        """Exact scores; rows that share an id count as one document, the best of them."""
        return (docs.join(pairs, "doc_id").mapInArrow(lambda b: _scored(b, searches), "search long, doc_id long, score long")
                .groupBy("search", "doc_id").agg(F.max("score").alias("score")))

    likely = index.mapInArrow(lambda b: _best_bounds(b, searches, k), "search long, doc_id long, bound double")
    first = _ranked(likely, k, "bound").groupBy("doc_id").agg(F.collect_set("search").alias("searches"))
    least = np.zeros(len(items))
    for search, score in _ranked(scores(F.broadcast(first)), k, "score").where(F.col("rank") == k).select("search", "score").collect():
        least[search] = score
    possible = written(index.mapInArrow(lambda b: _not_excluded(b, searches, least), "doc_id long, searches array<long>")
                       .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("searches"))).alias("searches")), "not-excluded")
    item_ids = F.lit(searches.ids).cast("array<long>")
    return (_ranked(scores(possible).where("score > 0"), k, "score")
            .select(item_ids[F.col("search").cast("int")].alias("item_id"), "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, index: DataFrame | None = None, k: int = TOP) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text): item_id, rank from 1, doc_id, score.

    A term weighs more the fewer documents hold it, counts less with each further occurrence, and less in long
    documents. Equal scores are ranked by doc_id; documents that share no term with the item are not listed.
    Texts that are null or without terms find nothing and are not found. Rows without an id are ignored; items that
    share an id are one item with all their different texts; other columns are ignored. Without documents or items
    the result is empty. ``index`` is the written ``signature_index`` of the same documents, if there is one.
    """
    docs = _with_ids(docs)
    index = written(signature_index(docs), "signatures") if index is None else index
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    one_each = items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    blocks = math.ceil(one_each.count() / ITEMS_AT_ONCE) if totals[0] else 0
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(blocks):
        block = one_each.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        if block:
            found = found.unionByName(_search(docs, index, [(r.item_id, Counter(terms(r.text))) for r in block], tuple(totals), k))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
