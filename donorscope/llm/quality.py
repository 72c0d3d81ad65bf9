"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet a few bad passages can decide the label. Every passage is
encoded, a gated attention network learns from the document labels how much each passage counts,
and the weighted mean of the encodings is scored. Texts become passage statistics on the
executors; the small network is fitted on a bounded sample and applied where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.tables import column_values, table

PASSAGE_CHARS = 600
MAX_TRAINING_DOCS = 6_000
HIDDEN = 24
EPOCHS = 60
# Kinds of bytes: space, line break, small letters, capitals, digits, non-ASCII letters, common
# sentence marks, bars and brackets, and all other signs.
KINDS = (b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
         bytes(range(128, 256)), b".,;:'\"-", b"|<>[]{}()/\\=_")
N_KINDS = len(KINDS) + 1
KIND_OF = np.full(256, len(KINDS), np.int64)
for _kind, _bytes in enumerate(KINDS):
    KIND_OF[list(_bytes)] = _kind
N_FEATURES = N_KINDS * N_KINDS + 3


def passage_features(text: str) -> np.ndarray:
    """One row per passage of the text: how often each kind of byte follows each other, how many of the
    words are different, how many repeat the word before, and the mean word length. An empty text is one
    empty passage."""
    passages = [text[i:i + PASSAGE_CHARS] for i in range(0, max(1, len(text)), PASSAGE_CHARS)]
    rows = np.zeros((len(passages), N_FEATURES), np.float32)
    for row, passage in zip(rows, passages):
        kinds = KIND_OF[np.frombuffer(passage.encode("utf-8", "replace"), np.uint8)]
        pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS)
        words = passage.split()
        row[:-3] = np.sqrt(pairs / max(1, len(kinds)))
        if words:
            row[-3:] = (len(set(words)) / len(words), sum(map(str.__eq__, words, words[1:])) / len(words),
                        min(len(passage) / len(words), 40) / 10)
    return rows


class AttentionScorer:
    """Gated attention: encoding h = tanh(E x), weight ~ exp(w (tanh(V h) * sigmoid(U h))), score
    sigmoid(c sum(weight h) + b)."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"E": (N_FEATURES + 1, HIDDEN), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,), "c": (HIDDEN,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
        self.p["b"] = np.zeros(1, np.float32)
        self.mean, self.std = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        p = self.p
        sizes = np.diff(np.append(starts, len(x)))
        x = np.hstack([np.clip((x - self.mean) / self.std, -6, 6), np.ones((len(x), 1), np.float32)])
        h = np.tanh(x @ p["E"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        a = (v * u) @ p["w"]
        e = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return x, h, v, u, a, z, sizes, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"][0], -30, 30)))

    def scores(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of the documents whose passages start at ``starts``."""
        return self._forward(x, starts)[-1]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict:
        p = self.p
        x, h, v, u, a, z, sizes, s = self._forward(x, starts)
        d = ((s - y) * weight / weight.sum()).astype(np.float32)
        dz = np.repeat(d[:, None] * p["c"], sizes, axis=0)
        da = (dz * h).sum(1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dv, du = da[:, None] * p["w"] * u * (1 - v * v), da[:, None] * p["w"] * v * u * (1 - u)
        dh = (a[:, None] * dz + dv @ p["V"].T + du @ p["U"].T) * (1 - h * h)
        return {"E": x.T @ dh, "V": h.T @ dv, "U": h.T @ du, "w": (v * u).T @ da, "c": z.T @ d, "b": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, batch: int = 256, rate: float = 0.004) -> AttentionScorer:
        """Adam on mini-batches of documents, both classes weighted alike half-way."""
        everything = np.concatenate(bags)
        self.mean, self.std = everything.mean(0), everything.std(0) + 0.02
        share = np.clip(labels.mean(), 0.01, 0.99)
        weights = np.sqrt(np.where(labels == 1, 1 / share, 1 / (1 - share)))
        rng, step = np.random.default_rng(11), 0
        m, r = ({k: np.zeros_like(q) for k, q in self.p.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                docs, step = order[at:at + batch], step + 1
                starts = np.cumsum([0, *(len(bags[i]) for i in docs[:-1])])
                for k, g in self._gradients(np.concatenate([bags[i] for i in docs]), starts, labels[docs], weights[docs]).items():
                    g = g + 1e-4 * self.p[k]
                    m[k], r[k] = 0.9 * m[k] + 0.1 * g, 0.99 * r[k] + 0.01 * g * g
                    self.p[k] -= (rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(r[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents, chosen by a hash of their ids."""
    ids = (labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, labels in column_values(batches, "doc_id", "text", "label"):
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([passage_features(t or "").tobytes() for t in texts], pa.binary()),
             pa.array(labels, pa.int32())], names=["doc_id", "passages", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = MAX_TRAINING_DOCS) -> AttentionScorer | None:
    """Fit the scorer on at most ``limit`` documents that ``labels`` marks and ``usable`` allows; None if
    either class has none."""
    sample = labelled_sample(docs, labels, "quality", usable, limit).selectExpr("cast(doc_id AS long) doc_id", "text", "label")
    rows = sorted(sample.mapInArrow(_bags, "doc_id long, passages binary, label int").collect())
    marks = np.array([r["label"] for r in rows], np.float32)
    if len(set(marks.tolist())) < 2:
        return None
    return AttentionScorer().fit([np.frombuffer(r["passages"], np.float32).reshape(-1, N_FEATURES) for r in rows], marks)


def score_quality(docs: DataFrame, scorer: AttentionScorer | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score from 0 to 1 and predicted (1 from 0.5 on).

    A null or empty text is scored as one empty passage. Without a scorer every score is 0.5. Repeated
    rows get equal scores; other columns are ignored.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in column_values(batches, "doc_id", "text"):
            scores = []
            for at in range(0, len(texts), 64):
                bags = [passage_features(t or "") for t in texts[at:at + 64]]
                starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
                scores.extend(scorer.scores(np.concatenate(bags), starts).tolist() if scorer else [0.5] * len(bags))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                names=["doc_id", "score", "predicted"])

    return (docs.selectExpr("cast(doc_id AS long) doc_id", "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    scorer = fit_quality(docs, labels, fold(F.col("doc_id"), 3) != 1)
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    return score_quality(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", "predicted")
