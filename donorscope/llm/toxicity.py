"""Toxicity by gradient-boosted trees over dense text features, with isotonic calibration.

Features: densities of insults, in plain and in disguised spelling, from a word list and from word
stems learned from labelled documents; insults close to words that address the reader; capitals,
exclamation marks and other signs. Trees and calibration are fitted on separate parts of a bounded
sample of each class of labelled documents, weighted by how frequent the class is, and the stems that
a sample document is judged by are learned from other documents. With too few labels for that, the word
list alone decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorscope.llm.quality import fold
from donorscope.llm.tables import column_values, table, written

MAX_CLASS_DOCS = 8_000  # training documents of each class
MIN_CLASS_DOCS = 10
HELD_STEMS = 200_000  # that a task counts at once
MAX_STEMS = 20_000
STEM_LENGTHS = range(3, 9)
FOLDS = 4
# Words that insult or degrade, in English, German, French and Spanish.
INSULTS = frozenset("""
idiot idiots idiotic moron morons moronic stupid stupidity dumb dumbass imbecile imbeciles fool fools loser losers
pathetic worthless useless trash garbage scum scumbag filth filthy vermin disgusting disgrace clown clowns jerk jerks
creep coward cowards liar liars pig pigs rat rats freak freaks ugly retard retarded bastard bastards bitch asshole
assholes bullshit shit shitty crap fuck fucking fucker dick slut whore parasite parasites subhuman hate hateful kill die
dummkopf idioten trottel depp deppen arschloch scheisse scheiße schwein abschaum versager widerlich dumm wertlos hurensohn
connard connards connasse salaud salope imbécile débile crétin crétins abruti abrutis ordure merde pute nul pourriture
imbécil idiota idiotas estúpido estúpida estúpidos tonto tontos basura escoria cabrón gilipollas mierda puta asqueroso inútil
""".split())
ADDRESS = frozenset("you your yours yourself youre ur u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú usted tus ustedes".split())
NEAR_WORDS = 4
WORD = re.compile(r"[^\W\d_]+")
# Signs or digits between letters, where they can stand for a letter or hide one.
DISGUISE = re.compile(r"[a-z][0-9@$!*._+-]+[a-z]")
SPELLED = re.compile(r"\b[a-z](?:[ .*_-][a-z]){3,}\b")
PLAIN = str.maketrans("01345789@$!+", "oieastbgasit", "*._- ")
EDGES = ".,;:!?\"'()*-"
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
FEATURES = ("stems", "stem_share", "stem_strength", "insults", "insult_share", "different", "addressed", "disguised", "spelled_out", "capitals",
            "exclamations", "signs", "digits", "log_words", "word_length")


class Stems:
    """Word stems found in many toxic and few other documents: stem -> log of how much more often.

    ``counts`` has, for each stem and fold of the sample, its toxic and its other documents; ``without``
    leaves one fold out.
    """

    def __init__(self, counts: dict[str, np.ndarray], totals: np.ndarray, without: int | None = None):
        kept = [f for f in range(FOLDS) if f != without]
        toxic, clean = totals[kept].sum(0)
        self.strength: dict[str, float] = {}
        for stem, by_fold in counts.items():
            t, c = by_fold[kept].sum(0)
            ratio = (t / max(1, toxic)) / ((c + 1) / max(1, clean))
            if t >= max(3, 0.02 * toxic) and ratio >= 8:
                self.strength[stem] = float(np.log(ratio))
        self.heads = {stem[:STEM_LENGTHS[0]] for stem in self.strength}

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """(place, strength) of the words that start with a stem."""
        found = []
        for i, word in enumerate(words):
            if word[:3] in self.heads:
                strength = max(self.strength.get(word[:n], 0.0) for n in STEM_LENGTHS)
                if strength:
                    found.append((i, strength))
        return found


def _stem_rows(counts: Counter) -> pa.RecordBatch:
    stems, folds, labels = zip(*counts) if counts else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), pa.array(folds, pa.int32()), pa.array(labels, pa.int32()),
         pa.array(counts.values(), pa.int64())], names=["stem", "fold", "label", "docs"])


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the stems met so far, handed on whenever ``HELD_STEMS`` are reached."""
    counts: Counter = Counter()
    for texts, labels, folds in column_values(batches, "text", "label", "fold"):
        for text, label, part in zip(texts, labels, folds):
            words = set(WORD.findall((text or "").lower()))
            counts.update((stem, part, label) for stem in {"", *(w[:n] for w in words for n in STEM_LENGTHS)})
            if len(counts) > HELD_STEMS:
                yield _stem_rows(counts)
                counts.clear()
    yield _stem_rows(counts)


def learn_stems(sample: DataFrame) -> list[Stems]:
    """For each fold of ``sample`` (text, label, fold) the stems of the other folds; last, those of all."""
    counted = (sample.select("text", "label", "fold").mapInArrow(_count_stems, "stem string, fold int, label int, docs long")
               .groupBy("stem").agg(
                   F.sum(F.col("docs") * F.col("label")).alias("toxic"), F.sum("docs").alias("all"),
                   *[F.coalesce(F.sum(F.when((F.col("fold") == f) & (F.col("label") == label), F.col("docs"))), F.lit(0))
                     .alias(f"n{f}_{label}") for f in range(FOLDS) for label in (1, 0)]))
    useful = (F.col("stem") == "") | (F.col("toxic") >= 3) & (F.col("toxic") * 2 > F.col("all"))
    rows = counted.where(useful).orderBy(F.col("stem") != "", F.desc("toxic"), "stem").limit(MAX_STEMS).collect()
    counts = {r["stem"]: np.array(r[3:], float).reshape(FOLDS, 2) for r in rows}
    totals = counts.pop("", np.zeros((FOLDS, 2)))
    return [Stems(counts, totals, f) for f in range(FOLDS)] + [Stems(counts, totals)]


def text_features(text: str, stems: Stems) -> list[float]:
    """The features named in ``FEATURES``; all 0 for an empty text."""
    small = text.lower()
    words = WORD.findall(small)
    n = max(1, len(words))
    known = stems.hits(words)
    listed = [i for i, word in enumerate(words) if word in INSULTS]
    hits = sorted({*listed, *(i for i, _ in known)})
    addressed = sum(not ADDRESS.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    disguised = 0
    if DISGUISE.search(small):
        disguised = sum(w.strip(EDGES).translate(PLAIN) in INSULTS for w in small.split() if DISGUISE.search(w))
    spelled = sum(w.translate(PLAIN) in INSULTS for w in SPELLED.findall(small))
    chars, letters = max(1, len(text)), sum(map(len, words))
    data = text.encode("utf-8", "replace")
    capitals, digits = (len(data) - len(data.translate(None, kind)) for kind in (CAPITALS, DIGITS))
    return [float(len(known)), len(known) / n, max((x for _, x in known), default=0.0), float(len(listed)), len(listed) / n, float(len({words[i] for i in hits})), float(addressed), float(disguised),
            float(spelled), capitals / chars, text.count("!") / chars, (chars - letters - text.count(" ")) / chars,
            digits / chars, float(np.log1p(len(words))), letters / n]


def with_features(docs: DataFrame, stems: list[Stems]) -> DataFrame:
    """(doc_id, label, features) of ``docs`` (doc_id, text, label, fold); ``fold`` picks the stems."""
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, labels, folds in column_values(batches, "doc_id", "text", "label", "fold"):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.int32()),
                 pa.array([text_features(t or "", stems[f]) for t, f in zip(texts, folds)], pa.list_(pa.float64()))],
                names=["doc_id", "label", "features"])

    return (docs.selectExpr("cast(doc_id AS long) doc_id", "text", "cast(label AS int) label", "fold")
            .mapInArrow(features, "doc_id long, label int, features array<double>")
            .withColumn("features", array_to_vector("features")))


class ToxicityModel:
    """Learned stems, boosted trees and the calibration of their margin."""

    def __init__(self, sample: DataFrame, stems: list[Stems]):
        """Fit on (doc_id, label, features, weight): three quarters for the trees, the rest for the calibration."""
        self.stems = stems
        # Each class is dealt out on its own, so that both parts hold some of the rarer one.
        in_class = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
        rows = sample.withColumn("part", F.row_number().over(in_class) % 4).withColumn("label", F.col("label").cast("double"))
        part = F.col("part")
        self.trees = GBTClassifier(weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.2, seed=5).fit(rows.where(part != 0))
        self.calibration = IsotonicRegression(weightCol="weight", featuresCol="margin", predictionCol="score").fit(
            self._margins(rows.where(part == 0)))

    def _margins(self, rows: DataFrame) -> DataFrame:
        margin = F.element_at(vector_to_array("rawPrediction"), 2)
        return self.trees.transform(rows).withColumn("margin", margin).drop("rawPrediction", "probability", "prediction")

    def scores(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of ``docs`` (doc_id, text)."""
        rows = with_features(docs.select("doc_id", "text", F.lit(None).alias("label"), F.lit(FOLDS).alias("fold")),
                             self.stems).drop("label")
        return self.calibration.transform(self._margins(rows)).select("doc_id", "score")


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = MAX_CLASS_DOCS) -> ToxicityModel | None:
    """Fit on documents that ``labels`` marks and ``usable`` allows, at most ``limit`` of each class, chosen
    by a hash of their ids; None if fewer than ten documents of either class are there."""
    marked = (labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    toxic, clean = (marked.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for label in (1, 0))
    chosen = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(clean)), "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    chosen = written(chosen, "toxicity-texts")
    classes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if min(classes.get(0, 0), classes.get(1, 0)) < MIN_CLASS_DOCS:
        return None
    there = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    toxic_weight, clean_weight = (max(1.0, there[label] / limit) for label in (1, 0))
    stems = learn_stems(chosen)
    weight = F.when(F.col("label") == 1, toxic_weight).otherwise(clean_weight)
    return ToxicityModel(written(with_features(chosen, stems).withColumn("weight", weight), "toxicity-sample"), stems)


def word_list_score(features: list[float]) -> float:
    """A score from 0 to 1 by listed insults only; 0.5 and more for texts that are full of them.

    One word that is listed in one language and harmless in another, like the German article "die", can be
    frequent, so it takes different insults, or disguised ones, and more of them in a longer text.
    """
    named = dict(zip(FEATURES, features))
    found = max(0.0, named["different"] - 1) + named["disguised"] + named["spelled_out"]
    return found / (found + 1 + np.expm1(named["log_words"]) / 500)


def _word_list_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, score) of ``docs`` (doc_id, text)."""
    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = Stems({}, np.zeros((FOLDS, 2)))
        for ids, texts in column_values(batches, "doc_id", "text"):
            found = [float(word_list_score(text_features(t or "", none))) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score from 0 to 1 and predicted (1 from 0.5 on).

    A null or empty text has all features at 0. Without a model the list of insults decides. Repeated rows
    get equal scores; other columns are ignored.
    """
    scored = model.scores(docs) if model else _word_list_scores(docs)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels, fold(F.col("doc_id"), 5) != 0)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
