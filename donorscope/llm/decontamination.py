"""Finding and removing benchmark passages in training documents by shared word windows.

Benchmark items are cut into windows of ten normalised words, hashed and broadcast. Documents are
scanned window by window against that hash table inside one stage; every hit is verified word by
word, so a hash collision changes nothing. Only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.tables import lower_ascii, table

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 1_000_000
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"


def normalised_words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters. None for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items' words: length, hash, window, items (the item_ids as text).

    An item with fewer than ``size`` words is one shorter window; one without words has none.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(size))))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    windows = items.select("item", "length", "words", starts.alias("start")).select(
        "item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
    return (windows.groupBy("length", "window").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents with benchmark words: doc_id, text_hash, spans (start and end word, sorted), items."""
    windows = benchmark_windows(benchmark, size)
    found = windows.groupBy("length").count().collect()  # at most ``size`` rows
    if sum(r["count"] for r in found) <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    lengths = F.array(*[F.lit(r["length"]) for r in found]).cast("array<int>")
    scanned = (docs.select("doc_id", _text_hash().alias("text_hash"), normalised_words(F.col("text")).alias("words"))
               .select("*", F.explode(lengths).alias("length")).where(F.size("words") >= F.col("length"))
               .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")))
    window = F.slice("words", F.col("start"), F.col("length"))
    hits = (scanned.withColumn("hash", F.xxhash64(window)).join(windows, ["length", "hash"])
            .where(window == F.col("window")))
    return hits.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("length")).alias("end"))))
        .alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def _with_hits(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """``docs`` as one column ``row``, with doc_id, text, and the spans and items of ``benchmark_hits``."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    hits = benchmark_hits(docs, benchmark, size).withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    return rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (_text_hash() == F.col("hit_hash")), "left")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit (words inside any benchmark window), n_items,
    items_sha256 (of the sorted, comma-joined item ids) and contaminated.

    Null and empty texts have no words and no hits; an empty benchmark hits nothing; repeated rows each
    get their result; other columns are ignored.
    """
    sized = docs.select("doc_id", "text", F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"))
    joined = _with_hits(sized, benchmark, size).withColumn("n_words", F.col("row.n_words"))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate("spans", start, lambda acc, s: F.struct(
        (acc["hit"] + s["end"] - F.least(s["end"], F.greatest(s["first"], acc["end"]))).alias("hit"),
        F.greatest(acc["end"], s["end"]).alias("end")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (joined.withColumn("n_hit", F.coalesce(covered["hit"], F.lit(0)).cast("long"))
            .select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.sort_array(items), ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    return _with_hits(docs, benchmark, size).where(F.col("spans").isNull()).select("row.*")


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every benchmark window's words, and the characters after each, cut from the text."""
    gaps = F.split("text", WORDS)
    hit = lambda at: F.exists("spans", lambda s: (s["first"] <= at + 1) & (at + 1 < s["end"]))
    kept = F.transform(F.regexp_extract_all("text", F.lit(WORDS)),
                       lambda word, at: F.when(hit(at), "").otherwise(F.concat(word, F.get(gaps, at + 1))))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, "")))
    return _with_hits(docs, benchmark, size).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occur in benchmark passages, and of which items."""
    return contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
