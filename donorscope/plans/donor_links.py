"""Records of one person entered twice, found without known examples.

Pairs of records are compared field by field. How much an equal, similar, different or missing field tells
is learned from counts of comparison patterns: a mixture of two kinds of pairs, same person or not, is
fitted to them by expectation maximisation.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("email", "first_name", "family_name", "birth_date", "postcode")
MISSING, DIFFERENT, SIMILAR, EQUAL = range(4)
TYPING_ERRORS = 2  # changed characters up to which values are similar
SHARED_FIELDS = 3  # equal fields that a pair needs to be looked at
BLOCK_RECORDS = 100
ROUNDS = 100


def _keyed(records: DataFrame, fields: int) -> DataFrame:
    """Every record once for each choice of ``fields`` fields that are all filled; ``key`` tells the choice and their values."""
    keys = [F.when(F.concat(*chosen).isNotNull(), F.xxhash64(F.lit(i), *chosen)) for i, chosen in enumerate(combinations(FIELDS, fields))]
    return records.select(F.explode(F.array_compact(F.array(*keys))).alias("key"), F.struct("record_id", *FIELDS).alias("record"))


def _pattern(left: str, right: str) -> Column:
    """How two records compare, as one digit per field."""
    digits = []
    for field in FIELDS:
        a, b = F.col(f"{left}.{field}"), F.col(f"{right}.{field}")
        digits.append(F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
                      .when(F.levenshtein(a, b, TYPING_ERRORS) >= 0, SIMILAR).otherwise(DIFFERENT).cast("string"))
    return F.concat(*digits)


def learned_chances(patterns: dict[str, int]) -> dict[str, float]:
    """Each pattern's chance to come from one person, from how often every pattern occurs."""
    levels = np.array([[int(digit) for digit in pattern] for pattern in patterns], int).reshape(-1, len(FIELDS))
    counts = np.array(list(patterns.values()), float)
    same = np.where((levels == EQUAL).sum(1) >= SHARED_FIELDS, 0.9, 0.01)
    for _ in range(ROUNDS):
        odds = []
        for weight in (counts * same, counts * (1 - same)):
            share = np.array([np.bincount(levels[:, f], weight, 4) + 0.5 for f in range(len(FIELDS))])
            share /= share.sum(1, keepdims=True)
            odds.append(np.log(weight.sum() + 0.5) + np.log(share[np.arange(len(FIELDS)), levels]).sum(1))
        same = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -700, 700)))
    return dict(zip(patterns, same.tolist()))


def _pattern_counts(records: DataFrame) -> dict[str, int]:
    """Patterns of one pair from each group of records that share two fields; at most 4 ** 5 of them.

    Such pairs are relatives, namesakes and repeated entries, the very cases to be told apart. The pair is picked by
    hash, so it takes no more than a smallest and a greatest record per group, however large that is.
    """
    hashed = _keyed(records, 2).withColumn("record", F.struct(F.xxhash64("record.record_id", "key").alias("at"), "record"))
    pairs = hashed.groupBy("key").agg(F.min("record").alias("a"), F.max("record").alias("b")).where("a.at < b.at")
    return {r["pattern"]: r["count"] for r in pairs.groupBy(_pattern("a.record", "b.record").alias("pattern")).count().collect()}


def _candidates(records: DataFrame) -> DataFrame:
    """Pairs (a, b) of records that share three fields. In a group of more than ``BLOCK_RECORDS`` records, which are one
    person's but for rare chance, each is paired with the first one only."""
    keyed = _keyed(records, SHARED_FIELDS)
    groups = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("record").alias("first")).where("n > 1")
    small = keyed.join(groups.where(F.col("n") <= BLOCK_RECORDS).select("key"), "key")
    all_pairs = small.withColumnRenamed("record", "a").join(small.withColumnRenamed("record", "b"), "key")
    with_first = keyed.withColumnRenamed("record", "b").join(
        groups.where(F.col("n") > BLOCK_RECORDS).select("key", F.col("first").alias("a")), "key")
    return all_pairs.select("a", "b").unionByName(with_first.select("a", "b")).where("a.record_id < b.record_id")


def duplicate_links(records: DataFrame) -> DataFrame:
    """Pairs of records judged to be one person: left_id (the smaller), right_id and probability from 0.5 on.

    ``records`` has record_id and the text columns ``FIELDS``; empty text counts as missing, rows without id are
    ignored. Ids take no part in the judgement.
    """
    filled = records.where(F.col("record_id").isNotNull()).select("record_id", *[F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) for c in FIELDS])
    chances = learned_chances(_pattern_counts(filled))
    likely = [F.lit(x) for pattern, chance in chances.items() if chance >= 0.5 for x in (pattern, chance)]
    probability = F.try_element_at(F.create_map(*likely), _pattern("a", "b")) if likely else F.lit(None).cast("double")
    return (_candidates(filled).select(F.col("a.record_id").alias("left_id"), F.col("b.record_id").alias("right_id"), probability.alias("probability"))
            .where("probability IS NOT NULL").dropDuplicates(["left_id", "right_id"]))
