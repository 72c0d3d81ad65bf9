"""The tree of shared conversation openings, by ROLLUP over columns of turn ids.

Conversations that start with the same turns share the nodes of those turns, so a model server can
compute each node once. Every conversation becomes one row for each block of ``COLUMNS`` turns; one
ROLLUP over the blocks' turn columns counts all prefixes together. A block also carries the key of
the node where the one before it ended, so long conversations take part in the same ROLLUP.

Sums over subtrees need no walk through the tree: a node is named by its smallest conversation, the
nodes of one name form a chain, and a node's subtree holds the whole chain of every other member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.llm.tables import written

COLUMNS = 4
WORD = r"[^\x20\x09-\x0D]+"
CROWDED = 100_000  # children from which on a parent is sent to them, not they to it


def turn_blocks(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation and block: its first turn's place ``start``, the key of the node ``before`` it,
    turn ids t0, t1, ... (null past the end) and the conversation's n_turns.

    Only hashes and word counts are shuffled and put in order, not texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), role, text).alias("y"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "x", "y")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (content.withColumn("start", F.row_number().over(order) - 1)
              .withColumn("id", F.struct(F.xxhash64("start", "x", "y").alias("a"), F.xxhash64("y", "start", "x").alias("b"), "words")))
    # A prefix's key is the exclusive or of its turns' ids, which depend on their places.
    before = F.struct(*[F.coalesce(F.bit_xor(f"id.{part}").over(earlier), F.lit(0)).alias(part) for part in "ab"])
    blocks = placed.select("conv_id", "start", before.alias("before"), F.count("*").over(whole).alias("n_turns"),
                           *[F.lead("id", i).over(order).alias(f"t{i}") for i in range(COLUMNS)]).where(f"start % {COLUMNS} = 0")
    if conv_ids is None:
        return blocks
    silent = (conv_ids.where("conv_id IS NOT NULL").selectExpr("cast(conv_id AS long) conv_id").distinct()
              .join(blocks, "conv_id", "left_anti").selectExpr("conv_id", "0 start", "struct(0L a, 0L b) before", "0L n_turns"))
    return blocks.unionByName(silent, allowMissingColumns=True)


def _key(part: str, first: str = "before") -> str:
    """SQL for one half of the key of the node that a row's turn columns lead to."""
    return " ^ ".join([f"{first}.{part}", *(f"coalesce(t{i}.{part}, 0)" for i in range(COLUMNS))])


def prefixes(blocks: DataFrame, **sums: str) -> DataFrame:
    """Every distinct prefix: node, parent (null for the root), depth, conv_id (its smallest member), n_convs,
    its last turn's words, whether it is a leaf, and the named sums over its members."""
    slots = [f"t{i}" for i in range(COLUMNS)]
    measures = "".join(f", sum({column}) AS {name}" for name, column in sums.items())
    rolled = blocks.sparkSession.sql(f"""
        SELECT start, before, {', '.join(slots)}, {COLUMNS} - bit_count(grouping_id()) AS level,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest{measures}
        FROM {{blocks}} GROUP BY start, before, ROLLUP({', '.join(slots)})""", blocks=blocks)
    filled = " + ".join(f"int({slot} IS NOT NULL)" for slot in slots)
    # A level past a conversation's end repeats its last node, and level 0 the node before the block.
    return (rolled.where(f"level = {filled} AND (level > 0 OR start = 0)")
            .withColumn("last", F.coalesce(*reversed(slots)))
            .selectExpr(f"struct({_key('a')} AS a, {_key('b')} AS b) AS node", "last", "start + level AS depth",
                        "conv_id", "n_convs", "longest = start + level AS is_leaf", *sums)
            .selectExpr("node", "if(depth > 0, struct(node.a ^ last.a AS a, node.b ^ last.b AS b), NULL) AS parent",
                        "depth", "conv_id", "n_convs", "coalesce(last.words, 0) AS words", "is_leaf", *sums))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a node's ids, comma-joined; a run ends with its batch."""
    for batch in batches:
        a, b, ids = (batch.column(name).to_numpy() for name in ("a", "b", "conv_id"))
        if len(ids):
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            runs = [",".join(map(str, run.tolist())) for run in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(runs)],
                                             names=["a", "b", "first", "ids"])


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, ends_sha256) of each node, whose runs come one after another; none is kept in memory."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["a", "b", "ends_sha256"])


def end_digests(blocks: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and comma-joined."""
    ends = blocks.where(f"start + {COLUMNS} >= n_turns").selectExpr(f"{_key('a')} AS a", f"{_key('b')} AS b", "conv_id")
    runs = (ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_joined, "a long, b long, first long, ids string"))
    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(_hashed, "a long, b long, ends_sha256 string").selectExpr("struct(a, b) AS node", "ends_sha256"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id (smallest member), depth (number of turns; 0 for the root), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (of the subtree), saved_tokens (words of the subtree's turns that need not be computed
    again for further members) and ends_sha256 (digest of the members that end here).

    Turns are taken in the order of ``turn``, null first and equal ones by a hash of their content, so repeated
    rows are turns of their own. A null role or text counts as empty; rows without conv_id and other columns are
    ignored. ``conv_ids`` may name further conversations that have no turns. Without conversations there is no node.
    """
    blocks = written(turn_blocks(turns, conv_ids), "turn-blocks")
    chains = prefixes(blocks).groupBy("conv_id").agg(
        F.sum(F.expr("(n_convs - 1) * words")).alias("saved"), F.max(F.col("is_leaf").cast("long")).alias("leaf"))
    nodes = written(prefixes(blocks.join(chains, "conv_id", "left"), saved="saved", n_leaves="leaf"), "prefixes")

    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    own = nodes.withColumn("saved_tokens", F.col("saved") - F.coalesce(F.sum(F.expr("(n_convs - 1) * words")).over(above), F.lit(0)))
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    parents = written(nodes.join(children, "node").selectExpr("node AS parent", "conv_id AS parent_conv_id", "n_children"), "parents")

    full = (own.join(parents.selectExpr("parent AS node", "n_children"), "node", "left")
            .join(end_digests(blocks), "node", "left"))
    # At most one node in CROWDED is such a parent; its children stay where they are.
    crowded = F.broadcast(parents.where(F.col("n_children") > CROWDED).select("parent", "parent_conv_id"))
    others = parents.where(F.col("n_children") <= CROWDED).select("parent", "parent_conv_id")
    linked = full.join(crowded, "parent").unionByName(full.join(crowded, "parent", "left_anti").join(others, "parent", "left"))
    return linked.selectExpr("conv_id", "cast(depth AS long) depth", "parent_conv_id", "n_convs", "coalesce(n_children, 0L) n_children",
                             "n_leaves", "saved_tokens", "coalesce(ends_sha256, sha2('', 256)) ends_sha256")
