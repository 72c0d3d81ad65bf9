"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of five-word shingles. Equal sets are one class from the start. Independent
trees branch the classes by minwise hashes: a node picks coordinates by its own hash, and classes
go to the same child where they agree there. Nodes with few classes are compared exhaustively,
first on their minwise hashes; what looks similar is then compared on the full sets. Where very many
texts extend one shared text, nodes stay crowded; their sets are then also compared with the node's
smallest ones, block by block. A node hands on only links that span its groups, so a group of many
copies costs about as much as its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorscope.llm.components import connected_components
from donorscope.llm.tables import ASCII_LOWER, column_values, kept_between_tasks, table, written

SHINGLE_WORDS = 5
SIMILARITY = 0.85
HASHES = 64
TREES = 10
NODE_LIMIT = 1000
MAX_DEPTH = 30
POOLED_EVERY = 10  # branchings after which crowded nodes are also compared with their smallest sets
SMALLEST = 100
MARGIN = 4.5  # standard deviations that a pair's share of equal minwise hashes may lie below its similarity
SMALL_CLUSTER = 32
CACHED_WORDS = 200_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with well-spread bits, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """UTF-8 word -> 64-bit hash of the word with A-Z in lower case; the first words met are kept."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word.decode("utf-8", "replace").translate(ASCII_LOWER))
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


@kept_between_tasks
def word_hashes() -> WordHashes:
    """One table for all tasks of a worker."""
    return WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; of all its words if there are fewer."""
    words = (text or "").encode("utf-8", "replace").split()  # bytes split at blanks and \t to \r only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * ODD + hashes[i:len(words) - n + 1 + i]
    return np.unique(mixed(total))


SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * ODD) | np.uint64(1)


def minwise(values: np.ndarray) -> np.ndarray:
    """The smallest of each of ``HASHES`` 32-bit hashes over a set."""
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        block = (values[at:at + 1024, None] * SEEDS) >> np.uint64(32)
        lowest = np.minimum(lowest, block.min(0).astype(np.uint32))
    return lowest


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in column_values(batches, "doc_id", "text", keep=True):
        sets = [shingles(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
             pa.array([minwise(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            names=["doc_id", "n_shingles", "set_hash", "minwise"])


def likely_from(similarity: float) -> float:
    """The share of equal minwise hashes from which on full sets are compared."""
    return similarity - MARGIN * (similarity * (1 - similarity) / HASHES) ** 0.5


def _children(nodes: np.ndarray, lowest: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, child) for each row's node and minwise hashes. A node branches by one coordinate, and with
    the chance 1 / similarity - 1 by a second one, so that similar sets meet on about one path."""
    picks = mixed(nodes + ODD)
    rows, children = [], []
    for i, chosen in enumerate((np.ones(len(nodes), bool), (picks >> np.uint64(40)) < np.uint64((1 / similarity - 1) * 2 ** 24))):
        at = np.flatnonzero(chosen)
        coordinate = (picks[at] >> np.uint64(12 * i)) % np.uint64(HASHES)
        value = lowest[at, coordinate.astype(int)].astype(np.uint64)
        rows.append(at)
        children.append(mixed(mixed(nodes[at] * ODD + coordinate) + value))
    return np.concatenate(rows), np.concatenate(children)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _branched(batches: Iterable[pa.RecordBatch], similarity: float, roots: int = 0) -> Iterator[pa.RecordBatch]:
    """(node, id) one level down; from ``roots`` trees' roots if the rows have no node yet."""
    for batch in batches:
        if batch.num_rows:
            lowest, ids = _matrix(batch.column("minwise")), batch.column("id").to_numpy()
            starts = ([np.full(len(ids), tree, np.uint64) for tree in range(roots)] if roots
                      else [batch.column("node").to_numpy().astype(np.int64).view(np.uint64)])
            for nodes in starts:
                rows, children = _children(nodes, lowest, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(children.view(np.int64)), pa.array(ids[rows])], names=["node", "id"])


def _with_smallest(crowded: DataFrame, smallest: int, block: int) -> DataFrame:
    """(node, id): crowded nodes cut into blocks of about ``block`` sets, each with the node's ``smallest`` sets.

    Many texts that each add words to a shared one are linked to it, though not to each other, and it is the
    smallest set among them. ``crowded`` has node, count, id and n_shingles.
    """
    blocks = F.ceil(F.col("count") / block)
    place = F.row_number().over(Window.partitionBy("node").orderBy("n_shingles", "id"))  # limited before the shuffle, too
    least = crowded.withColumn("place", place).where(F.col("place") <= smallest)
    return (crowded.select("node", F.pmod(F.xxhash64("id"), blocks).alias("block"), "id")
            .unionByName(least.select("node", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "id"))
            .select(F.xxhash64("node", "block").alias("node"), "id").distinct())


def tree_nodes(classes: DataFrame, trees: int = TREES, limit: int = NODE_LIMIT, similarity: float = SIMILARITY,
               smallest: int = 0) -> DataFrame:
    """(node, id) of nodes with 2 to ``limit`` classes, where no further branching is needed.

    ``classes`` has id and minwise. With ``smallest``, it has n_shingles too, and nodes that are crowded after every
    ``POOLED_EVERY`` branchings add blocks of their sets together with their smallest ones.
    """
    level = classes.mapInArrow(lambda b: _branched(b, similarity, trees), "node long, id long")
    small = []
    for depth in range(MAX_DEPTH):
        level = written(level.distinct() if depth else level, "tree-level")
        sizes = level.groupBy("node").count().where("count > 1")
        small.append(level.join(sizes.where(F.col("count") <= limit), "node").select("node", "id"))
        large = written(sizes.where(F.col("count") > limit), "large-nodes")
        if large.isEmpty():
            break
        crowded = level.join(large, "node").join(classes, "id")
        if smallest and depth % POOLED_EVERY == POOLED_EVERY - 1:
            small.append(_with_smallest(crowded, smallest, limit - smallest))
        level = crowded.select("node", "id", "minwise").mapInArrow(lambda b: _branched(b, similarity), "node long, id long")
    return reduce(DataFrame.unionByName, small)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with an equal ``key``, one table for each."""
    carried: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if carried and start == 0 and carried[0].column(key)[0].as_py() != keys[0] or start:
                yield pa.Table.from_batches(carried)
                carried = []
            carried.append(batch.slice(start, end - start))
    if carried:
        yield pa.Table.from_batches(carried)


def linked(n: int, neighbours: Callable[[int], np.ndarray]) -> np.ndarray:
    """Each member's smallest member reachable, given the members linked to each."""
    label = np.full(n, -1)
    for start in range(n):
        if label[start] < 0:
            label[start], queue = start, [start]
            while queue:
                found = neighbours(queue.pop())
                found = found[label[found] < 0]
                label[found] = start
                queue.extend(found.tolist())
    return label


def _likely(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """(cluster, id) of the classes in a node that look similar to another one there.

    Small clusters are named by their smallest class, so that equal ones from several trees become one.
    """
    clusters, members, enough = [], [], likely_from(similarity) * HASHES
    for node in groups(batches, "node"):
        ids, lowest = node.column("id").to_numpy(), _matrix(node.column("minwise"))
        label = linked(len(ids), lambda i: np.flatnonzero((lowest == lowest[i]).sum(1) >= enough))
        sizes = np.bincount(label, minlength=len(ids))[label]
        name = np.where(sizes <= SMALL_CLUSTER, ids[label], ids[label] ^ np.int64(node.column("node")[0].as_py()))
        clusters.append(name[sizes > 1])
        members.append(ids[sizes > 1])
        if len(clusters) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (clusters, members)], names=["cluster", "id"])
            clusters, members = [], []
    if clusters:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (clusters, members)], names=["cluster", "id"])


def _confirmed(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """(a, b): spanning links of each cluster's groups, every link confirmed on the full sets."""
    for cluster in groups(batches, "cluster"):
        ids, sets = cluster.column("id").to_numpy(), [shingles(t) for t in cluster.column("text").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(np.append(0, sizes[:-1]))
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        mine = np.zeros(len(distinct), bool)

        def similar(i: int) -> np.ndarray:
            own = places[starts[i]:starts[i] + sizes[i]]
            mine[own] = True
            common = np.add.reduceat(mine[places], starts, dtype=np.int64)
            mine[own] = False
            return np.flatnonzero(common * 10_000 >= round(similarity * 10_000) * (sizes + sizes[i] - common))

        label = linked(len(ids), similar)
        other = np.flatnonzero(label != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label[other]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id (the smallest doc_id it is linked with,
    directly or through others) and kept (it is that document). Documents are linked if they share at least
    ``similarity`` of their shingles.

    Texts that are null or have no words have no shingles and no links. Ids are expected to be unique: rows
    that share one are kept or dropped together; a row without id is kept and has no component. Other
    columns are ignored.
    """
    texts = docs.selectExpr("cast(doc_id AS long) doc_id", "text")
    sketches = written(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_hash binary, minwise binary"), "sketches")
    classes = written(sketches.where("set_hash IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_hash")
                      .agg(F.min("doc_id").alias("id"), F.first("minwise").alias("minwise"), F.first("n_shingles").alias("n_shingles")), "classes")
    one_each = classes.select("id", "minwise", "n_shingles").dropDuplicates(["id"])
    nodes = tree_nodes(one_each, similarity=similarity, smallest=SMALLEST).join(one_each, "id").select("node", "id", "minwise")
    likely = written(nodes.repartition("node").sortWithinPartitions("node", "id")
                     .mapInArrow(lambda b: _likely(b, similarity), "cluster long, id long").distinct(), "likely")
    members = likely.join(texts, F.col("id") == F.col("doc_id"))
    links = (members.select("cluster", "id", "text").repartition("cluster").sortWithinPartitions("cluster", "id")
             .mapInArrow(lambda b: _confirmed(b, similarity), "a long, b long"))
    components = connected_components(links)
    by_class = classes.join(components, "id", "left").select("set_hash", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(by_class, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that a document with a smaller id stands for."""
    dropped = near_duplicates(docs, similarity).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each to keep."""
    return near_duplicates(table(spark, data_dir, "documents"))
