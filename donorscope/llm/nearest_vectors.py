"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a bounded sample is cut into parts of equal size that keep neighbours
together. A small classifier learns from it which parts a vector's neighbours lie in. Every vector
is stored in its most probable part; a query visits several most probable parts, and everything
stored there is ranked by its exact distance. How many parts a query visits is set by the recall
measured on sample vectors that the classifier hasn't seen: few where vectors form clusters, most
where they are spread evenly. Parts are split into blocks of bounded size, and equal vectors are
stored once, so a vector that fills a third of the table weighs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscope.llm.tables import table, written

SAMPLE = 4_096
PART_ROWS = 1_000
MAX_PARTS = 256
BLOCK_ROWS = 4_096
NEIGHBOURS = 10
QUERY_BLOCK = 20_000
RECALL = 0.96  # share of held-out neighbours that the visited parts must hold
HIDDEN = 64


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph (one row of neighbours per node) into ``parts`` parts of nearly equal size.

    Parts first grow along links until they are full; then nodes move to the part that holds most of their
    neighbours while there is room.
    """
    n = len(graph)
    room = -(-n // parts)
    part = np.full(n, -1)
    at = 0
    for p in range(parts):
        queue, size = [], 0
        while size < room and at < n:
            if not queue:
                while at < n and part[at] >= 0:
                    at += 1
                if at == n:
                    break
                queue = [at]
            node = queue.pop(0)
            if part[node] < 0:
                part[node], size = p, size + 1
                queue.extend(i for i in graph[node] if part[i] < 0)
    part[part < 0] = parts - 1
    sizes, most = np.bincount(part, minlength=parts), room * 1.15 + 1
    for _ in range(rounds):
        moved = 0
        for node in range(n):
            votes = np.bincount(part[graph[node]], minlength=parts)
            best = int(np.argmax(votes * (sizes < most)))
            if votes[best] > votes[part[node]] and sizes[best] < most:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node], moved = best, moved + 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that tells how probably a vector's neighbours lie in each part."""

    def __init__(self, vectors: np.ndarray, parts: int, seed: int = 3):
        held_out, vectors = np.split(vectors, [len(vectors) // 4])
        self._fit(vectors, parts, seed)
        self.visits = self._needed_visits(held_out if len(held_out) > NEIGHBOURS else vectors)

    def _needed_visits(self, vectors: np.ndarray) -> int:
        """How many of its most probable parts hold ``RECALL`` of a vector's neighbours."""
        near = squared_distances(vectors, vectors)
        np.fill_diagonal(near, np.inf)
        neighbours = np.argsort(near, axis=1)[:, :min(NEIGHBOURS, len(vectors) - 1)]
        order = np.argsort(-self.parts(vectors), axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        ranks = place[np.arange(len(vectors))[:, None], order[:, 0][neighbours]]
        return int(np.quantile(ranks, RECALL, method="higher")) + 1 if ranks.size else 1

    def _fit(self, vectors: np.ndarray, parts: int, seed: int) -> None:
        self.mean, self.scale = vectors.mean(0), vectors.std() + 1e-12
        x = self._scaled(vectors)
        near = squared_distances(x, x)
        graph = np.argsort(near, axis=1, kind="stable")[:, :min(NEIGHBOURS + 1, len(x))]
        target = np.zeros((len(x), parts), np.float32)
        np.add.at(target, (np.arange(len(x))[:, None], balanced_parts(graph, parts)[graph]), 1 / graph.shape[1])
        rng = np.random.default_rng(seed)
        self.w = [rng.normal(0, 1 / np.sqrt(a), (a, b)).astype(np.float32) for a, b in ((x.shape[1] + 1, HIDDEN), (HIDDEN + 1, parts))]
        m, r, step = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for _ in range(60):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 256):
                rows, step = order[at:at + 256], step + 1
                first, hidden, share = self._forward(x[rows])
                error = (share - target[rows]) / len(rows)
                back = (error @ self.w[1][:-1].T) * (1 - hidden[:, :-1] ** 2)
                for i, g in enumerate((first.T @ back, hidden.T @ error)):
                    m[i], r[i] = 0.9 * m[i] + 0.1 * g, 0.99 * r[i] + 0.01 * g * g
                    self.w[i] -= 0.01 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(r[i] / (1 - 0.99 ** step)) + 1e-8)

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.mean) / self.scale).astype(np.float32)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one = np.ones((len(x), 1), np.float32)
        x = np.hstack([x, one])
        hidden = np.hstack([np.tanh(x @ self.w[0]), one])
        out = hidden @ self.w[1]
        share = np.exp(out - out.max(1, keepdims=True))
        return x, hidden, share / share.sum(1, keepdims=True)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Shares of all parts for each vector."""
        return self._forward(self._scaled(vectors))[2]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector) without vectors that are null, zero, or hold null or non-finite components, without rows
    that lack an id, and without vectors whose length is not the most common one."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (length[0]["n"] if length else 0))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """(vector, ids): each vector once, with its ``keep`` smallest ids."""
    # Spark applies the rank limit before the shuffle too, so a vector with very many ids stays small.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (rows.withColumn("_place", place).where(F.col("_place") <= keep)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def _best(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` + 1 nearest stored vectors with their exact distances."""
    found = {"query_id": [], "ids": [], "score": []}
    if len(queries) and len(stored):
        ids, points = stored["ids"].to_pylist(), _matrix(stored["vector"])
        first, last = np.array([i[0] for i in ids]), min(len(ids), k + 1) - 1
        rounding = 1e-12 * (points * points).sum(1).max()
        for start in range(0, len(queries), 256):
            part = queries.slice(start, 256)
            asked = _matrix(part["vector"])
            squares = squared_distances(asked, points)
            least = np.partition(squares, last, axis=1)[:, last] + rounding + 1e-12 * (asked * asked).sum(1)
            for query_id, vector, square, most in zip(part["query_id"].to_pylist(), asked, squares, least):
                near = np.flatnonzero(square <= most)  # all that are equally near, for the smaller ids to win
                score = np.sqrt(((points[near] - vector) ** 2).sum(1))
                for i in np.lexsort((first[near], score))[:k + 1]:
                    found["query_id"].append(query_id)
                    found["ids"].append(ids[near[i]])
                    found["score"].append(float(score[i]))
    return pa.table(found, schema=pa.schema(
        [("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """For each row of ``vectors`` (id, vector) where ``is_query`` holds, the ``k`` nearest other rows found:
    query_id, rank (from 1), vec_id, score (Euclidean distance). Ties go to the smaller id.

    Unusable vectors (see ``usable_vectors``) neither ask nor answer. Fewer than ``k`` other rows give all
    of them, an empty table gives none. Ids are expected to be unique.
    """
    rows = usable_vectors(vectors)
    asking = rows.where(is_query).select(F.col("id").alias("query_id"), "vector")
    stored = written(distinct_vectors(rows, k + 1).withColumn("key", F.xxhash64("vector")), "vectors")
    count = stored.count()
    if not count:
        return stored.selectExpr("key AS query_id", "1 AS rank", "key AS vec_id", "0D AS score")
    parts = int(np.clip(count // PART_ROWS, 1, MAX_PARTS))
    router = Router(_matrix(stored.orderBy("key", "vector").limit(SAMPLE).select("vector").toArrow()["vector"]), parts)

    def routed(rows: DataFrame, visits: int) -> DataFrame:
        """``rows`` once for each of their ``visits`` most probable parts."""
        def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    order = np.argsort(-router.parts(_matrix(batch.column("vector"))), axis=1, kind="stable")[:, :visits]
                    taken = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), order.shape[1])))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(order.reshape(-1).astype(np.int32))],
                                                     names=[*batch.schema.names, "part"])
        return rows.mapInArrow(route, T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType())]))

    placed = written(routed(stored, 1), "vector-parts")
    blocks = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))  # MAX_PARTS rows at most
    query_blocks = -(-asking.count() // QUERY_BLOCK)
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(max(1, query_blocks) - 1))).alias("query_block")
    placed = (placed.join(F.broadcast(blocks), "part")
              .select("part", F.pmod("key", "blocks").alias("block"), "vector", "ids", every_query_block))
    asked = (routed(asking, router.visits).join(F.broadcast(blocks), "part")
             .select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "query_id", "vector",
                     F.pmod(F.xxhash64("query_id"), F.lit(max(1, query_blocks))).alias("query_block")))
    # Both sides' keys need equal types to be shuffled alike.
    keys = [F.col(c).cast("long").alias(c) for c in ("part", "block", "query_block")]
    found = (asked.groupBy(*keys).cogroup(placed.groupBy(*keys))
             .applyInArrow(lambda a, b: _best(a, b, k), "query_id long, ids array<long>, score double"))
    others = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 100 == 0)
