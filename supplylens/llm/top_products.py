"""Exact search for the largest inner products, by ball-tree branch and bound on each shard.

Vectors that point the same way are sorted into shards of about equal size, and each shard gets one
tree. Queries go in blocks. Every block first searches one shard. The k-th score found there is shared
with the searches of the other shards: a shard whose outermost ball cannot reach it is not searched at
all, and elsewhere every such ball is skipped. Trees and blocks stay in storage, where the tasks that
search them read them; only their numbers are shuffled.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.components import stored
from supplylens.llm.texts import map_columns, open_folder, ready_for_texts
from supplylens.session import run_folder

#: Vectors in a shard and queries in a block, about, and vectors in a leaf, at most.
_SHARD, _BLOCK, _LEAF = 1 << 14, 1 << 12, 256
#: Planes that tell by their sides which way a vector points.
_PLANES = 16


@dataclass
class BallTree:
    """Nodes in heap order: node n has children 2n and 2n + 1, and vectors from ``first[n]`` to ``last[n]``."""

    ids: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / _LEAF))))
        nodes, order = 2 << depth, np.arange(len(ids))
        first, last = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        centre, radius = np.zeros((nodes, vectors.shape[1])), np.zeros(nodes)
        last[1] = len(ids)
        for node in range(1, nodes):
            own = order[first[node] : last[node]]
            if not len(own):
                continue
            points = vectors[own]
            centre[node] = points.mean(0)
            away = np.sqrt(((points - centre[node]) ** 2).sum(1))
            # Rounding must never make a ball smaller than it is.
            radius[node] = away.max() * (1 + 1e-9) + 1e-9
            if 2 * node < nodes:
                middle = len(own) // 2
                along = points @ (points[away.argmax()] - centre[node])
                order[first[node] : last[node]] = own[np.argpartition(along, middle)] if middle else own
                first[2 * node], last[2 * node] = first[node], first[node] + middle
                first[2 * node + 1], last[2 * node + 1] = first[node] + middle, last[node]
        return cls(ids[order], vectors[order], first, last, centre, radius)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best (query row, vec_id, score) of each query that reach its ``bound``, its own id left out."""
        rows, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        kth, length = bound.copy(), np.sqrt((queries**2).sum(1))
        reach = lambda node: queries @ self.centre[node] + length * self.radius[node] * (1 + 1e-9) + 1e-6
        heap = [(0.0, 1)]
        while heap:
            _, node = heapq.heappop(heap)
            live = np.flatnonzero(reach(node) >= kth)
            if not len(live) or self.first[node] == self.last[node]:
                continue
            if 2 * node < len(self.first):
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(heap, (-float(reach(child)[live].max()), child))
                continue
            part = slice(self.first[node], self.last[node])
            products = queries[live] @ self.vectors[part].T
            at, which = np.nonzero((products >= kth[live, None]) & (self.ids[part] != ids[live, None]))
            rows = np.concatenate((rows, live[at]))
            found = np.concatenate((found, self.ids[part][which]))
            scores = np.concatenate((scores, products[at, which]))
            order = np.lexsort((found, -scores, rows))
            rows, found, scores = rows[order], found[order], scores[order]
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            rows, found, scores = rows[keep], found[keep], scores[keep]
            full = np.flatnonzero(np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1)
            kth[rows[full]] = np.maximum(kth[rows[full]], scores[full])
        return rows, found, scores


def _packed(ids: list, vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors as arrays; shorter vectors are filled up with zeros."""
    matrix = np.zeros((len(ids), max(map(len, vectors), default=0)))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return np.array(ids, np.int64), matrix


def _fit(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (a, b))


def _direction(vectors: list) -> list[int]:
    """A number for each vector that is mostly the same for vectors pointing the same way."""
    _, matrix = _packed(range(len(vectors)), vectors)
    planes = np.random.default_rng(0).normal(size=(matrix.shape[1], _PLANES))
    return ((matrix @ planes > 0) @ (1 << np.arange(_PLANES))).tolist()


def within_reach(queries: np.ndarray, bounds: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each ball, whether any query can have an inner product of its bound or more with a vector inside."""
    queries, centres = _fit(queries, centres)
    length = np.sqrt((queries**2).sum(1))
    most = queries @ centres.T + length[:, None] * radii * (1 + 1e-9) + 1e-6
    return (most >= bounds[:, None]).any(0)


def _grow_trees(vectors: DataFrame, folder: str, balls: str) -> None:
    """Writes a tree for each shard into ``folder``, and their outermost balls (shard, centre, radius) into ``balls``."""
    shards = vectors.count() // _SHARD + 1
    schema = pa.schema([("shard", pa.int64()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()), ("tree", pa.binary())])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            rows += map(np.array, batch["vector"].to_pylist())
        if ids:
            tree = BallTree.build(*_packed(ids, rows))
            columns = [TaskContext.get().partitionId()], [tree.centre[1].tolist()], [float(tree.radius[1])], [pickle.dumps(tree)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    placed = map_columns(vectors, lambda ids, rows: [ids, rows, _direction(rows)], "vec_id long, vector array<double>, direction long")
    # A popular direction is spread over several shards by the ids.
    sharded = placed.repartitionByRange(shards, "direction", "vec_id").select("vec_id", "vector")
    kinds = "shard long, centre array<double>, radius double"
    sharded.mapInArrow(grow, f"{kinds}, tree binary").write.partitionBy("shard").parquet(folder)
    vectors.sparkSession.read.schema(kinds).parquet(folder).select("shard", "centre", "radius").write.parquet(balls)


def _shards_to_search(blocks: DataFrame, balls: str, home: bool) -> DataFrame:
    """Pairs (block, shard): one shard for each block of queries, or all others within its reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(balls)
        outer = pq.read_table(path, filesystem=store).sort_by("shard")
        shards = outer["shard"].to_numpy()
        _, centres = _packed(shards, outer["centre"].to_pylist())
        for batch in batches:
            for block, ids, rows, bounds in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.arange(len(shards)) == block % max(1, len(shards))
                found = shards[own if home else ~own & within_reach(_packed(ids, rows)[1], np.array(bounds), centres, outer["radius"].to_numpy())]
                yield pa.RecordBatch.from_pydict({"block": np.full(len(found), block, np.int64), "shard": found.astype(np.int64)})

    return blocks.select("block", "vec_ids", "vectors", "bounds").mapInArrow(run, "block long, shard long")


def _search(pairs: DataFrame, blocks: str, trees: str, k: int) -> DataFrame:
    """Searches trees for blocks of queries, both read from their folders: query_id, vec_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(folder: str, part: str, columns: list[str]) -> dict:
            store, path = open_folder(folder)
            return pq.read_table(f"{path}/{part}", columns=columns, filesystem=store).to_pylist()[0]

        tree_of = lru_cache(1)(lambda shard: pickle.loads(read(trees, f"shard={shard}", ["tree"])["tree"]))
        for batch in batches:
            for block, shard in zip(batch["block"].to_pylist(), batch["shard"].to_pylist()):
                tree, block = tree_of(shard), read(blocks, f"block={block}", ["vec_ids", "vectors", "bounds"])
                own, rows = _packed(block["vec_ids"], block["vectors"])
                tree.vectors, rows = _fit(tree.vectors, rows)
                tree.centre = _fit(tree.centre, rows)[0]
                at, found, scores = tree.search(own, rows, k, np.array(block["bounds"]))
                yield pa.RecordBatch.from_pydict({"query_id": own[at], "vec_id": found, "score": scores.astype(np.int64)})

    # Tasks take the blocks of one shard together, at most 64, so that its tree is read once for them.
    spread = pairs.repartition("shard", F.floor(F.col("block") / 64)).sortWithinPartitions("shard")
    return spread.mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k largest inner products of each query with the other ``vectors``.

    Both tables have vec_id (long) and vector (array of double). Returns query_id, rank (from 1),
    vec_id and score; equal scores go to the smaller vec_id. Vectors that are null, or hold a null or
    an infinite or missing number, take no part. A vector with fewer numbers counts as followed by
    zeros. Repeated rows of ``vectors`` count each. Sums are exact for whole numbers below 2^53.
    """
    spark = vectors.sparkSession
    ready_for_texts(spark)
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    vectors, queries = (t.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(whole) for t in (vectors, queries))
    trees, balls = run_folder(spark, "ball-trees"), run_folder(spark, "outer-balls")
    _grow_trees(vectors, trees, balls)
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(queries.count() // _BLOCK + 1))
    queries = stored(queries.withColumn("block", block), "queries")

    def searched(queries: DataFrame, home: bool) -> DataFrame:
        folder = run_folder(spark, "query-blocks")
        gathered = queries.groupBy("block").agg(*(F.collect_list(c).alias(f"{c}s") for c in ("vec_id", "vector", "bound")))
        gathered.write.partitionBy("block").parquet(folder)
        blocks = spark.read.schema(gathered.schema).parquet(folder)
        return _search(stored(_shards_to_search(blocks, balls, home), "searches"), folder, trees, k)

    first = stored(searched(queries.withColumn("bound", F.lit(float("-inf"))), True), "top-scores")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bound"))
    bounded = queries.join(kth.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(searched(bounded, False)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
