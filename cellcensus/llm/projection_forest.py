"""Nearest neighbours by inner product, from a forest of random-projection trees.

Each tree splits the vectors at the median of one random direction after another, so its
leaves hold vectors that lie together. A query walks all trees at once: one priority queue
holds every branch not taken, and the leaf that could be nearest is opened next, whichever
tree it is in. All vectors of the opened leaves are compared with the query exactly.

Only the split values are learned from a sample; every vector is in a leaf of every tree.
How many leaves a query must open depends on the data: few for vectors in tight groups,
most of them for noise. So it is measured on sample queries, whose true neighbours among
all vectors are found first.

Largest inner products become smallest distances by one more component, which gives all
vectors the length of the longest; queries have zero there.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.llm.tables import only_column, written

#: Vectors in a leaf, about, and vectors of a leaf that one task holds at a time, about.
LEAF_VECTORS, BLOCK_VECTORS = 8_192, 32_768
#: The splits are learned from this many vectors for each leaf, within a bound on all of their components.
LEAF_SAMPLE, SAMPLE_COMPONENTS = 64, 8_000_000
#: Queries whose true neighbours decide how many leaves to open, and the share of them to find.
TRIAL_QUERIES, RECALL = 200, 0.96

HITS = "query long, vec_id long, score double"


@dataclass
class Forest:
    """Directions (tree, level, component), split values (tree, node), the longest vector's length, and leaves to open."""

    directions: np.ndarray
    splits: np.ndarray
    longest: float
    opened: int

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def projected(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Place of each vector along each direction, as (tree, level, vector)."""
        lengths = np.linalg.norm(vectors, axis=1)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0.0, 1.0 - (lengths / self.longest) ** 2))
        unit = np.column_stack([vectors / (lengths[:, None] if query else self.longest), last])
        return self.directions @ unit.T

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        places = self.projected(vectors, query=False)
        node = np.ones(places[:, 0].shape, np.int64) if self.depth else np.ones((len(self.directions), len(vectors)), np.int64)
        for level in range(self.depth):
            node = 2 * node + (places[:, level] >= np.take_along_axis(self.splits, node, 1))
        return node - (1 << self.depth) + (np.arange(len(node)) << self.depth)[:, None]

    def visits(self, places: np.ndarray) -> Iterator[int]:
        """Leaves of all trees for one query's ``places`` (tree, level), nearest first.

        The squared distances to the splits on the wrong side of a query add up to a lower bound
        of its distance from the leaf, since the directions of a tree are orthogonal.
        """
        queue = [(0.0, tree, 0, 1) for tree in range(len(places))]
        while queue:
            bound, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                beyond = places[tree, level] - self.splits[tree, node]
                node = 2 * node + int(beyond >= 0)
                level += 1
                heapq.heappush(queue, (bound + beyond * beyond, tree, level, node ^ 1))
            yield node - (1 << self.depth) + (tree << self.depth)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and all its components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 2, id_col: str = "vec_id", vector: str = "embedding", seed: int = 31) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each row where ``is_query`` holds, without the row itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, in double precision; equal
    scores go to the smaller id. Ids are whole numbers, each used once; rows without an id take
    no part, and neither do vectors that are null or zero, that hold null or non-finite
    components, or that have another length than most. Fewer than ``k`` others give fewer rows.

    Equal vectors have equal scores, so only the ``k`` + 1 smallest ids of each vector can be
    among the results; the others are found to be so exactly and left out of the leaves. Equal
    queries are searched once.
    """
    for name in (id_col, vector):
        only_column(vectors, name)
    # Single-precision vectors travel as they are; everything is computed in double precision.
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    column = F.col(f"`{vector}`").cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), column.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square"))
    size = sizes.orderBy(F.desc("n"), "size").first()
    if size is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == size["size"]).withColumn("same", F.xxhash64("v"))

    # One row for each vector of many copies: the last id that can be among the results.
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    last = written(rows.select("same", "id").withColumn("place", place).where(F.col("place") == k + 1).select("same", F.col("id").alias("last")), "copies")
    held = rows.join(last, "same", "left").where(F.col("last").isNull() | (F.col("id") <= F.col("last"))).select("id", "v")
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    asked = written(rows.where("asks").withColumn("place", place).where("place = 1").select("same", F.col("id"), "v"), "queries")

    forest = _fit(held, asked, size["n"], size["size"], math.sqrt(size["square"]), k + 1, trees, seed)
    searched = _searched(held, asked.select(F.col("same").alias("id"), "v"), forest, size["n"], k + 1)
    best = written(_best(searched, k + 1), "nearest")
    found = rows.where("asks").select("same", F.col("id").alias("query_id")).join(best, F.col("same") == F.col("query"))
    others = F.slice(F.filter("best", lambda b: b.vec_id != F.col("query_id")), 1, k)
    found = found.select("query_id", F.posexplode(others).alias("at", "hit"))
    return found.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score"))


def _best(hits: DataFrame, k: int) -> DataFrame:
    """The best ``k`` hits of each query in one sorted array. Hits from several trees have the same place and count once."""
    place = F.dense_rank().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    hits = hits.withColumn("place", place).where(F.col("place") <= k)
    return hits.groupBy("query").agg(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("loss"), "vec_id"))).alias("best"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def _top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[pa.RecordBatch]:
    """The best ``k`` vectors for each query, ties to smaller ids."""
    out = []
    step = max(1, 4_000_000 // max(1, len(ids)))
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        scores = some @ vectors.T
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(some), -np.inf)
        # A product's last bits depend on its place in the matrix, so close ones are computed anew, all in the same way.
        slack = 1e-12 * np.linalg.norm(some, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0.0)
        q, v = np.nonzero(scores >= (least - slack)[:, None])
        exact = np.concatenate([(some[q[i : i + 65_536]] * vectors[v[i : i + 65_536]]).sum(axis=1) for i in range(0, len(q), 65_536)] or [np.zeros(0)])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, q)
        good = np.arange(len(q)) - first < k
        out.append(pa.table({"query": query_ids[at : at + step][q[good]], "vec_id": ids[v[good]], "score": exact[good]}))
    return pa.concat_tables(out).combine_chunks().to_batches()


def _fit(held: DataFrame, asked: DataFrame, n: int, size: int, longest: float, k: int, trees: int, seed: int) -> Forest:
    """Learn the splits from a bounded sample, then how many leaves to open from trial queries against all vectors."""
    depth = max(0, math.ceil(math.log2(n / LEAF_VECTORS)))
    depth = min(depth, int(math.log2(max(1, SAMPLE_COMPONENTS // size // LEAF_SAMPLE))))
    rng = np.random.default_rng(seed)
    blocks = [np.linalg.qr(rng.normal(size=(trees, size + 1, size + 1)))[0] for _ in range(depth // (size + 1) + 1)]
    forest = Forest(np.concatenate(blocks, axis=1)[:, :depth], np.zeros((trees, 1 << depth)), longest, trees << depth)
    if not depth:
        forest.opened = 1
        return forest

    sample = _sample(held, (LEAF_SAMPLE << depth) / n, seed)
    places = forest.projected(np.array(sample["v"].tolist()), query=False)
    for tree in range(trees):
        members = {1: np.arange(len(sample))}
        for level in range(depth):
            below = {}
            for node, rows in members.items():
                at = places[tree, level, rows]
                forest.splits[tree, node] = np.median(at) if len(at) else 0.0
                right = at >= forest.splits[tree, node]
                below |= {2 * node: rows[~right], 2 * node + 1: rows[right]}
            members = below

    trial = _sample(asked, TRIAL_QUERIES / max(1, asked.count()), seed + 1)
    queries, query_ids = np.array(trial["v"].tolist()).reshape(-1, size), trial["id"].to_numpy()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch.column("id")), _matrix(batch.column("v"))
            leaves = forest.leaves(vectors)
            for hits in _top(queries, query_ids, vectors, ids, k):
                order = np.argsort(ids)
                at = order[np.searchsorted(ids, hits.column("vec_id"), sorter=order)]
                yield pa.RecordBatch.from_arrays([*hits.columns, pa.array(list(leaves[:, at].T))], ["query", "vec_id", "score", "leaves"])

    near = held.mapInArrow(compared, HITS + ", leaves array<long>")
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k).toPandas()
    turns = {}
    for query, places in zip(query_ids.tolist(), np.moveaxis(forest.projected(queries, query=True), 2, 0), strict=True):
        turns[query] = {leaf: turn for turn, leaf in enumerate(forest.visits(places), 1)}
    needed = sorted(min(turns[q][leaf] for leaf in leaves) for q, i, leaves in zip(near["query"], near["vec_id"], near["leaves"], strict=True) if q != i)
    forest.opened = needed[math.ceil(RECALL * len(needed)) - 1] if needed else 1
    return forest


def _sample(rows: DataFrame, share: float, seed: int) -> pd.DataFrame:
    """About this share of the rows, the same ones whatever the partitions."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40)) < share * (1 << 40)
    return rows.where(drawn).select("id", "v").toPandas()


def _searched(held: DataFrame, asked: DataFrame, forest: Forest, n: int, k: int) -> DataFrame:
    """The best ``k`` vectors of each leaf that a query opens.

    Leaves are shuffled, not collected: a task gets a leaf's vectors first and then the queries
    that open it, in batches. Leaves that outgrow a task are dealt over blocks, and each query
    goes to all blocks of its leaves.
    """
    blocks = math.ceil(n / BLOCK_VECTORS / (1 << forest.depth))

    def rows_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, ids = forest.leaves(_matrix(batch.column("v"))), batch.column("id")
            for tree in leaves:
                cells = tree * blocks + np.asarray(ids) % blocks
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.zeros(len(ids), bool)), ids, batch.column("v")], ["leaf", "asks", "id", "v"])

    def queries_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.moveaxis(forest.projected(_matrix(batch.column("v")), query=True), 2, 0)
            opened = np.array([[leaf for _, leaf in zip(range(forest.opened), forest.visits(p), strict=False)] for p in places])
            for leaves in opened.T:
                for block in range(blocks):
                    yield pa.RecordBatch.from_arrays([pa.array(leaves * blocks + block), pa.array(np.ones(len(leaves), bool)), batch.column("id"), batch.column("v")], ["leaf", "asks", "id", "v"])

    def opened_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, ids, vectors = None, [], []
        for batch in batches:
            runs = np.asarray(batch.column("leaf")) * 2 + np.asarray(batch.column("asks").cast(pa.int64()))
            edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
            for start, stop in zip(edges, edges[1:], strict=False):
                part = batch.slice(start, stop - start)
                if not len(part):
                    continue
                if part.column("leaf")[0].as_py() != leaf:
                    leaf, ids, vectors = part.column("leaf")[0].as_py(), [], []
                some, matrix = np.asarray(part.column("id")), _matrix(part.column("v"))
                if not part.column("asks")[0].as_py():
                    ids.append(some)
                    vectors.append(matrix)
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    yield from _top(matrix, some, vectors[0], ids[0], k)

    schema = f"leaf long, asks boolean, id long, v {held.schema['v'].dataType.simpleString()}"
    both = held.mapInArrow(rows_by_leaf, schema).unionByName(asked.select("id", "v").mapInArrow(queries_by_leaf, schema))
    return both.repartition("leaf").sortWithinPartitions("leaf", "asks", "id").mapInArrow(opened_leaves, HITS)
