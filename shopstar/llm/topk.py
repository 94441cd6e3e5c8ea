"""Exact top-k search by integer inner product, with a ball tree per shard.

Queries go to the executors in blocks of bounded size; each block takes one pass over the vectors.
A task reads its vectors in shards, builds a ball tree on each, and descends by the nodes' upper bounds
on the inner product: centre product plus radius times query length. The k-th best score found so far is
shared by all nodes and shards of the task, and a node that can't beat it is left out with all below it.
Only each task's k best per query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.text import slices, stored

HITS = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """id and floor(scale * x) per component, without vectors that hold nulls or no numbers."""
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) != float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), whole.cast("array<double>").alias("vector"))


class BallTree:
    """Nodes over rows of ``points``: halves split along the widest direction, down to leaves.

    Node i holds the rows ``order[starts[i]:stops[i]]`` within a ball, and its halves are the nodes
    ``halves[i]`` and the one after it (0 for a leaf).
    """

    def __init__(self, points: np.ndarray, leaf: int = 256):
        self.order = np.arange(len(points))
        self.starts, self.stops, self.halves = [0], [len(points)], []
        centres, radii = [], []
        while len(centres) < len(self.starts):
            start, stop = self.starts[len(centres)], self.stops[len(centres)]
            own = points[self.order[start:stop]]
            centre = own.mean(axis=0)
            centres.append(centre)
            radii.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
            if stop - start <= leaf:
                self.halves.append(0)
                continue
            middle = (stop - start) // 2
            half = np.argpartition(own[:, own.var(axis=0).argmax()], middle)
            self.order[start:stop] = self.order[start:stop][half]
            self.halves.append(len(self.starts))
            self.starts += [start, start + middle]
            self.stops += [start + middle, stop]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's inner product with the node's points, safe against rounding."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        centre, radius = self.centres[node], self.radii[node]
        margin = 1e-9 * (np.sqrt((centre ** 2).sum()) + radius) * lengths + 1e-3
        return queries @ centre + radius * lengths + margin


def _search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            best: tuple[np.ndarray, np.ndarray]) -> int:
    """Merge a shard's vectors into the k best (scores and ids per query); returns the nodes visited.

    The search descends into the half with the higher bound first, and takes along only queries whose k-th
    score the node may still beat. Where none is left, the whole subtree is skipped.
    """
    tree, (scores, found) = BallTree(points), best
    k, visited = scores.shape[1], 0
    todo = [(0, np.arange(len(queries)), tree.bounds(0, queries))]
    while todo:
        node, open_, bounds = todo.pop()
        open_ = open_[bounds >= scores[open_, -1]]  # ties may still win by id
        if not len(open_):
            continue
        visited += 1
        if tree.halves[node]:
            halves = [(half, open_, tree.bounds(half, queries[open_]))
                      for half in (tree.halves[node], tree.halves[node] + 1)]
            todo += sorted(halves, key=lambda half: half[2].max())  # the last is taken first
            continue
        rows = tree.order[tree.starts[node]:tree.stops[node]]
        new = queries[open_] @ points[rows].T
        new[query_ids[open_][:, None] == ids[rows]] = -np.inf
        both = np.hstack([scores[open_], new])
        names = np.hstack([found[open_], np.broadcast_to(ids[rows], new.shape)])
        order = np.lexsort((names, -both))[:, :k]
        scores[open_] = np.take_along_axis(both, order, 1)
        found[open_] = np.take_along_axis(names, order, 1)
    return visited


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding", block_queries: int = 4096,
          shard_rows: int = 8192) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    Components become floor(scale * x). Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller id; fewer than k rows where there are fewer vectors. Vectors that are null or hold null
    or non-finite components, and rows without an id, take no part; rows that repeat an id count
    one by one, but never as their own query's partner. A query meets only vectors of its own length.
    """
    points = quantized(vectors, id_col, vector_col, scale)
    asked = quantized(queries, id_col, vector_col, scale)
    blocks = max(1, -(-asked.count() // block_queries))
    hits = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if rows.empty:
            continue
        rows = rows.drop_duplicates("id")
        alike = [(own["id"].to_numpy(np.int64), np.array(own["vector"].to_list(), float))
                 for _, own in rows.groupby(rows["vector"].map(len))]
        sent = vectors.sparkSession.sparkContext.broadcast(alike)
        found = stored(points.mapInArrow(_searcher(sent, k, shard_rows), HITS), "top-k")
        sent.unpersist()  # one block's queries at a time are held by the executors
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = vectors.sparkSession.createDataFrame([], HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.select("*", F.row_number().over(order).alias("rank")).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(sent, k: int, shard_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(query_ids, queries, (np.full((len(queries), k), -np.inf),
                                       np.full((len(queries), k), -1, np.int64)))
                 for query_ids, queries in sent.value]
        for batch in slices(batches, shard_rows):
            lengths = pc.list_value_length(batch.column(1))
            for query_ids, queries, best in asked:
                same = batch.filter(pc.equal(lengths, queries.shape[1]))
                if same.num_rows:
                    points = same.column(1).flatten().to_numpy().reshape(-1 if queries.shape[1] else
                                                                         same.num_rows, queries.shape[1])
                    _search(same.column(0).to_numpy(), points, query_ids, queries, best)
        for query_ids, _, (scores, found) in asked:
            query, at = np.nonzero(np.isfinite(scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query]), pa.array(found[query, at]),
                 pa.array(scores[query, at].astype(np.int64))], names=["query_id", "vec_id", "score"])
    return run


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
