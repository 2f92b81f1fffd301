"""Exact top-k inner products by branch and bound over ball trees.

Candidate vectors are dealt to shards, and each task builds a ball tree over its shard. A ball with
centre c and radius r holds no inner product with q above ``q.c + |q| r``. Queries walk the tree in
blocks: the child with the higher bound goes first, and a query leaves a ball whose bound is below
its current k-th score. A task passes these scores on from each of its shards to the next. The best
of all tasks are merged at the end; ties go to the smaller id.

Vectors that are null, empty or hold a null, NaN or infinite component take no part. Vectors are
compared with those of their own length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.tasks import ship_with_tasks

#: Vectors in a leaf, in a shard and in a block of queries, at most.
LEAF = 512
SHARD = 50_000
BLOCK = 4_096


class BallTree:
    """Balls over the rows of ``vectors``, parted at the median of the widest dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.centre = vectors.mean(0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(1).max()))
        self.children: list[BallTree] = []
        spread = np.ptp(vectors, axis=0)
        if len(ids) > LEAF and spread.max() > 0:
            order = np.argsort(vectors[:, spread.argmax()], kind="stable")
            self.children = [BallTree(ids[half], vectors[half]) for half in np.array_split(order, 2)]
        else:
            self.ids, self.vectors = ids, vectors


class Search:
    """The ``k`` best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors**2).sum(1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bounds(self, ball: BallTree, rows: np.ndarray) -> np.ndarray:
        exact = self.queries[rows] @ ball.centre + self.norms[rows] * ball.radius
        return exact + 1e-9 * (1 + np.abs(exact))  # above any rounding error

    def visit(self, ball: BallTree, rows: np.ndarray) -> None:
        """Search a ball for the queries in ``rows`` whose k-th score it may reach."""
        if not ball.children:
            return self._leaf(ball, rows)
        bounds = [self.bounds(child, rows) for child in ball.children]
        for k in np.argsort([-b.mean() for b in bounds]):
            open_ = rows[bounds[k] >= self.scores[rows, -1]]
            if len(open_):
                self.visit(ball.children[k], open_)

    def _leaf(self, ball: BallTree, rows: np.ndarray) -> None:
        found = self.queries[rows] @ ball.vectors.T
        hits = (found >= self.scores[rows, -1:]) & (ball.ids != self.query_ids[rows, None])
        better = np.flatnonzero(hits.any(1))
        for start in range(0, len(better), 256):
            at = better[start : start + 256]
            scores = np.concatenate([self.scores[rows[at]], np.where(hits[at], found[at], -np.inf)], 1)
            ids = np.concatenate([self.ids[rows[at]], np.broadcast_to(ball.ids, (len(at), len(ball.ids)))], 1)
            ids = np.where(np.isinf(scores), np.iinfo(np.int64).max, ids)
            best = np.lexsort((ids, -scores))[:, : self.k]
            self.scores[rows[at]] = np.take_along_axis(scores, best, 1)
            self.ids[rows[at]] = np.take_along_axis(ids, best, 1)


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _packed(vectors: DataFrame, part: str, most: int) -> DataFrame:
    """Rows of up to about ``most`` vectors of one length each, numbered from 0 as ``part``."""
    vectors = vectors.withColumn("size", F.size("vector"))
    sizes = vectors.groupBy("size").count().collect()
    parts = F.create_map(*[F.lit(x) for row in sizes for x in (row["size"], -(-row["count"] // most))]) if sizes else F.lit(None)
    part_of = F.pmod(F.xxhash64("id"), F.element_at(parts, F.col("size")) if sizes else F.lit(1)).cast("int")
    grouped = vectors.groupBy("size", part_of.alias(part))
    return grouped.agg(F.collect_list(F.struct("id", "vector")).alias(f"{part}_rows"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    Both tables have columns ``id`` and ``vector`` (array of doubles). A candidate with the query's own
    id is no answer. Queries go over all shards block by block.
    """
    queries, candidates = (t.select(F.col("id").cast("long").alias("id"), "vector").where(usable(F.col("vector"))) for t in (queries, candidates))
    shards = _packed(candidates, "shard", SHARD)
    blocks = _packed(queries, "block", BLOCK)

    def unpacked(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        flat = rows.values
        ids = flat.field("id").to_numpy()
        return ids, flat.field("vector").flatten().to_numpy().reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: dict[tuple[int, int], Search] = {}
        for batch in batches:
            for row in range(len(batch)):
                key = batch["size"][row].as_py(), batch["block"][row].as_py()
                if key not in running:
                    # Rows come by block, so one search is open at a time.
                    yield from (answers(done) for done in running.values())
                    running = {key: Search(*unpacked(batch["block_rows"][row]), k)}
                running[key].visit(BallTree(*unpacked(batch["shard_rows"][row])), np.arange(len(running[key].query_ids)))
        yield from (answers(done) for done in running.values())

    def answers(done: Search) -> pa.RecordBatch:
        query, place = np.nonzero(np.isfinite(done.scores))
        return pa.RecordBatch.from_pydict({"query_id": done.query_ids[query], "id": done.ids[query, place], "score": done.scores[query, place]})

    pairs = shards.join(blocks, "size").repartition(F.col("block"), F.pmod("shard", F.lit(64))).sortWithinPartitions("size", "block")
    found = pairs.mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


ship_with_tasks(__name__)
