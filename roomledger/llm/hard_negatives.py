"""Hard negatives: rows of another label that score almost as high as an anchor's true matches.

A vector is stored with short codes: after a random rotation, the signs of its components, and its
alignment (inner product) with the unit vector that these signs stand for. What a code misses is rotated
again and gets a code of its own, a few times over; each leaves about 0.6 of the length. An anchor's rotated
components are rounded to few bits, so bit counts give its inner product with each code. By the Cauchy-Schwarz inequality the true score is within the two
remainders' lengths of this estimate. Only rows whose interval can still reach the result are scored,
in whole numbers; the result is exact.

Rows are dealt to shards by their id. Every anchor visits every shard; it meets a shard's vectors and codes in
one task, after which the few best of each shard are merged. Rows with a null label or vector, or with a null
component, take no part, and vectors of different lengths never match. Of rows with equal ids the one with the
smallest label, then vector, counts. Scores have to fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.tables import stored

#: Codes of each vector: signs of the vector, then of what the codes before have missed.
CODES = 6
#: Bits of each component of an anchor in the estimates.
ANCHOR_BITS = 8
#: Rows of a shard in larger tables, and anchors that visit it at a time.
SHARD_ROWS = 100_000
ANCHORS_AT_A_TIME = 32


def rotations(size: int) -> list[np.ndarray]:
    """A random rotation for each code, the same in every task."""
    draw = np.random.default_rng(7)
    return [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(CODES)]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    whole = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    whole[..., : bits.shape[-1]] = bits
    return np.packbits(whole, axis=-1).view(np.uint64)


class Codes:
    """Sign codes of vectors, their alignments, and the length that all codes leave."""

    def __init__(self, vectors: np.ndarray):
        self.rotations = rotations(vectors.shape[1])
        self.length = np.linalg.norm(vectors, axis=1)
        self.signs, self.alignments = [], []
        rest = vectors
        for turn in self.rotations:
            rest = rest @ turn
            unit = np.where(rest >= 0, 1, -1) / np.sqrt(len(turn))
            aligned = np.einsum("ij,ij->i", rest, unit)
            self.signs.append(packed(rest >= 0))
            self.alignments.append(aligned)
            rest = rest - aligned[:, None] * unit
        self.rest = np.linalg.norm(rest, axis=1)

    def estimates(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with each anchor (a row each) and how far off they can be."""
        length = np.linalg.norm(anchors, axis=1)[:, None]
        found = np.zeros((len(anchors), len(self.length)))
        # The last term covers rounding.
        off = self.rest * length + 1e-9 * self.length * length
        for turn, signs, aligned in zip(self.rotations, self.signs, self.alignments):
            anchors = anchors @ turn
            low = anchors.min(axis=1, keepdims=True)
            step = np.maximum((anchors.max(axis=1, keepdims=True) - low) / (2**ANCHOR_BITS - 1), np.finfo(float).tiny)
            whole = np.rint((anchors - low) / step).astype(np.int64)
            marked = np.zeros(found.shape, np.int64)
            for bit in range(ANCHOR_BITS):
                plane = packed(whole >> bit & 1 == 1)
                for word in range(signs.shape[1]):
                    marked += np.bitwise_count(plane[:, word, None] & signs[None, :, word]).astype(np.int64) << bit
            ones = np.bitwise_count(signs).sum(axis=1, dtype=np.int64)
            rounded = low + whole * step
            found += (2 * (ones * low + marked * step) - rounded.sum(axis=1, keepdims=True)) * (aligned / np.sqrt(len(turn)))
            off += np.linalg.norm(anchors - rounded, axis=1)[:, None] * aligned
        return found, off


class Shard:
    """Vectors of one length with their codes; the first row of each id counts."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, first = np.unique(ids, return_index=True)
        self.labels, self.vectors = labels[first], vectors[first]
        self.codes = Codes(self.vectors.astype(float))

    def best(self, among: np.ndarray, anchor: np.ndarray, estimate: np.ndarray, off: np.ndarray, count: int, low: float, high: float):
        """The first ``count`` rows of ``among`` by score, then id, with a score from ``low`` to ``high``."""
        least, most = estimate[among] - off[among], estimate[among] + off[among]
        possible = (most >= low) & (least <= high)
        sure = np.flatnonzero((least >= low) & (most <= high))
        if len(sure) > count:
            # The last of these scores is a floor for the result.
            leaders = sure[np.argpartition(-estimate[among[sure]], count - 1)[:count]]
            possible &= most >= (self.vectors[among[leaders]] @ anchor).min()
        rows = among[possible]
        scores = self.vectors[rows] @ anchor
        inside = (scores >= low) & (scores <= high)
        rows, scores = rows[inside], scores[inside]
        order = np.lexsort((rows, -scores))[:count]
        return rows[order], scores[order]


def find_positives(count: int, shard: Shard, anchors: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Rows of each anchor's own label: anchor, row, score."""
    estimates, off = shard.codes.estimates(anchors["vector"].astype(float))
    for k, (key, label, vector) in enumerate(zip(anchors["id"], anchors["label"], anchors["vector"])):
        among = np.flatnonzero((shard.labels == label) & (shard.ids != key))
        rows, scores = shard.best(among, vector, estimates[k], off[k], count, -np.inf, np.inf)
        yield from ((key, None, None, row, score) for row, score in zip(shard.ids[rows].tolist(), scores.tolist()))


def find_negatives(count: int, lowest: int, highest: int, shard: Shard, anchors: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Rows of other labels in the range that each positive of each anchor sets."""
    estimates, off = shard.codes.estimates(anchors["vector"].astype(float))
    for k, (key, label, vector) in enumerate(zip(anchors["id"], anchors["label"], anchors["vector"])):
        among = np.flatnonzero((shard.labels != label) & (shard.ids != key))
        for positive in anchors["positives"][k]:
            low, high = -(-lowest * positive["score"] // 100), highest * positive["score"] // 100
            rows, scores = shard.best(among, vector, estimates[k], off[k], count, low, high)
            yield from ((key, positive["id"], positive["score"], row, score) for row, score in zip(shard.ids[rows].tolist(), scores.tolist()))


def _columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    vectors = table["vector"].combine_chunks()
    return {
        "id": table["id"].to_numpy(),
        "label": table["label"].to_numpy(),
        "vector": vectors.flatten().to_numpy().reshape(len(vectors), -1),
        "positives": table["positives"].to_pylist(),
    }


_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _visit(rows: DataFrame, anchors: DataFrame, shards: int, search: Callable) -> DataFrame:
    """What ``search`` finds for every anchor in every shard of ``rows``."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, shard = None, [], None
        schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "id", "score")])
        for batch in batches:
            marks = np.stack([batch[name].to_numpy() for name in ("shard", "size", "visits")])
            starts = np.flatnonzero(np.concatenate([[True], np.any(marks[:, 1:] != marks[:, :-1], axis=0)])) if batch.num_rows else []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                if place != (here := tuple(marks[:2, start])):
                    place, held, shard = here, [], None
                if not marks[2, start]:
                    held.append(batch.slice(start, end - start))
                elif held:
                    if shard is None:
                        given = _columns(held)
                        shard = Shard(given["id"], given["label"], given["vector"])
                    for k in range(start, end, ANCHORS_AT_A_TIME):
                        found = list(search(shard, _columns([batch.slice(k, min(ANCHORS_AT_A_TIME, end - k))])))
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)

    columns = ["shard", F.size("vector").alias("size"), "visits", "id", "label", "vector", "positives"]
    none = F.lit(None).cast(anchors.schema["positives"].dataType)
    held = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "visits": F.lit(0), "positives": none})
    every = anchors.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "visits": F.lit(1)})
    dealt = held.select(columns).unionByName(every.select(columns)).repartition(shards, "shard")
    return dealt.sortWithinPartitions("shard", "size", "visits", "id", "label", "vector").mapInArrow(searched, _FOUND)


def _first(found: DataFrame, count: int, *group: str) -> DataFrame:
    """The best ``count`` rows of each group over all shards, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers); the SQL condition ``is_anchor`` chooses the anchors.
    An anchor's positives are the ``positives`` best other rows of its label. Negatives are the ``negatives``
    best rows of other labels that score from ``lowest`` to ``highest`` percent of the positive's score. Ties go
    to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0), F.lit(False))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")
    )
    shards = max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-usable.count() // SHARD_ROWS))
    least = F.min(F.struct("label", "vector"))
    anchors = usable.where(is_anchor).groupBy("id").agg(least.alias("row")).select("id", "row.label", "row.vector")
    pairs = "array<struct<score: long, id: long>>"
    found = _visit(usable, anchors.withColumn("positives", F.lit(None).cast(pairs)), shards, partial(find_positives, positives))
    chosen = stored(_first(found, positives, "anchor_id").select(F.col("anchor_id").alias("id"), F.struct("score", F.col("id").alias("id")).alias("p")), "positives")
    with_positives = anchors.join(chosen.groupBy("id").agg(F.collect_list("p").alias("positives")), "id")
    found = _visit(usable, with_positives, shards, partial(find_negatives, negatives, lowest, highest))
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


ship_with_tasks(__name__)
