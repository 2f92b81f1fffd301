"""Near-duplicates by SimHash, with candidates from a Golay code.

A text's fingerprint has a bit set if more than half of the hashes of its word shingles have
it set. Two texts are linked if their 64-bit fingerprints differ in few bits.

Links are found without comparing all pairs. The fingerprint is cut into three segments that the
binary Golay code covers (23, 23 and 18 bits). With an even-weight check bit, a segment is nearest
to one or to six codewords, and two segments that differ in at most two bits share one of
these. Four differing bits fall on the segments in one of two ways:

* one segment is equal and another differs in two bits at most: the key is the equal segment
  and a codeword of the other;
* every segment differs, in one or two bits: the key is a codeword of each long segment and an
  equal third of the short one.

Fingerprints with a common key are joined and compared. Equal fingerprints meet before that, so
a text with many copies is one row in the search.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.components import components
from roomledger.llm.tables import stored
from roomledger.llm.worker import map_column

#: Words in a shingle, and seed of its 64-bit hash.
SHINGLE = 4
SEED = 42
#: Most bits in which linked fingerprints differ; the keys cover no more than four.
MAX_DISTANCE = 4

#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Kinds of keys with an equal segment: that segment, and the one whose codeword is used.
ORDER = ((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text; 0 if it has no words.

    Words are what ASCII white space separates, with A to Z in lower case. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8)
    bits = np.unpackbits(hashes).reshape(-1, 64)
    counts = bits.sum(0, dtype=np.uint16 if len(bits) < 2**16 else np.int64).astype(np.int64)
    return int(np.packbits(counts * 2 > len(bits)).view(">u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with column ``fingerprint``, as a signed 64-bit integer."""

    def start():
        return lambda texts: {
            "fingerprint": pa.array(np.array([fingerprint(x, shingle) for x in texts.to_pylist()], np.uint64).view(np.int64))
        }

    return map_column(docs, text, [T.StructField("fingerprint", T.LongType())], start)


class GolayKeys:
    """Search keys from the codewords near to a fingerprint's segments."""

    def __init__(self):
        code = np.arange(4096, dtype=np.int64) << 11
        rest = code.copy()
        for bit in range(22, 10, -1):
            rest = np.where(rest >> bit & 1, rest ^ GENERATOR << (bit - 11), rest)
        code |= rest
        #: Check bits of each codeword by its information bits, the even-weight bit last.
        self.check = (code << 1 | np.bitwise_count(code).astype(np.int64) & 1) & 4095
        #: The lightest errors of even weight by the difference that they make to the check bits.
        self.errors = np.full((4096, 6), -1, np.int64)
        for weight in (0, 2, 4):
            found: dict[int, list[int]] = {}
            for bits in combinations(range(24), weight):
                error = sum(1 << b for b in bits)
                found.setdefault(int(self.check[error >> 12] ^ error & 4095), []).append(error)
            for difference, errors in found.items():
                if self.errors[difference, 0] < 0:
                    self.errors[difference, : len(errors)] = errors

    def near(self, segments: np.ndarray) -> np.ndarray:
        """Six columns with the codewords nearest to each segment, -1 where there are fewer."""
        words = segments << 1 | np.bitwise_count(segments).astype(np.int64) & 1
        errors = self.errors[self.check[words >> 12] ^ words & 4095]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 12)

    def keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All keys of signed 64-bit fingerprints, with the fingerprint of each."""
        parts = [prints >> first & (1 << width) - 1 for first, width in SEGMENTS]
        near = [self.near(part << 23 - width) for part, (_, width) in zip(parts, SEGMENTS)]
        keys, owners, kind = [], [], 0

        def add(key: np.ndarray, usable: np.ndarray) -> None:
            keys.append((key | kind << 40)[usable])
            owners.append(np.broadcast_to(prints[:, None], key.shape)[usable])

        for equal, other in ORDER:
            add(parts[equal][:, None] << 12 | near[other], near[other] >= 0)
            kind += 1
        pairs = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(prints), -1)
        usable = ((near[0] >= 0)[:, :, None] & (near[1] >= 0)[:, None, :]).reshape(len(prints), -1)
        for third in range(0, 18, 6):
            add(pairs << 6 | (parts[2] >> third & 63)[:, None], usable)
            kind += 1
        return np.concatenate(keys), np.concatenate(owners)


def _kind(difference: Column) -> Column:
    """The first kind of key that two fingerprints with this difference are sure to share."""
    bits = lambda first, width: F.bit_count(difference.bitwiseAND(F.lit((1 << width) - 1 << first if first + width < 64 else -1 << first)))
    errors = [bits(*segment) for segment in SEGMENTS]
    kind = F.when(F.lit(False), -1)
    for k, (equal, other) in enumerate(ORDER):
        kind = kind.when((errors[equal] == 0) & (errors[other] <= 2), k)
    for k in range(3):
        kind = kind.when(bits(46 + 6 * k, 6) == 0, len(ORDER) + k)
    return kind


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``distance`` bits.

    ``prints`` has each fingerprint once, in column ``fingerprint``.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")

    def keyed(batches):
        golay = GolayKeys()
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for k in range(0, len(values), 2000):
                keys, owners = golay.keys(values[k : k + 2000])
                yield pa.RecordBatch.from_pydict({"key": keys, "a": owners})

    rows = prints.select("fingerprint").mapInArrow(keyed, "key long, a long")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(difference) <= distance)
    near &= F.shiftright("key", 40) == _kind(difference)  # else a pair turns up under each kind
    # The keys of a small file of fingerprints take a hundred times its size, which is what a broadcast would be chosen by.
    return rows.hint("merge").join(rows.withColumnRenamed("a", "b").hint("merge"), "key").where(near).select("a", "b").distinct()


def _classes(rows: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of ``rows`` (``key``, ``text``), and each different one with its ``first`` key and ``component``."""
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    prints = stored(fingerprints(hashed, "text", shingle).select("key", "text_hash", "fingerprint"), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    linked = components(links(first, distance), "a", "b").withColumnRenamed("node", "fingerprint")
    return prints, first.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's ``key``, ``fingerprint`` and ``component_id``: the smallest key that links reach.

    Rows with equal keys stay apart but share a group, as do null and empty texts, whose
    fingerprint is zero. A group in which every key is null has a null ``component_id``.
    """
    prints, known = _classes(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle, distance)
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    found = prints.join(known.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
    return found.select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``: the one with the smallest key.

    A null key comes after all others. Of rows with equal keys in a group one text stays, and of
    rows that are equal in key and text any one.
    """
    prints, known = _classes(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle, distance)
    order = F.struct(F.col("first").isNull().alias("no_key"), F.col("first").alias("key"), "fingerprint")
    chosen = known.groupBy("component").agg(F.min(order).alias("row")).select("row.key", "row.fingerprint")
    same = prints["key"].eqNullSafe(chosen["key"]) & (prints["fingerprint"] == chosen["fingerprint"])
    texts = prints.join(chosen, same, "left_semi").groupBy("key", "fingerprint", "text_hash").agg(F.count("*").alias("copies"))
    texts = texts.groupBy("key", "fingerprint").agg(F.min(F.struct("text_hash", "copies")).alias("text"))
    kept = stored(texts.select(F.col("key").alias("_key"), F.col("text.text_hash").alias("_text"), F.col("text.copies").alias("_copies")), "kept")

    hashed = docs.withColumn("_hash", F.xxhash64(text))
    found = lambda rows: hashed.join(rows, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_text")), "left_semi")
    repeated = kept.where("_copies > 1")
    if repeated.isEmpty():
        return found(kept).select(docs.columns)
    # Only repeated rows have to meet; all others stay where they are.
    return found(kept.where("_copies = 1")).union(found(repeated).dropDuplicates([key, "_hash"])).select(docs.columns)


ship_with_tasks(__name__)
