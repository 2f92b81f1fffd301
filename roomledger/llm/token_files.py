"""Token ids in binary shard files with a minimal perfect hash over the document keys.

A shard file holds, one after the other: a header, the hash's bit arrays, for each slot of the
hash a 32-bit fingerprint of the key with its first row, the key and the first token of each row, and the
ids of all rows as unsigned integers of two or four bytes. Rows are in order of their keys, and shards
too. A lookup hashes the key to a slot, compares the fingerprint and reads the row's ids: its cost does
not grow with the shard.
"""

from __future__ import annotations

import json
import os
import posixpath
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.tables import stored
from roomledger.llm.worker import blocks, kept_by_worker, sizes_of

MAGIC = b"TOKSHRD1"
#: Pieces of text that a worker notes before it forgets those that it has not met since it last did so.
#: Forgetting costs time only.
REMEMBERED = 600_000
#: Words that one call of the tokenizer takes as a single text.
WORDS_AT_A_TIME = 2_000
#: Bytes of text encoded at a time (a longer text goes by itself).
TEXT_AT_A_TIME = 4_000_000
#: Bits of each level of the hash for each key that reaches it.
BITS_PER_KEY = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys (the finaliser of SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class KeyHash:
    """A minimal perfect hash of different integers, after Limasset and others.

    On each level the keys that fall on a bit of their own take it; the others go on to the next.
    A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.counts = [np.cumsum(level) - level for level in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyHash:
        levels = []
        while len(keys):
            at = mixed(keys, len(levels)) % np.uint64(len(keys) * BITS_PER_KEY)
            alone = np.bincount(at.astype(np.int64), minlength=len(keys) * BITS_PER_KEY) == 1
            levels.append(alone)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that are surely not among those hashed."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            at = (mixed(keys[left], number) % np.uint64(len(level))).astype(np.int64)
            own = level[at]
            slots[left[own]] = self.before[number] + self.counts[number][at[own]]
            left = left[~own]
        return slots


def pack(keys: np.ndarray, ids: list[bytes], width: int) -> bytes:
    """The bytes of a shard with rows in ascending order of ``keys``; equal keys are neighbours."""
    different, first = np.unique(keys, return_index=True)
    hashed = KeyHash.of(different)
    slots = hashed.slots(different)
    prints, rows = np.empty(len(different), "<u4"), np.empty(len(different), "<i8")
    prints[slots], rows[slots] = mixed(different, -1).astype(np.uint32), first
    starts = np.cumsum([0, *(len(x) // width for x in ids)])
    head = json.dumps({"width": width, "rows": len(keys), "keys": len(different), "levels": [len(x) for x in hashed.levels]}).encode()
    bits = b"".join(np.packbits(level).tobytes() for level in hashed.levels)
    parts = [MAGIC, len(head).to_bytes(8, "little"), head, bits, prints.tobytes(), rows.tobytes(), keys.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), *ids]
    return b"".join(parts)


class Shard:
    """A shard read back from its bytes."""

    def __init__(self, raw: bytes):
        if raw[:8] != MAGIC:
            raise ValueError("not a token shard")
        at = 16 + int.from_bytes(raw[8:16], "little")
        head = json.loads(raw[16:at])
        levels = []
        for size in head["levels"]:
            levels.append(np.unpackbits(np.frombuffer(raw, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        self.hash = KeyHash(levels)

        def part(kind: str, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(raw, kind, count, at)
            at += values.nbytes
            return values

        self.prints, self.first = part("<u4", head["keys"]), part("<i8", head["keys"])
        self.keys, self.starts = part("<i8", head["rows"]), part("<i8", head["rows"] + 1)
        self.ids = part(f"<u{head['width']}", int(self.starts[-1]))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The first row of each key, or -1 if its fingerprint is not stored."""
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == mixed(keys, -1).astype(np.uint32)) if len(self.prints) else slots >= 0
        return np.where(known, self.first[slots] if len(self.first) else -1, -1)


def word_encoder(tokenizer_json: str, width: int) -> Callable[[pa.Array | list[str | None]], list[bytes]]:
    """Encodes texts as ids of ``width`` bytes with a tokenizer that drops white space and case.

    Such a tokenizer treats what white space separates independently of case, so
    each different piece is encoded once and remembered; a mark behind a word is encoded by itself.
    Special tokens are not added, and their strings are plain text.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    known: dict[str, bytes] = {"": b""}
    older: dict[str, bytes] = {}
    kind = {2: "H", 4: "I"}[width]
    stop = tokenizer.encode(".", add_special_tokens=False).ids

    def parts(piece: str) -> tuple[str, ...]:
        # In lower case, some letters end with a mark, which a full stop or comma would join.
        return (piece[:-1], piece[-1]) if piece[-1] in ".," and piece[:-1].lower().isalpha() else (piece,)

    def plain(word: str) -> str:
        # The tokenizer composes letters with their marks before it drops case, so only ASCII can go first.
        return word.lower() if word.isascii() else word

    def cut(texts: pa.Array | list[str | None]) -> pa.ListArray:
        if not isinstance(texts, pa.Array):
            texts = pa.array([(text or "").encode("utf-8", "replace") for text in texts], pa.binary()).cast(pa.string())
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")

    def alone(words: list[str]) -> list[bytes]:
        return [array(kind, found.ids).tobytes() for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def together(words: list[str]) -> list[bytes]:
        """Ids of words without full stops, encoded as one text with full stops between them."""
        ids = np.array(tokenizer.encode_batch_fast([" . ".join([*words, ""])], add_special_tokens=False)[0].ids, f"<u{width}")
        ends = np.flatnonzero(ids == stop[0])
        if len(ends) != len(words):  # the tokenizer makes a full stop of something else, too
            return alone(words)
        raw, ends = ids.tobytes(), (ends * width).tolist()
        return [raw[start:end] for start, end in zip([0, *(end + width for end in ends)], ends)]

    def encoded(texts: pa.Array | list[str | None]) -> list[bytes]:
        nonlocal known, older
        if len(known) > REMEMBERED:
            known, older = {"": b""}, known
        cuts = cut(texts)
        pieces = cuts.values.dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [piece for piece in different if piece not in known]
        known.update((piece, older[piece]) for piece in new if piece in older)
        split = {piece: tuple(map(plain, parts(piece))) for piece in new if piece not in known}
        words = {word for found in split.values() for word in found if word not in known}
        joined = [word for word in words if "." not in word] if len(stop) == 1 else []
        for k in range(0, len(joined), WORDS_AT_A_TIME):
            part = joined[k : k + WORDS_AT_A_TIME]
            known.update(zip(part, together(part)))
        others = list(words.difference(joined))
        known.update(zip(others, alone(others)))
        known.update((piece, b"".join(map(known.__getitem__, found))) for piece, found in split.items() if found != (piece,))
        # Arrow puts the ids of all pieces one after the other; the texts are runs of them.
        ids = pa.array([known[piece] for piece in different], pa.large_binary()).take(pieces.indices)
        starts = np.frombuffer(ids.buffers()[1], np.int64)[cuts.offsets.to_numpy()].tolist()
        raw = memoryview(ids.buffers()[2] or b"")
        return [bytes(raw[start:end]) for start, end in zip(starts, starts[1:])]

    return encoded


def write(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of ``docs`` to shard files in ``folder``; return one row for each file.

    Each row's ids end with ``end_id``; a null text has only that. Rows with a null key are left out,
    since nothing could look them up. A task that runs again replaces its file as a whole.
    """
    width = 2 if max(json.loads(tokenizer_json)["model"]["vocab"].values()) < 2**16 > end_id else 4
    end = end_id.to_bytes(width, "little")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(f"words_{hash(tokenizer_json)}_{width}", lambda: word_encoder(tokenizer_json, width))
        keys, ids = [], []
        for batch in batches:
            keys.append(batch[key].to_numpy())
            for k, n in blocks(sizes_of(batch[text]), TEXT_AT_A_TIME):
                ids += [x + end for x in encode(batch[text].slice(k, n))]
        if not ids:
            return
        number = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"shard-{number:06d}.tokens"
        with store.open_output_stream(unfinished := posixpath.join(path, f".{name}-{uuid.uuid4().hex}")) as out:
            out.write(pack(np.concatenate(keys), ids, width))
        store.move(unfinished, posixpath.join(path, name))
        row = {"shard": [number], "path": [f"{folder}/{name}"], "n_rows": [len(ids)], "n_ids": [sum(map(len, ids)) // width]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_rows", pa.int64()), ("n_ids", pa.int64())]))

    rows = docs.select(F.col(key).cast("long").alias(key), text).where(F.col(key).isNotNull())
    ranged = rows.repartitionByRange(key).sortWithinPartitions(key)
    return stored(ranged.mapInArrow(shard, "shard int, path string, n_rows long, n_ids long"), "token-files")


def read(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of shard files: ``key``, ``start`` (ids in all rows before) and ``ids`` as bytes.

    ``ids`` are little-endian unsigned 32-bit integers. ``files`` is what :func:`write` returns.
    """
    before, total = {}, 0
    for row in files.orderBy("shard").collect():  # one row a file
        before[row["shard"]] = total
        total += row["n_ids"]

    def loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, uri in zip(batch["shard"].to_pylist(), batch["path"].to_pylist()):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path) as given:
                    shard = Shard(given.read())
                repeats = np.arange(len(shard.keys)) - np.searchsorted(shard.keys, shard.keys)
                rows = shard.rows(shard.keys) + repeats
                for k in range(0, len(rows), 1000):
                    part = rows[k : k + 1000]
                    ids = [shard.ids[a:b].astype("<u4").tobytes() for a, b in zip(shard.starts[part], shard.starts[part + 1])]
                    yield pa.RecordBatch.from_pydict({key: shard.keys[part], "start": shard.starts[part] + before[number], "ids": pa.array(ids, pa.binary())})

    return files.select("shard", "path").repartition(max(1, len(before)), "shard").mapInArrow(loaded, f"{key} long, start long, ids binary")


ship_with_tasks(__name__)
