"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

A text is cut into words by the vocabulary's split pattern. Every word that a worker has not
seen yet becomes one row per byte; a recursive query joins neighbouring tokens with the
merge table and contracts each word's leftmost pair of minimum rank until no pair of the
word can be merged. In long words, all places of that pair are contracted in one step, with the same outcome. Decoding joins token rows with the vocabulary and puts their bytes
together in order of position.

Null and empty texts have no tokens. Rows are mapped one to one, so repeated rows stay, and
other columns pass through unchanged (one named like the new column is replaced).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.worker import kept_by_worker, map_column

#: How the vocabulary for many languages cuts a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words and pieces of text that a worker notes before it forgets those that it has not met since it
#: last did so. Forgetting costs time only.
REMEMBERED = 300_000
#: Bytes of new words that one recursive query contracts, which bounds its memory.
BYTES_PER_QUERY = 300_000
#: Tokens decoded at a time (a longer document goes by itself).
TOKENS_AT_A_TIME = 500_000
#: Longer words contract all places of their best pair in one step.
LONG_WORD = 32

#: ``x`` packs a word's number with a byte's position in it (8 bits) and the token there (24 bits). ``best``
#: packs the rank of a word's best pair with the positions of its two tokens.
CONTRACT = """
WITH RECURSIVE state(x, done) AS (
    SELECT (word::BIGINT << 32) | (place::BIGINT << 24) | (token & 16777215), false FROM word_bytes
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT x, next_x, merged FROM (
            SELECT x, next_x, CASE WHEN next_x >> 32 = x >> 32 THEN ((x & 16777215) << 24) | (next_x & 16777215) END AS pair
            FROM (SELECT x, lead(x) OVER (ORDER BY x) AS next_x FROM state WHERE NOT done)
        ) LEFT JOIN merges USING (pair)
    ), words AS (
        SELECT x >> 32 AS word, min((merged << 16) | ((x >> 16) & 65280) | ((next_x >> 24) & 255)) AS best
        FROM pairs GROUP BY 1
    )
    SELECT CASE WHEN (x >> 24) & 255 = (best >> 8) & 255 THEN ((x >> 24) << 24) | (best >> 16) ELSE x END, best IS NULL
    FROM pairs JOIN words ON word = x >> 32
    WHERE best IS NULL OR (x >> 24) & 255 <> best & 255)
)
SELECT x >> 32 AS word, x & 16777215 AS token FROM state WHERE done ORDER BY x
"""

#: The same for long words, of which only the latest token of each position is kept (-1 if merged away).
#: Where places of the best pair overlap (``aaaa``), ``run`` counts those up to a token: every second one is free
#: to start a pair, since the token before has taken the others. Both tokens of a merge have lower ranks than its
#: result, so a pair with a token made in this step never ranks before the step's own pair.
CONTRACT_LONG = """
WITH RECURSIVE state(id, token) USING KEY (id) AS (
    SELECT (word::BIGINT << 32) | place, token::BIGINT FROM word_bytes
    UNION
    (WITH live AS (
        SELECT id, lead(id) OVER o AS next_id, (token << 24) | lead(token) OVER o AS pair
        FROM recurring.state WHERE token >= 0 AND id >> 32 IN (SELECT id >> 32 FROM state)
        WINDOW o AS (PARTITION BY id >> 32 ORDER BY id)
    ), ranked AS (
        SELECT id, next_id, merged, min(merged) OVER (PARTITION BY id >> 32) AS best,
            row_number() OVER (PARTITION BY id >> 32 ORDER BY id) AS place
        FROM live LEFT JOIN merges USING (pair)
    ), chosen AS (
        SELECT id, next_id, merged FROM (
            SELECT *, place - coalesce(max(place) FILTER (merged IS DISTINCT FROM best) OVER (
                PARTITION BY id >> 32 ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
            FROM ranked WHERE best IS NOT NULL
        ) WHERE merged = best AND run % 2 = 1
    )
    SELECT id, merged FROM chosen UNION ALL SELECT next_id, -1 FROM chosen)
)
SELECT id >> 32 AS word, token FROM state WHERE token >= 0 ORDER BY id
"""

#: The connection has one thread, so the aggregate takes the rows in the order of the subquery.
DECODE = """
SELECT doc, string_agg(hex, '')
FROM (SELECT doc, hex FROM token_rows JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes in a worker; ``ranks`` maps each token's bytes to its id (16 bits)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        self.tables: set[str] = set()

    def _table(self, name: str, columns: dict[str, pa.Array]) -> None:
        if name not in self.tables:
            self.db.register("given", pa.table(columns))
            self.db.execute(f"CREATE TABLE {name} AS FROM given").fetchall()
            self.db.unregister("given")
            self.tables.add(name)

    def _merges(self) -> dict[str, pa.Array]:
        """The two tokens, as one number, that each token is merged from, with its id.

        A token arises in one way only: by the merges that its own bytes go through. A vocabulary whose
        tokens arise from later ones was not made by merging, and is refused.
        """
        last, pair, merged = len(self.ranks), [], []
        for token, rank in self.ranks.items():
            parts = [token[k : k + 1] for k in range(len(token))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, last) for a, b in zip(parts, parts[1:])]
                best = ranks.index(min(ranks))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 2:
                first, second = (self.ranks.get(part, last) for part in parts)
                if max(first, second) >= rank:
                    raise ValueError(f"token {rank} is not a merge of earlier tokens")
                pair.append(first << 24 | second)
                merged.append(rank)
        return {"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int64())}

    def _contract(self, words: list[tuple[str, bytes]], query: str) -> None:
        if "merges" not in self.tables:
            self._table("merges", self._merges())
        sizes = np.array([len(raw) for _, raw in words])
        byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        rows = {
            "word": np.repeat(np.arange(len(words)), sizes),
            "place": np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes),
            "token": byte_ids[np.frombuffer(b"".join(raw for _, raw in words), np.uint8)],
        }
        self.db.register("word_bytes", pa.table(rows))
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister("word_bytes")
        ids = found["token"].to_numpy().astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words))) * 4).tolist()
        self.known.update((word, ids[start:end]) for (word, _), start, end in zip(words, [0, *ends], ends))

    def _learn(self, words: Iterable[str]) -> None:
        """Find the tokens of words that are not remembered yet."""
        blocks: dict[str, list] = {CONTRACT: [], CONTRACT_LONG: []}
        size = 0
        for word in words:
            raw = word.encode("utf-8", "replace")
            if (whole := self.ranks.get(raw)) is not None:
                self.known[word] = whole.to_bytes(4, "little")
                continue
            blocks[CONTRACT if len(raw) <= LONG_WORD else CONTRACT_LONG].append((word, raw))
            size += len(raw)
            if size >= BYTES_PER_QUERY:
                for query, block in blocks.items():
                    if block:
                        self._contract(block, query)
                        block.clear()
                size = 0
        for query, block in blocks.items():
            if block:
                self._contract(block, query)

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The text in pieces that begin at a space before other than white space.

        The split pattern always begins a word there, so each piece can be split by itself.
        """
        first, *rest = text.split(" ")
        if all(rest) and not any(map(str.isspace, {piece[0] for piece in rest})):
            return [first, *[" " + piece for piece in rest]]
        pieces = [first]
        for piece in rest:
            if piece and not piece[0].isspace():
                pieces.append(" " + piece)
            else:
                pieces[-1] += " " + piece
        return pieces

    def _words(self, piece: str) -> list[str]:
        """The split pattern's words in a piece; letters with at most a mark behind need no matching."""
        body = piece.removeprefix(" ")
        if body.isalpha():
            return [piece]
        if body[-1:] in {".", ","} and body[:-1].isalpha():
            return [piece[:-1], piece[-1]]
        return self.split(piece)

    def _unknown(self, pieces: set[str]) -> set[str]:
        """Those of ``pieces`` that are not remembered; the others are noted as met again."""
        missing = pieces.difference(self.known)
        self.known.update((piece, self.older[piece]) for piece in missing if piece in self.older)
        return missing.difference(self.known)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        cuts = [self._cut(text or "") for text in texts]
        new = set().union(*cuts)
        split = {piece: self._words(piece) for piece in self._unknown(new)}
        self._learn(self._unknown({word for words in split.values() for word in words}))
        ids = self.known.__getitem__
        self.known.update({piece: b"".join(map(ids, words)) for piece, words in split.items() if len(words) != 1})
        return [b"".join(map(self.known.__getitem__, cut)) for cut in cuts]

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        """The bytes of each list of token ids."""
        if "vocabulary" not in self.tables:
            ids = pa.array(list(self.ranks.values()), pa.int32())
            self._table("vocabulary", {"token": ids, "hex": pa.array([token.hex() for token in self.ranks])})
        rows = {"doc": tokens.value_parent_indices(), "token": tokens.flatten()}
        rows["pos"] = pa.array(np.arange(len(rows["token"])))
        self.db.register("token_rows", pa.table(rows))
        found = dict(self.db.execute(DECODE).fetchall())
        self.db.unregister("token_rows")
        return [bytes.fromhex(found.get(doc, "")) for doc in range(len(tokens))]


def _codec(ranks: dict[bytes, int]) -> Codec:
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return kept_by_worker(f"codec_{key}", lambda: Codec(ranks))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with column ``into``: the token ids of column ``text`` as an array."""

    def start():
        codec = _codec(ranks)

        def encoded(texts: pa.Array) -> dict[str, object]:
            ids = codec.encode(texts.to_pylist())
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            return {into: pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))}

        return encoded

    return map_column(docs, text, [T.StructField(into, T.ArrayType(T.IntegerType()))], start)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with column ``into``: the bytes that column ``ids`` stands for."""

    def start():
        codec = _codec(ranks)
        return lambda tokens: {into: pa.array(codec.decode(tokens), pa.binary())}

    return map_column(docs, ids, [T.StructField(into, T.BinaryType())], start, TOKENS_AT_A_TIME)


ship_with_tasks(__name__)
