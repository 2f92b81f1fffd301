"""Benchmark passages in training texts, found with an FM-index of each shard.

Words of the benchmark get numbers. A shard's texts are reduced to the runs of such words that
are long enough for a phrase, since no phrase can lie elsewhere; their words, in one sequence with
a mark between runs, are indexed: suffix order, the Burrows-Wheeler transform as a wavelet tree of
its bits, and every few suffix positions. Phrases are searched backwards, all at once, one word
a step; the suffixes in a phrase's final range are followed to the next known position. Hits of
overlapping phrases merge into the spans to remove.

A phrase is ``window`` consecutive words of an item, or the whole item if it has fewer. Texts and
items that are null or without words match nothing. Equal items count by their own ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.worker import map_column

#: Bytes that separate words: ASCII other than digits and small letters.
SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: A word before A to Z are put in lower case, as a pattern for SQL functions.
WORD_IN_TEXT = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Consecutive words that make a phrase.
WINDOW = 10
#: Every so many positions of a text, the index keeps where its suffix stands.
SAMPLED = 8
#: Bytes of benchmark text that a pass over the training texts searches for.
ITEM_BYTES = 32_000_000
#: Bytes of text that one index covers.
SHARD_BYTES = 8_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case."""
    return [w for w in SEPARATORS.split((text or "").encode("utf-8", "replace").lower()) if w]


class WaveletTree:
    """Counts of a symbol before a position, for numbers below ``2 ** bits``.

    Level by level from the highest bit, the sequence is parted stably by that bit.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for bit in range(bits - 1, -1, -1):
            one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        first = np.zeros_like(at)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbol >> len(self.ones) - 1 - level & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return at - first

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        value = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[at + 1] > ones[at]
            value = value << 1 | one
            at = np.where(one, zeros + ones[at], at - ones[at])
        return value


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, length = len(symbols), 1
    _, rank = np.unique(symbols, return_inverse=True)
    rank, order = rank.astype(np.int64), np.argsort(rank, kind="stable")
    # Only suffixes that still share their rank are sorted again.
    open_ = np.arange(n)
    while True:
        same = np.zeros(n, bool)
        equal = rank[order[1:]] == rank[order[:-1]]
        same[1:] |= equal
        same[:-1] |= equal
        open_ = np.nonzero(same)[0]
        if not len(open_):
            return order
        starts = order[open_]
        after = np.where(starts + length < n, rank[np.minimum(starts + length, n - 1)] + 1, 0)
        by = np.lexsort((after, rank[starts]))
        starts, after = starts[by], after[by]
        order[open_] = starts
        # A suffix's rank is the place of the first one that equals it so far.
        old = rank[starts]
        begins = np.concatenate([[True], (old[1:] != old[:-1]) | (after[1:] != after[:-1])])
        rank[order[~same]] = np.nonzero(~same)[0]
        rank[starts] = open_[np.maximum.accumulate(np.where(begins, np.arange(len(starts)), 0))]
        length *= 2


class FMIndex:
    """A searchable sequence of positive numbers."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)  # the end sorts first
        order = suffix_order(symbols)
        self.tree = WaveletTree(symbols[order - 1], int(symbols.max()).bit_length() or 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.kept = order % SAMPLED == 0
        self.kept_before = np.cumsum(self.kept) - self.kept
        self.positions = order[self.kept]
        self.size = len(symbols)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffix order that begin with each phrase (one a row, padded with 0 in front)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            known = (symbol > 0) & (symbol < len(self.smaller) - 1)
            base = self.smaller[np.where(known, symbol, 0)]
            wanted = np.where(known, symbol, 0)
            low = np.where(symbol == 0, low, np.where(known, base + self.tree.rank(wanted, low), 0))
            high = np.where(symbol == 0, high, np.where(known, base + self.tree.rank(wanted, high), 0))
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions in the sequence of suffixes given by their place in the order."""
        places, steps = places.copy(), np.zeros_like(places)
        moving = np.nonzero(~self.kept[places])[0]
        while len(moving):
            at = places[moving]
            symbol = self.tree.symbol(at)
            places[moving] = self.smaller[symbol] + self.tree.rank(symbol, at)
            steps[moving] += 1
            moving = moving[~self.kept[places[moving]]]
        return self.positions[self.kept_before[places]] + steps


class Phrases:
    """The different phrases of some benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for key, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[k : k + window]), set()).add(key)
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.shortest = int(self.lengths.min()) if owners else 0
        self.rows = np.array([(0,) * (window - len(p)) + p for p in owners], np.int64).reshape(-1, window)

    def find(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Of each text: its number of words, merged spans of hit words, items with hits."""
        counts, runs, text_of, word_of = [], [], [], []
        number = self.numbers.get
        for k, text in enumerate(texts):
            words = words_of(text)
            counts.append(len(words))
            found = np.fromiter(map(number, words, [0] * len(words)), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], found > 0, [0]])))
            for start, end in edges.reshape(-1, 2).tolist():
                if end - start >= self.shortest:
                    runs += [found[start:end], [len(self.numbers) + 1]]
                    text_of.append(np.full(end - start + 1, k))
                    word_of.append(np.arange(start, end + 1))
        result = [(n, [], set()) for n in counts]
        if not runs or not self.owners:
            return result
        index, text_of, word_of = FMIndex(np.concatenate(runs).astype(np.int64)), np.concatenate(text_of), np.concatenate(word_of)
        low, high = index.search(self.rows)
        hits = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(hits)), hits)
        places = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        at = index.locate(places)
        for k, start, p in sorted(zip(text_of[at].tolist(), word_of[at].tolist(), phrase.tolist())):
            _, spans, items = result[k]
            end = start + int(self.lengths[p])
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
            items |= self.owners[p]
        return result


def _item_blocks(items: DataFrame, key: str, text: str, most: int) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark in blocks of bounded size, for one pass over the texts each."""
    block, size = [], 0
    for row in items.select(key, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word positions, end exclusive) and ``hit_items``.

    ``hit_items`` has the ids of the items with phrases in the text, as strings. A benchmark above
    ``ITEM_BYTES`` takes several passes, whose findings are put together row by row.
    """
    pair = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(pair)),
        T.StructField("hit_items", T.ArrayType(T.StringType())),
    ]

    def one_pass(phrases: Phrases):
        def found(texts: pa.Array) -> dict[str, object]:
            rows = phrases.find(texts.to_pylist())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return {
                "n_words": pa.array([n for n, _, _ in rows], pa.int64()),
                "hit_spans": pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows], kind),
                "hit_items": pa.array([sorted(map(str, items)) for *_, items in rows], pa.list_(pa.string())),
            }

        return lambda: found

    result = None
    for block in _item_blocks(items, item_key, item_text, ITEM_BYTES):
        if result is None:
            result = map_column(docs, text, fields, one_pass(Phrases(block, window)), SHARD_BYTES)
            continue
        earlier = result.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
        result = map_column(earlier, text, fields, one_pass(Phrases(block, window)), SHARD_BYTES)
        merged = F.aggregate(
            F.array_sort(F.concat("_spans", "hit_spans")),
            F.array().cast("array<struct<start:int,end:int>>"),
            lambda done, span: F.when(
                (F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["end"]),
                F.concat(
                    F.slice(done, 1, F.size(done) - 1),
                    F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))),
                ),
            ).otherwise(F.concat(done, F.array(span))),
        )
        result = result.withColumns({"hit_spans": merged, "hit_items": F.array_sort(F.array_union("_items", "hit_items"))}).drop("_spans", "_items")
    return result


def _outside(text: Column, spans: Column) -> Column:
    """A text without spans of words and the separators within them."""
    words = F.regexp_extract_all(text, F.lit(WORD_IN_TEXT), F.lit(0))
    parts = F.struct(F.split(text, WORD_IN_TEXT, -1).alias("gaps"), words.alias("words"))

    def joined(parts: Column) -> Column:
        # What is kept runs from the end of one span to the start of the next, with the gaps at both ends.
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(parts["words"])))
        ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
        part = lambda name, end, start: F.slice(parts[name], end + 1, start - end)
        pairs = lambda end, start: F.zip_with(part("gaps", end, start), part("words", end, start), lambda gap, word: F.concat(gap, word))
        kept = lambda end, start: F.concat(F.array_join(pairs(end, start), ""), F.get(parts["gaps"], start))
        return F.array_join(F.zip_with(ends, starts, kept), "")

    # The array of one element has the text split only once.
    return F.get(F.transform(F.array(parts), joined), F.lit(0))


def without_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the benchmark's passages cut out of ``text``; rows left without words go.

    Rows that had no words before stay as they are.
    """
    found = contamination(docs.select(*docs.columns, F.col(text).alias("_given")), items, "_given")
    hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    left = found.where((F.col("n_words") == 0) | (hit < F.col("n_words")))
    clean = F.when(F.size("hit_spans") > 0, _outside(F.col(text), F.col("hit_spans"))).otherwise(F.col(text))
    return left.withColumn(text, clean).select(docs.columns)


ship_with_tasks(__name__)
