"""Toxicity from maximum-scoring segments of token log-odds.

Learning counts in how many toxic and in how many clean texts each token occurs. A token is a
word or one of its beginnings, so that inflected forms share their evidence. Its score is the
lower confidence bound of the log-odds under a Dirichlet prior, and it counts if that is positive.
Where toxic texts are mostly of one language or topic, its common words would score too. So a toxic text is
then counted again for its strongest tokens only: what those explain is no evidence for the others.
A word takes the highest score of its tokens; all other words have the same small negative score. A linear-time
scan then finds every maximal segment of a text (Ruzzo and Tompa).

The chance that clean text of the same length has a segment with such a score follows the
extreme-value distribution (Karlin and Altschul). A logistic curve turns the logarithm of the
expected number of such segments into the probability of the label.

Null and empty texts hold no segment and get the score of a text without toxic words. Without
labels of both kinds nothing can be learned, and every text gets the share of toxic labels.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.tables import stored
from roomledger.llm.worker import map_column

WORDS = re.compile(r"\w+")
#: Lengths of word beginnings that count as tokens.
BEGINNINGS = range(3, 9)
#: Pseudo-count of the prior for a token's texts, in either class.
PRIOR = 0.5
#: Standard errors between the log-odds of a token and its score.
SIGNIFICANT = 3.0
#: Share of a toxic text's highest token score from which a token counts as a reason for the label.
REASON = 0.5
#: Share of toxic words that a toxic passage is taken to have; sets the score of other words.
PASSAGE_DENSITY = 0.1
#: Labelled texts that the model is fitted on at most, chosen by a hash of the text.
FIT_ROWS = 20_000

PASSAGES = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])
)


@dataclass
class ToxicityModel:
    """Token scores, constants of the extreme-value distribution and the logistic curve."""

    tokens: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    intercept: float = -20.0
    slope: float = 0.0


def tokens_of(word: str) -> set[str]:
    """A word, marked as whole, and its beginnings."""
    return {word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))}


def maximal_segments(scored: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal segments as (first word, last word, score), from left to right.

    ``scored`` has position and score of each positive word; every other word scores ``other``.
    """
    # First and last word, total before and after it, and the nearest segment to the left that begins at a lower total.
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for at, score in scored:
        total += other * (at - after)
        first, before, total, after = at, total, total + score, at + 1
        k = len(found) - 1
        while True:
            # Segments between one and the one it names begin no lower than it, so they are passed over.
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before, link = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = link
        found.append((first, at, before, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


class Scorer:
    """Finds toxic passages; remembers the score of words seen."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.words: dict[str, float] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > 200_000:
            self.words.clear()
        known = self.model.tokens
        for word in words.difference(self.words):
            self.words[word] = max((known[t] for t in tokens_of(word) if t in known), default=0.0)

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the maximal segments of a lower-cased text."""
        words = WORDS.findall(text)
        self._learn(set(words))
        scores = list(map(self.words.__getitem__, words))
        scored = [(k, s) for k, s in enumerate(scores) if s] if any(scores) else []
        return len(words), maximal_segments(scored, math.log(1 - PASSAGE_DENSITY))

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """How unexpected the best segment is in clean text: 0 for a segment to be expected.

        Grows as the order of magnitude of the odds against it, so that extreme passages don't
        decide how the curve runs near its middle.
        """
        best = max((s for _, _, s in segments), default=0.0)
        return math.log1p(max(0.0, self.model.decay * best - math.log(max(n_words, 1))))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, self.model.intercept + self.model.slope * evidence)))


def _decay(share: float, score: float) -> float:
    """The positive root of E[exp(root * score)] = 1 for words of clean text."""
    other = math.log(1 - PASSAGE_DENSITY)
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        log_sum = np.logaddexp(math.log(share) + middle * score, math.log1p(-share) + middle * other)
        low, high = (middle, high) if log_sum < 0 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a weak penalty; steps that lead uphill are shortened."""
    design, penalty, w = np.column_stack([np.ones(len(x)), x]), np.array([1e-3, 1e-2]), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        return float(np.sum(np.logaddexp(0, design @ w) - y * (design @ w)) + penalty @ w**2 / 2)

    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -(design @ w)))
        gradient = design.T @ (p - y) + penalty * w
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.diag(penalty), gradient)
        while np.abs(step).max() > 1e-8 and loss(w - step) > loss(w) - 1e-4 * gradient @ step:
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", rows: int = FIT_ROWS) -> ToxicityModel:
    """A model from rows with a text and a label 0 or 1; other rows are left out.

    Copies of a text count once (as toxic if one of them is), and at most about ``rows``
    different texts are used.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    known = known.where("text IS NOT NULL AND label IN (0, 1)").withColumn("key", F.xxhash64("text"))
    total = known.agg(F.count("*")).first()[0]
    if total > rows:
        share = int(rows / total * 2**32)
        known = known.where(F.pmod(F.xxhash64("key"), F.lit(2**32)) < share)
    known = known.groupBy("key").agg(F.max("label").alias("label"), F.first("text").alias("text"))
    known = stored(known.select("text", "label"), "labelled")  # read several times below

    def tokens(batches):
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                found = {t for w in set(WORDS.findall(text.as_py().lower())) for t in tokens_of(w)}
                yield pa.RecordBatch.from_pydict({"token": pa.array(found, pa.string()), "label": pa.array([label] * len(found), pa.int32())})

    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(intercept=math.log((toxic + 1e-9) / (clean + 1e-9)) if clean or toxic else -20.0)
    odds = F.log((F.col("toxic") + PRIOR) / (toxic + PRIOR)) - F.log((F.col("clean") + PRIOR) / (clean + PRIOR))
    error = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("clean") + PRIOR))
    counted = known.mapInArrow(tokens, "token string, label int").groupBy("token")
    counted = counted.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))

    def significant(counted: DataFrame) -> list[Row]:
        # Each such token is in several texts of the bounded fitting set, which bounds them.
        return counted.withColumn("score", odds - SIGNIFICANT * error).where("score > 0").collect()

    proposed = {r["token"]: (r["score"], r["clean"]) for r in significant(counted)}

    def reasons(batches):
        for batch in batches:
            for text in batch["text"]:
                own = {t for w in set(WORDS.findall(text.as_py().lower())) for t in tokens_of(w) if t in proposed}
                least = REASON * max((proposed[t][0] for t in own), default=0.0)
                found = [t for t in own if proposed[t][0] >= least]
                yield pa.RecordBatch.from_pydict({"token": pa.array(found, pa.string()), "clean": pa.array([proposed[t][1] for t in found], pa.int64())})

    explained = known.where("label = 1").mapInArrow(reasons, "token string, clean long").groupBy("token", "clean").agg(F.count("*").alias("toxic"))
    model = ToxicityModel({r["token"]: r["score"] for r in significant(explained)})

    def start():
        scorer = Scorer(model)

        def measured(texts):
            seen = [scorer.segments(x.lower()) for x in texts.to_pylist()]
            return {
                "n_words": pa.array([n for n, _ in seen], pa.int64()),
                "best": pa.array([max((s for *_, s in x), default=0.0) for _, x in seen]),
                "n_segments": pa.array([len(x) for _, x in seen], pa.int64()),
            }

        return measured

    fields = [T.StructField("n_words", T.LongType()), T.StructField("best", T.DoubleType()), T.StructField("n_segments", T.LongType())]
    seen = map_column(known, "text", fields, start).drop("text").toPandas()
    of_clean = seen[seen.label == 0]
    share = (of_clean.n_segments.sum() + 0.5) / (of_clean.n_words.sum() + 1)
    typical = float(np.median(list(model.tokens.values()))) if model.tokens else 1.0
    model.decay = _decay(min(share, 0.01), typical)
    scorer = Scorer(model)
    evidence = [scorer.evidence(n, [(0, 0, best)]) for n, best in zip(seen.n_words, seen.best)]
    model.intercept, model.slope = _logistic(np.array(evidence), seen.label.to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    A passage is a maximal segment that by itself makes the label likelier than not; ``start``
    and ``end`` (exclusive) count characters.
    """

    def start():
        scorer = Scorer(model)

        def one(given: str | None) -> tuple[float, list[dict]]:
            lowered = (given or "").lower()
            n_words, segments = scorer.segments(lowered)
            toxic = [x for x in segments if scorer.probability(scorer.evidence(n_words, [x])) >= 0.5]
            places = [m.span() for m in WORDS.finditer(given)] if toxic and len(lowered) == len(given) else [m.span() for m in WORDS.finditer(lowered)] if toxic else []
            passages = [{"start": places[a][0], "end": places[b][1], "score": s} for a, b, s in toxic]
            return scorer.probability(scorer.evidence(n_words, segments)), passages

        def scored(texts: pa.Array) -> dict[str, object]:
            rows = [one(x) for x in texts.to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            return {"toxicity": pa.array([p for p, _ in rows]), "toxic_passages": pa.array([x for _, x in rows], kind)}

        return scored

    return map_column(docs, text, [T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_passages", PASSAGES)], start)


ship_with_tasks(__name__)
