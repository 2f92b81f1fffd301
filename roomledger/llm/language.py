"""Language of texts from a bidirectional gated recurrent network over bytes.

One recurrent layer reads the bytes of a text forwards, another one backwards; the states of both
give every position a probability for each language. A text's probabilities are the means over
its positions. Texts are read in segments of equal length, all segments of a block at once.

The network is trained in numpy by backpropagation through time, on a piece of each of a bounded
number of labelled texts. A text that is null or has no letter is ``und``, with score 0, and so is
every text if there was nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.worker import map_column

#: Units of each recurrent layer.
UNITS = 10
#: Bytes of a segment.
SEGMENT = 128
#: Bytes that the network reads at once, which bounds its memory.
BLOCK_BYTES = 1_000_000
#: Labelled texts to learn from, at most about; least bound for one language; characters taken from each; batches in all.
FIT_ROWS = 4_000
FIT_LEAST = 20
FIT_CHARS = 60
STEPS = 200
BATCH = 200
LEARNING_RATE = 0.02


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Weights of both layers (``f`` forwards, ``b`` backwards) and of the output."""

    languages: list[str] = field(default_factory=list)
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 1) -> Network:
        draw, weights = np.random.default_rng(seed), {}
        for side in "fb":
            weights[f"{side}_in"] = draw.normal(0, 0.3, (256, 3 * UNITS))  # one row a byte, with the bias
            weights[f"{side}_state"] = draw.normal(0, 0.3, (UNITS, 3 * UNITS))
        weights["out"] = draw.normal(0, 0.3, (2 * UNITS, len(languages)))
        weights["bias"] = np.zeros(len(languages))
        return cls(languages, {k: w.astype(np.float32) for k, w in weights.items()})

    def layer(self, side: str, given: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``given`` has a row for each time and a column for each segment."""
        byte_rows, recurrent = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        states = np.zeros((*given.shape, UNITS), np.float32)
        state = np.zeros((given.shape[1], UNITS), np.float32)
        for t in range(len(given)) if side == "f" else range(len(given) - 1, -1, -1):
            inward, own = byte_rows[given[t]], state @ recurrent
            gates = _sigmoid(inward[:, : 2 * UNITS] + own[:, : 2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(inward[:, 2 * UNITS :] + reset * own[:, 2 * UNITS :])
            if trace is not None:
                trace.append((t, state, keep, reset, own[:, 2 * UNITS :], new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def positions(self, states: np.ndarray) -> np.ndarray:
        """The languages' probabilities at each position."""
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def gradients(self, given: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions that hold text."""
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.layer(side, given, traces[side]) for side in "fb"], -1)
        error = self.positions(states)
        error[:, np.arange(len(wanted)), wanted] -= 1
        error *= (given > 0)[..., None] / max(1, np.count_nonzero(given))
        made = {"out": np.einsum("tnh,tnl->hl", states, error), "bias": error.sum((0, 1))}
        into = error @ self.weights["out"].T
        for side, part in (("f", into[..., :UNITS]), ("b", into[..., UNITS:])):
            recurrent = self.weights[f"{side}_state"]
            rows, inner = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(recurrent)
            later = np.zeros((given.shape[1], UNITS), np.float32)
            for t, before, keep, reset, own, new in reversed(traces[side]):
                d_state = later + part[t]
                d_new = d_state * (1 - keep) * (1 - new**2)
                d_keep = d_state * (before - new) * keep * (1 - keep)
                d_reset = d_new * own * reset * (1 - reset)
                np.add.at(rows, given[t], np.concatenate([d_keep, d_reset, d_new], 1))
                d_own = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                inner += before.T @ d_own
                later = d_state * keep + d_own @ recurrent.T
            made |= {f"{side}_in": rows, f"{side}_state": inner}
        return made

    def train(self, texts: list[bytes], labels: np.ndarray, seed: int = 1) -> None:
        """Adam over shuffled batches with a falling step size."""
        draw, width = np.random.default_rng(seed), max(map(len, texts))
        given = np.zeros((width, len(texts)), np.uint8)
        for k, text in enumerate(texts):
            given[: len(text), k] = np.frombuffer(text, np.uint8)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second, step = {k: np.zeros_like(w) for k, w in self.weights.items()}, 0
        while step < STEPS:
            order = draw.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                rows, step = order[at : at + BATCH], step + 1
                for k, g in self.gradients(given[:, rows], labels[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= (LEARNING_RATE * max(0.0, 1 - step / (STEPS + 1)) * change).astype(np.float32)

    def read(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities of each text over all its bytes."""
        segments = [-(-len(text) // SEGMENT) for text in texts]
        raw = b"".join(text.ljust(n * SEGMENT, b"\0") for text, n in zip(texts, segments))
        owner, given = np.repeat(np.arange(len(texts)), segments), np.frombuffer(raw, np.uint8).reshape(-1, SEGMENT).T
        sums, step = np.zeros((len(texts), len(self.languages))), BLOCK_BYTES // SEGMENT
        for at in range(0, len(owner), step):
            part = np.ascontiguousarray(given[:, at : at + step])
            states = np.concatenate([self.layer(side, part) for side in "fb"], -1)
            np.add.at(sums, owner[at : at + step], np.einsum("tnl,tn->nl", self.positions(states), (part > 0).astype(np.float32)))
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", rows: int = FIT_ROWS) -> Network:
    """A network from rows with a text and a language, of which about ``rows`` are used.

    Every language has an equal part in them, so that a rare one is learned from a table of any size;
    one with fewer texts gives all it has. Equal texts count once. Texts are chosen by their hash,
    which also says where the piece begins that is learned.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"))
    known = known.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    sizes = known.groupBy("label").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not sizes:
        return Network()
    part = max(FIT_LEAST, rows // len(sizes))
    below = F.create_map(*[F.lit(x) for r in sizes for x in (r["label"], int(min(1.0, part / r["n"]) * 2**32))])
    known = known.where(F.pmod(F.xxhash64("hash"), F.lit(2**32)) < F.element_at(below, F.col("label")))
    begin = F.pmod("hash", F.greatest(F.length("text") - FIT_CHARS, F.lit(0)) + 1).cast("int") + 1
    pieces = known.select("hash", "label", F.substring("text", begin, F.lit(FIT_CHARS)).alias("piece"))
    pieces = pieces.dropDuplicates().orderBy("hash", "label").collect()
    languages = sorted({p["label"] for p in pieces})
    network = Network.fresh(languages)
    network.train([p["piece"].encode("utf-8", "replace") for p in pieces], np.array([languages.index(p["label"]) for p in pieces]))
    return network


def predict(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, its probability."""

    def start():
        def predicted(texts: pa.Array) -> dict[str, object]:
            given = texts.to_pylist()
            letters = np.array([any(map(str.isalpha, x or "")) for x in given], bool)
            if not network.languages:
                return {"lang_pred": ["und"] * len(given), "lang_score": np.zeros(len(given))}
            found = network.read([(x or "").encode("utf-8", "replace") for x in given])
            names = [network.languages[k] if known else "und" for k, known in zip(found.argmax(1), letters)]
            return {"lang_pred": names, "lang_score": np.where(letters, found.max(1).clip(0, 1), 0.0)}

        return predicted

    return map_column(docs, text, [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())], start)


ship_with_tasks(__name__)
