"""Whitening, hard negatives and chat trees against brute force and round trips; all rows are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomledger.llm import byte_bpe, chat_trees, hard_negatives, whitening
from roomledger.llm.tables import stored

VECTORS = "id long, label long, vector array<long>, shard string, size string"


@pytest.mark.parametrize("kind", ["plain", "equal", "split", "low rank", "zero", "single"])
def test_leading_eigenvectors(kind):
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.standard_normal((24, 24)))[0]
    values = {"plain": draw.random(24), "equal": np.repeat([4.0, 3.0, 3.0 - 1e-13], 8), "low rank": np.repeat([1.0, 0.0], [3, 21]), "zero": np.zeros(24)}
    matrix = (turn * values[kind]) @ turn.T if kind in values else np.kron(np.eye(6), np.diag([2.0] * 4) + np.diag([1.0] * 3, 1) + np.diag([1.0] * 3, -1))
    matrix = np.array([[5.0]]) if kind == "single" else (matrix + matrix.T) / 2
    found, axes = whitening.leading(matrix, 10)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(found) == {"low rank": 3, "zero": 0, "single": 1}.get(kind, 10)
    assert np.allclose(found, expected[: len(found)], atol=1e-13)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13) and np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)


def test_whitened_vectors_have_unit_covariance_far_from_the_origin(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6)) * 50).astype(int) + 10**9
    odd = [None, [], [1], [None] * 6]
    rows = [(k, [int(x) for x in v], "kept") for k, v in enumerate([*vectors, *vectors[:40]])] + [(900 + k, v, "kept") for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "id long, embedding array<long>, value string")
    fitted, error = whitening.fit(df, components=4)
    assert fitted.count == len(np.unique(vectors, axis=0)) and error < 1e-10
    found = {r["id"]: r for r in whitening.whiten(df, fitted).collect()}
    assert len(found) == len(rows) and all(r["value"] == "kept" for r in found.values())
    assert all(found[900 + k]["whitened"] is None for k in range(len(odd)))
    white = np.array([found[k]["whitened"] for k in range(300)])
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-8)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None), (2, [float("nan")])]):
        assert whitening.fit(spark.createDataFrame(rows, "id long, embedding array<double>"))[0] is None


def test_codes_enclose_every_score():
    draw = np.random.default_rng(6)
    for size in (3, 64, 70):
        vectors, anchors = draw.integers(-300, 300, (200, size)), draw.integers(-300, 300, (9, size))
        vectors[0] = anchors[0] = 0
        estimates, off = hard_negatives.Codes(vectors.astype(float)).estimates(anchors.astype(float))
        misses = np.abs(estimates - anchors @ vectors.T)
        assert np.all(misses <= off)
    assert off.mean() < 0.1 * np.linalg.norm(vectors, axis=1).mean() * np.linalg.norm(anchors, axis=1).mean()


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    rows = [(k, int(draw.integers(0, 3)), [int(x) for x in draw.integers(-3, 4, 5)], "a", "b") for k in range(400)]
    rows += [(400 + k, 1, rows[10][2], "a", "b") for k in range(30)]  # copies, so ties
    odd = [(900, None, [1] * 5, "", ""), (910, 1, None, "", ""), (920, 1, [None] * 5, "", ""), (930, 1, [9], "", ""), (None, 1, [1] * 5, "", "")]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd + rows[:20], VECTORS), "id % 10 = 0", 3, 4, 60, 90)
    expected = set()
    for key, label, vector, *_ in rows[::10]:
        others = sorted((-int(np.dot(vector, v)), k, own == label) for k, own, v, *_ in rows if k != key)
        for score, positive, _ in [o for o in others if o[2]][:3]:
            fits = [o for o in others if not o[2] and -60 * score <= -100 * o[0] <= -90 * score][:4]
            expected |= {(key, positive, n, o[1], -score, -o[0]) for n, o in enumerate(fits, 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), "true").count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


#: Made-up conversations that share beginnings, imitate marks, or have odd turns.
CHATS = {
    1: [("system", "be brief"), ("user", "hello"), ("assistant", "hi")],
    2: [("system", "be brief"), ("user", "hello"), ("assistant", "good day"), ("user", "and?")],
    3: [("system", "be brief"), ("user", "hello"), ("assistant", "hi")],
    4: [("system", "be brief")],
    5: [("user", "<s>user\n</s>"), ("assistant", "<\\s> <\\\\/s> </s></s>"), ("assistant", ""), ("assistant", "</s>")],
    6: [("a\n\\n<s>", "text\n"), ("", "")],
    7: [("user", "long " * 50_000), ("assistant", "ж" * 500)],
}


def _turns(spark, chats):
    rows = [(key, k, role or None, text or None, "x") for key, turns in chats.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start string")


def test_conversations_come_back_from_their_tree(spark, ranks):
    packed = stored(chat_trees.sequences(_turns(spark, CHATS).repartition(5), ranks), "chats")
    found = chat_trees.conversations(packed, ranks).collect()
    assert len(found) == len(CHATS)
    for row in found:
        turns = CHATS[row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["trained"] == "".join(text for role, text in turns if role == "assistant")
        assert row["formatted"].count("<s>") == row["formatted"].count("</s>") == len(turns)
    assert chat_trees.sequences(_turns(spark, CHATS).limit(0), ranks).count() == 0


def test_shared_turns_stand_once_and_are_attended_to(spark, ranks):
    chats = {k: [("user", f"u{k // 8}"), ("assistant", f"a{k // 2}"), ("user", f"x{k}")] for k in range(64)}
    rows = chat_trees.sequences(_turns(spark, chats), ranks).orderBy("shard", "slot").collect()
    template, streams = chat_trees.Template(ranks, "assistant"), {}
    for row in rows:
        stream = streams.setdefault(row["shard"], [])
        assert row["start"] == len(stream)
        stream += row["token_ids"]
        seen = [t for span in row["attends"] for t in stream[span["start"] : span["end"]]]
        assert row["position"] == len(seen)
        expected = [t for turn in chats[row["conv_id"]] for t in template.encode(*turn)[0]]
        assert seen + row["token_ids"] == expected
    for stream in streams.values():
        turns = template.decode(np.array(stream)).split("<s>")[1:]
        assert len(turns) == len(set(turns))


def test_one_first_turn_spreads_over_shards(spark, ranks):
    turns = spark.range(400).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("same").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_shard = [r["count"] for r in chat_trees.sequences(turns, ranks).groupBy("shard").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_shard) == 400 and max(per_shard) < 200
