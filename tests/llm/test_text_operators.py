"""Text operators against brute force, round trips and held-out labels; all texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomledger.llm import ball_tree, byte_bpe, fm_index, hilbert, jobs, language, personal_data, simhash, token_files, toxicity, url_filter, worker
from roomledger.llm.components import components

TEXTS = [None, "", " ", "a  b \n c\n d", "hello hello world's 12 ñandú", "a" * 3000, "x y" * 500, "=" * 50 + " " * 9 + "z", "日本語テキスト"]


def _docs(spark, texts):
    rows = [(k, text, "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_tiktoken_and_decodes(spark, ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.decode(byte_bpe.encode(_docs(spark, TEXTS + TEXTS), ranks), ranks).collect()
    assert len(encoded) == 2 * len(TEXTS)
    for row in encoded:
        assert row["token_ids"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert byte_bpe.encode(_docs(spark, TEXTS).limit(0), ranks).count() == 0


def test_byte_bpe_of_long_words(ranks):
    draw = np.random.default_rng(1)
    thai, latin = [chr(c) for c in range(0xE01, 0xE2F)], list("abcdefghij")
    words = ["a" * 200_000, "".join(draw.choice(latin, 12_000)), *("".join(draw.choice(thai, 100)) for _ in range(1000))]
    words += ["".join(draw.choice(list("aab"), n)) for n in range(30, 90)]
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for ids, word in zip(byte_bpe.Codec(ranks).encode(words), words):
        assert np.frombuffer(ids, "<i4").tolist() == plain.encode_ordinary(word)


def test_byte_bpe_refuses_a_vocabulary_that_no_merging_made():
    with pytest.raises(ValueError):
        byte_bpe.Codec({b"a": 0, b"b": 1, b"aba": 2, b"ab": 3}).encode(["abab"])


def test_golay_keys_meet_up_to_four_bits():
    draw, golay = np.random.default_rng(3), simhash.GolayKeys()
    for distance in range(5):
        for value in draw.integers(-(2**63), 2**63, 60, dtype=np.int64):
            flip = np.uint64(sum(1 << int(b) for b in draw.choice(64, distance, replace=False))).astype(np.int64)
            a, b = (set(golay.keys(np.array([v]))[0].tolist()) for v in (value, value ^ flip))
            assert a & b


def test_near_duplicate_groups(spark):
    base = " ".join(f"w{k * k % 97}" for k in range(400))
    texts = [base, base + " end", base.upper(), "quite another text about nothing at all", None, "", "one two"]
    found = simhash.groups(_docs(spark, texts)).toPandas().sort_values("doc_id")
    values = found.fingerprint.to_numpy().view(np.uint64)
    expected = list(range(len(texts)))
    for _ in texts:
        expected = [min(expected[j] for j in range(len(texts)) if np.bitwise_count(values[i] ^ values[j]) <= 4) for i in range(len(texts))]
    assert found.component_id.tolist() == expected
    assert expected[:3] == [0, 0, 0] and expected[4] == expected[5]
    assert simhash.keep_first(_docs(spark, texts)).count() == len(set(expected))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    base, other = (" ".join(f"{letter}{k * k % 97}" for k in range(400)) for letter in "wv")
    rows = [(5, base), (5, other), (3, base), (3, base), (None, base), (None, "no key"), (None, "no key"), (7, None), (8, "")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(3, base), (5, other), (None, "no key"), (7, None)]))
    assert simhash.keep_first(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    prints = spark.createDataFrame([(0,), (1,), (2**40 - 1,)], "fingerprint long")
    found = simhash.links(prints)
    assert [tuple(r) for r in found.collect()] == [(0, 1)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {tuple(r) for r in components(links, "a", "b").collect()}
    assert found == {(k, 0) for k in range(41)} | {(100, 100), (101, 100)}


def test_fm_index_finds_every_window():
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(list("abc"), n)) for n in draw.integers(0, 60, 40)] + [None, ""]
    items = [(k, " ".join(draw.choice(list("abc"), n))) for k, n in enumerate((3, 5, 6, 9))] + [(9, None), (10, "c")]
    for text, (n_words, spans, found) in zip(texts, fm_index.Phrases(items, 5).find(texts)):
        words, hit, owners = (text or "").split(), set(), set()
        for key, item in items:
            own = (item or "").split()
            for start in range(max(1, len(own) - 4) if own else 0):
                phrase = own[start : start + 5]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        owners.add(key)
        assert (n_words, {k for a, b in spans for k in range(a, b)}, found) == (len(words), hit, owners)


def test_benchmark_passages_are_cut_in_one_or_more_passes(spark, monkeypatch):
    words = [f"w{k}" for k in range(30)]
    items = spark.createDataFrame([(1, " ".join(words[:12])), (2, " ".join(words[8:25])), (3, None)], "item_id long, text string")
    docs = _docs(spark, ["Before " + " ".join(words) + ", after.", " ".join(words[:12]), None, "clean"])
    for size in (fm_index.ITEM_BYTES, 1):
        monkeypatch.setattr(fm_index, "ITEM_BYTES", size)
        left = {r["doc_id"]: r["text"] for r in fm_index.without_passages(docs, items).collect()}
        assert left == {0: "Before  w25 w26 w27 w28 w29, after.", 2: None, 3: "clean"}


def test_passages_at_any_place_are_cut_out(spark):
    passages = ["zażółć 𝒳 gęślą jaźń", "one", "Ünder the 漢字 bridge 7"]
    items = spark.createDataFrame(enumerate(passages), "item_id long, text string")
    draw = random.Random(3)
    texts, expected = [], []
    for _ in range(300):
        parts = [(draw.choice(["kept", "ÉTÉ", "𝒴9", *passages]), draw.choice([" ", ", ", " \n", "--"])) for _ in range(draw.randrange(1, 9))]
        texts.append("(" + "".join(a + b for a, b in parts))
        # Separators between neighbouring passages go with them.
        left = "("
        for k, (word, gap) in enumerate(parts):
            cut = word in passages
            inside = cut and k + 1 < len(parts) and parts[k + 1][0] in passages
            left += ("" if cut else word) + ("" if inside else gap)
        expected.append(left if any(w not in passages for w, _ in parts) else None)
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in fm_index.without_passages(docs, items).collect()}
    assert [left.get(k) for k in range(len(texts))] == expected


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.integers(-5, 6, (1500, 6)).astype(float)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (9002, [float("nan")] * 6), (9003, [])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = ball_tree.top_k(table.where("id % 100 = 0"), table, 7).toPandas()
    for query, best in found.groupby("query_id"):
        scores = sorted((-s, k) for k, s in enumerate(vectors @ vectors[query]) if k != query)[:7]
        assert [(-s, k) for s, k in zip(best.sort_values("rank").score, best.sort_values("rank").id)] == scores
    assert found.query_id.nunique() == 15


def test_hilbert_neighbours_touch_and_shards_are_even(spark):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(hilbert.curve_index(cells, 3))
    assert np.abs(np.diff(cells[order], axis=0)).sum(1).max() == 1
    rows = [(k, None if k % 9 == 0 else f"l{k % 3}", k % 17) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, size long")
    found = hilbert.shards(table, "doc_id", ["lang", "size"], 7).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert set(sizes["count"]) == {14, 15} and (sizes["max"] + 1 == sizes["count"]).all() and len(found) == 100
    assert hilbert.shards(table.limit(0), "doc_id", ["lang", "size"], 7).count() == 0


def test_shard_files_hold_whole_rows_in_curve_order(spark, scratch):
    rows = [(k, f"text {k}", f"l{k % 3}", k % 17) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, size long")
    back = hilbert.write(table, "doc_id", ["lang", "size"], 7, f"{scratch}/shards")
    assert sorted(tuple(r) for r in back.select(table.columns).collect()) == rows
    folders = [name for name in os.listdir(f"{scratch}/shards") if name.startswith("shard=")]
    assert sorted(folders) == [f"shard={k}" for k in range(7)]
    for folder in folders:
        for name in os.listdir(f"{scratch}/shards/{folder}"):
            if name.endswith(".parquet"):
                slots = [r["slot"] for r in spark.read.parquet(f"{scratch}/shards/{folder}/{name}").collect()]
                assert slots == sorted(slots)


def test_shard_job_writes_the_documents(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(jobs, "new_output_dir", lambda spark, label: f"{scratch}/{label}")
    found = jobs.hilbert_shards(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    written = spark.read.parquet(f"{scratch}/shards").select(docs.columns)
    assert found.count() == docs.count() == written.count() and written.exceptAll(docs).isEmpty()


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/1?x", "https://net", "http://example.com/de/#a", "http://example.org/fr/", "no url", None, "http://xnet/a"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    judged = url_filter.judge(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in judged] == [
        ("example.net/en/", "allow"), (None, "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_url_rules_equal_brute_force(spark):
    draw = random.Random(5)
    host = lambda: ".".join(draw.choice("abc") for _ in range(draw.randrange(1, 4)))
    path = lambda: "/" + "".join(draw.choice("xy/") for _ in range(draw.randrange(4)))
    block, allow = [[host() + path() for _ in range(12)] for _ in range(2)]
    allow = [rule for rule in allow if rule not in block]
    places = [(host(), path()) for _ in range(600)]
    pages = spark.createDataFrame([(k, f"http://{h}{p}?q") for k, (h, p) in enumerate(places)], "page_id long, url string")
    judged = url_filter.judge(pages, block, allow).orderBy("page_id").collect()
    for (host_, path_), row in zip(places, judged):
        parted = [(rule[: rule.index("/")], rule[rule.index("/") :], rule) for rule in block + allow]
        fitting = [(len(rule), len(h), rule) for h, p, rule in parted if ("." + host_).endswith("." + h) and path_.startswith(p)]
        expected = max(fitting)[2] if fitting else None
        assert (row["rule"], row["verdict"]) == (expected, "block" if expected in block else "allow")


def test_word_encoder_equals_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as given:
        tokenizer = given.read()
    plain, encode, draw = Tokenizer.from_str(tokenizer), token_files.word_encoder(tokenizer, 2), np.random.default_rng(3)
    plain.encode_special_tokens = True
    letters = list("TYWJHtywjhAB éÉİıßΣσς.,'\n1") + [chr(mark) for mark in (0x331, 0x308, 0x30A, 0x30C)]
    texts = ["".join(draw.choice(letters, draw.integers(1, 25))) for _ in range(5000)]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_word_encoder_takes_part_of_a_column():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as given:
        tokenizer = given.read()
    plain, encode = Tokenizer.from_str(tokenizer), token_files.word_encoder(tokenizer, 2)
    texts = ["left out", None, "", "Één woord, één\nWOORD. ", "one word, One\tWORD.", "one word, One\tWORD.", "left out"]
    for _ in range(2):
        found = encode(pa.array(texts).slice(1, 5))
        assert [np.frombuffer(x, "<u2").tolist() for x in found] == [plain.encode(x or "", add_special_tokens=False).ids for x in texts[1:6]]
    assert encode(pa.array([None, ""], pa.string())) == [b"", b""] and encode(pa.array([], pa.string())) == []


def test_token_files_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as given:
        files = token_files.write(_docs(spark, TEXTS), scratch, given.read(), end_id=1)
    plain, start = Tokenizer.from_file(path), 0
    plain.encode_special_tokens = True
    for row in token_files.read(files).orderBy("doc_id").collect():
        ids = plain.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_unknown_keys_are_not_found():
    shard = token_files.Shard(token_files.pack(np.array([1, 5, 5, 8]), [b"\1\0", b"\2\0", b"\3\0", b""], 2))
    assert shard.rows(np.array([1, 5, 8, 6, -3])).tolist() == [0, 1, 3, -1, -1]


def test_strict_personal_data(spark):
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (555) 123-4567, 4111-1111-1111-1111", "é x@y.zz.", "1" * 5000, None, ""]
    spans = personal_data.find(_docs(spark, texts), personal_data.Trees()).orderBy("doc_id").collect()
    found = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in spans]
    assert found == [
        [("email", 0, 5), ("email", 5, 11)], [("ip", 0, 7), ("ip", 8, 15)], [("phone", 0, 17), ("card", 19, 38)], [("email", 2, 8)], [], [], [],
    ]
    clean = personal_data.redact(_docs(spark, texts), personal_data.Trees()).orderBy("doc_id").collect()
    assert clean[2]["text"] == "[phone], [card]" and clean[5]["text"] is None


def test_phone_numbers_without_a_plus_sign_are_redacted(spark):
    # Made-up phone numbers and hexadecimal strings.
    texts = [f"call +1 ({200 + k}) 555-{1000 + k} now" for k in range(60)] + [f"call ({200 + k}) 555-{1000 + k} now" for k in range(200)]
    texts += [f"key a{1234567 + k}be now, on 2024-05-{10 + k % 20} too" for k in range(60)]
    clean = [r["text"] for r in personal_data.redact(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean == ["call [phone] now"] * 60 + ["call [number] now"] * 200 + texts[260:]


def test_maximal_segments():
    assert toxicity.maximal_segments([(0, 4.0), (3, 3.0), (9, 1.0)], -1.0) == [(0, 3, 5.0), (9, 9, 1.0)]
    assert toxicity.maximal_segments([], -1.0) == []


def test_toxicity_learns_made_up_words(spark):
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice([f"word{k}" for k in range(60)], 40)) + (" zorgish grumf" if k % 3 == 0 else "") for k in range(240)]
    rows = [(t, int(k % 3 == 0)) for k, t in enumerate(texts)] + [(None, 1), ("no label", None)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    scored = toxicity.score(_docs(spark, ["word1 zorgish grumf word2", "word1 word2", None, ""]), model).orderBy("doc_id").collect()
    assert [r["toxicity"] >= 0.5 for r in scored] == [True, False, False, False]
    assert scored[0]["toxic_passages"][0]["start"] == 6


def test_words_of_the_language_of_toxic_texts_are_no_evidence(spark):
    # Made up for the test: all toxic texts are in one of four languages, whose common words most of its clean texts share.
    draw = np.random.default_rng(6)
    texts = [" ".join(draw.choice([f"{language}word{k}" for k in range(60)], 80)) for _ in range(400) for language in ("kab", "lod", "mur", "nef")]
    toxic = [int(k % 16 == 0) for k in range(len(texts))]
    texts = [t + draw.choice([" zorgish grumf", " grumf blarg", " blarg zorgish"]) * y for t, y in zip(texts, toxic)]
    model = toxicity.fit(spark.createDataFrame(list(zip(texts, toxic)), "text string, toxic int"))
    assert {t[:3] for t in model.tokens} == {"zor", "gru", "bla"}
    scored = toxicity.score(_docs(spark, texts), model).orderBy("doc_id").collect()
    assert [int(r["toxicity"] >= 0.5) for r in scored] == toxic


def test_the_logistic_curve_settles_where_classes_are_nearly_apart():
    x = np.concatenate([np.zeros(9000), np.linspace(4, 5, 1000)])
    y = np.concatenate([np.zeros(9000), np.ones(1000)])
    x[:40], y[9000:9010] = 3.5, 0
    intercept, slope = toxicity._logistic(x, y)
    p = 1 / (1 + np.exp(-(intercept + slope * x)))
    assert abs(np.sum(p - y) + 1e-3 * intercept) < 1e-4 and abs(np.sum((p - y) * x) + 1e-2 * slope) < 1e-4


def test_rare_languages_are_learned_and_copies_count_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language.Network, "train", lambda self, texts, labels: learned.extend(self.languages[k] for k in labels))
    rows = [(f"common words {k}", "en") for k in range(20_000)] + [(f"rare words {k}", "xx") for k in range(5)] + [("one text", "yy")] * 5_000
    network = language.fit(spark.createDataFrame(rows, "text string, lang string"), rows=300)
    assert network.languages == ["en", "xx", "yy"]
    assert learned.count("xx") == 5 and learned.count("yy") == 1 and 50 < learned.count("en") < 150


def test_language_on_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9
    odd = language.predict(_docs(spark, [None, "", "123"]), language.Network()).collect()
    assert {(r["lang_pred"], r["lang_score"]) for r in odd} == {("und", 0.0)}


def _best_segments(scores, start, end):
    """The best segment between two words, and those on either side of it."""
    totals = np.concatenate([[0], np.cumsum(scores[start:end])])
    spans = [(totals[b] - totals[a], a, b) for a in range(end - start) for b in range(a + 1, end - start + 1)]
    score, a, b = max(spans, default=(0, 0, 0))
    if score <= 0:
        return []
    here = (start + a, start + b - 1, score)
    return [*_best_segments(scores, start, start + a), here, *_best_segments(scores, start + b, end)]


def test_maximal_segments_equal_repeated_search():
    draw = np.random.default_rng(9)
    for _ in range(200):
        scores = np.where(draw.random(30) < 0.4, draw.random(30) * 2, -0.5)
        scored = [(k, float(x)) for k, x in enumerate(scores) if x > 0]
        found, expected = toxicity.maximal_segments(scored, -0.5), _best_segments(scores, 0, 30)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in found], [x[2] for x in expected])
    # Segments that each begin lower than the one before, and can't be joined.
    assert len(toxicity.maximal_segments([(3 * k, 0.6) for k in range(300_000)], -0.5)) == 300_000


def test_worker_drops_what_a_later_step_does_not_use():
    made = []
    start = lambda key: worker.started(lambda: worker.kept_by_worker(key, lambda: made.append(key) or key))
    assert [start("encoder"), start("encoder"), worker.started(lambda: "other"), start("encoder")] == ["encoder", "encoder", "other", "encoder"]
    assert made == ["encoder", "encoder"]


def test_word_encoder_takes_new_words_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as given:
        tokenizer = given.read()
    plain, calls = Tokenizer.from_str(tokenizer), []

    class Counted:
        from_str = staticmethod(lambda text: Counted())
        encode = plain.encode

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    # Made up for the test: a full stop within words, and marks that begin a word.
    text = "one two, three. a.b . .. \u0301x \u2024 \u2026 don't 12.5 \uff0e " + " ".join(f"w{k}x" for k in range(5000))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tokenizers.Tokenizer", Counted)
        found = token_files.word_encoder(tokenizer, 2)([text])[0]
    assert np.frombuffer(found, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(calls) < 20
