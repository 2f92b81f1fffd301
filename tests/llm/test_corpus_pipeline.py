"""The corpus pipeline from documents to token ids; all texts are made up."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from roomledger.llm import byte_bpe


def test_each_stage_takes_effect(spark, scratch):
    draw = np.random.default_rng(4)
    words = [f"word{letter}{k}" for k in range(60) for letter in "abc"]
    texts = {k: " ".join(draw.choice(words, 40)) + (" zorgish grumf" if k % 3 == 0 else "") for k in range(240)}
    passage = " ".join(f"question{k}" for k in range(14))
    texts |= {300: texts[1], 301: f"{texts[2]} {passage} and {texts[4]}", 302: f"{texts[5]} {texts[7]} someone@example.org"}
    rows = [(k, text, "en", "web", len(text)) for k, text in texts.items()]
    rows += [(None, "a text without a key", None, None, None), (303, None, None, None, None), (303, None, None, None, None)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(240)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))

    found = corpus_pipeline.run(spark, scratch).collect()
    _other_columns_stay(spark, tables["documents"], scratch)
    vocabulary = {rank: token for token, rank in byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).items()}
    left = {r["doc_id"]: b"".join(map(vocabulary.__getitem__, r["token_ids"])).decode() for r in found}
    clean = {k for k in range(240) if k % 3}
    assert len(found) == len(left) and set(left) == clean | {301, 302, 303, None}
    assert all(left[k] == texts[k] for k in clean)
    assert left[301] == f"{texts[2]}  and {texts[4]}"
    assert left[302] == f"{texts[5]} {texts[7]} [email]"
    assert (left[None], left[303]) == ("a text without a key", "")


#: Names that the stages use for columns of their own.
CLASHING = ["toxicity", "toxic_passages", "fingerprint", "component", "_hash", "key", "n_words", "hit_spans", "hit_items", "text_hash", "proposed", "spans", "strict_spans", "other_columns", "a.b"]


def _other_columns_stay(spark, documents, folder):
    docs = documents.where("doc_id IN (1, 2, 4, 301, 302)").select("doc_id", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING], "text")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) == 5 and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING), name
