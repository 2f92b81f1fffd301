"""Ready-made text jobs ``job(spark, data_dir)`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import ball_tree, byte_bpe, fm_index, hilbert, language, personal_data, simhash, token_files, toxicity, url_filter
from roomledger.llm.tables import read, stored
from roomledger.sources.readers import new_output_dir


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of token ids and decoded bytes, of every document."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _remainder(key: str, parts: int):
    """A fold number from the decimal text of a key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model from all labels but those of the held-out fold."""
    labels = read(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0).select("doc_id", "toxic")
    return toxicity.fit(read(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with a fifth of the labels held out."""
    scored = toxicity.score(read(spark, data_dir, "documents").select("doc_id", "text"), fit_toxicity(spark, data_dir))
    return scored.select(
        "doc_id",
        (_remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_passages",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.groups(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as files of 24 shards along a curve through language, source and length, read back."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read(spark, data_dir, "documents").withColumn("size", size)
    written = hilbert.write(docs, "doc_id", ["lang", "source", "size"], 24, new_output_dir(spark, "shards"))
    return written.select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the domain rules."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back: place, length and checksum of each one's ids."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as tokenizer:
        files = token_files.write(read(spark, data_dir, "documents"), new_output_dir(spark, "tokens"), tokenizer.read(), end_id=1)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read(files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = fm_index.contamination(docs, read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = stored(personal_data.scan(docs).drop("text"), "scanned")
    found = personal_data.choose(scanned, personal_data.fit(scanned))
    count = lambda kind: F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(count, personal_data.STRICT),
        F.sha2(joined("strict_spans").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product of components in 64ths, of every twentieth vector."""
    scaled = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x.cast("double") * 64)).cast("double"))
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = ball_tree.top_k(vectors.where("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with a quarter of the labels held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder("doc_id", 4) == 2
    found = language.predict(docs.select("doc_id", "text"), language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
