"""A raw corpus turned into token ids: each stage reads what the one before it has written.

``run(spark, data_dir)`` takes the documents of a folder through all stages; ``STAGES`` lists them.
All stages but the last keep the columns of the documents, whatever their names. Null and empty texts stay
(one of them, since they are near-duplicates of each other), as does one of repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import byte_bpe, fm_index, personal_data, simhash, toxicity
from roomledger.llm.jobs import fit_toxicity, tokenizer_file
from roomledger.llm.tables import read, stored


def beside_other_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` with all columns but id and text in one, so that none can clash with those it computes."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        own = ("doc_id", "text")
        others = [F.col(f"`{c}`") for c in docs.columns if c not in own]
        if not others:
            return stage(spark, docs, data_dir)
        kept = stage(spark, docs.select(*own, F.struct(*others).alias("other_columns")), data_dir)
        return kept.select(*[F.col(c) if c in own else F.col("other_columns")[c].alias(c) for c in docs.columns])

    return apart


@beside_other_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    scored = toxicity.score(docs, fit_toxicity(spark, data_dir))
    return scored.where("toxicity < 0.5").select(docs.columns)


@beside_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_first(docs)


@beside_other_columns
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark.

    The rest of a document stays; one that consists of such passages goes.
    """
    return fm_index.without_passages(docs, read(spark, data_dir, "benchmark"))


@beside_other_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a label in place of each piece of personal data."""
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = byte_bpe.encode(docs.select("doc_id", "text"), byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
