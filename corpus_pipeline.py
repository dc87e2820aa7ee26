"""Prepare a text corpus for training: each stage reads what the one before it kept.

A stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, corpus_queries, decontamination, language_id, near_duplicates, personal_data
from touchline.llm.sizes import sent_if_small
from touchline.session import scratch_path


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``."""
    path = scratch_path(docs.sparkSession, name)
    rejected.select("doc_id").distinct().write.parquet(path)
    ids = docs.sparkSession.read.schema("doc_id long").parquet(path)
    return docs.join(sent_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose language stays open between two."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return _without(docs, found.where("ambiguous"), "unknown-language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 per cent of its five-word shingles."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"), "surplus-copies")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter one."""
    found = decontamination.find_benchmark_text(docs, corpus_queries.table(spark, data_dir, "benchmark"))
    return _without(docs, found.where(F.size("hit_words") > 0), "benchmark-copies")


def mask_private_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return personal_data.mask_personal_data(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with its id."""
    with open(corpus_queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    # Other stages have left less memory than a job of its own would find.
    return byte_bpe.encode_texts(docs, ranks, kept_parts=30_000)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of each group", keep_one_of_each_group),
    ("no benchmark text", drop_benchmark_text),
    ("no personal data", mask_private_text),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = corpus_queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
