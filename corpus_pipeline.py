"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before has kept. Its result is written
before the next stage reads it, so a run that loses executors goes on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm import decontaminate, exact_dedup, jaccard, packing, quality
from pipecast.llm.queries import tokenizer_file
from pipecast.session import storage_root


def _where(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` for whose new columns the condition holds; their own columns stay as they are."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("_doc")
    return operator(docs.select(others, "text")).where(condition).select("_doc.*", "text").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    trees = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _where(docs, lambda rows: quality.score_quality(rows, trees), "score >= 0.5")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _where(docs, lambda rows: decontaminate.find_benchmark(rows, benchmark), "n_hit = 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left, and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
