"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.session import storage_root

from . import decontaminate, exact_dedup, jaccard, language_model, licenses, neighbours, packing, quality, repeats, token_files, toxicity, vector_codes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; tasks get it from here and need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, to keep test items out of training data."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens with balanced attention cost."""
    docs = _table(spark, folder, "documents")
    return packing.packing_report(packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1))


def binary_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written in the compact binary form and read back."""
    path = f"{storage_root(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.token_file_report(token_files.read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document insults or threatens someone."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, to keep apart what may be used and how."""
    return licenses.license_report(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90).drop("first")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of the words in the others."""
    return language_model.language_model_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones already have, word for word."""
    return repeats.repeats_report(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as codes of a few bytes each, with what is lost by that."""
    return vector_codes.compression_report(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
