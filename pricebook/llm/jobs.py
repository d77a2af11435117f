"""Ready-to-run corpus jobs ``name(spark, data_dir)`` over a folder of tables.

Each reads whole tables (``documents``, ``embeddings``, ``benchmark``,
``labels``) and runs one operator with its production parameters.  Tokenizer
files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricebook.llm import (copies, filters, language, leaks, personal_data, pieces, quality, repeats, shards, simhash,
                           tokens, vectors, whitening)
from pricebook.sources import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), width=35, keep_text=False)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language.label_languages(_table(spark, data_dir, "documents"))


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.9)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=3)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of them."""
    return quality.label_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_texts(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("text_key")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 16 shards."""
    return shards.assign_shards(_table(spark, data_dir, "documents"), shards=16)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its four strongest components, scaled to variance 1."""
    return whitening.whiten_vectors(_table(spark, data_dir, "embeddings"), components=4)


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in any order, for each language."""
    return filters.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and a digest of every text."""
    return copies.exact_copies(_table(spark, data_dir, "documents"), digests=True)
