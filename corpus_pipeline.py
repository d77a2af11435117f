"""A text corpus made ready for training, stage by stage.

``run`` drops poor documents, keeps one of each group of near copies, drops
documents with benchmark items, masks personal data and encodes the rest as
SentencePiece ids.  Every stage takes the documents that the stage before it
kept, and is written as Parquet under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import leaks, personal_data, pieces, quality, simhash
from pricebook.llm.jobs import tokenizer_file
from pricebook.sources import materialize, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality.learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality.keep_good(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return leaks.drop_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted again."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
