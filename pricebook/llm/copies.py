"""Exact copies of texts, found by looking closer step by step.

Only texts of equal length can be equal, and of these only texts that begin
alike.  So lengths are counted first, then hashes of the beginnings of texts
whose length repeats.  A text is hashed as a whole only if both repeat.

What repeats travels as bitmaps of fixed size.  The fuller they are, the more
texts are hashed as a whole, and the result stays the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.bitmap import in_bitmap, name_bitmap
from pricebook.llm.text_slices import TextSlice, map_slices, name_pair, scramble
from pricebook.sources import materialize

#: Bytes at the beginning of a text that the second step compares.
HEAD = 64
LENGTH_BITS, HEAD_BITS = 22, 26


def _length_names(part: TextSlice) -> np.ndarray:
    return scramble(np.diff(part.bounds).astype(np.uint64) + np.uint64(1))


def _head_names(part: TextSlice) -> np.ndarray:
    """A name for the length and the beginning of every text, A-Z in lower case."""
    heads = [xxhash.xxh64_intdigest(part.data[at:min(at + HEAD, to)].tobytes().lower())
             for at, to in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())]
    return name_pair(_length_names(part), np.array(heads, np.uint64))


def _counts(names: np.ndarray) -> pa.RecordBatch:
    name, copies = np.unique(names, return_counts=True)
    return pa.RecordBatch.from_pydict({"name": pa.array(name.view(np.int64)), "copies": pa.array(copies)})


def _repeated(texts: DataFrame, names, bits: int) -> np.ndarray:
    """Bitmap of the names that ``names`` gives to two texts or more."""
    counted = map_slices(texts, lambda part: _counts(names(part)), "name long, copies long")
    return name_bitmap(counted.groupBy("name").agg(F.sum("copies").alias("copies")).filter("copies > 1"), bits)


def _digests(part: TextSlice, suspects: np.ndarray, everything: bool) -> pa.RecordBatch:
    suspect = in_bitmap(suspects, _head_names(part))
    digests = [hashlib.sha256(text.lower()).hexdigest() if everything or look else None
               for text, look in zip(part.texts(), suspect.tolist())]
    return pa.RecordBatch.from_pydict({"doc_id": part.rows.column("doc_id"), "text_sha256": pa.array(digests, pa.string())})


def exact_copies(docs: DataFrame, digests: bool = False) -> DataFrame:
    """Groups of documents whose texts are equal when A-Z count as a-z.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept and text_sha256.  One row of each group is kept:
    of repeated rows with the largest doc_id, one of them.  Null counts as an
    empty text.  A missing doc_id is smaller than any other.  text_sha256 is of
    the lower-cased text; without ``digests`` it is null for texts that had no
    need to be read closely.  Other columns are dropped.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text")
    lengths = context.broadcast(_repeated(texts, _length_names, LENGTH_BITS))
    heads = context.broadcast(_repeated(
        texts, lambda part: _head_names(part)[in_bitmap(lengths.value, _length_names(part))], HEAD_BITS))
    hashed = map_slices(docs.select("doc_id", "text"), lambda part: _digests(part, heads.value, digests),
                        "doc_id long, text_sha256 string")
    rows = materialize(hashed.withColumn("row", F.monotonically_increasing_id()), "text_digests")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = rows.filter("text_sha256 IS NOT NULL").groupBy(F.col("text_sha256").alias("digest")) \
        .agg(F.count(F.lit(1)).alias("n"), last).filter("n > 1")
    # Spark splits a large group over tasks only if the join reads both sides as they are stored.
    groups = materialize(groups, "text_groups")
    # Rows without a digest get a key of their own, so that they don't meet in one task.
    key = F.coalesce("text_sha256", F.col("row").cast("string"))
    alone = F.col("n").isNull()
    return rows.join(groups, key == F.col("digest"), "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("last.row") == F.col("row"))).alias("kept"), "text_sha256")
