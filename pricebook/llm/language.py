"""Language identification by rank-order profiles.

The profile of a language lists its most frequent letter n-grams, most frequent
first.  A text gets the same kind of list, and the language whose profile has
the n-grams in the most similar places wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.leaks import lower_case
from pricebook.llm.sampling import remainder, spread_sample
from pricebook.llm.text_slices import TextSlice, map_slices

#: Length of a profile, and documents of each language it is learned from.
PROFILE = 400
LEARN_FROM = 20_000

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122))
_GAP = np.uint64(0x5F)


def _grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and count for the n-grams of one to three bytes, by row.

    Everything between letters counts as one gap.  Letters outside ASCII have
    several bytes.
    """
    data, _ = lower_case(part.data)
    letter = _LETTER[data]
    row = np.repeat(np.arange(part.rows.num_rows, dtype=np.uint64), np.diff(part.bounds))
    keep = letter.copy()
    keep[1:] |= letter[:-1] & (row[1:] == row[:-1])
    byte = np.where(letter, data.astype(np.uint64), _GAP)[keep]
    row = row[keep]
    keys = [(row << np.uint64(26)) | byte]
    for n in (2, 3):
        gram = byte[:len(byte) - n + 1]
        for k in range(1, n):
            gram = (gram << np.uint64(8)) | byte[k:len(byte) - n + 1 + k]
        same = row[n - 1:] == row[:len(row) - n + 1] if len(row) >= n else np.zeros(0, bool)
        keys.append(((row[:len(gram)] << np.uint64(26)) | (np.uint64(n - 1) << np.uint64(24)) | gram)[same])
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    return (key >> np.uint64(26)).astype(np.int64), (key & np.uint64((1 << 26) - 1)).astype(np.int64), count


def _ranked(row: np.ndarray, gram: np.ndarray, count: np.ndarray):
    """Row, n-gram and place of the most frequent n-grams of each row; ties go by n-gram."""
    order = np.lexsort((gram, -count, row))
    row, gram = row[order], gram[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    top = place < PROFILE
    return row[top], gram[top], place[top]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The PROFILE most frequent n-grams of each language in ``lang``, most frequent first.

    Learned from about LEARN_FROM documents of each language, chosen by a hash
    of doc_id.  Rows without text or language teach nothing.
    """
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    chosen = spread_sample(known, LEARN_FROM, "lang", "doc_id")

    def count(part: TextSlice) -> pa.RecordBatch:
        row, gram, n = _grams(part)
        langs, code = np.unique(np.array(part.rows.column("lang").to_pylist(), object), return_inverse=True)
        pair, group = np.unique((code[row] << 26) | gram, return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "lang": pa.array(langs[pair >> 26], pa.string()), "gram": pa.array(pair & ((1 << 26) - 1)),
            "n": pa.array(np.bincount(group, n, len(pair)).astype(np.int64))})

    counts = map_slices(chosen, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).filter(F.col("place") <= PROFILE).toPandas()
    return {lang: rows.sort_values("place")["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Language of every text.

    Returns one row per input row: doc_id, lang_pred and score, the similarity
    to that language's profile from 0 to 1.  Only the text is looked at.  A null
    text, one without letters, or no profile at all gives "und" and 0.  Of
    equally near languages the first by name wins.
    """
    names = sorted(profiles)
    grams = [np.sort(profiles[n]) for n in names]
    places = [np.argsort(profiles[n], kind="stable") for n in names]

    def work(part: TextSlice) -> pa.RecordBatch:
        rows = part.rows.num_rows
        row, gram, place = _ranked(*_grams(part))
        n = np.bincount(row, minlength=rows)
        far = np.full((max(1, len(names)), rows), np.inf)
        for k, (known, rank) in enumerate(zip(grams, places)):
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            off = np.where(known[at] == gram, np.minimum(np.abs(rank[at] - place), PROFILE), PROFILE)
            far[k] = np.bincount(row, off, rows) / np.maximum(n * PROFILE, 1)
        best = np.argmin(far, axis=0)
        spoken = (n > 0) & bool(names)
        wide = np.flatnonzero(spoken & (np.bincount(row, (gram >= 97) & (gram <= 122), rows) == 0))
        texts = part.texts() if len(wide) else []
        for k in wide:  # bytes outside ASCII may be signs only
            spoken[k] = any(map(str.isalpha, texts[k].decode()))
        lang = np.where(spoken, np.array(names or ["und"], object)[best], "und")
        score = np.where(spoken, 1 - np.minimum(far[best, np.arange(rows)], 1), 0.0)
        return pa.RecordBatch.from_pydict({"doc_id": part.rows.column("doc_id"), "lang_pred": pa.array(lang, pa.string()),
                                           "score": score})

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")


def label_languages(docs: DataFrame, parts: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of all documents with profiles learned on part of them.

    Documents whose ``crc32(doc_id) mod parts`` is ``held_out`` teach nothing,
    so their given languages can measure the result.  Rows without doc_id are
    held out too.
    """
    out = F.coalesce(remainder("doc_id", parts) == held_out, F.lit(True))
    found = identify_language(docs, learn_profiles(docs.filter(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
