"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; the other texts are unlabelled, good and
bad mixed.  With an estimate of how many of them are good, a small network
minimises the non-negative unbiased risk: the risk on unlabelled texts taken as
bad, less the part that good texts add to it, never below zero.

The network sees the shape of a text and its wording: how much more often its
words and pairs of words occur in good texts than in unlabelled ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebook.llm.sampling import remainder, spread_sample
from pricebook.llm.text_slices import TextSlice, Words, find_words, map_slices, name_pair, name_words
from pricebook.sources import materialize

HIDDEN, STEPS, BATCH, RATE = 16, 1500, 512, 0.01
#: Words, and pairs of them, are told apart by 2 ** WORD_BITS hashes each.
WORD_BITS = 17
CELLS = 2 << WORD_BITS
#: Words in fewer texts of the sample say nothing, or a text's own rare words would judge it.
LEAST_TEXTS = 10

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?'\""))
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP
_LINE = _BYTES == 10


def _word_cells(names: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and pairs of neighbours, and their rows."""
    beside = words.row[1:] == words.row[:-1]
    pairs = name_pair(names[:-1], names[1:])[beside]
    cell = np.concatenate([names, pairs]) >> np.uint64(64 - WORD_BITS)
    cell[len(names):] += np.uint64(1 << WORD_BITS)
    return cell.astype(np.int64), np.concatenate([words.row, words.row[1:][beside]])


def _count_wording(part: TextSlice) -> pa.RecordBatch:
    """In how many texts of each kind and half a hash occurs; CELLS itself stands for every text."""
    words = find_words(part)
    cell, row = _word_cells(name_words(part.data, words), words)
    n = part.rows.num_rows
    cell, row = np.divmod(np.unique(np.append(cell, np.full(n, CELLS)) * n + np.append(row, np.arange(n))), n)
    group = 2 * part.rows.column("good").to_numpy() + part.rows.column("half").to_numpy()
    found, texts = np.unique(group[row] * (CELLS + 1) + cell, return_counts=True)
    return pa.RecordBatch.from_pydict({"cell": pa.array(found), "texts": pa.array(texts)})


def learn_wording(sample: DataFrame) -> np.ndarray:
    """Log of how much more often good texts use a word or pair than unlabelled ones, 0 for rare ones.

    Returns three rows: learned without half 0 of ``sample``, without half 1,
    and from all, so that no text is judged by its own words while learning.
    """
    counts = np.zeros(4 * (CELLS + 1))
    found = map_slices(sample, _count_wording, "cell long, texts long").groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts[found["cell"].to_numpy()] = found["texts"].to_numpy()
    unlabelled, good = counts.reshape(2, 2, CELLS + 1)
    out = []
    for halves in ([1], [0], [0, 1]):
        u, p = (c[halves].sum(axis=0) for c in (unlabelled, good))
        few = 2 / max(min(u[-1], p[-1]), 1)
        more = np.log(p[:-1] / max(p[-1], 1) + few) - np.log(u[:-1] / max(u[-1], 1) + few)
        out.append(np.where(p[:-1] + u[:-1] >= LEAST_TEXTS, more, 0))
    return np.array(out, np.float32)


def features(part: TextSlice, wording: np.ndarray, version: np.ndarray | None = None) -> np.ndarray:
    """Size, shares of byte classes, repetition of words, and wording for each row.

    ``version`` names the row of ``wording`` that judges each text; by default the last one.
    """
    words = find_words(part)
    n = np.diff(words.first).astype(float)
    size = np.maximum(np.diff(part.bounds), 1)
    some = np.maximum(n, 1)

    def count(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[part.bounds])

    names = name_words(part.data, words)
    ordered = np.lexsort((names, words.row))
    name, row = names[ordered], words.row[ordered]
    new = np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1]))[:len(name)]
    again = np.append(False, (names[1:] == names[:-1]) & (words.row[1:] == words.row[:-1]))[:len(names)]
    distinct = np.bincount(row[new], minlength=len(n))
    letters = np.maximum(count(_LETTER[part.data]), 1)
    short = np.bincount(words.row, words.stop - words.start <= 3, len(n))
    cell, cell_row = _word_cells(names, words)
    weight = wording[-1, cell] if version is None else wording[version[cell_row], cell]
    used = [np.bincount(cell_row[k], weight[k], len(n)) / some for k in (slice(len(names)), slice(len(names), None))]
    return np.stack([
        np.log1p(n), np.log1p(size / some), count(_UPPER[part.data]) / letters, count(_DIGIT[part.data]) / size,
        np.sqrt(count(_SIGN[part.data]) / size), count(_STOP[part.data]) / some, np.minimum(count(_LINE[part.data]) / some, 1),
        np.log(np.maximum(distinct, 1)) / np.log(some + 1), distinct / some,
        np.bincount(words.row, again, len(n)) / some, short / some, *used], axis=1)


class QualityModel:
    """Network with one hidden layer over scaled features; ``score`` gives 0 to 1."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, wording: np.ndarray, seed: int = 7):
        self.wording, self.prior = wording, prior
        # Few good texts are easily learned by heart, so weights are held back more.
        self.decay = 1e-4 * max(1, 5000 / len(good))
        draw = np.random.default_rng(seed)
        self.middle, self.scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
        self.weights = [draw.normal(0, 0.5, (good.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        draw.normal(0, 0.5, HIDDEN), np.zeros(1)]
        good, unlabelled = self._scaled(good), self._scaled(unlabelled)
        mean, square = [0 * w for w in self.weights], [0 * w for w in self.weights]
        for step in range(1, STEPS + 1):
            p = good[draw.integers(0, len(good), BATCH)]
            u = unlabelled[draw.integers(0, len(unlabelled), BATCH)]
            for k, slope in enumerate(self._slopes(p, u, prior)):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                self.weights[k] = self.weights[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, shift, outer, base = self.weights
        hidden = np.tanh(x @ inner + shift)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ outer + base, -30, 30)))

    def _slopes(self, p: np.ndarray, u: np.ndarray, prior: float) -> list[np.ndarray]:
        """Gradient of the risk with the sigmoid loss.

        Where the part for bad texts falls below zero, the step goes the other
        way for it, as it then fits single texts.
        """
        x = np.concatenate([p, u])
        hidden, y = self._forward(x)
        change = y * (1 - y)
        yp, yu = y[:len(p)], y[len(p):]
        bad = np.concatenate([np.full(len(p), -prior / len(p)), np.full(len(u), 1 / len(u))]) * change
        good = np.concatenate([np.full(len(p), -prior / len(p)), np.zeros(len(u))]) * change
        out = good + bad if yu.mean() - prior * yp.mean() >= 0 else -bad
        back = np.outer(out, self.weights[2]) * (1 - hidden ** 2)
        return [x.T @ back + self.decay * self.weights[0], back.sum(axis=0), hidden.T @ out + self.decay * self.weights[2],
                out.sum(keepdims=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._forward(self._scaled(x))[1]


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from scores of both.

    Above a high score nearly all texts are good, so there the unlabelled texts
    are to the good ones as the share is to one.  The score is chosen where
    that ratio is lowest, with an allowance for the few texts above it.
    """
    if not len(good) or not len(unlabelled):
        return 0.5
    at = np.unique(good)
    above = [1 - np.searchsorted(np.sort(x), at) / len(x) for x in (good, unlabelled)]
    doubt = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((above[1] + doubt) / above[0])
    return float(np.clip(above[1][best] / above[0][best], 0.01, 0.99))


def _learning_rows(sample: DataFrame, wording: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, kind and half of all texts of the sample."""

    def rows(part: TextSlice) -> pa.RecordBatch:
        x = features(part, wording, part.rows.column("half").to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), *part.rows.select(["good", "half"]).columns],
                                          ["x", "good", "half"])

    found = map_slices(sample, rows, "x array<double>, good int, half int").toArrow()
    return np.array(found["x"].to_pylist(), float), found["good"].to_numpy() == 1, found["half"].to_numpy()


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: int = 20_000) -> QualityModel | None:
    """A model of the texts that ``labels`` (doc_id, quality) marks with 1.

    The positives are about ``learn_from`` labelled good texts, the unlabelled
    about as many of all ``docs``, both chosen by a hash of doc_id.  A model with
    so few weights gains little from more.  Texts that are marked as bad
    are not told apart from unlabelled ones.  The share of good texts is
    estimated from scores that each half of the sample gets from a first model
    of the other half; under some hundred good texts it is rough.  A document
    with several labels counts by their mean.  Without a good text there is no
    model.
    """
    marks = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).alias("good"))
    texts = docs.select("doc_id", "text")
    chosen = spread_sample(marks.filter("good"), learn_from, "good", "doc_id").select("doc_id")
    good = texts.join(F.broadcast(chosen), "doc_id", "left_semi").withColumn("good", F.lit(1))
    every = spread_sample(texts.withColumn("all", F.lit(1)), learn_from, "all", "doc_id").select("doc_id", "text", F.lit(0).alias("good"))
    # Equal texts are in the same half.
    sample = good.unionByName(every).withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    sample = materialize(sample.repartition("doc_id", "text").drop("doc_id"), "quality_sample")
    wording = learn_wording(sample)
    x, good, half = _learning_rows(sample, wording)
    if not good.any():
        return None
    score = np.full(len(x), np.nan)
    for own in (half == 0, half == 1):
        if (good & own).any() and (~good & own).any():
            score[~own] = QualityModel(x[good & own], x[~good & own], 0.5, wording).score(x[~own])
    known = ~np.isnan(score)
    prior = estimate_prior(score[good & known], score[~good & known])
    return QualityModel(x[good], x[~good], prior, wording[-1:])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Columns of these names are replaced.  Only the text is looked at; a null
    text counts as an empty one.  Without a model every score is 0.5.
    """
    docs = docs.drop("score", "predicted")
    return map_slices(docs, lambda part: _scored(part, model, part.rows),
                      StructType(docs.schema.fields[:]).add("score", "double").add("predicted", "integer"))


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents with a score of at least 0.5, with all their columns.  Without a model all stay."""
    if model is None:
        return docs
    return map_slices(docs, lambda part: part.rows.filter(pa.array(model.score(features(part, model.wording)) >= 0.5)), docs.schema)


def _scored(part: TextSlice, model: QualityModel | None, rows: pa.RecordBatch) -> pa.RecordBatch:
    score = model.score(features(part, model.wording)) if model else np.full(rows.num_rows, 0.5)
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                      [*rows.schema.names, "score", "predicted"])


def label_quality(docs: DataFrame, labels: DataFrame, parts: int = 3, held_out: int = 1) -> DataFrame:
    """Score all documents with a model learned on part of them.

    Documents whose ``crc32(doc_id) mod parts`` is ``held_out`` teach nothing,
    nor do rows without doc_id.  Returns one row per input row: doc_id,
    held_out, score and predicted.
    """
    out = F.coalesce(remainder("doc_id", parts) == held_out, F.lit(True))
    model = learn_quality(docs.filter(~out), labels.filter(~out))
    scored = map_slices(docs.select("doc_id", "text"), lambda part: _scored(part, model, part.rows.select(["doc_id"])),
                        "doc_id long, score double, predicted int")
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")
