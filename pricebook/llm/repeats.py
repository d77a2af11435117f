"""Removal of long passages that occur more than once in a corpus.

A window is ``width`` consecutive words of one text.  Every word covered by a
window whose words also start anywhere else, in the same text or another, is
removed.

The search names symbols by recompression.  Each round names runs of an equal
symbol and pairs of neighbours, chosen by the symbols alone, so equal passages
get equal symbols but for a few at either edge.  Names are hashes of the
content, so they are the same in every task without a shared table.

A first pass counts the long symbols over the corpus.  A window can only repeat
if all long symbols inside it do.  A second pass takes such windows and
describes each by the symbols that its words alone decide: the few highest ones
that fill its middle, and what every round left over at its edges.  Two windows
have the same words if and only if they have the same symbols.

The names of repeated symbols travel as a bitmap of fixed size.  With more
names than it can tell apart, more windows reach the comparison, and the result
stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.bitmap import in_bitmap, name_bitmap
from pricebook.llm.text_slices import TextSlice, Words, cut, find_words, map_slices, name_pair, name_words, scramble
from pricebook.sources import materialize

#: Pairing rounds; runs are named before the rounds in RUN_ROUNDS.
ROUNDS = 6
RUN_ROUNDS = (0, 3)
#: Shorter symbols are too common to tell anything.
LONG_SYMBOL = 4
#: The bitmap of repeated names has 2 ** BITMAP_BITS bits (8 MB).
BITMAP_BITS = 26
#: A task remembers up to 2 ** REPORTED_BITS windows that it has reported (20 MB).
REPORTED_BITS = 20


@dataclass
class Round:
    """Symbols before a round, and for each the number of the symbol that takes it in.

    A round of pairs has ``closes``: whether a symbol can only be the second of
    a pair.  A round of runs has none.
    """

    symbol: np.ndarray
    place: np.ndarray
    closes: np.ndarray | None


def _compress(names: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, list[Round]]:
    """Symbols after all rounds, their first words (one more at the end), and the rounds."""
    symbol, start, row = names, np.arange(len(names)), words.row
    rounds = []
    for level in range(ROUNDS):
        if level in RUN_ROUNDS:
            head = np.ones(len(symbol), bool)
            head[1:] = (symbol[1:] != symbol[:-1]) | (row[1:] != row[:-1])
            rounds.append(Round(symbol, np.cumsum(head) - 1, None))
            heads = np.flatnonzero(head)
            length = np.diff(np.append(heads, len(symbol)))
            one = symbol[heads]
            symbol = np.where(length > 1, name_pair(one, length.astype(np.uint64)), one)
            start, row = start[heads], row[heads]
        closes = (scramble(symbol + np.uint64(level + 1)) >> np.uint64(63)).astype(bool)
        head = np.ones(len(symbol), bool)
        head[1:] = ~(~closes[:-1] & closes[1:] & (row[1:] == row[:-1]))
        rounds.append(Round(symbol, np.cumsum(head) - 1, closes))
        heads = np.flatnonzero(head)
        paired = np.diff(np.append(heads, len(symbol))) == 2
        follower = symbol[np.minimum(heads + 1, len(symbol) - 1)]
        symbol = np.where(paired, name_pair(symbol[heads], follower), symbol[heads])
        start, row = start[heads], row[heads]
    return symbol, np.append(start, len(names)), rounds


class WindowNames:
    """Two independent names for each of ``n`` windows, built up from its symbols."""

    def __init__(self, n: int):
        self.value = np.repeat(np.array([[1], [0x5851F42D4C957F2D]], np.uint64), n, axis=1)

    def add(self, some: np.ndarray, symbol: np.ndarray, kind: int) -> None:
        """Add one symbol to ``some`` windows; ``kind`` tells where in a window it stands."""
        self.value[:, some] = name_pair(self.value[:, some], symbol[some] + np.uint64(kind))


def _inside(rounds: list[Round], left: np.ndarray, right: np.ndarray,
            names: WindowNames | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last symbol, after all rounds, that the words ``left`` to ``right`` alone decide.

    A symbol at the edge of a window may be taken in together with one outside,
    so it is left over in that round, and added to ``names``.  Where nothing
    is decided, the first symbol comes after the last.
    """
    for level, r in enumerate(rounds):
        top = len(r.symbol) - 1
        some = left <= right
        a, b = np.minimum(left, top), np.clip(right, 0, top)
        if r.closes is None:
            left, right = r.place[a] + 1, r.place[b] - 1
            if names:
                heads = np.flatnonzero(np.diff(r.place, prepend=-1, append=top + 1))
                first = np.minimum(heads[left], b + 1) - a
                names.add(some, name_pair(r.symbol[a], first.astype(np.uint64)), 4 * level)
                names.add(some & (r.place[a] < r.place[b]),
                          name_pair(r.symbol[b], (b + 1 - heads[r.place[b]]).astype(np.uint64)), 4 * level + 1)
        else:
            before, after = some & r.closes[a], some & ~r.closes[b]
            if names:
                names.add(before, r.symbol[a], 4 * level + 2)
                names.add(after, r.symbol[b], 4 * level + 3)
            a, b = a + before, b - after
            some &= a <= b
            left = np.where(some, r.place[np.minimum(a, top)], 1)
            right = np.where(some, r.place[np.maximum(b, 0)], 0)
    return left, right


def _name_windows(symbol: np.ndarray, rounds: list[Round], at: np.ndarray, width: int) -> np.ndarray:
    """Two names of every window starting at ``at``, equal for equal words."""
    names = WindowNames(len(at))
    left, right = _inside(rounds, at, at + width - 1, names)
    while (some := left <= right).any():
        names.add(some, symbol[np.minimum(left, len(symbol) - 1)], 4 * len(rounds))
        left = left + 1
    return names.value


def _long_symbols(symbol: np.ndarray, start: np.ndarray) -> np.ndarray:
    return np.diff(start) >= LONG_SYMBOL


def _symbol_counts(part: TextSlice) -> pa.RecordBatch | None:
    words = find_words(part)
    if not len(words.start):
        return None
    symbol, start, _ = _compress(name_words(part.data, words), words)
    name, copies = np.unique(symbol[_long_symbols(symbol, start)], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(np.minimum(copies, 2).astype(np.int32))],
                                      ["name", "copies"])


def _repeated_bitmap(texts: DataFrame) -> np.ndarray:
    """The long symbols that occur at least twice in the corpus."""
    counted = map_slices(texts, _symbol_counts, "name long, copies int")
    repeated = counted.groupBy("name").agg(F.sum("copies").alias("copies")).filter("copies > 1")
    return name_bitmap(repeated, BITMAP_BITS)


class Reported:
    """Windows that a task has reported lately, and how often: once, or at least twice.

    New windows take the place of others, which are then reported again.
    """

    def __init__(self):
        self.names = np.zeros((2, 1 << REPORTED_BITS), np.uint64)
        self.copies = np.zeros(1 << REPORTED_BITS, np.int32)

    def add(self, names: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Add distinct windows; returns how often each had been reported before."""
        cell = (names[0] >> np.uint64(64 - REPORTED_BITS)).astype(np.int64)
        before = np.where((self.names[:, cell] == names).all(axis=0), self.copies[cell], 0)
        # Of several windows for one cell, the last one takes it, with its own count.
        last = np.zeros(len(self.copies), np.int64)
        last[cell] = np.arange(len(cell))
        own = last[cell] == np.arange(len(cell))
        self.names[:, cell[own]], self.copies[cell[own]] = names[:, own], np.minimum(before + copies, 2)[own]
        return before


def _candidate_windows(part: TextSlice, width: int, repeated: np.ndarray, reported: Reported) -> pa.RecordBatch | None:
    """Windows whose long symbols all repeat, with their names and places.

    A window found several times by one task needs no more proof.  The task
    reports it to the others once or twice; its further places go under names
    of their own, neighbours in one row.  So a passage that is found everywhere
    has few rows of one name for each task.  A place is the first word and the
    number of windows from there on, in one number.
    """
    words = find_words(part)
    if len(words.start) < width:
        return None
    symbol, start, rounds = _compress(name_words(part.data, words), words)
    last_start = np.repeat(words.first[1:] - width, np.diff(words.first))
    at = np.flatnonzero(np.arange(len(words.start)) <= last_start)
    left, right = _inside(rounds, at, at + width - 1)
    before = np.append(0, np.cumsum(_long_symbols(symbol, start) & ~in_bitmap(repeated, symbol)))
    at = at[(left > right) | (before[np.minimum(right + 1, len(symbol))] == before[np.minimum(left, len(symbol))])]
    if not len(at):
        return None
    names = _name_windows(symbol, rounds, at, width)
    _, first, copies = np.unique(names[0], return_index=True, return_counts=True)
    copies = np.minimum(copies, 2).astype(np.int32)
    new = reported.add(names[:, first], copies) < 2
    shared, copies = first[new], copies[new]
    proven = np.ones(len(at), bool)
    proven[shared] = False
    proven = np.flatnonzero(proven)
    row = words.row[at]
    heads = np.flatnonzero(np.append(True, (np.diff(at[proven]) != 1) | (np.diff(row[proven]) != 0))[:len(proven)])
    spans = np.diff(np.append(heads, len(proven)))

    chosen = np.append(shared, proven[heads])
    row = row[chosen]
    keys = part.rows.column("text_key").to_numpy(zero_copy_only=False)[row]
    place = (at[chosen] - words.first[row] << 32) + np.append(np.ones(len(shared), np.int64), spans)
    names = names[:, chosen]
    names[:, len(shared):] = name_pair(keys.view(np.uint64), scramble(place.view(np.uint64)))[len(shared):]
    return pa.RecordBatch.from_arrays(
        [pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)),
         pa.array(np.append(copies, np.full(len(heads), 2, np.int32))), pa.array(keys),
         part.rows.column("n_bytes").take(pa.array(row)), pa.array(place)],
        ["name", "proof", "copies", "text_key", "n_bytes", "place"])


def repeated_windows(docs: DataFrame, width: int = 35) -> DataFrame:
    """Per distinct text (text_key, n_bytes), the places of its repeated windows.

    A place is the number of the first word times 2 ** 32, plus the number of
    windows that start there and at the words after it.
    """
    texts = docs.filter(F.col("text").isNotNull()).select(
        "text", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeated_bitmap(texts.select("text")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reported = Reported()
        for batch in batches:
            for part in cut(batch):
                found = _candidate_windows(part, width, bitmap.value, reported)
                if found is not None:
                    yield found

    found = texts.mapInArrow(search, "name long, proof long, copies int, text_key long, n_bytes int, place long")
    same = Window.partitionBy("name", "proof")
    return (found.withColumn("copies", F.sum("copies").over(same)).filter("copies > 1")
            .groupBy("text_key", "n_bytes").agg(F.collect_set("place").alias("windows")))


def _strip_rows(part: TextSlice, width: int, keep_text: bool) -> pa.RecordBatch:
    kept, n_words, n_removed = [], [], []
    windows = part.rows.column("windows").to_pylist() if "windows" in part.rows.schema.names else repeat(None)
    for text, places in zip(part.texts(), windows):
        words = text.split()
        n_words.append(len(words))
        if places:
            first, span = np.divmod(np.array(places), 1 << 32)
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + span + width - 1, -1)
            covered = np.cumsum(edge[:-1]) > 0
            words = [w for w, gone in zip(words, covered.tolist()) if not gone]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    columns = {"doc_id": part.rows.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
               "n_removed": pa.array(n_removed, pa.int64()),
               "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept])}
    if keep_text:
        columns["kept_text"] = pa.array([t.decode() for t in kept], pa.string())
    return pa.RecordBatch.from_pydict(columns)


def remove_repeats(docs: DataFrame, width: int = 35, keep_text: bool = True) -> DataFrame:
    """Every document without its repeated passages.

    Returns one row per input row: doc_id, n_words, n_removed, kept_sha256 (of
    the kept words joined by single spaces) and, with ``keep_text``, kept_text.
    Other columns are dropped.  Words are separated by ASCII white space and
    compared as they are.  A null or empty text has no words; a text shorter
    than ``width`` words loses none; of exact copies, all lose all windows.
    """
    windows = materialize(repeated_windows(docs, width), "repeated_windows")
    keys = docs.sparkSession.sparkContext.broadcast(name_bitmap(windows.select(F.col("text_key").alias("name")), BITMAP_BITS))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes"))
    fields = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text

    def rows(part: TextSlice, listed: bool) -> pa.RecordBatch:
        found = in_bitmap(keys.value, part.rows.column("text_key").to_numpy().view(np.uint64))
        return part.rows.filter(pa.array(found == listed))

    def strip(part: TextSlice) -> pa.RecordBatch:
        return _strip_rows(part, width, keep_text)

    def strip_whole(part: TextSlice) -> pa.RecordBatch | None:
        return next((strip(kept) for kept in cut(rows(part, listed=False), limit=len(part.data) + 1)), None)

    # Only texts that may have repeats are shuffled to meet their windows.
    listed = map_slices(keyed, lambda part: rows(part, listed=True), keyed.schema)
    joined = listed.join(windows, ["text_key", "n_bytes"], "left").select("doc_id", "text", "windows")
    return map_slices(keyed, strip_whole, fields).unionByName(map_slices(joined, strip, fields))
