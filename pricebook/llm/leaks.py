"""Benchmark items that leaked into a corpus, also with other numbers and names.

Texts become templates: numbers, names and units after a number turn into
placeholders.  Windows of a few template words are matched between documents
and items.  Where a document may hold a copy, the values behind the placeholders
must then correspond: each value of the item to one value of that place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.bitmap import in_bitmap, name_bitmap
from pricebook.llm.text_slices import TextSlice, Words, find_words, map_slices, name_pair, name_words
from pricebook.sources import materialize

#: Words that name a unit when they follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd mi mile miles mg g kg t lb lbs oz ml cl l s sec second seconds min "
         "minute minutes h hour hours day days week weeks month months year years usd eur gbp dollar dollars euro euros "
         "cent cents percent").split()
BITMAP_BITS = 24

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_SEPARATOR = (_BYTES < 128) & ~_DIGIT & ~_UPPER & ~((_BYTES >= 97) & (_BYTES <= 122))
_SENTENCE_END = np.isin(_BYTES, list(b".!?:\n"))
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def lower_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with A-Z and accented Latin capitals in lower case, and where capitals were."""
    upper = _UPPER[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    upper_at = upper.copy()
    upper_at[:-1] |= accented[1:]
    return data + np.uint8(32) * (upper | accented), upper_at


def _name_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return name_words(data, Words(np.array([0]), np.array([len(data)]), np.array([0]), np.array([0, 1])))[0]


_UNIT_NAMES = np.array([_name_of(u) for u in UNITS], np.uint64)


def _inside(marks: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(marks))
    return total[stop] - total[start]


def _join(codes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Names of the windows that start at ``at``."""
    out = codes[at]
    for k in range(1, width):
        out = name_pair(out, codes[at + k])
    return out


def template_windows(part: TextSlice, width: int):
    """Words, and the place, name and placeholders of every window of ``width`` template words.

    A window with fewer than three plain words would match too much, so it
    keeps its values.  A capitalised word that opens a sentence may be a name or
    not, so windows with one come twice: as a plain word and as a placeholder.
    Returns the words and their names, the first word of each window, its name,
    whether it is of the second kind, which words are placeholders, and which
    may be names that open a sentence.
    """
    data, upper = lower_case(part.data)
    words = find_words(TextSlice(part.rows, data, part.bounds), _SEPARATOR)
    value = name_words(data, words)
    if len(value) < width:
        none = np.zeros(len(value), bool)
        return words, value, np.zeros(0, np.int64), value[:0], none[:0], none, none
    length = words.stop - words.start
    number = _inside(_DIGIT[data], words.start, words.stop) == length
    previous = np.append(0, words.stop[:-1])
    opens = (_inside(_SENTENCE_END[data], np.minimum(previous, words.start), words.start) > 0)
    opens[words.first[:-1][words.first[:-1] < len(value)]] = True
    capital = upper[words.start] & (_inside(upper, words.start, words.stop) == 1) & (length > 1)
    name, opening = capital & ~opens, capital & opens
    unit = np.append(False, number[:-1]) & ~opens & np.isin(value, _UNIT_NAMES)
    slot = number | name | unit
    template = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, value)))
    at = np.flatnonzero(words.row[:len(value) - width + 1] == words.row[width - 1:])
    slots, openings = np.append(0, np.cumsum(slot)), np.append(0, np.cumsum(opening))
    n_plain, n_opening = width - (slots[at + width] - slots[at]), openings[at + width] - openings[at]
    least = min(3, width)
    again = at[(n_opening > 0) & (n_plain - n_opening >= least)]
    once = np.where(n_plain >= least, _join(template, at, width), _join(value, at, width))
    second = _join(np.where(opening, _NAME, template), again, width)
    return (words, value, np.append(at, again), np.append(once, second),
            np.repeat([False, True], [len(at), len(again)]), slot, opening)


def _short_windows(part: TextSlice, words: Words, value: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and names of all windows of ``size`` words, as they are.

    One or two words count only where they are a sentence or line of their own.
    """
    at = np.flatnonzero(words.row[:max(len(value) - size + 1, 0)] == words.row[size - 1:])
    if size < 3 and len(at):
        ends = np.append(0, np.cumsum(_SENTENCE_END[part.data]))
        last, row = at + size - 1, words.row[at]
        before = np.where(at > words.first[row], words.stop[at - 1], words.start[at])
        after = np.where(last + 1 < words.first[row + 1], words.start[np.minimum(last + 1, len(value) - 1)], words.stop[last])
        opens = (at == words.first[row]) | (ends[words.start[at]] > ends[before])
        closes = (last + 1 == words.first[row + 1]) | (ends[after] > ends[words.stop[last]])
        at = at[opens & closes]
    return at, _join(value, at, size)


def _windows(part: TextSlice, width: int, key: str, short: list[int] | range, bitmap: np.ndarray | None = None) -> pa.RecordBatch | None:
    """Windows of ``width`` words, and of the sizes ``short``; without a bitmap, the latter are of texts of that size."""
    words, value, at, name, second, slot, opening = template_windows(part, width)
    stop = at + width
    for size in short:
        more, more_name = _short_windows(part, words, value, size)
        if bitmap is None:
            whole = np.diff(words.first)[words.row[more]] == size
            more, more_name = more[whole], more_name[whole]
        at, name, second = np.append(at, more), np.append(name, more_name), np.append(second, np.zeros(len(more), bool))
        stop = np.append(stop, more)  # word for word, so without values to compare
    if bitmap is not None:
        keep = in_bitmap(bitmap, name)
        at, name, second, stop = at[keep], name[keep], second[keep], stop[keep]
    if not len(at):
        return None
    row = words.row[at]
    either = slot | opening
    spans = list(zip(at.tolist(), stop.tolist(), second.tolist()))
    marks = [(either if twice else slot)[a:b] for a, b, twice in spans]
    values = [value[a:b][m].view(np.int64) for (a, b, _), m in zip(spans, marks)]
    openers = [(opening[a:b] & twice)[m] for (a, b, twice), m in zip(spans, marks)]
    columns = {c: part.rows.column(c).take(pa.array(row)) for c in key.split()}
    return pa.RecordBatch.from_pydict(columns | {
        "name": pa.array(name.view(np.int64)), "position": pa.array((at - words.first[row]).astype(np.int32)),
        "n_words": pa.array(np.diff(words.first)[row].astype(np.int32)),
        "slots": pa.array(values, pa.list_(pa.int64())), "openers": pa.array(openers, pa.list_(pa.bool_()))})


class Window(NamedTuple):
    """Position of a window in its text, the values behind its placeholders, and which of them open a sentence."""

    position: int
    slots: list[int]
    openers: list[bool]


def _compared(chosen: list[tuple[Window, Window]], width: int, n_words: int) -> tuple[float, float, set]:
    """Share of the item's words covered, share of agreeing value pairs, and these pairs.

    ``chosen`` has windows of the item, each with one of the document.  An equal
    word that opens a sentence in both says nothing, unless it is paired with
    another word too.
    """
    covered = {word for ours, _ in chosen for word in range(ours.position, min(ours.position + width, n_words))}
    pairs, same = set(), set()
    for ours, theirs in chosen:
        for a, b, *opener in zip(ours.slots, theirs.slots, ours.openers, theirs.openers):
            (same if a == b and all(opener) else pairs).add((a, b))
    values = {a for a, _ in pairs}
    pairs |= {pair for pair in same if pair[0] in values}
    return len(covered) / n_words, len(values) / len(pairs) if pairs else 1.0, pairs


def _places(spots: list[dict], seen: list[dict], n_words: int) -> Iterator[list[tuple[Window, Window]]]:
    """Windows of an item and a document that may form a copy, for each place where one may start.

    The places with most matching windows come first.  There, every window of
    the item meets the one match nearest to where it should be, up to the
    item's length away, so words may be added, left out or moved.  At last, all
    windows of the document count together, for an item that is spread over it.
    """
    matches = defaultdict(list)
    for w in sorted(seen, key=itemgetter("position")):
        matches[w["name"]].append(Window(w["position"], w["slots"], w["openers"]))
    own = [(Window(**spot), matches[s["name"]]) for s in spots for spot in s["spots"]]
    own.sort(key=lambda o: any(o[0].openers))
    votes = Counter()
    for ours, found in own:
        for theirs in found:
            votes[theirs.position - ours.position] += 1 + (theirs.slots == ours.slots)
    for start, _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
        nearest = {}
        for ours, found in own:
            due = start + ours.position
            k = bisect_left(found, due, key=itemgetter(0))
            theirs = min(found[max(k - 1, 0):k + 1], key=lambda f: abs(f.position - due))
            away = abs(theirs.position - due)
            if away <= n_words and (ours.position not in nearest or away < nearest[ours.position][0]):
                nearest[ours.position] = away, ours, theirs
        yield [(ours, theirs) for _, ours, theirs in nearest.values()]
    yield [(ours, theirs) for ours, found in own if not any(ours.openers)
           for theirs in {tuple(f.slots): f for f in found if not any(f.openers)}.values()]


def _confirm(table: pa.RecordBatch, width: int, share: float) -> pa.RecordBatch:
    """The rows whose item has a copy in the document, with the figures of the first such place."""
    rows, figures = [], []
    for k, row in enumerate(table.select(["n_words", "spots", "seen"]).to_pylist()):
        for chosen in _places(row["spots"], row["seen"], row["n_words"]):
            covered, agreeing, pairs = _compared(chosen, width, row["n_words"])
            if covered >= share and agreeing >= share:
                rows.append(k)
                figures.append((covered, len(pairs), any(ours != theirs for ours, theirs in pairs)))
                break
    kept = table.select(["doc_id", "text_key", "item_id"]).take(pa.array(rows, pa.int64()))
    for k, (name, kind) in enumerate((("covered", pa.float64()), ("n_slots", pa.int32()), ("reworded", pa.bool_()))):
        kept = kept.append_column(name, pa.array([f[k] for f in figures], kind))
    return kept


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item.

    An item has leaked into a document if, in one place, matching windows of
    ``width`` words cover at least ``share`` of its words, and at least
    ``share`` of the value pairs behind placeholders agree with each other.
    Returns one row for each document and item found: doc_id, text_key (hash of
    the text), item_id, covered (share of the item's words), n_slots (values
    compared) and reworded (some value differs).  Items with fewer than
    ``width`` words are found only word for word, and those of one or two words
    only as a sentence or line of their own.  Texts without words match nothing.
    """
    columns = "name long, position int, n_words int, slots array<long>, openers array<boolean>"
    items = map_slices(benchmark.select("item_id", "text"), lambda part: _windows(part, width, "item_id", range(1, width)),
                       f"item_id long, {columns}").dropDuplicates(["item_id", "name", "position"])
    short = [r["n_words"] for r in items.filter(F.col("n_words") < width).select("n_words").distinct().collect()]
    bitmap = docs.sparkSession.sparkContext.broadcast(name_bitmap(items.select("name"), BITMAP_BITS))
    texts = docs.filter("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = map_slices(texts, lambda part: _windows(part, width, "doc_id text_key", short, bitmap.value),
                       f"doc_id long, text_key long, {columns}").drop("n_words")
    spots = items.groupBy("item_id", "name").agg(
        F.first("n_words").alias("n_words"), F.collect_list(F.struct("position", "slots", "openers")).alias("spots"))
    matched = found.join(spots, "name").groupBy("doc_id", "text_key", "item_id").agg(
        F.first("n_words").alias("n_words"), F.collect_set(F.struct("name", "spots")).alias("spots"),
        F.collect_set(F.struct("name", "position", "slots", "openers")).alias("seen"))
    positions = F.flatten(F.transform("spots", lambda s: s["spots"]["position"]))
    covered = F.size(F.array_distinct(F.flatten(F.transform(positions, lambda p: F.sequence(p, p + width - 1)))))
    return matched.filter(covered / F.col("n_words") >= share).mapInArrow(
        lambda batches: (_confirm(b, width, share) for b in batches),
        "doc_id long, text_key long, item_id long, covered double, n_slots int, reworded boolean")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = find_leaks(docs, benchmark, width, share).select(F.col("text_key").alias("_leaked")).distinct()
    # A stored table has a known size, so Spark broadcasts it where it is small and leaves the texts in place.
    leaked = materialize(leaked, "leaked_texts")
    return docs.join(leaked, F.xxhash64(docs["text"]) == F.col("_leaked"), "left_anti")
