"""Later copies of texts, found with radix tries.

Prefixes that are just long enough to tell neighbouring texts apart cut all
texts, in the order of their bytes, into ranges of similar size.  The whole
texts of a range are inserted into one compressed trie, where each terminal
holds the smallest id, and a walk over the terminals flags the other rows.

Tasks that read documents keep a trie too.  They settle copies of what they
have read before, so a text goes to its range about once per task, however
many documents have it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebook.llm.text_slices import cut
from pricebook.sources import materialize

#: One text is sampled for about so many bytes, to place the ranges.
SAMPLE_STEP = 1 << 16
#: Most bytes of text in a range, and in the trie of a task that reads documents.
RANGE_BYTES = 1 << 25
HELD_BYTES = 1 << 25
#: Characters by which samples are dealt to tasks; a longer common beginning is told apart within the task.
HEAD = 64


class Node:
    """``edges`` leads from a first byte to (label, node); a terminal has ``least`` and the ``rows`` of its text."""

    __slots__ = ("edges", "least", "rows", "value")

    def __init__(self):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.least: int | None = None
        self.rows: list[int] = []
        self.value: int | None = None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``label`` stand in ``text`` at ``at``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Compressed trie of whole texts; ``size`` is the number of bytes in its labels."""

    def __init__(self):
        self.root, self.size = Node(), 0

    def insert(self, text: bytes) -> Node:
        """The terminal of ``text``."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                leaf = Node()
                node.edges[text[at]] = text[at:], leaf
                self.size += len(text) - at
                return leaf
            label, child = edge
            if not text.startswith(label, at):
                shared = _shared(label, text, at)
                middle = Node()
                middle.edges[label[shared]] = label[shared:], child
                node.edges[text[at]] = label[:shared], middle
                label, child = label[:shared], middle
            node, at = child, at + len(label)
        return node

    def terminals(self) -> Iterator[Node]:
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node.rows:
                yield node
            waiting.extend(child for _, child in node.edges.values())


def _first_difference(before: bytes, text: bytes) -> bytes:
    """The shortest prefix of ``text`` that comes after ``before``."""
    return text[:_shared(text, before, 0) + 1]


def _starts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Where ranges begin among the sorted samples of a task: at the first one and after ``most`` samples."""
    before, seen = None, 0
    for batch in batches:
        found = []
        for text in (t.encode() for t in batch.column("text").to_pylist()):
            if before is None:
                found.append(text.decode()[:HEAD].encode())
            elif seen >= most and text != before:
                found.append(_first_difference(before, text))
                seen = 0
            before, seen = text, seen + 1
        yield pa.RecordBatch.from_pydict({"start": pa.array(found, pa.binary())})


def text_ranges(docs: DataFrame) -> list[bytes]:
    """Sorted prefixes; each begins a range of RANGE_BYTES of text, or less so that every task has a few ranges."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = materialize(docs.select("text").filter(F.rand(7) * SAMPLE_STEP < F.octet_length("text")), "sampled_texts")
    most = min(RANGE_BYTES // SAMPLE_STEP, sample.count() // (4 * tasks) + 1)
    ordered = sample.repartitionByRange(tasks, F.substring("text", 1, HEAD)).sortWithinPartitions("text")
    return sorted(set(ordered.mapInArrow(lambda batches: _starts(batches, most), "start binary").toArrow()["start"].to_pylist()))


def _sent(batches: Iterator[pa.RecordBatch], starts: list[bytes], describe: Callable[[bytes], int]) -> Iterator[pa.RecordBatch]:
    """Every row with its range and description; rows that are known to be later copies go without their text."""
    trie, spread = TextTrie(), 0
    for batch in batches:
        for part in cut(batch):
            texts, where, values, later = part.texts(), [], [], []
            for k, (text, doc_id) in enumerate(zip(texts, part.rows.column("doc_id").to_pylist())):
                end = trie.insert(text)
                if end.value is None:
                    end.value = describe(text)
                values.append(end.value)
                known = doc_id is None or (end.least is not None and end.least < doc_id)
                later.append(known and doc_id is not None if known else None)
                if known:
                    texts[k] = None
                    spread += 1
                    where.append(spread % (len(starts) + 1))
                else:
                    end.least = doc_id
                    where.append(bisect_right(starts, text))
            slim = part.rows.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*slim.columns, pa.array(texts, pa.binary()), pa.array(where, pa.int32()), pa.array(values, pa.int32()),
                 pa.array(later, pa.bool_())],
                [*slim.schema.names, "text", "range", "value", "later_copy"])
            if trie.size > HELD_BYTES:
                trie = TextTrie()


def _judged(held: list[pa.RecordBatch], trie: TextTrie) -> Iterator[pa.RecordBatch]:
    """The rows of one range, all flagged."""
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    ids, later = rows["doc_id"].to_pylist(), rows["later_copy"].to_pylist()
    for end in trie.terminals():
        for row in end.rows:
            later[row] = ids[row] > end.least
    place = rows.schema.get_field_index("later_copy")
    yield from rows.set_column(place, "later_copy", pa.array(later, pa.bool_())).to_batches()


def _flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert the texts of each range, which come sorted by range, into a trie of its own."""
    trie, held, n, current = TextTrie(), [], 0, None
    for batch in batches:
        ranges = batch.column("range").to_numpy()
        edges = np.flatnonzero(np.diff(ranges)) + 1
        for low, high in zip([0, *edges], [*edges, len(ranges)]):
            if low == high:
                continue
            if ranges[low] != current:
                yield from _judged(held, trie)
                trie, held, n, current = TextTrie(), [], 0, ranges[low]
            piece = batch.slice(low, high - low)
            for text, doc_id in zip(piece.column("text").to_pylist(), piece.column("doc_id").to_pylist()):
                if text is not None:
                    end = trie.insert(text)
                    end.least = doc_id if end.least is None else min(end.least, doc_id)
                    end.rows.append(n)
                n += 1
            held.append(piece.drop_columns(["text", "range"]))
    yield from _judged(held, trie)


def mark_later_copies(docs: DataFrame, describe: Callable[[bytes], int]) -> DataFrame:
    """All columns of ``docs`` but the text, with ``value`` and ``later_copy``.

    ``later_copy`` says whether a row with a smaller doc_id has the same text,
    and ``value`` is what ``describe`` makes of the text.  A null text counts as
    an empty one.  Rows without doc_id are no copies and have none.  Repeated
    rows are judged alike.  Columns named value, later_copy or range are
    replaced.
    """
    docs = docs.drop("value", "later_copy", "range")
    slim = docs.drop("text").schema
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = docs.sparkSession.sparkContext.broadcast(text_ranges(docs))
    sent = docs.mapInArrow(lambda batches: _sent(batches, starts.value, describe),
                           StructType(slim.fields[:]).add("text", "binary").add("range", "integer")
                           .add("value", "integer").add("later_copy", "boolean"))
    dealt = sent.repartitionById(tasks, F.col("range") % tasks).sortWithinPartitions("range")
    return dealt.mapInArrow(_flagged, StructType(slim.fields[:]).add("value", "integer").add("later_copy", "boolean"))
