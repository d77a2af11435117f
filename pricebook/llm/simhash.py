"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint sums up the hashes of a text's word shingles in 64 bits, so that
near copies differ in few bits.  Fingerprints are sharded so that any two
within the allowed distance share a shard, and every shard is searched with a
BK-tree: a child hangs below its parent by their distance, and a search follows
only the edges within the radius.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.components import connected_components
from pricebook.llm.groups import CELL, into_cells, join_labels, map_cells
from pricebook.llm.text_slices import TextSlice, map_slices
from pricebook.sources import materialize

#: Seed of the shingle hash.
SEED = 42
#: Fingerprints of one shard that are searched at once.
SHARD_ROWS = 1 << 15
_QUERIES = 1 << 12


def _fingerprints(part: TextSlice, shingle: int) -> pa.RecordBatch:
    hashes, counts = [], []
    for text in part.texts():
        words = text.lower().split()
        if len(words) <= shingle:
            pieces = [b" ".join(words)] if words else []
        else:
            pieces = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        found = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64)
        hashes.append(found)
        counts.append(len(found))
    n = np.array(counts)
    prints = np.zeros(len(n), np.uint64)
    if n.any():
        bits = np.unpackbits(np.concatenate(hashes).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = np.flatnonzero(n)
        first = np.append(0, np.cumsum(n[some])[:-1])
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        prints[some] = np.packbits(2 * ones > n[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return part.rows.drop_columns(["text"]).append_column("print", pa.array(prints.view(np.int64)))


def simhash(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, row_key, print) for every row; row_key is a hash of doc_id and text.

    Words are separated by ASCII white space, with A-Z in lower case.  A bit is
    set if it is set in over half of the shingle hashes.  A text with fewer
    words than a shingle is one shingle; without words the fingerprint is 0.
    """
    keyed = docs.select("doc_id", _row_key(), "text")
    return map_slices(keyed, lambda part: _fingerprints(part, shingle), "doc_id long, row_key long, print long")


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row_key")


def block_keys(column, distance: int):
    """Shard numbers of a fingerprint.

    The 64 bits are cut into ``distance + 2`` blocks.  Two fingerprints within
    ``distance`` bits agree in two blocks at least; each pair of blocks with
    its values is a shard.
    """
    blocks = distance + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]

    def value(k: int):
        return F.shiftrightunsigned(column, edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))

    shards = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        both = F.shiftleft(value(i), edges[j + 1] - edges[j]) + value(j)
        shards.append(both * F.lit(blocks * (blocks - 1) // 2) + F.lit(number))
    return F.array(*shards)


class BKForest:
    """One BK-tree for each cell; rows come sorted by cell, and equal values of a cell once."""

    def __init__(self, cell: np.ndarray, value: np.ndarray):
        self.value = value
        rows = np.arange(len(value))
        self.root = np.maximum.accumulate(np.where(np.append(True, cell[1:] != cell[:-1]), rows, 0))
        at = self.root.copy()
        active = rows[at != rows]
        keys, children = [], []
        while len(active):
            distance = np.bitwise_count(value[active] ^ value[at[active]]).astype(np.int64)
            key, first, group = np.unique(at[active] * 65 + distance, return_index=True, return_inverse=True)
            keys.append(key)
            children.append(active[first])
            at[active] = active[first][group]
            active = active[at[active] != active]
        key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(key)
        self.edge = key[order]
        self.child = (np.concatenate(children) if children else key)[order]

    def within(self, queries: np.ndarray, radius: int):
        """Pairs (query row, found row) at most ``radius`` bits apart, level by level."""
        node = self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.value[queries] ^ self.value[node]).astype(np.int64)
            near = distance <= radius
            yield queries[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            queries, node = np.repeat(queries, n), self.child[np.repeat(low, n) + step]


def _local_links(table: pa.Table, distance: int) -> pa.RecordBatch | None:
    """A link from every fingerprint to the first of its local group, if it isn't that itself."""
    cell, prints = table["cell"].to_numpy(), table["print"].to_numpy()
    alone = np.append(True, cell[1:] != cell[:-1]) & np.append(cell[1:] != cell[:-1], True)
    cell, prints = cell[~alone], prints[~alone]
    if not len(cell):
        return None
    forest, label = BKForest(cell, prints.view(np.uint64)), np.arange(len(cell))
    for at in range(0, len(cell), _QUERIES):
        for a, b in forest.within(np.arange(at, min(at + _QUERIES, len(cell))), distance):
            join_labels(label, a, b)
    linked = label != np.arange(len(label))
    return pa.RecordBatch.from_pydict({"a": pa.array(prints[linked]), "b": pa.array(prints[label[linked]])})


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """(print, root, first): every fingerprint with its group and the group's first row.

    ``first`` has the smallest doc_id and the row_key of a row; rows without
    doc_id come last.  Equal fingerprints are one node, however many rows have
    them.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    nodes = prints.groupBy("print").agg(F.min(row).alias("first"))
    sharded = nodes.select("print", F.explode(block_keys(F.col("print"), distance)).alias("bucket"))
    cells = into_cells(sharded, sharded, "print", SHARD_ROWS).select(*CELL, "print")
    links = map_cells(cells, lambda table: _local_links(table, distance), "a long, b long")
    roots = connected_components(links).toDF("print", "root")
    placed = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    return placed.drop("first").join(placed.groupBy("root").agg(F.min("first").alias("first")), "root")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by ``distance`` bits or fewer.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links lead to.  Texts without words
    share fingerprint 0.  component_id is null only if no row of the group has
    a doc_id.
    """
    prints = materialize(simhash(docs, shingle), "fingerprints")
    return prints.join(_groups(prints, distance), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The row with the smallest doc_id stays, and only one of rows that are
    repeated with doc_id and text.  Texts are shuffled only if the keys of the
    rows to drop are too many to broadcast.
    """
    prints = materialize(simhash(docs, shingle), "fingerprints")
    rows = prints.groupBy("print", "row_key").count()
    judged = materialize(rows.join(_groups(prints, distance), "print").select(
        F.col("row_key").alias("_key"), (F.col("first.row_key") == F.col("row_key")).alias("_first"), "count"), "judged_rows")
    own_key = F.xxhash64(docs["doc_id"], docs["text"])
    # Stored tables have a known size, by which Spark chooses the join.
    gone = materialize(judged.filter("NOT _first OR count > 1").select("_key"), "dropped_rows")
    kept = docs.join(gone, own_key == F.col("_key"), "left_anti")
    repeated = materialize(judged.filter("_first AND count > 1").select("_key"), "repeated_rows")
    if repeated.isEmpty():
        return kept
    same = Window.partitionBy("_key").orderBy("_key")
    once = docs.join(repeated, own_key == F.col("_key")).withColumn("_copy", F.row_number().over(same)).filter("_copy = 1")
    return kept.unionByName(once.select(*(docs[c] for c in docs.columns)))
