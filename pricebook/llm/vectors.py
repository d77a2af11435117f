"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first.
Similar vectors share most of them.  Every pair of a vector's pivots, or every
single one, names an inverted list, and the cosine of vectors that meet in a
list is checked in double precision.  How many pivots are needed depends on the
vectors, so the links of some are searched among all, and the cheapest index
that finds nearly all of these is used.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.components import connected_components
from pricebook.llm.groups import into_cells, join_labels, map_cells
from pricebook.sources import materialize

#: Vectors from which the pivots are chosen, and the most pivots chosen.
PIVOT_SAMPLE = 4096
PIVOTS = 128
#: Nearest pivots that describe a vector, and how many of them two vectors share when they meet; cheapest first.
INDEXES = ((5, 2), (3, 1), (5, 1), (8, 1))
#: The index in which all vectors meet.
ALL_MEET = (0, 0)
#: Vectors whose links are searched among all, and the share of links that an index must find.
PROBES = 512
LEAST_RECALL = 0.97
#: Vectors of a list that are compared in one piece.
LIST_ROWS = 1 << 13
_ROWS = 1 << 9


def choose_pivots(sample: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Unit vectors of ``sample``, each as far as possible from those before it.

    Pivots close to each other would order their neighbourhood at random, so a
    dense group of vectors gets one of them.
    """
    nearest = sample @ sample[0]
    chosen = [0]
    while len(chosen) < min(most, len(sample)):
        far = int(np.argmin(nearest))
        if nearest[far] > 0.9:
            break
        chosen.append(far)
        nearest = np.maximum(nearest, sample @ sample[far])
    return sample[chosen]


def _unit(column: pa.Array | pa.ChunkedArray, size: int | None = None) -> np.ndarray:
    """Unit vectors in double precision, cut or filled with zeros to ``size`` values."""
    lists = column.to_pylist()
    size = size or max(map(len, lists))
    out = np.zeros((len(lists), size))
    for k, values in enumerate(lists):
        out[k, :len(values)] = values[:size]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _nearest(units: np.ndarray, pivots: np.ndarray, most: int) -> np.ndarray:
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :most].astype(np.int32)


def _nearest_pivots(table: pa.RecordBatch, pivots: np.ndarray, most: int) -> pa.RecordBatch:
    nearest = _nearest(_unit(table.column("vector"), pivots.shape[1]), pivots, most)
    return table.append_column("pivots", pa.array(list(nearest), pa.list_(pa.int32())))


def _members(nearest: np.ndarray, most: int) -> np.ndarray:
    """One row per vector, with 1 for each of its ``most`` nearest pivots."""
    out = np.zeros((len(nearest), PIVOTS), np.float32)
    np.put_along_axis(out, nearest[:, :most], 1, axis=1)
    return out


def _probe(table: pa.RecordBatch, probes: pa.Table, pivots: np.ndarray, indexes: list[tuple[int, int]],
           cosine: float) -> pa.RecordBatch:
    """Links of every probe with the vectors of ``table``, and how many of them each index finds."""
    most = max(k for k, _ in indexes)
    ours, theirs = (_unit(t["vector"], pivots.shape[1]) for t in (probes, table))
    near_ours, near_theirs = _nearest(ours, pivots, most), _nearest(theirs, pivots, most)
    members = [_members(near_ours, k).T for k, _ in indexes]
    size, node = (np.array(probes[c].to_pylist()) for c in ("size", "node"))
    links, found = np.zeros(len(ours), np.int64), np.zeros((len(indexes), len(ours)), np.int64)
    for at in range(0, len(theirs), _ROWS):
        rows = slice(at, at + _ROWS)
        linked = (theirs[rows] @ ours.T >= cosine) & (table["size"].to_numpy()[rows, None] == size) \
            & (table["node"].to_numpy()[rows, None] != node)
        links += linked.sum(axis=0)
        for i, (k, shared) in enumerate(indexes):
            found[i] += (linked & (_members(near_theirs[rows], k) @ members[i] >= shared)).sum(axis=0)
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_pydict({
        "probe": pa.array(np.tile(some, len(indexes))), "index": pa.array(np.repeat(np.arange(len(indexes)), len(some))),
        "links": pa.array(np.tile(links[some], len(indexes))), "found": pa.array(found[:, some].ravel())})


def choose_index(nodes: DataFrame, probes: pa.Table, pivots: np.ndarray, cosine: float) -> tuple[int, int]:
    """The cheapest index that finds the links of ``probes``, both of all together and of each on average.

    With few pivots, an index would compare more than all pairs of vectors.
    """
    indexes = [(k, shared) for k, shared in INDEXES if comb(k, shared) ** 2 < comb(len(pivots), shared)]
    if not indexes:
        return ALL_MEET
    shared = nodes.sparkSession.sparkContext.broadcast((probes, pivots))
    counts = nodes.select("node", "vector", "size").mapInArrow(
        lambda batches: (_probe(b, *shared.value, indexes, cosine) for b in batches if b.num_rows),
        "probe long, index long, links long, found long")
    per_probe = counts.groupBy("index", "probe").agg(F.sum("links").alias("links"), F.sum("found").alias("found"))
    recall = {r["index"]: r["recall"] for r in per_probe.groupBy("index").agg(F.least(
        F.sum("found") / F.sum("links"), F.avg(F.col("found") / F.col("links"))).alias("recall")).collect()}
    return next((index for i, index in enumerate(indexes) if recall.get(i, 1.0) >= LEAST_RECALL), ALL_MEET)


def _compare(table: pa.Table, cosine: float) -> pa.RecordBatch:
    """Links of every vector found in a cell: how many vectors, and the first row of its local group."""
    cell, part, node = (table[c].to_numpy() for c in ("cell", "part", "node"))
    weight, size = table["n"].to_numpy(), table["size"].to_numpy()
    pivots = np.array(table["pivots"].to_pylist(), np.int64)
    bucket, inside = table["bucket"].to_numpy(), table["low"].to_numpy() == table["high"].to_numpy()
    # A pair may meet in several lists; that of its lowest shared pivots counts it.
    low, high = np.divmod(bucket[:, None], PIVOTS)
    earlier = (pivots < high) & (pivots != low)
    marks = [np.bitwise_or.reduce(np.where(earlier & (pivots >> 6 == k), np.left_shift(np.int64(1), pivots & 63), 0), axis=1)
             for k in range(PIVOTS >> 6)]
    units = _unit(table["vector"])
    linked, label = np.zeros(len(cell), np.int64), np.arange(len(cell))
    edges = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
    for low, high in zip(edges, edges[1:]):
        for at in range(low, high, _ROWS):
            a, b = np.nonzero(units[at:min(at + _ROWS, high)] @ units[at:high].T >= cosine)
            a, b = a + at, b + at
            keep = (a < b) & (size[a] == size[b]) & (inside[a] == (part[a] == part[b]))
            a, b = a[keep], b[keep]
            for mark in marks:
                home = (mark[a] & mark[b]) == 0
                a, b = a[home], b[home]
            np.add.at(linked, a, weight[b])
            np.add.at(linked, b, weight[a])
            join_labels(label, a, b)
    some = linked > 0
    return pa.RecordBatch.from_pydict({"node": pa.array(node[some]), "linked": pa.array(linked[some]),
                                       "root": pa.array(node[label[some]])})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    ``vectors`` has vec_id and embedding; labels and other columns are not
    used.  Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id that links lead to) and kept
    (vec_id is component_id).  A vector that is null, empty or all zeros, or
    that has null or non-finite values, has no links.  Vectors of different
    length have none with each other.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    usable = F.col("embedding").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = keyed.filter("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least"), F.first("embedding").alias("vector"))
    nodes = materialize(nodes.withColumn("size", F.size("vector")), "vector_classes")
    sample = nodes.select("node", "vector", "size").orderBy(F.xxhash64("node")).limit(PIVOT_SAMPLE).toArrow()
    chosen = choose_pivots(_unit(sample["vector"])) if sample.num_rows else np.zeros((0, 1))
    nearest, shared = choose_index(nodes, sample.slice(0, PROBES), chosen, cosine)
    pivots = spark.sparkContext.broadcast(chosen)

    described = nodes.mapInArrow(lambda batches: (_nearest_pivots(b, pivots.value, nearest) for b in batches if b.num_rows),
                                 "node long, n long, least long, vector array<float>, size int, pivots array<int>")
    described = materialize(described.drop("least"), "described_vectors")
    ordered = F.sort_array("pivots")
    if shared == 2:
        lists = F.flatten(F.transform(ordered, lambda x, i: F.transform(
            F.slice(ordered, i + 2, F.lit(nearest)), lambda y: (x * PIVOTS + y).cast("long"))))
    elif shared == 1:
        lists = F.transform(ordered, lambda x: (x * PIVOTS + x).cast("long"))
    else:
        lists = F.array(F.lit(0).cast("long"))
    listed = described.withColumn("bucket", F.explode(lists))
    cells = into_cells(listed, listed.select("bucket"), "node", LIST_ROWS)
    found = materialize(map_cells(cells, lambda table: _compare(table, cosine), "node long, linked long, root long"),
                        "vector_links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "root")
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    placed = nodes.select("node", "n", "least").join(linked, "node", "left").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    labelled = placed.join(least, "root").select(
        "node", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "node").join(labelled, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
