"""Comparison of all rows that share a key, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A cell is a bucket and the numbers of the two parts of it that meet there.
CELL = ("bucket", "low", "high")


def into_cells(rows: DataFrame, sizes_from: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Deal the rows of every ``bucket`` into cells in which all pairs of them meet.

    A bucket of up to ``limit`` rows is one cell.  A larger one is split into
    parts by a hash of ``id_column``, and every two parts share a cell, so a
    task holds two parts at most.  Adds ``part`` and the cell's ``low`` and
    ``high`` part; rows of one part meet in several cells, of which the one
    where both are equal counts.
    ``sizes_from`` has the bucket column of the same rows.
    """
    large = sizes_from.groupBy("bucket").count().filter(F.col("count") > limit).select(
        "bucket", F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    dealt = rows.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64(id_column), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")


def _cell_numbers(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Sorted rows numbered by cell, from 0 on."""
    steps = np.zeros(rows.num_rows, bool)
    for column in CELL:
        value = rows[column].to_numpy()
        steps[1:] |= value[1:] != value[:-1]
    return np.cumsum(steps)


def map_cells(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to tables that hold whole cells, with a sorted number ``cell`` for each."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = _cell_numbers(batch)
            cut = int(np.searchsorted(cells, cells[-1]))
            if held and (cut or any(held[-1].column(c)[-1] != batch.column(c)[0] for c in CELL)):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
            held.append(batch.slice(cut))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        for table in whole(batches):
            out = work(table.append_column("cell", pa.array(_cell_numbers(table))))
            if out is not None:
                yield out

    return rows.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(run, schema)


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows one label: ``label`` points every row to an earlier row of its group, or itself."""
    while len(a):
        one, two = label[a], label[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        low = np.minimum(one, two)
        np.minimum.at(label, one, low)
        np.minimum.at(label, two, low)
        while (label != (up := label[label])).any():
            label[:] = up
