"""Repeated passages, near-duplicate documents and vectors equal a comparison of everything with everything."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pricebook.llm import groups, repeats, simhash, vectors
from pricebook.llm.repeats import remove_repeats
from pricebook.llm.text_slices import cut, find_words, name_words
from tests.llm.made_texts import SCHEMA, made_rows


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for a, b in links:
        one, two = label[a], label[b]
        if one != two:
            label = [min(one, two) if k in (one, two) else k for k in label]
    return label


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(5)


@pytest.mark.parametrize("batch", [10000, 2])
def test_repeated_windows_are_removed(spark, docs, batch):
    width, rows = 35, made_rows()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    texts = [(r[1] or "").encode().split() for r in rows]
    starts = Counter(tuple(t[i:i + width]) for t in texts for i in range(len(t) - width + 1))
    expected = []
    for row, words in zip(rows, texts):
        gone = {k for i in range(len(words) - width + 1) if starts[tuple(words[i:i + width])] > 1 for k in range(i, i + width)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((row[0], len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    try:
        assert Counter(map(tuple, remove_repeats(docs, width).collect())) == Counter(expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("words, width", [(1, 5), (2, 5), (2, 35), (3, 35), (30, 5)])
def test_windows_have_equal_names_for_equal_words_only(words, width):
    draw = random.Random(words * width)
    texts = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyzäöüß"[:words], k=draw.randint(0, 200))) for _ in range(12)]
    texts += [f"{t} x {texts[0]}" for t in texts[:5]]
    part = next(cut(pa.RecordBatch.from_pydict({"text": texts})))
    found = find_words(part)
    symbol, _, rounds = repeats._compress(name_words(part.data, found), found)
    at = [i for a, b in zip(found.first, found.first[1:]) for i in range(a, b - width + 1)]
    names = repeats._name_windows(symbol, rounds, np.array(at), width)
    every = " ".join(texts).split()
    windows = [tuple(every[i:i + width]) for i in at]
    assert len(set(windows)) == len(set(names[0].tolist())) == len(set(names[1].tolist())) == len(
        set(zip(windows, *names.tolist())))


def test_a_task_reports_a_common_window_twice_at_most():
    reported = repeats.Reported()
    names = np.array([[5 << 50, 9 << 50], [1, 2]], np.uint64)
    before = [reported.add(names, np.array(copies)).tolist() for copies in ([1, 2], [1, 1], [2, 1])]
    assert before == [[0, 0], [1, 2], [2, 2]]
    assert reported.add(names + np.uint64(1), np.array([1, 1])).tolist() == [0, 0]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("limit", [simhash.SHARD_ROWS, 2])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, limit):
    monkeypatch.setattr(simhash, "SHARD_ROWS", limit)
    rows = made_rows()
    prints = [fingerprint(r[1]) for r in rows]
    label = components(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    least = {k: min((r[0] for r, m in zip(rows, label) if m == k and r[0] is not None), default=None) for k in label}
    expected = Counter((r[0], f"{p:016x}", least[k]) for r, p, k in zip(rows, prints, label))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_tree_search_finds_all_within_the_radius():
    draw = np.random.default_rng(1)
    value = np.unique(draw.integers(0, 1 << 12, 400, dtype=np.uint64))
    cell = np.sort(draw.integers(0, 3, len(value)))
    forest = simhash.BKForest(cell, value)
    found = {(a, b) for one, two in forest.within(np.arange(len(value)), 3) for a, b in zip(one.tolist(), two.tolist())}
    near = (np.bitwise_count(value[:, None] ^ value) <= 3) & (cell[:, None] == cell)
    assert found == set(zip(*(k.tolist() for k in np.nonzero(near))))


@pytest.mark.parametrize("limit", [vectors.LIST_ROWS, 40])
def test_vectors_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(vectors, "LIST_ROWS", limit)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    made = np.concatenate([centres[k % 12] + draw.normal(0, 0.12, (1, 16)) for k in range(240)] + [draw.normal(size=(300, 16))])
    values = [v.astype(np.float32).tolist() for v in made]
    values += [values[0]] * 5 + [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>")
    usable = [i for i, v in enumerate(values) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([values[i] for i in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    expected = dict.fromkeys(range(len(values)), 0) | dict(zip(usable, near.sum(axis=1).tolist()))
    expected |= {len(values) - 2: 1, len(values) - 1: 1}
    rows = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert len(rows) == len(values) and all(rows[i].n_links <= n for i, n in expected.items())
    assert sum(r.n_links for r in rows.values()) >= 0.95 * sum(expected.values())
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in rows.values())


def test_two_close_vectors_are_linked(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.2])], "vec_id long, embedding array<float>")
    rows = {tuple(r) for r in vectors.near_duplicate_vectors(table).collect()}
    assert rows == {(1, 1, 1, True), (2, 1, 1, False)}


@pytest.mark.parametrize("spread", [0.05, 0.035])
def test_vectors_with_a_common_direction_are_linked(spark, spread):
    draw = np.random.default_rng(3)
    made = (np.full(64, 0.125) + draw.normal(0, spread, (800, 64))).astype(np.float32)
    units = made / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    links = int((units @ units.T >= 0.9).sum()) - len(made)
    table = spark.createDataFrame(list(enumerate(made.tolist())), "vec_id long, embedding array<float>")
    found = sum(r.n_links for r in vectors.near_duplicate_vectors(table).collect())
    assert 0.95 * links <= found <= links and links > 0


def test_cells_of_many_parts_stay_apart(spark):
    cells = [(b, low, high) for b in (0, 1, 1 << 60) for low, high in ((0, 0), (0, 40000), (1, 7232), (1, 1 << 30))]
    rows = spark.createDataFrame([(*cell, k) for cell in cells for k in range(3)], "bucket long, low int, high int, node int")

    def sizes(table):
        cell = np.unique(table["cell"].to_numpy(), return_counts=True)[1]
        return pa.RecordBatch.from_pydict({"n": pa.array(cell)})

    assert [r.n for r in groups.map_cells(rows, sizes, "n long").collect()] == [3] * len(cells)
    dealt = groups.into_cells(rows.select("node").distinct().withColumn("bucket", F.lit(7)), rows.select(F.lit(7).alias("bucket")), "node", 4)
    met = {(r.low, r.high) for r in dealt.collect()}
    assert all(low <= high < 9 for low, high in met)


def test_labels_join_linked_rows():
    label = np.arange(6)
    groups.join_labels(label, np.array([5, 3, 1]), np.array([3, 1, 4]))
    assert label.tolist() == [0, 1, 2, 1, 1, 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(none).isEmpty() and simhash.near_duplicates(none).isEmpty()
    assert simhash.drop_near_duplicates(none).isEmpty()
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
