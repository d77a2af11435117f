"""Groups of equal texts equal a plain grouping by the whole text."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pricebook.llm.copies import exact_copies
from tests.llm.made_texts import SCHEMA, made_rows


def plain(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_groups_equal_a_plain_grouping(spark):
    rows = made_rows() + [(900, "Ärger ABC", "x", None, "y"), (901, "Ärger abc", "x", None, "y"), (902, "ärger abc", "x", None, "y"),
                          (903, "a" * 70 + "b", "x", None, "y"), (904, "a" * 70 + "c", "x", None, "y")]
    ids = defaultdict(list)
    for row in rows:
        ids[plain(row[1])].append(row[0])
    found = exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), digests=True).collect()
    expected = [(r[0], max((i for i in ids[plain(r[1])] if i is not None), default=None), len(ids[plain(r[1])]),
                 hashlib.sha256(plain(r[1])).hexdigest()) for r in rows]
    key = str
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(expected, key=key)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(ids) and all(r.doc_id == r.keep_id for r in kept)


def test_only_texts_that_may_have_copies_are_hashed(spark):
    texts = ["same text", "Same Text", "other one", "a longer text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in exact_copies(docs).collect()}
    assert [found[i].text_sha256 is None for i in range(4)] == [False, False, True, True]
    assert [found[i].kept for i in range(4)] == [False, True, True, True] and found[3].keep_id == 3


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
