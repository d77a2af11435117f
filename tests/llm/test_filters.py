"""The filter audit equals running the filters one after another in every order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pricebook.llm.filters import audit_filters
from pricebook.llm.tries import TextTrie, mark_later_copies, text_ranges
from tests.llm.made_texts import made_rows

SCHEMA = "doc_id long, text string, lang string, value string, range string"


def checks(text: str, earlier: bool) -> dict[str, bool]:
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text), "E": earlier}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghijk" for b in "lmnopqrstuv"]
    made = [(r[0], r[1]) for r in made_rows()]
    for i in range(60):
        text = " ".join(draw.sample(words, draw.choice([90, 110])) + ["again"] * draw.choice([0, 60]))
        text = draw.choice([str, str.upper])(text) + draw.choice(["", " 5%", " |"])
        made += [(100 + 3 * i, text)] + [(100 + 3 * i + k, text) for k in range(1, draw.choice([1, 1, 3]))]
    return [(i, t, draw.choice(["en", "de", None]), "x", "y") for i, t in made]


def test_audit_equals_filters_in_a_row(spark, rows):
    draw = random.Random(4)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in sorted({r[0] for r in rows if r[0] is not None})
              if i % 3]
    good, toxic = ({row[0] for row in labels if row[k] == 1} for k in (1, 2))
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    fails = [(r[2] or "", r[0], checks(r[1] or "", r[0] is not None and least[r[1] or ""] < r[0])) for r in rows]
    expected, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left, gone = fails, []
        for step, name in enumerate(order, 1):
            now, kept = [f for f in left if f[2][name]], [f for f in left if not f[2][name]]
            for part in ("", "en", "de"):
                of = lambda some: [f for f in some if f[0] == part]
                shares[part, name] += len(of(now))
                expected[part, order, step] = (
                    len(of(kept)), len(of(now)), sum(f[2][name] for f in of(gone)),
                    sum(f[2][name] and sum(f[2].values()) == 1 for f in of(fails)),
                    sum(f[1] in good for f in of(now)), sum(f[1] in toxic for f in of(now)))
            left, gone = kept, gone + now
    found = audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(4),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == expected and len(found) == 3 * 600
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in found)


def test_ranges_are_cut_where_texts_differ(spark, monkeypatch):
    monkeypatch.setattr("pricebook.llm.tries.SAMPLE_STEP", 1)
    docs = spark.createDataFrame([(i, f"{'the same beginning ' * 9}{i:04d}") for i in range(400)], "doc_id long, text string")
    assert len(text_ranges(docs.withColumn("text", F.substring("text", 170, 99)))) > 1
    twice = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1000)).repartition(6)
    marked = mark_later_copies(twice, len).collect()
    assert len(marked) == 800 and all(r.later_copy == (r.doc_id >= 1000) and r.value == 175 for r in marked)


def test_trie_finds_every_text_again():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(500)]
    trie, ends = TextTrie(), {}
    for k, text in enumerate(texts):
        end = trie.insert(text)
        assert ends.setdefault(text, end) is end
        end.rows.append(k)
    assert sorted(map(tuple, (e.rows for e in trie.terminals()))) == sorted(
        tuple(k for k, t in enumerate(texts) if t == text) for text in set(texts))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
