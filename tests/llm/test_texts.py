"""Tokens, pieces, personal data, leaks, languages, quality and shards of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from pricebook.llm import jobs, leaks, personal_data, pieces, quality, shards, tokens
from pricebook.llm.language import identify_language, label_languages
from tests.llm.made_texts import SCHEMA, made_rows

NOTHING = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3)


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    content = jobs.tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(content)
    expected = Counter((r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids))
                       for r in made_rows())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, content).collect()) == expected


def test_pieces_equal_the_library_and_come_back(docs):
    from sentencepiece import SentencePieceProcessor

    model = jobs.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    coded = pieces.encode_texts(docs, model)
    assert Counter((r.doc_id, tuple(r.tokens)) for r in coded.collect()) == Counter(
        (r[0], tuple(library.encode(r[1] or ""))) for r in made_rows())
    back = Counter(map(tuple, pieces.decode_texts(coded, model).collect()))
    assert back == Counter((r[0], r[1] or "") for r in made_rows())


#: Personal data made up for the test.
PERSONAL = [
    "x@a.b_foo@c.d é😀 q@w.e.", "1.2.3.45.6.7.8 256.1.1.1 001.02.3.4", "4111 1111 1111 1111", "4111111111111111 5",
    "+1 (017) 555-7713. +44 20 7946 0958)", "a@" + "b." * 3000 + "c", "+1+1+1234567890", "1" * 5000, "", None,
    "😀4111111111111111😀+49 30 1234567 a@b.c", "a@b a@b.c@d.e", " ".join(f"m{i}@x.yz 10.0.0.{i}" for i in range(500))]


def luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text: str) -> list[str]:
    def digits(m: str) -> int:
        return sum(map(str.isdigit, m))

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= digits(m) <= 19 and luhn(m)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= digits(m) <= 15)]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_equals_a_plain_search(spark):
    table = spark.createDataFrame(list(enumerate(PERSONAL)), NOTHING)
    found = {r.doc_id: r for r in personal_data.personal_data_report(table).collect()}
    for i, text in enumerate(PERSONAL):
        spans = plain_spans(text or "")
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone] == [
            sum(s.startswith(k) for s in spans) for k in ("email", "ip", "card", "phone")]


def test_checksums_and_context_add_spans(spark):
    texts = ["to DE89 3704 0044 0532 0130 00 x", "to DE88 3704 0044 0532 0130 00 x", "call 212 555 0123 now", "no 212 555 0123 now"]
    table = spark.createDataFrame(list(enumerate(texts)), NOTHING)
    spans = [r.spans for r in personal_data.personal_data_report(table).orderBy("doc_id").collect()]
    assert spans == ["iban:3:30", "", "local_phone:5:17", ""]
    masked = personal_data.mask_personal_data(table).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["to [IBAN] x", texts[1], "call [LOCAL_PHONE] now", texts[3]]


def test_account_numbers_end_before_the_next_word(spark):
    # Example numbers from the standard, in sentences made up for the test.
    texts = ["ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "ES9121000418450200051332 The rest", "AT61 1904 3002 3457 3201 Please pay",
             "BE68 5390 0754 7034 2027 NO93 8601 1117 947 FR14 2004 1010 0505 0001 3M02 606 A", "PL61109010140000071219812874 DE89370400440532013000 1"]
    table = spark.createDataFrame(list(enumerate(texts)), NOTHING)
    masked = [r.text for r in personal_data.mask_personal_data(table).orderBy("doc_id").collect()]
    assert masked == ["[IBAN] BIC CAIXESBB", "[IBAN] The rest", "[IBAN] Please pay", "[IBAN] 2027 [IBAN] [IBAN] A", "[IBAN] [IBAN] 1"]


def test_leaks_with_other_numbers_and_names(spark):
    item = "Each day Tom buys 3 apples and 7 pears for 12 km of road, then Tom gives 3 apples to the poor man."
    other = item.replace("Tom", "Ann").replace("3", "5").replace("7", "9")
    torn = item.replace("Tom", "Ann", 1).replace("3", "5", 1).replace("12", "5")
    texts = [f"Before. {item} After.", other.upper(), f"Before. {other} After.", "Each day she buys apples for the road.", None, "", torn]
    table = spark.createDataFrame(list(enumerate(texts)), NOTHING)
    items = spark.createDataFrame([(1, item), (2, "not there"), (3, None)], "item_id long, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(table, items).collect()}
    assert {0, 2} <= found.keys() <= {0, 1, 2} and not found[0].reworded and found[2].reworded
    assert {r.doc_id for r in leaks.drop_leaks(table, items).collect()} == set(range(7)) - found.keys()


def test_leaks_are_judged_place_by_place(spark):
    boxes = "There are 3 red balls in the first box. There are 5 red balls in the second box. How many red balls are there?"
    other = boxes.replace("3", "8").replace("5", "2")
    apart = boxes.replace("box. There", "box. And now look here, as one more of them stands right behind it. There")
    mixed = "There are 4 red balls in the first box. There are 6 red balls in the first box."
    plain = "which of these colours do people see first when they look at the sky"
    texts = [boxes, f"{boxes} Now the same again. {other}", f"{other} {'More words. ' * 40} {other}", apart, mixed, plain]
    table = spark.createDataFrame(list(enumerate(texts)), NOTHING)
    items = spark.createDataFrame([(1, boxes), (2, plain)], "item_id long, text string")
    found = {r.doc_id: r.reworded for r in leaks.find_leaks(table, items).collect()}
    assert found.keys() == {0, 1, 2, 3, 5} and not found[0] and not found[1] and found[2] and not found[5]


def test_leaks_with_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 pears. How many fruits does Tom have?"
    other = item.replace("Tom", "Ann").replace("5", "6")
    torn = "Tom has 6 apples. Ann buys 6 pears. How many fruits does Eve have?"
    table = spark.createDataFrame(list(enumerate([item, other, f"Now {other}", torn])), NOTHING)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.reworded for r in leaks.find_leaks(table, items).collect()}
    assert found == {0: False, 1: True, 2: True}


def test_short_leaks_are_found_word_for_word(spark):
    texts = ["We ask. What is photosynthesis? Light makes sugar.", "so what is photosynthesis about", "What was photosynthesis?",
             "It ends.\nWhy so?\nNobody knows.", "She asked why so many came.", "One 5 two", "One 6 two", "why so", "Why"]
    table = spark.createDataFrame(list(enumerate(texts)), NOTHING)
    items = spark.createDataFrame([(1, "What is photosynthesis?"), (2, "Why so?"), (3, "one 5 two"), (4, "...")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered, r.reworded) for r in leaks.find_leaks(table, items).collect()}
    assert found == {(0, 1, 1.0, False), (1, 1, 1.0, False), (3, 2, 1.0, False), (7, 2, 1.0, False), (5, 3, 1.0, False)}


def test_masks_stand_where_the_spans_are(spark):
    texts = [*PERSONAL, "é " + " ".join(f"m{i}@x.yz, +49 30 {1000000 + i}" for i in range(1500)) + " end"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, texts[3], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, email string")
    spans = {r.doc_id: r.spans for r in personal_data.personal_data_report(table).collect()}
    masked = personal_data.mask_personal_data(table)
    assert masked.columns == table.columns and masked.filter("email = 'kept'").count() == len(texts)
    for row in masked.collect():
        text, at, out = texts[row.doc_id], 0, []
        found = [(int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans[row.doc_id].split(",") if s)]
        for start, stop, kind in sorted(found):
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, stop)
        assert row.text == (text if text is None else "".join(out) + text[at:])


def test_good_texts_keep_all_their_columns(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("*", "'a' AS score", "1 AS predicted")
    model = quality.learn_quality(table, spark.read.parquet(f"{sf001}/labels.parquet"), learn_from=500)
    kept = quality.keep_good(table, model)
    assert kept.columns == table.columns and 0 < kept.count() < table.count() and kept.filter("score <> 'a'").isEmpty()
    assert kept.count() == quality.score_quality(table, model).filter("predicted = 1").count()


def test_languages_and_quality_of_held_out_texts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    both = label_languages(table).filter("held_out").join(table, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in both) > 0.97 * len(both) > 0
    scored = quality.label_quality(table, labels).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in scored) > 0.95 * len(scored) > 0


def test_fluent_spam_scores_below_good_texts(spark):
    # Texts made up for the test: both kinds have the same shape and differ in their words alone.
    draw = random.Random(4)
    common = ["".join(draw.choices("aeioubdnrst", k=draw.randint(2, 9))) for _ in range(400)]
    kinds = {1: common[:300], 0: common[100:]}
    marks = [int(draw.random() < 0.7) for _ in range(1500)]
    rows = [(i, " ".join(draw.choices(kinds[m], k=draw.randint(30, 120))) + ".") for i, m in enumerate(marks)]
    table = spark.createDataFrame(rows, NOTHING).repartition(3)
    labels = spark.createDataFrame([(i, 1) for i, m in enumerate(marks) if m and i % 2], "doc_id long, quality int")
    model = quality.learn_quality(table, labels)
    assert abs(model.prior - 0.7) < 0.1
    scored = quality.score_quality(table, model).collect()
    assert sum(r.predicted == marks[r.doc_id] for r in scored) > 0.95 * len(scored)


def test_quality_of_odd_texts(docs):
    labels = docs.selectExpr("doc_id", "1 AS quality")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert Counter(r.doc_id for r in scored) == Counter(r[0] for r in made_rows())
    assert all(0 <= r.score <= 1 for r in scored)
    by_text = {}
    for r in scored:
        assert by_text.setdefault(r.text or "", r.score) == r.score


def test_texts_without_letters_have_no_language(spark):
    table = spark.createDataFrame([(1, None), (2, "12 — 34 …"), (3, "")], NOTHING)
    assert {(r.lang_pred, r.score) for r in identify_language(table, {}).collect()} == {("und", 0.0)}


def test_shards_are_gapless_and_grow_into_the_new_one(docs):
    rows = shards.assign_shards(docs, 4).collect()
    assert len(rows) == len(made_rows()) and all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], NOTHING)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert shards.assign_shards(none).isEmpty() and leaks.find_leaks(none, items).isEmpty()
    assert quality.label_quality(none, labels).isEmpty() and personal_data.personal_data_report(none).isEmpty()


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert 0.5 * table.count() < kept.count() < table.count() and kept.filter("NOT round_trip").isEmpty()
