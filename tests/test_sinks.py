"""Writes that must be idempotent: dated snapshots, ingestion reruns and versioned replacements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricebook.plans import ingest_listings, publish_snapshot, replace_where
from pricebook.sources import Tables


def test_snapshot_rerun_replaces_only_its_date(spark, tiny, tmp_path):
    book = Tables(spark, tiny).book
    path = str(tmp_path / "book")
    publish_snapshot(book, path, dt.date(2019, 6, 30))
    publish_snapshot(book.withColumn("step1_price", F.lit(1.0)), path, dt.date(2019, 7, 1))
    publish_snapshot(book.limit(5), path, dt.date(2019, 7, 1))
    hist = spark.read.parquet(path + "/history")
    counts = {r.snapshot_date: r["count"] for r in hist.groupBy("snapshot_date").count().collect()}
    assert counts == {dt.date(2019, 6, 30): book.count(), dt.date(2019, 7, 1): 5}
    current = spark.read.parquet(path + "/current")
    assert current.count() == 5 and "step1_price" not in current.columns


def test_ingest_rerun_adds_nothing_twice(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    first = ingest_listings(t.listings, t.geo, store, quarantine).count()
    ingest_listings(t.listings, t.geo, store, quarantine)
    stored = spark.read.parquet(store)
    assert stored.count() == first == stored.dropDuplicates(["id", "create_time"]).count()
    q = spark.read.parquet(quarantine)
    assert q.count() == q.dropDuplicates(["id", "create_time"]).count() > 0
    assert set(r.failed_rule for r in q.select("failed_rule").distinct().collect()) <= {
        "price", "price_bn", "year", "month", "city"}


def test_replace_where_keeps_null_predicate_rows_and_writes_a_new_version(spark, tmp_path):
    rows = [(1, dt.datetime(2019, 5, 1)), (2, None), (3, dt.datetime(2019, 6, 20))]
    target = spark.createDataFrame(rows, "id long, created_on timestamp")
    src = str(tmp_path / "v1")
    target.write.parquet(src)
    current = spark.read.parquet(src)
    fresh = spark.createDataFrame([(4, dt.datetime(2019, 6, 21))], "id long, created_on timestamp")
    out = replace_where(current, fresh, F.col("created_on") >= F.lit("2019-06-01").cast("timestamp"),
                        str(tmp_path / "v2"))
    assert sorted(r.id for r in out.collect()) == [1, 2, 4]
    assert spark.read.parquet(src).count() == 3


def test_csv_round_trip_keeps_chinese_text_nulls_and_types(spark, tiny, tmp_path):
    from pricebook.sources import read_csv_table, write_csv_table
    from pricebook.sources.schemas import BOOK
    book = Tables(spark, tiny).book
    path = str(tmp_path / "book_csv")
    write_csv_table(book, path)
    back = read_csv_table(spark, path, BOOK)
    assert back.schema == BOOK
    assert back.exceptAll(book).count() == 0 and book.exceptAll(back).count() == 0
    assert back.filter(F.col("control") == "自动").count() > 0
    assert back.filter(F.col("detail_model_slug").isNull()).count() == book.filter(F.col("detail_model_slug").isNull()).count()


def test_csv_read_turns_nan_into_null(spark, tmp_path):
    from pricebook.sources import read_csv_table
    path = tmp_path / "nan.csv"
    path.write_text("id,price\n1,NaN\n2,3.5\n", encoding="utf-8")
    rows = read_csv_table(spark, str(path), "id long, price double").orderBy("id").collect()
    assert rows[0].price is None and rows[1].price == 3.5


def test_full_build_publishes_nothing_when_a_stage_fails(spark, tiny, tmp_path):
    import os

    import pytest

    from pricebook.plans import full_build
    t = Tables(spark, tiny)
    broken = t.catalog.drop("price_bn")  # a catalog without list prices cannot be priced
    out = str(tmp_path / "build")
    with pytest.raises(Exception):
        full_build(t.listings, broken, t.geo, t.trims, t.book, out)
    assert not os.path.exists(os.path.join(out, "book"))
    good = full_build(t.listings, t.catalog, t.geo, t.trims, t.book, str(tmp_path / "ok"))
    assert good.count() > 0
    for side in ("clean_listings", "trim_deltas", "trim_slopes", "appraisal_worklist", "book/current", "book/history"):
        assert os.path.exists(os.path.join(str(tmp_path / "ok"), side))
