"""Jobs that run again on the same folder lose, repeat and forget nothing."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import pricebook.runs as runs
from pricebook import plans
from pricebook.config import DEFAULT_CONFIG
from pricebook.operators import valuation
from pricebook.sources import Tables
from pricebook.sources.schemas import PREDICTIONS
from pricebook.streaming import stream_weekly_accuracy


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("job, table", [("ingest_listings", "listings"), ("publish_snapshot", "history"),
                                        ("stream_value_requests", "data/quotes")])
def test_a_second_run_adds_nothing(spark, tiny, store, job, table):
    first = getattr(runs, job)(spark, tiny, out=store).count()
    stored = spark.read.parquet(f"{store}/{table}").count()
    assert getattr(runs, job)(spark, tiny, out=store).count() == first
    assert spark.read.parquet(f"{store}/{table}").count() == stored > 0


def test_written_tables_can_be_read_back(spark, tiny, store):
    for job, tables in (("clean_listings", ["clean_listings"]), ("fit_trim_slopes", ["trim_deltas", "trim_slopes"]),
                        ("build_book", ["observed_book"]), ("appraisal_worklist", ["appraisal_worklist"])):
        rows = getattr(runs, job)(spark, tiny, out=store).count()
        assert [spark.read.parquet(f"{store}/{t}").count() for t in tables][-1] == rows


def test_every_request_is_quoted_or_rejected(spark, data_root, store):
    odd = os.path.join(data_root, "odd")
    quoted = runs.value_requests(spark, odd, out=store).select("request_id").distinct()
    rejected = spark.read.parquet(f"{store}/rejected").select("request_id")
    asked = Tables(spark, odd).requests.select("request_id").distinct()
    assert quoted.unionByName(rejected).count() == asked.count()


def test_a_huge_year_is_rejected(spark, tiny):
    t = Tables(spark, tiny)
    one = t.requests.limit(1).withColumns({
        "mile": F.lit("3"), "reg_month": F.lit("1"), "deal_month": F.lit("1"), "deal_year": F.lit("2019"),
        "reg_year": F.lit("999999999999999999")})
    quotes, rejected = valuation.value_requests(one, t.book, t.city_factors, DEFAULT_CONFIG)
    assert quotes.count() == 0 and rejected.count() == 1


def test_rows_that_arrive_late_are_counted(spark, store):
    day = datetime.datetime(2019, 5, 1)
    for i, late in enumerate((0, 1, 20, 300)):
        row = {f.name: None for f in PREDICTIONS} | {
            "id": i, "price": 100.0, "buy_price": 100.0, "created_on": day - datetime.timedelta(days=late)}
        spark.createDataFrame([row], PREDICTIONS).coalesce(1).write.mode("append").parquet(f"{store}/in")
    weeks = stream_weekly_accuracy(spark, f"{store}/in", f"{store}/out", f"{store}/checkpoint")
    assert weeks.agg(F.sum("n")).first()[0] == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshes_keep_every_price(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    had = t.book.filter("median_price is not null").join(t.catalog, "detail_slug", "left_semi").select("detail_slug").distinct()
    had, book = had.count(), t.book
    for _ in range(3):
        book = plans.daily_refresh(book, t.listings, t.catalog, t.geo, t.trims, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    priced = book.filter("median_price is not null").join(
        t.book.filter("median_price is not null"), "detail_slug", "left_semi").select("detail_slug").distinct()
    assert priced.count() == had


@pytest.mark.parametrize("job, table", [("stream_value_requests", "requests"), ("stream_weekly_accuracy", "predictions"),
                                        ("stream_ingest_listings", "listings")])
def test_streams_read_folders_of_parts(spark, tiny, store, job, table):
    for name in ("requests", "predictions", "listings", "book", "city_factors", "geo"):
        rows = spark.read.parquet(f"{tiny}/{name}.parquet")
        rows.repartition(3 if name == table else 1).write.parquet(f"{store}/{name}.parquet")
    one, parts = (getattr(runs, job)(spark, folder) for folder in (tiny, store))
    assert one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()
