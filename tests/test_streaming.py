"""Streams stopped and restarted give exactly the batch results."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricebook.operators import reports as R
from pricebook.operators import valuation as V
from pricebook.sources import Tables
from pricebook.streaming import stream_ingest_listings, stream_value_requests, stream_weekly_accuracy
from pricebook.plans import check_listings


def _chunks(df, order_col, n):
    """Split a table into n files in event-time order (late rows keep their place in the file order)."""
    ranked = df.withColumn("_q", F.ntile(n).over(Window.orderBy(order_col)))
    return [ranked.filter(F.col("_q") == i + 1).drop("_q") for i in range(n)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_value_requests_stream_restart(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    parts = _chunks(t.requests, "request_time", 3)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(src, f"part{i}"))
    stream_value_requests(spark, src + "/*", t.book, t.city_factors, out, ck)
    # the last file arrives after a restart and repeats some earlier requests
    parts[2].unionByName(parts[0].limit(20)).write.parquet(os.path.join(src, "part2"))
    got = stream_value_requests(spark, src + "/*", t.book, t.city_factors, out, ck)
    quotes, rejected = V.value_requests(t.requests, t.book, t.city_factors)
    assert _rows(got) == _rows(quotes)
    seen_rejected = spark.read.parquet(out + "/rejected").drop("batch_id")
    assert _rows(seen_rejected) == _rows(rejected)


def test_ingest_stream_restart(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    parts = _chunks(t.listings, "create_time", 3)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(src, f"part{i}"))
    stream_ingest_listings(spark, src + "/*", t.geo, out, ck)
    parts[2].write.parquet(os.path.join(src, "part2"))
    got = stream_ingest_listings(spark, src + "/*", t.geo, out, ck)
    batch = t.listings.withColumn("price", F.when(~F.isnan("price"), F.col("price"))).dropDuplicates(["id", "create_time"])
    checked = check_listings(batch, t.geo)
    assert _rows(got) == _rows(checked.filter(F.col("failed_rule").isNull()).drop("failed_rule"))
    quarantine = spark.read.parquet(out + "/quarantine").drop("batch_id")
    assert quarantine.count() == checked.filter(F.col("failed_rule").isNotNull()).count()


def test_weekly_accuracy_stream_restart(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    src, out, ck = (str(tmp_path / x) for x in ("src", "out", "ck"))
    parts = _chunks(t.predictions, "created_on", 3)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(src, f"part{i}"))
    stream_weekly_accuracy(spark, src + "/*", out, ck)
    parts[2].write.parquet(os.path.join(src, "part2"))
    got = stream_weekly_accuracy(spark, src + "/*", out, ck)
    want = R.weekly_accuracy(R.score_accuracy(t.predictions), "2019-07-01")
    assert _rows(got) == _rows(want)
