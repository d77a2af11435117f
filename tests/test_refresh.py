"""Daily refresh: two snapshots in a row, and families without new evidence keep their dates."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, GEARBOXES
from pricebook.operators.clean import clean_listings
from pricebook.plans import daily_refresh
from pricebook.sources import Tables

FAMILY = ["control", "brand_slug", "model_slug", "online_year"]


def test_two_refreshes_in_a_row(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    out = str(tmp_path / "refresh")
    first = daily_refresh(t.book, t.listings, t.catalog, t.geo, t.trims, out, DEFAULT_CONFIG)
    cfg2 = dataclasses.replace(DEFAULT_CONFIG, as_of=dt.date(2019, 7, 2))
    second = daily_refresh(first, t.listings, t.catalog, t.geo, t.trims, out, cfg2)

    history = spark.read.parquet(out + "/book/history")
    dates = sorted(r.snapshot_date for r in history.select("snapshot_date").distinct().collect())
    assert dates == [dt.date(2019, 7, 1), dt.date(2019, 7, 2)]
    assert second.count() > 0 and first.count() > 0

    # families whose gearbox has no cleaned listing at all cannot be re-anchored: they keep their dates
    seen = clean_listings(t.listings, t.geo).select(*FAMILY).distinct()
    quiet1 = first.join(seen, FAMILY, "left_anti")
    assert quiet1.filter(F.col("update_time") == F.lit(DEFAULT_CONFIG.as_of)).count() == 0
    prior_dates = t.book.filter(F.col("control").isin(list(GEARBOXES))).select(*FAMILY, "update_time").distinct()
    assert quiet1.join(prior_dates, [*FAMILY, "update_time"], "left_anti").count() == 0
    quiet2 = second.join(seen, FAMILY, "left_anti")
    assert quiet2.filter(F.col("update_time") == F.lit(cfg2.as_of)).count() == 0

    # every refreshed trim belongs to a family that was in the prior book
    assert first.select(*FAMILY).distinct().join(t.book.select(*FAMILY).distinct(), FAMILY, "left_anti").count() == 0
    assert second.select("detail_slug", "detail_model_slug").distinct().count() == second.count()
