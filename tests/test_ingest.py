"""Ingestion adds only what the stores lack, and looks up the dates of a batch once, if there is anything to compare."""

from __future__ import annotations

import datetime as dt

from pricebook.plans import ingest_listings
from pricebook.sources.schemas import LISTINGS

GOOD = dict(brand_slug=1, brand_name="b", model_slug=1, model_name="m", detail_slug=1, online_year=2015, price_bn=10.0,
            control="manual", year=2015, month=5, city="a", price=5.0, type="sell", domain="d.example")


def _listings(spark, *rows):
    """Listings (id, day of May 2019, changed columns); made up for the test."""
    made = [GOOD | dict(id=i, create_time=dt.datetime(2019, 5, day, 12)) | other for i, day, other in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in LISTINGS.names) for r in made], LISTINGS)


def _stored(spark, path):
    return sorted((r.id, r.crawl_date.day) for r in spark.read.parquet(path).collect())


def test_batches_add_only_new_rows_and_find_their_dates_once(spark, tmp_path, monkeypatch):
    geo = spark.createDataFrame([("a", "p", 1, 1)], "city string, province string, province_id long, city_id long")
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    first = _listings(spark, (1, 1, {}), (1, 1, {}), (1, 2, {}), (2, 3, dict(price=float("nan"))), (3, 9, dict(city=None)))
    second = _listings(spark, (1, 2, {}), (1, 4, {}), (2, 3, dict(price=None)), (4, 2, dict(month=None)), (5, 1, dict(detail_name=None)))

    lookups, kind = [], type(first)
    monkeypatch.setattr(kind, "collect", lambda df, fetch=kind.collect: lookups.append(df.columns) or fetch(df))

    def ingest(batch, expected_lookups):
        lookups.clear()
        accepted = ingest_listings(batch, geo, store, quarantine)
        assert len(lookups) == expected_lookups
        return sorted((r.id, r.create_time.day, r.province) for r in accepted.collect())

    assert ingest(first, 0) == [(1, 1, "p"), (1, 2, "p")]
    assert ingest(second, 1) == [(1, 2, "p"), (1, 4, "p"), (5, 1, "p")]
    assert _stored(spark, store) == [(1, 1), (1, 2), (1, 4), (5, 1)]
    assert _stored(spark, quarantine) == [(2, 3), (3, 9), (4, 2)]
    assert ingest(first.limit(0), 1) == []
    assert ingest(_listings(spark, (6, 7, {})), 1) == [(6, 7, "p")]
    assert len(_stored(spark, store)) == 5 and len(_stored(spark, quarantine)) == 3
