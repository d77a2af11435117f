"""The walk-forward backtest stores and fits the evidence of each month once, and only what the fits use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricebook import plans as P
from pricebook.operators import fit as FT
from pricebook.sources import Tables
from pricebook.sources.schemas import DEALS, LISTINGS


def test_each_month_is_fitted_once_from_same_year_listings(spark, tiny, tmp_path, monkeypatch):
    t, stored, fits = Tables(spark, tiny), [], []

    def materialize(df, name, write=P.materialize):
        stored.append((name, write(df, name)))
        return stored[-1][1]

    def same_year_medians(*args, fit=FT.same_year_medians):
        fits.append(args)
        return fit(*args)

    monkeypatch.setattr(P, "materialize", materialize)
    monkeypatch.setattr(FT, "same_year_medians", same_year_medians)
    months = P.walk_forward_backtest(t.deals.unionByName(t.deals), t.listings, t.catalog, t.geo, t.trims, str(tmp_path)).collect()
    evidence = [table for name, table in stored if name == "price_evidence"]
    assert len(evidence) == len(fits) == len(months) > 1
    assert all(e.filter("year <> online_year").isEmpty() for e in evidence) and not evidence[-1].isEmpty()
    assert sum(m.n_deals for m in months) == t.deals.select("id").distinct().count()


def test_no_deals_give_no_months(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    none = spark.createDataFrame([], DEALS)
    assert P.walk_forward_backtest(none, t.listings, t.catalog, t.geo, t.trims, str(tmp_path)).isEmpty()


def test_region_lines_are_the_same_from_given_medians_and_same_year_rows(spark):
    rows = [dict(id=i, create_time=dt.datetime(2019, 5, 1), brand_slug=1, model_slug=1, detail_slug=1 + i % 2,
                 online_year=2015, price_bn=None if i == 3 else 10.0 + i % 2, year=2015 + (i % 5 == 0), price=5.0 + i / 10,
                 control=None, type="sell") for i in range(40)]
    clean = spark.createDataFrame([tuple(r.get(c) for c in LISTINGS.names) for r in rows], LISTINGS) \
        .withColumn("province", F.when(F.col("id") % 3 > 0, F.concat(F.lit("p"), F.col("id") % 3)))
    geo = spark.createDataFrame([("a", "p1", 1, 1), ("b", "p2", 2, 2), ("c", "p9", 9, 9)],
                                "city string, province string, province_id long, city_id long")
    kept = FT.same_year(clean).select(*FT.SAME_YEAR_COLUMNS)
    want = FT.fit_region_params(clean, geo).orderBy("city").collect()
    got = FT.fit_region_params(kept, geo, medians=FT.same_year_medians(kept)).orderBy("city").collect()
    assert [(r.city, r.province, round(r.k, 9), round(r.b, 9)) for r in got] == \
        [(r.city, r.province, round(r.k, 9), round(r.b, 9)) for r in want]
    assert want[0].k != 0 and want[2].k == 0
