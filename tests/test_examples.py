"""Small hand-built cases with known answers, including both sides of each threshold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG
from pricebook.functions import emission_standard, round2, tolerance, with_wholesale_to_retail
from pricebook.operators import book as B
from pricebook.operators import clean as CL
from pricebook.operators import fit as FT
from pricebook.operators import reports as R
from pricebook.operators import valuation as V
from pricebook.sources.schemas import BOOK, CITY_FACTORS, LISTINGS, REQUESTS


def _listings(spark, rows):
    """Rows of (detail_slug, detail_name, price, year, online_year); other columns filled in."""
    full = []
    for i, (slug, name, price, year, oy) in enumerate(rows):
        full.append((i, 1, "b", 10, "m", slug, name, oy, 20.0, "自动", year, 5, 3.0, "c", price, "personal",
                     "d", dt.datetime(2019, 1, 1)))
    return spark.createDataFrame(full, LISTINGS)


def test_sparse_trims_need_five_named_rows(spark):
    rows = [(1, "n", 10.0, 2015, 2015)] * 4 + [(2, "n", 10.0, 2015, 2015)] * 5 + [(2, None, 9.0, 2015, 2015)]
    out = CL.drop_sparse_trims(_listings(spark, rows), 5)
    assert sorted(r.detail_slug for r in out.collect()) == [2] * 6


def test_outlier_drops_the_twenty(spark):
    rows = [(1, "n", p, 2015, 2015) for p in (10.0, 10.0, 10.0, 10.0, 20.0)]
    rows += [(2, "n", 7.0, 2015, 2015)] * 5 + [(3, "n", float("nan"), 2015, 2015)]
    out = CL.drop_price_outliers(_listings(spark, rows), 1.5).collect()
    assert sorted(r.price for r in out if r.detail_slug == 1) == [10.0] * 4
    assert len([r for r in out if r.detail_slug == 2]) == 5
    assert not [r for r in out if r.detail_slug == 3]


def test_median_interpolates_and_capped_takes_smaller(spark):
    rows = [(1, "n", p, 2015, 2015) for p in (1.0, 2.0, 3.0, 4.0)]
    med = FT.trim_median(_listings(spark, rows)).collect()[0]
    assert med.median_price == 2.5
    rows = [(1, "n", p, 2015, 2015) for p in (10.0, 12.0)] + [(1, "n", p, 2014, 2015) for p in (7.0, 8.0, 9.0)]
    rows += [(2, "n", 5.0, 2014, 2015)]
    capped = {r.detail_slug: r.capped for r in FT.capped_medians(_listings(spark, rows)).collect()}
    assert capped == {1: 9.0}


def test_slope_through_origin(spark):
    pts = spark.createDataFrame([(3, 2.0, 1.0), (3, 4.0, 3.0), (4, 1.0, 1.0)],
                                "used_years int, price_bn_div double, price_div double")
    out = {r.used_years: r.k for r in FT.fit_trim_slopes(pts).collect()}
    assert out == {3: pytest.approx(0.7)}


def test_propagate_from_anchor(spark):
    cat = spark.createDataFrame([(1, 1, 1, 2015, bn, "自动") for bn in (9.0, 10.0, 13.0)],
                                "detail_slug long, model_slug long, brand_slug long, online_year int, price_bn double, control string")
    cat = cat.withColumn("detail_slug", F.monotonically_increasing_id())
    anchors = spark.createDataFrame([(1, 1, 2015, 10.0, 8.0, dt.date(2019, 7, 1))],
                                    "brand_slug long, model_slug long, online_year int, anchor_bn double, anchor_price double, update_time date")
    slopes = spark.createDataFrame([(4, 0.5)], "used_years int, k double")
    out = sorted(r.median_price for r in B.propagate_prices(cat, anchors, slopes).collect())
    assert out == [7.5, 8.0, 9.5]


def test_repair_trim_order_uses_repaired_predecessor(spark):
    rows = [(i, None, 1, None, 1, None, None, 2015, 2015, bn, "自动", None, None, 4, p, dt.date(2019, 1, 1), f"k{i}")
            for i, (bn, p) in enumerate([(10.0, 8.0), (12.0, 7.0), (13.0, 8.5), (20.0, 9.6)])]
    book = spark.createDataFrame(rows, BOOK)
    slopes = spark.createDataFrame([(4, 0.5)], "used_years int, k double")
    out = {r.detail_slug: r.median_price for r in B.repair_trim_order(book, slopes).collect()}
    assert [out[i] for i in range(4)] == [8.0, 9.0, 9.5, 9.6]


def test_wholesale_to_retail_examples(spark):
    s = [0.1, 1.0, 5.0, 10.0, 100.0, 2670.0, 2671.0, 0.0, -1.0]
    df = spark.createDataFrame([(x,) for x in s], "s double")
    conv = with_wholesale_to_retail(df, "s", "retail", DEFAULT_CONFIG)
    got = [r.r for r in conv.select(round2(F.col("retail")).alias("r")).collect()]
    assert got == [0.34, 1.39, 5.69, 11.14, 111.25, 2969.97, None, None, None]


def test_emission_standards(spark):
    raw = ["国IV", "国V", "欧III", "国IV(国V)", "国5", "-", None, "  国v ", ""]
    df = spark.createDataFrame([(x,) for x in raw], "e string")
    got = [r.s for r in df.select(emission_standard("e").alias("s")).collect()]
    assert got == ["国4", "国5", "欧3", "国4", "国5", None, None, "国5", None]


def test_tolerance_edges(spark):
    df = spark.createDataFrame([(5000.0, 6000.0), (5000.0, 6001.0), (5001.0, 7001.0), (0.0, 0.0),
                                (2000000.0, 2100000.0), (2000000.0, 2100001.0)], "price double, buy_price double")
    df = df.select(F.monotonically_increasing_id().alias("id"), F.lit(dt.datetime(2019, 1, 1)).alias("created_on"),
                   "price", "buy_price")
    hits = [r.hit for r in R.score_accuracy(df).orderBy("id").collect()]
    assert hits == [True, False, True, True, True, False]
    assert df.select(tolerance(F.lit(-1.0)).alias("t")).first().t == 0.0


def _requests(spark, rows):
    """Rows of (id, city, key, reg_year, reg_month, deal_year, deal_month, mile) as text."""
    return spark.createDataFrame([(*r, "p", dt.datetime(2019, 6, 1)) for r in rows], REQUESTS)


def test_request_rules_in_order(spark):
    rows = [(1, "c", "k", "2016", "4", "2019", "7", "0"),       # zero mileage passes
            (2, "c", "k", "2019", "7", "2019", "7", "6"),       # same-month deal passes
            (3, "c", "k", "1999", "7", "2019", "7", "6"),       # exactly 20 years passes
            (4, "c", "k", "1998", "7", "2019", "7", "6"),       # 21 years fails
            (5, "c", "k", "2016", "13", "2019", "7", "6"),      # month 13 fails
            (6, "c", "k", "20l5", "4", "2019", "7", "6"),       # malformed year
            (7, "c", "k", "2016", " 4 ", "2019", "7", "-1"),    # negative mileage
            (8, "c", "k", "2016", "4", "2016", "3", "6"),       # deal before registration
            (9, "c", "k", "2016", "4", "2019", "7", "abc")]
    out = {r.request_id: (r.error_field, r.error_code) for r in V.validate_requests(_requests(spark, rows)).collect()}
    assert out[1] == (None, None) and out[2] == (None, None) and out[3] == (None, None)
    assert out[4] == ("deal_year - reg_year", "value")
    assert out[5] == ("reg_month", "type")
    assert out[6] == ("reg_year", "type")
    assert out[7] == ("mile", "value")
    assert out[8] == ("deal_date", "type")
    assert out[9] == ("mile", "type")


def test_worked_valuation(spark):
    book = spark.createDataFrame([(1, None, 1, None, 1, None, None, 2015, 2015, 20.0, "自动", None, None, 4, 10.0,
                                   dt.date(2019, 1, 1), "key")], BOOK)
    cf = spark.createDataFrame([(1, "c", "p", 0.02, -0.1, dt.datetime(2019, 1, 1))], CITY_FACTORS)
    req = _requests(spark, [(1, " c ", "key", "2016", "4", "2019", "7", "6"), (1, " c ", "key", "2016", "4", "2019", "7", "6")])
    valued = V.value_vehicles(req, book, cf)
    v = valued.collect()
    assert len(v) == 1 and round(v[0].value, 2) == 107159.13
    quotes, rejected = V.value_requests(req, book, cf)
    q = {r.intent: (r.excellent, r.good, r.fair, r.bad, r.condition) for r in quotes.collect()}
    assert len(q) == 10
    assert q["sell"] == (100189, 96336, 91519, 85739, "good")
    assert q["buy"] == (111445, 107159, 101801, 95371, "good")
    assert q["release"] == (117311, 112799, 107159, 100391, "good")
    assert q["auction"] == (102060, 98135, 93228, 87340, "good")
    assert rejected.count() == 0
    nested = V.quotes_nested(valued).collect()[0]
    assert [x.intent for x in nested.quotes][:3] == ["sell", "buy", "release"]


def test_screening_examples(spark):
    def retail(s: float) -> float:
        steps = (s + 0.03 * i for i in range(10000))
        return next(p for p in steps if p * (1 - max(0.101, 0.34 * p ** -0.6)) >= s)

    sold = {1: 1.8, 2: 10.0, 3: 10.0, 4: 5.0}
    booked = {1: retail(1.8) - 0.4, 2: retail(10.0) / 1.14, 3: retail(10.0) / 1.2, 4: None}
    book = spark.createDataFrame(
        [(i, None, 1, None, 1, None, None, 2015, 2015, 20.0, "自动", None, None, 4, p, dt.date(2019, 1, 1), f"k{i}")
         for i, p in booked.items()], BOOK)
    clean = spark.createDataFrame([(i, "sell", "自动", 2015, 2015, s) for i, s in sold.items()],
                                  "detail_slug long, type string, control string, year int, online_year int, price double")
    got = {r.detail_slug: r for r in B.screen_wholesale(clean, book).collect()}
    assert {i: r.accepted for i, r in got.items()} == {1: True, 2: True, 3: False, 4: False}
    assert all(got[i].evidence_price == pytest.approx(retail(s)) for i, s in sold.items())


def test_margin_curve_recovers_planted_curve(spark):
    pairs = spark.createDataFrame([(1.0, 0.3), (4.0, 0.15), (9.0, 0.1), (25.0, 0.06)], "x double, y double")
    r = FT.fit_margin_curve(pairs).collect()[0]
    assert r.c == pytest.approx(0.30) and r.k == pytest.approx(-0.50) and r.n == 4


def test_decay_rate_matches_brute_force(spark):
    import math
    pts = [(1, 0.0, 1.0), (1, 1.0, 0.9), (1, 3.0, 0.7), (2, 2.0, 0.5), (2, 5.0, 0.3)]
    df = spark.createDataFrame(pts, "model_slug long, x double, y double")
    got = {r.model_slug: (r.k, r.n) for r in FT.fit_decay_rate(df, ["model_slug"]).collect()}
    for m in (1, 2):
        p = [(x, y) for mm, x, y in pts if mm == m]
        errs = [sum((y - math.exp(-j * 0.001 * x)) ** 2 for x, y in p) for j in range(1000)]
        j = next((j for j in range(999) if errs[j + 1] > errs[j]), 999)
        assert got[m][0] == pytest.approx(-j * 0.001) and got[m][1] == len(p)


def test_split_is_exact_and_disjoint(spark):
    rows = [(i, 1, "b", 1, "m", 1, "n", 2015, 1.0, "自动", 2015, 1, 1.0, "c", 1.0, "personal", "d",
             dt.datetime(2019, 1, 1 + i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows + rows[:5], LISTINGS)
    out = R.split_train_test(df, n=20).collect()
    assert len(out) == 50 and sum(r.train for r in out) == 20
    assert sorted(r.rank for r in out) == list(range(1, 51))


def test_private_factor_is_a_difference_in_doubles(spark):
    valued = spark.createDataFrame([(1, 123456.0, 3)], "request_id long, value double, used_years int")
    price = {r.intent: r.price for r in V.channel_prices(valued).collect()}["private"]
    assert price == 123456.0 / 0.95 * 0.9229999999999999 != 123456.0 / 0.95 * 0.923


def test_refresh_breaks_ties_of_capped_medians_by_list_price(spark):
    trims = "SELECT * FROM VALUES (1L, 12.0D), (2L, 10.0D) AS t(detail_slug, price_bn)"
    family = "10L AS model_slug, 1L AS brand_slug, 2015 AS online_year, '自动' AS control"
    catalog = spark.sql(f"SELECT *, {family} FROM ({trims})")
    book = spark.sql(f"SELECT *, {family}, 5.0D AS median_price, DATE'2019-06-01' AS update_time, 'k' AS detail_model_slug "
                     f"FROM ({trims})")
    listings = spark.createDataFrame([], LISTINGS)
    capped = spark.sql(f"SELECT detail_slug, '自动' AS control, 8.0D AS capped FROM ({trims})")
    slopes = spark.sql("SELECT '自动' AS control, 4 AS used_years, 0.5D AS k")
    out = B.refresh_book(book, listings, catalog, slopes=slopes, capped=capped)
    assert {r.detail_slug: r.median_price for r in out.collect()} == {1: 9.0, 2: 8.0}
