"""Queries whose answer is a bound rather than exact rows: approximations and models."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

import pricebook.runs as runs
from pricebook.functions import is_number
from pricebook.sources import Tables


def test_approx_median_rank_within_bound(spark, sf001):
    got = {r.detail_slug: (r.n, r.approx_median) for r in runs.approx_trim_medians(spark, sf001).collect()}
    rows = Tables(spark, sf001).listings.filter(is_number("price") & (F.col("price") > 0)) \
        .select("detail_slug", "price").toPandas()
    for slug, g in rows.groupby("detail_slug"):
        prices = sorted(g["price"])
        n, m = got[slug]
        assert n == len(prices)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, p in enumerate(prices) if p == m]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    got = runs.approx_coverage_counts(spark, sf001).collect()
    exact = {r.domain: r for r in Tables(spark, sf001).listings.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("i"), F.count_distinct("detail_slug").alias("t"),
        F.count_distinct("city").alias("c")).collect()}
    for r in got:
        e = exact[r.domain]
        assert r.n_rows == e.n
        for a, b in ((r.approx_ids, e.i), (r.approx_trims, e.t), (r.approx_cities, e.c)):
            assert abs(a - b) <= 0.05 * b


def test_catalog_scores_are_close_to_book(spark, sf001):
    rows = runs.score_catalog(spark, sf001).collect()
    assert rows and all(r.predicted_price > 0 for r in rows)
    assert statistics.median(abs(r.predicted_price - r.book_price) / r.book_price for r in rows) < 0.25


def test_repair_trim_order_matches_sequential_walk(spark, sf001):
    from pricebook.operators import book as B
    from pricebook.operators.catalog import book_lookup
    t = Tables(spark, sf001)
    slopes = {r.used_years: r.k for r in B.slopes_from(runs._clean(t)).collect()}
    got = {r.detail_slug: r.median_price for r in runs.repair_trim_order(spark, sf001).collect()}
    rows = book_lookup(t.book).select("brand_slug", "model_slug", "online_year", "price_bn", "detail_slug",
                                      "median_price", "used_years").collect()
    families = {}
    for r in rows:
        families.setdefault((r.brand_slug, r.model_slug, r.online_year), []).append(r)
    want = {}
    for fam in families.values():
        fam.sort(key=lambda r: (r.price_bn, r.detail_slug))
        k = slopes.get(fam[0].used_years)
        prev_p = prev_bn = None
        for r in fam:
            p = r.median_price
            if prev_p is not None and k is not None and prev_p > p:
                p = math.floor((prev_p + k * (r.price_bn - prev_bn)) * 1000 + 0.5 + 1e-6) / 1000
            want[r.detail_slug] = p
            prev_p, prev_bn = p, r.price_bn
    assert got.keys() == want.keys()
    assert all(math.isclose(got[s], want[s], rel_tol=1e-9, abs_tol=1e-9) for s in want)
    assert any(got[s] != r.median_price for fam in families.values() for r in fam for s in [r.detail_slug])


def test_nested_quotes_equal_flat_quotes(spark, sf001):
    from pricebook.config import CHANNELS
    flat = {}
    for r in runs.quote_matrix(spark, sf001).collect():
        flat.setdefault(r.request_id, {})[r.intent] = (r.excellent, r.good, r.fair, r.bad, r.condition)
    nested = runs.quotes_nested(spark, sf001).collect()
    assert len(nested) == len(flat)
    for rec in nested:
        assert [q.intent for q in rec.quotes] == list(CHANNELS)
        for q in rec.quotes:
            assert flat[rec.request_id][q.intent] == (q.excellent, q.good, q.fair, q.bad, rec.condition)


def test_audit_residuals_report_their_own_loss(spark, sf001):
    rows = runs.audit_residuals(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.price > 0 and abs(r.loss) > 0.05
        assert math.isclose(r.loss, (r.prediction - r.price) / r.price, rel_tol=1e-9, abs_tol=1e-12)


def test_reconciled_families_share_date_and_keep_prior_price(spark, sf001):
    from pricebook.operators.catalog import book_lookup
    t = Tables(spark, sf001)
    out = runs.reconcile_wholesale(spark, sf001)
    assert out.count() == t.book.filter(F.col("control").isin("自动", "手动")).count()
    rows = out.collect()
    assert all(r.step3_price == r.median_price or (r.step3_price is None and r.median_price is None) for r in rows)
    prior = {(r.detail_slug, r.control): r.median_price for r in book_lookup(t.book, ["control"]).collect()}
    assert all(r.prior_price == prior.get((r.detail_slug, r.control)) for r in rows)
    stamped = [r for r in rows if r.update_time == dt.date(2019, 7, 1)]
    assert stamped, "some family should be re-priced from accepted wholesale evidence"


def test_fit_diagnostics_fitted_values_follow_the_fits(spark, sf001):
    from pricebook.operators import book as B
    t = Tables(spark, sf001)
    diag = runs.fit_diagnostics(spark, sf001)
    kinds = {r.fit for r in diag.select("fit").distinct().collect()}
    assert kinds == {"trim", "lag", "mileage", "region"}
    slopes = {str(r.used_years): r.k for r in B.slopes_from(runs._clean(t)).collect()}
    for r in diag.filter(F.col("fit") == "trim").collect():
        assert math.isclose(r.fitted, slopes[r.segment] * r.x, rel_tol=1e-9, abs_tol=1e-12)
    for r in diag.filter(F.col("fit") == "lag").collect():
        assert (r.x >= 0) == (r.observed >= 0)


def test_experiments_cover_rounds_histograms_and_importances(spark, sf001):
    rows = runs.compare_experiments(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault((r.experiment, r.kind.split(":")[0]), []).append(r)
    for exp in ("basic_price", "anchored_ratio"):
        rounds = sorted(r.key for r in by[(exp, "round")])
        assert rounds == [float(i) for i in range(1, len(rounds) + 1)]
        assert all(0 <= r.key < 40 for r in by[(exp, "histogram")])
        assert math.isclose(sum(r.value for r in by[(exp, "importance")]), 1.0, rel_tol=1e-6)
