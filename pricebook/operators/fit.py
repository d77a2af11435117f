"""Medians and fitted adjustments.

Exact medians use Spark's ``median`` aggregate, whose state per group is a
count per distinct price (prices are quoted to the cent of a wan), not the
rows themselves, and which merges partial states map-side.  Least-squares
fits are closed-form aggregates (``sum`` and ``regr_*``), one pass each.
Grid scans aggregate over the data once per grid point of one axis only and
expand the other axis after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, RETAIL, WHOLESALE, PricingConfig
from pricebook.functions import lowest_row, used_years
from pricebook.operators.clean import derive_age_features, geo_lookup, is_number

FAMILY = ["brand_slug", "model_slug", "online_year"]

#: What the same-year medians and the region lines read of a cleaned listing.
SAME_YEAR_COLUMNS = ["brand_slug", "model_slug", "detail_slug", "online_year", "price_bn", "control", "year", "price",
                     "province"]


def same_year(listings: DataFrame) -> DataFrame:
    """Listings registered in their model year."""
    return listings.filter(F.col("year") == F.col("online_year"))


def trim_median(listings: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Exact median price and row count per trim (and optional extra keys).

    The trim attributes are constant within a trim and are carried with
    ``max``.
    """
    keys = ["detail_slug"] + list(extra_keys or [])
    carried = [F.max(c).alias(c) for c in ("brand_slug", "model_slug", "online_year", "price_bn", "control")
               if c not in keys]
    return listings.groupBy(*keys).agg(*carried, F.count(F.lit(1)).alias("n"),
                                       F.median("price").alias("median_price"))


def trim_medians(clean: DataFrame) -> DataFrame:
    """Exact same-year median per (trim, province) and per trim overall.

    One aggregation with two grouping sets; the per-trim row has a null
    province.  No grand-total set, so no single task sees all rows.
    """
    sy = same_year(clean)
    agg = sy.groupingSets([["detail_slug", "province"], ["detail_slug"]], "detail_slug", "province").agg(
        F.max("brand_slug").alias("brand_slug"),
        F.max("model_slug").alias("model_slug"),
        F.max("online_year").alias("online_year"),
        F.max("price_bn").alias("price_bn"),
        F.count(F.lit(1)).alias("n"),
        F.median("price").alias("median_price"))
    return agg.select("brand_slug", "model_slug", "detail_slug", "online_year", "price_bn",
                      "province", "n", "median_price")


def capped_medians(clean: DataFrame, seg: list[str] | tuple = ()) -> DataFrame:
    """The lower of each trim's same-year median and all-years median.

    One aggregation computes both medians; trims without same-year rows are
    dropped before taking the minimum.  ``seg`` adds segment keys (such as
    the gearbox) so several segments are computed in one plan.
    """
    sy = F.col("year") == F.col("online_year")
    agg = clean.groupBy("detail_slug", *seg).agg(
        F.median(F.when(sy, F.col("price"))).alias("median_same_year"),
        F.median("price").alias("median_all"))
    return (agg.filter(F.col("median_same_year").isNotNull())
            .withColumn("capped", F.least("median_same_year", "median_all")))


def same_year_medians(clean: DataFrame, seg: list[str] | tuple = ()) -> DataFrame:
    """Exact same-year median per trim with a list price (one row per trim and segment)."""
    return trim_median(same_year(clean).filter(F.col("price_bn").isNotNull()), list(seg))


def trim_deltas(clean: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG, seg: list[str] | tuple = (),
                medians: DataFrame | None = None) -> DataFrame:
    """Gaps of each trim to the cheapest-listed trim of its model and age.

    Works on one row per trim (the same-year median): the window runs over
    that catalog-sized table, one small partition per model and age, so the
    listings are aggregated once and never windowed.  ``seg`` adds segment
    keys (such as the gearbox) to every group.  ``medians`` may pass the
    ``same_year_medians`` table when it is already computed.
    """
    med = (medians if medians is not None else same_year_medians(clean, seg)) \
        .withColumn("used_years", used_years("online_year", cfg))
    w = Window.partitionBy(*seg, "model_slug", "used_years").orderBy("price_bn", "detail_slug")
    ranked = med.select(*seg, "model_slug", "used_years", "detail_slug", "price_bn", "median_price",
                        F.row_number().over(w).alias("_rn"),
                        F.first("price_bn").over(w).alias("_bn0"),
                        F.first("median_price").over(w).alias("_m0"))
    out = ranked.filter(F.col("_rn") > 1).select(
        *seg, "model_slug", "used_years", "detail_slug",
        (F.col("price_bn") - F.col("_bn0")).alias("price_bn_div"),
        (F.col("median_price") - F.col("_m0")).alias("price_div"))
    return out.filter((F.col("price_bn_div") <= cfg.max_price_bn_div) & (F.col("price_div") > 0))


def through_origin_slope(points: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Least squares ``y = k * x`` per group: ``k = sum(xy) / sum(xx)``."""
    return points.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col(x) * F.col(y)), F.sum(F.col(x) * F.col(x))).alias("k"),
        F.count(F.lit(1)).alias("n"))


def fit_trim_slopes(deltas: DataFrame, seg: list[str] | tuple = ()) -> DataFrame:
    """Per age (and segment), how much of a list-price gap survives in used prices.

    Ages with fewer than two points are not fitted.
    """
    return (through_origin_slope(deltas, [*seg, "used_years"], "price_bn_div", "price_div")
            .filter(F.col("n") >= 2).select(*seg, "used_years", "k", "n"))


def registration_deltas(clean: DataFrame) -> DataFrame:
    """Each registration lag's median against the lag-0 median of its trim."""
    med = (clean.withColumn("warehouse_year", (F.col("year") - F.col("online_year")).cast("int"))
           .groupBy("detail_slug", "warehouse_year")
           .agg(F.median("price").alias("median_price"), F.max("control").alias("control")))
    w = Window.partitionBy("detail_slug")
    base = F.max(F.when(F.col("warehouse_year") == 0, F.col("median_price"))).over(w)
    out = (med.withColumn("base_price", base).withColumn("_n", F.count(F.lit(1)).over(w))
           .filter(F.col("base_price").isNotNull() & (F.col("_n") >= 2)))
    return out.select("detail_slug", "warehouse_year", "median_price", "base_price",
                      (F.col("median_price") - F.col("base_price")).alias("price_div"),
                      F.try_divide(F.col("median_price") - F.col("base_price"),
                                   F.col("base_price")).alias("rate"),
                      "control")


def fit_registration_slope(deltas: DataFrame) -> DataFrame:
    """Through-origin slope of rate on registration lag, overall and per gearbox."""
    k = F.try_divide(F.sum(F.col("warehouse_year") * F.col("rate")),
                     F.sum(F.col("warehouse_year") * F.col("warehouse_year")))
    fits = deltas.rollup("control").agg(k.alias("k"), F.count(F.lit(1)).alias("n"), F.grouping("control").alias("_all"))
    return fits.filter("_all = 1 OR control IS NOT NULL").select(
        F.when(F.col("_all") == 1, "all").otherwise(F.col("control")).alias("segment"), "k", "n")


def _line(x: str, y: str):
    """(k, b) of least squares ``y = k x + b``; zero when degenerate."""
    k = F.regr_slope(F.col(y), F.col(x))
    b = F.regr_intercept(F.col(y), F.col(x))
    return k, b


def region_points(clean: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG, medians: DataFrame | None = None) -> DataFrame:
    """Same-year listings of each family's base trim, with ``_y`` = price minus that trim's median.

    The base trim is the family's cheapest observed trim; only rows priced
    under the cap are kept.  ``medians`` may pass the ``same_year_medians``
    table when it is already computed.
    """
    med = medians if medians is not None else same_year_medians(clean)
    base = lowest_row(med, FAMILY, ["price_bn", "detail_slug"])
    return (same_year(clean).filter(F.col("price") < cfg.region_price_cap)
            .join(base.select("detail_slug", F.col("median_price").alias("_m")), "detail_slug")
            .withColumn("_y", F.col("price") - F.col("_m")))


def fit_region_params(clean: DataFrame, geo: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                      medians: DataFrame | None = None) -> DataFrame:
    """Per-province price adjustment lines, published one row per geo city.

    Evidence is the same-year listings of each family's base trim (cheapest
    observed trim).  Each listing's gap to that trim's median is regressed on
    its price, per province.  Provinces without usable rows get (0, 0).
    ``medians`` may pass the ``same_year_medians`` table.
    """
    pts = region_points(clean, cfg, medians)
    k, b = _line("price", "_y")
    fits = pts.groupBy("province").agg(k.alias("k"), b.alias("b"), F.count(F.lit(1)).alias("_n"))
    ok = (F.col("_n") >= 2) & F.col("k").isNotNull() & F.col("b").isNotNull()
    fits = fits.select("province", F.when(ok, F.col("k")).otherwise(0.0).alias("k"),
                       F.when(ok, F.col("b")).otherwise(0.0).alias("b"))
    cities = geo_lookup(geo).select("city", "province")
    return (cities.join(F.broadcast(fits), "province", "left")
            .select("city", "province", F.coalesce("k", F.lit(0.0)).alias("k"),
                    F.coalesce("b", F.lit(0.0)).alias("b")))


def fit_mileage_params(clean: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One line of relative price deviation on mileage per month."""
    sy = same_year(clean)
    keys = ["detail_slug", "province", "online_year"]
    med = sy.groupBy(*keys).agg(F.median("price").alias("_m"))
    pts = (derive_age_features(sy.join(med, keys), cfg)
           .withColumn("rate", F.try_divide(F.col("price") - F.col("_m"), F.col("_m")))
           .filter(F.col("mile_per_month").isNotNull() & (F.col("mile_per_month") < 1)))
    k, b = _line("mile_per_month", "rate")
    fit = pts.agg(k.alias("k"), b.alias("b"), F.count(F.lit(1)).alias("n"))
    ok = (F.col("n") >= 2) & F.col("k").isNotNull() & F.col("b").isNotNull()
    return fit.select(F.when(ok, F.col("k")).otherwise(0.0).alias("k"),
                      F.when(ok, F.col("b")).otherwise(0.0).alias("b"), "n")


def approx_trim_medians(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per trim with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does
    not grow with a hot trim; the returned value's rank is within
    ``n / accuracy`` of the true median rank.
    """
    rows = listings.filter(is_number("price") & (F.col("price") > 0))
    return rows.groupBy("detail_slug").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"))


def fit_decay_rate(points: DataFrame, keys: list[str], c: float = 1.0,
                   steps: int = 1000, step: float = 0.001) -> DataFrame:
    """Per group, fit ``y = c * exp(k x)`` by scanning k = 0, -step, ...

    Returns the first grid k whose next value has a larger error, or the last
    grid value.  The points of one group are bounded (one per model year of a
    model), so they are gathered into one array per group and scanned with
    higher-order functions; the scan itself never leaves the JVM.
    """
    pts = points.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("x").cast("double").alias("x"),
                                F.col("y").cast("double").alias("y"))).alias("_p"),
        F.count(F.lit(1)).alias("n"))

    def err(j):
        kk = -j.cast("double") * step
        return F.aggregate("_p", F.lit(0.0),
                           lambda acc, p: acc + F.pow(p["y"] - F.lit(c) * F.exp(kk * p["x"]), 2))

    errs = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda j: err(j))
    scored = pts.withColumn("_e", errs)
    first_rise = F.array_min(F.filter(
        F.sequence(F.lit(0), F.lit(steps - 2)),
        lambda j: F.element_at("_e", j + 2) > F.element_at("_e", j + 1)))
    j = F.coalesce(first_rise, F.lit(steps - 1))
    return scored.select(*keys, (-j.cast("double") * step).alias("k"),
                         F.element_at("_e", j + 1).alias("err"), "n")


def margin_pairs(clean: DataFrame) -> DataFrame:
    """Per trim with both kinds of evidence: retail median and wholesale median."""
    med = clean.groupBy("detail_slug").agg(
        F.median(F.when(F.col("type") == RETAIL, F.col("price"))).alias("retail"),
        F.median(F.when(F.col("type") == WHOLESALE, F.col("price"))).alias("wholesale"))
    return (med.filter(F.col("retail").isNotNull() & F.col("wholesale").isNotNull())
            .select("detail_slug", F.col("retail").alias("x"),
                    ((F.col("retail") - F.col("wholesale")) / F.col("retail")).alias("y")))


def fit_margin_curve(pairs: DataFrame, c_steps: int = 999, k_steps: int = 1000,
                     c_step: float = 0.01, k_step: float = 0.01) -> DataFrame:
    """Fit ``y = c * x ** k`` on a grid of c > 0 and k <= 0.

    For each c the k scan stops before the first rise of the error.  The data
    is aggregated once per k grid value only (sums of y*y, y*e and e*e with
    e = x ** k), and the c axis is expanded afterwards on that small table, so
    the data is read once whatever the grid size.
    """
    spark = pairs.sparkSession
    kgrid = spark.range(k_steps).select(F.col("id").cast("int").alias("j"),
                                        (-F.col("id").cast("double") * k_step).alias("k"))
    e = F.pow(F.col("x"), F.col("k"))
    sums = (pairs.crossJoin(F.broadcast(kgrid))
            .groupBy("j", "k").agg(F.sum(F.col("y") * F.col("y")).alias("syy"),
                                   F.sum(F.col("y") * e).alias("sye"),
                                   F.sum(e * e).alias("see"),
                                   F.count(F.lit(1)).alias("n")))
    cgrid = spark.range(1, c_steps + 1).select((F.col("id").cast("double") * c_step).alias("c"))
    grid = cgrid.crossJoin(F.broadcast(sums)).withColumn(
        "err", F.col("syy") - 2 * F.col("c") * F.col("sye") + F.col("c") * F.col("c") * F.col("see"))
    w = Window.partitionBy("c").orderBy("j")
    rises = grid.withColumn("_next", F.lead("err").over(w))
    stop = (rises.filter((F.col("_next") > F.col("err")) | F.col("_next").isNull())
            .groupBy("c").agg(F.min(F.struct("j", "k", "err", "n")).alias("_s")))
    best = stop.agg(F.min(F.struct(F.col("_s.err"), F.col("c"), F.col("_s.k"), F.col("_s.n"))).alias("_b"))
    return best.select(F.col("_b.c").alias("c"), F.col("_b.k").alias("k"),
                       F.col("_b.err").alias("err"), F.col("_b.n").alias("n"))


def select_best_line(points: DataFrame, keys: list[str], candidates: DataFrame | None = None) -> DataFrame:
    """Per group, the candidate (k, b) with least squared error of ``y = k x + b``.

    Candidates default to k in -0.20..0 by 0.01 and b in 0.50..1.00 by
    0.05.  The candidate table is a fixed small grid and is broadcast; ties go
    to the smaller k, then the smaller b.
    """
    spark = points.sparkSession
    if candidates is None:
        ks = spark.range(21).select(((F.col("id") - 20).cast("double") / 100).alias("k"))
        bs = spark.range(11).select(((F.col("id") * 5 + 50).cast("double") / 100).alias("b"))
        candidates = ks.crossJoin(bs)
    sse = F.sum(F.pow(F.col("y") - F.col("k") * F.col("x") - F.col("b"), 2))
    scored = points.crossJoin(F.broadcast(candidates)).groupBy(*keys, "k", "b").agg(sse.alias("sse"))
    best = scored.groupBy(*keys).agg(F.min(F.struct("sse", "k", "b")).alias("_b"))
    return best.select(*keys, F.col("_b.k").alias("k"), F.col("_b.b").alias("b"),
                       F.col("_b.sse").alias("sse"))
