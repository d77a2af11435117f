"""Accuracy, coverage and diagnostic reports, sampling and request drafting.

Reports over the large logs (predictions, listings, requests) aggregate with
partial (map-side) aggregation into small results; only those small results
are ever joined to grids or sorted.  Samples are drawn by ordering on a
seeded hash, so they are reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, PRICE_BANDS, PricingConfig
from pricebook.functions import lowest_row, price_band, round3, tolerance, used_years
from pricebook.operators.catalog import FAMILY, base_trims, book_lookup, current_export
from pricebook.operators.fit import same_year

# ------------------------------------------------------------------ accuracy


def is_hit(price: str = "price", predicted: str = "buy_price") -> Column:
    """Whether a prediction lies within the price-tiered tolerance; false without one."""
    t = tolerance(F.col(price))
    return F.coalesce(F.col(predicted).between(F.col(price) - t, F.col(price) + t), F.lit(False))


def score_accuracy(predictions: DataFrame) -> DataFrame:
    """Hit within the price-tiered tolerance, and price band, per prediction."""
    return predictions.dropDuplicates(["id"]).select(
        "id", "created_on", "price", "buy_price", tolerance(F.col("price")).alias("tolerance"),
        is_hit().alias("hit"), price_band(F.col("price")).alias("band"))


def _binned(scored: DataFrame, before) -> DataFrame:
    rows = scored.filter(F.col("created_on") < F.lit(before).cast("timestamp")) \
        .withColumn("_d", F.to_date("created_on"))
    start = rows.agg(F.min("_d").alias("_start"))
    return rows.crossJoin(F.broadcast(start)).withColumn(
        "_bin", F.floor(F.datediff("_d", "_start") / 7).cast("int"))


def _weekly(binned: DataFrame, keys: list[str]) -> DataFrame:
    return binned.groupBy(*keys, "_bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("hit")).alias("hits"))


def _grid(binned: DataFrame) -> DataFrame:
    bounds = binned.agg(F.min("_start").alias("_start"), F.max("_bin").alias("_last"))
    return bounds.select("_start", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_bin"))


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    return df.select(*keys, F.date_add("_start", (F.col("_bin") + 1) * 7).alias("week_end"),
                     n.alias("n"), hits.alias("hits"),
                     F.when(n > 0, hits / n).alias("hit_rate"))


def weekly_accuracy(scored: DataFrame, before="2019-07-01") -> DataFrame:
    """Hit rate and count in seven-day bins from the first date, empty bins included.

    Each bin is labelled by its exclusive end date.
    """
    b = _binned(scored, before)
    counts = _weekly(b, [])
    grid = _grid(b)
    return _finish(grid.join(counts, "_bin", "left"), []).orderBy("week_end")


def weekly_accuracy_by_band(scored: DataFrame, before="2019-07-01") -> DataFrame:
    """Weekly hit rate per price band, all bands on the overall weekly grid."""
    spark = scored.sparkSession
    b = _binned(scored, before)
    counts = _weekly(b.filter(F.col("band").isNotNull()), ["band"])
    bands = spark.createDataFrame([(label, i) for i, (label, _) in enumerate(PRICE_BANDS)], "band string, _o int")
    grid = _grid(b).crossJoin(F.broadcast(bands))
    out = grid.join(counts, ["band", "_bin"], "left")
    return _finish(out.orderBy("_o", "_bin"), ["band"])


def accuracy_report(scored: DataFrame, before="2019-07-01") -> DataFrame:
    overall = weekly_accuracy(scored, before).select(F.lit("all").alias("band"), "*")
    return overall.unionByName(weekly_accuracy_by_band(scored, before))


def error_summary(backtest: DataFrame, *keys: str) -> DataFrame:
    """Share of deals within 5% and over 30%, and log errors of both estimates, for each value of ``keys``."""
    both = F.col("new_sell_price").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
    rate = F.try_divide(F.abs(F.col("new_sell_price") - F.col("price")), F.col("price"))
    pos_new = (F.col("new_sell_price") > 0) & (F.col("price") > 0)
    pos_old = (F.col("eval_price") > 0) & (F.col("price") > 0)
    sq_new = F.pow(F.log(F.col("new_sell_price")) - F.log(F.col("price")), 2)
    sq_old = F.pow(F.log(F.col("eval_price")) - F.log(F.col("price")), 2)
    return backtest.groupBy(*keys).agg(
        F.count_if(both).alias("n"),
        F.count_if(both & (rate <= 0.05)).alias("n_within_5"),
        F.count_if(both & (rate > 0.30)).alias("n_over_30"),
        F.sqrt(F.avg(F.when(pos_new, sq_new))).alias("log_error_new"),
        F.sqrt(F.avg(F.when(pos_old, sq_old))).alias("log_error_old"),
        F.count_if(pos_new).alias("n_log_new"),
        F.count_if(pos_old).alias("n_log_old"))


# ------------------------------------------------------------------ book reports


def retention_curves(book: DataFrame) -> DataFrame:
    """Book price over list price of each family's base trim, by model and age."""
    base = base_trims(book_lookup(book))
    return base.select("model_slug", "online_year", "used_years", "detail_slug",
                       F.try_divide(F.col("median_price"), F.col("price_bn")).alias("hedge"))


def brand_areas(categories: DataFrame) -> DataFrame:
    """The origin of each outside brand, from its category row with the lowest id."""
    brands = categories.filter(F.col("outside_brand_id").isNotNull()) \
        .select(F.col("outside_brand_id").alias("brand_slug"), "id", "brand_area")
    return lowest_row(brands, ["brand_slug"], ["id"]).select("brand_slug", "brand_area")


def retention_table(book: DataFrame, brands: DataFrame) -> DataFrame:
    """Median retention ``_h`` per age and brand origin: one row for each pair."""
    curves = retention_curves(book).filter(F.col("hedge").isNotNull()) \
        .join(book_lookup(book).select("detail_slug", "brand_slug"), "detail_slug")
    return (curves.join(brands, "brand_slug").filter(F.col("brand_area").isNotNull())
            .groupBy("used_years", "brand_area").agg(F.median("hedge").alias("_h")))


def price_from_retention(catalog: DataFrame, book: DataFrame, categories: DataFrame,
                         cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price trims from a retention table looked up by age and brand origin."""
    brands = brand_areas(categories)
    trims = (catalog.filter(F.col("price_bn").isNotNull()).join(brands, "brand_slug")
             .filter(F.col("brand_area").isNotNull())
             .withColumn("used_years", used_years("online_year", cfg)))
    out = trims.join(F.broadcast(retention_table(book, brands)), ["used_years", "brand_area"], "left")
    h3 = round3(F.col("_h"))
    return out.select("detail_slug", "used_years", "brand_area", h3.alias("hedge"),
                      round3(F.col("price_bn") * h3).alias("price"))


def price_unbooked_trims(catalog: DataFrame, book: DataFrame, categories: DataFrame, appraisals: DataFrame,
                         cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price catalog trims that have no book price from a retention rate.

    The rate is that of the family's latest appraisal where there is one,
    else the median of the trim's age and brand origin; ``source`` says
    which.  Trims with neither stay, without a price.
    """
    booked = book.filter(F.col("median_price").isNotNull()).select("detail_slug")
    trims = (catalog.filter(F.col("price_bn").isNotNull()).join(booked, "detail_slug", "left_anti")
             .withColumn("used_years", used_years("online_year", cfg)))
    latest = F.max(F.struct("appraised_at", "median_price", -F.col("detail_slug"),
                            (F.col("median_price") / F.col("price_bn")).alias("rate")))
    by_hand = appraisals.filter("median_price IS NOT NULL AND price_bn > 0").groupBy(*FAMILY) \
        .agg(latest.alias("_a")).select(*FAMILY, F.col("_a.rate").alias("_k"))
    brands = brand_areas(categories)
    rates = (trims.join(by_hand, FAMILY, "left").join(brands, "brand_slug", "left")
             .join(F.broadcast(retention_table(book, brands)), ["used_years", "brand_area"], "left"))
    source = F.when(F.col("_k").isNotNull(), "appraisal").when(F.col("_h").isNotNull(), "retention")
    rate = round3(F.coalesce("_k", "_h"))
    return rates.select("detail_slug", "used_years", source.alias("source"), rate.alias("rate"),
                        round3(F.col("price_bn") * rate).alias("price"))


def coverage_report(listings: DataFrame, book: DataFrame) -> DataFrame:
    """Listings, ids, brands, models and trims seen, against the book's totals.

    Distinct ids need one shuffle of ids; everything else is counted from one
    row per (brand, model, trim), a catalog-sized table, instead of expanding
    every listing once per distinct count.
    """
    ids = listings.filter(F.col("id").isNotNull()).select("id").distinct() \
        .agg(F.count(F.lit(1)).alias("n_ids"))
    booked = book.select("detail_slug", F.lit(True).alias("_booked")).distinct()
    seen = (listings.groupBy("brand_slug", "model_slug", "detail_slug").agg(F.count(F.lit(1)).alias("_n"))
            .join(booked, "detail_slug", "left")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
                 F.count_distinct("brand_slug").alias("n_brands"),
                 F.count_distinct("model_slug").alias("n_models"),
                 F.count_distinct("detail_slug").alias("n_trims"),
                 F.count_distinct(F.when(F.col("_booked"), F.col("detail_slug"))).alias("covered_trims")))
    bk = book.agg(F.count(F.lit(1)).alias("book_rows"),
                  F.count_distinct("brand_slug").alias("book_brands"),
                  F.count_distinct("model_slug").alias("book_models"),
                  F.count_distinct("detail_slug").alias("book_trims"))
    return seen.crossJoin(ids).crossJoin(bk).select(
        "n_rows", "n_ids", "n_brands", "n_models", "n_trims", "book_rows", "book_brands", "book_models",
        "book_trims", "covered_trims")


def trim_price_profile(listings: DataFrame, trims: DataFrame) -> DataFrame:
    """All-years and same-year median price per public key and evidence type.

    Listings are first compressed to (trim, type, price, same-year) counts,
    so only that compressed table is joined to the keys and fanned out for
    trims with two keys; the medians then use those counts as frequencies.
    """
    from pricebook.functions import is_number
    keys = current_export(trims).filter(F.col("catalog_detail_id").isNotNull()) \
        .select(F.col("catalog_detail_id").alias("detail_slug"), "detail_model_slug")
    rows = listings.filter(is_number("price") & (F.col("price") > 0))
    counts = rows.groupBy("detail_slug", "type", "price",
                          (F.col("year") == F.col("online_year")).alias("_sy")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    j = counts.join(keys, "detail_slug")
    return j.groupBy("detail_model_slug", "type").agg(
        F.sum("_c").alias("n"),
        F.percentile(F.col("price"), F.lit(0.5), F.col("_c")).alias("median_all"),
        F.percentile(F.when(F.col("_sy"), F.col("price")), F.lit(0.5), F.col("_c")).alias("median_same_year"))


def request_volume_report(requests: DataFrame, since="2019-06-15 00:00:00") -> DataFrame:
    """Daily requests naming a trim key, per calling domain, since a cutoff."""
    rows = requests.filter(F.col("request_time") > F.lit(since).cast("timestamp"))
    return (rows.groupBy("domain", F.to_date("request_time").alias("add_date"))
            .agg(F.count("model_detail_slug").alias("n")).orderBy("domain", "add_date"))


def approx_coverage_counts(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids, trims and cities per marketplace domain.

    HyperLogLog++ sketches of fixed size per domain, whatever its row count.
    """
    return listings.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"),
        F.approx_count_distinct("detail_slug", rsd).alias("approx_trims"),
        F.approx_count_distinct("city", rsd).alias("approx_cities"))


def browse_book(book: DataFrame, where=None, n: int = 100) -> DataFrame:
    """The first ``n`` book rows in catalog order, after an optional filter.

    The limit runs as a top-k per partition, so only ``n`` rows per
    partition travel to the final sort.
    """
    rows = book.filter(where) if where is not None else book
    order = [F.col("brand_slug").asc_nulls_last(), F.col("model_slug").asc_nulls_last(),
             F.col("online_year").asc_nulls_last(), F.col("price_bn").asc_nulls_last(),
             F.col("detail_slug").asc_nulls_last(), F.col("detail_model_slug").asc_nulls_last()]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *book.columns)


# ------------------------------------------------------------------ sampling


def global_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Exact 1-based rank of every row in ``order`` without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and the partition offsets from a small per-partition count table.  The
    sorted table is written once so both uses see the same partitioning.
    """
    from pricebook.sources import materialize
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered, "ranked")
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", (F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c")).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_mid", "_pid", "_local", "_off"))


def seeded_order(key, seed: str = "7"):
    """md5 hex of the seed followed by the key's decimal text."""
    return F.md5(F.concat(F.lit(seed), F.col(key).cast("string")))


def split_train_test(listings: DataFrame, n: int | None = 100000, fraction: float | None = None,
                     seed: str = "7") -> DataFrame:
    """Seeded exact-size training sample of listing ids; the rest held out.

    Either ``n`` rows or ``floor(fraction * count)`` rows are in training.
    """
    from pricebook.operators.clean import dedupe_listings
    ids = dedupe_listings(listings.select("id", "create_time")).select("id") \
        .withColumn("_h", seeded_order("id", seed))
    ranked = global_rank(ids, ["_h", "id"])
    if fraction is not None:
        total = ranked.agg(F.count(F.lit(1)).alias("_t"))
        ranked = ranked.crossJoin(F.broadcast(total)).withColumn(
            "_n", F.floor(F.col("_t") * fraction)).drop("_t")
        return ranked.select("id", "rank", (F.col("rank") <= F.col("_n")).alias("train"))
    return ranked.select("id", "rank", (F.col("rank") <= n).alias("train"))


def spot_check_requests(trims: DataFrame, catalog: DataFrame, geo: DataFrame, n: int = 99,
                        seed: str = "7", cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """A seeded sample of standard valuation requests over active base trims."""
    base = base_trims(catalog).select(F.col("detail_slug").alias("catalog_detail_id"))
    cand = (current_export(trims).filter((F.col("status") == "Y") & F.col("year").between(2016, 2018))
            .join(base, "catalog_detail_id", "left_semi"))
    one = lowest_row(cand.select("detail_model_slug", "id", "year"), ["detail_model_slug"], ["id"])
    pick = one.withColumn("_h", seeded_order("detail_model_slug", seed)).orderBy("_h", "detail_model_slug") \
        .limit(n)
    ranked = pick.withColumn("rank", F.row_number().over(Window.orderBy("_h", "detail_model_slug")))
    k = ranked.agg(F.count(F.lit(1)).alias("_k"))
    cities = geo.select("city", "city_id").dropDuplicates(["city"]).orderBy("city_id").limit(7) \
        .withColumn("_ci", F.row_number().over(Window.orderBy("city_id")))
    full = F.floor(F.col("_k") / 6) * 6
    idx = F.when(F.col("rank") <= full, (F.col("rank") - 1) % 6 + 1).otherwise(F.lit(7))
    j = ranked.crossJoin(F.broadcast(k)).withColumn("_ci", idx.cast("int")) \
        .join(F.broadcast(cities), "_ci", "left")
    age = F.lit(cfg.year) - F.col("year")
    mile = F.when(age == 0, F.lit(0.5)).otherwise(2.0 * age)
    return j.select(F.col("rank").cast("int").alias("rank"), F.col("detail_model_slug").alias("model_detail_slug"),
                    "city", F.col("year").alias("reg_year"), F.lit(3).alias("reg_month"),
                    F.lit(cfg.year).alias("deal_year"), F.lit(cfg.month).alias("deal_month"),
                    mile.cast("double").alias("mile"))


def comparison_requests(catalog: DataFrame, matches: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One standard request per matched base trim and gearbox, for an outside source."""
    from pricebook.operators.catalog import resolve_best_match
    cand = catalog.filter(F.col("control").isNotNull())
    base = base_trims(cand, family=["brand_slug", "model_slug", "online_year", "control"])
    best = resolve_best_match(base, matches).filter("matched")
    j = base.select("detail_slug", "control", "online_year").join(best, "detail_slug")
    reg = F.least(F.col("online_year"), F.lit(cfg.year))
    age = F.lit(cfg.year) - F.col("reg_year")
    out = j.withColumn("reg_year", reg.cast("int")).withColumn(
        "mile", F.when(age == 0, F.lit(0.5)).otherwise(2.0 * age).cast("double"))
    key = F.concat(F.lit("q"), F.col("model_id").cast("string"), F.lit("-"), F.col("reg_year").cast("string"),
                   F.lit("-3-"), F.format_string("%.2f", F.col("mile")))
    return out.select("detail_slug", "control", "model_id", "reg_year", F.lit(3).alias("reg_month"), "mile",
                      key.alias("request_key")).distinct()


# ------------------------------------------------------------------ diagnostics


def fit_diagnostics(clean: DataFrame, geo: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Observed beside fitted values for the four fits, as one long table.

    ``fit`` names the fit, ``segment`` its key (age, gearbox or province),
    ``x`` the regressor and ``observed``/``fitted`` the response.
    """
    from pricebook.operators import fit as FT
    from pricebook.operators.clean import derive_age_features
    deltas = FT.trim_deltas(clean, cfg)
    slopes = FT.fit_trim_slopes(deltas)
    trim = deltas.join(F.broadcast(slopes.select("used_years", "k")), "used_years").select(
        F.lit("trim").alias("fit"), F.col("used_years").cast("string").alias("segment"),
        F.col("price_bn_div").alias("x"), F.col("price_div").alias("observed"),
        (F.col("k") * F.col("price_bn_div")).alias("fitted"))
    reg = FT.registration_deltas(clean)
    lag_k = FT.fit_registration_slope(reg).filter(F.col("segment") == "all").select(F.col("k").alias("_k"))
    same_sign = ((F.col("warehouse_year") >= 0) & (F.col("rate") >= 0)) | \
        ((F.col("warehouse_year") < 0) & (F.col("rate") < 0))
    lag = reg.filter(same_sign).crossJoin(F.broadcast(lag_k)).select(
        F.lit("lag").alias("fit"), F.lit("all").alias("segment"),
        F.col("warehouse_year").cast("double").alias("x"), F.col("rate").alias("observed"),
        (F.col("_k") * F.col("warehouse_year")).alias("fitted"))
    mp = FT.fit_mileage_params(clean, cfg)
    sy = same_year(clean)
    keys = ["detail_slug", "province", "online_year"]
    med = sy.groupBy(*keys).agg(F.median("price").alias("_m"))
    mpts = (derive_age_features(sy.join(med, keys), cfg)
            .withColumn("rate", F.try_divide(F.col("price") - F.col("_m"), F.col("_m")))
            .filter(F.col("mile_per_month") < 1).crossJoin(F.broadcast(mp)))
    mileage = mpts.select(F.lit("mileage").alias("fit"), F.lit("all").alias("segment"),
                          F.col("mile_per_month").alias("x"), F.col("rate").alias("observed"),
                          (F.col("k") * F.col("mile_per_month") + F.col("b")).alias("fitted"))
    rp = F.broadcast(FT.fit_region_params(clean, geo, cfg).select("province", "k", "b").dropDuplicates(["province"]))
    rpts = FT.region_points(clean, cfg)
    region = rpts.join(rp, "province").select(
        F.lit("region").alias("fit"), F.col("province").alias("segment"), F.col("price").alias("x"),
        F.col("_y").alias("observed"), (F.col("k") * F.col("price") + F.col("b")).alias("fitted"))
    return trim.unionByName(lag).unionByName(mileage).unionByName(region)


def price_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricebook.operators.book import build_book, price_drift, slopes_from
    from pricebook.operators.clean import EVIDENCE_COLUMNS, clean_listings
    from pricebook.sources import Tables, materialize
    t = Tables(spark, data_dir)
    clean = materialize(clean_listings(t.listings, t.geo).select(*EVIDENCE_COLUMNS), "price_evidence")
    new = build_book(clean, t.catalog, slopes_from(clean))
    return price_drift(new, t.book)
