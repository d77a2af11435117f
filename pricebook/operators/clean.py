"""Listing hygiene: quality rules, segmentation, sparse trims and outliers.

Per-trim statistics are computed with ``groupBy`` aggregates (partial
aggregation runs map-side, so a trim holding a large share of all listings
costs one row of state per task) and joined back to the listings, instead of
windows that would put a whole hot trim into one task.  The joins hash the
statistics and let the listings pass by: a merge join would sort them, and
hold all listings of a hot trim in the memory of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, PricingConfig
from pricebook.functions import is_number, used_years

#: What the fits and the book read of a cleaned listing.
EVIDENCE_COLUMNS = ["brand_slug", "model_slug", "detail_slug", "online_year", "price_bn", "control", "year", "month",
                    "mile", "price", "type", "province"]


def geo_lookup(geo: DataFrame) -> DataFrame:
    """City to province (and ids), one row per city; small and fixed in size."""
    return geo.select("city", "province", "province_id", "city_id").dropDuplicates(["city"])


def quality_failure(listings: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                    known_city: str = "_known_city") -> F.Column:
    """Name of the first quality rule a row breaks, or null when it passes.

    Rules in order: price, price_bn, year, month, city.  ``known_city`` is a
    boolean column that says whether the city is a geo city.
    """
    return (F.when(~(is_number("price") & (F.col("price") > 0)), F.lit("price"))
            .when(~(is_number("price_bn") & (F.col("price_bn") > 0)), F.lit("price_bn"))
            .when(~(F.col("year") <= cfg.year) | F.col("year").isNull(), F.lit("year"))
            .when(~F.col("month").between(1, 12) | F.col("month").isNull(), F.lit("month"))
            .when(~F.coalesce(F.col(known_city), F.lit(False)), F.lit("city")))


def validate_listings(listings: DataFrame, geo: DataFrame,
                      cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep listings that pass the quality rules and attach their province.

    A row needs a positive, non-NaN price and list price, a registration year
    not after the as-of year, a month in 1..12 and a city spelled exactly as a
    geo city.  The geo table is fixed in size (one row per city) and is
    broadcast, so the listings are never shuffled here.
    """
    cities = F.broadcast(geo_lookup(geo).select("city", "province"))
    passing = listings.filter(
        is_number("price") & (F.col("price") > 0)
        & is_number("price_bn") & (F.col("price_bn") > 0)
        & (F.col("year") <= cfg.year)
        & F.col("month").between(1, 12))
    return passing.join(cities, "city", "inner").select(*listings.columns, "province")


def segment_listings(listings: DataFrame, type_: str, control: str) -> DataFrame:
    """Rows of one evidence segment: a listing type and a gearbox, exactly."""
    return listings.filter((F.col("type") == type_) & (F.col("control") == control))


def _trim_stats(listings: DataFrame) -> DataFrame:
    return listings.groupBy("detail_slug").agg(
        F.count("detail_name").alias("_named"),
        F.avg("price").alias("_mean"),
        F.stddev_samp("price").alias("_std"))


def _within(z_max: float) -> F.Column:
    z = F.when(F.col("_std").isNull() | (F.col("_std") == 0), F.lit(0.0)) \
        .otherwise(F.abs(F.col("price") - F.col("_mean")) / F.col("_std"))
    return z <= z_max


def drop_sparse_trims(listings: DataFrame, min_count: int = 5) -> DataFrame:
    """Drop listings of trims with fewer than ``min_count`` named listings.

    Rows with a null name are kept when their trim qualifies; they just do
    not count.
    """
    keep = (listings.groupBy("detail_slug").agg(F.count("detail_name").alias("_named"))
            .filter(F.col("_named") >= min_count).select("detail_slug"))
    return listings.join(keep.hint("shuffle_hash"), "detail_slug", "left_semi").select(*listings.columns)


def drop_price_outliers(listings: DataFrame, z_max: float = 1.5) -> DataFrame:
    """Drop listings whose price z-score within their trim exceeds ``z_max``.

    One pass with the sample standard deviation; a trim with one row or equal
    prices keeps all of them.  Null and NaN prices are dropped first.
    """
    priced = listings.filter(is_number("price"))
    stats = _trim_stats(priced).select("detail_slug", "_mean", "_std")
    return priced.join(stats.hint("shuffle_hash"), "detail_slug").filter(_within(z_max)).select(*listings.columns)


def clean_listings(listings: DataFrame, geo: DataFrame,
                   cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quality rules, then sparse-trim removal, then per-trim outlier removal.

    Sparse-trim removal drops whole trims, so the outlier statistics over the
    surviving rows equal those over all valid rows of the trim.  Both come
    from one aggregation: one shuffle of per-trim partial states, one join
    back.
    """
    valid = validate_listings(listings, geo, cfg)
    stats = (_trim_stats(valid)
             .filter(F.col("_named") >= cfg.min_named_listings)
             .select("detail_slug", "_mean", "_std"))
    return valid.join(stats.hint("shuffle_hash"), "detail_slug").filter(_within(cfg.z_max)).select(*valid.columns)


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """One row per listing id: its latest crawl.

    Rows of one id with the same crawl time are copies, so the pick is
    deterministic.  Groups are single listings, so there is no skew.
    """
    cols = [c for c in listings.columns if c not in ("id", "create_time")]
    latest = F.max(F.struct(F.col("create_time"), *[F.col(c) for c in cols]))
    return (listings.groupBy("id").agg(latest.alias("_r"))
            .select("id", *[F.col("_r")[c].alias(c) for c in ["create_time"] + cols])
            .select(*listings.columns))


def derive_age_features(listings: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Age, registration lag, same-year flag and mileage per month."""
    months = F.lit(12) * (F.lit(cfg.year) - F.col("year")) + F.lit(cfg.month) - F.col("month")
    return listings.withColumns({
        "used_years": used_years("online_year", cfg),
        "warehouse_year": (F.col("year") - F.col("online_year")).cast("int"),
        "same_year": F.col("year") == F.col("online_year"),
        "months": F.when(months <= 0, F.lit(1)).otherwise(months).cast("int"),
    }).withColumn("mile_per_month", F.col("mile") / F.col("months"))


def city_aliases(geo: DataFrame) -> DataFrame:
    """Spellings that resolve to a geo city: the name, or it plus 市 or 州.

    An exact city name always wins over a suffixed alias.  Three rows per
    city at most, so the table stays as small as the geo table.
    """
    g = geo_lookup(geo)
    exact = g.select(F.col("city").alias("alias"), F.lit(0).alias("_p"), *g.columns)
    suffixed = [g.select(F.concat(F.col("city"), F.lit(s)).alias("alias"), F.lit(1).alias("_p"), *g.columns)
                for s in ("市", "州")]
    allv = exact.unionByName(suffixed[0]).unionByName(suffixed[1])
    best = F.min(F.struct("_p", "city", "province", "province_id", "city_id"))
    return (allv.groupBy("alias").agg(best.alias("_r"))
            .select("alias", F.col("_r.city").alias("city_clean"), F.col("_r.province").alias("province"),
                    F.col("_r.province_id").alias("province_id")))


def attach_geography(listings: DataFrame, geo: DataFrame) -> DataFrame:
    """Resolve city aliases and attach province and province id.

    Unknown cities keep their row with nulls (left join on a broadcast
    alias table of bounded size).
    """
    aliases = F.broadcast(city_aliases(geo))
    trimmed = listings.withColumn("_alias", F.trim(F.col("city")))
    joined = trimmed.join(aliases, trimmed["_alias"] == aliases["alias"], "left")
    return joined.select(
        "id", "create_time", "city",
        F.coalesce(F.col("city_clean"), F.col("_alias")).alias("city_clean"),
        "province", "province_id")


def rescale_prices(listings: DataFrame, rules: list[tuple[str, float, float]] | None = None) -> DataFrame:
    """Calibrate prices by source domain with a multiplier and a divisor.

    ``rules`` is a list of (domain, multiplier, divisor); a domain without a
    rule keeps its price.  The rule table is a literal list, so it is
    broadcast.
    """
    spark = listings.sparkSession
    rules = rules if rules is not None else [("ucar01.example", 0.96, 1.0)]
    rule_df = spark.createDataFrame(rules, "domain string, multiplier double, divisor double")
    joined = listings.join(F.broadcast(rule_df), "domain", "left")
    adjusted = F.col("price") * F.coalesce(F.col("multiplier"), F.lit(1.0)) \
        / F.coalesce(F.col("divisor"), F.lit(1.0))
    return joined.select("id", "create_time", "domain", "price", adjusted.alias("adjusted_price"))


def filter_by_membership(df: DataFrame, keys: DataFrame, on: str = "detail_slug",
                         keep: bool = True) -> DataFrame:
    """Keep rows whose key is (or, with ``keep=False``, is not) in ``keys``."""
    k = keys.select(on)
    return df.join(k, on, "left_semi" if keep else "left_anti").select(*df.columns)
