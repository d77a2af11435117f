"""Valuation of whole tables of requests.

A request is validated, joined to its book trim and its city's region
factor, and priced as book price plus region, registration-lag and mileage
terms.  The value then fans out into ten sales channels and four condition
grades.

The plan is a scan, one join to the book (planned by Spark: the book grows
with the catalog, so it may or may not be broadcast), one broadcast join to
the city factors (one row per city), and projections.  The requests are
never grouped except to drop exact repeats, so flat quoting also works on a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.config import AUTOMATIC, DEFAULT_CONFIG, GRADES, RETAIL, PricingConfig
from pricebook.functions import (
    channel_factors,
    condition_grade,
    default_grade,
    good_row_coefficient,
    grade_multiplier,
    is_number,
    lowest_row,
    margin,
    price_band,
    round2,
    used_years,
    with_wholesale_to_retail,
)
from pricebook.operators.catalog import book_lookup
from pricebook.operators.clean import dedupe_listings
from pricebook.operators.reports import is_hit

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"

def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed request fields (trimmed text parsed as numbers), null when malformed."""
    def txt(c):
        return F.trim(F.col(c))

    def integer(c):
        return F.when(txt(c).rlike(_INTEGER), txt(c).try_cast("long"))

    return requests.select(
        "request_id", "city", "model_detail_slug",
        F.when(txt("mile").rlike(_DECIMAL), txt("mile").try_cast("double")).alias("mile"),
        integer("reg_month").alias("reg_month"), integer("deal_month").alias("deal_month"),
        integer("reg_year").alias("reg_year"), integer("deal_year").alias("deal_year"))


def request_error(cfg: PricingConfig = DEFAULT_CONFIG):
    """(error_field, error_code) of the first rule a typed request breaks."""
    mile, rm, dm, ry, dy = (F.col(c) for c in ("mile", "reg_month", "deal_month", "reg_year", "deal_year"))
    rules = [
        (mile.isNull(), "mile", "type"),
        (mile < 0, "mile", "value"),
        (rm.isNull() | ~rm.between(1, 12), "reg_month", "type"),
        (dm.isNull() | ~dm.between(1, 12), "deal_month", "type"),
        (ry.isNull(), "reg_year", "type"),
        (dy.isNull(), "deal_year", "type"),
        (dy.cast("decimal(20,0)") - ry.cast("decimal(20,0)") > cfg.max_age_years, "deal_year - reg_year", "value"),
        ((dy < ry) | ((dy == ry) & (dm < rm)), "deal_date", "type"),
    ]
    field = code = None
    for cond, f, c in rules:
        field = F.when(cond, F.lit(f)) if field is None else field.when(cond, F.lit(f))
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
    return field, code


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retried requests are exact copies."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct request with the first parameter rule it breaks (or nulls)."""
    typed = parse_requests(distinct_requests(requests))
    field, code = request_error(cfg)
    return typed.withColumn("error_field", field).withColumn("error_code", code)


def book_by_key(book: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One book row per public key: the lowest trim id, with the requested columns."""
    columns = columns or ["median_price", "online_year", "control", "brand_slug", "model_slug", "price_bn"]
    rows = book.filter(F.col("detail_model_slug").isNotNull()).select("detail_model_slug", "detail_slug", *columns)
    return lowest_row(rows, ["detail_model_slug"], ["detail_slug"])


def city_factor_lookup(city_factors: DataFrame) -> DataFrame:
    """One (k, b) per city: the latest update, then the lowest id.

    A city whose factor lacks k or b has none.
    """
    ranked = city_factors.select("city", F.struct(
        (-F.unix_micros("update_time")).alias("t"), F.col("id"), F.col("k"), F.col("b")).alias("_s"))
    best = ranked.groupBy("city").agg(F.min("_s").alias("_s"))
    return best.select("city", F.col("_s.k").alias("k"), F.col("_s.b").alias("b")).filter("k IS NOT NULL AND b IS NOT NULL")


def value_expr(cfg: PricingConfig = DEFAULT_CONFIG):
    """Value in yuan of a typed request joined to its book row and city factor."""
    m = F.col("median_yuan")
    region = F.col("k") * m + F.col("b") * F.lit(cfg.intercept_scale)
    lag = F.when(F.col("online_year") >= cfg.year, F.lit(0)).otherwise(F.col("reg_year") - F.col("online_year"))
    lagk = F.when(F.col("control") == AUTOMATIC, F.lit(cfg.lag_k_automatic)).otherwise(F.lit(cfg.lag_k_manual))
    lag_adj = lagk * lag * m
    months = F.greatest(F.lit(cfg.min_months),
                        F.lit(12) * (F.col("deal_year") - F.col("reg_year")) + F.col("deal_month") - F.col("reg_month"))
    mileage = (F.lit(cfg.mileage_k) * F.col("mile") / months + F.lit(cfg.mileage_b)) * m
    return m + region + lag_adj + mileage


def price_requests(typed: DataFrame, book: DataFrame, city_factors: DataFrame,
                   cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Join typed requests to book and city factor and compute the value.

    Keeps every request, with a ``reject`` reason where it cannot be valued
    (null when it can).  ``typed`` needs the parsed fields and
    ``error_field``/``error_code``.
    """
    # Years of rejected requests may be too large to calculate with.
    typed = typed.withColumns({c: F.when(F.col("error_field").isNull(), F.col(c)) for c in ("reg_year", "deal_year")})
    bk = book_by_key(book, ["median_price", "online_year", "control", "model_slug"]).select(
        "detail_model_slug", F.col("detail_slug").alias("_book_trim"), "median_price", "online_year", "control",
        "model_slug")
    cf = F.broadcast(city_factor_lookup(city_factors).withColumnRenamed("city", "_city"))
    j = (typed.join(bk, typed["model_detail_slug"] == bk["detail_model_slug"], "left")
         .drop(bk["detail_model_slug"])
         .withColumn("_found", F.col("_book_trim").isNotNull())
         .join(cf, F.trim(F.col("city")) == F.col("_city"), "left")
         .withColumn("median_yuan", (F.col("median_price") * 10000).cast("long")))
    j = j.withColumn("value", value_expr(cfg)) \
        .withColumn("used_years", (F.col("deal_year") - F.col("reg_year")).cast("int"))
    reject = (F.when(F.col("error_field").isNotNull(),
                     F.concat_ws(" ", F.col("error_field"), F.col("error_code")))
              .when(~F.col("_found"), F.lit("unknown trim"))
              .when(F.col("median_price").isNull(), F.lit("no book price"))
              .when(F.col("_city").isNull(), F.lit("unknown city"))
              .when(~(F.col("value") > 0), F.lit("value not positive")))
    return j.withColumn("reject", reject)


def value_vehicles(requests: DataFrame, book: DataFrame, city_factors: DataFrame,
                   cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value in yuan of every request that can be valued."""
    priced = price_requests(validate_requests(requests, cfg), book, city_factors, cfg)
    ok = priced.filter(F.col("error_field").isNull() & F.col("_found") & F.col("median_price").isNotNull()
                       & F.col("_city").isNotNull())
    return ok.select("request_id", "median_yuan", "value", "used_years")


def channel_prices(valued: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                   keep: list[str] | None = None, popularity: Column | None = None) -> DataFrame:
    """Ten channel prices per valued request (value > 0), in channel order.

    ``popularity`` may give a class per request instead of the configured one.
    Generated with ``inline`` over a literal array of structs: a projection,
    no join and no shuffle.
    """
    keep = keep or []
    v = valued.filter(F.col("value") > 0).withColumn("margin", margin(F.col("value") / 10000, cfg))
    rows = F.array(*[F.struct(F.lit(name).alias("intent"),
                              (F.col("value") / F.lit(cfg.buy_share) * f).alias("price"))
                     for name, f in channel_factors(F.col("margin"), cfg.popularity if popularity is None else popularity)])
    return v.select("request_id", *keep, "margin", "used_years", F.inline(rows))


def _grade_columns(price, grade_col):
    return [(price * grade_multiplier(grade_col, g)).cast("long").alias(g) for g in GRADES]


def quote_matrix(channels: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Four whole-yuan grade prices per channel; default grade from age."""
    grade = default_grade(F.col("used_years"))
    q = channels.withColumn("condition", grade)
    return q.select("request_id", "intent", *keep, *_grade_columns(F.col("price"), F.col("condition")), "condition")


def quotes_nested(valued: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per request holding its ten channel quotes in order.

    Built as one projection per request (no explode and regroup), so it
    needs no shuffle.
    """
    v = valued.filter(F.col("value") > 0).withColumn("margin", margin(F.col("value") / 10000, cfg)) \
        .withColumn("condition", default_grade(F.col("used_years")))
    recs = []
    for name, f in channel_factors(F.col("margin"), cfg.popularity):
        price = F.col("value") / F.lit(cfg.buy_share) * f
        recs.append(F.struct(F.lit(name).alias("intent"), *_grade_columns(price, F.col("condition"))))
    return v.select("request_id", "condition", F.array(*recs).alias("quotes"))


def value_requests(requests: DataFrame, book: DataFrame, city_factors: DataFrame,
                   cfg: PricingConfig = DEFAULT_CONFIG, priced: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Whole valuation job: (quotes, rejected requests with their reason).

    ``priced`` may pass already priced requests (``price_requests`` output),
    for example written once so that quotes and rejections share one pass.
    """
    if priced is None:
        priced = price_requests(validate_requests(requests, cfg), book, city_factors, cfg)
    good = priced.filter(F.col("reject").isNull())
    quotes = quote_matrix(channel_prices(good, cfg))
    rejected = priced.filter(F.col("reject").isNotNull()).select(
        "request_id", "error_field", "error_code", F.col("reject").alias("reason"))
    return quotes, rejected


def quotes_by_popularity(priced: DataFrame, categories: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quotes of priced requests with the channel factors of the model's popularity class.

    The class is that of the model's category row with the lowest id; anything
    but B or C counts as A.
    """
    classes = categories.filter("outside_model_id IS NOT NULL").groupBy(F.col("outside_model_id").alias("model_slug")) \
        .agg(F.min(F.struct("id", "popular")).alias("_first"))
    popular = F.when(F.col("_first.popular").isin("B", "C"), F.col("_first.popular")).otherwise("A")
    good = priced.filter(F.col("reject").isNull()).join(classes, "model_slug", "left").withColumn("popularity", popular)
    return quote_matrix(channel_prices(good, cfg, ["popularity"], F.col("popularity")), ["popularity"])


def predict_listings(listings: DataFrame, book: DataFrame, city_factors: DataFrame,
                     cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The value of every retail listing beside its asking price, in yuan.

    Each listing is valued like a request for its trim at the as-of date.
    ``buy_price`` is null where it can't be valued; no listing is left out.
    """
    cars = dedupe_listings(listings).filter(F.col("type") == RETAIL).select(
        "id", "brand_slug", F.col("model_slug").alias("_model"), "detail_slug", "city",
        F.when(is_number("price"), F.round(F.col("price") * 10000)).alias("price"),
        F.col("create_time").alias("created_on"), F.when(is_number("mile"), F.col("mile")).alias("mile"),
        F.col("detail_slug").cast("string").alias("model_detail_slug"),
        F.col("year").cast("long").alias("reg_year"), F.col("month").cast("long").alias("reg_month"),
        F.lit(cfg.year).cast("long").alias("deal_year"), F.lit(cfg.month).cast("long").alias("deal_month"))
    field, code = request_error(cfg)
    typed = cars.withColumns({"error_field": field, "error_code": code})
    by_trim = book_lookup(book).withColumn("detail_model_slug", F.col("detail_slug").cast("string"))
    priced = price_requests(typed, by_trim, city_factors, cfg)
    # "buy" is the value itself, and the default grade has a multiplier of 1
    buy = F.col("value") / F.lit(cfg.buy_share) * dict(channel_factors(F.lit(0.0), cfg.popularity))["buy"]
    rows = priced.withColumn("buy_price", F.when(F.col("reject").isNull(), buy.cast("long").cast("double")))
    known = F.col("price").isNotNull()
    return rows.select("id", "brand_slug", F.col("_model").alias("model_slug"), "detail_slug", "price", "buy_price",
                       "created_on", F.when(known, is_hit()).alias("hit"), F.when(known, price_band("price")).alias("band"))


def prepare_deals(deals: DataFrame) -> DataFrame:
    """Title, registration year and month, and condition grade of each deal."""
    ym = r"^([0-9]+)\.([0-9]+)$"
    y = F.col("year")
    ok = y.rlike(ym)
    return deals.select(
        "id",
        F.concat(F.col("origin_brand_name"), F.lit(" "), F.col("origin_model_name"), F.lit(" "),
                 F.col("origin_detail_name")).alias("title"),
        F.when(ok, F.regexp_extract(y, ym, 1).try_cast("int")).alias("year"),
        F.when(ok, F.regexp_extract(y, ym, 2).try_cast("int")).alias("month"),
        condition_grade(F.col("condition")).alias("condition"),
        *[c for c in deals.columns if c not in ("id", "year", "condition")])


def backtest_deals(deals: DataFrame, book: DataFrame, city_factors: DataFrame,
                   cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value each distinct deal at the as-of date; sell and buy at its grade, in wan."""
    prepared = prepare_deals(deals.dropDuplicates(["id"]))
    typed = prepared.select(
        "id", "title", "year", "month", "condition", "price", "matched_detail_slug", "eval_price", "city",
        F.col("id").alias("request_id"), F.col("matched_detail_slug").alias("model_detail_slug"),
        F.col("mile"), F.col("month").cast("long").alias("reg_month"),
        F.lit(cfg.month).cast("long").alias("deal_month"), F.col("year").cast("long").alias("reg_year"),
        F.lit(cfg.year).cast("long").alias("deal_year"))
    field, code = request_error(cfg)
    typed = typed.withColumn("error_field", field).withColumn("error_code", code)
    priced = price_requests(typed, book, city_factors, cfg)
    ok = (F.col("reject").isNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
          & F.col("mile").isNotNull() & F.col("condition").isNotNull())
    m = margin(F.col("value") / 10000, cfg)
    factors = dict(channel_factors(m, cfg.popularity))
    grade = default_grade(F.col("used_years"))

    def at_grade(price):
        mult = None
        for g in GRADES:
            cond = F.col("condition") == g
            val = grade_multiplier(grade, g)
            mult = F.when(cond, val) if mult is None else mult.when(cond, val)
        quote = (price * mult).cast("long")
        return F.when(ok, round2(quote / 10000))

    sell = F.col("value") / F.lit(cfg.buy_share) * factors["sell"]
    buy = F.col("value") / F.lit(cfg.buy_share) * factors["buy"]
    return priced.select("id", "title", "year", "month", "condition", "price", "matched_detail_slug",
                         "eval_price", at_grade(sell).alias("new_sell_price"),
                         at_grade(buy).alias("new_buy_price"))


def at_expected_grade(price):
    """A price at grade ``condition`` restated at grade ``expected``; null without a condition."""
    return F.when(F.col("condition") == F.col("expected"), round2(price)).when(
        F.col("condition").isNotNull(),
        round2(price / good_row_coefficient("condition") * good_row_coefficient("expected")))


def normalize_condition(deals: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Restate each deal price at the grade expected for the car's age."""
    graded = prepare_deals(deals).withColumn("expected", default_grade(F.lit(cfg.year) - F.col("year")))
    return graded.select("id", "condition", "expected", "price",
                         F.when(F.col("year").isNotNull(), at_expected_grade(F.col("price"))).alias("normalized"))


def deal_medians(deals: DataFrame, book: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact median retail price per trim from dealer deals, at the grade expected for the trim's age."""
    paid = prepare_deals(deals.dropDuplicates(["id"])).filter(is_number("price") & (F.col("price") > 0))
    trims = book_by_key(book, ["online_year"])
    lag = F.col("year") - F.col("online_year")
    matched = paid.select("year", "condition", "price", "matched_detail_slug") \
        .join(trims, F.col("matched_detail_slug") == F.col("detail_model_slug")) \
        .withColumns({"s": F.col("price") / (F.lit(1.0) + F.lit(cfg.lag_k_deals) * lag),
                      "expected": default_grade(used_years("online_year", cfg))})
    # the median skips deals without a result; a filter before it would be pushed into the bisection
    return (with_wholesale_to_retail(matched, "s", "retail", cfg)
            .groupBy("detail_slug").agg(F.median(at_expected_grade(F.col("retail"))).alias("median_price"))
            .filter(F.col("median_price").isNotNull()))


def deals_to_evidence(backtest: DataFrame, book: DataFrame) -> DataFrame:
    """Valued deals as extra wholesale evidence keyed by trim."""
    bk = book_by_key(book).select("detail_model_slug", "brand_slug", "model_slug", "detail_slug",
                                  "online_year", "price_bn", "control")
    j = backtest.join(bk, backtest["matched_detail_slug"] == bk["detail_model_slug"], "inner") \
        .filter(F.col("control").isNotNull())
    return j.select("id", "brand_slug", "model_slug", "detail_slug", "online_year", "price_bn", "control",
                    "year", "month", "price", F.lit("sell").alias("type"))
