"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas, never with inference, so a file
with a drifting type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {"long": LongType(), "int": IntegerType(), "double": DoubleType(),
             "string": StringType(), "date": DateType(), "timestamp": TimestampType(),
             "boolean": BooleanType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


LISTINGS = _schema(
    "id long, brand_slug long, brand_name string, model_slug long, model_name string, "
    "detail_slug long, detail_name string, online_year int, price_bn double, control string, "
    "year int, month int, mile double, city string, price double, type string, domain string, "
    "create_time timestamp")

CATALOG = _schema(
    "detail_slug long, detail_name string, model_slug long, model_name string, brand_slug long, "
    "brand_name string, manufacturer string, online_year int, listed_year int, price_bn double, "
    "control string, body string, energy string, volume double, volume_extend string, "
    "emission_standard string")

TRIMS = _schema(
    "id long, detail_model string, detail_model_slug string, global_slug string, price_bn double, "
    "year int, listed_year int, delisted_year int, volume double, control string, "
    "emission_standard string, status string, created_on timestamp, catalog_detail_id long, "
    "export_date date")

CATEGORIES = _schema(
    "id long, name string, slug string, parent string, mum string, status string, "
    "brand_area string, popular string, outside_brand_id long, outside_model_id long")

GEO = _schema("province_id int, province string, city string, city_id int, create_time string")

CITY_FACTORS = _schema("id long, city string, province string, k double, b double, update_time timestamp")

BOOK = _schema(
    "detail_slug long, detail_name string, model_slug long, model_name string, brand_slug long, "
    "brand_name string, manufacturer string, online_year int, listed_year int, price_bn double, "
    "control string, body string, energy string, used_years int, median_price double, "
    "update_time date, detail_model_slug string")

APPRAISALS = _schema(
    "detail_slug long, detail_name string, model_slug long, model_name string, brand_slug long, "
    "brand_name string, online_year int, price_bn double, control string, used_years int, "
    "median_price double, appraised_at timestamp")

MATCHES = _schema("model_id long, origin_name string, detail_slug long, cos_similar double")

DEALS = _schema(
    "id long, origin_brand_name string, origin_model_name string, origin_detail_name string, "
    "year string, mile double, city string, condition string, price double, deal_date date, "
    "matched_detail_slug string, eval_price double")

PREDICTIONS = _schema(
    "id long, brand_slug long, model_slug long, detail_slug long, price double, buy_price double, "
    "created_on timestamp")

REQUESTS = _schema(
    "request_id long, city string, model_detail_slug string, reg_year string, reg_month string, "
    "deal_year string, deal_month string, mile string, domain string, request_time timestamp")

PAYLOADS = _schema("url string, body string")

SCHEMAS = {
    "listings": LISTINGS,
    "catalog": CATALOG,
    "trims": TRIMS,
    "categories": CATEGORIES,
    "geo": GEO,
    "city_factors": CITY_FACTORS,
    "book": BOOK,
    "appraisals": APPRAISALS,
    "matches": MATCHES,
    "deals": DEALS,
    "predictions": PREDICTIONS,
    "requests": REQUESTS,
    "payloads": PAYLOADS,
}

# Columns a published book carries; staging columns are dropped on publish.
BOOK_COLUMNS = [f.name for f in BOOK.fields]
STAGING_COLUMNS = ["step1_price", "step2_price", "step3_price", "prior_price"]

# Columns of a book built from listings (one row per trim).
BUILT_BOOK_COLUMNS = ["detail_slug", "model_slug", "brand_slug", "online_year", "price_bn",
                      "control", "used_years", "median_price", "update_time"]
