"""Catalog and public-trim upkeep.

All inputs here grow with the catalog (trims, not listings).  Joins between
them are left to Spark's planner: adaptive execution turns a join into a
broadcast at run time when one side turns out small, and keeps a shuffle
join otherwise, so nothing here assumes the catalog fits in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, PricingConfig
from pricebook.functions import emission_standard, lowest_row

FAMILY = ["brand_slug", "model_slug", "online_year"]


def base_trims(catalog: DataFrame, by: str = "price_bn", family: list[str] | None = None) -> DataFrame:
    """The row of each family with the lowest ``by`` (then list price, then trim id).

    Rows with a null ordering value are not candidates.
    """
    family = family or FAMILY
    order = [by] + (["price_bn"] if by != "price_bn" else []) + ["detail_slug"]
    cand = catalog.filter(F.col(by).isNotNull() & F.col("price_bn").isNotNull())
    return lowest_row(cand, family, order)


def current_export(trims: DataFrame) -> DataFrame:
    """Rows of the latest export of the public trim table."""
    latest = trims.agg(F.max("export_date").alias("_latest"))
    return trims.join(F.broadcast(latest), F.col("export_date") == F.col("_latest"), "left_semi")


def earliest_export(trims: DataFrame) -> DataFrame:
    first = trims.agg(F.min("export_date").alias("_first"))
    return trims.join(F.broadcast(first), F.col("export_date") == F.col("_first"), "left_semi")


def public_keys(trims: DataFrame) -> DataFrame:
    """(detail_slug, detail_model_slug) of the latest export; a trim may have two."""
    cur = current_export(trims).filter(F.col("catalog_detail_id").isNotNull())
    return cur.select(F.col("catalog_detail_id").alias("detail_slug"), "detail_model_slug").distinct()


def attach_public_key(df: DataFrame, trims: DataFrame, require_match: bool = False) -> DataFrame:
    """Add ``detail_model_slug`` by trim id, one row per key.

    Unmapped rows keep a null key, or are dropped with ``require_match``.
    """
    keys = public_keys(trims)
    return df.join(keys, "detail_slug", "inner" if require_match else "left")


def book_lookup(book: DataFrame, seg: list[str] | tuple = ()) -> DataFrame:
    """One priced book row per trim (and segment): the one with the lowest public key.

    Rows without a list price or book price are ignored; null keys sort last.
    A trim has at most a few book rows, so the window partitions are tiny.
    """
    priced = book.filter(F.col("price_bn").isNotNull() & F.col("median_price").isNotNull())
    w = Window.partitionBy(*seg, "detail_slug").orderBy(F.col("detail_model_slug").asc_nulls_last())
    return priced.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def standardize_emissions(catalog: DataFrame) -> DataFrame:
    """Emission standard text normalised to a letter plus one digit."""
    return catalog.select("detail_slug", "emission_standard",
                          emission_standard("emission_standard").alias("standard"))


def fill_lifecycle_years(trims: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where the delisting year is missing, reset the listing year and close it.

    Both new values are computed from the original row in one projection.
    """
    missing = F.col("delisted_year").isNull()
    return trims.withColumns({
        "listed_year": F.when(missing, F.col("year") - 1).otherwise(F.col("listed_year")).cast("int"),
        "delisted_year": F.when(missing, F.lit(cfg.year)).otherwise(F.col("delisted_year")).cast("int"),
    })


def _first_by_id(df: DataFrame, key: str) -> DataFrame:
    return lowest_row(df, [key], ["id"])


def denormalize_catalog(trims: DataFrame, categories: DataFrame) -> DataFrame:
    """Public trims with their model and brand from the category table."""
    cur = current_export(trims)
    models = _first_by_id(categories.select("slug", "id", "name", "parent"), "slug").select(
        F.col("slug").alias("global_slug"), F.col("id").alias("model_id"),
        F.col("name").alias("model_name"), F.col("parent").alias("_parent"))
    brands = _first_by_id(categories.select("slug", "id", "name", "brand_area"), "slug").select(
        F.col("slug").alias("_parent"), F.col("id").alias("brand_id"),
        F.col("name").alias("brand_name"), "brand_area")
    return (cur.join(models, "global_slug", "left").join(brands, "_parent", "left")
            .select("id", "detail_model_slug", "model_id", "model_name", "brand_id", "brand_name",
                    "brand_area"))


TRIM_COLUMNS = ["id", "detail_model", "detail_model_slug", "global_slug", "price_bn", "year",
                "listed_year", "delisted_year", "volume", "control", "emission_standard", "status",
                "created_on", "catalog_detail_id"]


def merge_with_tombstones(trims: DataFrame) -> DataFrame:
    """Current public trims plus vanished keys, marked ``status = 'D'``.

    A vanished key contributes its row from the latest export that has it.
    """
    cur = current_export(trims)
    older = trims.join(cur.select("detail_model_slug"), "detail_model_slug", "left_anti")
    last_seen = lowest_row(older.withColumn("_neg", -F.datediff("export_date", F.lit("1970-01-01"))),
                           ["detail_model_slug"], ["_neg", "id"])
    gone = last_seen.withColumn("status", F.lit("D"))
    return cur.select(*TRIM_COLUMNS).unionByName(gone.select(*TRIM_COLUMNS))


def upsert_by_key(target: DataFrame, changes: DataFrame, key: str = "id",
                  order: str = "detail_model_slug") -> DataFrame:
    """Apply changes to a target table by id.

    A change with a known id replaces that row; an unknown id is inserted;
    a null id gets a fresh id after the largest existing one, numbered in
    ``order``.
    """
    from pricebook.operators.reports import global_rank
    cols = target.columns
    keyed = changes.filter(F.col(key).isNotNull())
    kept = target.join(keyed.select(key), key, "left_anti")
    new = changes.filter(F.col(key).isNull())
    top = target.select(key).unionByName(keyed.select(key)).agg(F.max(key).alias("_top"))
    ranked = global_rank(new.withColumn("_unnamed", F.isnull(order)), ["_unnamed", order], "_place")
    numbered = (ranked.crossJoin(F.broadcast(top))
                .withColumn(key, (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_place")).cast("long"))
                .select(*cols))
    return kept.select(*cols).unionByName(keyed.select(*cols)).unionByName(numbered)


CATEGORY_COLUMNS = ["id", "name", "slug", "parent", "mum", "status", "brand_area", "popular"]


def build_category_table(categories: DataFrame) -> DataFrame:
    """Brands and models in one parent-child table, outside ids dropped."""
    return categories.select(*CATEGORY_COLUMNS).orderBy("id")


def resolve_best_match(base: DataFrame, matches: DataFrame) -> DataFrame:
    """Each base trim's best-scoring outside candidate, or nulls with ``matched`` false."""
    scored = matches.filter(F.col("cos_similar").isNotNull()) \
        .withColumn("_neg", -F.col("cos_similar"))
    best = lowest_row(scored.select("detail_slug", "_neg", "model_id", "origin_name", "cos_similar"),
                      ["detail_slug"], ["_neg", "model_id", "origin_name"]).drop("_neg")
    out = base.select("detail_slug").join(best, "detail_slug", "left")
    return out.select("detail_slug", "model_id", "origin_name", "cos_similar",
                      F.col("model_id").isNotNull().alias("matched"))


# Fields of landed catalog objects.  Numbers arrive as text or as numbers, so all are read as text.
MODEL_FIELDS = {"series_name": "string", "series_group_name": "string"}
TRIM_FIELDS = {"model_id": "bigint", "model_name": "string", "model_price": "double", "model_year": "int",
               "min_reg_year": "int", "max_reg_year": "int", "liter": "string", "liter_type": "string",
               "gear_type": "string", "discharge_standard": "string", "is_green": "int"}
_PAYLOAD = ", ".join(f"{name}: string" for name in ["series_id", *MODEL_FIELDS, *TRIM_FIELDS])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Landed ``(url, body)`` rows with their ``kind``, parent id and parsed ``objects``.

    ``.../series_brand<B>.json`` lists the models of a brand and
    ``.../model_series<S>.json`` the trims of a model.  ``objects`` is null
    when the body is missing, cut off or no JSON array.
    """
    name = r"(series_brand|model_series)([0-9]+)\.json"
    kind = F.regexp_extract("url", name, 1)
    return payloads.select(
        "url", F.when(kind == "series_brand", "model").when(kind == "model_series", "trim").alias("kind"),
        F.regexp_extract("url", name, 2).try_cast("bigint").alias("parent_id"),
        F.from_json("body", f"array<struct<{_PAYLOAD}>>").alias("objects"))


def flatten_catalog_payloads(payloads: DataFrame) -> DataFrame:
    """One row per landed model or trim object, told apart by ``kind``; repeats are kept.

    A model row has its own ``series_id`` and the brand of its URL, a trim
    row the ``series_id`` of its URL.  Unreadable bodies give no rows.
    """
    rows = parse_payloads(payloads).filter("kind IS NOT NULL").select("url", "kind", "parent_id", F.inline("objects"))
    is_model = F.col("kind") == "model"
    fields = (MODEL_FIELDS | TRIM_FIELDS).items()
    return rows.select(
        "url", "kind", F.when(is_model, F.col("parent_id")).alias("brand_id"),
        F.when(is_model, F.col("series_id").try_cast("bigint")).otherwise(F.col("parent_id")).alias("series_id"),
        *[F.col(name).try_cast(kind).alias(name) for name, kind in fields])


def unreadable_payloads(payloads: DataFrame) -> DataFrame:
    """URLs to fetch again: no landed copy of theirs can be read."""
    landed = parse_payloads(payloads).groupBy("url").agg(F.count("objects").alias("_readable"))
    return landed.filter("_readable = 0").select("url")


def build_outside_catalog(flat: DataFrame, categories: DataFrame) -> DataFrame:
    """Every landed trim with its model, model group and brand; nulls where those are unknown.

    A model listed more than once counts under its lowest brand, then name,
    then group.
    """
    order = ["brand_id", "series_name", "series_group_name"]
    ranked = F.struct(*[part for c in order for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))])
    models = (flat.filter((F.col("kind") == "model") & F.col("series_id").isNotNull())
              .groupBy("series_id").agg(F.min(ranked).alias("_m")).select("series_id", *[f"_m.{c}" for c in order]))
    brands = _first_by_id(categories.filter("outside_brand_id IS NOT NULL").select("outside_brand_id", "id", "name"),
                          "outside_brand_id").select(F.col("outside_brand_id").alias("brand_id"),
                                                     F.col("name").alias("brand_name"))
    trims = flat.filter(F.col("kind") == "trim").select(*TRIM_FIELDS, "series_id")
    return (trims.join(models.join(brands, "brand_id", "left"), "series_id", "left")
            .select(*TRIM_FIELDS, "series_id", "series_name", "series_group_name", "brand_id", "brand_name"))
