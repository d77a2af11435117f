"""Multi-stage jobs: full build, daily refresh, valuation, ingestion, sync.

Each job reads its inputs with declared schemas, writes its side outputs to
an output folder the caller names, and publishes only after every stage has
succeeded.  Intermediates that several stages reuse (the cleaned listings)
are written once and read back, which cuts the lineage.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, GEARBOXES, RETAIL, PricingConfig
from pricebook.functions import emission_standard
from pricebook.operators import book as B
from pricebook.operators import catalog as C
from pricebook.operators import clean as CL
from pricebook.operators import fit as FT
from pricebook.operators import reports as R
from pricebook.operators import valuation as V
from pricebook.sources import materialize, path_exists
from pricebook.sources.schemas import BOOK_COLUMNS, STAGING_COLUMNS

KEYED_COLUMNS = B.KEYED_BOOK_COLUMNS


def publish_snapshot(book: DataFrame, path: str, as_of: _dt.date) -> DataFrame:
    """Publish the book as the current version and as a dated copy.

    The dated copy lives in ``path/history`` partitioned by
    ``snapshot_date``; rewriting a date replaces only that partition.  The
    current copy in ``path/current`` is replaced whole.  Returns the
    published rows read back from the dated copy, which later publications
    of other dates leave in place (the current copy is rewritten by each).
    """
    spark = book.sparkSession
    out = book.drop(*[c for c in STAGING_COLUMNS if c in book.columns]) \
        .withColumn("snapshot_date", F.lit(as_of).cast("date"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("snapshot_date").parquet(f"{path}/history")
    current = spark.read.parquet(f"{path}/history").filter(F.col("snapshot_date") == F.lit(as_of))
    current.select(*out.columns).write.mode("overwrite").parquet(f"{path}/current")
    return spark.read.parquet(f"{path}/history").filter(F.col("snapshot_date") == F.lit(as_of)) \
        .select(*out.columns)


def full_build(listings: DataFrame, catalog: DataFrame, geo: DataFrame, trims: DataFrame,
               prior_book: DataFrame, out: str, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean, fit, price every observed family, key it, write the worklist, publish.

    Writes ``clean_listings``, ``trim_deltas``, ``trim_slopes`` and
    ``appraisal_worklist`` under ``out`` and publishes the keyed book to
    ``out/book``.  Any failing stage raises before anything is published.
    """
    spark = listings.sparkSession
    cleaned = CL.clean_listings(listings, geo, cfg)
    cleaned.write.mode("overwrite").parquet(f"{out}/clean_listings")
    clean = spark.read.schema(cleaned.schema).parquet(f"{out}/clean_listings")
    medians = materialize(FT.same_year_medians(clean), "trim_medians")
    deltas = FT.trim_deltas(clean, cfg, medians=medians)
    deltas.write.mode("overwrite").parquet(f"{out}/trim_deltas")
    deltas = spark.read.parquet(f"{out}/trim_deltas")
    slopes = FT.fit_trim_slopes(deltas)
    slopes.write.mode("overwrite").parquet(f"{out}/trim_slopes")
    slopes = spark.read.parquet(f"{out}/trim_slopes")
    book = B.build_book(clean, catalog, slopes, cfg, medians)
    keyed = C.attach_public_key(book, trims, require_match=True).select(*KEYED_COLUMNS)
    keyed.write.mode("overwrite").parquet(f"{out}/staged_book")
    staged = spark.read.parquet(f"{out}/staged_book")
    B.appraisal_worklist(catalog, prior_book, cfg).write.mode("overwrite").parquet(f"{out}/appraisal_worklist")
    publish_snapshot(staged, f"{out}/book", cfg.as_of)
    return staged


def region_factors(clean: DataFrame, geo: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                   medians: DataFrame | None = None) -> DataFrame:
    """Fitted region lines in the shape of the published city factor table."""
    fitted = FT.fit_region_params(clean, geo, cfg, medians)
    return fitted.select(F.lit(0).cast("long").alias("id"), "city", "province", "k", "b",
                         F.lit(cfg.as_of).cast("timestamp").alias("update_time"))


def value_requests(requests: DataFrame, book: DataFrame, city_factors: DataFrame, out: str,
                   cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quote every valid request; write quotes and rejected requests with reasons.

    The requests are validated, joined and valued once; that table is written
    and both outputs are read from it.
    """
    priced = materialize(V.price_requests(V.validate_requests(requests, cfg), book, city_factors, cfg),
                         "priced_requests")
    quotes, rejected = V.value_requests(requests, book, city_factors, cfg, priced=priced)
    quotes.write.mode("overwrite").parquet(f"{out}/quotes")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return requests.sparkSession.read.parquet(f"{out}/quotes")


def quote_by_popularity(requests: DataFrame, book: DataFrame, city_factors: DataFrame, categories: DataFrame,
                        out: str, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quote every valid request by its model's popularity class; write quotes and rejected requests."""
    priced = materialize(V.price_requests(V.validate_requests(requests, cfg), book, city_factors, cfg),
                         "priced_requests")
    _, rejected = V.value_requests(requests, book, city_factors, cfg, priced=priced)
    V.quotes_by_popularity(priced, categories, cfg).write.mode("overwrite").parquet(f"{out}/quotes")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return requests.sparkSession.read.parquet(f"{out}/quotes")


def observed_book(clean: DataFrame, catalog: DataFrame, trims: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                  medians: DataFrame | None = None) -> DataFrame:
    """The book of cleaned evidence that is stored, one row per trim and public key.

    ``medians`` may pass the stored ``same_year_medians`` table.
    """
    if medians is None:
        medians = materialize(FT.same_year_medians(clean), "trim_medians")
    slopes = B.slopes_from(clean, cfg, medians=medians)
    return C.attach_public_key(B.build_book(clean, catalog, slopes, cfg, medians), trims, require_match=True)


def value_from_listings(listings: DataFrame, catalog: DataFrame, geo: DataFrame, trims: DataFrame,
                        requests: DataFrame, out: str, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """From raw listings to quotes: book and region factors from one cleaned table."""
    clean = materialize(CL.clean_listings(listings, geo, cfg).select(*CL.EVIDENCE_COLUMNS), "price_evidence")
    book = observed_book(clean, catalog, trims, cfg)
    book.write.mode("overwrite").parquet(f"{out}/book")
    factors = region_factors(clean, geo, cfg)
    factors.write.mode("overwrite").parquet(f"{out}/city_factors")
    spark = listings.sparkSession
    return value_requests(requests, spark.read.parquet(f"{out}/book"), spark.read.parquet(f"{out}/city_factors"),
                          out, cfg)


def ingest_listings(raw: DataFrame, geo: DataFrame, store: str, quarantine: str,
                    cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validate a batch of raw listings; append accepted rows, quarantine the rest.

    Exact repeats (same id and crawl time) collapse to one row.  Rows already
    in the store or the quarantine are not written again, so rerunning the
    same files adds nothing.  Both are partitioned by ``crawl_date``, and only
    the dates of the batch are compared.  Returns all distinct accepted rows of the batch.
    """
    batch = raw.withColumn("price", F.when(~F.isnan("price"), F.col("price"))) \
        .dropDuplicates(["id", "create_time"])
    checked = check_listings(batch, geo, cfg)
    checked = materialize(checked, "ingest_batch")
    passed = F.col("failed_rule").isNull()
    accepted = checked.filter(passed).drop("failed_rule")
    failed = checked.filter(~passed).drop("province")
    filled = [path for path in (store, quarantine) if path_exists(raw.sparkSession, path)]
    dates = _crawl_dates(checked, passed) if filled else {}
    for rows, path, kind in ((accepted, store, True), (failed, quarantine, False)):
        _append_new(rows, path, ["id", "create_time"], dates.get(kind) if path in filled else None)
    return accepted


def check_listings(batch: DataFrame, geo: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each listing with its province and the first quality rule it breaks."""
    cities = F.broadcast(CL.geo_lookup(geo).select(F.col("city").alias("_gc"), "province"))
    j = batch.join(cities, batch["city"] == cities["_gc"], "left").withColumn("_known_city", F.col("_gc").isNotNull())
    return j.withColumn("failed_rule", CL.quality_failure(j, cfg)).drop("_gc", "_known_city")


def _crawl_dates(rows: DataFrame, kind: F.Column) -> dict[bool, tuple[_dt.date, _dt.date]]:
    """First and last crawl date of each kind of rows."""
    day = F.to_date("create_time")
    found = rows.groupBy(kind.alias("kind")).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return {r["kind"]: (r["first"], r["last"]) for r in found.collect()}


def _append_new(rows: DataFrame, path: str, keys: list[str], dates: tuple[_dt.date, _dt.date] | None) -> None:
    """Append the rows whose keys ``path`` lacks on ``dates``, from first to last; without dates, all rows."""
    rows = rows.withColumn("crawl_date", F.to_date("create_time"))
    if dates:
        first, last = dates
        existing = rows.sparkSession.read.schema(rows.schema).parquet(path) \
            .filter(F.col("crawl_date").between(F.lit(first), F.lit(last))).select(*keys)
        rows = rows.join(existing, keys, "left_anti")
    rows.hint("rebalance", "crawl_date").write.mode("append").partitionBy("crawl_date").parquet(path)


def daily_refresh(prior: DataFrame, listings: DataFrame, catalog: DataFrame, geo: DataFrame,
                  trims: DataFrame, out: str, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh yesterday's book in three steps per gearbox and publish the next snapshot.

    Step 1 re-anchors families with new retail evidence, step 2 lets a trim
    with its own capped median keep it, step 3 lets accepted wholesale
    evidence re-price whole families.  Both gearboxes run in one plan.  A trim
    of the catalog that ends up without a price keeps its prior one.
    """
    seg = ["control"]
    clean = materialize(CL.clean_listings(listings, geo, cfg).select(*CL.EVIDENCE_COLUMNS), "price_evidence")
    boxes = F.col("control").isin(list(GEARBOXES))
    evidence = clean.filter(boxes)
    whole_prior, prior = prior, prior.filter(boxes)
    catalog_g = catalog.filter(boxes)
    retail = evidence.filter(F.col("type") == RETAIL)
    slopes = materialize(B.slopes_from(retail, cfg, seg), "refresh_slopes")
    capped = materialize(FT.capped_medians(retail, seg), "capped_medians")
    step1 = B.refresh_book(prior, evidence, catalog_g, cfg, GEARBOXES, slopes, capped)
    attrs = [c for c in BOOK_COLUMNS if c in catalog.columns and c not in B.KEYED_BOOK_COLUMNS]
    step1 = step1.join(catalog.select("detail_slug", *attrs), "detail_slug", "left")
    step1 = C.attach_public_key(step1, trims, require_match=False)
    step1 = materialize(step1.select(*BOOK_COLUMNS, "step1_price"), "refresh_step1")
    step2 = B.retain_observed_prices(step1, evidence, seg, capped)
    screened = materialize(B.screen_wholesale(evidence, prior, cfg, seg), "screened_wholesale")
    book = B.reconcile_wholesale(step2, screened, catalog_g, slopes, prior, cfg, seg)
    book = materialize(B.keep_prior_prices(book, whole_prior, catalog), "refresh_staged")
    return publish_snapshot(book, f"{out}/book", cfg.as_of)


def accuracy_report(predictions: DataFrame, out: str, before=None,
                    cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score predictions, write them, and report weekly accuracy overall and per band."""
    scored = R.score_accuracy(predictions)
    scored.write.mode("overwrite").parquet(f"{out}/scored_predictions")
    scored = predictions.sparkSession.read.parquet(f"{out}/scored_predictions")
    return R.accuracy_report(scored, before or cfg.as_of)


def sync_public_trims(trims: DataFrame, serving: DataFrame, out: str,
                      cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current public trims plus tombstones, cleaned, upserted into a new serving version."""
    merged = C.merge_with_tombstones(trims)
    synced = C.fill_lifecycle_years(
        merged.withColumn("emission_standard", emission_standard("emission_standard")), cfg)
    synced = synced.select(*C.TRIM_COLUMNS)
    C.upsert_by_key(serving.select(*C.TRIM_COLUMNS), synced).write.mode("overwrite").parquet(f"{out}/serving")
    return synced


def backtest(deals: DataFrame, book: DataFrame, city_factors: DataFrame, out: str,
             cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value real deals and write the backtest table."""
    bt = V.backtest_deals(deals, book, city_factors, cfg)
    bt.write.mode("overwrite").parquet(f"{out}/backtest")
    return deals.sparkSession.read.parquet(f"{out}/backtest")


def walk_forward_backtest(deals: DataFrame, listings: DataFrame, catalog: DataFrame, geo: DataFrame, trims: DataFrame,
                          out: str, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value the deals of each month with what was known when it began, and summarise the errors by month.

    Book and region factors of a month come only from listings crawled before
    its first day, which is also the as-of date and the date of its deals.
    Every deal is written to ``out/estimates`` with its month and estimate.
    Both fits use same-year listings only, so no others are stored.
    """
    spark, store = deals.sparkSession, f"{out}/estimates"
    deals = materialize(deals.dropDuplicates(["id"]).withColumn("month", F.trunc("deal_date", "month")), "distinct_deals")
    months = sorted(r["month"] for r in deals.select("month").distinct().collect())
    for month in months:
        then = replace(cfg, as_of=month)
        known = CL.clean_listings(listings.filter(F.col("create_time") < F.lit(month)), geo, then)
        clean = materialize(FT.same_year(known).select(*FT.SAME_YEAR_COLUMNS), "price_evidence")
        medians = materialize(FT.same_year_medians(clean), "trim_medians")
        book = materialize(observed_book(clean, catalog, trims, then, medians), "observed_book")
        factors = materialize(region_factors(clean, geo, then, medians), "city_factors")
        estimates = V.backtest_deals(deals.filter(F.col("month") == F.lit(month)).drop("month"), book, factors, then)
        estimates.write.mode("overwrite").parquet(f"{store}/month={month}")
    if not months:
        return spark.createDataFrame([], "month date, n_deals long, n long, n_within_5 long, n_over_30 long, log_error_new double, "
                                         "log_error_old double, n_log_new long, n_log_old long")
    found = spark.read.option("basePath", store).parquet(*(f"{store}/month={m}" for m in months)) \
        .withColumn("month", F.col("month").cast("date"))
    summary = R.error_summary(found, "month")
    return found.groupBy("month").agg(F.count(F.lit(1)).alias("n_deals")).join(summary, "month")


def replace_where(target: DataFrame, fresh: DataFrame, predicate, out: str) -> DataFrame:
    """Delete the rows matching ``predicate`` and append ``fresh``, as a new version.

    A row whose predicate is null is kept.  The result is written to ``out``,
    never over the files being read.
    """
    keep = target.filter(~F.coalesce(predicate, F.lit(False)))
    result = keep.unionByName(fresh)
    result.write.mode("overwrite").parquet(out)
    return target.sparkSession.read.schema(result.schema).parquet(out)
