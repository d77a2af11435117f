"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
input tables, and returns the job's result as a lazy DataFrame with the
production parameters (as-of date 2019-07-01, popularity class A).  Jobs
with side outputs (cleaned listings, worklists, snapshots, quarantines) write
them to the folder ``out``: name the same one again to resume, replace or
append.  Without it they use a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.config import AUTOMATIC, DEFAULT_CONFIG, RETAIL
from pricebook.operators import book as B
from pricebook.operators import catalog as C
from pricebook.operators import clean as CL
from pricebook.operators import fit as FT
from pricebook.operators import matching as M
from pricebook.operators import ml as ML
from pricebook.operators import reports as R
from pricebook.operators import valuation as V
from pricebook import plans as P
from pricebook import streaming as S
from pricebook.sources import Tables, materialize, scratch_path, table_path
from pricebook.sources.schemas import BOOK_COLUMNS

CFG = DEFAULT_CONFIG


def _clean(t: Tables) -> DataFrame:
    return CL.clean_listings(t.listings, t.geo, CFG)


def _evidence(t: Tables) -> DataFrame:
    """What the fits read of the cleaned listings, written once for several stages.

    Cleaning ends in a join by trim.  Grouping by trim right after it would
    reuse that partitioning and put all listings of a trim into one task;
    grouping the written rows combines them before they are shuffled.
    """
    return materialize(_clean(t).select(*CL.EVIDENCE_COLUMNS), "price_evidence")


# ---------------------------------------------------------------- cleaning

def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CL.validate_listings(t.listings, t.geo, CFG)


def segment_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.segment_listings(Tables(spark, data_dir).listings, RETAIL, AUTOMATIC)


def drop_sparse_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.drop_sparse_trims(Tables(spark, data_dir).listings, CFG.min_named_listings)


def drop_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.drop_price_outliers(Tables(spark, data_dir).listings, CFG.z_max)


def clean_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _written(_clean(Tables(spark, data_dir)), f"{_out(spark, 'clean_listings', out)}/clean_listings")


def rescale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.rescale_prices(Tables(spark, data_dir).listings)


def derive_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = CL.derive_age_features(Tables(spark, data_dir).listings, CFG)
    return df.select("id", "create_time", "used_years", "warehouse_year", "same_year", "months",
                     "mile_per_month")


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.dedupe_listings(Tables(spark, data_dir).listings)


def attach_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CL.attach_geography(t.listings, t.geo)


def filter_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CL.filter_by_membership(t.listings, t.catalog, "detail_slug", keep=True)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_requests(Tables(spark, data_dir).requests, CFG).select(
        "request_id", "error_field", "error_code")


# ---------------------------------------------------------------- fits

def trim_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.trim_medians(_evidence(Tables(spark, data_dir)))


def capped_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.capped_medians(_evidence(Tables(spark, data_dir)))


def trim_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.trim_deltas(_evidence(Tables(spark, data_dir)), CFG)


def fit_trim_slopes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _out(spark, "fit_trim_slopes", out)
    deltas = _written(FT.trim_deltas(_evidence(Tables(spark, data_dir)), CFG), f"{out}/trim_deltas")
    return _written(FT.fit_trim_slopes(deltas), f"{out}/trim_slopes")


def registration_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.registration_deltas(_evidence(Tables(spark, data_dir))).drop("control")


def fit_registration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_registration_slope(FT.registration_deltas(_evidence(Tables(spark, data_dir))))


def fit_region_params(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.fit_region_params(_evidence(t), t.geo, CFG)


def fit_mileage_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_mileage_params(_evidence(Tables(spark, data_dir)), CFG)


def approx_trim_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.approx_trim_medians(Tables(spark, data_dir).listings)


# ---------------------------------------------------------------- catalog

def base_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.base_trims(Tables(spark, data_dir).catalog)


def standardize_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.standardize_emissions(Tables(spark, data_dir).catalog)


def fill_lifecycle_years(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = C.current_export(Tables(spark, data_dir).trims)
    return C.fill_lifecycle_years(cur, CFG).select("id", "year", "listed_year", "delisted_year")


def denormalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.denormalize_catalog(t.trims, t.categories)


def attach_public_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.attach_public_key(t.catalog.select("detail_slug"), t.trims).select(
        "detail_slug", "detail_model_slug")


def resolve_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.resolve_best_match(C.base_trims(t.catalog), t.matches)


def merge_with_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.merge_with_tombstones(Tables(spark, data_dir).trims)


def build_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.build_category_table(Tables(spark, data_dir).categories)


def flatten_catalog_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.flatten_catalog_payloads(Tables(spark, data_dir).payloads)


def build_outside_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = _out(spark, "build_outside_catalog", out)
    _written(C.unreadable_payloads(t.payloads), f"{out}/fetch_again")
    return _written(C.build_outside_catalog(C.flatten_catalog_payloads(t.payloads), t.categories),
                    f"{out}/outside_catalog")


# ---------------------------------------------------------------- book

def _slopes(t: Tables) -> DataFrame:
    return B.slopes_from(_evidence(t), CFG)


def propagate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.propagate_prices(t.catalog, B.anchors_from_book(t.book), _slopes(t), CFG)


def build_book(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    clean = _evidence(t)
    medians = materialize(FT.same_year_medians(clean), "trim_medians")
    book = B.build_book(clean, t.catalog, B.slopes_from(clean, CFG, medians=medians), CFG, medians)
    return _written(book, f"{_out(spark, 'build_book', out)}/observed_book")


def appraisal_worklist(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _written(B.appraisal_worklist(t.catalog, t.book, CFG), f"{_out(spark, 'appraisal_worklist', out)}/appraisal_worklist")


def merge_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.merge_appraisals(t.book, t.appraisals, t.catalog, _slopes(t), t.trims, CFG)


def onboard_new_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    slopes = B.slopes_from(_evidence(t).filter(F.col("control") == AUTOMATIC), CFG)
    return B.onboard_new_trims(t.book, t.catalog, t.appraisals, slopes, t.trims, CFG)


def refresh_book(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.refresh_book(t.book, _evidence(t), t.catalog, CFG)


def retain_observed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.retain_observed_prices(t.book, _evidence(t))


def screen_wholesale(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.screen_wholesale(_evidence(t), t.book, CFG)


def wholesale_to_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricebook.functions import is_number
    rows = Tables(spark, data_dir).listings.filter((F.col("type") == "sell") & is_number("price"))
    return B.wholesale_evidence(rows, CFG).select("id", "create_time", "s", "retail")


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_drift_job(spark, data_dir)


def repair_trim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.repair_trim_order(t.book, _slopes(t))


def find_year_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.find_year_inversions(Tables(spark, data_dir).book)


def overlay_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.overlay_prices(t.book, t.appraisals, CFG)


def refresh_book_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.refresh_book_attributes(t.book, t.catalog, CFG)


def combine_books(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.combine_books(t.book, t.appraisals).select(*BOOK_COLUMNS, "appraised_at")


def reprice_from_deals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    book = B.reprice_from_medians(t.book, t.catalog, V.deal_medians(t.deals, t.book, CFG), _slopes(t), CFG)
    return _written(book, f"{_out(spark, 'reprice_from_deals', out)}/book")


# ---------------------------------------------------------------- valuation

def value_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.value_vehicles(t.requests, t.book, t.city_factors, CFG)


def channel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.channel_prices(V.value_vehicles(t.requests, t.book, t.city_factors, CFG), CFG).select(
        "request_id", "intent", "margin", "price")


def quote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.quote_matrix(V.channel_prices(V.value_vehicles(t.requests, t.book, t.city_factors, CFG), CFG))


def quotes_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.quotes_nested(V.value_vehicles(t.requests, t.book, t.city_factors, CFG), CFG)


def predict_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return _written(V.predict_listings(t.listings, t.book, t.city_factors, CFG),
                    f"{_out(spark, 'predict_listings', out)}/predictions")


def prepare_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.prepare_deals(Tables(spark, data_dir).deals).select("id", "title", "year", "month", "condition")


def backtest_deals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.backtest(t.deals, t.book, t.city_factors, _out(spark, "backtest", out), CFG)


def match_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.match_deals(t.deals, t.catalog, t.trims)


def walk_forward_backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.walk_forward_backtest(t.deals, t.listings, t.catalog, t.geo, t.trims, _out(spark, "walk_forward_backtest", out), CFG)


def normalize_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.normalize_condition(Tables(spark, data_dir).deals, CFG)


def deals_to_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.deals_to_evidence(V.backtest_deals(t.deals, t.book, t.city_factors, CFG), t.book)


# ---------------------------------------------------------------- retention fits

def price_from_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.price_from_retention(t.catalog, t.book, t.categories, CFG)


def price_unbooked_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.price_unbooked_trims(t.catalog, t.book, t.categories, t.appraisals, CFG)


def fit_decay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = R.retention_curves(Tables(spark, data_dir).book).filter(F.col("hedge").isNotNull()) \
        .select("model_slug", F.col("used_years").alias("x"), F.col("hedge").alias("y"))
    return FT.fit_decay_rate(pts, ["model_slug"])


def select_best_line(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = R.retention_curves(Tables(spark, data_dir).book).filter(F.col("hedge").isNotNull()) \
        .select("model_slug", F.col("used_years").cast("double").alias("x"), F.col("hedge").alias("y"))
    return FT.select_best_line(pts, ["model_slug"])


def fit_margin_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_margin_curve(FT.margin_pairs(_evidence(Tables(spark, data_dir))))


# ---------------------------------------------------------------- reports

def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_accuracy(Tables(spark, data_dir).predictions)


def weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_accuracy(R.score_accuracy(Tables(spark, data_dir).predictions), CFG.as_of)


def weekly_accuracy_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_accuracy_by_band(R.score_accuracy(Tables(spark, data_dir).predictions), CFG.as_of)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.error_summary(V.backtest_deals(t.deals, t.book, t.city_factors, CFG))


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.retention_curves(Tables(spark, data_dir).book)


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.fit_diagnostics(_evidence(t), t.geo, CFG)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.coverage_report(t.listings, t.book)


def trim_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.trim_price_profile(t.listings, t.trims)


def request_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.request_volume_report(Tables(spark, data_dir).requests)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_coverage_counts(Tables(spark, data_dir).listings)


def browse_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.browse_book(Tables(spark, data_dir).book, F.col("online_year") >= 2015, 100)


def spot_check_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.spot_check_requests(t.trims, t.catalog, t.geo, 99, "7", CFG)


def comparison_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.comparison_requests(t.catalog, t.matches, CFG)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.split_train_test(Tables(spark, data_dir).listings, n=100000).select("id", "train")


# ---------------------------------------------------------------- jobs with side outputs

def _out(spark: SparkSession, name: str, out: str | None = None) -> str:
    """The folder a job writes to: the caller's, or a fresh one."""
    return out or scratch_path(spark, name)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a table, replacing an earlier one, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def full_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.full_build(t.listings, t.catalog, t.geo, t.trims, t.book, _out(spark, "full_build", out), CFG)


def value_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.value_requests(t.requests, t.book, t.city_factors, _out(spark, "value_requests", out), CFG)


def quote_by_popularity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.quote_by_popularity(t.requests, t.book, t.city_factors, t.categories,
                                 _out(spark, "quote_by_popularity", out), CFG)


def value_from_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.value_from_listings(t.listings, t.catalog, t.geo, t.trims, t.requests,
                                 _out(spark, "value_from_listings", out), CFG)


def publish_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return P.publish_snapshot(Tables(spark, data_dir).book, _out(spark, "publish_snapshot", out), CFG.as_of)


def ingest_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = _out(spark, "ingest_listings", out)
    return P.ingest_listings(t.listings, t.geo, f"{out}/listings", f"{out}/quarantine", CFG)


def daily_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.daily_refresh(t.book, t.listings, t.catalog, t.geo, t.trims, _out(spark, "daily_refresh", out), CFG)


def reconcile_wholesale(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricebook.config import GEARBOXES
    t = Tables(spark, data_dir)
    seg = ["control"]
    boxes = F.col("control").isin(list(GEARBOXES))
    clean = _evidence(t).filter(boxes)
    prior = t.book.filter(boxes)
    slopes = B.slopes_from(clean.filter(F.col("type") == RETAIL), CFG, seg)
    step2 = B.retain_observed_prices(prior, clean)
    return B.reconcile_wholesale(step2, B.screen_wholesale(clean, prior, CFG, seg), t.catalog.filter(boxes),
                                 slopes, prior, CFG, seg)


def accuracy_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return P.accuracy_report(Tables(spark, data_dir).predictions, _out(spark, "accuracy_report", out), CFG.as_of, CFG)


def sync_public_trims(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    trims = Tables(spark, data_dir).trims
    serving = C.earliest_export(trims)
    return P.sync_public_trims(trims, serving, _out(spark, "sync_public_trims", out), CFG)


# ---------------------------------------------------------------- price models

def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ML.build_features(_clean(t), t.geo)


def build_anchored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ML.build_anchored_features(_clean(t), t.book, CFG).drop("price")


def _basic_model(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    data = ML.with_split(ML.build_features(_clean(t), t.geo), t.listings)
    model, curve = ML.train_price_model(data, ML.BASIC_FEATURES)
    return data, model, curve


def train_price_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    _, model, curve = _basic_model(spark, data_dir)
    model.write().overwrite().save(_out(spark, "price_model", out))
    return spark.createDataFrame(curve, "round int, train_mae double, validation_mae double")


def tune_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    data = ML.with_split(ML.build_features(_clean(t), t.geo), t.listings)
    rows = ML.tune_price_model(data, ML.BASIC_FEATURES)
    return spark.createDataFrame(rows, "max_depth int, step_size double, subsample double, mean_mae double, "
                                       "two_std double, best boolean")


def _anchored_model(spark: SparkSession, data_dir: str, model: str | None):
    """The saved model at ``model``, or one trained and saved now."""
    if model is None:
        t = Tables(spark, data_dir)
        data = ML.with_split(ML.build_anchored_features(_clean(t), t.book, CFG), t.listings)
        fitted, _ = ML.train_price_model(data, ML.ANCHORED_FEATURES)
        model = _out(spark, "anchored_model")
        fitted.save(model)
    return ML.saved_price_model(model)


def score_catalog(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Score family bases; ``model`` names the folder of a saved model to use instead of training one."""
    features = ML.book_features(Tables(spark, data_dir).book, CFG)
    return ML.score_features(_anchored_model(spark, data_dir, model), features.filter("is_base"))


def score_book_with_saved_model(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Score every book trim; ``model`` as in ``score_catalog``."""
    features = ML.book_features(Tables(spark, data_dir).book, CFG)
    return ML.score_features(_anchored_model(spark, data_dir, model), features)


def audit_residuals(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """List gross misses; ``model`` names the folder that ``train_price_model`` saved to, else one is trained."""
    t = Tables(spark, data_dir)
    if model is None:
        data, fitted, _ = _basic_model(spark, data_dir)
    else:
        data = ML.with_split(ML.build_features(_clean(t), t.geo), t.listings)
        fitted = ML.saved_price_model(model)
    keys = _clean(t).select("id", "create_time", "detail_slug").dropDuplicates(["id", "create_time"])
    valid = data.filter(F.col("is_validation") & (F.col("label") > 0))
    pred = fitted.transform(valid).join(keys.hint("merge"), ["id", "create_time"], "left")
    loss = (F.col("prediction") - F.col("label")) / F.col("label")
    scored = pred.select("id", "create_time", "detail_slug", F.col("label").alias("price"), "prediction",
                         loss.alias("loss"))
    scored = materialize(scored, "residuals")
    gross = scored.filter(F.abs("loss") > 2.5).groupBy("detail_slug").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 2)
    gross.write.mode("overwrite").parquet(_out(spark, "gross_miss_trims"))
    return scored.filter(F.abs("loss") > 0.05)


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    clean = materialize(_clean(t), "clean_listings")
    experiments = [
        ("basic_price", ML.with_split(ML.build_features(clean, t.geo), t.listings), ML.BASIC_FEATURES),
        ("anchored_ratio", ML.with_split(ML.build_anchored_features(clean, t.book, CFG), t.listings),
         ML.ANCHORED_FEATURES),
    ]
    parts = []
    for name, data, cols in experiments:
        data = materialize(data, "experiment_rows")
        model, curve = ML.train_price_model(data, cols)
        parts.append(spark.createDataFrame([(name, "round", float(r), v) for r, _, v in curve],
                                           "experiment string, kind string, key double, value double"))
        hist = ML.error_histogram(model.transform(data.filter("is_validation")))
        parts.append(hist.select(F.lit(name).alias("experiment"), F.lit("histogram").alias("kind"),
                                 F.col("bin").cast("double").alias("key"), F.col("n").cast("double").alias("value")))
        imp = model.stages[-1].featureImportances.toArray().tolist()
        parts.append(spark.createDataFrame([(name, "importance:" + c, float(i), float(v))
                                            for i, (c, v) in enumerate(zip(cols, imp))],
                                           "experiment string, kind string, key double, value double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- streams

def stream_value_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = _out(spark, "stream_value_requests", out)
    return S.stream_value_requests(spark, table_path(data_dir, "requests"), t.book, t.city_factors, f"{out}/data",
                                   f"{out}/checkpoint", files_per_batch=None, cfg=CFG)


def stream_ingest_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = _out(spark, "stream_ingest_listings", out)
    return S.stream_ingest_listings(spark, table_path(data_dir, "listings"), t.geo, f"{out}/data",
                                    f"{out}/checkpoint", files_per_batch=None, cfg=CFG)


def stream_weekly_accuracy(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = _out(spark, "stream_weekly_accuracy", out)
    return S.stream_weekly_accuracy(spark, table_path(data_dir, "predictions"), f"{out}/data",
                                    f"{out}/checkpoint", files_per_batch=None, before=CFG.as_of)
