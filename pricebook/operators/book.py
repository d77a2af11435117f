"""The price book: one national used price per trim.

A family (brand, model, model year) is priced from one anchored trim: every
other trim gets the anchor's price plus its list-price gap times the age
slope.  Anchors come from observed medians, hand appraisals or wholesale
evidence; the refresh re-anchors families with new evidence and carries the
others forward.

Books, catalogs and appraisals grow with the number of trims, not with the
listings, so joins among them are planned by Spark (adaptive execution picks
broadcast or shuffle at run time).  The slope table has one row per age and
is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, RETAIL, WHOLESALE, PricingConfig
from pricebook.functions import lag_k, lowest_row, round2, round3, used_years
from pricebook.functions import with_wholesale_to_retail
from pricebook.operators.catalog import FAMILY, attach_public_key, book_lookup, base_trims
from pricebook.operators.fit import capped_medians, fit_trim_slopes, same_year_medians, trim_deltas
from pricebook.sources.schemas import BOOK_COLUMNS, BUILT_BOOK_COLUMNS


def propagate_prices(catalog: DataFrame, anchors: DataFrame, slopes: DataFrame,
                     cfg: PricingConfig = DEFAULT_CONFIG, seg: list[str] | tuple = ()) -> DataFrame:
    """Price every catalog trim of an anchored family.

    ``anchors`` has the family keys (plus any segment keys ``seg``) and
    ``anchor_bn``, ``anchor_price`` and ``update_time``.  Each catalog trim
    with a list price gets ``round2((price_bn - anchor_bn) * k[used_years] +
    anchor_price)``; the price is null when the age has no slope.  There is
    no lower bound.  The slope table has one row per age and segment, so it
    is broadcast.
    """
    trims = catalog.filter(F.col("price_bn").isNotNull()).select(
        "detail_slug", "model_slug", "brand_slug", "online_year", "price_bn", "control")
    k = F.broadcast(slopes.select(*seg, "used_years", F.col("k").alias("_k")))
    priced = (trims.join(anchors, [*FAMILY, *seg])
              .withColumn("used_years", used_years("online_year", cfg))
              .join(k, [*seg, "used_years"], "left"))
    price = round2((F.col("price_bn") - F.col("anchor_bn")) * F.col("_k") + F.col("anchor_price"))
    return priced.select("detail_slug", "model_slug", "brand_slug", "online_year", "price_bn",
                         "control", "used_years", price.alias("median_price"), "update_time")


def slopes_from(clean: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG, seg: list[str] | tuple = (),
                medians: DataFrame | None = None) -> DataFrame:
    """Trim slopes fitted on cleaned listings, per segment when ``seg`` is given."""
    return fit_trim_slopes(trim_deltas(clean, cfg, seg, medians), seg)


def anchors_from_book(book: DataFrame) -> DataFrame:
    """Per family, the priced book trim with the lowest list price."""
    base = base_trims(book_lookup(book))
    return base.select(*FAMILY, F.col("price_bn").alias("anchor_bn"),
                       F.col("median_price").alias("anchor_price"), "update_time")


def build_book(clean: DataFrame, catalog: DataFrame, slopes: DataFrame,
               cfg: PricingConfig = DEFAULT_CONFIG, medians: DataFrame | None = None) -> DataFrame:
    """Observed book: each family anchored on its cheapest trim with evidence.

    ``medians`` may pass the ``same_year_medians`` table, so that the slopes
    and the anchors read one small written table instead of the listings twice.
    """
    med = medians if medians is not None else same_year_medians(clean)
    return price_from_medians(catalog, med, slopes, cfg)


def price_from_medians(catalog: DataFrame, medians: DataFrame, slopes: DataFrame,
                       cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price the families that have a trim in ``medians``, from the cheapest such trim."""
    cand = catalog.filter(F.col("price_bn").isNotNull()).join(medians.select("detail_slug", "median_price"), "detail_slug") \
        .select(*FAMILY, "price_bn", "detail_slug", "median_price")
    anchors = lowest_row(cand, FAMILY, ["price_bn", "detail_slug"]).select(
        *FAMILY, F.col("price_bn").alias("anchor_bn"), F.col("median_price").alias("anchor_price"),
        F.lit(cfg.as_of).alias("update_time"))
    return propagate_prices(catalog, anchors, slopes, cfg)


def reprice_from_medians(book: DataFrame, catalog: DataFrame, medians: DataFrame, slopes: DataFrame,
                         cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The book with new prices for the families that ``medians`` has evidence of; all else stays."""
    new = price_from_medians(catalog, medians, slopes, cfg).select("detail_slug", F.col("median_price").alias("_new"))
    return book.join(new, "detail_slug", "left") \
        .withColumn("median_price", F.coalesce("_new", "median_price")).select(*book.columns)


def appraisal_worklist(catalog: DataFrame, book: DataFrame,
                       cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cheapest unpriced trim of each family, with a blank price to fill in."""
    priced = book.filter(F.col("median_price").isNotNull()).select("detail_slug")
    unpriced = catalog.filter(F.col("price_bn").isNotNull()).join(priced, "detail_slug", "left_anti")
    pick = lowest_row(unpriced.select(*FAMILY, "price_bn", "detail_slug", "control"),
                      FAMILY, ["price_bn", "detail_slug"])
    return pick.select("detail_slug", "model_slug", "brand_slug", "online_year", "price_bn", "control",
                       used_years("online_year", cfg).alias("used_years"),
                       F.lit(None).cast("double").alias("median_price"))


def latest_appraisals(appraisals: DataFrame) -> DataFrame:
    """One filled-in appraisal per trim: the latest, then the higher price."""
    filled = appraisals.filter(F.col("median_price").isNotNull())
    pick = filled.groupBy("detail_slug").agg(
        F.max(F.struct("appraised_at", "median_price")).alias("_a"))
    return pick.select("detail_slug", F.col("_a.median_price").alias("appraised_price"),
                       F.col("_a.appraised_at").alias("appraised_at"))


def _anchors_from_appraised(cat: DataFrame, appraised: DataFrame, price, as_of) -> DataFrame:
    cand = cat.filter(F.col("price_bn").isNotNull()).join(appraised, "detail_slug") \
        .select(*FAMILY, "price_bn", "detail_slug", price.alias("_p"))
    return lowest_row(cand, FAMILY, ["price_bn", "detail_slug"]).select(
        *FAMILY, F.col("price_bn").alias("anchor_bn"), F.col("_p").alias("anchor_price"),
        F.lit(as_of).alias("update_time"))


KEYED_BOOK_COLUMNS = BUILT_BOOK_COLUMNS + ["detail_model_slug"]


def merge_appraisals(book: DataFrame, appraisals: DataFrame, catalog: DataFrame, slopes: DataFrame,
                     trims: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price unbooked families from appraisals and append them to the book.

    Appraisals are quoted at the dealer's buy price, so they are divided by
    0.95 first.  Only families with no book row are priced; new rows need a
    public key.
    """
    appraised = latest_appraisals(appraisals)
    booked = book.select(*FAMILY).distinct()
    cat = catalog.join(booked, FAMILY, "left_anti")
    anchors = _anchors_from_appraised(cat, appraised, F.col("appraised_price") / cfg.appraisal_divisor,
                                      cfg.as_of)
    new = attach_public_key(propagate_prices(cat, anchors, slopes, cfg), trims, require_match=True)
    kept = book.filter(F.col("detail_model_slug").isNotNull()).select(*KEYED_BOOK_COLUMNS)
    return kept.unionByName(new.select(*KEYED_BOOK_COLUMNS))


def onboard_new_trims(book: DataFrame, catalog: DataFrame, appraisals: DataFrame, slopes: DataFrame,
                      trims: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price newly added catalog trims from appraisals and drop retired ones.

    New trims are catalog trims not in the book.  Book rows of trims that
    left the catalog are dropped and the gearbox is re-read from the catalog.
    """
    new_trims = catalog.filter(F.col("price_bn").isNotNull()).join(
        book.select("detail_slug"), "detail_slug", "left_anti")
    appraised = latest_appraisals(appraisals)
    anchors = _anchors_from_appraised(new_trims, appraised, F.col("appraised_price"), cfg.as_of)
    new = attach_public_key(propagate_prices(new_trims, anchors, slopes, cfg), trims, require_match=True)
    kept = (book.drop("control")
            .join(catalog.select("detail_slug", "control"), "detail_slug", "inner")
            .select(*KEYED_BOOK_COLUMNS))
    return kept.unionByName(new.select(*KEYED_BOOK_COLUMNS))


def refresh_book(prior: DataFrame, clean: DataFrame, catalog: DataFrame,
                 cfg: PricingConfig = DEFAULT_CONFIG, gearboxes=None, slopes: DataFrame | None = None,
                 capped: DataFrame | None = None) -> DataFrame:
    """Refresh step 1, per gearbox, with all gearboxes in one plan keyed by ``control``.

    A family with new retail evidence is anchored on its trim with the lowest
    capped median (ties: the lower list price, then the lower id) and propagated; the family's catalog base trim gets the
    result.  The prior book's base trim of that family takes the new price
    and today's date when it is that same trim.  Every prior base trim still
    in the catalog then re-prices its family, carrying its date.  Families
    absent from the prior book stay absent.  ``slopes`` and ``capped`` may
    give the slopes and capped medians (with a ``control`` column) when they
    are already computed.
    """
    from pricebook.config import GEARBOXES
    seg = ["control"]
    boxes = list(gearboxes or GEARBOXES)
    prior = prior.filter(F.col("control").isin(boxes))
    catalog = catalog.filter(F.col("control").isin(boxes))
    evidence = clean.filter(F.col("control").isin(boxes) & (F.col("type") == RETAIL))
    if slopes is None:
        slopes = slopes_from(evidence, cfg, seg)
    family = [*FAMILY, *seg]
    prior_base = base_trims(book_lookup(prior, seg), family=family)
    capped = (capped if capped is not None else capped_medians(evidence, seg)).select("detail_slug", *seg, "capped")
    cand = catalog.filter(F.col("price_bn").isNotNull()).join(capped, ["detail_slug", *seg]) \
        .select(*family, "capped", "detail_slug", "price_bn")
    anchors = lowest_row(cand, family, ["capped", "price_bn", "detail_slug"]).select(
        *family, F.col("price_bn").alias("anchor_bn"), F.col("capped").alias("anchor_price"),
        F.lit(cfg.as_of).alias("update_time"))
    cat_base = base_trims(catalog, family=family).select("detail_slug", *seg)
    fresh = (propagate_prices(catalog, anchors, slopes, cfg, seg)
             .join(cat_base, ["detail_slug", *seg], "left_semi")
             .filter(F.col("median_price").isNotNull())
             .select("detail_slug", *seg, F.col("median_price").alias("_new")))
    updated = (prior_base.join(fresh, ["detail_slug", *seg], "left")
               .withColumn("update_time", F.when(F.col("_new").isNotNull(), F.lit(cfg.as_of))
                           .otherwise(F.col("update_time")))
               .withColumn("median_price", F.coalesce("_new", "median_price"))
               .join(catalog.select("detail_slug", *seg), ["detail_slug", *seg], "left_semi"))
    anchors2 = updated.select(*family, F.col("price_bn").alias("anchor_bn"),
                              F.col("median_price").alias("anchor_price"), "update_time")
    out = propagate_prices(catalog, anchors2, slopes, cfg, seg)
    return out.withColumn("step1_price", F.col("median_price"))


def retain_observed_prices(book: DataFrame, clean: DataFrame, seg: list[str] | tuple = (),
                           capped: DataFrame | None = None) -> DataFrame:
    """Refresh step 2: a trim with its own capped retail median takes it (per segment).

    ``capped`` may give the capped medians when they are already computed.
    """
    if capped is None:
        capped = capped_medians(clean.filter(F.col("type") == RETAIL), seg)
    out = book.join(capped.select("detail_slug", *seg, "capped"), ["detail_slug", *seg], "left").withColumn(
        "median_price", F.coalesce("capped", "median_price"))
    return out.select(*book.columns).withColumn("step2_price", F.col("median_price"))


def wholesale_evidence(clean: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wholesale rows restated as retail prices, one per listing row."""
    rows = clean.filter(F.col("type") == WHOLESALE)
    s = F.col("price") / (F.lit(1.0) + lag_k("control", cfg) * (F.col("year") - F.col("online_year")))
    return with_wholesale_to_retail(rows.withColumn("s", s), "s", "retail", cfg)


def screen_wholesale(clean: DataFrame, book: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                     seg: list[str] | tuple = ()) -> DataFrame:
    """Each trim's wholesale-derived retail median against its book price (per segment)."""
    # median skips rows without a retail price; filtering them first would push the filter
    # down through the bisection projections and copy them
    ev = (wholesale_evidence(clean, cfg)
          .groupBy("detail_slug", *seg).agg(F.median("retail").alias("evidence_price"))
          .filter(F.col("evidence_price").isNotNull()))
    bk = book_lookup(book, seg).select("detail_slug", *seg, F.col("median_price").alias("book_price"))
    gap = F.abs(F.col("evidence_price") - F.col("book_price"))
    ok = F.col("book_price").isNotNull() & ((gap <= cfg.screen_abs) | (gap <= cfg.screen_rel * F.col("book_price")))
    return ev.join(bk, ["detail_slug", *seg], "left").select(
        "detail_slug", *seg, "evidence_price", "book_price", F.coalesce(ok, F.lit(False)).alias("accepted"))


def reconcile_wholesale(book: DataFrame, screened: DataFrame, catalog: DataFrame, slopes: DataFrame,
                        prior: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG,
                        seg: list[str] | tuple = ()) -> DataFrame:
    """Refresh step 3: accepted wholesale evidence re-prices whole families.

    Per family (and segment) the cheapest trim by list price with accepted
    evidence is the anchor; all of the family's catalog trims take the
    propagated price, overriding step 2, with today's date.  ``step3_price``
    records the result and ``prior_price`` the price before the refresh.
    """
    family = [*FAMILY, *seg]
    acc = screened.filter("accepted").select("detail_slug", *seg, "evidence_price")
    cand = catalog.filter(F.col("price_bn").isNotNull()).join(acc, ["detail_slug", *seg]) \
        .select(*family, "price_bn", "detail_slug", "evidence_price")
    anchors = lowest_row(cand, family, ["price_bn", "detail_slug"]).select(
        *family, F.col("price_bn").alias("anchor_bn"), F.col("evidence_price").alias("anchor_price"),
        F.lit(cfg.as_of).alias("update_time"))
    repriced = propagate_prices(catalog, anchors, slopes, cfg, seg).select(
        "detail_slug", *seg, F.col("median_price").alias("_p3"), F.col("update_time").alias("_t3"))
    old = book_lookup(prior, seg).select("detail_slug", *seg, F.col("median_price").alias("prior_price"))
    out = book.join(repriced, ["detail_slug", *seg], "left").join(old, ["detail_slug", *seg], "left")
    hit = F.col("_p3").isNotNull()
    return (out.withColumn("median_price", F.when(hit, F.col("_p3")).otherwise(F.col("median_price")))
            .withColumn("update_time", F.when(hit, F.col("_t3")).otherwise(F.col("update_time")))
            .withColumn("step3_price", F.col("median_price"))
            .drop("_p3", "_t3"))


def price_drift(new: DataFrame, prior: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Trims whose price moved more than ``threshold`` from the prior book.

    A move away from an old price of zero is flagged with a null change.
    """
    old = book_lookup(prior).select("detail_slug", F.col("median_price").alias("old_price"))
    nw = new.filter(F.col("median_price").isNotNull()).select(
        "detail_slug", F.col("median_price").alias("new_price"))
    j = nw.join(old, "detail_slug").withColumn(
        "change", F.try_divide(F.col("new_price") - F.col("old_price"), F.col("old_price")))
    flag = (F.abs(F.col("change")) > threshold) | ((F.col("old_price") == 0) & (F.col("new_price") != 0))
    return j.filter(flag).select("detail_slug", "old_price", "new_price", "change")


def repair_trim_order(book: DataFrame, slopes: DataFrame) -> DataFrame:
    """Lift trims priced below a cheaper-listed trim of the same family.

    Walks each family in list-price order; a trim priced below its already
    repaired predecessor gets ``round3(prev + k * list-price gap)``.  A family
    is a handful of trims, so it is folded as one array in a single
    expression (``aggregate``) without leaving the JVM.
    """
    bk = book_lookup(book).join(F.broadcast(slopes.select("used_years", "k")), "used_years", "left")
    fam = bk.groupBy(*FAMILY).agg(
        F.array_sort(F.collect_list(F.struct("price_bn", "detail_slug", "median_price", "k"))).alias("_t"))
    init = F.struct(F.lit(None).cast("double").alias("p"), F.lit(None).cast("double").alias("bn"),
                    F.array().cast("array<struct<detail_slug:bigint,old:double,new:double>>").alias("out"))

    def step(acc, e):
        k = F.element_at(F.col("_t"), 1)["k"]
        lift = acc["p"].isNotNull() & k.isNotNull() & (acc["p"] > e["median_price"])
        p = F.when(lift, round3(acc["p"] + k * (e["price_bn"] - acc["bn"]))).otherwise(e["median_price"])
        rec = F.struct(e["detail_slug"].alias("detail_slug"), e["median_price"].alias("old"), p.alias("new"))
        return F.struct(p.alias("p"), e["price_bn"].alias("bn"),
                        F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = fam.select(F.explode(F.aggregate("_t", init, step)["out"]).alias("_r"))
    return folded.select(F.col("_r.detail_slug").alias("detail_slug"), F.col("_r.old").alias("old_price"),
                         F.col("_r.new").alias("median_price"),
                         (F.col("_r.new") != F.col("_r.old")).alias("repaired"))


def find_year_inversions(book: DataFrame) -> DataFrame:
    """Base trims priced above the same model's next available model year."""
    from pyspark.sql import Window
    base = base_trims(book_lookup(book))
    w = Window.partitionBy("model_slug").orderBy("online_year")
    nxt = base.select("model_slug", "online_year", "detail_slug", "median_price",
                      F.lead("online_year").over(w).alias("next_year"),
                      F.lead("median_price").over(w).alias("next_year_price"))
    return nxt.filter(F.col("median_price") > F.col("next_year_price"))


def overlay_prices(book: DataFrame, updates: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where a book trim has an update, take it and stamp today; never insert."""
    up = latest_appraisals(updates).select("detail_slug", "appraised_price")
    out = book.join(up, "detail_slug", "left")
    hit = F.col("appraised_price").isNotNull()
    return (out.withColumn("median_price", F.when(hit, F.col("appraised_price")).otherwise(F.col("median_price")))
            .withColumn("update_time", F.when(hit, F.lit(cfg.as_of)).otherwise(F.col("update_time")))
            .select(*book.columns))


def refresh_book_attributes(book: DataFrame, catalog: DataFrame, cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Descriptive columns from the current catalog; price, date and keys kept."""
    kept = book.select("detail_slug", "median_price", "update_time", "detail_model_slug")
    cat_cols = [c for c in BOOK_COLUMNS if c in catalog.columns and c != "detail_slug"]
    out = kept.join(catalog.select("detail_slug", *cat_cols), "detail_slug", "left")
    age = F.when(F.col("online_year").isNotNull(), used_years("online_year", cfg))
    return out.withColumn("used_years", age).select(*BOOK_COLUMNS)


def combine_books(*books: DataFrame) -> DataFrame:
    """Union books by column name, keeping duplicates; missing columns are null."""
    out = books[0]
    for b in books[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def keep_prior_prices(book: DataFrame, prior: DataFrame, catalog: DataFrame) -> DataFrame:
    """``book`` with the prior price and date where it has none.

    Prior rows of priced trims that are still in the catalog but not in
    ``book`` are carried over, whatever their gearbox.
    """
    priced = prior.filter(F.col("median_price").isNotNull())
    known = priced.groupBy("detail_slug").agg(F.min_by(
        F.struct("median_price", "update_time"), F.struct(-F.datediff("update_time", F.lit("1970-01-01")),
                                                          "median_price")).alias("_prior"))
    lacks = F.col("median_price").isNull()
    filled = book.join(known, "detail_slug", "left").withColumns({
        "update_time": F.when(lacks, F.coalesce("_prior.update_time", "update_time")).otherwise(F.col("update_time")),
        "median_price": F.coalesce("median_price", "_prior.median_price")}).select(book.columns)
    missing = priced.join(book.select("detail_slug"), "detail_slug", "left_anti") \
        .join(catalog.select("detail_slug"), "detail_slug", "left_semi")
    return filled.unionByName(missing, allowMissingColumns=True)
