"""Matching of typed vehicle names to catalog trims.

Names are compared as sets of words by their cosine.  Two sets above a given
cosine must share several of the rarest words of each (the prefix of the set
in order of rarity), so only names that do are compared, and each distinct
name is matched once, however many deals carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions import lowest_row
from pricebook.operators.catalog import public_keys
from pricebook.sources import materialize

#: Scores are compared after rounding to so many places.
PLACES = 6
#: Names are compared if they have so many of their rarest words in common (all of them, if they share fewer).
KEY_WORDS = 3
_PRINTED = "".join(map(chr, range(0x21, 0x7F)))
_WIDE = "".join(chr(ord(c) + 0xFEE0) for c in _PRINTED)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def name_words(*columns: str) -> Column:
    """The distinct words of some name columns, sorted; A-Z in lower case, and full-width forms as plain ones."""
    plain = F.translate(F.translate(F.concat_ws(" ", *columns), _WIDE, _PRINTED), _CAPITALS, _CAPITALS.lower())
    return F.array_sort(F.array_distinct(F.filter(F.split(plain, "[ \\t\\r\\n　]+"), lambda w: w != "")))


def _groups(words: Column, size: int) -> Column:
    """Every choice of ``size`` words of an array, each in the array's order."""
    if size == 1:
        return F.transform(words, lambda w: F.array(w))
    return F.flatten(F.transform(words, lambda w, i: F.transform(
        _groups(F.slice(words, i + 2, F.size(words)), size - 1), lambda others: F.concat(F.array(w), others))))


def _keyed(names: DataFrame, rarity: DataFrame, least: float) -> DataFrame:
    """``names`` (name, brand, words) with one row for each ``key`` by which a partner can be found."""
    ranked = names.select("name", "brand", F.size("words").alias("n"), F.explode("words").alias("word")) \
        .join(rarity, "word", "left").groupBy("name", "brand", "n") \
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word"))).alias("order")) \
        .select("name", "brand", "n", F.col("order.word").alias("words"))
    # n words have at least least^2 * n in common with a partner.
    common = F.ceil(F.col("n") * least ** 2).cast("int")
    keys = []
    for size in range(1, KEY_WORDS + 1):
        # Of the words in common, all but as many as this leaves out are among the rarest ones.
        rarest = F.col("n") - F.greatest(common, F.lit(size)) + size
        wanted = (F.col("n") >= size) & (F.least(common, F.lit(KEY_WORDS)) <= size)
        keys.append(_groups(F.slice("words", F.lit(1), F.when(wanted, rarest).otherwise(0)), size))
    return ranked.select("name", "brand", "words", F.explode(F.concat(*keys)).alias("key"))


def match_names(typed: DataFrame, trims: DataFrame, least: float = 0.82) -> DataFrame:
    """(name, detail_slug, cos_similar): the best trim of the same brand for every name that has one.

    Both tables have ``brand`` and ``words``, ``typed`` also ``name`` and
    ``trims`` also ``detail_slug``.  Equal scores go to the lower detail_slug.
    """
    # Trims of the same words score alike, so only the lowest detail_slug can win.
    catalog = trims.groupBy("brand", "words").agg(F.min("detail_slug").alias("name"))
    rarity = catalog.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    # A score just below the limit may be rounded up to it.
    exact = least - 10.0 ** -PLACES
    ours, theirs = (_keyed(t, rarity, exact) for t in (typed, catalog))
    theirs = theirs.select("brand", "key", F.col("name").alias("detail_slug"), F.col("words").alias("_own"))
    score = F.size(F.array_intersect("words", "_own")) / F.sqrt(F.size("words") * F.size("_own"))
    # A pair may meet by several keys.  It is scored each time, which takes less memory than listing the pairs.
    scored = ours.join(theirs.hint("merge"), ["brand", "key"]) \
        .select("name", "detail_slug", F.round(score, PLACES).alias("cos_similar")).filter(F.col("cos_similar") >= least)
    return lowest_row(scored.withColumn("_worse", -F.col("cos_similar")), ["name"], ["_worse", "detail_slug"]).drop("_worse")


def match_deals(deals: DataFrame, catalog: DataFrame, trims: DataFrame, least: float = 0.82) -> DataFrame:
    """Each distinct deal with the catalog trim that its typed names mean.

    Returns id, detail_slug, detail_model_slug (the trim's lowest public key),
    online_year, control and cos_similar; all but id are null for a deal
    without a trim of at least ``least``.
    """
    typed = deals.dropDuplicates(["id"]).select(
        "id", name_words("origin_brand_name").alias("brand"),
        name_words("origin_brand_name", "origin_model_name", "origin_detail_name").alias("words"))
    typed = materialize(typed.withColumn("name", F.to_json(F.struct("brand", "words"))), "typed_names")
    own = catalog.select("detail_slug", name_words("brand_name").alias("brand"),
                         name_words("brand_name", "model_name", "detail_name").alias("words"))
    found = match_names(typed.select("name", "brand", "words").distinct(), own, least)
    keys = public_keys(trims).groupBy("detail_slug").agg(F.min("detail_model_slug").alias("detail_model_slug"))
    known = found.join(catalog.select("detail_slug", "online_year", "control"), "detail_slug").join(keys, "detail_slug", "left")
    return typed.select("id", "name").join(known, "name", "left").select(
        "id", "detail_slug", "detail_model_slug", "online_year", "control", "cos_similar")
