"""Names are matched like a comparison of all pairs, but few pairs are compared."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pricebook.operators import matching


@pytest.mark.parametrize("least", [0.4, 0.7, 0.82])
def test_best_trims_equal_those_of_all_pairs(spark, least):
    draw = random.Random(3)
    sets = [sorted(draw.sample("abcdefghij", draw.randint(1, 8))) for _ in range(120)]
    typed, trims = sets[:60], sets[60:]
    expected = {}
    for name, words in enumerate(typed):
        scores = [(-round(len({*words} & {*own}) / math.sqrt(len(words) * len(own)), 6), slug) for slug, own in enumerate(trims)]
        if -min(scores)[0] >= least:
            expected[str(name)] = (min(scores)[1], -min(scores)[0])
    own = spark.createDataFrame([(k, ["x"], w) for k, w in enumerate(trims)], "detail_slug long, brand array<string>, words array<string>")
    ours = spark.createDataFrame([(str(k), ["x"], w) for k, w in enumerate(typed)], "name string, brand array<string>, words array<string>")
    found = {r["name"]: (r["detail_slug"], r["cos_similar"]) for r in matching.match_names(ours, own, least).collect()}
    assert found == expected


def test_names_that_share_few_words_are_not_compared(spark):
    """Trims of one brand, engine and gearbox differ in model, year and version."""
    trims = spark.range(1000).select(
        F.col("id").alias("name"), F.array(F.lit("brand")).alias("brand"),
        F.array(F.lit("brand"), F.lit("2.0T"), F.lit("manual"), F.concat(F.lit("m"), F.col("id") % 10),
                F.concat(F.lit("y"), F.floor(F.col("id") / 10) % 10), F.concat(F.lit("v"), F.floor(F.col("id") / 100))).alias("words"))
    rarity = trims.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    keyed = matching._keyed(trims, rarity, 0.82)
    pairs = keyed.join(keyed.withColumnRenamed("name", "other"), ["brand", "key"]).select("name", "other").distinct().count()
    assert pairs <= 1000 * 30
