"""Quotes use the channel factors of the model's own popularity class."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import pricebook.runs as runs
from pricebook.operators.valuation import quotes_by_popularity
from pricebook.sources import Tables


def test_class_a_models_are_quoted_as_usual(spark, sf001):
    quotes = runs.quote_by_popularity(spark, sf001)
    usual = runs.value_requests(spark, sf001)
    assert quotes.count() == usual.count() and quotes.select("popularity").distinct().count() == 3
    assert quotes.filter("popularity = 'A'").drop("popularity").exceptAll(usual).isEmpty()


@pytest.mark.parametrize("popular, private, replaced", [("A", 0.923, 0.83), ("B", 0.919, 0.81), ("C", 0.93, 0.79), (None, 0.923, 0.83)])
def test_factors_of_each_class(spark, tiny, popular, private, replaced):
    priced = spark.sql("SELECT 1L AS request_id, 95000.0D AS value, 1 AS used_years, 7L AS model_slug, CAST(NULL AS string) AS reject")
    categories = Tables(spark, tiny).categories.limit(1).withColumns(
        {"outside_model_id": F.lit(7).cast("long"), "popular": F.lit(popular).cast("string")})
    rows = {r.intent: r[r.condition] for r in quotes_by_popularity(priced, categories).collect()}
    assert len(rows) == 10
    assert rows["private"] == pytest.approx(100000 * private, abs=1) and rows["replace"] == pytest.approx(100000 * replaced, abs=1)
