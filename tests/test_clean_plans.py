"""Cleaning doesn't sort the listings, so a trim with many of them needs no more memory."""

from __future__ import annotations

import pytest

from pricebook import runs


@pytest.mark.parametrize("job", ["clean_listings", "drop_price_outliers", "drop_sparse_trims"])
def test_statistics_are_hashed_and_listings_pass_by(spark, tiny, monkeypatch, job):
    monkeypatch.setattr(runs, "_written", lambda df, path: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(runs, job)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
