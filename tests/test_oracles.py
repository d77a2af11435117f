"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

import pricebook.runs as runs
from pricebook.oracles import oracle_queries
from tests.compare import assert_same

ORACLES = {k: v for k, v in oracle_queries().items() if hasattr(runs, k)}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(runs, name)(spark, sf001), ORACLES[name], sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    assert_same(getattr(runs, name)(spark, odd), ORACLES[name], odd)
