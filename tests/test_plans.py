"""Physical plans stay in the JVM, and the valuation path does not shuffle requests beyond de-duplication."""

from __future__ import annotations

import contextlib
import io

import pytest

import pricebook.runs as runs

# Jobs that write side outputs or train models run eagerly when called; their plans are
# checked through the pure jobs they are built from.
EAGER = {"full_build", "value_requests", "value_from_listings", "publish_snapshot", "ingest_listings",
         "daily_refresh", "accuracy_report", "sync_public_trims", "backtest_deals", "split_train_test",
         "stream_value_requests", "stream_ingest_listings", "stream_weekly_accuracy", "train_price_model",
         "tune_price_model", "score_catalog", "audit_residuals", "compare_experiments", "deals_to_evidence",
         "error_summary", "walk_forward_backtest"}
PURE = sorted(n for n in dir(runs) if not n.startswith("_") and callable(getattr(runs, n))
              and getattr(getattr(runs, n), "__module__", "") == "pricebook.runs" and n not in EAGER)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, tiny, name):
    plan = _plan(getattr(runs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_flat_valuation_shuffles_requests_once(spark, tiny):
    plan = _plan(runs.quote_matrix(spark, tiny))
    # one hash exchange on request_id to drop retried requests; book and city lookups are joined by broadcast
    assert plan.count("hashpartitioning(request_id") == 1
    assert "SortMergeJoin" not in plan
