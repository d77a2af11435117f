"""Written intermediates can be removed once results are written; other folders stay."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pricebook import __main__ as command
from pricebook.sources import checkpoint_root, materialize, remove_intermediates, scratch_path


def test_only_intermediates_are_removed(spark):
    kept = scratch_path(spark, "result")
    table = materialize(spark.range(5), "numbers")
    table.write.parquet(kept)
    written = [urlparse(f).path for f in table.inputFiles()]
    assert written and all(map(os.path.exists, written))
    remove_intermediates(spark)
    assert not any(map(os.path.exists, written))
    assert spark.read.parquet(kept).count() == 5


def test_command_leaves_its_result_and_no_intermediates(spark, tiny, tmp_path):
    remove_intermediates(spark)
    root = urlparse(checkpoint_root(spark)).path + "/pricebook"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    command.main(["fit_region_params", tiny, str(tmp_path / "factors")])
    assert set(os.listdir(root)) == before
    assert spark.read.parquet(str(tmp_path / "factors")).count() > 0
