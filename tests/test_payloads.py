"""Landed payloads become the outside catalog that parsing them one by one gives."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

import pricebook.runs as runs
from pricebook.sources import Tables


def parsed(body):
    """The objects of a body, or None where it is no whole JSON array."""
    try:
        objects = json.loads(body)
    except (TypeError, ValueError):
        return None
    return objects if isinstance(objects, list) else None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_outside_catalog_has_every_landed_trim(spark, data_root, folder):
    data_dir, out = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, data_dir)
    names = {}
    for row in t.categories.filter("outside_brand_id IS NOT NULL").orderBy(F.desc("id")).collect():
        names[row.outside_brand_id] = row.name
    models, trims, readable, urls = {}, [], set(), set()
    last = "\U0010ffff"
    for url, body in t.payloads.collect():
        urls.add(url)
        objects = parsed(body)
        if objects is None:
            continue
        readable.add(url)
        kind, parent = re.search(r"(brand|series)(\d+)\.json", url).groups()
        for o in objects:
            if kind == "series":
                trims.append((int(parent), o))
            elif o.get("series_id") is not None:
                key = int(parent), o.get("series_name") or last, o.get("series_group_name") or last
                models[int(o["series_id"])] = min(key, models.get(int(o["series_id"]), key))

    def typed(o, name, kind):
        return None if o.get(name) is None else kind(o[name])

    expected = []
    for series, o in trims:
        brand, name, group = models.get(series, (None, None, None))
        expected.append((
            typed(o, "model_id", int), o.get("model_name"), typed(o, "model_price", float),
            *[typed(o, c, int) for c in ("model_year", "min_reg_year", "max_reg_year")],
            *[o.get(c) for c in ("liter", "liter_type", "gear_type", "discharge_standard")], typed(o, "is_green", int),
            series, None if name == last else name, None if group == last else group, brand, names.get(brand)))
    rows = [tuple(r) for r in runs.build_outside_catalog(spark, data_dir, out=out).collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr) and rows
    assert {r.url for r in spark.read.parquet(f"{out}/fetch_again").collect()} == urls - readable


def test_models_are_flattened_with_their_brand(spark, sf001):
    flat = runs.flatten_catalog_payloads(spark, sf001)
    known = Tables(spark, sf001).catalog.select("brand_slug", "model_slug").distinct()
    models = flat.filter("kind = 'model'").select("brand_id", "series_id").distinct()
    assert models.count() > 0 and models.exceptAll(known).isEmpty()
