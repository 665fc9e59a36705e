"""Serving from a saved model, the table catalogue, and pixels without data."""

import datetime as dt
import os
from tidewater.plans import catalog
from tidewater.sources.lake import Lake


def test_catalogue_lists_every_table_of_the_jobs(spark, sf0001, scratch_dir):
    lake = Lake(os.path.join(scratch_dir, "lake"))
    catalog.build_lake(spark, sf0001, lake)
    rows = catalog.table_summary(spark, lake).collect()
    tables = {f"{r.layer}/{r.table}" for r in rows}
    stored = {f"{layer}/{name}" for layer in ("bronze", "silver") for name in os.listdir(f"{lake.root}/{layer}")}
    gold = {f"gold/{name}/{tf}" for name in os.listdir(f"{lake.root}/gold") if name[0] != "_" for tf in os.listdir(f"{lake.root}/gold/{name}")}
    assert tables == stored | gold
    assert {"bronze/quotes", "bronze/datafeed", "silver/macro", "silver/offsets", "gold/macro/1h", "gold/gas/1h",
            "gold/crop_stress/1d", "gold/ml/5m", "gold/bars/1d", "gold/fx/1h"} <= tables
