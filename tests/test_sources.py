"""CSV and Parquet round trips of clean tables, and typed raw reads."""

from __future__ import annotations

import os
import tempfile

from basketry import schemas
from basketry.plans import jobs
from basketry.session import new_folder
from basketry.sources.tables import read_clean_csv, read_raw_csv, read_raw_tables, read_results, write_clean_csv, write_csv


def test_clean_tables_round_trip_through_csv(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clean = jobs.clean_for(spark, folder)
    target = tempfile.mkdtemp(prefix="csv-test-")
    write_clean_csv(clean, target)
    back = read_clean_csv(spark, target)
    for name, df in clean.items():
        assert back[name].schema == schemas.CLEAN_TABLES[name]
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0, name


def test_raw_extracts_read_from_csv_equal_parquet(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = read_raw_tables(spark, folder)
    target = tempfile.mkdtemp(prefix="raw-csv-")
    for name, df in {**raw.named(), "category_map": raw.category_map}.items():
        write_csv(df, os.path.join(target, f"{name}.csv"))
    again = read_raw_csv(spark, target)
    pairs = [(raw.customers, again.customers), (raw.orders, again.orders), (raw.order_items, again.order_items),
             (raw.products, again.products), (raw.category_map, again.category_map)]
    for a, b in pairs:
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_results_are_read_back_by_name(spark):
    folder = new_folder(spark, "results")
    for name in ("daily", "_hidden"):
        spark.range(3).write.parquet(f"{folder}/{name}")
    assert {name: df.count() for name, df in read_results(spark, folder).items()} == {"daily": 3}
