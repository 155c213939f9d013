"""Days loaded in several runs give what one run gives: fact, log, ledger and stored reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import reports
from basketry.plans import daily, stored_reports
from basketry.session import new_folder
from basketry.sources.extracts import DAY, TABLES, read_extracts, write_extracts


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def order(key: str, customer: int, day: int, city: str | None, state: str | None, status: str | None = "Shipped") -> tuple:
    return (key, customer, dt.date(2024, 2 if day < 3 else 3, day), at(day), city, state, "Wallet", status, 100, at(day))


# Made-up extracts of six days: what lands when is written beside each line.
CUSTOMERS = [(1, "F", "Ana", "Lee", None, 30, "Ama", None, at(1)), (2, "M", "Bo", None, None, None, None, None, at(4)), (2, "M", "Bo", None, None, None, "Bex", None, at(6))]
PRODUCTS = [(1, "B", "c", "Kettle", 5, at(1)), (2, None, None, None, None, at(3))]
ORDERS = [
    order("O1", 1, 1, "Ama", "P1"), order("O1", 1, 2, "Ama", "P1", "Returned"),
    order("O2", 2, 2, "Ama", "P1"),
    order("O3", 1, 2, "Cor", None),
    order("O4", 2, 5, None, None),
    order("O5", 1, 5, "Cor", "P2"),
    order("O6", 2, 2, None, "P9"),
]
LINES = [
    (1, "O1", 1, 1, "10.00", "0", "10.00", at(1)),  # day 1
    (1, "O1", 1, 1, "10.00", "0", "10.00", at(2)),  # repeated
    (2, "O1", 2, 2, "1,5.00", None, "9 %", at(2)),  # day 3, with its product
    (3, "O2", 1, 1, "7.00", "0", "7.00", at(2)),  # day 4, with its customer
    (4, "O3", 1, 1, "7.00", "0", "7.00", at(2)),  # day 5, when the state of its city is first known
    (5, "O4", 1, 1, "n/a", "0", "7.00", at(6)),  # day 6, place unknown
    (6, "O5", 1, 1, "7.00", "0", "7.00", at(5)),  # day 5
    (7, "O9", 1, 1, "7.00", "0", "7.00", at(1)),  # never: no such order
    (8, "O6", 1, 1, "7.00", "0", "7.00", at(2)),  # never: no city known for its state
    (9, "O1", None, 1, "7.00", "0", "7.00", at(2)),  # never: no product
]


@pytest.fixture(scope="module")
def extracts(spark):
    folder = new_folder(spark, "extracts")
    for (name, schema), rows in zip(TABLES.items(), [CUSTOMERS, PRODUCTS, ORDERS, LINES], strict=True):
        frame = spark.createDataFrame(rows, ", ".join(f"{f.name} {'int' if f.dataType == schemas.MONEY else f.dataType.simpleString()}" for f in schema))
        write_extracts(frame.withColumn(DAY, F.to_date("loaded_at")), folder, name)
    return folder


@pytest.fixture(scope="module")
def warehouses(spark, extracts):
    categories = spark.createDataFrame([("Kettle", "Cookware")], "sub_category string, category string")
    once, often = new_folder(spark, "once"), new_folder(spark, "often")
    daily.load_days(spark, extracts, categories, once)
    for day in (1, 2, 4, 4, None, None):
        daily.load_days(spark, extracts, categories, often, day and dt.date(2024, 3, day))
    return once, often


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lines_land_on_the_first_possible_day(spark, warehouses):
    for root in warehouses:
        landed = {(r.order_id, r.product_id): (r.load_day.day, r.city, r.state) for r in daily.loaded_fact(spark, root).collect()}
        assert landed == {
            ("O1", 1): (1, "Ama", "P1"), ("O1", 2): (3, "Ama", "P1"), ("O2", 1): (4, "Ama", "P1"), ("O3", 1): (5, "Cor", "P2"),
            ("O4", 1): (6, "unknown", "unknown"), ("O5", 1): (5, "Cor", "P2"),
        }
        log = [(r.load_day.day, r.raw_lines, r.fact_rows, r.waiting_lines) for r in daily.load_log(spark, root).orderBy("load_day").collect()]
        assert log == [(1, 2, 1, 1), (2, 6, 0, 4), (3, 0, 1, 3), (4, 0, 1, 1), (5, 1, 2, 1), (6, 1, 1, 1)]


def test_one_run_and_many_runs_agree(spark, warehouses):
    once, often = warehouses
    for read in (daily.loaded_fact, stored_reports.month_ledger, stored_reports.month_checks):
        columns = read(spark, once).columns
        assert rows(read(spark, once)) == rows(read(spark, often).select(columns))


def test_stored_reports_equal_reports_computed_anew(spark, warehouses):
    for root in warehouses:
        fact = daily.loaded_fact(spark, root)
        products = spark.read.parquet(f"{root}/dim_products")
        for name in stored_reports.REPORTS:
            expected = reports.product_performance(fact, products) if name == "product_performance" else getattr(reports, name)(fact)
            assert rows(stored_reports.stored_report(spark, root, name)) == rows(expected), name


def test_any_text_survives_the_extract_files(spark):
    texts = [None, "", " ", "a,b", 'say "hi"', '"', "\\", 'x\\"y', "line\nbreak", "both\r\nbreaks", "tab\t", "#1", " padded ", "é日本"]
    made = [(i, t, t, None, t, i, t, None, at(1)) for i, t in enumerate(texts)]
    folder, name = new_folder(spark, "texts"), "raw_customers"
    frame = spark.createDataFrame(made, schemas.RAW_CUSTOMERS)
    write_extracts(frame.withColumn(DAY, F.to_date("loaded_at")), folder, name)
    assert rows(read_extracts(spark, folder, name).drop(DAY)) == rows(frame)


def test_landed_rows_are_stored_once(spark, extracts, monkeypatch):
    categories = spark.createDataFrame([("Kettle", "Cookware")], "sub_category string, category string")
    stored = []
    refresh = stored_reports.refresh
    # The reports get the load's name only and read its rows where they are kept.
    monkeypatch.setattr(stored_reports, "refresh", lambda store, load: stored.append(load) or refresh(store, load))
    root = new_folder(spark, "landed-once")
    daily.load_days(spark, extracts, categories, root)
    assert len(stored) == 1 and daily.loaded_fact(spark, root).count() == 6


def test_rows_of_loaded_orders_are_dropped_before_first_rows_are_chosen(spark, extracts, monkeypatch):
    categories = spark.createDataFrame([("Kettle", "Cookware")], "sub_category string, category string")
    compared, first_loaded = [], daily.first_loaded

    def watched(frame, keys, *then):
        if keys == ["order_id"]:
            compared.append(sorted(r.order_id for r in frame.collect()))
        return first_loaded(frame, keys, *then)

    monkeypatch.setattr(daily, "first_loaded", watched)
    root = new_folder(spark, "known-orders")
    for day in (1, 2):
        daily.load_days(spark, extracts, categories, root, dt.date(2024, 3, day))
    # O1 came on the first day and again, with another status, on the second.
    assert compared == [["O1"], ["O2", "O3", "O6"]]
