"""Median segments at each edge of their rules, and place fills from all raw order rows."""

from __future__ import annotations

import datetime as dt

from basketry import schemas
from basketry.operators import cleaning, customers


def test_median_segments_by_hand(spark):
    # Medians: recency 20, monetary 100.
    rows = [
        (1, 10, 200.0, "Champions"), (2, 10, 199.0, "Loyal"), (3, 11, 500.0, "Loyal"), (4, 20, 100.0, "Loyal"),
        (5, 20, 99.0, "Others"), (6, 31, 99.0, "At Risk"), (7, 30, 99.0, "Others"), (8, 31, 100.0, "Others"), (9, 40, 50.0, "At Risk"),
    ]
    rfm = spark.createDataFrame([(r[0], r[1], 1, r[2]) for r in rows], "customer_id long, recency_days int, frequency long, monetary double")
    assert {tuple(r) for r in customers.median_segments(rfm).collect()} == {(r[0], r[3]) for r in rows}


def test_place_fill_counts_repeated_and_resent_rows(spark):
    day = dt.datetime(2024, 1, 1)
    order = lambda i, customer, city, state, hours: (i, customer, day.date(), day, city, state, "Wallet", "Shipped", None, day + dt.timedelta(hours=hours))
    # First rows alone hold Ama with P1 twice and with P2 once; all rows hold it with P2 three times.
    orders = [
        order("A", 1, "Ama", "P1", 0), order("B", 1, "Ama", "P1", 0),
        order("C", 1, "Ama", "P2", 0), order("C", 1, "Ama", "P2", 1), order("C", 1, None, "P2", 2),
        order("D", 2, "Ama", None, 0),
    ]
    homes = [(1, None, None, None, None, None, "Ama", None, day), (2, None, None, None, None, None, None, None, day)]
    clean = cleaning.clean_orders(spark.createDataFrame(orders, schemas.RAW_ORDERS), spark.createDataFrame(homes, schemas.RAW_CUSTOMERS))
    assert clean.where("order_id = 'D'").first()["state"] == "P2"
