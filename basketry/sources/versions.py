"""Tables that grow load by load in one folder and survive a load that fails half-way.

Each load writes its rows of every table into a folder of its own,
``<root>/<table>/load=<id>``, and its log last.  Readers see only loads that
have a log, so nothing needs to be undone or deleted after a failure.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_if_present

LOG = "load_log"


class VersionedTables:
    """The tables under ``root`` as of the last finished load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        log = read_if_present(spark, os.path.join(root, LOG))
        # One row per load: ids start with the last day of the load, so they sort in load order.
        self.loads = [] if log is None else sorted(row["load"] for row in log.select("load").distinct().collect())

    @staticmethod
    def new_load(last_day: dt.date) -> str:
        return f"{last_day.isoformat()}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str, load: str) -> str:
        return os.path.join(self.root, name, f"load={load}")

    def add(self, name: str, load: str, rows: DataFrame, partition_by: str | None = None) -> None:
        """Write a load's rows of a table; they count once the load's log is written."""
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self.path(name, load))

    def every(self, name: str, also: str | None = None) -> DataFrame | None:
        """The rows of all finished loads, and of the running one if named, with the column ``load``; None if there are none."""
        loads = self.loads + [also] * (also is not None)
        rows = read_if_present(self.spark, os.path.join(self.root, name)) if loads else None
        return None if rows is None else rows.where(F.col("load").isin(loads))

    def latest(self, name: str) -> DataFrame | None:
        """What the last finished load wrote: for tables that each load writes as a whole."""
        return self.spark.read.parquet(self.path(name, self.loads[-1])) if self.loads else None

    def current(self, name: str, key: str) -> DataFrame | None:
        """Of each ``key`` the rows of the last load that wrote it; a load writes all rows of a key."""
        rows = self.every(name)
        if rows is None:
            return None
        newest = rows.groupBy(key).agg(F.max("load").alias("load"))
        return rows.join(newest, [key, "load"], "left_semi").drop("load")
