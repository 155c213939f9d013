"""Daily extracts: CSV files with a header, one folder per table and load day.

``<folder>/<table>/load_day=2025-01-31/*.csv`` holds the rows that reached the
shop's extract on that day (UTC).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.sources.tables import CSV_OPTIONS

#: Doubled quotes instead of backslashes, and rows that go on over line breaks, keep any text as it is.
EXTRACT_OPTIONS = CSV_OPTIONS | {"escape": '"', "multiLine": "true", "lineSep": "\n"}

#: What the CSV reader returns for a quoted empty field, so that it differs from a missing value.
_EMPTY = "\0empty\0"

DAY = "load_day"
TABLES = {name: schemas.RAW_TABLES[name] for name in ("raw_customers", "raw_products", "raw_orders", "raw_order_items")}


def read_extracts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All days of one table, typed as declared (nothing is inferred), with the day as ``load_day``.

    A filter on ``load_day`` reads only the folders of those days.
    """
    schema = T.StructType([*TABLES[name].fields, T.StructField(DAY, T.DateType())])
    rows = spark.read.schema(schema).options(**EXTRACT_OPTIONS).option("emptyValue", _EMPTY).option("mode", "FAILFAST").csv(os.path.join(folder, name))
    texts = {f.name for f in TABLES[name].fields if isinstance(f.dataType, T.StringType)}
    return rows.select([F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns])


def write_extracts(rows: DataFrame, folder: str, name: str) -> None:
    """Add rows with a ``load_day`` as extract files of table ``name``."""
    columns = TABLES[name].fieldNames()
    files = rows.select(*columns, DAY).repartition(DAY).write.mode("append").partitionBy(DAY)
    files.options(**EXTRACT_OPTIONS).option("emptyValue", '""').csv(os.path.join(folder, name))
