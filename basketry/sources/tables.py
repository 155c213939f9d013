"""Typed table input and output.

Raw extracts are Parquet files named after the table (``raw_orders.parquet``
and so on) inside one input folder.  Readers select and cast to the declared
schema, so later operators see stable types whatever the file carries, and
column pruning / filters still reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas


def _path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table and conform it to ``schema`` (names and types)."""
    df = spark.read.parquet(_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The raw extracts of one load, as typed DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    category_map: DataFrame
    scenarios: DataFrame | None = None

    def named(self) -> dict[str, DataFrame]:
        return {
            "raw_customers": self.customers,
            "raw_products": self.products,
            "raw_orders": self.orders,
            "raw_order_items": self.order_items,
        }


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read the raw extracts of ``folder`` with their declared schemas."""
    try:
        scenarios = read_table(spark, folder, "scenarios", schemas.SCENARIOS)
    except AnalysisException:
        # The what-if scenario table is optional input.
        scenarios = None
    return RawTables(
        customers=read_table(spark, folder, "raw_customers", schemas.RAW_CUSTOMERS),
        products=read_table(spark, folder, "raw_products", schemas.RAW_PRODUCTS),
        orders=read_table(spark, folder, "raw_orders", schemas.RAW_ORDERS),
        order_items=read_table(spark, folder, "raw_order_items", schemas.RAW_ORDER_ITEMS),
        category_map=read_table(spark, folder, "category_map", schemas.CATEGORY_MAP),
        scenarios=scenarios,
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing (default) or appending to ``path``."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_clean_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four clean tables written by the cleaning job."""
    return {
        name: read_table(spark, folder, name, schema) for name, schema in schemas.CLEAN_TABLES.items()
    }


# Text is kept byte for byte: no trimming on write or read.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing earlier output.

    Nulls are written as empty fields and an empty string as ``""``, so a
    reader with the same options tells them apart.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table with a header and a declared schema (no inference).

    Unparseable fields become null rather than failing the whole read.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)


def read_raw_csv(spark: SparkSession, folder: str) -> RawTables:
    """Read the raw extracts delivered as CSV folders (``<name>.csv``) with declared schemas."""

    def read(name: str, schema: T.StructType) -> DataFrame:
        return read_csv_table(spark, os.path.join(folder, f"{name}.csv"), schema)

    scen = os.path.join(folder, "scenarios.csv")
    return RawTables(
        customers=read("raw_customers", schemas.RAW_CUSTOMERS),
        products=read("raw_products", schemas.RAW_PRODUCTS),
        orders=read("raw_orders", schemas.RAW_ORDERS),
        order_items=read("raw_order_items", schemas.RAW_ORDER_ITEMS),
        category_map=read("category_map", schemas.CATEGORY_MAP),
        scenarios=read("scenarios", schemas.SCENARIOS) if os.path.exists(scen) else None,
    )


def write_clean_csv(tables: dict[str, DataFrame], folder: str) -> None:
    """Export clean tables as CSV folders ``<folder>/<name>.csv``."""
    for name, df in tables.items():
        write_csv(df, os.path.join(folder, f"{name}.csv"))


def read_clean_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read clean tables exported by :func:`write_clean_csv` with their declared schemas."""
    return {
        name: read_csv_table(spark, os.path.join(folder, f"{name}.csv"), schema)
        for name, schema in schemas.CLEAN_TABLES.items()
    }


def read_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read back stored report results, one sub-folder of Parquet per report, from any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())
    return {name: spark.read.parquet(os.path.join(folder, name)) for name in names if not name.startswith(("_", "."))}


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no file yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
