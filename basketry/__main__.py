"""Command line: clean the extracts, load the warehouse and write every report.

    spark-submit --py-files basketry.zip basketry/__main__.py INPUT_DIR OUTPUT_DIR [--format csv]
    python -m basketry INPUT_DIR OUTPUT_DIR --local   # a local session

INPUT_DIR holds the raw extracts as Parquet (``raw_orders.parquet`` ...).
Reports are written to OUTPUT_DIR/<report>; the warehouse and intermediate
tables go to the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from basketry.plans import runs
from basketry.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--local", action="store_true", help="start a local session instead of joining one")
    args = parser.parse_args(argv)
    spark = local_session() if args.local else SparkSession.builder.appName("basketry").getOrCreate()
    summary = runs.run_all_reports(spark, args.input_dir, args.output_dir, args.format)
    for row in summary.orderBy("report_name").collect():
        print(f"{row.report_name}\t{row.rows}\t{row.path}")


if __name__ == "__main__":
    main()
