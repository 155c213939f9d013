"""Retail order analytics on Spark.

The library turns raw shop extracts (customers, products, order headers and
order lines) into clean tables, loads them into a star schema (one
order-line fact and six dimensions) and computes the business reports asked
of that warehouse.  Every operator is a function from DataFrames to a
DataFrame built on Spark SQL built-ins, so Catalyst plans it and the work is
partitioned across the cluster.

Packages:

* ``basketry.sources``   - typed readers and writers for the raw and clean tables.
* ``basketry.functions`` - column expressions (money parsing, title case,
  calendar arithmetic, binning).
* ``basketry.operators`` - cleaning, profiling, warehouse loads, reports and
  the distributed ranking / quantile recipes they share.
* ``basketry.plans``     - whole jobs: cleaning, warehouse load, report runs and
  one entry function per report taking ``(spark, input_dir)``.
* ``basketry.streaming`` - incremental, restartable loads over arriving rows.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
