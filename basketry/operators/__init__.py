"""Operators: DataFrame-in, DataFrame-out building blocks of the jobs.

* ``dedupe``      - keep-first de-duplication, lookup fills, commonest values.
* ``imputation``  - seeded, bin-balancing imputation of missing numbers.
* ``cleaning``    - raw extracts to clean customers, products, orders, lines.
* ``profiling``   - null counts, duplicates, column profiles, describe, histograms.
* ``warehouse``   - dimensions, the order-line fact, orphan and load checks.
* ``reports``     - revenue, order and product reports over the fact.
* ``customers``   - customer value, RFM, churn, tiers, cohorts.
* ``drivers``     - monthly drivers, elasticities, scenarios, anomalies, alerts.
* ``ranking``     - distributed global order, running sums, exact quantiles.
"""
