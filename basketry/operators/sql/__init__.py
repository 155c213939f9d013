"""Reference SQL (DuckDB dialect) stating what each report returns.

``fact_orders.sql`` derives the order-line fact from the raw tables
(``raw_customers``, ``raw_products``, ``raw_orders``, ``raw_order_items``,
``category_map``) as a chain of common table expressions; each report file
continues that chain, either with ``SELECT`` over ``fact`` or with further
``, name AS (...)`` expressions.  Tests run these statements in DuckDB and
compare them with the Spark operators.
"""

from __future__ import annotations

from importlib import resources

FACT_PREFIX = "fact_orders.sql"
STANDALONE_MARK = "-- standalone"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != FACT_PREFIX
    )


def reference_sql(name: str) -> str:
    """The full DuckDB statement for report ``name``."""
    body = _read(f"{name}.sql")
    if body.lstrip().startswith(STANDALONE_MARK):
        return body
    return _read(FACT_PREFIX) + "\n" + body
