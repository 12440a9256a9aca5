"""Reference SQL for the star queries, written for DuckDB over the source tables.

Each ``<name>.sql`` states independently what the query of that name returns. Queries
over the star are prefixed with ``star_ctes.sql``, which builds the star from
``src_customers``, ``src_products`` and ``src_orders``. Tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_STAR_TABLES = ("dim_customer", "dim_product", "fact_orders", "dim_date")


def available() -> list[str]:
    names = []
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "star_ctes.sql":
            names.append(entry.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The SQL text for ``name``, with the star prepended when it reads star tables."""
    body = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if any(table in body for table in _STAR_TABLES):
        return resources.files(__name__).joinpath("star_ctes.sql").read_text() + "\n" + body
    return body
