"""DuckDB reference queries that compute each job's expected output from the input tables.

The queries use naive approaches (full joins, all-pairs comparisons, recursion) and share no logic
with the Spark code, so the tests use them to validate it. Time-dependent jobs use the fixed dates
and timestamps in ``year_end``. In a SQL file, ``$name`` expands to the query in ``name.sql``.
"""

from importlib.resources import files
from string import Template

# Maps job names to SQL file names where the two differ.
_SHARED_RESULTS = {
    "demographics_to_clv_job": "customer_lifetime_value",
    "stg_customer_web_activity": "enriched_web_sessions",
    "stream_abandoned_carts": "abandoned_carts",
    "stream_customer_lifetime_value": "customer_lifetime_value",
    "stream_customer_orders": "customer_orders_with_segments",
    "stream_customers_enriched": "stg_customers_enriched",
    "stream_dataset_freshness": "latest_updates",
    "stream_distinct_web_events": "distinct_web_events",
    "stream_order_summary": "order_summary",
    "stream_orders_enriched": "stg_orders_enriched",
    "stream_refresh_triggers": "refresh_triggers",
    "stream_web_activity": "enriched_web_sessions",
    "stream_web_visits": "unnumbered_visits",
}


def get_sql_definition(name: str) -> str:
    """Load the named query and recursively expand its placeholders into subqueries."""
    template = Template(files(__name__).joinpath(f"{name}.sql").read_text())
    subqueries = {
        ref: f"(\n{get_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)


def get_job_sql(job: str) -> str | None:
    """Return a job's reference query, or None for ML output, approximations and run metadata."""
    name = _SHARED_RESULTS.get(job, job)
    return (
        get_sql_definition(name)
        if files(__name__).joinpath(f"{name}.sql").is_file()
        else None
    )
