"""Cross-check SQL of the jobs, for DuckDB over the raw tables.

Each ``sql/<job>.sql`` states what the job of that name returns as a plain
SQL query over views named like the raw tables. The test-suite runs both and
compares the rows; the SQL is a second, independent statement of each
report's definition, not a code path of the library.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose result over the whole input is, by definition, another job's.
SAME_AS = {
    "stream_daily_revenue": "daily_revenue",
    "stream_courier_daily_earnings": "courier_daily_earnings",
    "stream_daily_audience": "daily_audience",
    "stream_cancellation_rate": "cancellation_rate_daily",
    "order_lifecycle_stream": "order_lifecycle",
    "daily_gross_profit_incremental": "daily_gross_profit",
    "join_inner_using": "order_items",
    "join_multiway_on": "campaign_cumulative_revenue",
    "agg_sum": "product_revenue",
    "window_running_sum": "running_totals",
    "window_partitioned_rows_sum": "campaign_cumulative_revenue",
    "window_lag": "percent_change",
    "sort_single_key": "product_revenue",
    "sort_multi_key": "campaign_payback",
    "profit_margins": "daily_gross_profit",
}


def names() -> list[str]:
    folder = resources.files("cartwheel.plans") / "sql"
    own = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(own + list(SAME_AS))


def sql(name: str) -> str:
    name = SAME_AS.get(name, name)
    return (resources.files("cartwheel.plans") / "sql" / f"{name}.sql").read_text()
