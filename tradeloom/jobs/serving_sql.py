"""DuckDB reference queries for the serving jobs, using their default parameters."""

from tradeloom.jobs.dashboard_sql import REPORT_TABLES
from tradeloom.jobs.streams_sql import CONSUME_AND_MERGE_STREAM

# One entry per report: (first key column, second key column, default filter predicate).
_VIEW_SPECS = (
    ("stock_ticker", None, "true"),
    ("trade_date", "sector", "sector = 'Technology'"),
    ("transaction_type", None, "transaction_type = 'BUY'"),
    ("day_name", None, "true"),
    ("customer_id", None, "true"),
    ("customer_id", "account_type", "true"),
    ("sector", None, "sector = 'Technology'"),
    ("is_holiday", None, "true"),
)

SERVE_DASHBOARD = "\nUNION ALL".join(
    f"""
SELECT {query_number} AS query_number, first_key, second_key, measure, figure,
    TIMESTAMPTZ '2026-11-19 00:00:00+00' AS last_updated
FROM (
    SELECT {"IF(#1, 'True', 'False')" if first_key == "is_holiday" else "#1::VARCHAR"} AS first_key,
        {second_key or "NULL"}::VARCHAR AS second_key,
        COLUMNS(* EXCLUDE ({", ".join(filter(None, (first_key, second_key)))}))::DOUBLE
    FROM ({report_sql}) WHERE {predicate})
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (first_key, second_key))))"""
    for query_number, (report_sql, (first_key, second_key, predicate)) in enumerate(
        zip(REPORT_TABLES.values(), _VIEW_SPECS), 1
    )
)

RECENT_TRADES = f"""
SELECT * FROM ({CONSUME_AND_MERGE_STREAM})
ORDER BY trade_date DESC, transaction_id DESC, COLUMNS(*) LIMIT 500"""
