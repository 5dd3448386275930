"""DuckDB reference query for the daily job's control totals."""

from tradeloom.jobs.analytics_sql import ANALYTICS_TABLES
from tradeloom.jobs.dashboard_sql import REPORT_TABLES

_TABLE_QUERIES = {
    "cleaned_trades": "SELECT quantity FROM trades",
    "final_stocks": "SELECT quantity FROM trades",
    **ANALYTICS_TABLES,
    **REPORT_TABLES,
    "viz_metadata": f"SELECT * FROM range({len(REPORT_TABLES)})",
    "agent_query_results": "SELECT query_number FROM analyst_queries",
}

_SUMMED_COLUMNS = """
    SELECT 0 AS quantity, 0 AS total_quantity, 0 AS total_volume, 0 AS transaction_count
    WHERE false"""

DAILY_WAREHOUSE_RUN = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
    sum(coalesce(quantity, total_quantity, total_volume))::BIGINT AS quantity_total,
    sum(transaction_count)::BIGINT AS trade_total
FROM (({query}) UNION ALL BY NAME {_SUMMED_COLUMNS})"""
    for table, query in _TABLE_QUERIES.items()
)
