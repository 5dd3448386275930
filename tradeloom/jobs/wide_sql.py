"""DuckDB reference queries for the jobs built on the wide fact table."""

from tradeloom.jobs.analytics_sql import ANALYTICS_TABLES
from tradeloom.jobs.dashboard_sql import TRANSACTION_COUNT, TOTAL_VOLUME
from tradeloom.jobs.shared_sql import with_fact_ctes

VIZ_SECTOR_TIME = with_fact_ctes(f"""
SELECT trade_date, sector, avg(stock_price) AS avg_stock_price, {TOTAL_VOLUME}
FROM wide WHERE trade_date IS NOT NULL AND sector IS NOT NULL GROUP BY ALL""")

VIZ_LIQUIDITY_TIME = with_fact_ctes(f"""
SELECT trade_date, liquidity_tier, {TOTAL_VOLUME}
FROM wide WHERE trade_date IS NOT NULL AND liquidity_tier IS NOT NULL GROUP BY ALL""")

VIZ_TOP_CUSTOMERS = with_fact_ctes(f"""
SELECT customer_id, account_type, {TRANSACTION_COUNT}, max(cumulative_portfolio_value) AS portfolio_value
FROM wide WHERE account_type IS NOT NULL GROUP BY ALL ORDER BY 4 DESC, 1""")

VIZ_CUSTOMER_DISTRIBUTION = f"""
SELECT customer_id, {TRANSACTION_COUNT} FROM trades WHERE customer_id IS NOT NULL GROUP BY ALL"""

VIZ_TRANSACTION_SUMMARY = f"""
SELECT transaction_type, {TRANSACTION_COUNT}, {TOTAL_VOLUME}
FROM trades WHERE transaction_type IS NOT NULL GROUP BY ALL"""

VIZ_SECTOR_COMPARISON = with_fact_ctes(f"""
SELECT sector, {TRANSACTION_COUNT}, {TOTAL_VOLUME}, avg(stock_price) AS avg_stock_price,
    coalesce(sum(cumulative_portfolio_value), 0) AS total_portfolio_value
FROM wide WHERE sector IS NOT NULL GROUP BY ALL""")

REPUBLISHED_SOURCES = {
    "viz_volume_by_ticker": "spark_analytics_1",
    "viz_avg_price_by_sector": "spark_analytics_2",
    "viz_weekend_transactions": "spark_analytics_3",
    "viz_active_customers": "spark_analytics_4",
    "viz_trade_by_day": "spark_analytics_5",
    "viz_holiday_comparison": "spark_sql_3",
    "viz_liquidity_by_transaction": "spark_sql_5",
}

WIDE_REPORT_TABLES = {
    "viz_sector_time": VIZ_SECTOR_TIME,
    "viz_liquidity_time": VIZ_LIQUIDITY_TIME,
    "viz_top_customers": VIZ_TOP_CUSTOMERS,
    "viz_customer_distribution": VIZ_CUSTOMER_DISTRIBUTION,
    "viz_transaction_summary": VIZ_TRANSACTION_SUMMARY,
    "viz_sector_comparison": VIZ_SECTOR_COMPARISON,
}

WIDE_WAREHOUSE_RUN = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{source}' AS source_name, count(*) AS row_count
        FROM ({query})"""
    for table, source, query in [
        *(
            (table, source, ANALYTICS_TABLES[source])
            for table, source in REPUBLISHED_SOURCES.items()
        ),
        *((table, "Stage 5", query) for table, query in WIDE_REPORT_TABLES.items()),
        ("visualization_main_data", "Stage 2", "SELECT * FROM trades"),
    ]
)
