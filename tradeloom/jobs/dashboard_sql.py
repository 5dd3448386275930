"""DuckDB reference queries for the dashboard report jobs."""

from tradeloom.jobs.shared_sql import with_fact_ctes
from tradeloom.schemas import DAYS_OF_WEEK

TRANSACTION_COUNT = "count(*) AS transaction_count"
TOTAL_VOLUME = "coalesce(sum(quantity), 0)::BIGINT AS total_volume"
_TOTAL_AMOUNT = "coalesce(sum(total_trade_amount), 0)"

VIZ_TRADING_VOLUME_BY_TICKER = f"""
SELECT stock_ticker, {TOTAL_VOLUME}, {TRANSACTION_COUNT}
FROM trades WHERE stock_ticker IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1"""

VIZ_STOCK_PRICE_TRENDS_BY_SECTOR = with_fact_ctes(
    f"""
SELECT trade_date, stock_sector AS sector, avg(stock_price) AS avg_stock_price, {TOTAL_VOLUME}
FROM fact WHERE trade_date IS NOT NULL AND stock_sector IS NOT NULL GROUP BY ALL ORDER BY 2, 1"""
)

VIZ_BUY_VS_SELL_TRANSACTIONS = with_fact_ctes(f"""
SELECT transaction_type, {TRANSACTION_COUNT}, {TOTAL_VOLUME}, avg(stock_price) AS avg_price
FROM fact WHERE transaction_type IS NOT NULL GROUP BY ALL""")

VIZ_TRADING_ACTIVITY_BY_DAY = with_fact_ctes(f"""
SELECT day_name, {_TOTAL_AMOUNT} AS total_trade_amount, {TRANSACTION_COUNT}, {TOTAL_VOLUME}, avg(stock_price) AS avg_price
FROM fact WHERE day_name IN {DAYS_OF_WEEK}
GROUP BY day_name ORDER BY list_position({list(DAYS_OF_WEEK)}, day_name)""")

VIZ_CUSTOMER_TRANSACTION_DISTRIBUTION = with_fact_ctes(f"""
SELECT customer_id, {TRANSACTION_COUNT}, {TOTAL_VOLUME}, {_TOTAL_AMOUNT} AS portfolio_value
FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL""")

VIZ_TOP_10_CUSTOMERS_BY_TRADE_AMOUNT = with_fact_ctes(
    f"""
SELECT customer_id, customer_account_type AS account_type, {_TOTAL_AMOUNT} AS total_trade_amount,
    {TRANSACTION_COUNT}, {TOTAL_VOLUME}
FROM fact WHERE customer_account_type IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 10"""
)

VIZ_SECTOR_COMPARISON_DASHBOARD = with_fact_ctes(f"""
SELECT stock_sector AS sector, {TRANSACTION_COUNT}, {TOTAL_VOLUME}, avg(stock_price) AS avg_stock_price,
    {_TOTAL_AMOUNT} AS total_portfolio_value
FROM fact WHERE stock_sector IS NOT NULL GROUP BY ALL ORDER BY 5 DESC, 1""")

VIZ_HOLIDAY_VS_NONHOLIDAY_PATTERNS = with_fact_ctes(f"""
SELECT is_holiday IS TRUE AS is_holiday, {TRANSACTION_COUNT}, {TOTAL_VOLUME}, avg(stock_price) AS avg_stock_price,
    {_TOTAL_AMOUNT} AS total_portfolio_value,
    round_even(10000 * count(*) / (SELECT count(*) FROM trades), 0) / 100 AS transaction_percentage
FROM fact GROUP BY 1""")

REPORT_TABLES = {
    "viz_trading_volume_by_ticker": VIZ_TRADING_VOLUME_BY_TICKER,
    "viz_stock_price_trends_by_sector": VIZ_STOCK_PRICE_TRENDS_BY_SECTOR,
    "viz_buy_vs_sell_transactions": VIZ_BUY_VS_SELL_TRANSACTIONS,
    "viz_trading_activity_by_day": VIZ_TRADING_ACTIVITY_BY_DAY,
    "viz_customer_transaction_distribution": VIZ_CUSTOMER_TRANSACTION_DISTRIBUTION,
    "viz_top_10_customers_by_trade_amount": VIZ_TOP_10_CUSTOMERS_BY_TRADE_AMOUNT,
    "viz_sector_comparison_dashboard": VIZ_SECTOR_COMPARISON_DASHBOARD,
    "viz_holiday_vs_nonholiday_patterns": VIZ_HOLIDAY_VS_NONHOLIDAY_PATTERNS,
}

PREPARE_DASHBOARD_REPORTS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, {number} AS query_number, count(*) AS row_count FROM ({query})"
    for number, (table, query) in enumerate(REPORT_TABLES.items(), start=1)
)
