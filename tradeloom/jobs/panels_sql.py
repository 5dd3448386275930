"""DuckDB reference queries for the dashboard panel jobs."""

from tradeloom.jobs import dashboard_sql

_TICKERS = dashboard_sql.VIZ_TRADING_VOLUME_BY_TICKER
_TRENDS = dashboard_sql.VIZ_STOCK_PRICE_TRENDS_BY_SECTOR
_CUSTOMERS = dashboard_sql.VIZ_CUSTOMER_TRANSACTION_DISTRIBUTION
_TOP_TEN = dashboard_sql.VIZ_TOP_10_CUSTOMERS_BY_TRADE_AMOUNT
_PERIODS = dashboard_sql.VIZ_HOLIDAY_VS_NONHOLIDAY_PATTERNS

FILTER_DOMAINS = f"""
WITH trends AS ({_TRENDS})
SELECT * FROM (
    SELECT 'ticker' AS filter_name, stock_ticker AS filter_value FROM trades
    UNION SELECT 'sector', sector FROM trends
    UNION SELECT 'first_date', min(trade_date)::VARCHAR FROM trends
    UNION SELECT 'last_date', max(trade_date)::VARCHAR FROM trends
    UNION SELECT 'account_type', account_type FROM ({_TOP_TEN}))
WHERE filter_value IS NOT NULL ORDER BY 1, 2"""

TICKER_KPIS = f"""
SELECT stock_ticker, total_volume, count(*) OVER () AS ticker_count,
    (sum(total_volume) OVER ())::BIGINT AS overall_volume,
    avg(total_volume) OVER () AS avg_volume_per_ticker
FROM ({_TICKERS}) ORDER BY 2 DESC, 1 LIMIT 20"""

DASHBOARD_KPIS = f"""
SELECT * FROM (
    SELECT count(*) AS customer_count, avg(transaction_count) AS avg_transactions,
        max(transaction_count) AS max_transactions,
        coalesce(sum(portfolio_value), 0) AS total_portfolio_value
    FROM ({_CUSTOMERS}))
POSITIONAL JOIN (
    SELECT count(*) AS period_count,
        coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions,
        coalesce(sum(total_volume), 0)::BIGINT AS total_volume,
        avg(avg_stock_price) AS avg_period_price
    FROM ({_PERIODS}))"""

HOLIDAY_TRADE_SHARES = f"""
SELECT is_holiday, transaction_count,
    round_even(1000 * transaction_count / sum(transaction_count) OVER (), 0) / 10 AS pct_of_total
FROM ({_PERIODS})"""

SECTOR_PRICE_SUMMARY = f"""
SELECT sector, avg(avg_stock_price) AS mean_price, min(avg_stock_price) AS min_price,
    max(avg_stock_price) AS max_price
FROM ({_TRENDS}) GROUP BY sector"""

MOST_ACTIVE_CUSTOMERS = f"SELECT * FROM ({_CUSTOMERS}) ORDER BY 2 DESC, 1 LIMIT 20"

TOP_CUSTOMERS_BY_TYPE = f"SELECT * FROM ({_TOP_TEN}) WHERE account_type = 'Retail'"

CUSTOMER_ACTIVITY_HISTOGRAM = """
WITH activity AS (
    SELECT count(*) AS c, min(count(*)) OVER () AS lo, max(count(*)) OVER () AS hi
    FROM trades WHERE customer_id IS NOT NULL GROUP BY customer_id),
counts AS (
    SELECT CASE WHEN lo = hi THEN 1
                ELSE least(1 + 50 * (c - lo) // (hi - lo), 50) END AS bin_number,
        count(*) AS n
    FROM activity GROUP BY ALL)
SELECT bin_number::INT AS bin_number, lo + (bin_number - 1) * (hi - lo) / 50 AS bin_start,
    bin_start + (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS customer_count
FROM (SELECT *, unnest(range(1, 51)) AS bin_number FROM (SELECT DISTINCT lo, hi FROM activity))
LEFT JOIN counts USING (bin_number)"""
