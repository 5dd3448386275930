"""DuckDB reference queries for the business question jobs."""

from tradeloom.jobs.shared_sql import with_fact_ctes

SECTOR_VOLUME_LAST_MONTH = with_fact_ctes("""
SELECT month_start,
    (SELECT sum(quantity)::BIGINT FROM fact
     WHERE stock_sector = 'Technology' AND date_trunc('month', trade_date) = month_start)
        AS total_volume
FROM (
    SELECT (date_trunc('month', max(trade_date)) - INTERVAL 1 MONTH)::DATE AS month_start
    FROM fact WHERE stock_sector IS NOT NULL)""")

TOP_CUSTOMERS = with_fact_ctes("""
SELECT customer_id, sum(total_trade_amount) AS total_trade_amount
FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10""")

RETAIL_AVG_TRADE_SIZE = with_fact_ctes("""
SELECT avg(average_trade_size) AS avg_trade_size
FROM fact WHERE customer_account_type = 'Retail'""")

MOST_LIQUID_SECTOR = with_fact_ctes(
    """
SELECT stock_sector, sum(total_trade_amount) AS total_trade_amount
FROM fact WHERE stock_liquidity_tier = 'High' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1"""
)

CUSTOMER_TRADES = with_fact_ctes("SELECT * FROM fact WHERE customer_id = 4747")

AMOUNT_BY_SIDE = with_fact_ctes("""
SELECT transaction_type, sum(total_trade_amount) AS total_trade_amount,
    count(*) AS transaction_count,
    100 * nullif(count(transaction_type), 0) / (SELECT count(transaction_type) FROM trades)
        AS trade_percent
FROM fact GROUP BY transaction_type""")

BUSIEST_WEEKDAY = with_fact_ctes("""
SELECT day_name AS busiest_day FROM fact WHERE day_name IS NOT NULL
GROUP BY day_name ORDER BY count(*) DESC, day_name LIMIT 1""")

TICKERS_IN_TIER = """
SELECT stock_ticker FROM trades
INTERSECT SELECT stock_ticker FROM dim_stock WHERE liquidity_tier = 'High'"""

TRADES_BY_ACCOUNT_TYPE = with_fact_ctes("""
SELECT customer_account_type, count(*) AS transaction_count FROM fact GROUP BY ALL""")

HEADLINE_ANSWERS = with_fact_ctes("""
SELECT count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (is_weekend) AS weekend_trade_count,
    round_even(10000 * count(*) FILTER (is_holiday) / nullif(count(*), 0), 0) / 100
        AS holiday_percent,
    (SELECT stock_ticker FROM fact WHERE stock_ticker IS NOT NULL GROUP BY stock_ticker
     ORDER BY coalesce(sum(quantity), 0) DESC, stock_ticker LIMIT 1) AS top_ticker,
    (SELECT day_name FROM fact WHERE day_name IS NOT NULL GROUP BY day_name
     ORDER BY coalesce(sum(total_trade_amount), 0) DESC, day_name LIMIT 1) AS busiest_day
FROM fact""")
