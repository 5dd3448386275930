"""DuckDB reference queries for the analytics jobs."""

from tradeloom.jobs.shared_sql import with_fact_ctes
from tradeloom.schemas import WORKING_DAYS

VOLUME_BY_TICKER = """
SELECT stock_ticker, sum(quantity)::BIGINT AS total_volume FROM trades GROUP BY ALL"""

AVG_PRICE_BY_SECTOR = with_fact_ctes("""
SELECT stock_sector, avg(stock_price) AS avg_stock_price, avg(exp(stock_price)) AS avg_raw_price
FROM fact GROUP BY ALL""")

WEEKEND_TRADES_BY_SIDE = with_fact_ctes(
    """
SELECT transaction_type, count(*) AS transaction_count FROM fact WHERE is_weekend GROUP BY ALL"""
)

ACTIVE_CUSTOMERS = """
SELECT customer_id, count(*) AS transaction_count FROM trades GROUP BY ALL HAVING count(*) > 10"""

AMOUNT_BY_WEEKDAY = with_fact_ctes(f"""
SELECT CASE WHEN day_name IN {WORKING_DAYS} THEN day_name END AS day_name,
    sum(total_trade_amount) AS total_trade_amount
FROM fact GROUP BY 1 ORDER BY 2 DESC, 1""")

AMOUNT_BY_WEEKDAY_DENSE = with_fact_ctes(f"""
SELECT day_name, coalesce(sum(total_trade_amount), 0) AS total_trade_amount
FROM (SELECT unnest({list(WORKING_DAYS)}) AS day_name) LEFT JOIN fact USING (day_name)
GROUP BY 1 ORDER BY 2 DESC, 1""")

TOP_TICKERS = """
SELECT stock_ticker, sum(quantity)::BIGINT AS total_quantity
FROM trades GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 5"""

AVG_AMOUNT_BY_ACCOUNT_TYPE = with_fact_ctes("""
SELECT customer_account_type AS account_type, avg(total_trade_amount) AS avg_trade_amount
FROM fact GROUP BY ALL""")

HOLIDAY_TRADE_COUNTS = with_fact_ctes("""
SELECT CASE WHEN is_holiday THEN 'Holiday' ELSE 'Non-Holiday' END AS period_type,
    count(*) AS transaction_count
FROM fact GROUP BY ALL""")

WEEKEND_VOLUME_BY_SECTOR = with_fact_ctes("""
SELECT stock_sector, sum(quantity)::BIGINT AS total_volume
FROM fact WHERE is_weekend GROUP BY ALL ORDER BY 2 DESC, 1""")

AMOUNT_BY_TIER_AND_SIDE = with_fact_ctes("""
SELECT stock_liquidity_tier, transaction_type, sum(total_trade_amount) AS total_amount
FROM fact GROUP BY ALL ORDER BY 1, 2""")

ANALYTICS_TABLES = {
    "spark_analytics_1": VOLUME_BY_TICKER,
    "spark_analytics_2": AVG_PRICE_BY_SECTOR,
    "spark_analytics_3": WEEKEND_TRADES_BY_SIDE,
    "spark_analytics_4": ACTIVE_CUSTOMERS,
    "spark_analytics_5": AMOUNT_BY_WEEKDAY,
    "spark_sql_1": TOP_TICKERS,
    "spark_sql_2": AVG_AMOUNT_BY_ACCOUNT_TYPE,
    "spark_sql_3": HOLIDAY_TRADE_COUNTS,
    "spark_sql_4": WEEKEND_VOLUME_BY_SECTOR,
    "spark_sql_5": AMOUNT_BY_TIER_AND_SIDE,
}

RUN_TRADE_ANALYTICS = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, #1::VARCHAR AS first_key,
    {"#2" if table == "spark_sql_5" else "NULL"}::VARCHAR AS second_key,
    {"#3" if table == "spark_sql_5" else "#2"}::DOUBLE AS figure
FROM ({query})""" for table, query in ANALYTICS_TABLES.items())
