"""The fifteen predefined analyst questions, as Spark SQL queries over the warehouse tables.

Each query returns two columns, `label` and `figure`. It reads from an analytics or report table
if one contains the exact answer, and from `cleaned_trades` otherwise.
"""

_AMOUNT_BY_SIDE_SQL = """
SELECT transaction_type AS label, sum(total_amount) AS figure
FROM spark_sql_5 GROUP BY transaction_type"""

PREDEFINED_QUERIES = {
    "How many Technology shares changed hands last month?": """
SELECT NULL AS label, sum(quantity) AS figure
FROM cleaned_trades
WHERE stock_sector = 'Technology' AND trade_month = (
    SELECT add_months(trunc(max(trade_date), 'month'), -1)
    FROM viz_stock_price_trends_by_sector)""",
    "Which ten customers traded the largest amounts?": """
SELECT customer_id AS label, total_trade_amount AS figure
FROM viz_top_10_customers_by_trade_amount""",
    "How large is a retail account's trade on average?": """
SELECT NULL AS label, avg(average_trade_size) AS figure
FROM cleaned_trades WHERE customer_account_type = 'Retail'""",
    "How many trades fell on a weekend?": """
SELECT NULL AS label, coalesce(sum(transaction_count), 0) AS figure FROM spark_analytics_3""",
    "Which sector leads among the highly liquid stocks?": """
SELECT stock_sector AS label, NULL AS figure
FROM cleaned_trades WHERE stock_liquidity_tier = 'High' GROUP BY stock_sector
ORDER BY sum(total_trade_amount) DESC NULLS LAST, stock_sector NULLS LAST LIMIT 1""",
    "What did customer 4747 trade?": """
SELECT transaction_id AS label, sum(total_trade_amount) AS figure
FROM cleaned_trades WHERE customer_id = 4747 GROUP BY transaction_id""",
    "How do the amounts bought and sold compare?": _AMOUNT_BY_SIDE_SQL,
    "On which day of the week is the largest amount traded?": """
SELECT (
    SELECT day_name FROM cleaned_trades WHERE day_name IS NOT NULL GROUP BY day_name
    ORDER BY coalesce(sum(total_trade_amount), 0) DESC, day_name LIMIT 1
) AS label, NULL AS figure""",
    "Which traded stocks are highly liquid?": """
SELECT DISTINCT stock_ticker AS label, NULL AS figure
FROM cleaned_trades WHERE stock_liquidity_tier = 'High'""",
    "How many trades does each account type make?": """
SELECT customer_account_type AS label, count(*) AS figure
FROM cleaned_trades GROUP BY customer_account_type""",
    "Which stock has the most shares traded?": """
SELECT min_by(stock_ticker, struct(-total_volume, stock_ticker)) AS label, NULL AS figure
FROM viz_trading_volume_by_ticker""",
    "What share of the trades fell on a holiday?": """
SELECT NULL AS label, sum(IF(is_holiday, transaction_percentage, 0)) AS figure
FROM viz_holiday_vs_nonholiday_patterns""",
    "What is each sector's mean log price?": """
SELECT stock_sector AS label, avg_stock_price AS figure FROM spark_analytics_2""",
    "How many different customers traded?": """
SELECT NULL AS label, count(*) AS figure FROM viz_customer_transaction_distribution""",
    "What amount does each transaction type account for?": _AMOUNT_BY_SIDE_SQL,
}
