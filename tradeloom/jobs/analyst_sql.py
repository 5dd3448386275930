"""DuckDB reference queries for the query log and predefined query jobs."""

from tradeloom.jobs import analytics_sql, dashboard_sql, questions_sql

_LOG_ENTRIES_SUBQUERY = (
    "(SELECT dag_run_id, unnest(queries) AS entry FROM query_run_logs)"
)

APPEND_QUERY_LOG = f"""
SELECT * REPLACE (query_number::INT AS query_number)
FROM (SELECT DISTINCT dag_run_id, entry.* FROM {_LOG_ENTRIES_SUBQUERY} WHERE entry IS NOT NULL)"""

QUERY_RUN_HEALTH = f"""
SELECT dag_run_id, execution_date, count(DISTINCT entry.query_number) AS question_count,
    count(DISTINCT entry.query_number) FILTER (entry.status = 'success') AS success_count,
    100 * success_count / nullif(question_count, 0) AS success_percent,
    question_count > 0 AND 5 * success_count >= 4 * question_count AS passed
FROM (SELECT dag_run_id, min(execution_date) AS execution_date FROM query_run_logs GROUP BY 1)
LEFT JOIN {_LOG_ENTRIES_SUBQUERY} USING (dag_run_id)
GROUP BY dag_run_id, execution_date"""

LATEST_QUERY_LOG_ENTRIES = f"""
SELECT DISTINCT * EXCLUDE (agent_response) FROM ({APPEND_QUERY_LOG}) WHERE logged_at IS NOT NULL
ORDER BY logged_at DESC, 1, 2, 3, 4, 5, 6 LIMIT 20"""

# One tuple per predefined question: the query that answers it from the raw inputs, followed by
# the columns to select as `label` and `figure`.
_STANDING_QUESTIONS = (
    (questions_sql.SECTOR_VOLUME_LAST_MONTH, "NULL", "total_volume"),
    (
        dashboard_sql.VIZ_TOP_10_CUSTOMERS_BY_TRADE_AMOUNT,
        "customer_id",
        "total_trade_amount",
    ),
    (questions_sql.RETAIL_AVG_TRADE_SIZE, "NULL", "avg_trade_size"),
    (questions_sql.HEADLINE_ANSWERS, "NULL", "weekend_trade_count"),
    (questions_sql.MOST_LIQUID_SECTOR, "stock_sector", "NULL"),
    (questions_sql.CUSTOMER_TRADES, "transaction_id", "total_trade_amount"),
    (questions_sql.AMOUNT_BY_SIDE, "transaction_type", "total_trade_amount"),
    (questions_sql.HEADLINE_ANSWERS, "busiest_day", "NULL"),
    (questions_sql.TICKERS_IN_TIER, "stock_ticker", "NULL"),
    (
        questions_sql.TRADES_BY_ACCOUNT_TYPE,
        "customer_account_type",
        "transaction_count",
    ),
    (questions_sql.HEADLINE_ANSWERS, "top_ticker", "NULL"),
    (questions_sql.HEADLINE_ANSWERS, "NULL", "holiday_percent"),
    (analytics_sql.AVG_PRICE_BY_SECTOR, "stock_sector", "avg_stock_price"),
    (questions_sql.HEADLINE_ANSWERS, "NULL", "unique_customers"),
    (questions_sql.AMOUNT_BY_SIDE, "transaction_type", "total_trade_amount"),
)

ANSWER_STANDING_QUESTIONS = "\nUNION ALL".join(
    f"""
SELECT {question_number} AS question_number, label, sum(figure) AS figure
FROM (SELECT {label_col}::VARCHAR AS label, {metric_col}::DOUBLE AS figure FROM ({query}))
GROUP BY label"""
    for question_number, (query, label_col, metric_col) in enumerate(
        _STANDING_QUESTIONS, start=1
    )
)
