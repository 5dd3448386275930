"""DuckDB reference queries for the profiling and validation jobs."""

from tradeloom.jobs.shared_sql import MEASURES_CTE, PRICES_CTE, known, with_fact_ctes
from tradeloom.schemas import RAW_TABLES, TRADE_MEASURES

NULL_PROFILE = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, lower(column_name) AS column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM {table}) AS row_count, non_null_count,
    (SELECT count(*) FROM {table}) - non_null_count AS null_count
FROM (
    SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                      THEN COLUMNS(*) END) AS '\\0'
    FROM {table})
UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE {table}) USING (column_name)""" for table in RAW_TABLES)

DESCRIBE_NUMERIC = f"""
WITH {MEASURES_CTE},
numbers AS (
    SELECT * FROM measures
    UNION ALL SELECT 'transaction_id', transaction_id FROM trades
    UNION ALL SELECT 'customer_id', customer_id FROM trades
    UNION ALL SELECT unnest({["transaction_id", "customer_id", *TRADE_MEASURES]}), NULL)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers GROUP BY column_name"""

VALUE_COUNTS = with_fact_ctes("""
SELECT column_name, label, count(*) AS trade_count
FROM fact
UNPIVOT (label FOR column_name IN (stock_ticker, transaction_type, stock_sector, stock_industry))
GROUP BY ALL ORDER BY column_name, trade_count DESC, label""")

SKEW_PROFILE = f"""
WITH {MEASURES_CTE}, {PRICES_CTE},
series AS (
    SELECT column_name AS series_name, x FROM measures
    UNION ALL SELECT 'avg_trade_size_baseline', {known("avg_trade_size_baseline")}
        FROM dim_customer
    UNION ALL SELECT stock_ticker, price FROM filled
    UNION ALL SELECT unnest({["avg_trade_size_baseline", *TRADE_MEASURES]}), NULL
    UNION ALL SELECT upper(column_name), NULL
        FROM (DESCRIBE daily_trade_prices) WHERE column_name <> 'price_date'),
moments AS (
    SELECT series_name, count(x) AS n, avg(d ** 2) AS m2, avg(d ** 3) AS m3,
        min(x) = max(x) AS is_constant
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY series_name) AS d FROM series)
    GROUP BY series_name)
SELECT series_name, n AS value_count,
    CASE WHEN n < 3 THEN NULL WHEN is_constant THEN 0
         ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
    CASE WHEN skewness IS NULL THEN 'no data' WHEN abs(skewness) > 1 THEN 'highly skewed'
         WHEN abs(skewness) > 0.5 THEN 'moderately skewed'
         ELSE 'approximately symmetric' END AS skew_label
FROM moments"""

MEASURE_HISTOGRAMS = f"""
WITH {MEASURES_CTE},
series AS (
    SELECT column_name, 'raw' AS value_scale, x FROM treated_measures WHERE x IS NOT NULL
    UNION ALL SELECT column_name, 'log', logged FROM treated_measures WHERE logged IS NOT NULL),
axes AS (SELECT column_name, value_scale, min(x) AS lo, max(x) AS hi FROM series GROUP BY ALL),
counts AS (
    SELECT column_name, value_scale,
        CASE WHEN lo = hi THEN 1
             ELSE least(1 + floor(50 * (x - lo) / (hi - lo)), 50) END::INT AS bin_number,
        count(*) AS n
    FROM series JOIN axes USING (column_name, value_scale) GROUP BY ALL)
SELECT column_name, value_scale, bin_number, lo + (bin_number - 1) * (hi - lo) / 50 AS bin_start,
    bin_start + (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(1, 51))::INT AS bin_number FROM axes)
LEFT JOIN counts USING (column_name, value_scale, bin_number)"""

_PRIMARY_KEYS = {
    "trades": "transaction_id",
    "dim_customer": "customer_id",
    "dim_stock": "stock_ticker",
    "dim_date": "calendar_date",
}
_FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "stock_ticker": "dim_stock",
    "trade_date": "dim_date",
}
_SIGN_CHECK_COLUMNS = ("quantity", "average_trade_size", "cumulative_portfolio_value")

_ANTI_JOINS = {
    foreign_key: f"trades t ANTI JOIN {table} d ON d.{_PRIMARY_KEYS[table]} = t.{foreign_key}"
    for foreign_key, table in _FOREIGN_KEYS.items()
}

KEY_VIOLATIONS = "\nUNION ALL ".join(
    [
        f"""SELECT 'duplicate_{key}' AS check_name, {key}::VARCHAR AS key_value,
            count(*) AS row_count FROM {table} GROUP BY {key} HAVING count(*) > 1"""
        for table, key in _PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT 'missing_{key}', t.{key}::VARCHAR, count(*) FROM {anti_join} GROUP BY t.{key}"
        for key, anti_join in _ANTI_JOINS.items()
    ]
)

_CHECKS = "\nUNION ALL ".join(
    [
        f"SELECT 'duplicate_{key}', count(*) - count(DISTINCT {key}) FROM {table}"
        for table, key in _PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT 'missing_{key}', count(*) FROM (SELECT DISTINCT t.{key} FROM {anti_join})"
        for key, anti_join in _ANTI_JOINS.items()
    ]
    + [
        f"SELECT 'negative_{column}', count(*) FROM trades WHERE {column} < 0"
        for column in _SIGN_CHECK_COLUMNS
    ]
)

QUALITY_REPORT = f"""
WITH checks(check_name, violations) AS ({_CHECKS})
SELECT * FROM checks UNION ALL SELECT 'total', sum(violations)::BIGINT FROM checks"""

CALENDAR_CONSISTENCY = "\nUNION ALL".join(
    f"""
SELECT '{column}' AS check_name, count(*) AS mismatch_count,
    coalesce(array_to_string(list_sort(list(DISTINCT calendar_date))[:5], ','), '') AS sample_dates
FROM dim_date WHERE {column} IS DISTINCT FROM ({expected_expr})"""
    for column, expected_expr in [
        ("day_name", "dayname(calendar_date)"),
        ("is_weekend", "isodow(calendar_date) >= 6"),
    ]
)
