"""DuckDB reference queries for the outlier jobs."""

from tradeloom.jobs.shared_sql import MEASURES_CTE, PRICES_CTE, known
from tradeloom.schemas import TRADE_MEASURES


def _build_fences_cte(source_query: str, keys: str) -> str:
    """Build the `fenced` CTE: quartiles, IQR fences and outlier counts of column `x` per key."""
    return f"""
series AS ({source_query}),
fences AS (
    SELECT {keys}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM series GROUP BY {keys}),
fenced AS (
    SELECT {keys}, count(*) AS row_count, q1, q3, lower_fence, upper_fence,
        count(*) FILTER (x < lower_fence OR x > upper_fence) AS outlier_count,
        100 * outlier_count / row_count AS outlier_percent,
        10 * outlier_count > row_count AS needs_treatment
    FROM series JOIN fences USING ({keys})
    GROUP BY {keys}, q1, q3, lower_fence, upper_fence)"""


_MEASURE_FENCES_CTE = _build_fences_cte("SELECT * FROM measures", "column_name")

_MEASURE_NAMES_SUBQUERY = f"(SELECT unnest({list(TRADE_MEASURES)}) AS column_name)"

IQR_OUTLIERS = f"""
WITH {MEASURES_CTE}, {_MEASURE_FENCES_CTE}
SELECT * REPLACE (
    coalesce(row_count, 0) AS row_count, coalesce(outlier_count, 0) AS outlier_count,
    needs_treatment IS TRUE AS needs_treatment)
FROM {_MEASURE_NAMES_SUBQUERY} LEFT JOIN fenced USING (column_name)"""

_RAW_AND_LOG_PRICES = """
    SELECT stock_ticker, 'raw' AS price_scale, price AS x FROM filled
    UNION ALL SELECT stock_ticker, 'log', CASE WHEN price > 0 THEN ln(price) END FROM filled"""

PRICE_OUTLIERS_BY_TICKER = f"""
WITH {PRICES_CTE}, {_build_fences_cte(_RAW_AND_LOG_PRICES, "stock_ticker, price_scale")}
SELECT * EXCLUDE (row_count) FROM fenced"""

_ALL_TREATMENTS = """
    SELECT column_name, 'none' AS treatment, x FROM treated_measures
    UNION ALL SELECT column_name, 'log', logged FROM treated_measures
    UNION ALL SELECT column_name, 'winsorized', capped FROM treated_measures"""

OUTLIER_TREATMENT_REPORT = f"""
WITH {MEASURES_CTE}, {_build_fences_cte(_ALL_TREATMENTS, "column_name, treatment")}
SELECT * EXCLUDE (row_count, needs_treatment) REPLACE (coalesce(outlier_count, 0) AS outlier_count)
FROM (SELECT *, unnest(['none', 'log', 'winsorized']) AS treatment FROM {_MEASURE_NAMES_SUBQUERY})
LEFT JOIN fenced USING (column_name, treatment)"""

TREAT_TRADE_OUTLIERS = f"""
WITH {MEASURES_CTE}, {_MEASURE_FENCES_CTE},
chosen AS (
    SELECT DISTINCT column_name, x,
        CASE WHEN NOT needs_treatment THEN 'none'
             WHEN column_name = 'average_trade_size' THEN 'winsorized' ELSE 'log' END AS treatment,
        CASE treatment WHEN 'none' THEN x WHEN 'log' THEN logged ELSE capped END AS treated
    FROM treated_measures JOIN fenced USING (column_name))
SELECT transaction_id, q.treated AS quantity_treated, s.treated AS average_trade_size_treated,
    v.treated AS cumulative_portfolio_value_treated, q.treatment AS quantity_treatment,
    s.treatment AS average_trade_size_treatment, v.treatment AS cumulative_portfolio_value_treatment
FROM trade_rows
JOIN chosen q ON q.column_name = 'quantity' AND q.x IS NOT DISTINCT FROM quantity::DOUBLE
JOIN chosen s
    ON s.column_name = 'average_trade_size' AND s.x IS NOT DISTINCT FROM average_trade_size
JOIN chosen v ON v.column_name = 'cumulative_portfolio_value'
    AND v.x IS NOT DISTINCT FROM cumulative_portfolio_value"""

TREAT_PRICE_OUTLIERS = f"""
WITH {PRICES_CTE}, {_build_fences_cte("SELECT stock_ticker, price AS x FROM filled", "stock_ticker")},
decided AS (SELECT *, (SELECT bool_or(needs_treatment) FROM fenced) AS is_treated FROM logged)
SELECT price_date, stock_ticker, price AS stock_price,
    CASE WHEN is_treated THEN log_price ELSE price END AS stock_price_treated,
    CASE WHEN is_treated THEN 'log' ELSE 'none' END AS treatment
FROM decided"""

TREAT_CUSTOMER_OUTLIERS = f"""
WITH entries AS (SELECT *, {known("avg_trade_size_baseline")} AS x FROM dim_customer),
sorted AS (
    SELECT list(x ORDER BY x) AS xs, count(*) * 15 // 100 + 1 AS place
    FROM entries WHERE x IS NOT NULL),
scored AS (
    SELECT *, (x - avg(x) OVER ()) / nullif(stddev_samp(x) OVER (), 0) AS z_score,
        coalesce(abs(z_score) > 3, false) AS is_outlier
    FROM entries),
decided AS (
    SELECT *, 10 * sum(is_outlier::INT) OVER () > count(*) OVER () AS is_treated FROM scored)
SELECT customer_key, customer_id, z_score, is_outlier,
    CASE WHEN is_treated AND x IS NOT NULL
         THEN least(greatest(x, (SELECT xs[place] FROM sorted)), (SELECT xs[-place] FROM sorted))
         ELSE x END AS baseline_treated,
    CASE WHEN is_treated THEN 'winsorized' ELSE 'none' END AS treatment
FROM decided"""
