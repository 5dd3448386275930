"""DuckDB reference queries for the cleaning jobs."""

from tradeloom.jobs.shared_sql import (
    ESTIMATES_CTE,
    PRICES_CTE,
    TRADE_ROWS_CTE,
    with_fact_ctes,
)

CLEAN_MISSING_PRICES = f"""
WITH {PRICES_CTE} SELECT price_date, stock_ticker, price AS stock_price FROM filled"""

ESTIMATE_PRICES = f"WITH {TRADE_ROWS_CTE}, {ESTIMATES_CTE} SELECT * FROM estimates"

IMPUTE_PRICES_FROM_TRADES = with_fact_ctes(
    "SELECT * FROM imputed WHERE stock_price IS NOT NULL"
)

IMPUTATION_AUDIT = f"""
WITH {PRICES_CTE}
SELECT 'stock_price (' || stock_ticker || ')' AS column_name, stock_ticker, count(*) AS null_count,
    'last known price carried forward' AS imputation_method,
    array_to_string(list(price_date ORDER BY price_date)[:5], ',') AS sample_dates
FROM quotes WHERE price IS NULL GROUP BY stock_ticker"""

CLEAN_AND_INTEGRATE_TRADES = with_fact_ctes("SELECT * FROM fact")

INTEGRATE_WIDE = with_fact_ctes("SELECT * FROM wide")
