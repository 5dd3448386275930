"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each query reads the input tables through views of the same name. The queries favor readability
over performance and share no logic with the Spark code they validate.
"""


def known(column: str) -> str:
    """Build a SQL expression that converts NaN to null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


TRADE_ROWS_CTE = f"""
trade_rows AS (
    SELECT * REPLACE (
        {known("average_trade_size")} AS average_trade_size,
        {known("cumulative_portfolio_value")} AS cumulative_portfolio_value)
    FROM trades)"""

MEASURES_CTE = f"""{TRADE_ROWS_CTE},
measures AS (
    SELECT 'quantity' AS column_name, quantity::DOUBLE AS x FROM trade_rows
    UNION ALL SELECT 'average_trade_size', average_trade_size FROM trade_rows
    UNION ALL SELECT 'cumulative_portfolio_value', cumulative_portfolio_value FROM trade_rows),
measure_bounds AS (
    SELECT column_name, min(x) AS lowest,
        list(x ORDER BY x)[count(*) * 15 // 100 + 1] AS low_cap,
        list(x ORDER BY x DESC)[count(*) * 15 // 100 + 1] AS high_cap
    FROM measures WHERE x IS NOT NULL GROUP BY column_name),
treated_measures AS (
    SELECT column_name, x,
        CASE WHEN lowest > 0 THEN ln(x) WHEN x > -1 THEN ln(1 + x) END AS logged,
        CASE WHEN x < low_cap THEN low_cap WHEN x > high_cap THEN high_cap ELSE x END AS capped
    FROM measures LEFT JOIN measure_bounds USING (column_name))"""

PRICES_CTE = f"""
quotes AS (
    SELECT price_date, upper(name) AS stock_ticker, {known("quote")} AS price
    FROM daily_trade_prices
    UNPIVOT INCLUDE NULLS (quote FOR name IN (COLUMNS(* EXCLUDE (price_date))))),
filled AS (
    SELECT price_date, stock_ticker,
        last_value(price IGNORE NULLS) OVER (PARTITION BY stock_ticker ORDER BY price_date) AS price
    FROM quotes),
logged AS (
    SELECT *,
        CASE WHEN (SELECT min(price) FROM quotes) > 0 THEN ln(price)
             WHEN price > -1 THEN ln(1 + price) END AS log_price
    FROM filled)"""

ESTIMATES_CTE = """
estimates AS (
    SELECT trade_date, stock_ticker,
        coalesce(sum(cumulative_portfolio_value) FILTER (quantity <> 0), 0)
            / nullif(sum(quantity) FILTER (quantity <> 0), 0) AS estimated_price
    FROM trade_rows WHERE trade_date IS NOT NULL AND stock_ticker IS NOT NULL GROUP BY ALL)"""

IMPUTED_CTE = """
imputed AS (
    SELECT price_date, q.stock_ticker,
        last_value(coalesce(price, estimated_price) IGNORE NULLS)
            OVER (PARTITION BY q.stock_ticker ORDER BY price_date) AS stock_price,
        CASE WHEN price IS NOT NULL THEN 'observed'
             WHEN estimated_price IS NOT NULL THEN 'estimated' ELSE 'carried' END AS price_source
    FROM quotes q
    LEFT JOIN estimates e ON e.trade_date = q.price_date AND e.stock_ticker = q.stock_ticker)"""


def attributed(trades_table: str) -> str:
    """Build a query that left-joins trades to the customer, stock and date dimensions."""
    return f"""
    SELECT t.*, t.trade_date AS calendar_date, c.* EXCLUDE (customer_id),
        s.* EXCLUDE (stock_ticker), d.* EXCLUDE (calendar_date)
    FROM {trades_table} t
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN (SELECT DISTINCT * FROM dim_stock) s ON s.stock_ticker = t.stock_ticker
    LEFT JOIN (SELECT DISTINCT * FROM dim_date) d ON d.calendar_date = t.trade_date"""


def build_cleaned_query(trades_table: str) -> str:
    """Build the cleaned fact query from enriched trades, winsorized with bounds from `trades`."""
    return f"""
    SELECT transaction_id, trade_date, customer_id, t.stock_ticker, transaction_type, quantity,
        CASE WHEN average_trade_size < low_cap THEN low_cap
             WHEN average_trade_size > high_cap THEN high_cap
             ELSE average_trade_size END AS average_trade_size,
        log_price AS stock_price, price * quantity AS total_trade_amount,
        account_type AS customer_account_type, day_name, is_weekend, is_holiday,
        liquidity_tier AS stock_liquidity_tier, sector AS stock_sector, industry AS stock_industry
    FROM {trades_table} t
    LEFT JOIN logged p ON p.price_date = t.trade_date AND p.stock_ticker = t.stock_ticker
    LEFT JOIN measure_bounds b ON b.column_name = 'average_trade_size'"""


FACTS_CTE = f"""{MEASURES_CTE}, {PRICES_CTE}, {ESTIMATES_CTE}, {IMPUTED_CTE},
customers AS (
    SELECT * REPLACE ({known("avg_trade_size_baseline")} AS avg_trade_size_baseline)
    FROM dim_customer
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)),
attributed AS ({attributed("trade_rows")}),
fact AS ({build_cleaned_query("attributed")}),
wide AS (
    SELECT t.*, p.stock_price
    FROM attributed t
    LEFT JOIN imputed p ON p.price_date = t.trade_date AND p.stock_ticker = t.stock_ticker)"""

LABEL_COLUMNS = (
    "stock_ticker",
    "transaction_type",
    "customer_account_type",
    "stock_sector",
    "stock_industry",
)

WIDE_STRING_COLUMNS = (
    "trade_date",
    "stock_ticker",
    "transaction_type",
    "calendar_date",
    "account_type",
    "company_name",
    "liquidity_tier",
    "sector",
    "industry",
    "month_name",
    "day_name",
)
FLAG_COLUMNS = ("is_weekend", "is_holiday")

WIDE_LABEL_CASTS = ", ".join(
    [f"{name}::VARCHAR AS {name}" for name in WIDE_STRING_COLUMNS]
    + [
        f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END AS {name}"
        for name in FLAG_COLUMNS
    ]
)

CODES_CTE = f"""{FACTS_CTE},
codes AS (
    SELECT *, (rank() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code
    FROM (SELECT DISTINCT column_name, label
          FROM fact UNPIVOT (label FOR column_name IN ({", ".join(LABEL_COLUMNS)})))),
first_seen_codes AS (
    SELECT column_name, label,
        (rank() OVER (PARTITION BY column_name ORDER BY min(transaction_id)) - 1)::INT AS code
    FROM (SELECT transaction_id, {WIDE_LABEL_CASTS} FROM attributed)
    UNPIVOT (label FOR column_name IN (COLUMNS(* EXCLUDE (transaction_id))))
    GROUP BY column_name, label)"""


def build_encoded_query(table: str) -> str:
    """Build a query that encodes a table of cleaned trades using the codebook in `CODES_CTE`."""
    label_exprs = [f"""CASE WHEN {name} IS NOT NULL THEN coalesce(
            (SELECT code FROM codes WHERE column_name = '{name}' AND label = {name}), -1)
        END AS {name}""" for name in LABEL_COLUMNS]
    flag_exprs = [f"({name} IS TRUE)::INT AS {name}" for name in FLAG_COLUMNS]
    days = (
        "Friday",
        "Monday",
        "Saturday",
        "Sunday",
        "Thursday",
        "Tuesday",
        "Wednesday",
    )
    one_hot_exprs = [f"(day_name = '{day}')::INT AS day_{day.lower()}" for day in days]
    return f"""
SELECT * EXCLUDE (day_name) REPLACE ({", ".join(label_exprs + flag_exprs)}), {", ".join(one_hot_exprs)}
FROM {table}"""


def with_fact_ctes(query: str) -> str:
    """Prepend `FACTS_CTE` to a query that reads `fact`, `wide` or another CTE defined there."""
    return f"WITH {FACTS_CTE}\n{query}"
