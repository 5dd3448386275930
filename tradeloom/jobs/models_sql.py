"""DuckDB reference queries for the baseline and position jobs."""

from tradeloom.jobs.shared_sql import PRICES_CTE, with_fact_ctes

TICKER_PRICE_STATS = with_fact_ctes("""
SELECT stock_ticker, avg(stock_price) AS price_mean, median(stock_price) AS price_median,
    stddev_samp(stock_price) AS price_std
FROM fact WHERE stock_ticker IS NOT NULL GROUP BY ALL""")

ACCOUNT_BASELINES = with_fact_ctes("""
SELECT customer_account_type, avg(average_trade_size) AS avg_trade_size_mean,
    stddev_samp(average_trade_size) AS avg_trade_size_std, avg(quantity) AS quantity_mean,
    stddev_samp(quantity) AS quantity_std
FROM fact WHERE customer_account_type IS NOT NULL GROUP BY ALL""")

CLIPPED_QUANTITY_BASELINES = """
WITH RECURSIVE passes(stock_ticker, round_count, total, kept) AS (
    SELECT stock_ticker, 0, count(*), list(quantity::DOUBLE)
    FROM trades WHERE stock_ticker IS NOT NULL AND quantity IS NOT NULL GROUP BY stock_ticker
    UNION ALL
    SELECT stock_ticker, round_count + 1, total, near
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation] AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
        WHERE deviation > 0 OFFSET 0)
    WHERE len(near) < len(kept))
SELECT stock_ticker, round_count, len(kept) AS kept_count, total - len(kept) AS removed_count,
    list_avg(kept) AS quantity_mean, list_stddev_samp(kept) AS quantity_std
FROM passes QUALIFY round_count = max(round_count) OVER (PARTITION BY stock_ticker)"""

CUSTOMER_POSITIONS = f"""
WITH {PRICES_CTE},
latest AS (
    SELECT stock_ticker, price AS last_price FROM filled
    WHERE price_date = (SELECT max(price_date) FROM filled)),
netted AS (
    SELECT customer_id, stock_ticker,
        sum(CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END)::BIGINT
            AS net_quantity
    FROM trades
    WHERE customer_id IS NOT NULL AND stock_ticker IS NOT NULL AND quantity IS NOT NULL
        AND transaction_type IN ('BUY', 'SELL')
    GROUP BY ALL)
SELECT *, net_quantity * last_price AS market_value
FROM netted LEFT JOIN latest USING (stock_ticker)"""

PORTFOLIO_PERFORMANCE = f"""
WITH {PRICES_CTE},
plausible AS (
    SELECT * FROM quotes WHERE price > 0
    QUALIFY price / median(price) OVER (
        PARTITION BY stock_ticker ORDER BY price_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
        BETWEEN 0.1 AND 10),
latest AS (
    SELECT stock_ticker, arg_max(price, price_date) AS last_price FROM plausible GROUP BY ALL),
orders AS (
    SELECT customer_id, last_price,
        CASE transaction_type WHEN 'BUY' THEN quantity ELSE -quantity END AS shares,
        shares * price AS paid
    FROM trades t
    ASOF LEFT JOIN plausible p ON p.stock_ticker = t.stock_ticker AND trade_date >= price_date
    LEFT JOIN latest l ON l.stock_ticker = t.stock_ticker
    WHERE customer_id IS NOT NULL AND t.stock_ticker IS NOT NULL AND quantity IS NOT NULL
        AND transaction_type IN ('BUY', 'SELL'))
SELECT customer_id, count(*) AS order_count, count(*) - count(paid) AS unpriced_orders,
    sum(shares)::BIGINT AS shares_held, coalesce(sum(paid) FILTER (paid > 0), 0) AS spent,
    coalesce(-sum(paid) FILTER (paid < 0), 0) AS received,
    coalesce(sum(shares * last_price), 0) AS market_value,
    coalesce(sum(shares * last_price) FILTER (paid IS NOT NULL), 0) + received - spent AS profit,
    100 * profit / nullif(spent + received, 0) AS return_percent
FROM orders GROUP BY customer_id"""
