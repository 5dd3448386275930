"""DuckDB reference queries for the output of the streaming jobs once their topic is drained."""

from pyspark.sql.types import StructType

from tradeloom.jobs.models_sql import ACCOUNT_BASELINES, TICKER_PRICE_STATS
from tradeloom.jobs.shared_sql import (
    CODES_CTE,
    FLAG_COLUMNS,
    LABEL_COLUMNS,
    WIDE_LABEL_CASTS,
    WIDE_STRING_COLUMNS,
    build_encoded_query,
)
from tradeloom.schemas import CLEANED_FACT, DAYS_OF_WEEK, WIDE_FACT

# Predicates that check whether a JSON field can be parsed as each data type. Numbers and booleans
# can also be parsed as strings.
_READABLE = {
    "bigint": "json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT')",
    "int": "json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT')",
    "double": "json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "json_type(doc, '{0}') = 'BOOLEAN'",
    "date": r"regexp_full_match(doc ->> '{0}', '\d\d\d\d-\d\d-\d\d')",
    "string": "json_type(doc, '{0}') NOT IN ('OBJECT', 'ARRAY')",
}

# Reject unquoted NaN and Infinity literals, which DuckDB accepts but are not valid JSON.
_IS_STRICT = r"""NOT regexp_matches(
    regexp_replace(payload, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')"""


def _build_records_cte(topic: str, schema: StructType) -> str:
    """Build the `records` CTE, which parses the topic's trade records according to `schema`."""
    field_types = {field.name: field.dataType.simpleString() for field in schema}
    field_exprs = [
        f"""CASE WHEN {_READABLE[data_type].format(name)}
            THEN try_cast(doc ->> '{name}' AS {data_type}) END AS {name}"""
        for name, data_type in field_types.items()
    ]
    return f"""
records AS (
    SELECT message_id, sent_at, payload, {", ".join(field_exprs)}
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM {topic} WHERE {_IS_STRICT})
    WHERE transaction_id IS NOT NULL AND (doc -> 'EOS')::VARCHAR IS DISTINCT FROM 'true')"""


_RECORDS = _build_records_cte("trade_messages", CLEANED_FACT)
_ENCODED_RECORDS = build_encoded_query(
    "(SELECT * EXCLUDE (sent_at, payload) FROM records)"
)

ENCODE_STREAM = f"WITH {CODES_CTE}, {_RECORDS} {_ENCODED_RECORDS}"

CONSUME_AND_MERGE_STREAM = f"""
WITH {CODES_CTE}, {_RECORDS}
SELECT *, 'batch' AS origin FROM ({build_encoded_query("fact")})
UNION ALL SELECT * EXCLUDE (message_id), 'stream' FROM ({_ENCODED_RECORDS})"""

_KNOWN_LABELS = ", ".join(
    f"(SELECT label FROM codes WHERE column_name = '{name}' AND label = {name}) AS {name}"
    for name in LABEL_COLUMNS
)

DECODE_STREAMED_TRADES = f"""
WITH {CODES_CTE}, {_RECORDS}
SELECT message_id, transaction_id, {_KNOWN_LABELS},
    CASE WHEN day_name IN {DAYS_OF_WEEK} THEN day_name END AS day_name,
    is_weekend IS TRUE AS is_weekend, is_holiday IS TRUE AS is_holiday
FROM records"""

_CODES_OR_TEXTS = ", ".join(
    f"""coalesce((SELECT code::VARCHAR FROM first_seen_codes
                  WHERE column_name = '{name}' AND label = {name}), {name}) AS {name}"""
    for name in (*WIDE_STRING_COLUMNS, *FLAG_COLUMNS)
)

MATERIALIZE_WIDE_STREAM = f"""
WITH {CODES_CTE}, {_build_records_cte("wide_trade_messages", WIDE_FACT)}
SELECT * REPLACE ({_CODES_OR_TEXTS})
FROM (SELECT * EXCLUDE (sent_at, payload) REPLACE ({WIDE_LABEL_CASTS}) FROM records)"""

STREAM_UPSERT_TRADES = f"""
WITH {_RECORDS}
SELECT transaction_id, trade_date, customer_id, stock_ticker, transaction_type, quantity, message_id
FROM (SELECT * FROM trades UNION ALL BY NAME SELECT * FROM records)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY sent_at DESC NULLS LAST, message_id DESC)"""

STREAM_MARKET_INDICATORS = f"""
WITH {_RECORDS},
standing AS (
    SELECT *, exp(stock_price) AS price FROM records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY sent_at DESC, message_id DESC))
SELECT stock_ticker, trade_date, arg_min(price, transaction_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    arg_max(price, transaction_id) AS close_price, count(*) AS transaction_count,
    sum(quantity)::BIGINT AS total_volume, sum(price * quantity) / sum(quantity) AS weighted_price
FROM standing
WHERE stock_ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(price) AND quantity > 0
GROUP BY ALL"""

STREAM_SECTOR_TRENDS = f"""
WITH {_RECORDS}
SELECT trade_date, stock_sector AS sector, count(*) AS transaction_count,
    avg(stock_price) AS avg_stock_price, coalesce(sum(quantity), 0)::BIGINT AS total_volume
FROM (SELECT DISTINCT * EXCLUDE (message_id, sent_at) FROM records)
WHERE trade_date IS NOT NULL AND stock_sector IS NOT NULL GROUP BY ALL"""

STREAM_UNSEEN_LABELS = f"""
WITH {CODES_CTE}, {_RECORDS}
SELECT column_name, label, count(*) AS record_count, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM (SELECT * FROM records UNPIVOT (label FOR column_name IN ({", ".join(LABEL_COLUMNS)})))
ANTI JOIN codes USING (column_name, label) GROUP BY ALL"""

STREAM_ANOMALY_FLAGS = f"""
WITH {_RECORDS}
SELECT message_id, transaction_id, stock_ticker,
    (stock_price - price_mean) / nullif(price_std, 0) AS price_z,
    (quantity - quantity_mean) / nullif(quantity_std, 0) AS quantity_z
FROM records
LEFT JOIN ({TICKER_PRICE_STATS}) USING (stock_ticker)
LEFT JOIN ({ACCOUNT_BASELINES}) USING (customer_account_type)
WHERE abs(price_z) > 3 OR abs(quantity_z) > 3"""
