"""Schemas for the input tables, fact tables and messages."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WORKING_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
DAYS_OF_WEEK = (*WORKING_DAYS, "Saturday", "Sunday")

TRADE_MEASURES = ("quantity", "average_trade_size", "cumulative_portfolio_value")

TRADES = build_schema(
    transaction_id=BIGINT,
    trade_date=DATE,
    customer_id=BIGINT,
    stock_ticker=STRING,
    transaction_type=STRING,
    quantity=BIGINT,
    average_trade_size=DOUBLE,
    cumulative_portfolio_value=DOUBLE,
)

# Each additional column is named after a ticker and holds that ticker's prices.
DAILY_TRADE_PRICES = build_schema(price_date=DATE)

DIM_CUSTOMER = build_schema(
    customer_key=BIGINT,
    customer_id=BIGINT,
    account_type=STRING,
    avg_trade_size_baseline=DOUBLE,
)

DIM_STOCK = build_schema(
    stock_key=BIGINT,
    stock_ticker=STRING,
    company_name=STRING,
    liquidity_tier=STRING,
    sector=STRING,
    industry=STRING,
)

DIM_DATE = build_schema(
    date_key=BIGINT,
    calendar_date=DATE,
    day_of_month=INT,
    month_number=INT,
    month_name=STRING,
    quarter_number=INT,
    year_number=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

# stock_price is a natural logarithm, total_trade_amount is in currency units and
# average_trade_size is capped. Records on the trade topic use the same schema.
CLEANED_FACT = build_schema(
    transaction_id=BIGINT,
    trade_date=DATE,
    customer_id=BIGINT,
    stock_ticker=STRING,
    transaction_type=STRING,
    quantity=BIGINT,
    average_trade_size=DOUBLE,
    stock_price=DOUBLE,
    total_trade_amount=DOUBLE,
    customer_account_type=STRING,
    day_name=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
    stock_liquidity_tier=STRING,
    stock_sector=STRING,
    stock_industry=STRING,
)

# Values are neither capped nor log-transformed; stock_price is in currency units.
WIDE_FACT = StructType(
    [
        *TRADES,
        DIM_DATE["calendar_date"],
        *(field for field in DIM_CUSTOMER if field.name != "customer_id"),
        *(field for field in DIM_STOCK if field.name != "stock_ticker"),
        *(field for field in DIM_DATE if field.name != "calendar_date"),
        StructField("stock_price", DOUBLE),
    ]
)

CODEBOOK = build_schema(
    column_name=STRING, original_value=STRING, encoded_value=INT, encoded_column=STRING
)

MESSAGES = build_schema(message_id=BIGINT, sent_at=TIMESTAMP, payload=STRING)

TRADE_FILE_LINES = build_schema(
    line_id=BIGINT, file_name=STRING, line_number=BIGINT, line_text=STRING
)

ANALYST_QUERIES = build_schema(query_number=BIGINT, user_query=STRING, sql_text=STRING)

QUERY_LOG_ENTRY = build_schema(
    query_number=BIGINT,
    user_query=STRING,
    sql_generated=STRING,
    row_count=BIGINT,
    agent_response=STRING,
    status=STRING,
    logged_at=TIMESTAMP,
)

QUERY_RUN_LOGS = build_schema(
    dag_run_id=STRING,
    execution_date=TIMESTAMP,
    total_queries=INT,
    queries=ArrayType(QUERY_LOG_ENTRY),
)

RAW_TABLES = ("trades", "daily_trade_prices", "dim_customer", "dim_stock", "dim_date")

INPUT_SCHEMAS = {
    "trades": TRADES,
    "daily_trade_prices": DAILY_TRADE_PRICES,
    "dim_customer": DIM_CUSTOMER,
    "dim_stock": DIM_STOCK,
    "dim_date": DIM_DATE,
    "trade_messages": MESSAGES,
    "wide_trade_messages": MESSAGES,
    "trade_file_lines": TRADE_FILE_LINES,
    "analyst_queries": ANALYST_QUERIES,
    "query_run_logs": QUERY_RUN_LOGS,
}

# Maps source-system column names that collide with SQL keywords to their names in the schemas.
SOURCE_COLUMN_RENAMES = {
    "trades": {"timestamp": "trade_date"},
    "daily_trade_prices": {"date": "price_date"},
    "dim_date": {
        "date": "calendar_date",
        "day": "day_of_month",
        "month": "month_number",
        "quarter": "quarter_number",
        "year": "year_number",
    },
}
