"""Categorical encoding of the cleaned and wide fact tables, shared by batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.operators import encoding
from tradeloom.operators.reshape import literal_table

LABEL_COLUMNS = (
    "stock_ticker",
    "transaction_type",
    "customer_account_type",
    "stock_sector",
    "stock_industry",
)
FLAG_COLUMNS = ("is_weekend", "is_holiday")
ENCODED_COLUMNS = (*LABEL_COLUMNS, "day_name", *FLAG_COLUMNS)

# Always include all seven days so that the encoded schema does not depend on the data.
DAY_INDICATORS = {f"day_{day.lower()}": day for day in sorted(schemas.DAYS_OF_WEEK)}

WIDE_LABEL_COLUMNS = tuple(
    field.name
    for field in schemas.WIDE_FACT
    if field.dataType in (schemas.STRING, schemas.DATE, schemas.BOOLEAN)
)


def fit_codebook(fact: DataFrame) -> DataFrame:
    """Fit the master codebook: sorted label codes, day indicator columns and both flag values."""
    codebook = encoding.fit_sorted(fact, [*LABEL_COLUMNS, "day_name"])
    is_day = F.col("column_name") == "day_name"
    codebook = codebook.withColumns(
        {
            "encoded_value": F.when(~is_day, F.col("encoded_value")),
            "encoded_column": F.when(
                is_day, F.concat(F.lit("day_"), F.lower("original_value"))
            ),
        }
    )
    flag_rows = [
        (name, str(value), int(value), None)
        for name in FLAG_COLUMNS
        for value in (False, True)
    ]
    return codebook.unionByName(
        literal_table(fact.sparkSession, flag_rows, schemas.CODEBOOK).coalesce(1)
    )


def encode_trades(fact: DataFrame, codebook: DataFrame) -> DataFrame:
    """Encode labels as codes, flags as 0/1 and the day as one-hot. The tier stays a string."""
    encoded = encoding.flags_to_int(
        encoding.encode_labels(fact, codebook, LABEL_COLUMNS), FLAG_COLUMNS
    )
    return encoding.one_hot_encode(encoded, "day_name", DAY_INDICATORS)


def decode_calendar(encoded: DataFrame) -> DataFrame:
    """Decode `day_name` and the two boolean flags. No codebook is required."""
    decoded = encoding.decode_one_hot(encoded, "day_name", DAY_INDICATORS)
    return decoded.withColumns({name: F.col(name) == 1 for name in FLAG_COLUMNS})


def decode_labels(encoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Decode any `LABEL_COLUMNS` present in the DataFrame. Unknown codes become null."""
    return encoding.decode_labels(
        encoded, codebook, [c for c in LABEL_COLUMNS if c in encoded.columns]
    )


def decode_trades(encoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Invert `encode_trades` using the same codebook."""
    return decode_labels(decode_calendar(encoded), codebook)


def fit_wide_codebook(wide_fact: DataFrame) -> DataFrame:
    """Fit codes for the wide fact's string, date and boolean columns in first-seen order."""
    return encoding.fit_first_seen(wide_fact, WIDE_LABEL_COLUMNS, "transaction_id")


def encode_wide(wide_fact: DataFrame, codebook: DataFrame) -> DataFrame:
    """Encode the wide fact's string, date and boolean columns as integer codes."""
    return encoding.encode_labels(wide_fact, codebook, WIDE_LABEL_COLUMNS)


def encode_wide_records(records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Encode new wide records with string codes so that unseen labels pass through unchanged."""
    return encoding.encode_known_labels(records, codebook, WIDE_LABEL_COLUMNS)


def decode_wide(encoded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Invert `encode_wide`, restoring each column's data type."""
    return encoding.decode_labels(
        encoded, codebook, WIDE_LABEL_COLUMNS, schemas.WIDE_FACT
    )
