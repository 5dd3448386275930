"""Jobs that split the cleaned trades, fit codebooks and write encoded tables.

Every encoded table is stored with the codebook used to encode it, as `<table>_codebook`, so
refitting a codebook in another job cannot change the meaning of its codes.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.errors import VerificationError
from tradeloom.jobs.cleaning import CLEANED_TRADES, open_cleaned_trades
from tradeloom.operators import encoding
from tradeloom.operators.profile import describe_numeric, indicator_counts
from tradeloom.operators.reshape import union_by_name
from tradeloom.operators.sampling import exact_sample_predicate
from tradeloom.plans import codes
from tradeloom.plans.facts import cleaned_fact, observed_labels, build_wide_fact
from tradeloom.schemas import RAW_TABLES, TRADES
from tradeloom.session import create_isolated_session, run_concurrently
from tradeloom.sources import codebooks
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize
from tradeloom.sources.warehouse import Warehouse

BATCH_SPLIT = "integrated_trades_data"
STREAM_SPLIT = "stream_trades"
ENCODED_TRADES = "encoded_trades"
MASTER_LOOKUP = "master_encoding_lookup"
FIRST_SEEN_CODEBOOK = "first_seen_codebook"
FIRST_SEEN_LOOKUP = "first_seen_lookup"

# Fraction of trades sampled into the stream split, and the sampling seed.
STREAM_FRACTION = 0.05
SEED = 42


def split_batch_stream(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    fraction: float = STREAM_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Take a seeded sample of cleaned trades (default 5%) to stream; return each id's split."""
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    inputs.require(*RAW_TABLES)
    fact, is_streamed = run_concurrently(
        spark,
        [
            partial(cleaned_fact, inputs),
            partial(stream_draw, inputs.trades, fraction, seed),
        ],
    )
    stream, batch = store_sides(fact, is_streamed, store)
    tasks = [
        partial(_verify_split_assignment, stream, batch, inputs.trades),
        lambda: store.export_csv("stream_stats", describe_numeric(stream)),
    ]
    return run_concurrently(spark, tasks)[0]


def encode_trades(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a codebook on the cleaned trades, write the encoded trades and export the lookups."""
    store = Warehouse(spark, warehouse)
    encoded, codebook = store_encoded_trades(InputTables(spark, input_dir), store)
    export_lookups(codebook, store)
    return encoded


def build_codebook(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the cleaned trades' lookups as CSV and as tables; return the reloaded master CSV."""
    store = Warehouse(spark, warehouse)
    codebook = store.replace(
        "codebook", fit_master_codebook(InputTables(spark, input_dir))
    )
    master_csv_path = export_lookups(codebook, store)
    replace_lookup_tables(codebook, store)
    return codebooks.read_csv_codebook(spark, master_csv_path)


def first_seen_codebook(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the wide fact's codes in first-seen order; return the reloaded master JSON."""
    return export_first_seen_codebook(
        InputTables(spark, input_dir), Warehouse(spark, warehouse)
    )


def one_hot_industry(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write `trades_by_industry` with industry one-hot encoded; return counts per indicator."""
    target = Warehouse(spark, warehouse)
    # Use a case-sensitive session so industries that differ only in case get distinct columns.
    session = create_isolated_session(spark, {"spark.sql.caseSensitive": "true"})
    inputs = InputTables(session, input_dir)
    store = Warehouse(session, target.root)
    labels = observed_labels(inputs, ["industry"])
    indicators = encoding.fit_indicators(labels, "industry", "industry_")
    trades = build_wide_fact(inputs, [*TRADES.names, "industry"])
    stored = store.replace(
        "trades_by_industry", encoding.one_hot_encode(trades, "industry", indicators)
    )
    counts = store.replace(
        "industry_indicators", indicator_counts(stored, [*indicators])
    )
    return target.read_as("industry_indicators", counts.schema)


def get_codebook_table_name(table: str) -> str:
    """Return the name of the codebook table for an encoded table."""
    return f"{table}_codebook"


def stream_draw(
    trades: DataFrame, fraction: float = STREAM_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate on `transaction_id` that selects the trades sampled for streaming."""
    return exact_sample_predicate(trades, "transaction_id", fraction, seed)


def store_sides(
    fact: DataFrame, is_streamed: Column, warehouse: Warehouse
) -> list[DataFrame]:
    """Overwrite the stream and batch splits and return them in that order."""
    splits = {
        STREAM_SPLIT: fact.filter(is_streamed),
        BATCH_SPLIT: fact.filter(~is_streamed),
    }
    return warehouse.replace_all(splits)


def _verify_split_assignment(
    stream: DataFrame, batch: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each id's row count and split; raise on overlap or a total row count mismatch."""
    combined = union_by_name(stream.withColumn("streamed", F.lit(True)), batch)
    id_counts = materialize(
        combined.groupBy("transaction_id").agg(
            F.count("*").alias("row_count"), F.count("streamed").alias("streamed")
        )
    )
    is_in_both_splits = F.col("streamed").between(1, F.col("row_count") - 1)
    overlap_count, actual_rows = (
        id_counts.agg(F.count_if(is_in_both_splits), F.sum("row_count"))
        .fillna(0)
        .first()
    )
    if overlap_count:
        raise VerificationError(
            f"{overlap_count} trades are on both sides of the split"
        )
    if actual_rows != (expected_rows := trades.count()):
        raise VerificationError(
            f"the sides of the split hold {actual_rows} rows instead of {expected_rows}"
        )
    destination = F.when(F.col("streamed") > 0, "stream").otherwise("batch")
    return id_counts.select(
        "transaction_id", "row_count", destination.alias("destination")
    )


def fit_master_codebook(inputs: InputTables) -> DataFrame:
    """Fit the master codebook on all trades without building the fact table."""
    return codes.fit_codebook(
        observed_labels(inputs, [*codes.LABEL_COLUMNS, "day_name"])
    )


def store_with_codebook(
    warehouse: Warehouse,
    table: str,
    encoded: DataFrame,
    codebook: DataFrame,
    verify: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite an encoded table and, on success, its codebook; return the stored table.

    The two writes cannot be committed atomically, so both carry a version stamp in their schema
    metadata. The stamp includes the latest `cleaned_trades` load id, used to detect stale tables.
    """
    version_stamp = {
        "encoding": uuid.uuid4().hex,
        "load": _get_latest_load_id(warehouse),
    }
    stored = warehouse.replace(
        table, encoded.withMetadata("transaction_id", version_stamp), verify=verify
    )
    warehouse.replace(
        get_codebook_table_name(table),
        codebook.withMetadata("column_name", version_stamp),
    )
    return stored.withMetadata("transaction_id", {})


def read_with_codebook(warehouse: Warehouse, table: str) -> tuple[DataFrame, DataFrame]:
    """Read an encoded table and its codebook; raise if their version stamps differ."""
    encoded = warehouse.read(table)
    codebook = warehouse.read(get_codebook_table_name(table))
    if get_version_stamp(encoded) != codebook.schema["column_name"].metadata:
        raise VerificationError(
            f"{table} was not made with the stored codebook; encode it again"
        )
    return encoded, codebook


def get_version_stamp(encoded: DataFrame) -> dict[str, str]:
    """Return the version stamp from a stored encoded table's schema metadata."""
    return encoded.schema["transaction_id"].metadata


def read_or_refresh_encoded_trades(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read `encoded_trades` and its codebook, rebuilt first if `cleaned_trades` has a new load."""
    load_id = _get_latest_load_id(warehouse)
    version_stamp = (
        get_version_stamp(warehouse.read(ENCODED_TRADES))
        if warehouse.has(ENCODED_TRADES)
        else {}
    )
    if load_id and load_id != version_stamp.get("load"):
        fact = open_cleaned_trades(warehouse)
        codebook = materialize(codes.fit_codebook(fact))
        encoded = codes.encode_trades(fact, codebook)
        store_with_codebook(warehouse, ENCODED_TRADES, encoded, codebook)
    return read_with_codebook(warehouse, ENCODED_TRADES)


def _get_latest_load_id(warehouse: Warehouse) -> str:
    return "".join(warehouse.loads(CLEANED_TRADES)[-1:])


def store_encoded_trades(
    inputs: InputTables, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Overwrite `encoded_trades` and its codebook, and return both."""
    inputs.require(*RAW_TABLES)
    fact, codebook = run_concurrently(
        inputs.spark,
        [
            partial(cleaned_fact, inputs),
            lambda: materialize(fit_master_codebook(inputs)),
        ],
    )
    encoded = codes.encode_trades(fact, codebook)
    return store_with_codebook(warehouse, ENCODED_TRADES, encoded, codebook), codebook


def export_lookups(codebook: DataFrame, warehouse: Warehouse) -> str:
    """Export the per-column and master lookups as CSV; return the master lookup's directory."""
    codebooks.export_column_lookups(
        warehouse, codebook, codes.ENCODED_COLUMNS, "encoding_lookup"
    )
    return warehouse.export_csv(MASTER_LOOKUP, codebook)


def replace_lookup_tables(codebook: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the per-column lookup tables and `lookup_master_encoding` (label columns only)."""
    codebooks.replace_column_lookups(
        warehouse, codebook, codes.ENCODED_COLUMNS, "lookup_encoding"
    )
    labels = codebook.filter(F.col("column_name").isin(*codes.LABEL_COLUMNS))
    warehouse.replace("lookup_master_encoding", labels)


def store_first_seen_codebook(inputs: InputTables, warehouse: Warehouse) -> DataFrame:
    """Fit the wide fact's codebook on all trades and overwrite `first_seen_codebook` with it."""
    codebook = codes.fit_wide_codebook(
        observed_labels(inputs, codes.WIDE_LABEL_COLUMNS)
    )
    return warehouse.replace(FIRST_SEEN_CODEBOOK, codebook)


def export_first_seen_codebook(inputs: InputTables, warehouse: Warehouse) -> DataFrame:
    """Write the wide codebook, export it as per-column CSVs and JSON, and reload the JSON."""
    codebook = store_first_seen_codebook(inputs, warehouse)
    codebooks.export_column_lookups(
        warehouse, codebook, codes.WIDE_LABEL_COLUMNS, FIRST_SEEN_LOOKUP
    )
    master_json_path = warehouse.export_json(FIRST_SEEN_LOOKUP, codebook)
    return codebooks.read_json_codebook(warehouse.spark, master_json_path)
