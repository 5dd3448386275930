"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the
last preserve the input columns, including extra columns with arbitrary names. Each stage processes
full texts, accepts nulls in any column, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.bpe import ByteLevelBpe, decode_ids, encode_texts
from tradeloom.llm.language import fit_language_profiles, filter_known_languages
from tradeloom.llm.near_duplicates import drop_near_duplicates
from tradeloom.llm.pii import redact_personal_data
from tradeloom.llm.queries import production_mix, read_table
from tradeloom.llm.scratch import ScratchStorage, temporary_tables
from tradeloom.llm.text import clean_text_column
from tradeloom.sources.storage import scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled rows and drop documents that match none of them.

    Null texts and texts without letters are dropped. Unlabelled rows are classified like any other
    row, and duplicate rows are either all kept or all dropped.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of documents whose five-word shingles overlap by at least 80%.

    A single row with the smallest ID (nulls last) is kept, even among exact duplicate rows. Texts
    without words are always kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type, and recompute `n_chars`.

    All rows are preserved. A null text remains null and gets a null `n_chars`.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate whole documents so each source approximates its target weight.

    Duplicated documents keep their ID. Null is treated as a separate source, and texts without
    words are dropped.
    """
    return production_mix(docs).whole_documents


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trips` validation flag.

    All rows are preserved, including duplicates. A null text is encoded as an empty string.
    """
    bpe = ByteLevelBpe()
    encoded_df = encode_texts(
        docs.withColumn("text_sha256", F.sha2(clean_text_column("text"), 256)), bpe
    )
    metric_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.sha2("text", 256) == F.col("text_sha256"),
    }
    return decode_ids(encoded_df, bpe).withColumns(metric_columns).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet.

    A stage's scratch tables are released as soon as its output is written. Only the final output
    is retained.
    """
    docs = read_table(spark, sf_dir)
    output_storage = ScratchStorage(spark)
    with temporary_tables(spark) as intermediate_storage:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            storage = (
                output_storage if stage_number == len(STAGES) else intermediate_storage
            )
            with scratch_scope(spark):
                docs = storage.store(stage(spark, docs, sf_dir))
    return docs
