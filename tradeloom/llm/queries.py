"""Queries that run each operator with production settings on a full table in an input directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each stored as
`<name>.parquet`. Results are narrow: texts, spans and token lists are reduced to counts and hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.bpe import ByteLevelBpe, decode_ids, encode_texts
from tradeloom.llm.edit_fingerprints import group_by_edit_distance
from tradeloom.llm.language import fit_language_profiles, identify_languages
from tradeloom.llm.licenses import scan_licenses
from tradeloom.llm.mixing import (
    MixResult,
    MixConfig,
    mix_sources,
    assign_cyclic_weights,
)
from tradeloom.llm.near_duplicates import MinMaxHashing, group_near_duplicates
from tradeloom.llm.neighbours import nearest_neighbours
from tradeloom.llm.pii import BASE_KINDS, find_personal_data
from tradeloom.llm.quality import fit_quality_model, score_quality, url_levels
from tradeloom.llm.sharding import shard_documents
from tradeloom.sources.storage import join_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_RECIPE = MixConfig(budget=1.5, max_epochs=2)

_QUALITY_COLUMNS = ("text_quality", "site_quality", "quality", "kept")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def document_shards(spark: SparkSession, input_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, by language, source and length."""
    docs = read_table(spark, input_dir)
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_documents(docs, ["lang", "source", "n_chars"], shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def production_mix(docs: DataFrame) -> MixResult:
    """Mix sources to 150% of the total word count, with cyclic weights 3, 1, 2 and max 2 epochs."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RECIPE)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document."""
    mixed_df = production_mix(read_table(spark, input_dir)).documents
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_licenses(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's detected licences, best match and most restrictive terms."""
    scanned_df = scan_licenses(read_table(spark, input_dir), threshold=threshold)
    licenses = F.array_join("licenses", ",").alias("licenses")
    return scanned_df.select(
        "doc_id", licenses, "license", "license_dice", "license_terms"
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return PII counts and span offsets for each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, input_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Group documents with at least 80% word shingle overlap and mark the first of each as kept."""
    grouped_df = group_near_duplicates(
        read_table(spark, input_dir), MinMaxHashing(shingle_words)
    )
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("kept"))
    return grouped_df.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, using source and language as the site hierarchy."""
    docs = read_table(spark, input_dir)
    model = fit_quality_model(docs, read_table(spark, input_dir, "labels"))
    scored_df = score_quality(docs, model, [F.col("source"), F.col("lang")])
    return scored_df.select("doc_id", *_QUALITY_COLUMNS)


def page_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each web page's quality from its visible text and from its URL's host and path."""
    model = fit_quality_model(
        read_table(spark, input_dir), read_table(spark, input_dir, "labels")
    )
    text = F.regexp_replace(
        "html", r"(?is)<(script|style|head|nav)\b.*?(?:</\1>|\z)", ""
    )
    text = F.regexp_replace(text, r"(?i)<(?:p|br|div|li|h[1-6])\b[^<>]*+>", "\n")
    pages_df = read_table(spark, input_dir, "pages")
    pages_df = pages_df.withColumn("text", F.regexp_replace(text, "<[^<>]*+>", " "))
    host, path = url_levels()
    scored_df = score_quality(pages_df, model, [host, path])
    return scored_df.select(
        "page_id", host.alias("host"), path.alias("path"), *_QUALITY_COLUMNS
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on all but a 25% holdout set."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, input_dir).withColumn("held_out", is_held_out)
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def edit_distance_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents within 10% character edit distance and mark the first of each as kept."""
    grouped_df = group_by_edit_distance(read_table(spark, input_dir))
    return grouped_df.select("doc_id", "component_id", "kept")


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return hashes of the token ids and decoded text."""
    bpe = ByteLevelBpe(folder=tokenizer_dir)
    encoded_df = encode_texts(
        read_table(spark, input_dir).select("doc_id", "text"), bpe
    )
    vocab_ids = F.sequence(F.lit(0), F.lit(bpe.tokenizer.get_vocab_size() - 1))
    hex_lookup = (
        spark.range(1).select(F.transform(vocab_ids, _to_little_endian_hex)).scalar()
    )
    decoded_df = decode_ids(encoded_df, bpe).withColumn("spellings", hex_lookup)
    packed_ids = F.unhex(
        F.array_join(
            F.transform("token_ids", lambda token_id: F.col("spellings")[token_id]), ""
        )
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(packed_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _to_little_endian_hex(number: Column) -> Column:
    byte0, byte1, byte2, byte3 = (
        F.shiftright(number, 8 * n).bitwiseAND(255) for n in range(4)
    )
    return F.lpad(
        F.hex(((byte0.cast("bigint") * 256 + byte1) * 256 + byte2) * 256 + byte3),
        8,
        "0",
    )
