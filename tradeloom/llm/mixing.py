"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded random order and split into blocks of words.
The budget determines the number of block slots in the mix. A source with k slots has the quotient
target / (2k + 1) for its next one, and slots go to the highest quotients. Consecutive slots form a
shard, so every shard has integer quotas close to the weights. Blocks are then sampled to fill the
slots. Sources of any size are distributed across all tasks and never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.functions.columns import column
from tradeloom.llm.rows import AddressedTable, quotient, with_prefix_sum
from tradeloom.llm.scratch import ScratchStorage, persist_in_scope, temporary_tables
from tradeloom.llm.text import WORD_PATTERN, clean_text_column, word_count
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.reshape import literal_table


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget, block size and shard size for a mix.

    The sources share `budget` times the total word count, and each is read for at most `max_epochs`
    epochs. A block has `block_words` words, and a shard has `shard_blocks` blocks.
    """

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 256
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and counts must be at least 1"
            )


@dataclass(frozen=True)
class MixResult:
    """The output DataFrames of `mix_sources`.

    - `documents`: every input row, with its `size` in words, its `source_size`, its source's
      `target`, and the number of words sampled from it across all epochs (`taken`).
    - `spans`: an input row for each span of its words in the mix, with `shard`, `epoch`,
      `first_word` (zero-based) and `n_words`. Use `span_text` to extract the text.
    - `whole_documents`: the unchanged input rows, once for each epoch that samples at least half
      of their words.
    - `quotas`: the number of `blocks` and `words` per `shard` and `source`.
    """

    documents: DataFrame
    spans: DataFrame
    whole_documents: DataFrame
    quotas: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixResult:
    """Mix documents by `weights`, a mapping or a DataFrame with `source` and `weight` columns.

    Each target is capped at the words its source can supply in `max_epochs` epochs, and the excess
    is redistributed by weight. A source's sampled word count is within about half a block of its
    target.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Null or blank texts have no words and are never sampled. Long texts span multiple blocks.
    Duplicate rows and rows with null ids count as separate documents, and tied quotients go to the
    source that sorts first. The result is deterministic for a given seed, regardless of row order.
    Empty input produces empty DataFrames.
    """
    spark = docs.sparkSession
    addressed_docs = AddressedTable(docs)
    if isinstance(weights, Mapping):
        schema = StructType.fromDDL("source string, weight double")
        weights = literal_table(spark, list(weights.items()), schema)
    text = clean_text_column(text_column)
    with temporary_tables(spark) as scratch:
        doc_sizes = addressed_docs.select(
            pool=_null_safe_source_key(column(source_column)),
            size=word_count(text),
            lot=F.xxhash64(F.lit(config.seed), column(id_column), column(text_column)),
        )
        doc_sizes = scratch.store(doc_sizes)
        targets, budget = _compute_source_targets(doc_sizes, weights, config, scratch)
        doc_sizes = join_lookups(
            doc_sizes, Lookup(targets, ["pool"], grows=True), is_scan=True
        )
        sort_keys = ["lot", "address"]
        doc_offsets = with_prefix_sum(
            doc_sizes, "start", F.col("size"), sort_keys, scratch, group=["pool"]
        )
        doc_offsets = persist_in_scope(doc_offsets.drop("lot"))
        slots = persist_in_scope(
            _allocate_block_slots(doc_offsets, budget, config, scratch)
        )

    spans = _compute_spans(doc_offsets, _sample_blocks(slots, config), config)
    sampled_words = spans.groupBy("address").agg(F.sum("n_words").alias("taken"))
    doc_stats = doc_offsets.select("address", "size", "source_size", "target")
    words_per_epoch = spans.groupBy("address", "size", "epoch").agg(
        F.sum("n_words").alias("taken")
    )
    quotas = slots.groupBy("shard", F.col("pool.source").alias("source"))
    return MixResult(
        documents=addressed_docs.annotate(
            doc_stats.join(sampled_words, "address", "left").fillna({"taken": 0})
        ),
        spans=addressed_docs.annotate(spans.drop("size")),
        whole_documents=addressed_docs.annotate(
            words_per_epoch.filter("2 * taken >= size").select("address")
        ),
        quotas=quotas.agg(F.count("*").alias("blocks"), F.sum("words").alias("words")),
    )


def span_text(text_column: str = "text") -> Column:
    """Return the words of a `MixResult.spans` row, joined by single spaces."""
    words = F.regexp_extract_all(clean_text_column(text_column), F.lit(WORD_PATTERN), 0)
    start = F.col("first_word").cast("int") + 1
    length = F.col("n_words").cast("int")
    return F.array_join(F.slice(words, start, length), " ")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    with temporary_tables(docs.sparkSession) as scratch:
        sources = docs.select(
            column(source_column).cast("string").alias("source")
        ).distinct()
        sort_keys = [F.asc_nulls_last("source")]
        ranked = with_prefix_sum(
            scratch.store(sources), "rank", F.lit(1), sort_keys, scratch
        )
        weight = F.lit([float(value) for value in cycle])[F.col("rank") % len(cycle)]
        return persist_in_scope(ranked.select("source", weight.alias("weight")))


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.cast("string").alias("source"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig, scratch: ScratchStorage
) -> tuple[DataFrame, float]:
    """Return the target word count per source and the total budget in words.

    Uses water-filling: the words per unit of weight are raised until no excess remains.
    """
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    by_source = valid_weights.groupBy(
        _null_safe_source_key(F.col("source")).alias("pool")
    )
    weights = by_source.agg(F.max(weight).alias("weight"))
    sources = doc_sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = scratch.store(sources.join(weights, "pool", "left").fillna({"weight": 0}))

    capacity = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        sum_columns = [
            F.col("source_size"),
            F.when(is_capped, capacity),
            F.when(~is_capped, weight),
        ]
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*map(F.sum, sum_columns)).first()
        )
        budget = total_words * config.budget
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = F.least(capacity.cast("double"), weight * words_per_weight).alias(
                "target"
            )
            return sources.select("pool", "source_size", target), budget
        words_per_weight = (budget - capped_words) / uncapped_weight


def _explode_blocks(doc_offsets: DataFrame, config: MixConfig) -> DataFrame:
    """Explode each document into one row per source block that it overlaps."""
    first_block = quotient(F.col("start"), config.block_words)
    last_block = quotient(F.col("start") + F.col("size") - 1, config.block_words)
    return doc_offsets.filter("size > 0").withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )


def _allocate_block_slots(
    doc_offsets: DataFrame, budget: float, config: MixConfig, scratch: ScratchStorage
) -> DataFrame:
    """Allocate slots by descending quotient until the budget is spent, and assign them to shards.

    Each source has one candidate per block and epoch. Quotients use word counts instead of slot
    counts, which is equivalent for full blocks and weights an epoch's final partial block fairly.
    """
    block_start = F.col("turn") * config.block_words
    doc_blocks = _explode_blocks(
        doc_offsets.filter("target > 0"), config
    ).withColumnRenamed("block", "turn")
    candidates = doc_blocks.filter(block_start >= F.col("start")).select(
        "pool",
        "source_size",
        "target",
        "turn",
        F.least(F.lit(config.block_words), F.col("source_size") - block_start).alias(
            "words"
        ),
        F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1))).alias("epoch"),
    )
    allocated_words = F.col("epoch") * F.col("source_size") + block_start
    candidates = candidates.withColumn(
        "quotient", F.col("target") / (2 * allocated_words + F.col("words"))
    ).drop("target")
    sort_keys = [F.desc("quotient"), "pool", "epoch", "turn"]
    ranked = with_prefix_sum(candidates, "spent", F.col("words"), sort_keys, scratch)
    shard = quotient(F.col("spent"), config.block_words * config.shard_blocks).alias(
        "shard"
    )
    slots = ranked.filter(F.col("spent") + F.col("words") / 2 <= budget)
    return slots.select("pool", "source_size", "epoch", "turn", "words", shard)


def _sample_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Fill each epoch's slots with consecutive source blocks, wrapping around from a seeded offset.

    Documents are already in random order, so consecutive blocks form an unbiased sample that splits
    few documents.
    """
    num_full_blocks = quotient(F.col("source_size"), config.block_words)
    start_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "pool", "epoch"), num_full_blocks
    )
    slot_index = F.col("turn")
    block = F.when(
        slot_index < num_full_blocks, (start_block + slot_index) % num_full_blocks
    ).otherwise(slot_index)
    return slots.select("pool", block.alias("block"), "epoch", "shard")


def _compute_spans(
    doc_offsets: DataFrame, sampled_blocks: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the span of words that each sampled block covers in each of its documents."""
    offset = F.col("block") * config.block_words - F.col("start")
    first_word = F.greatest(offset, F.lit(0))
    n_words = F.least(offset + config.block_words, F.col("size")) - first_word
    doc_blocks = _explode_blocks(doc_offsets, config).join(
        sampled_blocks, ["pool", "block"]
    )
    span_columns = [first_word.alias("first_word"), n_words.alias("n_words")]
    return doc_blocks.select("address", "size", "shard", "epoch", *span_columns)
