"""Byte-level BPE tokenization that deduplicates words so each is encoded only once.

1. Spark pre-tokenizes the texts into words. Each block of documents is dictionary-encoded, turning
   its texts into lists of word indices. These are stored bucketed by block and never shuffled.
2. The block dictionaries are hash-partitioned by word, so all occurrences of a word land in one
   partition, where it is tokenized once. Even the most frequent word appears only once per block,
   and a task streams its partition's word lists, holding only the distinct words in memory.
3. The token ids are shuffled back to their source blocks and joined to the texts by position.

Words are shuffled as one list per block and partition, several times smaller than one row per word.
Decoding looks up each id in the vocabulary, whose size is bounded by the tokenizer file.
"""

import json
import os
from collections.abc import Iterator
from functools import cache, partial, reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tradeloom.functions.columns import column
from tradeloom.llm.rows import AliasedColumns
from tradeloom.llm.scratch import ScratchStorage
from tradeloom.llm.text import clean_text_column
from tradeloom.operators.sizing import get_shuffle_partitions

# The byte-level pre-tokenizer regex, and a coarser one that splits at a subset of its boundaries.
WORD_PATTERN = (
    r"(?U)'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
COARSE_PATTERN = r"(?U) ?\S+|\s+(?!\S)|\s+"

# Bytes that map to themselves in the vocabulary. The rest map, in order, to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Delimiter for packed word lists. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

_ENCODED_WORDS_SCHEMA = "block bigint, part int, numbers array<int>, words binary"
_WORD_TOKENS_SCHEMA = "block bigint, part int, ids array<int>, lengths array<int>"


class ByteLevelBpe:
    """A byte-level BPE loaded from a `tokenizers` JSON file, by default in `TOKENIZER_DIR`."""

    def __init__(self, name: str = "byte_bpe_50k.json", folder: str | None = None):
        config_json = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_boundary_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_boundary_flags
        ):
            raise ValueError(
                f"{name} is not a byte-level BPE that takes its text as it is"
            )
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special_tokens = [token["content"] for token in added_tokens]

    def words(self, text: Column) -> Column:
        """Pre-tokenize a text into words, such that no token spans a word boundary."""
        if not self.special_tokens:
            return _pre_tokenize(text)
        special_pattern = "|".join(rf"\Q{token}\E" for token in self.special_tokens)
        segments = F.transform(
            F.split(text, f"(?={special_pattern})|(?<={special_pattern})"),
            lambda segment: F.when(
                segment.isin(self.special_tokens), F.array(segment)
            ).otherwise(_pre_tokenize(segment)),
        )
        has_special = reduce(or_, map(text.contains, self.special_tokens))
        return F.when(has_special, F.flatten(segments)).otherwise(_pre_tokenize(text))

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a dense 0-based `id` and its `piece` (raw bytes as Latin-1)."""
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        vocabulary = self.tokenizer.get_vocab()
        pieces = [""] * (max(vocabulary.values()) + 1)
        for token, index in vocabulary.items():
            pieces[index] = token.translate(byte_decoder)
        for token in self.special_tokens:
            pieces[vocabulary[token]] = token.encode().decode("latin-1")
        return spark.createDataFrame(
            pa.table({"id": range(len(pieces)), "piece": pieces})
        )


def _pre_tokenize(text: Column) -> Column:
    """Split a text with the tokenizer's regex, falling back to whitespace for unknown characters.

    A code point that is unassigned in the JVM's Unicode tables may be a letter to the tokenizer.
    Texts containing one are split only on whitespace, and the tokenizer splits them further.
    """
    coarse, fine = (
        F.regexp_extract_all(text, F.lit(p), 0) for p in (COARSE_PATTERN, WORD_PATTERN)
    )
    return F.when(text.rlike(r"\p{Cn}"), coarse).otherwise(fine)


def encode_texts(
    docs: DataFrame,
    bpe: ByteLevelBpe,
    *,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Replace the text column with its token ids, without adding special tokens.

    Special tokens already in the text are encoded to their ids. Null or empty text yields no ids,
    and no truncation or padding is applied. All rows and other columns are preserved, regardless
    of document ids or duplicates. Empty input returns no rows.

    Words are hashed into one partition per shuffle partition, and each partition's distinct words
    must fit in a task's memory.
    """
    spark = docs.sparkSession
    parts = get_shuffle_partitions(docs)
    passthrough = AliasedColumns(docs, without=[text_column, ids_column])
    words_df = docs.select(
        *passthrough.hidden(), clean_text_column(text_column).alias("text")
    )
    words_df = words_df.select(
        *passthrough.names, bpe.words(F.col("text")).alias("words")
    )
    fields = words_df.drop("words").schema.fields

    schema = StructType(
        [*fields, *StructType.fromDDL(_ENCODED_WORDS_SCHEMA)]
    ).toNullable()
    indexed_df = words_df.mapInArrow(partial(_dictionary_encode_words, parts), schema)
    indexed_df = ScratchStorage(spark).store_bucketed(indexed_df, "block", parts)
    word_tokens_df = _tokenize_words(indexed_df.filter("part IS NOT NULL"), bpe)

    schema = StructType([*fields, *StructType.fromDDL("ids array<int>")]).toNullable()
    cogrouped = (
        indexed_df.drop("words")
        .groupBy("block")
        .cogroup(word_tokens_df.groupBy("block"))
    )
    encoded_df = cogrouped.applyInArrow(_gather_token_ids, schema)
    return encoded_df.select(*passthrough.restored(), F.col("ids").alias(ids_column))


def decode_ids(
    docs: DataFrame,
    bpe: ByteLevelBpe,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into a text column, including special tokens.

    Every task receives the vocabulary as an array indexed by id, so tokens are looked up in place
    without regrouping. Null, negative and unknown ids are skipped, invalid UTF-8 is replaced with
    U+FFFD, and a null array decodes to null.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("id", "piece")))["piece"]
    vocabulary = bpe.pieces(docs.sparkSession).agg(sorted_pieces).scalar()
    passthrough = AliasedColumns(docs, without=[text_column])
    df = docs.select(
        *passthrough.hidden(),
        column(ids_column).alias("ids"),
        vocabulary.alias("pieces"),
    )
    latin1_text = F.array_join(
        F.transform("ids", lambda token_id: F.get("pieces", token_id)), ""
    )
    df = df.withColumn("text", F.encode(latin1_text, "ISO-8859-1").cast("string"))
    return df.select(
        *passthrough.restored(), F.make_valid_utf8("text").alias(text_column)
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _concat_word_tokens(ids: pa.ListArray, word_counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive words' token ids, taking `word_counts[i]` words for row `i`."""
    offsets = ids.offsets.to_numpy()[np.append(0, np.cumsum(word_counts))]
    return pa.ListArray.from_arrays(offsets, ids.values)


def _dictionary_encode_words(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch as a block: an index row per text and a dictionary row per partition."""
    for batch_index, batch in enumerate(batches):
        dict_array = batch["words"].flatten().dictionary_encode()
        texts = pa.table(batch.drop_columns("words"))
        texts = dict(zip(texts.column_names, texts.columns))
        texts["numbers"] = _to_list_array(
            dict_array.indices, _list_lengths(batch["words"])
        )

        words = dict_array.dictionary.cast(pa.binary())
        hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(False))
        part_ids = (
            np.fromiter(hashes, np.uint64, len(words)) % np.uint64(parts)
        ).astype(np.int32)
        sort_keys = pa.table({"part": part_ids, "word": words})
        order = pc.sort_indices(
            sort_keys, [("part", "ascending"), ("word", "ascending")]
        )
        distinct_parts, word_counts = np.unique(part_ids, return_counts=True)
        dictionary = {
            "part": distinct_parts,
            "numbers": _to_list_array(order.cast(pa.int32()), word_counts),
            "words": pc.binary_join(
                _to_list_array(words.take(order), word_counts), _SEPARATOR
            ),
        }

        table = pa.concat_tables(
            [pa.table(texts), pa.table(dictionary)], promote_options="default"
        )
        block = np.full(
            table.num_rows, TaskContext.get().partitionId() << 32 | batch_index
        )
        table = table.append_column("block", pa.array(block))
        yield from table.select(
            [*batch.schema.names[:-1], "block", *dictionary]
        ).to_batches()


def _tokenize_words(dictionary_df: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Tokenize each word list, returning its concatenated ids and the token count per word."""
    tokenizer = dictionary_df.sparkSession.sparkContext.broadcast(bpe.tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = partial(tokenizer.value.encode, add_special_tokens=False)
        encode_word = cache(lambda word: encode(word.decode()).ids)
        for batch in batches:
            words = pc.split_pattern(batch["words"], _SEPARATOR)
            dict_array, word_counts = (
                words.flatten().dictionary_encode(),
                _list_lengths(words),
            )
            ids_by_word = [
                encode_word(word) for word in dict_array.dictionary.to_numpy(False)
            ]
            ids = pa.array(ids_by_word, pa.list_(pa.int32())).take(dict_array.indices)
            result = batch.drop_columns("words").append_column(
                "ids", _concat_word_tokens(ids, word_counts)
            )
            yield result.append_column(
                "lengths", _to_list_array(_list_lengths(ids), word_counts)
            )

    return (
        dictionary_df.select("block", "part", "words")
        .groupBy("part")
        .applyInArrow(tokenize_partition, _WORD_TOKENS_SCHEMA)
    )


def _gather_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Replace each word index in a block's texts with that word's token ids from `answers`."""
    is_text = pc.is_null(block["part"])
    texts = block.filter(is_text)
    dictionary = block.filter(pc.invert(is_text)).sort_by("part")
    answers = answers.sort_by("part")
    ids = _to_list_array(
        _flatten_lists(answers["ids"]), _flatten_lists(answers["lengths"]).to_numpy()
    )
    ids_by_index = ids.take(
        np.argsort(_flatten_lists(dictionary["numbers"]).to_numpy())
    )
    ids = _concat_word_tokens(
        ids_by_index.take(_flatten_lists(texts["numbers"])),
        _list_lengths(texts["numbers"]),
    )
    return texts.append_column("ids", ids).drop_columns(["block", "part", "numbers"])
