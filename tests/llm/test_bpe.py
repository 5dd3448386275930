"""Test BPE encoding via the word lookup table against the reference tokenizer on full texts."""

import hashlib
import os
import pickle
import random
import re
import struct
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tests.llm.corpus import assert_only_adds_columns, prose, records
from tests.support import get_physical_plan
from tradeloom.llm.bpe import ByteLevelBpe, decode_ids, encode_texts
from tradeloom.llm.queries import read_table, token_digests
from tradeloom.session import create_isolated_session

# Whitespace variants, marks, digits, contractions and recently added Unicode letters.
FRAGMENTS = [
    *"  \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\x00",
    *map(chr, [0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x202F, 0x3000, 0xFEFF]),
    *"aZéß中あ😀½Ⅷ7.,!'’_\\",
    *map(chr, [0x301, 0x663, 0xFFFD, 0x870, 0x1E4F1, 0x31350, 0xE0080]),
    *[
        "'s",
        "'S",
        "'ll",
        "n't",
        " the",
        "ing",
        "2026",
        "<|endoftext|>",
        "<|endoftext",
        "\n\n",
    ],
]


class CountingTokenizer:
    """Test spy that deserializes to a tokenizer that counts `encode` calls in an accumulator."""

    def __init__(self, tokenizer, call_count):
        # Broadcast values are reused across tasks, but an accumulator must be unpickled per task.
        pickled_accumulator = pickle.dumps(call_count)

        def encode(word, **kwargs):
            pickle.loads(pickled_accumulator).add(1)
            return tokenizer.encode(word, **kwargs)

        self.shipped = cloudpickle.dumps(SimpleNamespace(encode=encode))

    def __reduce__(self):
        return pickle.loads, (self.shipped,)


@pytest.fixture(scope="module")
def bpe():
    return ByteLevelBpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def assert_matches_reference_tokenizer(reference_tokenizer, bpe, docs):
    encoded_df = encode_texts(docs.withColumn("original", docs["text"]), bpe)
    rows = records(decode_ids(encoded_df, bpe))
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row["token_ids"]
            == reference_tokenizer.encode(
                row["original"] or "", add_special_tokens=False
            ).ids
        )
        assert row["text"] == (row["original"] or "")


def test_edge_case_texts_match_reference_across_batches(spark, documents, library, bpe):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
    (path,) = documents(
        [*enumerate([*texts, "a" * 50_000, " " * 50_000 + "x"])]
    ).inputFiles()
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    )
    assert_matches_reference_tokenizer(
        library, bpe, session.read.parquet(path).repartition(3)
    )


def test_handles_edge_case_rows(odd_docs, library, bpe):
    assert_matches_reference_tokenizer(library, bpe, odd_docs)
    assert_only_adds_columns(
        records(encode_texts(odd_docs, bpe)), odd_docs.drop("text"), ["token_ids"]
    )


def test_handles_empty_texts_and_empty_input(table, bpe):
    assert (
        records(encode_texts(table("text string", [None, ""]), bpe))
        == [{"token_ids": []}] * 2
    )
    assert records(decode_ids(encode_texts(table("text string", []), bpe), bpe)) == []


def test_each_distinct_word_is_encoded_once_and_texts_are_not_shuffled(
    spark, documents
):
    texts = [f" {prose(n % 40, 50)}" for n in range(200)]
    bpe = ByteLevelBpe()
    call_count = spark.sparkContext.accumulator(0)
    bpe.tokenizer = CountingTokenizer(bpe.tokenizer, call_count)
    # Use a tiny batch size so each word table partition receives its lists in many Arrow batches.
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    (path,) = documents([*enumerate(texts)]).inputFiles()
    encoded_df = encode_texts(session.read.parquet(path).repartition(6), bpe)
    assert len(records(encoded_df)) == 200
    assert call_count.value == len({word for text in texts for word in text.split()})
    assert not re.search(r"Exchange\nInput .*numbers", get_physical_plan(encoded_df))


def test_decoding_arbitrary_ids_matches_reference(table, library, bpe):
    rng = random.Random(5)
    id_lists = [
        [rng.randrange(n) for _ in range(12)] for n in (256, 50257) for _ in range(300)
    ]
    ids_df = table("token_ids array<int>", [*id_lists, [], [50256, 60000]])
    for row in records(decode_ids(ids_df, bpe)):
        assert row["text"] == library.decode(
            row["token_ids"], skip_special_tokens=False
        )
    edge_case_rows = records(
        decode_ids(table("token_ids array<int>", [None, [None, -1, 64]]), bpe)
    )
    assert [row["text"] for row in edge_case_rows] == [None, "a"]


def test_sample_digests_match_reference(spark, sample, library):
    digests_by_id = {
        row.pop("doc_id"): row for row in records(token_digests(spark, sample))
    }
    for doc in records(read_table(spark, sample)):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        assert digests_by_id.pop(doc["doc_id"]) == {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
    assert not digests_by_id


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        ByteLevelBpe("word_bpe_49k.json")
