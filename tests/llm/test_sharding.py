"""Tests for k-d tree sharding: size balance, split geometry and slot assignment."""

import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_only_adds_columns, records
from tradeloom.llm.queries import document_shards, read_table
from tradeloom.llm.sharding import shard_documents, write_shards


def group_by_shard(sharded_rows):
    shards = defaultdict(list)
    for row in sharded_rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == [*range(len(shard_rows))]
    return shards


def test_sample_shards_are_balanced_within_one_document(spark, data_dir):
    texts = {
        r["doc_id"]: r["text"].encode()
        for r in records(read_table(spark, data_dir("sf0.01")))
    }
    actual = records(document_shards(spark, data_dir("sf0.01")))
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in actual) == [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    shards = group_by_shard(actual)
    assert sorted(shards) == [*range(40)]
    target_size = sum(r["size"] for r in actual) / 40
    max_doc_size = max(r["size"] for r in actual)
    assert all(
        abs(sum(r["size"] for r in shard_rows) - target_size) < max_doc_size
        for shard_rows in shards.values()
    )


def test_grid_is_split_on_widest_dimension_into_squares_of_target_size(spark, tmp_path):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id",
        "id % 16 AS x",
        "date_add('2026-01-01', int(id DIV 16)) AS y",
        "'four' AS text",
    )
    sharded_df = shard_documents(grid_df, ["x", "y"], target_bytes=64 * 20)
    shards = group_by_shard(records(sharded_df))
    for shard_rows in shards.values():
        assert [
            len({row[axis] for row in shard_rows}) for axis in ("x", "y", "doc_id")
        ] == [8, 8, 64]

    write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(4):
        part_files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("part-*"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == [*range(64)]


def test_duplicate_rows_are_distributed_evenly_across_odd_shard_count(spark):
    duplicates_df = spark.range(30_000).selectExpr(
        "7L AS doc_id", "'same' AS text", "double('NaN') AS x"
    )
    counts_df = (
        shard_documents(duplicates_df, ["x"], shards=3)
        .groupBy("shard")
        .agg(F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"))
    )
    assert all(
        abs(r["slots"] - 10_000) < 5 and r["last"] == r["slots"] - 1
        for r in records(counts_df)
    )


def test_edge_case_shard_assignment_is_independent_of_row_order(odd_docs):
    original, repartitioned = (
        records(shard_documents(docs, ["lang", "source", "n_chars"], shards=2))
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert_only_adds_columns(original, odd_docs, ["size", "shard", "slot"])
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 16 for row in original
    )
    assert sorted(group_by_shard(original)) == [0, 1]
    assert {(r["shard"], r["slot"]): r for r in original} == {
        (r["shard"], r["slot"]): r for r in repartitioned
    }


def test_empty_input_returns_no_shards(no_docs):
    assert records(shard_documents(no_docs, ["lang"], target_bytes=100)) == []


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}])
def test_requires_exactly_one_of_shards_or_target_bytes(no_docs, sizes):
    with pytest.raises(ValueError, match="either"):
        shard_documents(no_docs, ["lang"], **sizes)
