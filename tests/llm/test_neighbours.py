"""Tests for nearest-neighbour search, checked against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpus import records
from tests.support import rows
from tradeloom.llm.neighbours import (
    BlockIndex,
    CollisionCountingConfig,
    nearest_neighbours,
)
from tradeloom.llm.queries import embedding_neighbours, read_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_recall(actual, vectors, query_ids):
    embeddings = {row["vec_id"]: row["embedding"] for row in records(vectors)}
    ids = np.array([*embeddings])
    unit_vectors = np.array([*embeddings.values()])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    assert [row[:2] for row in actual] == [
        (key, rank) for key in query_ids for rank in range(1, 6)
    ]
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        del cosines[query_id]
        neighbours = [
            (vec_id, score) for key, _, vec_id, score in actual if key == query_id
        ]
        assert neighbours == sorted(neighbours, key=lambda pair: -pair[1])
        assert all(
            score == pytest.approx(cosines[vec_id], abs=1e-12)
            for vec_id, score in neighbours
        )
        hits += len(dict(neighbours).keys() & sorted(cosines, key=cosines.get)[-5:])
    assert hits / len(actual) >= 0.95


def test_sample_recall(spark, data_dir):
    actual = rows(embedding_neighbours(spark, data_dir("sf0.1")))
    assert_recall(
        actual, read_table(spark, data_dir("sf0.1"), "embeddings"), range(0, 2000, 50)
    )


def test_recall_over_many_blocks_and_batches(spark, data_dir):
    vectors = read_table(spark, data_dir("sf0.01"), "embeddings")
    config = CollisionCountingConfig(block_rows=60, batch_queries=7)
    actual = rows(nearest_neighbours(vectors, vectors.filter("vec_id < 30"), 5, config))
    assert_recall(actual, vectors, range(30))


def test_result_is_independent_of_batch_size_and_input_precision(spark, data_dir):
    float_df = read_table(spark, data_dir("sf0.01"), "embeddings")
    float_df = float_df.withColumn(
        "embedding", float_df["embedding"].cast("array<float>")
    )
    double_df = float_df.withColumn(
        "embedding", float_df["embedding"].cast("array<double>")
    )
    small_batch_config = CollisionCountingConfig(batch_queries=7)
    assert rows(nearest_neighbours(float_df, float_df.filter("vec_id < 30"))) == rows(
        nearest_neighbours(
            double_df, double_df.filter("vec_id < 30"), 5, small_batch_config
        )
    )


def test_batch_count_grows_only_for_memory_limit_or_idle_cores():
    batches = CollisionCountingConfig().batches
    assert (
        batches(queries=0, blocks=1, cores=8)
        == batches(queries=200, blocks=1, cores=8)
        == 1
    )
    assert batches(queries=5000, blocks=2, cores=8) == 4
    assert batches(queries=20_000, blocks=62, cores=8) == 2


def test_search_verifies_only_candidates_in_query_cluster():
    class SpyArray(np.ndarray):
        verified = 0

        def take(self, indices, axis):
            SpyArray.verified += len(indices)
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 32)), 20, axis=0) + rng.normal(
        0, 0.2, (2000, 32)
    )
    index = BlockIndex(np.arange(2000), vectors, CollisionCountingConfig())
    index._vectors = vectors.view(SpyArray)
    ids, _ = index.search(0, vectors[0], 5)
    assert set(ids) < set(range(1, 20))
    assert 5 <= SpyArray.verified < 40


def test_handles_invalid_vectors_ties_and_fewer_than_k_neighbours(table):
    valid = [
        (0, [1, 0]),
        (9, [2, 2]),
        (3, [1, 1]),
        (3, [1, 1]),
        (3, [-1, 1]),
        (4, [-1e300, 0]),
    ]
    invalid = [(10, None), (11, []), (12, [0, 0]), (13, [1, None]), (14, [1, math.nan])]
    invalid += [(15, [math.inf, 1]), (None, [1, 0]), (16, [1, 0, 0])]
    vectors = table(VECTOR_SCHEMA, valid + invalid).selectExpr(
        "*", "1 AS id", "2 AS score", "3 AS block"
    )
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    cos_45 = pytest.approx(math.sqrt(0.5))
    assert rows(result_df) == [(0, 1, 3, cos_45), (0, 2, 9, cos_45), (0, 3, 4, -1)]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(table):
    vectors = table(VECTOR_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(300)])
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, CollisionCountingConfig(block_rows=50)
    )
    assert [row[2] for row in rows(result_df)] == [0, 2, 3]


def test_empty_input_returns_no_neighbours(table):
    empty_df = table(VECTOR_SCHEMA, [])
    one_row_df = table(VECTOR_SCHEMA, [(1, [1.0])])
    assert (
        rows(nearest_neighbours(empty_df, one_row_df))
        == rows(nearest_neighbours(one_row_df, empty_df))
        == []
    )
