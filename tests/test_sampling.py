"""Tests for exact-size sampling: sample size, uniformity and independence from partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import rows, run_sql
from tradeloom.errors import VerificationError
from tradeloom.jobs.encoding import BATCH_SPLIT, STREAM_SPLIT, split_batch_stream
from tradeloom.jobs.profiling import sample_trades
from tradeloom.operators import sampling
from tradeloom.operators.sampling import exact_sample_predicate, sample_rows
from tradeloom.schemas import CLEANED_FACT, TRADES
from tradeloom.sources.files import read_csv
from tradeloom.sources.inputs import InputTables


def split_by_key(df, key, fraction, seed):
    is_sampled = exact_sample_predicate(df, key, fraction, seed)
    return df.filter(is_sampled), df.filter(~is_sampled)


@pytest.mark.parametrize(
    ("keys", "drawn"), [(0, 0), (19, 0), (20, 1), (70, 3), (10_019, 500)]
)
def test_split_is_exact_and_keeps_duplicate_keys_together(spark, keys, drawn):
    df = spark.range(keys).union(spark.range(keys // 2))
    stream_rows, batch_rows = map(rows, split_by_key(df, "id", 0.05, seed=42))
    assert len(set(stream_rows)) == drawn
    assert not set(stream_rows) & set(batch_rows)
    assert sorted(stream_rows + batch_rows) == rows(df)


def test_multi_pass_split_matches_sorting_by_hash(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PREFIX_BITS", 2)
    df = spark.range(-2000, 3000)
    expected_df = df.orderBy(F.xxhash64(F.lit(9).cast("bigint"), "id")).limit(250)
    assert rows(split_by_key(df.repartition(7), "id", 0.05, seed=9)[0]) == rows(
        expected_df
    )


def test_split_is_uniform_and_varies_with_seed(spark):
    first, second = (
        rows(split_by_key(spark.range(40_000), "id", 0.05, seed)[0]) for seed in (1, 2)
    )
    assert all(
        150 < count < 250 for count in Counter(key // 4000 for (key,) in first).values()
    )
    assert len(set(first) & set(second)) < 160


def test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_by_key(spark.range(3), "id", 5, seed=1)


def test_sample_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(5000).withColumn("twice", F.col("id") * 2)
    input_dfs = (df, df.repartition(13), df.orderBy(F.desc("id")).coalesce(1))
    first, *others = (
        rows(sample_rows(input_df, "id", 10, seed=42)) for input_df in input_dfs
    )
    assert len(set(first)) == 10
    assert others == [first, first]


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    skewed_df = spark.range(30_000).select(F.least("id", F.lit(20_000)).alias("id"))
    sample_counts = Counter(rows(sample_rows(skewed_df, "id", 600, seed=3)))
    assert sum(sample_counts.values()) == 600
    assert 160 < sample_counts.pop((20_000,)) < 240
    assert set(sample_counts.values()) == {1}


@pytest.mark.parametrize("keys", [[], [1, 1, 1, 2]])
def test_returns_all_rows_when_input_is_smaller_than_sample_size(table, keys):
    assert rows(sample_rows(table("id int", keys), "id", 10, seed=42)) == [*zip(keys)]


def test_sample_job_exports_the_rows_it_returns(spark, awkward, warehouse):
    sampled_rows = rows(sample_trades(spark, awkward, warehouse.root, size=25, seed=5))
    assert len(sampled_rows) == 25
    assert Counter(sampled_rows) <= Counter(rows(InputTables(spark, awkward).trades))
    assert (
        rows(read_csv(spark, warehouse.csv_path("trade_sample"), TRADES))
        == sampled_rows
    )


@pytest.mark.parametrize(
    ("sides", "complaint"),
    [
        (
            lambda fact_df, is_sampled, _: [fact_df.filter(is_sampled), fact_df],
            "20 trades are on both sides",
        ),
        (
            lambda fact_df, is_sampled, _: [
                fact_df.limit(0),
                fact_df.filter(~is_sampled),
            ],
            "rows instead of 609",
        ),
    ],
    ids=["overlap", "loss"],
)
def test_invalid_split_fails_verification(
    spark, awkward, monkeypatch, sides, complaint
):
    monkeypatch.setattr("tradeloom.jobs.encoding.store_sides", sides)
    with pytest.raises(VerificationError, match=complaint):
        split_batch_stream(spark, awkward)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_split_job_writes_both_splits_and_statistics(spark, request, inputs, warehouse):
    input_dir = request.getfixturevalue(inputs)
    assignments = rows(split_batch_stream(spark, input_dir, warehouse.root))
    key_counts = rows(
        run_sql("SELECT transaction_id, count(*) FROM trades GROUP BY 1", input_dir)
    )
    assert [row[:2] for row in assignments] == key_counts

    stream_counts = {
        key: count for key, count, split in assignments if split == "stream"
    }
    assert len(stream_counts) == len(key_counts) // 20
    assert (
        Counter(row[0] for row in rows(warehouse.read(STREAM_SPLIT))) == stream_counts
    )
    assert warehouse.read(BATCH_SPLIT).columns == CLEANED_FACT.names
    stats_df = read_csv(spark, warehouse.csv_path("stream_stats"), infer_types=True)
    id_stats = stats_df.filter("column_name = 'transaction_id'").first()
    assert id_stats.value_count == sum(stream_counts.values())
