"""Tests for data skew: a hot key with a third of the rows must be spread across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows, collect_tuples
from tradeloom.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, join_lookups
from tradeloom.operators.ranking import sort_with_salt
from tradeloom.operators.salting import with_row_position
from tradeloom.operators.sizing import estimate_size_bytes
from tradeloom.session import create_isolated_session, session_settings
from tradeloom.sources.storage import materialize

NUM_ROWS = 48_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with 16 shuffle partitions and no broadcast joins or AQE coalescing."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    return create_isolated_session(spark, settings)


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 5000)
    return spark.range(NUM_ROWS, numPartitions=16).select(key.alias("key"))


def max_partition_fraction(df):
    partition_ids = df.select(
        "*", F.spark_partition_id().alias("partition")
    ).toPandas()["partition"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("hot_key", [7, None, -1], ids=["known", "null", "unmatched"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(cluster, hot_key):
    fact_df = make_skewed_df(cluster, hot_key)
    lookup_df = cluster.range(4000).selectExpr(
        "int(id) AS key", "concat('name ', id) AS name"
    )
    plain_df = fact_df.join(lookup_df, "key", "left")
    salted_df = join_lookups(fact_df, Lookup(lookup_df, ["key"]))
    assert rows(salted_df) == rows(plain_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert max_partition_fraction(plain_df) > 0.33
    assert max_partition_fraction(salted_df) < 0.16


def test_hash_join_bounds_lookup_partition_size(cluster, monkeypatch):
    fact_df = make_skewed_df(cluster, None)
    lookup_df = cluster.range(4000).selectExpr("id AS key", "id AS name")
    monkeypatch.setattr(
        "tradeloom.operators.joins.HASHED_PART_BYTES",
        estimate_size_bytes(lookup_df) / 40,
    )
    joined_df = join_lookups(fact_df, Lookup(lookup_df, ["key"], hashed=True))
    assert get_physical_plan(joined_df, "simple").count("Exchange") == 2
    assert joined_df.rdd.getNumPartitions() == 40
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "key", "left"))


def test_lookup_is_broadcast_only_within_its_size_threshold(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert Lookup(spark.range(100), ["id"]).fits_broadcast()
        assert not Lookup(spark.range(100_000), ["id"]).fits_broadcast()
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert Lookup(spark.range(100), ["id"]).fits_broadcast()
            assert not Lookup(spark.range(100), ["id"], grows=True).fits_broadcast()


def test_salted_sort_splits_hot_key_across_range_partitions(spark):
    sorted_df = sort_with_salt(make_skewed_df(spark, 2500), "key")
    assert collect_tuples(sorted_df) == rows(make_skewed_df(spark, 2500))
    assert max_partition_fraction(sorted_df) < 0.22


def test_salted_sort_scales_partition_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("tradeloom.operators.ranking.ROWS_PER_RANGE", NUM_ROWS // 40)
    sorted_df = sort_with_salt(with_row_position(make_skewed_df(spark, 2500)), "key")
    assert collect_tuples(sorted_df) == rows(make_skewed_df(spark, 2500))
    assert max_partition_fraction(sorted_df) < 0.05


def test_row_position_distributes_duplicates_from_single_partition(cluster):
    fact_df = with_row_position(make_skewed_df(cluster, 7).coalesce(1))
    lookup_df = cluster.range(4000).selectExpr("id AS key", "id AS name")
    assert (
        max_partition_fraction(join_lookups(fact_df, Lookup(lookup_df, ["key"]))) < 0.16
    )
    assert max_partition_fraction(sort_with_salt(fact_df, "key")) < 0.1


def test_row_index_distributes_duplicates_from_single_parquet_file(cluster):
    fact_df = materialize(make_skewed_df(cluster, 7).coalesce(1))
    lookup_df = cluster.range(4000).selectExpr("id AS key", "id AS name")
    joined_df = join_lookups(fact_df, Lookup(lookup_df, ["key"]), is_scan=True)
    assert joined_df.columns == ["key", "name"]
    assert max_partition_fraction(joined_df) < 0.16
