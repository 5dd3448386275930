"""Tests for row addressing, prefix sums, scratch tables and connected components."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import brute_force_components
from tests.support import get_physical_plan, rows
from tradeloom.llm import components
from tradeloom.llm.rows import AddressedTable, with_prefix_sum
from tradeloom.llm.scratch import ScratchStorage, temporary_tables
from tradeloom.operators.joins import BROADCAST_LIMIT_SETTING
from tradeloom.session import create_isolated_session
from tradeloom.sources.storage import exists, get_checkpoint_dir


def test_file_scan_is_addressed_without_materializing_and_prunes_columns(odd_docs):
    source = AddressedTable(odd_docs.filter("doc_id > 0"))
    ids_df = source.annotate(source.select(found=F.lit(1))).select("doc_id", "found")
    assert ids_df.inputFiles() == odd_docs.inputFiles()
    assert "text" not in get_physical_plan(ids_df)


def test_exploded_rows_get_unique_addresses(odd_docs):
    exploded_df = odd_docs.select("doc_id", F.explode(F.lit([1, 1])).alias("copy"))
    assert (
        AddressedTable(exploded_df).select().distinct().count() == 2 * odd_docs.count()
    )


@pytest.mark.parametrize("limit", [1 << 20, -1], ids=["broadcast", "shuffled"])
def test_pick_returns_each_row_once_across_files_and_bitmask_positions(spark, limit):
    conf = {
        BROADCAST_LIMIT_SETTING: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    numbers_df = create_isolated_session(spark, conf).range(600, numPartitions=3)
    source = AddressedTable(
        numbers_df.selectExpr("id AS mask", "-id AS file", "string(NULL) AS address")
    )
    selection_df = source.select(number=F.col("mask")).filter("number % 3 = 0")
    result_df = source.pick(selection_df.union(selection_df))
    assert ("BroadcastExchange" in get_physical_plan(result_df)) == (limit > 0)
    assert result_df.columns == ["mask", "file", "address"]
    assert rows(result_df) == [(n, -n, None) for n in range(0, 600, 3)]
    assert rows(source.pick(selection_df.filter("number < 0"))) == []


def test_prefix_sum_carries_across_range_partitions_of_skewed_group(spark):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbers_df = session.range(900).selectExpr(
        "IF(id % 9 = 0, 'rare', NULL) AS kind", "id"
    )
    result_df = with_prefix_sum(
        numbers_df, "before", F.col("id"), ["id"], ScratchStorage(session), ["kind"]
    )
    groups = {"rare": range(0, 900, 9), None: [n for n in range(900) if n % 9]}
    assert rows(result_df) == [
        (kind, *pair)
        for kind, ids in groups.items()
        for pair in zip(ids, accumulate(ids, initial=0))
    ]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with temporary_tables(spark) as scratch:
        (path,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in path
    assert not exists(spark, path)
    assert exists(spark, get_checkpoint_dir(spark))


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    bucketed_df = ScratchStorage(spark).store_bucketed(
        spark.range(20).selectExpr("id % 5 AS key"), "key", 4
    )
    counts_df = bucketed_df.groupBy("key").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert rows(counts_df) == [(key, 4) for key in range(5)]
    assert not spark.sql("SHOW TABLES LIKE 'scratch_*'").collect()


@pytest.mark.parametrize("links_per_task", [1000, 3], ids=["in one task", "by stars"])
def test_connected_components_match_brute_force(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    path = random.Random(1).sample(range(14), 14)
    edges = [
        *zip(path, path[1:]),
        *((40, leaf) for leaf in range(20, 40)),
        (50, 50),
        (52, 51),
        (51, 52),
    ]
    edges_df = session.createDataFrame(edges, components.LINK_SCHEMA)
    roots = brute_force_components(
        range(53), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert (
        rows(components.connected_components(edges_df, ScratchStorage(session)))
        == expected
    )
