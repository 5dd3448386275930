"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import get_physical_plan
from tradeloom.jobs import analytics, dashboard, panels, questions
from tradeloom.plans import codes
from tradeloom.plans.facts import cleaned_fact, build_wide_fact
from tradeloom.plans.trade_files import parse_lines
from tradeloom.session import create_isolated_session
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize

# The JVM does not JIT-compile methods above this bytecode size, which halves a stage's speed.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def fact(spark, sample):
    return cleaned_fact(InputTables(spark, sample))


def test_fact_table_is_built_without_shuffling_trades(fact):
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", get_physical_plan(fact))
    assert shuffle_keys == ["customer_id"]
    assert "SortMergeJoin" not in get_physical_plan(fact)


@pytest.mark.parametrize(
    "report",
    [*analytics.ANALYTICS, *dashboard.REPORTS],
    ids=lambda report: report.table,
)
def test_reports_use_partial_aggregation_without_python_udfs_or_cross_joins(
    fact, report
):
    plan = get_physical_plan(report.build(fact))
    assert "partial_" in plan
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_unused_inputs_and_columns_are_pruned(spark, sample):
    plan = get_physical_plan(
        cleaned_fact(InputTables(spark, sample), ["is_holiday", "quantity"])
    )
    assert sorted(re.findall(r"ReadSchema: (.*)", plan)) == [
        "struct<calendar_date:date,is_holiday:boolean>",
        "struct<trade_date:date,quantity:bigint>",
    ]


def test_customer_filter_is_pushed_down_to_both_scans(spark, sample):
    plan = get_physical_plan(questions.customer_trades(spark, sample, 99))
    assert len(re.findall(r"PushedFilters: .*EqualTo\(customer_id,99\)", plan)) == 2


def test_top_k_avoids_global_sort(spark, sample):
    plan = get_physical_plan(panels.most_active_customers(spark, sample))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_codegen_for_widest_stages_stays_under_jit_limit(spark, sample):
    inputs = InputTables(
        create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"}), sample
    )
    wide_df = build_wide_fact(inputs)
    encoded_df = codes.encode_wide(
        wide_df, materialize(codes.fit_wide_codebook(wide_df))
    )
    for df in (encoded_df, parse_lines(inputs.table("trade_file_lines"))):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(spark, sample):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    salted_df = cleaned_fact(
        InputTables(session, sample), ["customer_account_type", "quantity"]
    )
    plan = get_physical_plan(salted_df.filter("quantity > 500"))
    assert "_salt" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,500\)", plan)
    assert not re.search("ReadSchema: .*trade_date", plan)


def test_uses_shuffled_hash_join_when_customers_cannot_be_broadcast(spark, awkward):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = get_physical_plan(
        cleaned_fact(
            InputTables(session, awkward), ["customer_account_type", "quantity"]
        )
    )
    assert "ShuffledHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan
