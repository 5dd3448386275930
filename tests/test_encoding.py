"""Tests for categorical encoding and decoding, and for fitting and persisting codebooks."""

from datetime import date

import pytest

from tests.support import get_physical_plan, rows
from tradeloom.errors import VerificationError
from tradeloom.jobs import encoding as jobs
from tradeloom.operators import encoding
from tradeloom.operators.joins import BROADCAST_LIMIT_SETTING
from tradeloom.plans import codes
from tradeloom.plans.facts import cleaned_fact
from tradeloom.session import create_isolated_session
from tradeloom.sources import codebooks
from tradeloom.sources.files import read_csv
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize


@pytest.fixture(scope="module")
def sides(table):
    return table(
        "id int, side string", [(1, "SELL"), (2, "BUY"), (3, "SELL"), (0, None)]
    )


def test_sorted_and_first_seen_codes_differ(sides):
    sorted_codebook = encoding.fit_sorted(sides, ["side"])
    first_seen_codebook = encoding.fit_first_seen(sides, ["side"], "id")
    assert rows(sorted_codebook) == [("side", "BUY", 0), ("side", "SELL", 1)]
    assert rows(first_seen_codebook) == [("side", "BUY", 1), ("side", "SELL", 0)]


def test_sorted_codes_use_unicode_code_point_order(table):
    labels = ["", " a", "B", "a", "é", "ｚ", "😀"]
    codebook = encoding.fit_sorted(table("x string", labels[::-1]), ["x"])
    assert rows(codebook) == [("x", label, code) for code, label in enumerate(labels)]


def test_label_encoding_handles_unseen_and_null_labels(table, sides):
    codebook = encoding.fit_sorted(sides, ["side"])
    new_df = table("id int, side string", [(1, "SELL"), (2, "sell"), (3, None)])
    encoded_df = encoding.encode_labels(new_df, codebook, ["side"])
    assert rows(encoded_df) == [(1, 1), (2, -1), (3, None)]
    partially_encoded_df = encoding.encode_known_labels(new_df, codebook, ["side"])
    assert rows(partially_encoded_df) == [(1, "1"), (2, "sell"), (3, None)]
    decoded_df = encoding.decode_labels(encoded_df, codebook, ["side"])
    assert rows(decoded_df) == [(1, "SELL"), (2, None), (3, None)]


def test_round_trip_preserves_date_and_boolean_types(table):
    df = table(
        "id int, d date, f boolean", [(1, date(2026, 3, 1), True), (2, None, False)]
    )
    codebook = encoding.fit_first_seen(df, ["d", "f"], "id")
    assert rows(codebook) == [
        ("d", "2026-03-01", 0),
        ("f", "False", 1),
        ("f", "True", 0),
    ]
    encoded_df = encoding.encode_labels(df, codebook, ["d", "f"])
    assert rows(
        encoding.decode_labels(encoded_df, codebook, ["d", "f"], df.schema)
    ) == rows(df)


def test_one_hot_encoding_handles_known_unseen_and_null_values(table, sides):
    indicators = encoding.fit_indicators(sides, "side", "is.")
    new_df = table("id int, side string", [(1, "SELL"), (2, "other"), (3, None)])
    encoded_df = encoding.one_hot_encode(new_df, "side", indicators)
    assert encoded_df.columns == ["id", "is.BUY", "is.SELL"]
    assert rows(encoded_df) == [(1, 0, 1), (2, 0, 0), (3, None, None)]
    decoded_df = encoding.decode_one_hot(encoded_df, "side", indicators)
    assert rows(decoded_df) == [(1, "SELL"), (2, None), (3, None)]


def test_fit_indicators_supports_high_cardinality(spark):
    assert len(encoding.fit_indicators(spark.range(10_001), "id", "is_")) == 10_001


def test_small_lookups_are_broadcast_despite_high_cardinality_column(spark):
    limits = {
        BROADCAST_LIMIT_SETTING: str(1 << 20),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    low_cardinality_exprs = [
        f"string(id % 3) AS small_{number}" for number in range(12)
    ]
    labels_df = (
        create_isolated_session(spark, limits)
        .range(50_000)
        .selectExpr("md5(string(id)) AS huge", *low_cardinality_exprs)
    )
    codebook = materialize(encoding.fit_sorted(labels_df, labels_df.columns))
    encoded_df = encoding.encode_labels(labels_df, codebook, labels_df.columns)
    plan = get_physical_plan(encoded_df, "simple")
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (12, 1)
    assert rows(encoded_df.selectExpr("count(DISTINCT huge)", "max(small_0)")) == [
        (50_000, 2)
    ]


def test_stored_trades_decode_to_cleaned_fact_table(spark, awkward, warehouse):
    jobs.encode_trades(spark, awkward, warehouse.root)
    stored = jobs.read_with_codebook(warehouse, "encoded_trades")
    columns = [
        "transaction_id",
        *codes.LABEL_COLUMNS,
        "stock_liquidity_tier",
        "total_trade_amount",
    ]
    expected = cleaned_fact(InputTables(spark, awkward), columns)
    assert rows(codes.decode_trades(*stored).select(columns)) == rows(expected)
    master = codebooks.read_csv_codebook(
        spark, warehouse.csv_path("master_encoding_lookup")
    )
    assert rows(master) == rows(stored[1])


def test_read_rejects_table_with_mismatched_codebook(spark, awkward, warehouse):
    encoded_df, codebook = jobs.store_encoded_trades(
        InputTables(spark, awkward), warehouse
    )
    jobs.store_with_codebook(warehouse, "later", encoded_df, codebook)
    warehouse.replace("encoded_trades_codebook", warehouse.read("later_codebook"))
    with pytest.raises(VerificationError, match="not made with the stored codebook"):
        jobs.read_with_codebook(warehouse, "encoded_trades")


def test_writes_lookup_file_and_table_per_column(spark, awkward, warehouse):
    master = rows(jobs.build_codebook(spark, awkward, warehouse.root))
    for name in codes.ENCODED_COLUMNS:
        expected = [row for row in master if row[0] == name]
        path = warehouse.csv_path(f"encoding_lookup_{name}")
        assert rows(codebooks.read_csv_codebook(spark, path)) == expected
        assert rows(warehouse.read(f"lookup_encoding_{name}")) == expected
    labels = [row for row in master if row[0] in codes.LABEL_COLUMNS]
    assert rows(warehouse.read("lookup_master_encoding")) == labels


def test_first_seen_lookups_are_exported_per_column(spark, awkward, warehouse):
    master = jobs.first_seen_codebook(spark, awkward, warehouse.root)
    tiers = read_csv(
        spark, warehouse.csv_path("first_seen_lookup_liquidity_tier"), master.schema
    )
    assert rows(tiers) == rows(master.filter("column_name = 'liquidity_tier'"))


def test_reads_lookup_exported_from_spreadsheet(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(
        "Column Name,Original Value,Encoded Value,Encoded Column\n"
        "side,SELL,1.0,\n"
        "day_name,Monday,,day_monday\n"
    )
    assert rows(codebooks.read_csv_codebook(spark, str(path))) == [
        ("day_name", "Monday", None, "day_monday"),
        ("side", "SELL", 1, None),
    ]


def test_reads_lookup_without_column_name_field(spark, tmp_path):
    path = tmp_path / "side.csv"
    path.write_text("encoded_value,original_value\n0,SELL\n")
    lookup = codebooks.read_csv_codebook(spark, str(path), column="side")
    assert rows(lookup) == [("side", "SELL", 0, None)]


def test_reads_nested_json_codebook(spark, tmp_path):
    path = tmp_path / "lookup.json"
    path.write_text(
        '{\n"side": {"0": "true", "1": null},\n"flag": {"0": false, "1": true}\n}'
    )
    assert rows(codebooks.read_nested_json_codebook(spark, str(path))) == [
        ("flag", "False", 0),
        ("flag", "True", 1),
        ("side", "true", 0),
    ]
