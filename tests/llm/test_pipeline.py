"""Per-stage and end-to-end tests for the corpus pipeline. All documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    records,
    replace_words,
    split_words,
    write_documents,
)
from tradeloom.llm.bpe import ByteLevelBpe
from tradeloom.llm.queries import read_table
from tradeloom.sources.storage import list_folder, scratch_scope

SEEDED_ROWS = [
    (100, prose(100, 200), "en", "s0"),
    (101, prose(100, 200), "en", "s1"),
    (102, replace_words(prose(100, 200), [50, 150]), "en", "s1"),
    (103, replace_words(prose(100, 200), range(0, 200, 20)), "en", "s1"),
    (104, f"{prose(104, 50)} sam@example.org {prose(105, 50)}", "en", "s0"),
    (105, "αυτό είναι ένα επινοημένο κείμενο", None, "s0"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_documents(
        tmp_path_factory.mktemp("pipeline"),
        EDGE_CASE_ROWS + SEEDED_ROWS,
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Run each stage on the previous stage's Parquet output; return input and per-stage rows."""
    docs = read_table(spark, folder)
    rows_by_stage = {"input": records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        rows_by_stage[name] = records(docs)
    return rows_by_stage


def count_rows(rows):
    return Counter(tuple(row.items()) for row in rows)


def dropped_ids(before, after):
    assert count_rows(after) <= count_rows(before)
    return Counter(
        dict(row)["doc_id"]
        for row in (count_rows(before) - count_rows(after)).elements()
    )


def test_language_id_drops_documents_with_unknown_language(outputs):
    expected = [None, -5, 2**63 - 1, 41, 42, 43, 105]
    assert dropped_ids(outputs["input"], outputs["language_id"]) == Counter(expected)


def test_near_dedup_keeps_one_document_per_group(outputs):
    expected = [None, 30, 30, 101, 102]
    assert dropped_ids(outputs["language_id"], outputs["near_dedup"]) == Counter(
        expected
    )


def test_pii_is_redacted_and_clean_documents_are_unchanged(outputs):
    changed = [
        dict(row)
        for row in count_rows(outputs["pii"]) - count_rows(outputs["near_dedup"])
    ]
    assert len(outputs["pii"]) == len(outputs["near_dedup"])
    assert sorted(row["doc_id"] for row in changed) == [44, 104]
    assert all(
        "@" not in row["text"] and row["n_chars"] == len(row["text"]) for row in changed
    )


def test_mixing_samples_whole_documents_at_most_twice(outputs):
    copies = count_rows(outputs["mixing"])
    assert copies.keys() <= count_rows(outputs["pii"]).keys()
    assert all(
        count == 2 for row, count in copies.items() if dict(row)["source"] != "s2"
    )
    assert set(copies.values()) == {1, 2}
    assert all(split_words(row["text"]) for row in outputs["mixing"])


def test_bpe_tokenizes_every_mixed_document(outputs):
    encode = ByteLevelBpe().tokenizer.encode
    expected = Counter((r["doc_id"], *encode(r["text"]).ids) for r in outputs["mixing"])
    assert (
        Counter((row["doc_id"], *row["token_ids"]) for row in outputs["bpe"])
        == expected
    )
    assert all(
        r["round_trips"] and r["n_tokens"] == len(r["token_ids"])
        for r in outputs["bpe"]
    )


def test_end_to_end_run_matches_staged_run_and_removes_intermediate_tables(
    spark, folder, outputs
):
    # Use a dedicated scratch directory so other applications' tables cannot appear in the listing.
    with scratch_scope(spark):
        result_df = corpus_pipeline.run(spark, folder)
        assert sorted(map(str, records(result_df))) == sorted(map(str, outputs["bpe"]))
        scope_dir, result_dir, table_dir, _ = result_df.inputFiles()[0].rsplit("/", 3)
        assert list_folder(spark, scope_dir) == [result_dir]
        assert list_folder(spark, f"{scope_dir}/{result_dir}") == [table_dir]


def test_downstream_stages_accept_raw_edge_case_rows(spark, odd_docs):
    counts = [
        stage(spark, odd_docs, "").count() for _, stage in corpus_pipeline.STAGES[1:]
    ]
    deduplicated, redacted, mixed, tokenized = counts
    assert deduplicated + 3 == redacted == tokenized == len(EDGE_CASE_ROWS) < mixed


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
