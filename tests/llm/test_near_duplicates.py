"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import string

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    assert_components_match,
    assert_only_adds_columns,
    brute_force_components,
    prose,
    records,
    replace_words,
    split_words,
)
from tests.support import get_physical_plan, rows
from tradeloom.llm import linking
from tradeloom.llm.near_duplicates import (
    MinMaxHashing,
    drop_near_duplicates,
    group_near_duplicates,
    compute_signature,
)
from tradeloom.llm.queries import near_duplicate_groups, read_table
from tradeloom.llm.rows import AddressedTable
from tradeloom.operators.joins import BROADCAST_LIMIT_SETTING
from tradeloom.session import create_isolated_session

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWER))
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def is_near(first, second):
    return bool(first) and 100 * len(first & second) >= 80 * len(first | second)


def assert_equals_brute_force(actual, width):
    shingle_sets = [shingles(row["text"], width) for row in actual]
    assert [row["n_shingles"] for row in actual] == [*map(len, shingle_sets)]
    assert_components_match(actual, brute_force_components(shingle_sets, is_near))


def test_sample_groups_match_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in records(read_table(spark, sample))}
    actual = [
        r | {"text": texts[r["doc_id"]]}
        for r in records(near_duplicate_groups(spark, sample))
    ]
    assert len(actual) == len(texts) > sum(row["kept"] for row in actual)
    assert_equals_brute_force(actual, 2)


def test_edge_cases_transitive_matches_and_threshold_boundary(odd_docs, documents):
    chain = [replace_words(prose(7, 200), range(0, 20 * step, 4)) for step in range(6)]
    texts = [
        "a b c d e",
        "A\tb\nC d e f",
        "a b c d",
        "one",
        "ONE ",
        "é",
        "É",
        "x" + LONG_TEXT,
        *chain,
    ]
    extra_docs = documents([(200 - i, text) for i, text in enumerate(texts)])
    docs = odd_docs.drop("a.b").unionByName(extra_docs, allowMissingColumns=True)
    actual = records(group_near_duplicates(docs, MinMaxHashing(2)))
    assert_only_adds_columns(actual, docs, ["n_shingles", "component_id", "kept"])
    assert_equals_brute_force(actual, 2)
    component_by_id = {row["doc_id"]: row["component_id"] for row in actual}
    expected = [199, 199, 198, 196, 196, 195, 194, 44, *[187] * 6]
    assert [component_by_id[200 - i] for i in range(len(texts))] == expected


def test_finds_non_hub_edges_in_multi_tile_bucket(documents, monkeypatch):
    monkeypatch.setattr(linking, "TILE_TEXTS", 4)
    rng, hashing = random.Random(2), MinMaxHashing(2)
    texts = [
        replace_words(
            prose(n % 7 if n % 2 else 0, 60), rng.sample(range(60), n % 4), f"n{n}_"
        )
        for n in range(90)
    ]
    single_bucket = linking.Similarity(
        lambda: lambda text: (1, text.encode(), [0]), hashing.matcher
    )
    source = AddressedTable(documents([*enumerate(texts)]))
    actual = records(
        source.annotate(
            linking.find_duplicate_groups(source, single_bucket, "doc_id", "text")
        )
    )
    groups = brute_force_components(
        [shingles(row["text"], 2) for row in actual], is_near
    )
    assert 7 < len(set(groups)) < 45
    assert_components_match(actual, groups)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, documents
):
    hashing = MinMaxHashing()
    base_text = prose(1, 300)
    comparisons = spark.sparkContext.accumulator(0)

    def counting_matcher(texts):
        matches = hashing.matcher(texts)
        return lambda row, candidates: comparisons.add(len(candidates)) or matches(
            row, candidates
        )

    near_duplicates = [
        (n, replace_words(base_text, [n % 300], f"n{n}_")) for n in range(1500)
    ]
    similarity = linking.Similarity(hashing.similarity().sketcher, counting_matcher)
    groups_df = linking.find_duplicate_groups(
        AddressedTable(documents(near_duplicates)), similarity, "doc_id", "text"
    )
    assert {row["component_id"] for row in records(groups_df)} == {0}
    assert comparisons.value < 8 * len(near_duplicates)


def test_skewed_groups_match_brute_force_with_broadcast_disabled(spark, documents):
    near_duplicates = [
        replace_words(prose(1, 100), [n % 100], f"n{n}_") for n in range(150)
    ]
    chain = [replace_words(prose(7, 200), range(0, 20 * step, 4)) for step in range(6)]
    texts = [
        *near_duplicates,
        *[prose(2, 40)] * 150,
        *[None] * 60,
        *chain,
        *(prose(n, 40) for n in range(9)),
    ]
    (path,) = documents([*enumerate(texts)]).inputFiles()
    conf = {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    docs = create_isolated_session(spark, conf).read.parquet(path)
    actual = records(group_near_duplicates(docs, MinMaxHashing(2)))
    assert len(actual) == len(texts)
    assert_equals_brute_force(actual, 2)


def test_deduplication_avoids_text_shuffle_when_addresses_exceed_broadcast_threshold(
    spark, documents
):
    (path,) = documents([(n, prose(n // 2, 40)) for n in range(150)]).inputFiles()
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}
    )
    docs = session.read.parquet(path)
    deduplicated_df = drop_near_duplicates(docs)
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert rows(deduplicated_df) == rows(docs.filter("doc_id % 2 = 0"))


def test_signatures_estimate_jaccard_similarity_without_bias():
    shared, only_a, only_b = np.random.default_rng(0).integers(
        1 << 63, size=(3, 40), dtype=np.uint64
    )
    estimates = []
    for seed in range(200):
        permutations = MinMaxHashing(seed=seed).permutations()
        first, second = (
            compute_signature(np.append(shared, unique), permutations)
            for unique in (only_a, only_b)
        )
        assert len(first) == 2 * permutations.shape[1] == 320
        estimates.append(np.mean(first == second))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.006)
    assert np.var(estimates) < 1.25 * (1 / 3) * (2 / 3) / 320


def test_empty_input_returns_no_rows_and_preserves_columns(no_docs):
    deduplicated_df = drop_near_duplicates(no_docs)
    assert (deduplicated_df.columns, records(deduplicated_df)) == (no_docs.columns, [])
