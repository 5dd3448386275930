"""Tests for source mixing: targets, Sainte-Lague quota apportionment and span selection."""

from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import assert_only_adds_columns, prose, records, split_words
from tests.support import rows
from tradeloom.llm.mixing import (
    MixConfig,
    mix_sources,
    assign_cyclic_weights,
    span_text,
)
from tradeloom.llm.queries import production_mix, source_mix


def expected_targets(sizes):
    """Allocate a 150% budget by cyclic weights 3, 1, 2, capping each source at twice its size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in weights if shares[name] > 2 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(actual):
    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = expected_targets(sizes)
    for row in actual:
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(sampled_words[name] - targets[name]) <= min(256, sizes[name])
        for name in sizes
    )


def test_sample_sources_are_within_one_block_of_target(spark, data_dir):
    assert_meets_targets(records(source_mix(spark, data_dir("sf0.01"))))


def test_edge_case_mix_is_independent_of_row_order(odd_docs):
    original, repartitioned = (
        records(production_mix(docs).documents)
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert_only_adds_columns(
        original, odd_docs, ["size", "source_size", "target", "taken"]
    )
    assert all(row["size"] == len(split_words(row["text"])) for row in original)
    assert_meets_targets(original)
    assert sorted(map(str, original)) == sorted(map(str, repartitioned))


@pytest.fixture(scope="module")
def mix(documents):
    """Mix four 400-word sources, one without a weight, into shards of seven 10-word blocks."""
    docs = documents([(n, prose(n, 25), "en", "abcd"[n % 4]) for n in range(64)])
    config = MixConfig(budget=0.5, max_epochs=2, block_words=10, shard_blocks=7)
    return mix_sources(docs, {"a": 53, "b": 24, "c": 23, "absent": 9}, config)


def test_quotas_match_sequential_sainte_lague_apportionment(mix):
    weights = {"a": 53, "b": 24, "c": 23}
    allocated = Counter()
    expected = Counter()
    for block in range(80):
        source = max(
            weights, key=lambda name: Fraction(weights[name], 2 * allocated[name] + 1)
        )
        allocated[source] += 1
        expected[block // 7, source] += 1
    assert [expected[0, name] for name in "abc"] == [3, 2, 2]
    assert rows(mix.quotas) == [
        (*key, n, 10 * n) for key, n in sorted(expected.items())
    ]


def test_spans_fill_quotas_without_overlap_within_an_epoch(mix):
    spans = records(mix.spans.withColumn("cut", span_text()))
    usage_counts, word_totals = Counter(), Counter()
    for span in spans:
        positions = range(span["first_word"], span["first_word"] + span["n_words"])
        assert span["cut"].split() == [span["text"].split()[pos] for pos in positions]
        usage_counts.update((span["doc_id"], span["epoch"], pos) for pos in positions)
        word_totals[span["shard"], span["source"]] += span["n_words"]
    assert set(usage_counts.values()) == {1}
    assert word_totals == {
        (shard, source): words for shard, source, _, words in rows(mix.quotas)
    }


def test_whole_documents_are_sampled_at_most_twice(mix):
    copies = Counter(rows(mix.whole_documents.select("source", "doc_id")))
    assert set(copies.values()) == {1, 2}
    word_counts = Counter(source for source, _ in copies.elements() for _ in range(25))
    assert word_counts == pytest.approx({"a": 424, "b": 192, "c": 184}, abs=30)


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    sources = table("source string", ["😀", None, "ｚ", "a", "B", "a"])
    assert rows(assign_cyclic_weights(sources, [3, 1, 2])) == [
        ("B", 3),
        ("a", 1),
        ("ｚ", 2),
        ("😀", 3),
        (None, 1),
    ]


def test_empty_input_returns_empty_mix(no_docs):
    mix = production_mix(no_docs)
    assert records(mix.documents) == records(mix.quotas) == []
