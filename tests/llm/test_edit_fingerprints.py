"""Test edit fingerprints against the fully materialized embedding and exact Levenshtein distance."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    assert_components_match,
    assert_only_adds_columns,
    brute_force_components,
    prose,
    records,
    replace_words,
)
from tradeloom.llm.edit_fingerprints import (
    EditDistanceSimilarity,
    RandomWalk,
    edit_distance,
    compute_fingerprint,
    group_by_edit_distance,
    estimate_similarity,
    verify_edit_distance,
)

RANDOM_WALK = RandomWalk()


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def vectorized_levenshtein(first, second):
    """Compute Levenshtein distance one vectorized DP row at a time, fast enough for long texts."""
    code_points = np.array([*map(ord, second)])
    row = positions = np.arange(len(second) + 1)
    for i, char in enumerate(first, start=1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def within_a_tenth(first, second):
    max_edits = max(len(first), len(second)) // 10
    return (
        abs(len(first) - len(second)) <= max_edits
        and vectorized_levenshtein(first, second) <= max_edits
    )


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random single-character insertions, deletions or substitutions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        position, (num_inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:position] + "#" * num_inserted + text[position + num_deleted :]
    return text


def embedding(text):
    code_points = np.array([*map(ord, text)], np.uint32)
    return np.repeat(
        code_points, np.diff(RANDOM_WALK.last_steps(code_points), prepend=0)
    )


def agreement(first, second):
    return np.mean(
        [
            a == b
            for a, b in zip(
                RANDOM_WALK.fingerprint(first), RANDOM_WALK.fingerprint(second)
            )
        ]
    )


@settings(max_examples=500, deadline=None)
@given(st.text("ab😀", max_size=9), st.text("ab😀", max_size=9), st.integers(0, 9))
def test_edit_distance_matches_reference_levenshtein(first, second, limit):
    expected = levenshtein(first, second)
    assert edit_distance(first, second, limit) == (
        expected if expected <= limit else None
    )


@pytest.mark.parametrize("words, every", [(60, 20), (400, 15), (400, 4), (2500, 13)])
def test_word_edited_copies_match_within_ten_percent_edit_distance(words, every):
    # The copy is deliberately corrupted with synthetic words.
    text = prose(words, words)
    edited = replace_words(text, range(0, words, every))
    expected = int(vectorized_levenshtein(text, edited))
    assert EditDistanceSimilarity().distance(text, edited) == (
        expected if expected <= len(text) // 10 else None
    )
    assert [edit_distance(edited, text, expected - delta) for delta in (0, 1)] == [
        expected,
        None,
    ]


def test_edit_distance_handles_moved_passage_on_outermost_diagonal():
    text = prose(1, 1000)
    rotated = text[700:] + text[:700]
    expected = int(vectorized_levenshtein(text, rotated))
    for pair in ((text, rotated), (rotated, text)):
        assert [edit_distance(*pair, expected - delta) for delta in (0, 1)] == [
            expected,
            None,
        ]


def test_matcher_pruning_has_no_false_negatives():
    texts = [
        apply_random_edits(prose(1, 50), num_edits, num_edits)
        for num_edits in range(60)
    ]
    is_match = EditDistanceSimilarity().matcher(texts)(0, np.arange(len(texts)))
    assert is_match.tolist() == [within_a_tenth(texts[0], text) for text in texts]
    assert 30 < is_match.sum() < len(texts)


@pytest.mark.parametrize(
    "base", [prose(1, 50), "ab" * 270], ids=["prose", "repetitive"]
)
def test_prefilter_has_no_false_negatives(base):
    texts = [
        *(apply_random_edits(base, num_edits, num_edits) for num_edits in range(70)),
        "😀",
    ]
    prefilter = EditDistanceSimilarity().similarity().screen
    is_candidate = prefilter.matcher([*map(prefilter.outline, texts)])(
        0, np.arange(len(texts))
    )
    is_match = np.array([within_a_tenth(base, text) for text in texts])
    assert is_candidate[is_match].all()
    assert 30 < is_match.sum() <= is_candidate.sum() < len(texts)


def test_spurious_band_collisions_are_filtered_before_verification(spark, documents):
    verified_count = spark.sparkContext.accumulator(0)

    class HighCollisionSimilarity(EditDistanceSimilarity):
        def sketcher(self):
            return lambda text: (len(text), text.encode(), [*set(map(ord, text[:6]))])

        def matcher(self, texts):
            verified_count.add(len(texts))
            return EditDistanceSimilarity().matcher(texts)

    # Synthetic random strings of equal length, with no near-duplicates among them.
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefghijklmnopqrst", k=300)) for _ in range(80)]
    docs = documents([*enumerate([*texts, texts[7][:-9]])])
    rows = records(group_by_edit_distance(docs, HighCollisionSimilarity()))
    assert {row["doc_id"]: row["component_id"] for row in rows if not row["kept"]} == {
        80: 7
    }
    assert 2 <= verified_count.value <= 12


def test_fingerprints_estimate_hamming_similarity_of_embeddings():
    text = prose(1, 400)
    for other in (
        apply_random_edits(text, 6, 0),
        text[:1400] + prose(2, 200),
        text[:700],
        prose(3, 400),
    ):
        shorter, longer = sorted(map(embedding, (text, other)), key=len)
        expected = np.sum(shorter == longer[: len(shorter)]) / len(longer)
        assert agreement(text, other) == pytest.approx(expected, abs=0.13)


def test_random_walks_resynchronize_after_edits():
    texts = [prose(seed, 600) for seed in range(30)]
    mean_agreements = [
        np.mean(
            [
                agreement(text, apply_random_edits(text, num_edits, n))
                for n, text in enumerate(texts)
            ]
        )
        for num_edits in (1, 10, 100)
    ]
    assert mean_agreements[0] > 0.95 > mean_agreements[1] > mean_agreements[2]
    assert np.mean([agreement(text, "#" + text) for text in texts]) > 0.9
    random_baseline = np.mean(
        [a == b for a, b in zip("".join(texts), "".join(texts[1:]))]
    )
    assert np.mean([*map(agreement, texts, texts[1:])]) < 2 * random_baseline


def test_fingerprint_does_not_truncate_long_text():
    midpoint = len(LONG_TEXT) // 2
    assert (
        0.4
        < agreement(LONG_TEXT, LONG_TEXT[:midpoint] + LONG_TEXT[midpoint:].upper())
        < 0.7
    )


def test_similarity_and_edit_distance_column_expressions(table):
    text = prose(1, 300)
    pairs = [
        (text, text),
        (text, text[:-1] + "!?"),
        (text, prose(2, 300)),
        (None, ""),
        (text, None),
    ]
    fingerprints_df = table("a string, b string", pairs).select(
        "*",
        compute_fingerprint("a").alias("first"),
        compute_fingerprint("b").alias("second"),
    )
    fingerprint_cols = (F.col("first"), F.col("second"))
    text_cols = (F.col("a"), F.col("b"))
    metric_cols = {
        "near": estimate_similarity(*fingerprint_cols),
        "edits": verify_edit_distance(text_cols),
    }
    rows = records(fingerprints_df.withColumns(metric_cols))
    assert [row["near"] for row in rows] == [
        agreement(a or "", b or "") for a, b in pairs
    ]
    assert [row["edits"] for row in rows] == [0, 2, None, None, None]
    assert (rows[0]["first"], rows[3]["first"]) == (
        RANDOM_WALK.fingerprint(text).hex(),
        "0" * 256,
    )


def test_components_match_brute_force_on_edge_cases_and_near_duplicates(
    odd_docs, documents
):
    near_duplicates = [
        (100 + n, apply_random_edits(prose(500 + n % 6, 400), n % 4, n))
        for n in range(24)
    ]
    extra_docs = documents(
        [
            *near_duplicates,
            (130, apply_random_edits(prose(500, 400), 40, 0)),
            (131, LONG_TEXT[1:]),
        ]
    )
    docs = odd_docs.drop("a.b").unionByName(extra_docs, allowMissingColumns=True)
    rows = records(group_by_edit_distance(docs))
    assert_only_adds_columns(rows, docs, ["component_id", "kept"])
    texts = [row["text"] or None for row in rows]
    assert_components_match(
        rows,
        brute_force_components(
            texts, lambda *pair: EditDistanceSimilarity().distance(*pair) is not None
        ),
    )
    component_by_id = {row["doc_id"]: row["component_id"] for row in rows}
    assert [component_by_id[doc_id] for doc_id in (106, 123, 130, 131)] == [
        100,
        105,
        100,
        44,
    ]


def test_detects_word_edited_copies_at_any_length(documents, table):
    # The copies are deliberately corrupted with synthetic words.
    cases = [
        (num_words, stride)
        for num_words in (40, 150, 400, 900)
        for stride in (5, 11, 16)
    ]
    pairs = [
        (
            prose(seed, num_words),
            replace_words(prose(seed, num_words), range(1, num_words, stride)),
        )
        for seed, (num_words, stride) in enumerate(cases)
    ]
    expected = [
        vectorized_levenshtein(*pair) if within_a_tenth(*pair) else None
        for pair in pairs
    ]
    assert [distance is not None for distance in expected] == [
        stride > 5 for _, stride in cases
    ]
    distance_col = verify_edit_distance((F.col("a"), F.col("b")))
    assert [
        distance
        for (distance,) in table("a string, b string", pairs)
        .select(distance_col)
        .collect()
    ] == expected

    texts = [text for pair in pairs for text in pair]
    rows = records(group_by_edit_distance(documents([*enumerate(texts)])))
    assert_components_match(
        rows, brute_force_components([row["text"] for row in rows], within_a_tenth)
    )


@pytest.mark.parametrize("words", [10, 100, 1000, 10_000])
def test_randomly_edited_copies_share_an_lsh_band_at_any_length(words):
    sketch = EditDistanceSimilarity().sketcher()
    for seed in range(10):
        text = prose(seed, words)
        assert set(sketch(text)[2]) & set(
            sketch(apply_random_edits(text, len(text) // 20, seed))[2]
        )


def test_empty_input_returns_no_rows(no_docs):
    assert records(group_by_edit_distance(no_docs)) == []
