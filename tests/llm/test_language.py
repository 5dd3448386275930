"""Test language identification, including held-out accuracy and label leakage."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, assert_only_adds_columns, prose, records
from tradeloom.llm.language import (
    TrigramEncoder,
    fit_language_profiles,
    identify_languages,
    filter_known_languages,
)
from tradeloom.llm.queries import document_languages, read_table


@pytest.fixture(scope="module")
def labelled(documents):
    return documents(
        [(n, prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)]
    )


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_language_profiles(labelled)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir("sf0.01"))
    true_labels = {row["doc_id"]: row["lang"] for row in records(docs)}
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    label_col = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", label_col).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = records(document_languages(spark, str(tmp_path)))
    held_out_rows = [row for row in rows if row["held_out"]]
    assert (len(rows), sorted(row["doc_id"] for row in held_out_rows)) == (
        len(true_labels),
        sorted(held_out_ids),
    )
    assert {row["lang_pred"] for row in rows} == set(true_labels.values())
    assert (
        np.mean(
            [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        > 0.97
    )


def test_encoding_approximates_trigram_cosine_similarity():
    encoder = TrigramEncoder(4096, seed=1)
    for other in (prose(2, 50), prose(2, 50, "de"), prose(1, 50)[::-1]):
        weights_a, weights_b = (
            dict(zip(*encoder.trigrams(text))) for text in (prose(1, 50), other)
        )
        exact = np.array(
            [
                [weights.get(key, 0) for key in weights_a | weights_b]
                for weights in (weights_a, weights_b)
            ]
        )
        encoded = np.array(
            [encoder.bundle_texts([text]) for text in (prose(1, 50), other)]
        )
        cosines = [
            a @ b / np.linalg.norm(a) / np.linalg.norm(b) for a, b in (exact, encoded)
        ]
        assert cosines[1] == pytest.approx(cosines[0], abs=0.05)


def test_profiles_are_independent_of_partitioning(labelled, profiles):
    refitted = fit_language_profiles(labelled.repartition(7))
    assert refitted.languages == profiles.languages == ("de", "en", "ru")
    assert np.array_equal(refitted.prototypes, profiles.prototypes)


def test_classifier_uses_full_text_and_is_robust_to_repeated_words(profiles):
    classify = profiles.classifier()
    assert classify(f"{prose(1, 20)} {prose(1, 3000, 'ru').upper()}")[0] == "ru"
    assert classify(prose(1, 60, "de") + " thing" * 500)[0] == "de"


def test_handles_edge_case_rows(odd_docs, no_docs):
    profiles = fit_language_profiles(odd_docs)
    rows = records(identify_languages(odd_docs, profiles))
    assert_only_adds_columns(rows, odd_docs, ["lang_pred", "score"])
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ([row["lang"]] if row["lang"] else ["de", "en"])
            assert 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert records(identify_languages(no_docs, profiles)) == []


def test_filters_out_unknown_scripts_and_texts_without_letters(
    documents, profiles, no_docs
):
    texts = [
        prose(50, 5),
        prose(50, 40, "ru"),
        "αυτό είναι ένα επινοημένο κείμενο",
        "1 2 3",
        None,
    ]
    docs = documents([*enumerate(texts)])
    assert [
        row["doc_id"] for row in records(filter_known_languages(docs, profiles))
    ] == [0, 1]

    empty_profiles = fit_language_profiles(no_docs)
    assert empty_profiles.classifier()(texts[0]) == ("und", 0)
    assert [
        row["doc_id"] for row in records(filter_known_languages(docs, empty_profiles))
    ] == [0, 1, 2]


def test_breaks_ties_alphabetically_and_enforces_max_languages(documents):
    docs = documents([(1, "same words", "zz"), (2, "same words", "aa")])
    assert fit_language_profiles(docs).classifier()("same words") == (
        "aa",
        pytest.approx(1),
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(docs, max_languages=1)
