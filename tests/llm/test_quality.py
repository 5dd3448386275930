"""Tests for quality scoring: held-out accuracy and site-level priors. All hosts are fictitious."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_only_adds_columns, records, split_words
from tests.support import rows
from tradeloom.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    url_levels,
)
from tradeloom.llm.queries import document_quality, page_quality, read_table


def test_model_predicts_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter("doc_id % 3 > 0"), max_training_rows=2000
    )
    scored_df = score_quality(docs, model, [F.col("source"), F.col("lang")]).select(
        "doc_id", "kept"
    )
    grouped_by_label = scored_df.join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    ).groupBy("quality")
    keep_rate = dict(rows(grouped_by_label.agg(F.avg(F.col("kept").cast("int")))))
    assert keep_rate[1] > 0.98
    assert keep_rate[0] < 0.1


def test_ambiguous_documents_use_site_prior_with_shrinkage_for_sparse_sites(table):
    class StubQualityModel(QualityModel):
        def evidence(self, text):
            return {"good": 20.0, "bad": -20.0, "doubtful": 0.0}[text]

    site_counts = {
        "https://www.fine.example/news/": (60, 0),
        "https://fine.example/forum/": (5, 35),
        "https://fine.example/docs/": (40, 0),
        "https://fine.example/new/": (0, 0),
        "https://spam.example/a/": (1, 70),
        "https://spam.example/new/": (0, 0),
        "https://sparse.example/a/": (0, 1),
        "https://unseen.example/a/": (0, 0),
    }
    pages = [
        (url, text)
        for url, (n_good, n_bad) in site_counts.items()
        for text in ["good"] * n_good + ["bad"] * n_bad + ["doubtful"]
    ]
    actual = records(
        score_quality(
            table("url string, text string", pages), StubQualityModel(0.5), url_levels()
        )
    )
    assert all(
        row["kept"] == (row["text"] == "good")
        for row in actual
        if row["text"] != "doubtful"
    )
    quality_by_url = {
        row["url"]: row["quality"] for row in actual if row["text"] == "doubtful"
    }
    news, forum, _, fine_new, spam, spam_new, sparse, unseen = map(
        quality_by_url.get, site_counts
    )
    assert unseen == pytest.approx(0.5)
    assert spam < spam_new < sparse < unseen < fine_new < news
    assert spam < 0.03 and news > 0.97
    assert forum == pytest.approx(5 / 40, abs=0.03)


def test_statistically_indistinguishable_sites_use_corpus_prior(table):
    class StubQualityModel(QualityModel):
        def evidence(self, text):
            return float(text)

    docs = table(
        "site int, text string", [(n // 4, "-20" if n % 4 else "20") for n in range(40)]
    )
    scored_df = score_quality(docs, StubQualityModel(0.5), [F.col("site")])
    assert all(row["site_quality"] == pytest.approx(0.25) for row in records(scored_df))


def test_handles_edge_case_rows_and_labels(table, odd_docs):
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 1),
        (30, 1),
        (42, 0),
        (-5, 0),
        (None, 1),
        (3, None),
    ]
    model = fit_quality_model(odd_docs, table("doc_id bigint, quality int", labels))
    actual = records(score_quality(odd_docs, model, [F.col("source"), F.col("lang")]))
    assert_only_adds_columns(
        actual, odd_docs, ["text_quality", "site_quality", "quality", "kept"]
    )
    assert all(0 <= row["quality"] <= 1 for row in actual)
    assert {
        (row["quality"], row["kept"]) for row in actual if not split_words(row["text"])
    } == {(0, False)}
    assert (
        len(
            {
                row["quality"]
                for row in actual
                if (row["doc_id"], row["source"]) == (30, "s0")
            }
        )
        == 1
    )


def test_handles_empty_labels_and_documents(table, odd_docs, no_docs):
    model = fit_quality_model(odd_docs, table("doc_id bigint, quality int", []))
    assert (model.good_share, model.evidence("any text")) == (0.5, 0)
    assert records(score_quality(no_docs, model, [F.col("source")])) == []


@pytest.mark.parametrize(
    ("query", "name"), [(document_quality, "documents"), (page_quality, "pages")]
)
def test_every_sample_row_is_scored(spark, sample, query, name):
    actual = rows(query(spark, sample))
    assert [row[0] for row in actual] == [
        row[0] for row in rows(read_table(spark, sample, name))
    ]
    assert 0.5 < sum(row[-1] for row in actual) / len(actual) < 1
