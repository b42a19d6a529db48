import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.quality_features import SparseRows
from playmart.llm.quality_model import QualityModel, compute_gradient, compute_logits
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    junk,
    prose,
    read,
    make_texts_df,
    write_data_folder,
)

PARAMETERS = np.random.default_rng(0).normal(size=(6, 4))
ROWS = SparseRows(
    np.array([0, 2, 5, 3, 1, 0, 4]),
    np.array([1, 0.5, -2, 0.3, 1, 0.7, 0.1]),
    np.array([4, 1, 2]),
)


def test_logits_match_explicit_pairwise_interactions():
    for i, logit in enumerate(compute_logits(PARAMETERS, ROWS)[0]):
        row = ROWS.take(np.array([i]))
        terms = PARAMETERS[row.index] * row.value[:, None]
        assert logit == pytest.approx(
            terms[:, 0].sum()
            + sum(a @ b for a, b in itertools.combinations(terms[:, 1:], 2))
        )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def compute_loss(parameters):
        logits, _ = compute_logits(parameters, ROWS)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    perturbations = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (compute_loss(PARAMETERS + delta) - compute_loss(PARAMETERS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert compute_gradient(PARAMETERS, ROWS, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_interactions_between_text_and_metadata(spark, monkeypatch):
    monkeypatch.setattr("playmart.llm.quality_model._ROWS_PER_SHARD", 100)
    rows = [
        make_document(doc_id, junk(3 * doc_id) if doc_id % 2 else prose(doc_id))
        | {"source": "ab"[doc_id // 2 % 2]}
        for doc_id in range(400)
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "quality", F.expr("(doc_id + doc_id div 2) % 2")
    )
    model = QualityModel.fit(
        docs, docs.filter("doc_id < 300"), metadata=[F.col("source")]
    )
    assert (
        model.predict(docs.filter("doc_id >= 300"))
        .filter("predicted <> quality")
        .count()
        <= 2
    )


def test_classifies_held_out_documents(spark, medium_dir):
    labels_by_id = {
        label["doc_id"]: label["quality"] for label in read(medium_dir, "labels")
    }
    held_out = [
        row
        for row in jobs.document_quality(spark, medium_dir).collect()
        if row.held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out
                    if labels_by_id.get(row.doc_id) == quality
                ]
            )
            >= 0.9
        )


def test_scores_every_row(spark, any_corpus):
    result = jobs.document_quality(spark, any_corpus)
    assert_rows_equal(
        result.select("doc_id"), [(doc["doc_id"],) for doc in read(any_corpus)]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in result.collect()
    )


def test_scores_ignore_language_source_and_held_out_labels(spark, tmp_path):
    docs = [
        make_document(doc_id, prose(doc_id) if doc_id % 2 else junk(doc_id))
        for doc_id in range(30)
    ]

    def compute_scores(dir_name, overrides, flipped_ids):
        labels = [
            {"doc_id": doc_id, "quality": (doc_id + (doc_id in flipped_ids)) % 2}
            for doc_id in range(30)
        ]
        return collect_sorted_rows(
            jobs.document_quality(
                spark,
                write_data_folder(
                    tmp_path / dir_name, [doc | overrides for doc in docs], labels
                ),
            )
        )

    baseline = compute_scores("before", {}, set())
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert (
        held_out_ids
        and compute_scores("after", {"lang": "south", "source": None}, held_out_ids)
        == baseline
    )


def test_model_fit_without_labels_keeps_all_documents(spark):
    docs = make_texts_df(spark, [junk(0), None])
    model = QualityModel.fit(docs, docs.selectExpr("doc_id", "NULL AS quality"))
    assert (
        collect_sorted_rows(model.predict(docs), "score") == [(0.5,), (0.5,)]
        and model.keep_good(docs).count() == 2
    )
