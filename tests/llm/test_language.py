import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jobs
from playmart.llm.language import LanguageModel
from playmart.llm.training import build_balanced_sample
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    make_documents_df,
    prose,
    read,
    make_texts_df,
    write_data_folder,
)

TRAINING_DOCUMENTS = [
    make_document(seed, prose(seed, 30, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 8)
]


def ngram_cosine_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        return {
            text.lower()[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(text) - n + 1)
        }

    return np.array(
        [
            [
                len(a & b) / math.sqrt(len(a) * len(b))
                for b in map(extract_ngrams, right_texts)
            ]
            for a in map(extract_ngrams, left_texts)
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, TRAINING_DOCUMENTS),
        landmarks=len(TRAINING_DOCUMENTS),
        ridge=0.5,
    )
    train_texts = [doc["text"] for doc in TRAINING_DOCUMENTS]
    test_texts = [prose(99, 20, lang) for lang in SYLLABLES] + ["x"]
    targets = np.array(
        [
            [doc["lang"] == lang for lang in model.languages]
            for doc in TRAINING_DOCUMENTS
        ]
    )
    expected = ngram_cosine_kernel(test_texts, train_texts) @ np.linalg.solve(
        ngram_cosine_kernel(train_texts, train_texts) + 0.5 * np.eye(len(train_texts)),
        targets,
    )
    assert model.outputs.apply(pa.array(test_texts)) == pytest.approx(
        expected, abs=1e-4
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels_by_id = {doc["doc_id"]: doc["lang"] for doc in read(medium_dir)}
    held_out = jobs.document_languages(spark, medium_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels_by_id if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == labels_by_id[row.doc_id] for row in held_out]) >= 0.98
    )


def test_predicts_known_language_or_undetermined_for_every_row(spark, any_corpus):
    docs = read(any_corpus)
    result = jobs.document_languages(spark, any_corpus).collect()
    expected = [
        (doc["doc_id"], not any(map(str.isalpha, doc["text"] or ""))) for doc in docs
    ]
    assert sorted(
        ((row.doc_id, row.lang_pred == "und") for row in result), key=repr
    ) == sorted(expected, key=repr)
    assert {row.lang_pred for row in result} <= {
        doc["lang"] or "und" for doc in docs
    } | {"und"}
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in result)


def test_predictions_ignore_source_and_held_out_labels(spark, tmp_path):
    baseline = collect_sorted_rows(
        jobs.document_languages(
            spark, write_data_folder(tmp_path / "before", TRAINING_DOCUMENTS)
        )
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    modified_docs = [
        doc
        | {"source": "other"}
        | ({"lang": "wrong"} if doc["doc_id"] in held_out_ids else {})
        for doc in TRAINING_DOCUMENTS
    ]
    assert (
        held_out_ids
        and collect_sorted_rows(
            jobs.document_languages(
                spark, write_data_folder(tmp_path / "after", modified_docs)
            )
        )
        == baseline
    )


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark):
    model = LanguageModel.fit(make_documents_df(spark, TRAINING_DOCUMENTS))
    docs = make_texts_df(
        spark,
        ["la mi " * 5_000 + prose(50, 400, "east"), "漢字かな交じり文", "12 34", None],
    )
    assert model.predict(docs).first().lang_pred == "east"
    assert collect_sorted_rows(model.keep_identified(docs), "doc_id") == [(0,)]
    untrained_model = LanguageModel.fit(
        make_documents_df(spark, [make_document(1, "text", lang=None)])
    )
    assert (
        collect_sorted_rows(untrained_model.predict(docs), "lang_pred", "score")
        == [("und", 0.0)] * 4
    )
    assert collect_sorted_rows(untrained_model.keep_identified(docs), "doc_id") == [
        (0,),
        (1,),
    ]


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    labels_df = spark.range(9_000).selectExpr(
        "xxhash64(id % 3000) AS key", "IF(id % 3000 < 3, 'rare', 'usual') AS label"
    )
    samples = [
        build_balanced_sample(df.select("key"), df, max_rows=40)
        for df in (labels_df, labels_df.repartition(7))
    ]
    assert (
        collect_sorted_rows(samples[0].rows) == collect_sorted_rows(samples[1].rows)
        and samples[0].size == 23
    )
    assert collect_sorted_rows(samples[0].rows.groupBy("label", "weight").count()) == [
        ("rare", 1.0, 3),
        ("usual", 149.85, 20),
    ]
