import os
import subprocess
import sys

from pyspark import cloudpickle

import corpus_pipeline
from playmart.llm.near_duplicates import DEFAULT_SIMILARITY
from playmart.runtime import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    junk,
    prose,
    read,
    write_data_folder,
)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    languages = list(SYLLABLES) * 40
    clean = [
        make_document(doc_id, prose(doc_id, 60 + doc_id, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    low_quality = [
        make_document(200 + i, junk(200 + i // 3, lang), lang)
        for i, lang in enumerate(languages[:45])
    ]
    duplicates = [
        doc | {"doc_id": 300 + doc["doc_id"], "text": doc["text"] + " Ra."}
        for doc in clean[:9]
    ] + clean[:2]
    unknown_language = [
        make_document(400, None),
        make_document(401, "1 2 3"),
        make_document(402, "漢字かな交じり文", lang=None),
    ]
    labels = [
        {"doc_id": doc["doc_id"], "quality": int(doc in clean)}
        for doc in clean[20:] + low_quality[9:]
    ]
    data_dir = write_data_folder(
        tmp_path, clean + low_quality + duplicates + unknown_language, labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    input_rows = set(collect_sorted_rows(docs))
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected in zip(
        filter_stages,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert (
            docs.dtypes == input_dtypes and set(collect_sorted_rows(docs)) <= input_rows
        )
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            doc["doc_id"] for doc in expected
        )
    assert sorted(row.doc_id for row in pack(spark, docs, data_dir).collect()) == list(
        range(len(clean))
    )


def test_pipeline_packs_each_retained_piece_once(spark, any_corpus):
    packed_rows = corpus_pipeline.run(spark, any_corpus).collect()
    assert {row.doc_id for row in packed_rows} <= {
        doc["doc_id"] for doc in read(any_corpus) if doc["text"]
    }
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert len({row.ids_crc32 for row in packed_rows}) == len(packed_rows)
    assert bool(packed_rows) == bool(read(any_corpus))


def test_pickled_tasks_run_without_library_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(len(pickle.load(sys.stdin.buffer)(pyarrow.array(['a text']))))"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    pickled_task = cloudpickle.dumps(DEFAULT_SIMILARITY.sign)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, env=env
        )
        == b"1\n"
    )
