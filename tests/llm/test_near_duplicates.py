import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jobs, near_duplicates
from playmart.llm.arrays import mix64
from playmart.llm.darts import signatures
from playmart.llm.near_duplicates import (
    DEFAULT_SIMILARITY,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from playmart.llm.shingles import ShingleSimilarity
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read,
)


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def brute_force_near_duplicates(docs):
    shingle_counts, cluster_labels = [
        count_shingles(doc.get("text")) for doc in docs
    ], list(range(len(docs)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_counts), 2):
        intersection_size = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if 5 * intersection_size >= 4 * (a.total() + b.total() - intersection_size):
            cluster_labels = [
                cluster_labels[i] if label == cluster_labels[j] else label
                for label in cluster_labels
            ]
    expected = []
    for label in set(cluster_labels):
        ids = [
            doc.get("doc_id")
            for doc, doc_label in zip(docs, cluster_labels)
            if doc_label == label
        ]
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return expected


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents_with_random_ids(texts, rng):
    return [
        make_document(doc_id, text)
        for doc_id, text in zip(rng.sample(range(10_000), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("weights", "others"),
    [
        ([1], [4]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([700, 1, 2.5], [300, 9, 1.5]),
        ([1] * 50_000, [2] * 50_000),
    ],
    ids=["one element", "unweighted", "uneven", "large"],
)
def test_signature_match_rate_approximates_weighted_jaccard(weights, others):
    weight_matrix = np.array([weights, others])
    elements = mix64(np.nonzero(weight_matrix)[1].astype(np.uint64))
    signature_a, signature_b = signatures(
        elements, weight_matrix[weight_matrix > 0], (weight_matrix > 0).sum(1), k=4_096
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weight_matrix.min(0).sum() / weight_matrix.max(0).sum(), abs=0.025
    )
    assert len(set(signature_a)) == 4_096


def test_signatures_are_independent_of_batching():
    texts = pa.array([prose(seed, 7 * seed) for seed in range(30)])
    assert DEFAULT_SIMILARITY.sign(texts).to_pylist() == [
        DEFAULT_SIMILARITY.sign(texts[i : i + 1])[0].as_py() for i in range(30)
    ]


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(104)]
    full_texts = pa.array([" ".join(words)] * 2)
    truncated_texts = pa.array([" ".join(words[:84]).upper(), " ".join(words[:83])])
    assert DEFAULT_SIMILARITY.are_alike(full_texts, truncated_texts).to_pylist() == [
        True,
        False,
    ]


def test_near_duplicate_job_matches_brute_force(spark, any_corpus):
    assert_rows_equal(
        jobs.near_duplicate_classes(spark, any_corpus),
        brute_force_near_duplicates(read(any_corpus)),
    )


@pytest.mark.parametrize("block_mass", [1_000, near_duplicates.TARGET_BLOCK_WEIGHT])
def test_finds_duplicate_pairs_that_do_not_match_bucket_representative(
    spark, block_mass
):
    """With band_size=1, variants always share a bucket with the original but have near-duplicates it doesn't match."""
    rng, original = random.Random(0), prose(0, 150)
    variants = [apply_random_edits(original, rng, rng.randint(1, 5)) for _ in range(60)]
    words = original.split()
    excerpts = [
        " ".join(words[start : start + size])
        for start in range(0, 80, 20)
        for size in (60, 62)
    ]
    docs = make_documents_with_random_ids(
        [
            original,
            *variants,
            *(apply_random_edits(text, rng, 2) for text in variants),
            *excerpts,
        ],
        rng,
    )
    assert_rows_equal(
        find_duplicate_clusters(
            make_documents_df(spark, docs), ShingleSimilarity(band_size=1), block_mass
        ),
        brute_force_near_duplicates(docs),
    )


def test_large_cluster_and_shared_passage_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tile_links")
    rng = random.Random(1)
    original = prose(0, 200)
    passage = prose(1, 100)
    duplicates = [original] * 500 + [
        apply_random_edits(original, rng, 2) for _ in range(500)
    ]
    docs = make_documents_with_random_ids(
        duplicates + [f"{passage} {prose(seed, 40)}" for seed in range(2, 502)], rng
    )
    clusters_df = find_duplicate_clusters(make_documents_df(spark, docs))
    assert collect_sorted_rows(
        clusters_df.filter("kept").groupBy("class_size").count()
    ) == [(1, 500), (1_000, 1)]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    docs = make_documents_df(spark, make_edge_case_documents(), clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs))
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [
            row[:1]
            for row in brute_force_near_duplicates(make_edge_case_documents())
            if row[3]
        ],
    )
