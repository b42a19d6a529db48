import math

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(doc_id, doc_id % 2) for doc_id in range(14)] + [
        (None, 1),
        (13, 0),
        (13, 1),
        (14, None),
        (99, 1),
    ]
    vectors = [
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 1.0],
        [0.0, 0.0],
        [0.5, -0.001],
        [0.5, -0.001],
        [-2.0, 9],
    ]
    return corpus.write_data_folder(
        tmp_path_factory.mktemp("odd-corpus"),
        corpus.make_edge_case_documents(),
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels],
        [
            {"vec_id": 50 * i, "embedding": vector}
            for i, vector in enumerate(vectors, -5)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_data_folder(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
