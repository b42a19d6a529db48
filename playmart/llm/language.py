"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, normalised so that
self-similarity is 1. This is the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, "Can characters
reveal your native language?", EMNLP 2014. Texts are compared only with a small set of landmark texts, as in
Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines", NIPS 2000.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    as_rows,
    as_structs,
    unique_counts,
    find,
    mix64,
    parent_indices,
)
from playmart.llm.texts import batched_udf, to_code_points, share, whole_text
from playmart.llm.training import build_balanced_sample
from playmart.operators.ranking import top_k

UNDETERMINED = "und"

_NGRAM_HASH_BITS = 44
_WINDOW_SIZE = 1 << 15
_NGRAMS_PER_MATMUL = 16_384
_LANDMARK_CHARS = 4_096


def has_letter() -> Column:
    return whole_text().rlike(r"\p{L}")


def extract_char_ngrams(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct lowercase character n-grams of length 1 to `max_n`, as text indices and hashes."""
    code_points, sizes = to_code_points(pc.utf8_lower(texts).to_pylist())
    text_bits = parent_indices(sizes).astype(np.uint64) << _NGRAM_HASH_BITS
    # Process overlapping windows to keep sort memory low regardless of text length.
    windows = (
        slice(start, start + _WINDOW_SIZE + max_n - 1)
        for start in range(0, len(code_points) + 1, _WINDOW_SIZE)
    )
    keys, _ = unique_counts(
        np.concatenate(
            [
                _compute_ngram_keys(code_points[window], text_bits[window], max_n)
                for window in windows
            ]
        )
    )
    return (keys >> _NGRAM_HASH_BITS).astype(np.int64), keys & np.uint64(
        (1 << _NGRAM_HASH_BITS) - 1
    )


@dataclass(frozen=True)
class NgramProjection:
    """A linear projection of a text's L2-normalised n-gram presence vector.

    `longest` is the maximum n-gram length, and `matrix` has one row per n-gram hash in `grams`.
    """

    longest: int
    grams: np.ndarray
    matrix: np.ndarray

    @classmethod
    def onto(cls, landmarks: pa.Array, max_n: int) -> NgramProjection:
        """Build the projection whose columns are the landmarks' n-gram presence vectors."""
        landmark_idx, ngrams = extract_char_ngrams(landmarks, max_n)
        vocabulary, _ = unique_counts(ngrams)
        presence = np.zeros((len(vocabulary), len(landmarks)), bool)
        presence[vocabulary.searchsorted(ngrams), landmark_idx] = True
        return cls(max_n, vocabulary, presence)

    def apply(self, texts: pa.Array) -> np.ndarray:
        text_idx, ngrams = extract_char_ngrams(texts, self.longest)
        vocab_idx = find(self.grams, ngrams)
        product = np.zeros((len(texts), self.matrix.shape[1]))
        for start in range(0, len(self.grams), _NGRAMS_PER_MATMUL):
            block = self.matrix[start : start + _NGRAMS_PER_MATMUL]
            in_block = (vocab_idx >= start) & (vocab_idx < start + len(block))
            presence = np.zeros(
                (len(texts), len(block)), np.result_type(block, np.float32)
            )
            presence[text_idx[in_block], vocab_idx[in_block] - start] = 1
            product += presence @ block
        return (
            product
            / np.sqrt(np.bincount(text_idx, minlength=len(texts)).clip(1))[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest classifier with one regression per language. `outputs` is None if there was no training data."""

    languages: list[str]
    outputs: NgramProjection | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 12_000,
        landmarks: int = 256,
        max_n: int = 4,
        ridge: float = 0.01,
    ) -> LanguageModel:
        """Train on at most `max_rows` distinct (text, lang) rows, excluding those with no letters or no `lang`.

        Executors compute the kernel between these rows and the `landmarks`, which are split evenly across languages.
        Only the landmarks and the kernel matrix are collected to the driver.
        """
        labelled = docs.filter(has_letter()).select(
            whole_text().alias("text"), F.col("lang").alias("label")
        )
        labelled = labelled.withColumn("key", F.xxhash64("text"))
        sample = build_balanced_sample(labelled.drop("label"), labelled, max_rows)
        if not sample.labels:
            return cls([], None)

        # Long texts inflate the model, so use them as landmarks only when a language has too few short ones.
        sort_keys = [F.greatest(F.length("text"), F.lit(_LANDMARK_CHARS)), "key"]
        landmarks_df = top_k(
            sample.rows, ["label"], sort_keys, max(1, landmarks // len(sample.labels))
        )
        projection = NgramProjection.onto(
            landmarks_df.toArrow().sort_by("key")["text"].combine_chunks(), max_n
        )
        broadcast_projection = share(docs.sparkSession, projection)
        overlap_udf = batched_udf(
            lambda texts: as_rows(
                broadcast_projection.value.apply(texts).astype(np.float32)
            ),
            "array<float>",
        )
        rows = sample.rows.select(
            "key", "label", overlap_udf("text").alias("overlap")
        ).toArrow()
        rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])

        basis = projection.matrix / np.sqrt(projection.matrix.sum(0), dtype=np.float32)
        kernel = pc.list_flatten(rows["overlap"]).to_numpy().reshape(
            len(rows), -1
        ) * basis.max(0)
        targets = np.eye(len(sample.labels))[
            pc.index_in(rows["label"], pa.array(sample.labels)).to_numpy()
        ]
        coefficients = _solve_ridge(
            kernel, (basis.T @ basis).astype(float), targets, ridge
        )
        # The kernel expansion is (presence @ basis) @ coefficients; precomputing basis @ coefficients is much cheaper.
        weights = (basis @ coefficients.astype(np.float32)).astype(float)
        return cls(sample.labels, NgramProjection(max_n, projection.grams, weights))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score`, the highest regression output clipped to [0, 1].

        Reads only `text`, without truncation, and does not shuffle. Null texts and texts with no letters get `und`
        and 0, as do all texts if the model is untrained. Ties go to the language that sorts first, so a text in an
        unseen script gets an arbitrary language with a score near 0. Duplicate rows are preserved.
        """
        prediction = self._guess(docs)
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.35) -> DataFrame:
        """Keep rows that contain a letter and score at least `min_score`. An untrained model skips the score check.

        The default rejects unknown scripts and fragments too short to classify, but keeps an even mix of two languages.
        """
        with_letters = docs.filter(has_letter())
        return (
            with_letters.filter(self._guess(docs)["score"] >= min_score)
            if self.outputs
            else with_letters
        )

    def _guess(self, docs: DataFrame) -> Column:
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.outputs:
            return unknown
        broadcast_projection = share(docs.sparkSession, self.outputs)
        languages = pa.array(self.languages)

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = broadcast_projection.value.apply(texts).round(9)
            return as_structs(
                lang_pred=languages.take(scores.argmax(1)),
                score=scores.max(1).clip(0, 1),
            )

        return F.when(
            has_letter(),
            batched_udf(predict_batch, "lang_pred string, score double")(whole_text()),
        ).otherwise(unknown)


def _compute_ngram_keys(
    code_points: np.ndarray, text_bits: np.ndarray, max_n: int
) -> np.ndarray:
    """Return distinct keys for n-grams within a single text: text index in the high bits, hash in the low bits."""
    keys = []
    char_hashes = mix64(code_points + GOLDEN_RATIO_64)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for offset in range(max_n):
        end_bits = text_bits[offset:]
        ngram_hashes = (
            ngram_hashes[: len(end_bits)] * GOLDEN_RATIO_64 + char_hashes[offset:]
        )
        keys.append(
            (end_bits | ngram_hashes >> (64 - _NGRAM_HASH_BITS))[
                end_bits == text_bits[: len(end_bits)]
            ]
        )
    return unique_counts(np.concatenate(keys))[0]


def _solve_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for each regression's landmark coefficients, dropping near-zero eigenvalues from collinear landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(is_nonzero.sum()), features.T @ targets
    )
