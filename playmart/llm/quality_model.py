"""A factorisation machine for classifying text quality; see Rendle, "Factorization Machines", ICDM 2010.

Each feature has a linear weight and a short vector of latent factors. Two features interact through the dot product
of their factors, so a word can contribute differently in a list than in prose. The sum of all pairwise interactions
is (square of the sum - sum of the squares) / 2, which takes time linear in the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import as_rows, parent_indices
from playmart.llm.quality_features import (
    METADATA_FEATURE_OFFSET,
    N_FEATURES,
    SparseRows,
    features,
)
from playmart.llm.texts import batched_udf, share, whole_text
from playmart.llm.training import build_balanced_sample
from playmart.operators.joins import skew_join
from playmart.runtime import materialize

QUALITY_THRESHOLD = 0.7

_CHUNK_BYTES = 1 << 20
_ROWS_PER_SHARD = 4_096
_AVERAGING_ROUNDS = 2
_TRAINING_STEPS = 150
_BATCH_SIZE = 64
# Word and metadata features are numerous and sparse, so they are regularised more strongly than the text statistics.
_LEARNING_RATES = {"statistics": 1.0, "sparse": 0.1, "factors": 0.05}
_REGULARISATION_STRENGTHS = {"statistics": 1e-5, "sparse": 1e-3}


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier. `parameters` has one row per feature: its linear weight, then its latent factors."""

    parameters: np.ndarray
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        rank: int = 8,
        max_rows: int = 16_000,
    ) -> QualityModel:
        """Train on at most `max_rows` distinct (doc_id, text) rows that have a (doc_id, quality) label of 0 or 1.

        `metadata` expressions on `docs` are categorical features, with null as its own category. Conflicting labels
        are both used. Executors train on shards of the sample, and their parameters are averaged after each round.
        Without any labels, the model scores everything 0.5.
        """
        doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
        inputs = docs.select(
            doc_id, whole_text().alias("text"), _hash_metadata(metadata).alias("tags")
        )
        inputs = inputs.withColumn("key", F.xxhash64("text", "tags"))
        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .select(doc_id, F.col("quality").cast("int").alias("label"))
            .distinct()
        )
        labelled = skew_join(inputs.select("doc_id", "key"), valid_labels, ["doc_id"])
        sample = build_balanced_sample(inputs.drop("doc_id"), labelled, max_rows)
        parameters = np.zeros((N_FEATURES, 1 + rank), np.float32)
        if not sample.labels:
            return cls(parameters, metadata)

        vector_schema = "index array<int>, value array<float>"
        features_udf = batched_udf(
            lambda texts, metadata_hashes: features(texts, metadata_hashes).to_arrow(),
            vector_schema,
            _CHUNK_BYTES,
        )
        shard_id = F.pmod("key", F.lit(math.ceil(sample.size / _ROWS_PER_SHARD))).alias(
            "shard"
        )
        examples = sample.rows.select(
            shard_id,
            "key",
            "label",
            "weight",
            features_udf("text", "tags").alias("vector"),
        )
        examples = materialize(examples, "examples")
        parameters[:, 1:] = np.random.default_rng(0).normal(0, 0.01, (N_FEATURES, rank))
        for seed in range(_AVERAGING_ROUNDS):
            parameters = _train_shards(examples, parameters, seed)
        return cls(parameters, metadata)

    def predict(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= `threshold`, otherwise 0).

        Scoring uses the full text and needs no shuffle. A null text is treated as empty and scored on its statistics
        and metadata alone. Identical inputs get identical scores, and duplicate rows are preserved.
        """
        scored = docs.withColumn("score", self._score(docs))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`. A model fitted without labels keeps every row."""
        return (
            docs.filter(self._score(docs) >= threshold)
            if self.parameters.any()
            else docs
        )

    def _score(self, docs: DataFrame) -> Column:
        shared_parameters = share(docs.sparkSession, self.parameters)

        def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    compute_logits(
                        shared_parameters.value, features(texts, metadata_hashes)
                    )[0]
                )
            )

        return batched_udf(score_batch, "double", _CHUNK_BYTES)(
            whole_text(), _hash_metadata(self.metadata)
        )


def compute_logits(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the sum of its latent factors, weighted by feature value."""
    terms = parameters.take(rows.index, axis=0) * rows.value[:, None]
    totals = rows.totals(terms).astype(float)
    factors = terms[:, 1:]
    sum_of_squares = rows.totals(np.einsum("ij,ij->i", factors, factors))
    return (
        totals[:, 0] + ((totals[:, 1:] ** 2).sum(1) - sum_of_squares) / 2,
        totals[:, 1:],
    )


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean logistic loss with respect to `parameters`."""
    logits, factor_sums = compute_logits(parameters, rows)
    row_indices = parent_indices(rows.sizes)
    linear_grads = ((_sigmoid(logits) - labels) / len(labels))[row_indices] * rows.value
    other_factors = (
        factor_sums[row_indices] - parameters[rows.index, 1:] * rows.value[:, None]
    )
    grad_columns = [
        linear_grads,
        *(linear_grads * factor for factor in other_factors.T),
    ]
    return np.array(
        [np.bincount(rows.index, column, len(parameters)) for column in grad_columns],
        parameters.dtype,
    ).T


def train(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Optimise `parameters` with mini-batch AdaGrad, sampling rows in proportion to `sample_weights`."""
    is_statistic = np.arange(len(parameters))[:, None] < METADATA_FEATURE_OFFSET
    l2_penalty = np.where(
        is_statistic,
        _REGULARISATION_STRENGTHS["statistics"],
        _REGULARISATION_STRENGTHS["sparse"],
    ).astype(np.float32)
    learning_rates = np.full_like(parameters, _LEARNING_RATES["factors"])
    learning_rates[:, :1] = np.where(
        is_statistic, _LEARNING_RATES["statistics"], _LEARNING_RATES["sparse"]
    )
    squared_grad_sum = np.full_like(parameters, 1e-4)
    for batch in np.random.default_rng(seed).choice(
        len(labels),
        (_TRAINING_STEPS, _BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    ):
        grad = (
            compute_gradient(parameters, rows.take(batch), labels[batch])
            + l2_penalty * parameters
        )
        squared_grad_sum += grad**2
        parameters = parameters - learning_rates * grad / np.sqrt(squared_grad_sum)
    return parameters


def _train_shards(examples: DataFrame, parameters: np.ndarray, seed: int) -> np.ndarray:
    shared_parameters = share(examples.sparkSession, parameters)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("label", "ascending")])
        rows = SparseRows.from_arrow(shard["vector"].combine_chunks())
        trained = train(
            shared_parameters.value,
            rows,
            shard["label"].to_numpy(),
            shard["weight"].to_numpy(),
            seed,
        )
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": as_rows(trained.reshape(1, -1))}
        )

    shards = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard bigint, parameters array<float>")
        .toArrow()
    )
    trained = (
        shards.sort_by("shard")["parameters"].combine_chunks().flatten().to_numpy()
    )
    return trained.reshape(-1, *parameters.shape).mean(0)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(index), column.cast("string"))
        for index, column in enumerate(metadata)
    ]
    return F.array(*hashes).cast("array<bigint>")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
