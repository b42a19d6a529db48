"""Training data sampling for classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import top_k
from playmart.runtime import materialize

MAX_LABELS = 1_000


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fixed 25% holdout set for measuring accuracy. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


@dataclass(frozen=True)
class TrainingSample:
    """Materialised examples with their `key`, `label` and `weight`, the number of examples each one represents."""

    rows: DataFrame
    labels: list
    size: int


def build_balanced_sample(
    examples: DataFrame, labels: DataFrame, max_rows: int
) -> TrainingSample:
    """Sample up to `max_rows` distinct labelled examples, with an equal quota per label but at least one of each.

    `examples` have a `key` that is a 64-bit hash of their other columns, and `labels` are (key, label) rows. The
    smallest keys are selected, so the sample is independent of partitioning and duplicate texts count once.
    Only the sampled examples are shuffled.
    """
    labels = materialize(
        labels.filter("label IS NOT NULL").select("key", "label").distinct(), "labels"
    )
    counts = dict(labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    quota = max(1, max_rows // max(1, len(counts)))

    count_by_label = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )
    label_count = count_by_label[F.col("label")] if counts else F.lit(1)
    # Downsample frequent labels, as each is ranked in one task. Uniform keys leave a safe margin over the quota.
    candidates = labels.filter(
        F.col("key") / 2.0**64 + 0.5 <= (2 * quota + 50) / label_count
    )
    sampled_keys = top_k(candidates, ["label"], ["key"], quota)
    sampled_keys = sampled_keys.select(
        "key", "label", F.greatest(label_count / quota, F.lit(1.0)).alias("weight")
    )
    sample_df = materialize(
        examples.join(F.broadcast(sampled_keys), "key").distinct(), "sample"
    )
    return TrainingSample(
        sample_df, sorted(counts), sum(min(count, quota) for count in counts.values())
    )
