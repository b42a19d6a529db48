"""Pipeline from raw documents to training sequences: language filter, quality filter, near-deduplication, packing.

Each stage consumes the previous stage's output. Intermediate results are materialized so that executor loss never
forces a full recompute. All stages but the last only filter rows, preserving their values and any extra columns.
Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import jobs
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.runtime import materialize, repartition_if_needed


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's labelled languages."""
    return jobs.fit_language_model(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a model trained on the `labels` table. Keep all if none is labelled."""
    return jobs.fit_quality_model(
        docs, jobs.read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return jobs.build_packing_index(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing index of the retained documents."""
    docs = repartition_if_needed(jobs.read_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
