"""Profile raw deliveries without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.json_text import JSON_OBJECT_SCHEMA, with_json_object
from playmart.functions.text import ascii_lower, is_blank
from playmart.operators.joins import union_all
from playmart.runtime import literal_rows
from playmart.sources.files import Prefix
from playmart.sources.records import Source


def compute_prefix_coverage(prefix: Prefix, original_prefix: str) -> DataFrame:
    """Count the non-blank lines in each file matching a prefix, omitting files that have none.

    `original_prefix` applies to the original paths, which differ from the storage paths of some restored files.
    """
    counts_by_uri = prefix.lines().rows.filter(~is_blank("text")).groupBy("uri").count()
    grouped_by_path = counts_by_uri.groupBy(
        prefix.file_path(F.col("uri")).alias("file_path")
    )
    counts = grouped_by_path.agg(F.sum("count").alias("n_records")).filter(
        F.col("file_path").startswith(original_prefix)
    )
    return counts.select(F.lit(original_prefix).alias("prefix"), "*")


def detect_schema_drift(source: Source) -> DataFrame:
    """Count the records in which each expected or observed top-level key is present, null or missing.

    A renamed key silently loads as null; this report flags it as 'case_variant' or 'unknown'.
    """
    key_set_counts = _count_records_by_key_set(source.raw.rows)
    key = F.col("json_key")
    observed_keys = key_set_counts.withColumn(
        "json_key", F.explode(F.array_distinct("keys"))
    )
    observed_keys = observed_keys.withColumn(
        "is_null", F.element_at("nulls", F.array_position("keys", key).cast("int"))
    )
    expected_keys = literal_rows(
        key_set_counts.sparkSession,
        [(name,) for name in source.keys],
        json_key="string",
    )
    counts = (
        union_all([observed_keys.select("json_key", "is_null", "count"), expected_keys])
        .groupBy("json_key")
        .agg(
            total("count").alias("n_present"),
            total("count", where=F.col("is_null")).alias("n_null"),
        )
    )
    is_case_variant = F.array_contains(
        F.transform(F.lit(source.keys), ascii_lower), ascii_lower(key)
    )
    return counts.select(
        F.lit(source.dataset).alias("dataset"),
        "json_key",
        F.when(key.isin(source.keys), "expected")
        .when(is_case_variant, "case_variant")
        .otherwise("unknown")
        .alias("kind"),
        "n_present",
        "n_null",
        (key_set_counts.agg(total("count")).scalar() - F.col("n_present")).alias(
            "n_missing"
        ),
    )


def _count_records_by_key_set(raw_df: DataFrame) -> DataFrame:
    """Count records by their `keys` and per-key null flags (`nulls`). Most records share a few combinations."""
    records = with_json_object(raw_df, "text", JSON_OBJECT_SCHEMA, "record").filter(
        F.col("record").isNotNull()
    )
    # Reverse so that the last occurrence of a duplicate key takes precedence, as it does when loading.
    keys = F.reverse(F.map_keys("record"))
    values = F.reverse(F.map_values("record"))
    return records.groupBy(
        keys.alias("keys"), F.transform(values, F.isnull).alias("nulls")
    ).count()
