"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

- `documents`: doc_id, text, lang, source, n_chars.
- `labels`: doc_id and a quality label of 0 or 1, for a subset of the documents.
- `embeddings`: vec_id, embedding.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import packing, rules, sentence_pieces, sharding
from playmart.llm.language import LanguageModel
from playmart.llm.near_duplicates import find_duplicate_clusters
from playmart.llm.quality_model import QualityModel
from playmart.llm.search import find_nearest_neighbours
from playmart.llm.token_counts import count_tokens
from playmart.llm.training import is_held_out
from playmart.runtime import materialize, repartition_if_needed

# Matches the first sentence, then each remaining line or partial line. Matches include trailing whitespace.
LEAD_AND_PARAGRAPH_PATTERN = re.compile(
    r"(?P<lead>\A(?=.)[^\n.!?]*[.!?]*\s*)|(?P<paragraph>[^\n]+\s*)", re.DOTALL
)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead and paragraphs. The counts sum to `doc_tokens`.

    A token that crosses a boundary is assigned to the section containing its middle character. An empty document
    produces one row with a null section and zero counts.
    """
    token_counts = count_tokens(
        _read_documents(spark, data_dir), LEAD_AND_PARAGRAPH_PATTERN
    )
    sections = token_counts.select(
        "doc_id", "n_tokens", F.posexplode_outer("sections").alias("section", "counts")
    )
    sections = sections.select(
        "doc_id", "section", "counts.*", F.col("n_tokens").alias("doc_tokens")
    )
    return sections.fillna(0, ["tokens", "crossing_tokens", "fractional_tokens"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score, training on the documents that are not `held_out`."""
    docs = _read_documents(spark, data_dir)
    return (
        fit_language_model(docs)
        .predict(docs)
        .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """For each embedding whose ID is divisible by `every`, find the top `k` other embeddings by inner product.

    Components are first quantised to `floor(256 * x)`, so scores are exact integers.
    """
    quantised = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(256 * x)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % every == 0), vectors, k
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, plus the `grown_shard` it would get if one shard were added.

    `size` is the text length in bytes plus 16 bytes of record overhead. `law`, the sharding strategy, is `key`:
    the shard depends only on the document ID.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        records, "doc_id", n_shards, ties=("size", "text_crc32")
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", n_shards + 1)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token IDs."""
    return build_packing_index(_read_documents(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed training sequences, with their token IDs and the start offset of each document."""
    return packing.assemble_sequences(
        packing.assign_pieces_to_sequences(
            packing.tokenize_and_split(_read_documents(spark, data_dir))
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class, training on labelled documents that are not `held_out`."""
    docs = _read_documents(spark, data_dir)
    scored = fit_quality_model(docs, read_table(spark, data_dir, "labels")).predict(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_duplicate_clusters(_read_documents(spark, data_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check whether they round-trip to the original text."""
    encoded = sentence_pieces.encode(
        _read_documents(spark, data_dir), sentence_pieces.load_model()
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the standard policy."""
    metrics = materialize(
        rules.rule_ledger(read_table(spark, data_dir, "documents")), "rule-ledger"
    )
    results = rules.apply_policy(metrics, rules.STANDARD_POLICY).withColumn(
        "base_failed", ~rules.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words affected by removing or adding the rule."""
    return rules.compute_ablations(
        rules.rule_ledger(read_table(spark, data_dir, "documents"))
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    return LanguageModel.fit(docs.filter(~is_held_out()))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit with the log4 bucket of `n_chars` as the only metadata; language and source must not affect the score."""
    length_bucket = F.floor(F.log(4.0, F.col("n_chars")))
    return QualityModel.fit(
        docs.filter(~is_held_out()), labels, metadata=[length_bucket]
    )


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token IDs with their checksum."""
    return packing.assign_pieces_to_sequences(
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
