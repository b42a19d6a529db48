import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs, sharding
from playmart.llm.numbering import number_rows_by_group
from tests.compare import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, read


def assert_contiguous_slots(assigned_df):
    shard_slots = collect_sorted_rows(assigned_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_each_document_gets_one_slot_and_only_moves_to_added_shard(spark, any_corpus):
    result = jobs.document_shards(spark, any_corpus)
    contents = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in read(any_corpus)
    ]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(result)
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        for row in result.collect()
    )
    assert not any(
        name in get_executed_plan(result)
        for name in ("Python", "Arrow", "RDD", "SinglePartition")
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 5: 2.5, 9: 0.5}
    shard_sizes = dict(
        spark.range(40_000)
        .groupBy(sharding.shard_for_key("id", weights))
        .count()
        .collect()
    )
    assert shard_sizes == pytest.approx(
        {shard: 10_000 * weight for shard, weight in weights.items()}, rel=0.05
    )


def test_resharding_minimizes_row_movement(spark):
    ids_df = spark.range(20_000)
    equal_weights = dict.fromkeys(range(4), 1.0)

    def count_reassigned_rows(new_shards, group_col):
        return dict(
            sharding.find_reassigned_rows(ids_df, "id", 4, new_shards)
            .groupBy(group_col)
            .count()
            .collect()
        )

    assert count_reassigned_rows(5, "new_shard") == {4: pytest.approx(4_000, rel=0.05)}
    assert count_reassigned_rows({0: 1, 1: 1, 3: 1}, "old_shard") == {
        2: pytest.approx(5_000, rel=0.05)
    }
    assert count_reassigned_rows(equal_weights | {1: 3.0}, "new_shard") == {
        1: pytest.approx(5_000, rel=0.05)
    }


def test_assignments_are_independent_of_partitioning_and_key_type(spark):
    ids_df = spark.range(500)
    int_ids_df = ids_df.select(F.col("id").cast("int")).repartition(7)
    assert collect_sorted_rows(
        sharding.assign_shards(ids_df, "id", 6)
    ) == collect_sorted_rows(sharding.assign_shards(int_ids_df, "id", 6))


def test_identical_rows_are_numbered_across_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows_by_group(
        spark.range(0, 4_000, 1, 8).selectExpr("1 AS id"), F.col("id"), [F.col("id")]
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(4_000))
    assert len(numbered_df.inputFiles()) >= 3


def test_write_shards_preserves_all_columns(spark, tmp_path):
    docs = make_documents_df(spark, make_edge_case_documents(), clashing=True)
    assigned_df = sharding.assign_shards(docs, "doc_id", 3)
    assert assigned_df.columns == docs.columns
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df)
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: float("nan")}])
def test_rejects_shard_config_without_positive_weights(shards):
    with pytest.raises(ValueError, match="at least one shard"):
        sharding.shard_for_key("id", shards)
