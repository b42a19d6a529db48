"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from playmart.analytics import jobs as analytics
from playmart.operators.joins import skew_join
from playmart.plans.inserts import insert
from playmart.plans.star import Star
from playmart.sources.delivery import Delivery
from playmart.warehouse.schema import SONGPLAYS, USERS
from tests.compare import get_executed_plan


@pytest.fixture
def as_if_large(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_between_aggregations_splits_hot_key(spark, as_if_large, how):
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(1_000).groupBy((F.col("id") % 500).alias("key")).count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.max(joined_df.columns[-1]))
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", how)
    )
    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, lookup_df, ["key"], how)
    )


def test_fact_build_prunes_scan_and_does_not_force_broadcast(
    spark, settings, as_if_large, small_dir
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(Star.of_history(spark, small_dir).rows(SONGPLAYS))
    assert "EqualTo(page,NextSong)" in plan
    assert not re.search("Broadcast|Python|firstname|registration", plan)


def test_parser_codegen_stays_within_jit_method_size_limit(
    spark, settings, small_dir, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    Delivery.archived_in(spark, small_dir).logs.parse().explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )


def test_replicated_dimension_is_broadcast_only_below_threshold(
    spark, settings, small_dir, warehouse
):
    for spec in (SONGPLAYS, USERS):
        insert(warehouse, Star.of_history(spark, small_dir), spec)
    query = "SELECT gender, song_id FROM songplays JOIN users ON songplays.user_id = CAST(users.user_id AS string)"
    assert "hashpartitioning" not in get_executed_plan(warehouse.sql(query))
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_executed_plan(warehouse.sql(query))


@pytest.mark.parametrize(
    "job", [analytics.weekly_song_chart, analytics.top_artists_by_location]
)
def test_top_n_reports_apply_window_group_limit_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.weekly_song_chart,
        analytics.top_artists_by_location,
        analytics.user_listening_profile,
        analytics.page_transitions,
        analytics.weekly_retention,
        analytics.peak_concurrent_plays,
    ],
)
def test_reports_scan_events_once(spark, settings, small_dir, job):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    assert get_executed_plan(job(spark, small_dir)).count("log_events.parquet") == 1
