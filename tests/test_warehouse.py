import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart.runtime import run_concurrently, literal_rows, materialize
from playmart.warehouse import Table, TableSpec, Warehouse, admin, maintenance
from playmart.warehouse.revisions import PartitionRewriter
from playmart.warehouse.schema import SONGS, STAGING_EVENTS, USERS
from tests.compare import (
    assert_rows_equal,
    list_table_files,
    get_executed_plan,
    local_path,
    collect_sorted_rows,
)

PARTITIONED_SPEC = TableSpec(
    "daily", {"day": "date", "n": "int"}, partition_by=("day",)
)
BUCKETED_SPEC = TableSpec(
    "keyed",
    {"id": "bigint", "key": "bigint"},
    primary_key="id",
    identity=True,
    bucket_by="key",
)
PLAIN_SPEC = TableSpec("plain", {"id": "bigint"})
MONDAY, TUESDAY, WEDNESDAY = (dt.date(2021, 1, day) for day in (4, 5, 6))


def daily(spark, *rows):
    return literal_rows(spark, rows, **PARTITIONED_SPEC.columns)


def failing_rows(spark):
    return spark.range(4_000, numPartitions=8).filter(
        "assert_true(id < 3999, 'made to fail') IS NULL"
    )


def reopen_at_new_location(warehouse, tmp_path):
    """Copy the warehouse to a location unknown to the catalog and open it, simulating a new process."""
    shutil.copytree(local_path(warehouse.folder.uri), tmp_path / "it's a copy")
    return Warehouse(warehouse.spark, str(tmp_path / "it's a copy"))


def test_reset_truncates_only_staging_and_star_schema_tables(
    spark, warehouse, tmp_path
):
    warehouse.create(USERS).append(
        literal_rows(spark, [(1, "a", "b", "F", "free")], **USERS.columns)
    )
    warehouse.create(PARTITIONED_SPEC).append(daily(spark, (MONDAY, 1)))
    warehouse = reopen_at_new_location(warehouse, tmp_path)
    for _ in range(2):
        admin.reset(warehouse)
        assert_rows_equal(
            admin.describe(warehouse),
            [
                ("staging_events", 18, None, None, None, None, 0),
                ("staging_songs", 10, None, None, None, None, 0),
                ("songplays", 9, "songplay_id", "key", "user_id", None, 0),
                ("users", 5, "user_id", "all", None, "user_id", 0),
                ("songs", 5, "song_id", "key", "artist_id", "song_id", 0),
                ("artists", 5, "artist_id", "all", None, "artist_id", 0),
                ("time", 7, "start_time", "key", "year", None, 0),
            ],
        )
    assert_rows_equal(warehouse.read(PARTITIONED_SPEC), [(MONDAY, 1)])


def test_run_does_not_delete_preexisting_files(spark, warehouse, tmp_path):
    warehouse.replace(PLAIN_SPEC, spark.range(3))
    warehouse = reopen_at_new_location(warehouse, tmp_path)
    root = local_path(warehouse.folder.uri)
    existing_table = warehouse.open(PLAIN_SPEC)
    (root / "plain/notes.txt").write_text("somebody else's file")
    files_before = set(root.rglob("*"))
    for n_rows in range(4):
        warehouse.replace(PLAIN_SPEC, spark.range(n_rows))
    warehouse.drop(PLAIN_SPEC)
    assert not warehouse.exists(PLAIN_SPEC)
    assert files_before <= set(root.rglob("*"))
    unused_versions = [local_path(uri).name for uri in warehouse.unused_folders()]
    assert unused_versions[0] == existing_table.version and len(unused_versions) == 3


def test_only_staging_tables_may_exist_before_creation(warehouse):
    warehouse.create(STAGING_EVENTS)
    admin.create_tables(warehouse)
    with pytest.raises(FileExistsError, match="songplays"):
        admin.create_tables(warehouse)


def test_reading_does_not_create_a_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(SONGS)
    assert not warehouse.exists(SONGS)


def test_reopened_table_preserves_bucketing_and_avoids_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "first"), buckets=7)
    warehouse.create(BUCKETED_SPEC).append(spark.range(100).toDF("key"))
    table = reopen_at_new_location(warehouse, tmp_path).open(BUCKETED_SPEC)
    assert table.buckets == 7
    assert table.read().filter("key = 42").count() == 1
    assert "Exchange" not in get_executed_plan(table.read().groupBy("key").count())


def test_identity_values_start_at_zero_and_increase_across_appends(spark, warehouse):
    table = warehouse.create(BUCKETED_SPEC)
    table.append(spark.range(50).toDF("key"))
    for end in (70, 70, 90):
        table.append_new(spark.range(40, end).toDF("key"))
    rows = sorted(collect_sorted_rows(table.read()))
    assert rows[0][0] == 0 and len({row_id for row_id, _ in rows}) == len(rows) == 90
    assert {key for _, key in rows[:50]} == set(range(50)) and {
        key for _, key in rows[:70]
    } == set(range(70))


def test_skewed_bucket_is_written_by_multiple_tasks(spark, settings, warehouse):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    table = warehouse.create(BUCKETED_SPEC)
    table.append(
        spark.range(200_000, numPartitions=8).select(
            F.lit(77).cast("bigint").alias("key")
        )
    )
    assert len(list_table_files(table)) > 1
    assert table.read().select("id").distinct().count() == 200_000


def test_failed_append_commits_no_rows(spark, warehouse):
    table = warehouse.create(PLAIN_SPEC)
    with pytest.raises(Exception, match="made to fail"):
        table.append(failing_rows(spark))
    assert table.read().count() == 0


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(PLAIN_SPEC, spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(PLAIN_SPEC, failing_rows(spark))
    assert_rows_equal(warehouse.read(PLAIN_SPEC), [(0,), (1,)])
    assert warehouse.unused_folders() == []


def test_replace_can_read_target_table_and_is_visible_to_other_sessions(
    spark, warehouse
):
    other_warehouse = Warehouse(spark.newSession(), warehouse.folder.uri)
    warehouse.replace(PARTITIONED_SPEC, daily(spark, (MONDAY, 1), (TUESDAY, 2)))
    assert other_warehouse.read(PARTITIONED_SPEC).count() == 2
    warehouse.replace(
        PARTITIONED_SPEC, warehouse.read(PARTITIONED_SPEC).filter("n = 2")
    )
    assert_rows_equal(other_warehouse.read(PARTITIONED_SPEC), [(TUESDAY, 2)])
    assert_rows_equal(other_warehouse.sql("SELECT n FROM daily"), [(2,)])


def test_append_once_retry_writes_only_missing_rows_for_its_label(spark, warehouse):
    table = warehouse.create(PARTITIONED_SPEC)
    rows = [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)]
    table.append_once(daily(spark, rows[0]), "batch-1")
    table.append_once(daily(spark, *rows), "batch-1-2")
    table.append(daily(spark, *rows))
    for _ in range(2):
        table.append_once(daily(spark, *rows), "batch-1")
        assert_rows_equal(table.read(), rows * 3)


@pytest.mark.parametrize("max_hashes", [0, 1_000])
def test_append_new_deduplicates_against_affected_partitions_only(
    spark, warehouse, monkeypatch, max_hashes
):
    monkeypatch.setattr("playmart.operators.joins.MAX_BROADCAST_HASHES", max_hashes)
    table = warehouse.create(PARTITIONED_SPEC)
    table.append(daily(spark, (MONDAY, 1), (TUESDAY, 2), (TUESDAY, None)))
    (monday_file,) = (uri for uri in list_table_files(table) if str(MONDAY) in uri)
    local_path(monday_file).write_text("made unreadable for the test")
    rows = [(TUESDAY, 2), (TUESDAY, None), (TUESDAY, 3), (WEDNESDAY, 2)]
    for batch in (rows * 2, rows, []):
        table.append_new(daily(spark, *batch))
    assert_rows_equal(table.read_partitions([TUESDAY, WEDNESDAY]), rows)

    unpartitioned_table = warehouse.create(BUCKETED_SPEC)
    for end in (5, 9):
        unpartitioned_table.append_new(spark.range(end).toDF("key"))
    assert_rows_equal(
        unpartitioned_table.read().select("key"), [(key,) for key in range(9)]
    )


def test_repeated_append_new_with_narrower_type_adds_no_rows_or_files(spark, warehouse):
    table = warehouse.create(PLAIN_SPEC)
    for _ in range(3):
        table.append_new(spark.range(1).selectExpr("7 AS id"))
    assert_rows_equal(table.read(), [(7,)])
    assert len(list_table_files(table)) == 1


def test_storage_report_counts_empty_files(spark, warehouse):
    table = warehouse.create(PLAIN_SPEC)
    for n_rows in (2, 0, 0):
        table.append(spark.range(n_rows, numPartitions=1))
    file_sizes = [local_path(uri).stat().st_size for uri in list_table_files(table)]
    assert_rows_equal(
        maintenance.storage_report(warehouse),
        [("plain", 2, 3, 3, sum(file_sizes), max(file_sizes))],
    )


def test_partition_rewrite_overwrites_and_truncates_only_target_partitions(
    spark, warehouse
):
    table = warehouse.create(PARTITIONED_SPEC)
    PartitionRewriter(table).revise(
        daily(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3))
    )
    for _ in range(2):
        doubled_df = table.read_partitions([MONDAY]).withColumn("n", F.col("n") * 2)
        PartitionRewriter(table).revise(doubled_df, [MONDAY, TUESDAY], label="double")
    assert_rows_equal(table.read(), [(MONDAY, 2), (WEDNESDAY, 3)])
    assert_rows_equal(
        table.read_files().select("day", "n"), [(MONDAY, 2), (WEDNESDAY, 3)]
    )


def test_partition_rewrite_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.replace(PARTITIONED_SPEC, daily(spark, (MONDAY, 1), (TUESDAY, 2)))
    with pytest.raises(ValueError, match=str(TUESDAY)):
        PartitionRewriter(table).revise(daily(spark, (TUESDAY, 3)), [MONDAY])
    assert_rows_equal(
        PartitionRewriter(table).table.read(), [(MONDAY, 1), (TUESDAY, 2)]
    )


def test_interrupted_partition_rewrite_is_recovered_by_next_writer(
    spark, warehouse, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(table, df):
        table.empty_partition(MONDAY)
        raise ConnectionError

    table = warehouse.create(PARTITIONED_SPEC)
    table.append(daily(spark, (MONDAY, 1), (TUESDAY, 2)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite", truncate_partition_and_fail)
        PartitionRewriter(table).revise(table.read().withColumn("n", F.col("n") + 10))
    rewriter = PartitionRewriter(
        reopen_at_new_location(warehouse, tmp_path).open(PARTITIONED_SPEC)
    )
    assert_rows_equal(rewriter.table.read(), [(MONDAY, 11), (TUESDAY, 12)])


def test_vacuum_deduplicates_keeping_first_id_and_compacts_files(spark, warehouse):
    table = warehouse.create(BUCKETED_SPEC)
    keys_df = literal_rows(spark, [(key,) for key in [*range(20), None]], key="bigint")
    table.append(keys_df)
    original_rows = collect_sorted_rows(table.read())
    n_files = len(list_table_files(table))
    table.append(keys_df)
    table.ledger.record("finished-batch")
    assert_rows_equal(
        maintenance.vacuum(warehouse, [BUCKETED_SPEC]), [("keyed", 42, 21)]
    )
    table = warehouse.open(BUCKETED_SPEC)
    assert (
        collect_sorted_rows(table.read()) == original_rows
        and len(list_table_files(table)) == n_files
    )
    assert "finished-batch" in table.ledger


def test_storage_report_matches_files_on_disk(spark, warehouse):
    assert maintenance.storage_report(warehouse).isEmpty()
    warehouse.create(PLAIN_SPEC)
    table = warehouse.replace(
        PARTITIONED_SPEC, daily(spark, (MONDAY, 1), (MONDAY, 1), (TUESDAY, None))
    )
    file_sizes = [local_path(uri).stat().st_size for uri in list_table_files(table)]
    expected = [
        ("daily", 3, 2, 2, sum(file_sizes), max(file_sizes)),
        ("plain", 0, 0, 0, 0, None),
    ]
    assert_rows_equal(maintenance.storage_report(warehouse), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for uri in files
    )


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
