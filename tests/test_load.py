"""Tests for the load job and its failure recovery. All invalid records are synthetic."""

import pyarrow.parquet as pq
import pytest

from playmart.errors import RejectedRowsError
from playmart.ingest.staging import LOAD_ERRORS, load_records
from playmart.plans import jobs
from playmart.plans.erasure import erase_accounts, find_residual_copies
from playmart.plans.load import LoadPipeline, refresh
from playmart.quality.jobs import not_null_check
from playmart.runtime import literal_rows
from playmart.sources.archive import restore_logs, restore_songs
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import Delivery, log_source
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.admin import reset
from playmart.warehouse.schema import (
    DIMENSIONS,
    QUARANTINE_TABLES,
    SONGPLAYS,
    SONGPLAYS_BY_MONTH,
)
from tests.compare import assert_rows_equal, query_duckdb, collect_sorted_rows
from tests.samples import make_log_line, song, write_delivery

LOG_LINES = [
    make_log_line(),
    make_log_line(),
    "",
    "not json",
    make_log_line(userid=2),
    make_log_line(userid=3, page="Home"),
]
# Listed in pipeline step order.
EXPECTED_ROW_COUNTS = [4, 1, 2, 3, 1, 1, 1]


@pytest.fixture
def delivery(spark, tmp_path):
    return Delivery.at(
        spark,
        *write_delivery(tmp_path / "raw", LOG_LINES, [song(), song(year="unknown")]),
    )


def progress(pipeline):
    _, attempts, row_counts = zip(
        *collect_sorted_rows(pipeline.progress(), "step_no", "attempt", "n_rows")
    )
    return list(attempts), list(row_counts)


def load_restored_files(spark, data_dir, warehouse_dir):
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    LoadPipeline(
        warehouse, Delivery.at(spark, *restore_logs(dataset), restore_songs(dataset))
    ).run()
    return warehouse.read(SONGPLAYS)


@pytest.mark.parametrize("job", [jobs.run_etl, load_restored_files])
def test_load_builds_consistent_star_schema(spark, odd_dir, warehouse, job):
    facts = job(spark, odd_dir, warehouse.folder.uri)
    assert_rows_equal(
        facts.drop("songplay_id"), query_duckdb(odd_dir, "FROM loaded_songplays")
    )
    assert_rows_equal(
        warehouse.read(LOAD_ERRORS).drop("raw_text"),
        query_duckdb(odd_dir, "FROM rejected_records"),
    )
    for spec in DIMENSIONS:
        key = spec.primary_key
        assert (
            facts.dropna(subset=key)
            .join(warehouse.read(spec), key, "left_anti")
            .isEmpty()
        )


def test_second_load_appends_duplicates_and_refresh_removes_them(warehouse, delivery):
    LoadPipeline(warehouse, delivery).run()
    first_facts = collect_sorted_rows(warehouse.read(SONGPLAYS))
    second_load = LoadPipeline(warehouse, delivery)
    second_load.run()
    assert progress(second_load) == (
        [1] * 7,
        [2 * count for count in EXPECTED_ROW_COUNTS],
    )
    assert set(first_facts) < set(collect_sorted_rows(warehouse.read(SONGPLAYS)))
    assert sorted(
        row.n_rows for row in refresh(warehouse, delivery).collect()
    ) == sorted(EXPECTED_ROW_COUNTS)


def test_refresh_clears_previous_rejects_and_preserves_monthly_partitioning(
    spark, warehouse, delivery, tmp_path
):
    reset(warehouse, SONGPLAYS_BY_MONTH)
    refresh(
        warehouse,
        Delivery.at(
            spark,
            *write_delivery(
                tmp_path / "old", ["{", make_log_line(userid=None)], [song()]
            ),
        ),
    )
    refresh(warehouse, delivery)
    assert collect_sorted_rows(warehouse.read(LOAD_ERRORS), "dataset", "line_no") == [
        ("log", 4),
        ("song", 1),
    ]
    assert (
        warehouse.read(QUARANTINE_TABLES["songplays"]).isEmpty()
        and "play_month" in warehouse.read(SONGPLAYS).columns
    )


def test_erasure_purges_account_from_all_files_and_preserves_other_rows(
    spark, warehouse, tmp_path
):
    erased_user = {"userid": 9, "firstname": "Leaver", "location": "Leaver Lane"}
    lines = [
        *LOG_LINES,
        make_log_line(**erased_user),
        make_log_line(**erased_user, ts=None),
        make_log_line(**erased_user, status="x"),
    ]
    LoadPipeline(
        warehouse,
        Delivery.at(spark, *write_delivery(tmp_path / "raw", lines, [song()])),
    ).run()
    rows_before = {
        table.spec.name: collect_sorted_rows(table.read())
        for table in warehouse.tables()
    }
    accounts = literal_rows(spark, [(9,), (9,), (None,), (404,)], user_id="int")

    counts = erase_accounts(warehouse, accounts).filter("rows_before <> rows_after")
    affected_tables = {
        "load_errors",
        "rejected_songplays",
        "rejected_time",
        "songplays",
        "staging_events",
        "users",
    }
    assert {
        (row.table_name, row.user_id, row.rows_after) for row in counts.collect()
    } == {(name, 9, 0) for name in affected_tables}
    assert not any(
        "Leaver" in str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.rglob("*.parquet")
    )
    for name in affected_tables - {"rejected_time"}:
        assert_rows_equal(
            warehouse.sql(f"TABLE {name}"),
            [row for row in rows_before[name] if "Leaver" not in str(row)],
        )
    assert (
        warehouse.open(SONGPLAYS).spec.bucket_by == "user_id"
        and find_residual_copies(warehouse) == []
    )

    reopened_warehouse = Warehouse(spark, warehouse.folder.uri)
    erase_accounts(reopened_warehouse, accounts)
    assert find_residual_copies(reopened_warehouse) == []
    erase_accounts(reopened_warehouse, literal_rows(spark, [(3,)], user_id="int"))
    assert [
        folder.split("/")[-2] for folder in find_residual_copies(reopened_warehouse)
    ] == ["staging_events", "users"]


@pytest.mark.parametrize(
    ("table_name", "step_no", "writer", "rows_committed"),
    [
        ("users", 4, "append_once", 0),
        ("songplays", 3, "append_once", 2),
        ("staging_events", 1, "append_parts", 1),
        ("staging_events", 1, "append_parts", len(LOG_LINES)),
    ],
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, delivery, monkeypatch, table_name, step_no, writer, rows_committed
):
    original_append = getattr(Table, writer)

    def append_then_fail(table, df, label):
        if table.spec.name != table_name:
            return original_append(table, df, label)
        original_append(table, df.limit(rows_committed), label)
        raise ConnectionError

    LoadPipeline(warehouse, delivery, "earlier").run()
    pipeline = LoadPipeline(warehouse, delivery, "nightly")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, writer, append_then_fail)
        pipeline.run(in_order=True)
    for _ in range(2):
        pipeline.run()
        assert progress(pipeline) == (
            [1] * (step_no - 1) + [2] * (8 - step_no),
            [2 * count for count in EXPECTED_ROW_COUNTS],
        )
    assert warehouse.read(LOAD_ERRORS).count() == 2


def test_each_load_reports_its_errors_with_source_line_numbers(
    spark, settings, warehouse, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    for bad_line_numbers in ([1, 17, 40], [23]):
        lines = [
            (
                "not json"
                if line_no in bad_line_numbers
                else make_log_line() * (line_no % 5 > 0)
            )
            for line_no in range(1, 41)
        ]
        logs, mapping, _ = write_delivery(tmp_path / "raw", lines, [])
        load_records(warehouse, log_source(spark, logs, mapping))
    assert sorted(row.line_no for row in warehouse.read(LOAD_ERRORS).collect()) == [
        1,
        17,
        23,
        40,
    ]
    assert warehouse.sql("SELECT * FROM staging_events").count() == 30 + 31


def test_strict_load_reports_first_invalid_record_and_writes_nothing(
    warehouse, delivery
):
    pipeline = LoadPipeline(warehouse, delivery, strict=True)
    with pytest.raises(
        RejectedRowsError, match="log_data/2021/01/a.json, line 4: malformed"
    ):
        pipeline.run()
    assert progress(pipeline) == ([None] * 7, [0] * 7)


def test_strict_load_preserves_completed_steps_on_failure(spark, warehouse, tmp_path):
    delivery = Delivery.at(
        spark, *write_delivery(tmp_path / "raw", [make_log_line(userid=None)], [song()])
    )
    pipeline = LoadPipeline(warehouse, delivery, strict=True)
    with pytest.raises(RejectedRowsError, match="songplays has no user_id"):
        pipeline.run()
    assert progress(pipeline) == ([1, 1, *[None] * 5], [1, 1, *[0] * 5])
