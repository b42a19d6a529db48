import json

import pytest

from playmart.cli import main
from playmart.warehouse.schema import SONGPLAYS, USERS
from tests.compare import assert_rows_equal, query_duckdb
from tests.samples import make_log_line, song, write_delivery, write_files


@pytest.fixture
def options(warehouse, tmp_path):
    logs, mapping, songs = write_delivery(tmp_path / "raw", [make_log_line()], [song()])
    return [
        "--warehouse",
        warehouse.folder.uri,
        "--mapping",
        mapping,
        "--songs",
        songs,
        "--logs",
        logs,
    ]


def test_reset_load_merge_and_validate(warehouse, options, capsys):
    validate_cmd = ["validate", *options[:2], "--fail-on-duplicates"]
    for command in (
        ["reset", *options[:2]],
        ["load", *options],
        ["merge", *options],
        validate_cmd,
    ):
        assert main(command) == 0
    assert main(["load", *options]) == 0
    assert main(validate_cmd) == 1
    assert "tables with duplicate keys: 4" in capsys.readouterr().out


def test_vacuum_deduplicates_star_schema_after_repeated_load(
    spark, warehouse, options, tmp_path, capsys
):
    (tmp_path / "load.args").write_text("\n".join(options))
    load_cmd = ["load", f"@{tmp_path}/load.args"]
    warehouse_args = options[:2]
    query = "SELECT level, title, weekday FROM songplays JOIN songs USING (song_id) JOIN time USING (start_time)"
    checks = [
        ["audit", *warehouse_args],
        ["storage", *warehouse_args],
        ["validate", *warehouse_args, "--fail-on-duplicates"],
    ]
    for command in (
        ["reset", *warehouse_args, "--by-month"],
        load_cmd,
        load_cmd,
        ["vacuum", *warehouse_args],
        *checks,
    ):
        assert main(command) == 0
    assert capsys.readouterr().out.count("unused: ") == 5
    assert (
        main(["sql", *warehouse_args, query, "--output", str(tmp_path / "result")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        ("free", "Intro", 5)
    ]


def test_erase_reports_old_folders_pending_deletion(
    spark, warehouse, options, tmp_path, capsys
):
    spark.range(1, 2).toDF("user_id").write.parquet(f"{tmp_path}/leavers")
    assert main(["load", *options]) == 0
    assert main(["erase", *options[:2], "--users", f"{tmp_path}/leavers"]) == 1
    assert (
        warehouse.read(USERS).isEmpty()
        and capsys.readouterr().out.count("still to delete: ") == 3
    )


def test_sync_is_idempotent(warehouse, options):
    for command in (
        ["sync", *options],
        ["sync", *options],
        ["validate", *options[:2], "--fail-on-duplicates"],
    ):
        assert main(command) == 0
    assert warehouse.read(SONGPLAYS).count() == 1


def test_sync_reloads_data_after_reset(warehouse, options):
    for command in (["sync", *options], ["reset", *options[:2]], ["sync", *options]):
        assert main(command) == 0
    assert warehouse.read(SONGPLAYS).count() == warehouse.read(USERS).count() == 1


def test_refresh_with_mistyped_prefix_fails_before_reset(warehouse, options, capsys):
    assert main(["refresh", *options]) == 0
    assert main(["refresh", *options[:-1], options[-1] + "_typo"]) == 1
    assert "nothing found" in capsys.readouterr().err
    assert warehouse.read(SONGPLAYS).count() == 1


def test_refresh_loads_compacted_and_bundled_song_formats(
    warehouse, options, tmp_path, capsys
):
    assert main(["compact", *options[:2], *options[4:6]]) == 0
    compacted_args = capsys.readouterr().out.rpartition("with: ")[2].split()
    write_files(
        tmp_path,
        {
            "bulk/1.json": json.dumps(song(title="Other"), indent=1)
            + json.dumps(song(song_id="S2"))
        },
    )
    bundled_args = ["--song-format", "bundled", "--songs", f"{tmp_path}/bulk"]
    for song_args, song_id in ((compacted_args, "S1"), (bundled_args, "S2")):
        assert main(["refresh", *options, *song_args]) == 0
        assert_rows_equal(warehouse.read(SONGPLAYS).select("song_id"), [(song_id,)])


def test_seed_populates_star_schema_from_history(small_dir, warehouse):
    assert main(["seed", "--data", small_dir, "--warehouse", warehouse.folder.uri]) == 0
    assert_rows_equal(
        warehouse.read(SONGPLAYS).drop("songplay_id"),
        query_duckdb(small_dir, "FROM songplays"),
    )
