"""Tests for loading whole files, bundles and compacted files. All malformed records are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from playmart.errors import RejectedRowsError
from playmart.ingest import bundles, compaction, staging
from playmart.runtime import literal_rows
from playmart.sources.delivery import SongFiles, song_source
from playmart.sources.files import Prefix, RawRecords
from playmart.sources.packed import parse_bundled_records
from playmart.sources.records import Source
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    MAPPING,
    make_log_line,
    write_delivery,
    write_files,
    write_data_folder,
)


def parse_json_objects(text):
    """Parse concatenated JSON objects, returning an empty list if the text contains anything else."""
    objects = []
    while text := text.lstrip():
        try:
            value, end = json.JSONDecoder().raw_decode(text)
        except ValueError:
            return []
        objects.append(value)
        text = text[end:]
    return objects if all(isinstance(value, dict) for value in objects) else []


def test_rejected_file_loads_after_redelivery(spark, warehouse, tmp_path):
    def load(second_file_text):
        write_files(
            tmp_path / "raw",
            {
                "a.json": f"{make_log_line()}\n\n{make_log_line()}",
                "b.json": second_file_text,
            },
        )
        return staging.load_valid_files(
            warehouse,
            Source.logs(Prefix.of(spark, f"{tmp_path}/raw/").lines(), MAPPING),
        )

    first_file_report = ("a.json", 2, 0, None, True, 2)
    assert_rows_equal(
        load(f"{make_log_line(userid=2)}\n\nbroken"),
        [first_file_report, ("b.json", 2, 1, 3, False, 0)],
    )
    assert_rows_equal(warehouse.read(staging.REFUSED_FILES), [("b.json", 2, 1, 3)])
    assert_rows_equal(
        load(make_log_line(userid=2)),
        [first_file_report, ("b.json", 1, 0, None, True, 1)],
    )
    assert collect_sorted_rows(warehouse.read(STAGING_EVENTS), "userid") == [
        (1,),
        (1,),
        (2,),
    ]


def test_one_invalid_object_rejects_entire_bundle(spark, warehouse):
    valid_json = '{"song_id": "S1", "title": "}{", "extra": {"song_id": "S2"}}'
    invalid_files = {
        "comma": f"{valid_json},{valid_json}",
        "array": f"[{valid_json}]",
        "cut": valid_json + valid_json[:-1],
        "number between": f"{valid_json} 1 {valid_json}",
        "missing comma": '{"a": [{}{}]}',
        "bad year": valid_json + '{"year": "?"}',
    }
    files = {"good": f"\n{valid_json}{valid_json}\n{{}}", "blank": " ", **invalid_files}
    archive_df = literal_rows(
        spark, [*files.items(), ("good", "{")], file_path="string", text="string"
    )
    source = Source.songs(parse_bundled_records(RawRecords(archive_df)))
    with pytest.raises(RejectedRowsError, match="array, line 1: malformed"):
        staging.load_bundles(warehouse, source, strict=True)
    loaded_rows = collect_sorted_rows(
        staging.load_bundles(warehouse, source), "file_path", "object_no", "title"
    )
    assert loaded_rows == [("good", 1, "}{"), ("good", 2, "}{"), ("good", 3, None)]
    assert warehouse.read(STAGING_SONGS).count() == 3
    assert {row.file_path for row in warehouse.read(staging.LOAD_ERRORS).collect()} == {
        *invalid_files,
        "good",
    }


def test_log_objects_may_span_and_share_lines(warehouse, tmp_path):
    lines = [
        make_log_line() + make_log_line(userid=2).replace(", ", ",\n"),
        make_log_line(userid=3, song="}{"),
    ]
    logs, mapping, _ = write_delivery(tmp_path / "raw", lines, [])
    loaded_df = bundles.load_log_files(warehouse, logs, mapping)
    assert collect_sorted_rows(loaded_df, "object_no", "userid") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert warehouse.read(STAGING_EVENTS).count() == 3


def test_large_catalog_loads_in_parts_and_resumes_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("playmart.sources.files.MAX_FILES_PER_SCAN", 2)
    names = ["A/A/1", "A/A/2", "A/B/1", "B1"]
    write_files(
        tmp_path / "songs",
        {name: json.dumps({"title": name}) for name in [*names, "A/_3"]},
    )
    files = SongFiles(spark, f"{tmp_path}/songs")
    original_load_records = staging.load_records
    assert files.parts() == ["songs/A/A", "songs/A/B", "songs/A/_", "songs/B"]

    def load_then_fail(warehouse, source, load_id):
        original_load_records(warehouse, source, load_id=load_id)
        if load_id.endswith(".1"):
            raise ConnectionError

    with pytest.raises(RejectedRowsError, match="songs/A/_3, line 0: hidden_name"):
        staging.load_songs(warehouse, files, strict=True)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(staging, "load_records", load_then_fail)
        staging.load_songs(warehouse, files, load_id="nightly")
    assert collect_sorted_rows(
        staging.load_songs(warehouse, files, load_id="nightly").read(), "title"
    ) == list(zip(names))
    assert collect_sorted_rows(warehouse.read(staging.LOAD_ERRORS), "file_path") == [
        ("songs/A/_3",)
    ]


def test_compacted_source_rejects_other_file_formats(spark, tmp_path):
    write_files(tmp_path, {"songs/1.json": '{"song_id": "S1"}'})
    with pytest.raises(Exception, match="not a line of a compacted file"):
        song_source(spark, f"{tmp_path}/songs", "compacted").parse().collect()


def test_compaction_avoids_small_output_files(spark, warehouse):
    files_df = spark.range(3_500).select(
        F.col("id").cast("string").alias("file_path"), F.lit("{}").alias("text")
    )
    compaction.compact(warehouse, files_df, target_bytes=1)
    assert (
        compaction.read_compacted(warehouse)
        .rows.select("output_file")
        .distinct()
        .count()
        == 3
    )
