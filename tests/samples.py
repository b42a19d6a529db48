"""Test data factories and data folder writers. All users, songs and malformed records are synthetic."""

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.functions.calendar import DAY_MS, HOUR_MS, midnight_ms
from playmart.plans.star import Star
from playmart.sources.dataset import SCHEMAS, to_staging_types

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page registration "
    "sessionId song status ts userAgent userId"
).split()
MAPPING = [f"$.{key}" for key in LOG_KEYS]
NEW_YEAR_MS = midnight_ms(dt.date(2021, 1, 1))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_event(**overrides):
    """Return a play event that matches `song()`, with optional field overrides."""
    track = {"artist": "Ana", "song": "Intro", "length": 200.2, "page": "NextSong"}
    context = {
        "ts": NEW_YEAR_MS,
        "userid": 1,
        "sessionid": 1,
        "level": "free",
        "log_day": dt.date(2021, 1, 1),
    }
    return track | context | overrides


def song(**overrides):
    return {
        "song_id": "S1",
        "title": "Intro",
        "artist_id": "A1",
        "artist_name": "Ana",
        "duration": 199.7,
    } | overrides


def make_log_line(**overrides):
    record = make_event(**overrides)
    return json.dumps({key: record.get(key.lower()) for key in LOG_KEYS})


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({col: _ARROW_TYPES[dtype] for col, dtype in SCHEMAS[name].items()}),
    )


def make_events_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("log_events", rows))


def make_songs_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("song_records", rows))


def make_star_schema(spark, events, songs):
    return Star(
        to_staging_types(make_events_df(spark, events)),
        to_staging_types(make_songs_df(spark, songs)),
    )


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)


def write_delivery(root, lines, songs):
    """Write raw input files and return the log prefix, the mapping file path and the song prefix."""
    files = {
        "log_data/2021/01/a.json": "\n".join(lines),
        "paths.json": json.dumps({"jsonpaths": MAPPING}),
    }
    files |= {
        f"song_data/A/{index}.json": json.dumps(record, indent=1)
        for index, record in enumerate(songs)
    }
    write_files(root, files)
    return [str(root / name) for name in ("log_data", "paths.json", "song_data")]


def write_data_folder(folder, **tables):
    """Write one Parquet file per input table and return the folder path. Omitted tables are empty, except log_paths."""
    tables.setdefault(
        "log_paths",
        [{"ordinal": n, "json_path": path} for n, path in enumerate(MAPPING, 1)][::-1],
    )
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_folder(folder, seed=0, n_events=1_500):
    """Write a low-cardinality dataset with many nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    events = _generate_edge_case_events(rng, n_events)
    songs = _generate_edge_case_songs(rng, 90)
    lines = [
        make_log_line(**record)
        for record in _generate_edge_case_events(rng, 200) + events[:30]
    ] + _make_malformed_records("length", "song")
    bodies = [
        json.dumps(record, indent=rng.choice([None, 2]))
        for record in _generate_edge_case_songs(rng, 50) + songs[:10]
    ]
    bundles = [
        rng.choice(["", " ", "\n"]).join(rng.sample(bodies, 3)) for _ in range(8)
    ] + ["", bodies[0] + "{"]
    bodies += _make_malformed_records("duration", "title")
    paths = [
        "log_data/2021/02/2021-02-01.json",
        "log_data/2021/02/2021-02-11.json",
        "log_data_retry/_a b+é.json",
    ]
    log_lines = [
        {"file_path": rng.choice(paths), "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    log_lines += [
        {
            "file_path": "log_data/clean.json",
            "line_no": 1,
            "line_text": make_log_line(),
        },
        {"file_path": "log_data/blank.json", "line_no": 1, "line_text": " "},
    ]
    return write_data_folder(
        folder,
        log_events=events,
        song_records=songs,
        log_lines=log_lines,
        song_files=[
            {
                "file_path": f"song_data/{n % 3}/{n}.json",
                "modified_at": dt.datetime(2021, 2, 1 + n % 2),
                "body": body,
            }
            for n, body in enumerate(bodies)
        ],
        song_bundles=[
            {"file_path": f"song_bulk/{n}.json", "body": body}
            for n, body in enumerate(bundles)
        ],
    )


def write_sparse_folder(folder, seed=0, n_events=96):
    """Write a small dataset of out-of-order events, most near week boundaries and some with extreme timestamps."""
    rng = random.Random(seed)
    artists = [f"Artist {index}" for index in range(16)]
    day_offsets = [-11, -4, -3, 3, 3, 3, 3, 3, 4, 10]
    events = [
        make_event(
            artist=rng.choice(artists),
            userid=rng.randint(1, 3),
            level=rng.choice(["free", "paid"]),
            ts=NEW_YEAR_MS
            + rng.choice(day_offsets) * DAY_MS
            + rng.randint(-12, 12) * HOUR_MS // 4,
            log_day=dt.date(2021, rng.randint(1, 5), 1),
        )
        for _ in range(n_events)
    ]
    for day in (dt.date(999, 3, 1), dt.date(1582, 10, 12), dt.date(9999, 12, 31)):
        for record in rng.sample(events, 4):
            record["ts"] = midnight_ms(day)
    songs = [
        song(song_id=f"S{index}", artist_name=rng.choice(artists))
        for index in range(24)
    ]
    return write_data_folder(folder, log_events=events, song_records=songs)


_ARTISTS = ["Ana", "ana ", "Bo", "Ｚed", "\U0001d49cce", ""]
_TITLES = ["Intro", "Café", "Café", 'a}{"b']
_LENGTHS = [199.5, 200.0, 200.49, 202.0, -0.5, 0.0]


def _inject_nulls(rng, row, keep=()):
    return {
        name: None if name not in keep and rng.random() < 0.06 else value
        for name, value in row.items()
    }


def _generate_edge_case_events(rng, count):
    days = [
        dt.date(2020, 12, 31),
        dt.date(2021, 1, 3),
        dt.date(2021, 1, 4),
        dt.date(2021, 1, 25),
    ]
    base_timestamps = [
        0,
        *(NEW_YEAR_MS + offset * DAY_MS for offset in (-28, -7, 0, 0, 3, 24)),
    ]
    offsets_ms = [
        -1_500,
        -500,
        0,
        300,
        29_999,
        30_000,
        1_830_000,
        HOUR_MS + 30_001,
        6 * HOUR_MS - 1,
        6 * HOUR_MS,
    ]
    choices = {
        "artist": _ARTISTS,
        "auth": ["Logged In"],
        "firstname": ["Kim", "Kim", ""],
        "gender": ["F", "M"],
        "iteminsession": [-1, 0, 1, 2, 5, 70_000, 2**31 - 1],
        "lastname": ["Lee"] * 30 + ["é" * 129],
        "length": [*_LENGTHS, -0.0, 9e17],
        "level": ["free", "free", "paid", "Paid"],
        "location": ["Here, AB", "There, CD", ""],
        "method": ["PUT"],
        "page": ["NextSong"] * 12 + ["nextsong", "Home", "Upgrade", "ConfirmUpgrade"],
        "sessionid": [1, 1, 1, 2, 3, 2**40],
        "song": _TITLES,
        "status": [200, 399, 400],
        "useragent": ["X/5.0 (Phone; OS)", '"X; (Tab) (Y; Z)"', "X (;)", "plain"],
        "userid": [77, 77, 77, 9, 10, -3, 0, 5_000_000_000, *range(100, 104)],
    }
    rows = []
    for _ in range(count):
        row = {name: rng.choice(values) for name, values in choices.items()}
        row["registration"] = (
            NEW_YEAR_MS + (3 - 7 * (row["userid"] % 3)) * DAY_MS - rng.choice([0, 0.4])
        )
        row |= {
            "ts": rng.choice(base_timestamps) + rng.choice(offsets_ms),
            "log_day": rng.choice(days),
        }
        rows.append(_inject_nulls(rng, row, keep=["log_day"]))
    return rows + [
        row | {"log_day": rng.choice(days)} for row in rng.choices(rows, k=count // 10)
    ]


def _generate_edge_case_songs(rng, count):
    choices = {
        "song_id": [f"S{index}" for index in range(40)] + [""],
        "title": _TITLES,
        "num_songs": [1],
        "artist_id": [f"A{index}" for index in range(12)],
        "artist_latitude": [-2.5, 2.5, 2.6, 0.49999999999999994],
        "artist_longitude": [-0.4, 0.4, 10.0],
        "artist_location": ["Here", "here", ""],
        "artist_name": _ARTISTS[:2] + _ARTISTS[3:],
        "duration": _LENGTHS,
        "year": [0, -5, 1999, 2000],
    }
    rows = [
        _inject_nulls(
            rng, {name: rng.choice(values) for name, values in choices.items()}
        )
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 10)


def _make_malformed_records(numeric_key, text_key):
    objects = [
        {numeric_key: "3:41"},
        {numeric_key: 1e18},
        {numeric_key: " 2.5 "},
        {text_key.upper(): 1},
        {text_key: 12},
    ]
    return [
        "",
        " \t",
        "17",
        "null",
        "[{}]",
        "{} {}",
        '{"cut": "o',
        "{}",
        *map(json.dumps, objects),
    ]
