"""Definitions of the two staging tables, the five star schema tables, and the quarantine tables for rejected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import INTEGRAL_DECIMAL_TYPE


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and storage layout.

    A primary key must be non-null, but uniqueness is not enforced: validation reports duplicates and loads keep them.
    With `identity`, the key is generated on write. `derived` columns are also computed on write, from their SQL
    expressions. `replicated` marks a dimension intended for broadcast joins; Spark broadcasts it as long as it is
    small enough. With `shown_part`, such as `verdict=accepted`, the table exposes only that folder of a partitioned
    write, so the same write can route other rows to sibling partitions at no extra cost.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    identity: bool = False
    not_null: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    partition_by: Sequence[str] = ()
    sort_by: str | None = None
    replicated: bool = False
    shown_part: str | None = None
    file_format: str = "parquet"

    @property
    def inputs(self) -> dict[str, str]:
        """The columns a writer must supply, which excludes identity and derived columns."""
        generated_columns = {*self.derived, self.primary_key if self.identity else None}
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in generated_columns
        }

    def with_derived(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumns({name: F.expr(expr) for name, expr in self.derived.items()})
            if self.derived
            else df
        )

    def split_by_date(self, column: str, expression: str) -> TableSpec:
        """Return a copy of this spec partitioned by a derived date column."""
        columns = {**self.columns, column: "date"}
        return replace(
            self, columns=columns, derived={column: expression}, partition_by=(column,)
        )

    @property
    def required(self) -> list[str]:
        """The input columns that must not be null."""
        return [
            name
            for name in self.inputs
            if name == self.primary_key or name in self.not_null
        ]

    @property
    def dist_key(self) -> str | None:
        """The distribution key: the bucket column if set, otherwise the first partition column."""
        return self.bucket_by or next(iter(self.partition_by), None)

    @property
    def properties(self) -> dict[str, str | None]:
        """The metadata stored as table properties."""
        return {
            "primary_key": self.primary_key,
            "dist_style": (
                "all" if self.replicated else "key" if self.dist_key else None
            ),
            "dist_key": self.dist_key,
            "sort_key": self.sort_by,
        }


STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": INTEGRAL_DECIMAL_TYPE,
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": INTEGRAL_DECIMAL_TYPE,
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
    shown_part="verdict=accepted",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "song_id": "string",
        "title": "string",
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": INTEGRAL_DECIMAL_TYPE,
        "artist_longitude": INTEGRAL_DECIMAL_TYPE,
        "artist_location": "string",
        "artist_name": "string",
        "duration": INTEGRAL_DECIMAL_TYPE,
        "year": "int",
    },
    shown_part="verdict=accepted",
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    primary_key="songplay_id",
    identity=True,
    not_null=("start_time", "user_id"),
    bucket_by="user_id",
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    primary_key="user_id",
    sort_by="user_id",
    replicated=True,
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": INTEGRAL_DECIMAL_TYPE,
    },
    primary_key="song_id",
    bucket_by="artist_id",
    sort_by="song_id",
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": INTEGRAL_DECIMAL_TYPE,
        "longitude": INTEGRAL_DECIMAL_TYPE,
    },
    primary_key="artist_id",
    sort_by="artist_id",
    replicated=True,
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    primary_key="start_time",
    partition_by=("year",),
)

STAGING_TABLES = (STAGING_SONGS, STAGING_EVENTS)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
# Ordered as they appear in reports.
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)

# Partitioned layouts for a growing fact table: merges read only the affected months, backfills only the affected days.
SONGPLAYS_BY_MONTH = SONGPLAYS.split_by_date(
    "play_month", "trunc(CAST(start_time AS date), 'month')"
)
SONGPLAYS_BY_DAY = TableSpec("songplays_by_day", SONGPLAYS.inputs).split_by_date(
    "play_date", "CAST(start_time AS date)"
)

# Rows that fail a NOT NULL constraint, identified by `violated`. For the time dimension, these are events with no
# timestamp. Users have no quarantine table, because an event without a user is just logged-out activity.
QUARANTINE_TABLES = {
    name: TableSpec(f"rejected_{name}", {**columns, "violated": "string"})
    for name, columns in {
        "songplays": SONGPLAYS.inputs,
        "songs": SONGS.inputs,
        "artists": ARTISTS.inputs,
        "time": {
            "userid": "bigint",
            "sessionid": "bigint",
            "iteminsession": "int",
            "page": "string",
        },
    }.items()
}
