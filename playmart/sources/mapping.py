"""Positional JSON path mappings: the i-th JSON path populates the i-th column of a staging table."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.paths import SharedPath

_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\.(?P<plain>[^.\[]+)|\[(?P<quote>['"])(?P<quoted>.*?)(?P=quote)\])(?P<rest>[.\[].*)?"""
)


@dataclass(frozen=True)
class JsonPath:
    """A case-sensitive top-level key and, for a nested value, the path relative to that key."""

    key: str
    below: str | None = None

    @classmethod
    def parse(cls, text: str) -> JsonPath:
        """Parse `$.key`, `$['key']` or a nested path such as `$.device.ids[0]`."""
        match = _JSON_PATH_PATTERN.fullmatch(text)
        if not match:
            raise ValueError(f"{text!r} is not a JSON path")
        return cls(
            match["plain"] or match["quoted"], match["rest"] and "$" + match["rest"]
        )


def read_mapping(spark: SparkSession, location: str) -> list[str]:
    """Read the JSON paths from a mapping file of the form `{"jsonpaths": ["$.artist", "$.auth"]}`."""
    return json.loads(SharedPath(spark, location).read_text())["jsonpaths"]


def write_mapping(target: SharedPath, json_paths: list[str]) -> None:
    target.write_text(json.dumps({"jsonpaths": json_paths}, indent=2))
