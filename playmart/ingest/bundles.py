"""Load JSON files of unknown layout: multiline objects, concatenated objects or JSON Lines.

Parsing depends only on file content. There is no delimiter to resume from after a malformed object, so each file is
loaded in full or rejected. Blank files are skipped, and rejected files are recorded in `load_errors`; with
`strict`, any rejected file fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.ingest.staging import load_bundles
from playmart.sources.delivery import log_source, song_source
from playmart.warehouse import Warehouse


def load_song_files(
    warehouse: Warehouse, location: str, strict: bool = False
) -> DataFrame:
    """Append the songs under a prefix to `staging_songs`, and return them with their source file and `object_no`."""
    loaded = load_bundles(
        warehouse, song_source(warehouse.spark, location, "bundled"), strict
    )
    return loaded.withColumn("object_no", F.col("object_no").cast("int"))


def load_log_files(
    warehouse: Warehouse, location: str, mapping: str, strict: bool = False
) -> DataFrame:
    """Append the events under a prefix to `staging_events`, and return them with their source file and `object_no`."""
    return load_bundles(
        warehouse, log_source(warehouse.spark, location, mapping, "bundled"), strict
    )
