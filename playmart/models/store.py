"""Versioned storage for trained models."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.util import MLWritable

from playmart.paths import SharedPath
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def save_model(warehouse: Warehouse, name: str, model: MLWritable) -> SharedPath:
    """Save the model to `models/<name>/<time>/model` and return the version directory. Earlier versions are kept."""
    version_dir = (
        warehouse.folder
        / f"models/{name}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}"
    )
    model.save((version_dir / "model").uri)
    log.info("saved model %s to %s", name, version_dir.uri)
    return version_dir
