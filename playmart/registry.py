"""The jobs that run on a data folder: the public functions of each package's `jobs` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "models",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name. Each takes a session and a data folder, and may have further options."""
    return jobs_in(f"playmart.{package}.jobs" for package in PACKAGES)


def jobs_in(module_names: Iterable[str]) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that these modules define, by name."""
    return {
        name: member
        for module in map(importlib.import_module, module_names)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
