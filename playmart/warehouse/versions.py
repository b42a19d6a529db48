"""Versioned table folders. A table is replaced by writing a new folder and atomically switching to it.

Readers see either the complete old version or the complete new one, and an interrupted job leaves the table unchanged.
"""

from __future__ import annotations

import re

from playmart.paths import SharedPath, WorkFolder
from playmart.warehouse.ledger import Ledger

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]+")
_DECLARED, _DROPPED = "table", "dropped"


class TableVersions:
    """Manages the numbered version folders under `root`. The latest committed one is current, unless it was dropped."""

    def __init__(self, root: SharedPath):
        self.root = root
        self._made_here: list[WorkFolder] = []

    def current(self) -> SharedPath | None:
        for version in reversed(self._all()):
            ledger = Ledger(version)
            if _DECLARED in ledger:
                return None if _DROPPED in ledger else version
        return None

    def declaration(self, version: SharedPath) -> dict:
        return Ledger(version)[_DECLARED]

    def draft(self) -> WorkFolder:
        """Return a folder for the next version. It remains uncommitted until `switch_to` is called."""
        max_version = max(
            (
                int(_VERSION_FOLDER_PATTERN.fullmatch(version.name)[1])
                for version in self._all()
            ),
            default=0,
        )
        return WorkFolder(self.root, f"v{max_version + 1:08d}")

    def switch_to(self, draft: WorkFolder, metadata: dict) -> None:
        """Commit a draft and delete this run's older versions, retaining the previous one for in-flight queries."""
        Ledger(draft).record(_DECLARED, **metadata)
        self._made_here.append(draft)
        self.remove_own(keep=2)

    def remove_own(self, keep: int) -> None:
        """Delete the versions created in this run, except for the latest `keep`."""
        while len(self._made_here) > keep:
            self._made_here.pop(0).remove()

    def drop(self) -> None:
        if version := self.current():
            Ledger(version).record(_DROPPED)

    def unused(self) -> list[SharedPath]:
        """Return the versions that were replaced, dropped or never committed."""
        current = self.current()
        return [
            version
            for version in self._all()
            if not current or version.name != current.name
        ]

    def _all(self) -> list[SharedPath]:
        return [
            self.root / name
            for name in self.root.names()
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]
