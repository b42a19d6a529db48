"""A durable progress log that lets jobs recover after a restart."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from playmart.paths import SharedPath

_SUFFIX = ".json"


@dataclass(frozen=True)
class Ledger:
    """An append-only log of named entries, each stored as a small immutable JSON file."""

    folder: SharedPath

    def __contains__(self, entry: str) -> bool:
        return self._file(entry).exists()

    def __getitem__(self, entry: str) -> dict:
        return json.loads(self._file(entry).read_text())

    def entries(self) -> list[str]:
        return [
            name.removesuffix(_SUFFIX)
            for name in self.folder.names()
            if name.endswith(_SUFFIX)
        ]

    def record(self, entry: str, **details) -> None:
        self._file(entry).publish_text(json.dumps(details))

    def latest(self) -> dict | None:
        """Return the latest state written by `record_next`, or None if the ledger is empty."""
        entries = self.entries()
        return self[entries[-1]] if entries else None

    def record_next(self, **state) -> None:
        """Record `state` under the next sequence number. The ledger must hold only one sequence of state snapshots."""
        self.record(f"{len(self.entries()):08d}", **state)

    def _file(self, entry: str) -> SharedPath:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", entry):
            raise ValueError(
                f"{entry!r} must be made of letters, digits, dots, dashes and underscores"
            )
        return self.folder / f"{entry}{_SUFFIX}"
