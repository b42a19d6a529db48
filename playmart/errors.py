"""Errors that callers are expected to handle."""


class RejectedRowsError(ValueError):
    """Raised when a strict load or insert encounters a row that would otherwise be quarantined."""


class SourceError(ValueError):
    """Raised when a stream cannot consume its source without losing rows or retaining incorrect ones."""
