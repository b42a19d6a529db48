"""String helpers. Unless a job specifies otherwise, strings are compared exactly and sorted by code point."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum string length, in UTF-8 bytes, accepted by the staging loads.
MAX_TEXT_BYTES = 256


def is_blank(text: Column | str) -> Column:
    """Return whether text is empty or contains only spaces, tabs and line breaks."""
    return F.octet_length(F.btrim(text, F.lit(" \t\r\n"))) == 0


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.ltrim(text, F.lit("\ufeff"))).otherwise(
        text
    )


def is_too_long(text: Column | str) -> Column:
    return F.octet_length(text) > MAX_TEXT_BYTES


def normalise(text: Column | str) -> Column:
    """Trim and lowercase a name for case-insensitive matching."""
    return F.lower(F.trim(text))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use in equality comparisons."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def device_kind(user_agent: Column | str) -> Column:
    """Extract the device from a user agent such as `Name/5.0 (Phone; System)`, defaulting to 'unknown'."""
    device = F.regexp_extract(user_agent, r"^[^(]*+\(([^;]*+);", 1)
    return F.coalesce(F.nullif(device, F.lit("")), F.lit("unknown"))
