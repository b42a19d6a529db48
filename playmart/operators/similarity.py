"""String similarity joins on edit distance, without an all-pairs comparison.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its original position.
Only strings that share such a segment need to be compared. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import truncating_div
from playmart.operators.joins import skew_join
from playmart.runtime import materialize

# Comparing a probe directly with this many targets is cheaper than shuffling a copy of it per candidate segment.
MAX_DIRECT_TARGETS = 32


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Join on equal `keys` and a Levenshtein distance of at most `max_edits` code points, adding that `distance`.

    Every matching pair is returned, possibly more than once. Segments are used only for keys with many targets.
    """
    if keys:
        target_counts = targets.groupBy(*keys).count()
        hot_keys = materialize(
            target_counts.filter(F.col("count") > MAX_DIRECT_TARGETS).select(*keys),
            "crowded-keys",
        )
        pairs = skew_join(probes, skew_join(targets, hot_keys, keys, "left_anti"), keys)
        if not hot_keys.isEmpty():
            probes, targets = (
                skew_join(side, hot_keys, keys, "left_semi")
                for side in (probes, targets)
            )
            pairs = pairs.unionByName(
                _join_on_segments(
                    probes, targets, keys, probe_col, target_col, max_edits
                )
            )
    else:
        pairs = _join_on_segments(
            probes, targets, keys, probe_col, target_col, max_edits
        )
    scored = pairs.withColumn(
        "distance", F.levenshtein(probe_col, target_col, max_edits)
    )
    return scored.filter(F.col("distance") >= 0)


def _join_on_segments(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return candidate pairs with equal `keys`, once for each position at which their strings share a segment."""
    segments = range(max_edits + 1)
    target_alignments = [(segment, 0, 0) for segment in segments]
    # At least one intact segment has at most `segment` edits before it and at most `max_edits - segment` after it.
    probe_alignments = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    pairs = skew_join(
        _explode_segments(probes, probe_col, probe_alignments, len(segments)),
        _explode_segments(targets, target_col, target_alignments, len(segments)),
        [*keys, "_segment"],
    )
    return pairs.drop("_segment")


def _explode_segments(
    df: DataFrame, text_col: str, alignments: Sequence[tuple[int, ...]], n_segments: int
) -> DataFrame:
    """Emit one row with a `_segment` hash for each (segment, length_diff, shift) alignment.

    Segment bounds are those of a target `length_diff` characters shorter than `text_col`, offset by `shift`.
    """
    exploded = df.selectExpr(
        "*",
        f"inline(array({', '.join(map(str, alignments))})) AS (_number, _longer_by, _shift)",
    )
    length = F.char_length(text_col) - F.col("_longer_by")
    index = F.col("_number")
    start, end = (
        truncating_div(length.cast("bigint") * bound, n_segments).cast("int")
        for bound in (index, index + 1)
    )
    substring = F.substr(text_col, start + F.col("_shift") + 1, end - start)
    return exploded.select(
        *df.columns, F.xxhash64(length, index, substring).alias("_segment")
    )
