"""Heuristic quality rules, with results stored in a ledger so that policy changes do not require rescanning texts.

The ledger holds each document's metrics and a bitmask of the rules it fails. A policy is a mask over these bits, so
filtering, policy comparisons and ablations are bitwise operations on the ledger. Only Spark built-ins are used.
Most thresholds follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Failure condition for each rule. A rule's position determines its bit, so this mapping must be append-only for
# stored ledgers to stay valid. To change a threshold, add a new rule.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "many_digits": "4 * n_digits > word_chars",
    "some_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "very_many_words": "n_words > 100000",
}
RULE_BITMASKS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITMASKS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return F.col("failed_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "mostly_capitals",
        "many_digits",
    ),
)
STRICT_POLICY = Policy(
    3,
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "unfinished_lines",
        "very_many_words",
    ),
)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Return the doc_id, text metrics and `failed_bits` for each (doc_id, text) row, without a shuffle.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs at least twice. A
    null or blank text has all-zero metrics and fails only `few_words`. Duplicate rows and null ids are preserved;
    other columns are ignored. A text of n words takes O(n log n) time.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = _bind(
        words,
        lambda words: _bind(
            lines, lambda lines: _compute_text_metrics(text, words, lines)
        ),
    )
    # Use a generator, because Spark would inline a plain projection into every filter on one of its columns.
    doc_metrics = docs.select("doc_id", F.inline_outer(F.array(metrics)))
    failed_bits_sql = " | ".join(
        f"IF({condition}, {RULE_BITMASKS[name]}L, 0L)"
        for name, condition in RULES.items()
    )
    return doc_metrics.withColumn("failed_bits", F.expr(failed_bits_sql))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and `failed_rules` (the policy's failed rule names, comma-separated) to a ledger."""
    failures = [
        F.when(F.col("failed_bits").bitwiseAND(RULE_BITMASKS[name]) != 0, name)
        for name in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failures),
        }
    )


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute the impact of each rule under each policy. An empty ledger produces no rows.

    `n_failed` documents fail the rule and `n_kept` pass the policy. Removing the rule, or adding it if `in_policy` is
    false, would flip the keep/drop decision for `n_changed` documents containing `words_changed` words in total.
    """
    bitmask_counts = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules_sql = ", ".join(
        f"struct({policy.version:d} AS policy_version, '{name}' AS rule, {policy.mask}L AS mask, {bit}L AS bit)"
        for policy in policies
        for name, bit in RULE_BITMASKS.items()
    )
    is_changed_sql = "(failed_bits & (mask | bit)) = bit"
    return (
        bitmask_counts.selectExpr("*", f"inline(array({policy_rules_sql}))")
        .groupBy(
            "policy_version", "rule", F.expr("(mask & bit) <> 0").alias("in_policy")
        )
        .agg(
            F.expr("sum(IF((failed_bits & bit) <> 0, n_docs, 0)) AS n_failed"),
            F.expr("sum(IF((failed_bits & mask) = 0, n_docs, 0)) AS n_kept"),
            F.expr(f"sum(IF({is_changed_sql}, n_docs, 0)) AS n_changed"),
            F.expr(f"sum(IF({is_changed_sql}, n_words, 0)) AS words_changed"),
        )
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(F.filter(lines, _ends_sentence)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _ends_sentence(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(".", "!", "?", '"')


def _count_repeated_words(words: Column) -> Column:
    """Count the distinct word positions covered by repeated trigrams. Sorting makes identical trigrams adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    trigrams = F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams)))
    first, second, third, start_pos = "0123"

    def positions_if_equal(left: Column, right: Column) -> Column:
        is_equal = (
            (left[third] == right[third])
            & (left[second] == right[second])
            & (left[first] == right[first])
        )
        return F.when(
            is_equal,
            F.array(
                *(
                    trigram[start_pos] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    positions = _bind(
        trigrams,
        lambda ordered: F.zip_with(
            ordered, F.slice(ordered, 2, n_trigrams), positions_if_equal
        ),
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark doesn't reuse subexpressions across array functions."""
    return F.transform(F.array(value), body)[0]
