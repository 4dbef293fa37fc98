"""Text quality rules, with failures recorded as bitmasks in a metrics table.

Metrics are computed once per text, and each rule maps to one failure bit. The table stores both bits and
metrics, so applying a new policy or running a rule ablation takes only bitwise operations on a narrow table
and never rereads the text. Everything uses Spark SQL expressions.

A null text has no words and fails ``too_short``. Each input row produces one output row regardless of its id,
and texts are never truncated. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_and,
    col,
    concat_ws,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hitsieve.llm.expressions import (
    WORD,
    bit_mask,
    let,
    text_or_empty,
    total,
    extract_words,
)

REPEAT_WINDOW = 3

# Failure predicates over a text's metrics. Append only: a rule's position is its bit index in stored tables.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda metrics: metrics["n_words"] < 50,
    "repeated_phrases": lambda metrics: 100 * metrics["n_repeat_words"]
    > 50 * metrics["n_words"],
    "many_symbols": lambda metrics: 100 * metrics["n_symbols"]
    > 10 * metrics["n_words"],
    "repeated_lines": lambda metrics: 100 * metrics["n_dup_lines"]
    > 30 * metrics["n_lines"],
    "short_words": lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"],
    "long_words": lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"],
    "few_letters": lambda metrics: 100 * metrics["n_non_letters"]
    > 40 * metrics["word_chars"],
    "shouting": lambda metrics: 100 * metrics["n_capitals"]
    > 50 * (metrics["word_chars"] - metrics["n_non_letters"]),
    "mostly_repeated_lines": lambda metrics: 100 * metrics["dup_line_chars"]
    > 50 * metrics["line_chars"],
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def accepts(self, failure_bits: Column) -> Column:
        """Return whether none of the policy's failure bits is set."""
        return failure_bits.bitwiseAND(self.mask) == 0


BASE = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
# Legitimate prose repeats short lines, such as headings and notices, so only the strict policy counts those.
STANDARD = QualityPolicy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "mostly_repeated_lines",
    ),
)
STRICT = QualityPolicy("strict-1", (*STANDARD.rules, "repeated_lines"))
POLICIES = (BASE, STANDARD, STRICT)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the fields of :func:`measure` and ``failure_bits`` for each row."""
    with_metrics = docs.select("doc_id", _measure_once())
    return with_metrics.select(
        "doc_id", "measured.*", failure_bits(col("measured")).alias("failure_bits")
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the policy's pass/fail flag (``kept``) and version (``policy``) to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.accepts(col("failure_bits")), "policy": lit(policy.version)}
    )


def filter_accepted(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with all their columns, in one pass and without a shuffle."""
    with_metrics = docs.select(struct("*").alias("row"), _measure_once())
    return with_metrics.filter(policy.accepts(failure_bits(col("measured")))).select(
        "row.*"
    )


def _measure_once() -> Column:
    """Wrap the metrics in ``explode`` so Spark neither recomputes them per use nor pushes them below a repartition."""
    return explode(array(measure(text_or_empty()))).alias("measured")


def compute_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of toggling each rule under each policy. An empty metrics table yields no rows.

    ``n_kept`` documents pass the policy and ``n_failed`` fail the rule. Toggling the rule (off if it is
    ``enforced``, on otherwise) changes the outcome for ``n_flipped`` documents with ``flipped_words`` words.
    ``implied_bits`` are the bits set in every document that fails the rule.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(lit(policy.version), lit(policy.mask), lit(rule), lit(1 << bit))
        for policy in policies
        for bit, rule in enumerate(RULES)
    ]
    exploded = failure_counts.select(
        "*", inline(array(*policy_rules)).alias("policy", "mask", "rule", "bit")
    )
    bits = col("failure_bits")
    mask = col("mask")
    bit = col("bit")
    passes_policy = bits.bitwiseAND(mask) == 0
    fails_rule = bits.bitwiseAND(bit) != 0
    is_flipped = passes_policy != (bits.bitwiseAND(mask.bitwiseXOR(bit)) == 0)
    return exploded.groupBy(
        "policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enforced")
    ).agg(
        F.sum(passes_policy.cast("long") * col("docs")).alias("n_kept"),
        F.sum(fails_rule.cast("long") * col("docs")).alias("n_failed"),
        F.sum(is_flipped.cast("long") * col("docs")).alias("n_flipped"),
        F.sum(is_flipped.cast("long") * col("words")).alias("flipped_words"),
        bit_and(when(fails_rule, bits)).alias("implied_bits"),
    )


def failure_bits(metrics: Column) -> Column:
    """Return a bitmask with one bit set for each failed rule in :data:`RULES`."""
    return bit_mask(predicate(metrics) for predicate in RULES.values())


def measure(text: Column) -> Column:
    """Return a struct of the metrics the rules use. Lengths are in code points; lines without words are ignored."""

    def build_metrics(words: Column, lines: Column, distinct_lines: Column) -> Column:
        fields = {
            "n_words": array_size(words),
            "word_chars": _count_characters(words),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": array_size(lines) - array_size(distinct_lines),
            "n_repeat_words": when(
                array_size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": array_size(lines),
            "line_chars": _count_characters(lines),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(distinct_lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    def measure_with_words(words: Column) -> Column:
        content_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            content_lines,
            lambda lines: let(
                array_distinct(lines),
                lambda distinct: build_metrics(words, lines, distinct),
            ),
        )

    return let(extract_words(text), measure_with_words)


def _count_characters(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as longs, with a hash in the high 32 bits and the position in the low 32 bits.
    Only those with a duplicate hash are then sorted as text, which makes the count exact.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(pos: Column) -> Column:
        return struct(concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(REPEAT_WINDOW))
        )
        return total(increments)

    positions = sequence(lit(0), array_size(words) - REPEAT_WINDOW)
    keys = transform(
        positions, lambda pos: shiftleft(xxhash64(*get_ngram(pos)), 32) + pos
    )
    candidate_keys = _find_duplicates(keys, lambda key: shiftright(key, 32))
    ngrams = transform(
        candidate_keys,
        lambda key: let(key.bitwiseAND(2**32 - 1).cast("int"), to_ngram_struct),
    )
    return let(
        sort_array(_find_duplicates(ngrams, lambda ngram: ngram["text"])["at"]),
        count_covered_words,
    )


def _find_duplicates(values: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return all elements whose key occurs more than once."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key_fn(value) == key_fn(get(sorted_values, i - 1))) | (
                key_fn(value) == key_fn(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(sort_array(values), keep_adjacent_duplicates)
