"""Weakly supervised PII detection using only Spark SQL expressions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. One pass aggregates
the candidates by entity type, votes and shape features into a bounded-size table of counts. Expectation-
maximization on that table estimates each labeler's reliability, and the resulting soft labels train a logistic
span classifier. The classifier is a column expression, so detection and redaction take a second pass with no
shuffle.

Email addresses, IP addresses, card numbers and international phone numbers that pass validation are base
spans and are always kept. The classifier adds spans of the other entity types.

Offsets are in code points and end-exclusive. A null text has no spans and stays null when redacted. Each row
is processed independently and in full, regardless of its id. A model fitted on an empty table adds no spans.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    get,
    getbit,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from hitsieve.functions.lookups import nested_literal
from hitsieve.llm.expressions import bit_mask, let, prefix_scan, text_or_empty
from hitsieve.llm.label_model import LabelModel, fit_label_model
from hitsieve.llm.logistic import fit_logistic
from hitsieve.llm.pii_labelers import ENTITY_TYPES, SHAPE_FEATURES, EntityType

CONTEXT_CHARS = 48
# Additive smoothing for each combination of votes and shape. Without it, shape weights learned from frequent
# entity types would override the labelers' votes on rare types.
CANDIDATE_PSEUDOCOUNT = 0.25

_VOTE_BITS = max(len(entity_type.labelers) for entity_type in ENTITY_TYPES)
_FEATURE_BITS = _VOTE_BITS + len(SHAPE_FEATURES)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier in which each entity type has a label model, a bias and one weight per feature bit."""

    label_models: dict[str, LabelModel]
    biases: list[float]
    weights: list[list[float]]

    def spans(self, text: Column) -> Column:
        """Return an array of spans with ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

        Spans are sorted by start, then entity type. Non-base spans contained in an earlier span are dropped.
        """
        type_names = nested_literal(
            [entity_type.name for entity_type in ENTITY_TYPES], "array<string>"
        )

        def score_candidate(candidate: Column) -> Column:
            fields = [
                candidate[name].alias(name) for name in ("start", "end", "is_base")
            ]
            probability = self._grade(candidate).alias("probability")
            return struct(
                type_names[candidate["kind"]].alias("kind"), *fields, probability
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_by_end(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: span["is_base"]
                    | (span["end"] > _previous_end(max_ends, i)),
                )

            return let(prefix_scan(spans["end"], greatest), filter_by_end)

        eligible = sort_array(
            F.filter(
                candidates(text), lambda span: span["is_base"] | ~span["is_checked"]
            )
        )
        accepted = F.filter(
            transform(eligible, score_candidate),
            lambda span: span["is_base"] | (span["probability"] > 0.5),
        )
        return let(accepted, drop_nested_spans)

    def _grade(self, candidate: Column) -> Column:
        weights = nested_literal(self.weights, "array<array<double>>")[
            candidate["kind"]
        ]
        terms = transform(
            weights, lambda weight, bit: weight * getbit(candidate["features"], bit)
        )
        bias = nested_literal(self.biases, "array<double>")[candidate["kind"]]
        return 1 / (1 + exp(-aggregate(terms, bias, lambda logit, term: logit + term)))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier from the labelers' votes on every candidate in the corpus. No manual labels are needed."""
    candidate_spans = docs.select(inline(candidates(text_or_empty())))
    observed = {
        (type_id, features): count
        for type_id, features, count in candidate_spans.groupBy("kind", "features")
        .count()
        .collect()
    }
    cases = sorted({*observed, *_generate_prior_cases()})
    type_ids, features, counts = np.array(
        [(*case, observed.get(case, 0)) for case in cases], np.int64
    ).T
    bits = (features[:, None] >> np.arange(_FEATURE_BITS) & 1).astype(bool)

    label_models = {}
    soft_labels = np.zeros(len(counts))
    for type_id, entity_type in enumerate(ENTITY_TYPES):
        type_mask = type_ids == type_id
        is_positive = np.array([labeler.is_for for labeler in entity_type.labelers])
        label_models[entity_type.name] = fit_label_model(
            bits[type_mask, : len(is_positive)], counts[type_mask], is_positive
        )
        soft_labels[type_mask] = label_models[entity_type.name].posterior(
            bits[type_mask, : len(is_positive)]
        )

    # Each entity type has its own bias and vote weights; shape weights are shared across types.
    votes_with_bias = np.column_stack([np.ones(len(counts)), bits[:, :_VOTE_BITS]])
    votes_by_type = [
        votes_with_bias * (type_ids == type_id)[:, None]
        for type_id in range(len(ENTITY_TYPES))
    ]
    design_matrix = np.column_stack([*votes_by_type, bits[:, _VOTE_BITS:]])
    smoothed_counts = counts + CANDIDATE_PSEUDOCOUNT if observed else counts
    weights, _ = fit_logistic(
        design_matrix,
        smoothed_counts * soft_labels,
        smoothed_counts * (1 - soft_labels),
    )
    type_weights = (
        weights[: -len(SHAPE_FEATURES)].reshape(len(ENTITY_TYPES), -1).tolist()
    )
    shape_weights = weights[-len(SHAPE_FEATURES) :].tolist()
    return SpanClassifier(
        label_models,
        [row[0] for row in type_weights],
        [row[1:] + shape_weights for row in type_weights],
    )


def _generate_prior_cases() -> Iterator[tuple[int, int]]:
    """Yield ``(type_id, features)`` for every vote pattern with no shape feature, each single one, and all of them."""
    shape_masks = [
        0,
        *(1 << bit for bit in range(len(SHAPE_FEATURES))),
        2 ** len(SHAPE_FEATURES) - 1,
    ]
    for type_id, entity_type in enumerate(ENTITY_TYPES):
        for votes, shapes in itertools.product(
            range(2 ** len(entity_type.labelers)), shape_masks
        ):
            yield type_id, votes + (shapes << _VOTE_BITS)


def find_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row."""
    return docs.select(
        "doc_id", explode(array(classifier.spans(text_or_empty()))).alias("spans")
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a type tag such as ``[EMAIL]``. Overlapping spans share one tag."""
    text = col("text")

    def replace_spans(spans: Column, max_ends: Column, characters: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return array_join(F.slice(characters, start + 1, stop - start), "")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            start = _previous_end(max_ends, i)
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= start, concat(slice_text(start, span["start"]), tag)
            )

        return concat_ws(
            "",
            transform(spans, render_gap_and_tag),
            slice_text(array_max(max_ends), array_size(characters)),
        )

    def redact_text(spans: Column) -> Column:
        # Slicing a character array takes linear time overall, whereas each substring call would rescan the text.
        def split_and_replace(max_ends: Column) -> Column:
            return let(
                split(text, ""),
                lambda characters: replace_spans(spans, max_ends, characters),
            )

        return when(
            array_size(spans) > 0,
            let(prefix_scan(spans["end"], greatest), split_and_replace),
        ).otherwise(text)

    return docs.withColumn("text", let(classifier.spans(text_or_empty()), redact_text))


def _previous_end(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))


def candidates(text: Column) -> Column:
    """Return all candidate spans: ``start``, ``kind`` (type index), ``end`` and ``features`` (vote and shape bits)."""
    groups = itertools.groupby(
        ENTITY_TYPES, key=lambda entity_type: entity_type.trigger
    )
    spans_by_trigger = [
        (
            trigger,
            concat(*(_extract_candidates(text, entity_type) for entity_type in group)),
        )
        for trigger, group in groups
    ]
    return concat(
        *(
            when(text.rlike(trigger), spans).otherwise(array())
            for trigger, spans in spans_by_trigger
        )
    )


def _extract_candidates(text: Column, entity_type: EntityType) -> Column:
    def build_candidate(match: Column) -> Column:
        votes = bit_mask(labeler.fires(match) for labeler in entity_type.labelers)
        shapes = bit_mask(
            match[field].rlike(pattern) for field, pattern in SHAPE_FEATURES
        )
        return struct(
            match["start"].alias("start"),
            lit(ENTITY_TYPES.index(entity_type)).alias("kind"),
            match["end"].alias("end"),
            (votes + shiftleft(shapes, _VOTE_BITS)).alias("features"),
            lit(entity_type.check is not None).alias("is_checked"),
            (entity_type.check(match) if entity_type.check else lit(False)).alias(
                "is_base"
            ),
        )

    return transform(_find_matches(text, entity_type.pattern), build_candidate)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return regex matches with their offsets and preceding context.

    Spark does not report match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            start = end - length(values[i])
            before = substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            return struct(
                start.alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                before.alias("before"),
            )

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(end_deltas, lambda acc, x: acc + x), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(array_size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)
