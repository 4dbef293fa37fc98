"""DuckDB reference queries for :mod:`hitsieve.plans.cleaning`."""

from functools import reduce

from hitsieve.plans.common_sql import (
    LABEL,
    MARKUP_RULES,
    cleaning_steps,
    folded,
    named,
    repaired,
    distinct_texts,
    tokenized,
)

_LIVE_TEXTS = distinct_texts("live_posts")
_STRIPPED = reduce(lambda subquery, rule: rule(subquery), MARKUP_RULES, _LIVE_TEXTS)

NORMALIZE_MESSAGES = f"""
    WITH {tokenized("train_posts")}
    SELECT _unit_id, is_relevant, message, message_norm FROM tokenized"""

REPAIR_ENCODING = f"""
    SELECT source_id, text AS repaired, text IS DISTINCT FROM message AS changed
    FROM live_posts LEFT JOIN {repaired(_LIVE_TEXTS)} ON message = raw"""

FOLD_TO_ASCII = f"""
    SELECT source_id, text AS folded, deleted AS dropped
    FROM live_posts LEFT JOIN {folded(_LIVE_TEXTS)} ON message = raw"""

STRIP_SOCIAL_MARKUP = f"SELECT source_id, text AS stripped FROM live_posts LEFT JOIN {_STRIPPED} ON message = raw"

NAME_EMOJI = f"""
    SELECT source_id, text AS named, replaced AS emoji_count
    FROM live_posts LEFT JOIN {named(_LIVE_TEXTS)} ON message = raw"""

CLEANING_RULE_COUNTS = f"WITH {cleaning_steps('live_posts')}" + " UNION ALL ".join(
    f"""
    SELECT {step} AS rule_number,
        count(*) FILTER (later.text <> earlier.text) AS rows_changed,
        count(*) FILTER (later.text = '' AND earlier.text <> '') AS rows_emptied,
        coalesce(sum(length(later.text) - length(earlier.text)), 0)::BIGINT AS length_change
    FROM live_posts
    JOIN step{step - 1} AS earlier ON message = earlier.raw JOIN step{step} AS later ON message = later.raw"""
    for step in range(1, 11)
)

CLASS_BALANCE = 'SELECT is_relevant, count(is_relevant) AS "count" FROM train_posts GROUP BY is_relevant'

ENCODE_LABELS = (
    f"SELECT _unit_id, is_relevant, {LABEL} AS is_relevant_label FROM train_posts"
)

ENCODE_INTEGER_CODES = "SELECT vec_id, label, CASE label WHEN 1 THEN 10 ELSE label END AS label_code FROM embeddings"

FRAME_NEW_COLUMNS = f"""
    WITH {cleaning_steps("train_posts", "inclusion")}
    SELECT message_norm AS inclusion_norm, {LABEL} AS is_relevant_label
    FROM train_posts LEFT JOIN cleaned ON inclusion = raw"""

NESTED_STAGE_CHAIN = f"""
    WITH {tokenized("test_posts")}
    SELECT {LABEL} AS is_relevant_label, _unit_id, message_norm, is_relevant FROM tokenized"""
