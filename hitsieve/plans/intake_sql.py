"""DuckDB reference queries for :mod:`hitsieve.plans.intake`."""

from hitsieve.plans.common_sql import LABEL, LINES, POST_DAY, usable

INGEST_LIVE_POSTS = f"""
    SELECT source_id AS _unit_id, category, topic, inclusion, message, {POST_DAY} AS post_day, fetched_at
    FROM live_posts"""

MERGE_TAGGED_DELIVERIES = f"""
    WITH {LINES},
    winners AS (
        SELECT * FROM lines WHERE status = 'good'
        QUALIFY row_number() OVER (PARTITION BY _unit_id ORDER BY line_id DESC) = 1)
    SELECT _unit_id, category, topic, message, is_relevant, 'kept' AS outcome
    FROM train_posts WHERE _unit_id NOT IN (SELECT _unit_id FROM winners)
    UNION ALL
    SELECT _unit_id, category, topic, message, is_relevant,
        CASE WHEN _unit_id IN (SELECT _unit_id FROM train_posts) THEN 'replaced' ELSE 'inserted' END
    FROM winners"""

AUDIT_TAGGED_DELIVERIES = f"""
    WITH {LINES}
    SELECT file_name, count(*) AS line_count,
        count(*) FILTER (status = 'good') AS good_lines,
        count(*) FILTER (status = 'bad') AS bad_lines,
        count(*) FILTER (status = 'blank') AS blank_lines,
        count(*) FILTER (status = 'good' AND {LABEL} IS NULL) AS unlabelled_lines,
        count(DISTINCT _unit_id) FILTER (status = 'good') AS posts,
        count(DISTINCT _unit_id) FILTER (status = 'good' AND is_known) AS known_posts
    FROM (SELECT *, _unit_id IN (SELECT _unit_id FROM train_posts) AS is_known FROM lines)
    GROUP BY file_name"""

VALIDATE_POST_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count, count(DISTINCT {key}) AS distinct_ids,
        count(*) - count(message) AS null_messages,
        count(*) - count(*) FILTER (category IN ('Snacking', 'Beverages')) AS odd_categories,
        count(*) - count({POST_DAY}) AS odd_dates,
        {"NULL::BIGINT" if dataset == "live" else f"count(*) - count({LABEL})"} AS odd_tags,
        count(*) - count(id) AS without_vector
    FROM {dataset}_posts LEFT JOIN {usable(f"{dataset}_vectors", key)} ON {key} = id"""
    for dataset, key in [
        ("train", "_unit_id"),
        ("test", "_unit_id"),
        ("live", "source_id"),
    ]
)
