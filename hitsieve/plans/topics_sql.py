"""DuckDB SQL equivalents of the exact results in :mod:`hitsieve.plans.topics`."""

from hitsieve.plans.common_sql import (
    LATEST_POSTS,
    POST_DAY,
    affinity,
    embedded,
    mean_of,
    scored,
)

_THEMES = ["beverages", "finance", "music", "snacking", "sport", "technology"]
_TRAIN_AND_LIVE = """(
    SELECT 'train' AS dataset, message FROM train_posts UNION ALL SELECT 'live', message FROM live_posts)"""

TOPIC_PROBABILITY = f"WITH {scored('live_posts')} SELECT source_id, message_norm, mnli_proba FROM scored"

PREVIEW_SCORED_POSTS = f"""
    WITH {scored("live_posts")}
    SELECT (row_number() OVER (ORDER BY source_id, message NULLS FIRST))::INT AS place,
        source_id AS _unit_id, message, message_norm, mnli_proba
    FROM scored QUALIFY place <= 10"""

SEED_TOPIC_SCORES = f"""
    WITH {embedded(LATEST_POSTS)},
    posts AS (SELECT *, list_has_any(tokens, ['snack', 'snacks', 'snacking']) AS has_seed FROM embedded),
    elements AS (SELECT has_seed, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS element FROM posts)
    SELECT source_id, has_seed, {affinity("target", "background")} AS score
    FROM (SELECT *, {mean_of("elements WHERE has_seed")} AS target, {mean_of("elements")} AS background FROM posts)"""

BEST_THEME_LABEL = f"""
    WITH {embedded("live_posts")},
    scores AS (
        SELECT number, topic, word, {affinity("embedding::DOUBLE[]", "background")} AS score
        FROM (
            SELECT *, unnest({_THEMES}) AS word, {mean_of("word_elements")} AS background
            FROM (SELECT row_number() OVER () AS number, topic, vector FROM embedded WHERE topic IS NOT NULL))
        LEFT JOIN word_vectors USING (word)),
    best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY number ORDER BY score DESC, word) = 1)
    SELECT topic, CASE WHEN score > 0.5 THEN word ELSE 'none' END AS theme, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share, avg(score) AS mean_score
    FROM best GROUP BY 1, 2"""

TOP_POSTS_PER_TOPIC = f"""
    WITH {scored("live_posts")}
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY score DESC, source_id))::INT AS place,
        source_id, score
    FROM (SELECT topic, source_id, round(max(mnli_proba), 6) AS score FROM scored WHERE topic IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

DAILY_TOPIC_TRENDS = f"""
    WITH {scored("live_posts")},
    daily AS (
        SELECT topic, {POST_DAY} AS post_day, count(DISTINCT source_id) AS posts,
            count(DISTINCT source_id) FILTER (mnli_proba > 0.5) AS likely_posts
        FROM scored WHERE topic IS NOT NULL AND post_day IS NOT NULL GROUP BY 1, 2),
    weekly AS (
        SELECT today.*,
            sum(other.likely_posts) FILTER (today.post_day - other.post_day < 7)::BIGINT AS this_week,
            coalesce(sum(other.likely_posts) FILTER (today.post_day - other.post_day >= 7), 0)::BIGINT AS last_week
        FROM daily AS today JOIN daily AS other
            ON other.topic = today.topic AND today.post_day - other.post_day BETWEEN 0 AND 13
        GROUP BY ALL)
    SELECT *, (this_week - last_week) / nullif(last_week, 0) AS growth FROM weekly"""

SCORE_DRIFT = f"""
    WITH {scored(_TRAIN_AND_LIVE)},
    bins AS (
        SELECT bin::INT AS score_bin, count(*) FILTER (dataset = 'train') AS train_rows,
            count(*) FILTER (dataset = 'live') AS live_rows,
            (SELECT nullif(count(*), 0) FROM train_posts) AS train_total,
            (SELECT nullif(count(*), 0) FROM live_posts) AS live_total
        FROM range(10) AS every(bin) LEFT JOIN scored ON bin = least(floor(10 * mnli_proba), 9) GROUP BY bin)
    SELECT score_bin, train_rows, live_rows,
        train_rows / train_total AS train_share, live_rows / live_total AS live_share,
        sum(live_rows) OVER upwards / live_total - sum(train_rows) OVER upwards / train_total AS cumulative_gap
    FROM bins WINDOW upwards AS (ORDER BY score_bin)"""
