"""Brute-force DuckDB reference queries for the exact results of :mod:`hitsieve.plans.geometry`."""

from hitsieve.plans.common_sql import cosine, usable

_DISTANCE = f"abs(round(1 - {cosine('a.vector', 'b.vector')}, 9))"

NEAREST_NEIGHBORS_EXACT = f"""
    WITH points AS {usable("train_vectors", "_unit_id")},
    pairs AS (
        SELECT a.id AS _unit_id, b.id AS neighbor_id, {_DISTANCE} AS distance
        FROM points AS a JOIN points AS b ON a.id <> b.id)
    SELECT _unit_id, (row_number() OVER (PARTITION BY _unit_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank,
        neighbor_id, distance
    FROM pairs QUALIFY neighbor_rank <= 10"""

TOPIC_SIMILARITY = f"""
    WITH elements AS (
        SELECT topic, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS element
        FROM (SELECT DISTINCT source_id, topic FROM live_posts WHERE topic IS NOT NULL)
        JOIN {usable("live_vectors", "source_id")} ON source_id = id),
    centres AS (
        SELECT topic, list(mean ORDER BY dimension) AS vector, max(posts) AS posts
        FROM (SELECT topic, dimension, avg(element) AS mean, count(*) AS posts FROM elements GROUP BY ALL)
        GROUP BY topic HAVING bool_or(mean <> 0)),
    pairs AS (
        SELECT a.topic, b.topic AS other_topic, {_DISTANCE} AS distance, a.posts
        FROM centres AS a JOIN centres AS b ON a.topic <> b.topic)
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY distance, other_topic))::INT AS neighbor_rank,
        other_topic, distance, posts
    FROM pairs QUALIFY neighbor_rank <= 5"""
