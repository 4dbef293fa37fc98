"""Exact, brute-force DuckDB reference queries for :mod:`hitsieve.plans.clustering`."""

from hitsieve.plans.common_sql import LATEST_POSTS, tokenized, usable

_DISTANCE = (
    "sqrt("
    + " + ".join(f"pow(a.vector[{dim}] - b.vector[{dim}], 2)" for dim in range(1, 6))
    + ")"
)

_GRAPH = f"""
    points AS {usable("train_vectors", "_unit_id")},
    nearest AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, other) AS place
        FROM (SELECT a.id, b.id AS other, {_DISTANCE} AS distance FROM points AS a JOIN points AS b ON a.id <> b.id)
        QUALIFY place <= 10),
    cores AS (SELECT id, other AS fifth_id, distance AS core_distance FROM nearest WHERE place = 5),
    edges AS MATERIALIZED (
        SELECT DISTINCT least(nearest.id, other) AS low_id, greatest(nearest.id, other) AS high_id, distance,
            greatest(distance, near.core_distance, far.core_distance) AS reach
        FROM nearest JOIN cores AS near ON near.id = nearest.id JOIN cores AS far ON far.id = other)"""

_CLUSTERS = f"""
    RECURSIVE {_GRAPH},
    links AS (
        SELECT low_id AS id, high_id AS other FROM edges WHERE reach <= 0.3::DOUBLE
        UNION ALL SELECT high_id, low_id FROM edges WHERE reach <= 0.3::DOUBLE),
    reached(id, origin) AS (
        SELECT id, id FROM points
        UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other),
    clusters AS (
        SELECT id, CASE WHEN size >= 5 THEN origin ELSE -1 END AS cluster_id,
            CASE WHEN size >= 5 THEN size ELSE 0 END AS cluster_size
        FROM (
            SELECT *, count(*) OVER (PARTITION BY origin) AS size
            FROM (SELECT id, min(origin) AS origin FROM reached GROUP BY id)))"""

CORE_DISTANCES = f"WITH {_GRAPH} SELECT id AS _unit_id, fifth_id, core_distance FROM points LEFT JOIN cores USING (id)"

MUTUAL_REACHABILITY = f"WITH {_GRAPH} SELECT * FROM edges"

DENSITY_COMPONENTS = (
    f"WITH {_CLUSTERS} SELECT id AS _unit_id, cluster_id, cluster_size FROM clusters"
)

ASSIGN_LIVE_CLUSTERS = f"""
    WITH {_CLUSTERS},
    live AS {usable("live_vectors", "source_id")},
    candidates AS (
        SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY distance, id) AS place
        FROM (SELECT a.id AS source_id, b.id, {_DISTANCE} AS distance FROM live AS a, points AS b)
        QUALIFY place <= 10),
    offers AS (
        SELECT *, greatest(distance, core_distance, max(distance) FILTER (place = 5) OVER (PARTITION BY source_id))
            AS reach
        FROM candidates JOIN cores USING (id) JOIN clusters USING (id)),
    anchors AS (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY reach, place) = 1)
    SELECT live.id AS source_id, anchors.id AS anchor_id, reach,
        CASE WHEN reach <= 0.3::DOUBLE THEN cluster_id ELSE -1 END AS cluster_id
    FROM live LEFT JOIN anchors ON live.id = source_id"""

CLUSTER_PROFILES = f"""
    WITH {_CLUSTERS},
    members AS (SELECT cluster_id, topic, is_relevant FROM clusters LEFT JOIN train_posts ON id = _unit_id),
    commonest AS (
        SELECT cluster_id, topic AS top_topic, count(*) AS topic_posts FROM members WHERE topic IS NOT NULL
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, topic) = 1),
    totals AS (
        SELECT cluster_id, count(*) AS posts, count(*) FILTER (is_relevant = 'relevant') AS relevant,
            count(*) FILTER (is_relevant = 'irrelevant') AS irrelevant
        FROM members GROUP BY cluster_id)
    SELECT totals.*, relevant / nullif(relevant + irrelevant, 0) AS relevant_share, top_topic,
        coalesce(topic_posts, 0) AS top_topic_posts
    FROM totals LEFT JOIN commonest USING (cluster_id)"""

CLUSTER_KEYWORDS = f"""
    WITH assigned AS MATERIALIZED ({ASSIGN_LIVE_CLUSTERS}),
    {tokenized(LATEST_POSTS)},
    members AS (SELECT cluster_id, tokens FROM tokenized JOIN assigned USING (source_id)),
    counts AS (
        SELECT cluster_id, token, count(*) AS occurrences
        FROM (SELECT cluster_id, unnest(tokens) AS token FROM members) GROUP BY 1, 2),
    shares AS (
        SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY cluster_id) AS p,
            sum(occurrences) OVER (PARTITION BY token) / sum(occurrences) OVER () AS q
        FROM counts)
    SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY weight DESC, token))::INT AS place,
        token, occurrences, weight, cluster_posts
    FROM (SELECT *, round(p * ln(p / q), 9) AS weight FROM shares)
    JOIN (SELECT cluster_id, count(*) AS cluster_posts FROM members GROUP BY 1) USING (cluster_id)
    QUALIFY place <= 10"""
