"""DuckDB reference queries for :mod:`hitsieve.plans.embedding`."""

from hitsieve.plans.common_sql import LATEST_POSTS, embedded, tokenized, usable

ATTACH_SENTENCE_VECTORS = f"""
    SELECT source_id, topic, message,
        vector[1] AS vec01, vector[2] AS vec02, vector[3] AS vec03, vector[4] AS vec04, vector[5] AS vec05
    FROM live_posts JOIN {usable("live_vectors", "source_id")} ON source_id = id"""

TOKEN_STATISTICS = f"""
    WITH {tokenized("train_posts")}
    SELECT token, count(*) AS occurrences, count(DISTINCT _unit_id) AS posts,
        ln(((SELECT count(*) FROM train_posts) + 1) / (count(DISTINCT _unit_id) + 1)) AS idf
    FROM (SELECT _unit_id, unnest(tokens) AS token FROM tokenized) GROUP BY token"""

HASHED_MESSAGE_VECTORS = f"""
    WITH vocabulary AS ({TOKEN_STATISTICS}), {tokenized(LATEST_POSTS)},
    sums AS (
        SELECT source_id, (('0x' || left(md5(token), 8))::BIGINT % 64)::INT AS bucket,
            sum(CASE WHEN md5(token)[9] < '8' THEN 1 ELSE -1 END
                * coalesce(idf, (SELECT ln(count(*) + 1) FROM train_posts))) AS total
        FROM (SELECT source_id, unnest(tokens) AS token FROM tokenized) LEFT JOIN vocabulary USING (token)
        GROUP BY 1, 2)
    SELECT source_id, bucket, CASE WHEN size < 1e-9 THEN 0 ELSE round(total / size, 9) END AS weight
    FROM (SELECT *, sqrt(sum(total * total) OVER (PARTITION BY source_id)) AS size FROM sums)"""

WORD_MEAN_VECTORS = f"""
    WITH {embedded("train_posts")}
    SELECT _unit_id, generate_subscripts(vector, 1)::INT AS dimension, unnest(vector) AS mean_value, known_tokens
    FROM embedded"""

UNKNOWN_WORDS = f"""
    WITH {tokenized("live_posts")}
    SELECT token, count(*) AS occurrences, count(DISTINCT source_id) AS posts,
        count(*) / (SELECT sum(len(tokens)) FROM tokenized) AS token_share
    FROM (SELECT source_id, unnest(tokens) AS token FROM tokenized)
    WHERE token NOT IN (SELECT word FROM word_vectors) GROUP BY token"""

GRAM_MATRIX = f"""
    WITH {embedded("live_posts")}
    SELECT a::INT AS dimension_a, b::INT AS dimension_b, coalesce(sum(vector[a] * vector[b]), 0) AS total,
        count(vector) AS row_count
    FROM range(1, 33) AS down(a) JOIN range(1, 33) AS across(b) ON a <= b LEFT JOIN embedded ON true
    GROUP BY a, b"""
