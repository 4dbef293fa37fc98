"""Exact DuckDB reference queries for :mod:`hitsieve.plans.diagnostics`."""

from hitsieve.plans.common_sql import tokenized

KEYWORD_EXCLUSION_TERMS = f"""
    WITH {tokenized("train_posts")},
    totals AS (
        SELECT category, topic, count(*) FILTER (is_relevant = 'irrelevant') AS bad,
            count(*) FILTER (is_relevant = 'relevant') AS good
        FROM train_posts GROUP BY ALL HAVING bad > 0 AND good > 0),
    counts AS (
        SELECT category, topic, token, count(DISTINCT _unit_id) FILTER (is_relevant = 'irrelevant') AS irrelevant,
            count(DISTINCT _unit_id) FILTER (is_relevant = 'relevant') AS relevant
        FROM (SELECT _unit_id, category, topic, is_relevant, unnest(tokens) AS token FROM tokenized) GROUP BY ALL),
    gains AS (SELECT *, round(irrelevant / bad - relevant / good, 6) AS gain FROM counts NATURAL JOIN totals)
    SELECT category, topic, (row_number() OVER (PARTITION BY category, topic ORDER BY gain DESC, token))::INT AS place,
        token, irrelevant, relevant, gain
    FROM gains WHERE gain > 0 AND irrelevant >= 3 AND 20 * relevant <= good QUALIFY place <= 5"""
