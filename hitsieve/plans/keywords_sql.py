"""DuckDB reference queries for the exact results of :mod:`hitsieve.plans.keywords`."""

from hitsieve.plans.common_sql import (
    LATEST_POSTS,
    affinity,
    embedded,
    mean_of,
    tokenized,
)

_ITEM = """(?:''[^'']*''|"[^"]*")"""

GATHER_KEYWORD_HITS = f"""
    WITH phrases AS (
        WITH {tokenized("(SELECT phrase AS message, category, topic FROM query_words)")}
        SELECT category, topic, tokens AS wanted FROM tokenized),
    {tokenized(LATEST_POSTS)},
    words AS (SELECT source_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM tokenized),
    starts AS (
        SELECT *, list(token ORDER BY place) OVER (PARTITION BY source_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(wanted)), 0) FROM phrases) FOLLOWING) AS ahead
        FROM words)
    SELECT source_id, category, topic, count(DISTINCT place) AS matches, min(place)::INT AS first_position
    FROM starts JOIN phrases ON token = wanted[1]
    WHERE ahead[1 : len(wanted)] = wanted GROUP BY ALL"""

SUGGEST_QUERY_WORDS = f"""
    WITH listed AS (
        WITH {tokenized("(SELECT phrase AS message, category FROM query_words)")}
        SELECT category, array_to_string(tokens, ' ') AS phrase FROM tokenized),
    {embedded(LATEST_POSTS)},
    sides AS (
        SELECT source_id, market, {affinity("embedding::DOUBLE[]", "background")} > 0.5 AS is_on
        FROM (
            SELECT source_id, vector, unnest(['Snacking', 'Beverages']) AS market,
                {mean_of("word_elements")} AS background FROM embedded)
        LEFT JOIN word_vectors ON word = lower(market)),
    held AS (
        SELECT DISTINCT source_id, array_to_string(tokens[start : start + extra], ' ') AS phrase
        FROM (SELECT source_id, tokens, generate_subscripts(tokens, 1) AS start FROM embedded), range(3) AS t(extra)
        WHERE start + extra <= len(tokens)),
    totals AS (SELECT market AS category, count(*) AS n, count(*) FILTER (is_on) AS m FROM sides GROUP BY 1),
    counts AS (
        SELECT market AS category, phrase, count(*) AS posts, count(*) FILTER (is_on) AS market_posts
        FROM held JOIN sides USING (source_id) GROUP BY 1, 2),
    rated AS (
        SELECT *, round((n * market_posts - posts * m) / sqrt(posts::DOUBLE * (n - posts) * m * (n - m)), 9)
            AS correlation
        FROM counts JOIN totals USING (category) ANTI JOIN listed USING (category, phrase)
        WHERE n * market_posts > posts * m)
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY correlation DESC, phrase))::INT AS place,
        phrase, posts, market_posts, correlation
    FROM rated QUALIFY place <= 100"""

MENTION_CONTEXTS = """
    WITH mentions AS (
        SELECT source_id, message, generate_subscripts(taxonomies, 1) AS number, unnest(taxonomies) AS m
        FROM live_posts)
    SELECT source_id, number::INT AS mention_number, m.topic AS mention_topic, m.lens AS lens,
        coalesce(0 <= m.start_index AND m.start_index < m.end_index AND m.end_index <= length(message), false)
            AS in_range,
        CASE WHEN in_range THEN message[m.start_index + 1 : m.end_index] END AS mention_text,
        CASE WHEN in_range THEN right(left(message, m.start_index), 30) END AS left_context,
        CASE WHEN in_range THEN left(message[m.end_index + 1 :], 30) END AS right_context
    FROM mentions"""

LENS_COUNTS = rf"""
    SELECT category, item[2 : length(item) - 1] AS lens, count(*) AS mentions, count(DISTINCT source_id) AS posts
    FROM (
        SELECT category, source_id, unnest(regexp_extract_all(taxonomies_lenses, '{_ITEM}')) AS item
        FROM live_posts
        WHERE category IS NOT NULL AND regexp_full_match(taxonomies_lenses, ' *\[ *({_ITEM}( *, *{_ITEM})*)? *\] *'))
    GROUP BY ALL"""

TOPIC_NOISE_RATES = """
    WITH tags AS (
        SELECT category, topic, count(*) FILTER (is_relevant = 'relevant') AS good,
            count(*) FILTER (is_relevant = 'irrelevant') AS bad
        FROM train_posts GROUP BY ALL),
    live AS (SELECT category, topic, count(DISTINCT source_id) AS hits FROM live_posts GROUP BY ALL)
    SELECT category, topic, coalesce(good, 0) AS relevant, coalesce(bad, 0) AS irrelevant,
        bad / nullif(good + bad, 0) AS noise_rate, coalesce(hits, 0) AS live_hits,
        noise_rate * live_hits AS expected_noise
    FROM tags FULL JOIN live USING (category, topic) WHERE category IS NOT NULL AND topic IS NOT NULL"""

TOPIC_CO_MENTIONS = """
    WITH mentions AS (
        SELECT DISTINCT source_id, m.topic AS topic FROM (SELECT source_id, unnest(taxonomies) AS m FROM live_posts)
        WHERE m.topic IS NOT NULL),
    counted AS (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_posts FROM mentions)
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS posts,
        a.topic_posts AS posts_a, b.topic_posts AS posts_b,
        count(*) * (SELECT count(DISTINCT source_id) FROM mentions) / (a.topic_posts * b.topic_posts) AS lift
    FROM counted AS a JOIN counted AS b ON a.source_id = b.source_id AND a.topic < b.topic
    GROUP BY a.topic, b.topic, a.topic_posts, b.topic_posts"""
