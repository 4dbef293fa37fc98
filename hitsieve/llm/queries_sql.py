"""Brute-force DuckDB SQL that computes exact reference results for two queries in :mod:`hitsieve.llm.queries`."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT row_number() OVER () AS id, doc_id, {_WORDS.format(_LOWER)} AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT id, string_agg(word, ' ') OVER (PARTITION BY id ORDER BY start
            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
        QUALIFY start <= greatest(total - 4, 1)),
    sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
    overlapping AS (
        SELECT a.id, b.id AS other, count(*) AS shared FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY 1, 2),
    links AS MATERIALIZED (
        SELECT overlapping.id, other FROM overlapping JOIN sizes AS a USING (id) JOIN sizes AS b ON b.id = other
        WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
    reached(id, origin) AS (SELECT id, doc_id FROM texts UNION SELECT other, origin FROM reached JOIN links USING (id))
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
    FROM texts LEFT JOIN sizes USING (id)
    JOIN (SELECT id, min(origin) AS component_id FROM reached GROUP BY id) USING (id)"""

QUALITY_VERDICTS = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS id, doc_id, coalesce(text, '') AS whole, {_WORDS.format("text")} AS words,
            list_filter(string_split(whole, chr(10)), lambda line: len({_WORDS.format("line")}) > 0) AS lines
        FROM documents),
    windows AS (
        SELECT id, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
        WINDOW onward AS (PARTITION BY id ORDER BY start)),
    repeats AS (
        SELECT id, count(DISTINCT start + step) AS repeated
        FROM (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY id, phrase) > 1), range(3) AS t(step)
        GROUP BY id),
    measured AS (
        SELECT doc_id, len(words) AS n_words, length(concat(array_to_string(words, ''))) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
            n_lines - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
            length(concat(array_to_string(lines, ''))) AS line_chars,
            length(concat(array_to_string(list_distinct(lines), ''))) AS first_line_chars,
            len(regexp_extract_all(whole, '\p{{Lu}}')) AS capitals,
            length(regexp_replace(whole, '[^\p{{L}}\p{{M}}]+', '', 'g')) AS letters
        FROM texts LEFT JOIN repeats USING (id)),
    judged AS (
        SELECT *, [n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words, 10 * n_dup_lines > 3 * n_lines,
            word_chars < 2 * n_words, word_chars > 15 * n_words, 5 * letters < 3 * word_chars, 2 * capitals > letters,
            2 * first_line_chars < line_chars] AS fails
        FROM measured)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] OR fails[2] AS base_failed,
        NOT list_bool_or(fails[1:3] || fails[5:]) AS kept,
        list_sum(list_transform(fails, lambda failed, i: failed::INT << (i - 1)))::BIGINT AS failure_bits,
        'standard-1' AS policy
    FROM judged"""
