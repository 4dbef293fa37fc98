"""SQL fragments for the DuckDB reference queries. They share no code with the jobs they validate."""

from __future__ import annotations

from collections.abc import Callable

LABEL = "CASE is_relevant WHEN 'relevant' THEN 1 WHEN 'irrelevant' THEN 0 END"
POST_DAY = """
    CASE WHEN regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND "date" NOT LIKE '0000%'
        THEN try_cast(left("date", 10) AS DATE) END"""
BOTH_SPLITS = "(SELECT 'train' AS split, * FROM train_posts UNION ALL SELECT 'test', * FROM test_posts)"
LATEST_POSTS = """(
    SELECT *, min(fetched_at) OVER (PARTITION BY source_id) AS first_fetched_at FROM live_posts
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, message DESC NULLS LAST) = 1)"""

_WINDOWS_1252 = [
    ord(character) for character in bytes(range(128, 160)).decode("cp1252", "replace")
]
_TAGGED_TEXT_FIELDS = (
    "category",
    "message",
    "topic",
    "is_relevant",
    "inclusion",
    "date",
    "taxonomies_lenses",
)

# Defines the ``lines`` CTE: tagged_lines with a parse ``status`` and the parsed post fields.
LINES = f"""
    documents AS (SELECT *, CASE WHEN json_valid(json_text) THEN json_text END AS doc FROM tagged_lines),
    fields AS (
        SELECT line_id, file_name, json_text,
            CASE WHEN json_type(doc, '$._unit_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, '$._unit_id') AS BIGINT) END AS _unit_id,
            {", ".join(f'''json_extract_string(doc, '$.{name}') AS "{name}"''' for name in _TAGGED_TEXT_FIELDS)},
            coalesce(json_type(doc, '$.taxonomies'), 'NULL') AS list_type,
            CASE WHEN list_type = 'ARRAY' THEN json_array_length(doc, '$.taxonomies')::INT END AS mention_count,
            list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.taxonomies[*]'))
                AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.taxonomies[*].start_index'))
                AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.taxonomies[*].end_index')) AS fits
        FROM documents),
    lines AS (
        SELECT *, CASE WHEN regexp_full_match(json_text, '[ \\t]*') THEN 'blank'
            WHEN _unit_id IS NOT NULL AND list_type IN ('ARRAY', 'NULL') AND fits THEN 'good'
            ELSE 'bad' END AS status
        FROM fields)"""


def distinct_texts(table: str, column: str = "message") -> str:
    """Build a subquery of a column's distinct texts as ``(raw, text)``, the rules' input and output schema."""
    return f"(SELECT DISTINCT {column} AS raw, {column} AS text FROM {table} WHERE {column} IS NOT NULL)"


def _replace_matches(texts: str, pattern: str, replacement: str) -> str:
    return f"""(
        SELECT raw, coalesce(string_agg(CASE WHEN unicode(piece) < 128 THEN piece ELSE new END, '' ORDER BY place), '')
                AS text,
            count(new) FILTER (unicode(piece) >= 128)::INT AS replaced,
            count(*) FILTER (unicode(piece) >= 128 AND new IS NULL)::INT AS deleted
        FROM (
            SELECT *, {replacement} AS new FROM (
                SELECT raw, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
                FROM (SELECT raw, regexp_extract_all(text, {pattern}) || [''] AS pieces FROM {texts})))
        GROUP BY raw)"""


def repaired(texts: str) -> str:
    """Build a subquery that decodes candidate UTF-8 sequences arithmetically, then validates each code point."""
    utf8_pattern = (
        r"[\xc0-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf7][\x80-\xbf]{3}"
    )
    code_point = """list_sum(list_transform(range(1, length(piece) + 1),
        lambda i: (unicode(piece[i]) & CASE i WHEN 1 THEN 127 >> length(piece) ELSE 63 END)
            << (6 * (length(piece) - i))))"""
    cp1252_fallback = f"""array_to_string(list_transform(string_split(piece, ''),
        lambda c: CASE WHEN unicode(c) < 160 THEN chr({_WINDOWS_1252}[unicode(c) - 127]) ELSE c END), '')"""
    replacement = f"""CASE WHEN unicode(piece) < 128 THEN NULL
        WHEN length(piece) > 1 AND {code_point} BETWEEN [0, 128, 2048, 65536][length(piece)] AND 1114111
            AND {code_point} NOT BETWEEN 55296 AND 57343 THEN chr({code_point}::INT)
        ELSE {cp1252_fallback} END"""
    return _replace_matches(texts, rf"'(?s)[\x00-\x7f]+|{utf8_pattern}|.'", replacement)


def folded(texts: str) -> str:
    """Build a subquery that transliterates text to ASCII, preserving emoji characters."""
    replacement = """coalesce(
        (SELECT min(part) FROM (SELECT unnest(string_split(emoji, '')) AS part FROM emoji_names) WHERE part = piece),
        (SELECT ascii_text FROM ascii_folds WHERE symbol = piece))"""
    return _replace_matches(texts, r"'(?s)[\x00-\x7f]+|.'", replacement)


def named(texts: str) -> str:
    """Build a subquery that replaces emoji with their names."""
    longest_first = "(SELECT coalesce(string_agg(emoji || '|', '' ORDER BY length(emoji) DESC), '') FROM emoji_names"
    pattern = rf"'(?s)[\x00-\x7f]+|' || {longest_first} WHERE length(emoji) > 1) || '.'"
    return _replace_matches(
        texts, pattern, "(SELECT emoji_name FROM emoji_names WHERE emoji = piece)"
    )


def _expression_rule(expression: str) -> Callable[[str], str]:
    return lambda texts: f"(SELECT raw, {expression} AS text FROM {texts})"


# Rules for stripping social media markup, in the order they are applied.
MARKUP_RULES = [
    _expression_rule(r"regexp_replace(text, '\bRT\b', '', 'g')"),
    _expression_rule(r"regexp_replace(text, '@\w+:', '', 'g')"),
    _expression_rule(
        r"regexp_replace(text, '(http|www[^\n])[^\t-\r\x1c-\x20]+', '', 'g')"
    ),
    _expression_rule(r"replace(text, '[URL]', '')"),
    _expression_rule(r"trim(regexp_replace(text, '[\t-\r\x1c-\x20]+', ' ', 'g'), ' ')"),
    _expression_rule(r"regexp_replace(text, '@\w+', '@USER', 'g')"),
]


def cleaning_steps(table: str, column: str = "message") -> str:
    """Build the CTEs ``step0`` (input) to ``step10`` (text after each rule) and ``cleaned(raw, message_norm)``."""
    rules = [
        repaired,
        folded,
        *MARKUP_RULES,
        named,
        _expression_rule("replace(text, '#', '')"),
    ]
    ctes = [
        f"step{step + 1} AS MATERIALIZED {rule(f'step{step}')}"
        for step, rule in enumerate(rules)
    ]
    return f"""step0 AS MATERIALIZED {distinct_texts(table, column)}, {", ".join(ctes)},
        cleaned AS (SELECT raw, text AS message_norm FROM step10)"""


def tokenized(table: str) -> str:
    """Build the ``tokenized`` CTE, which adds ``message_norm`` and ``tokens`` to the table's rows."""
    return f"""{cleaning_steps(table)},
        tokenized AS (
            SELECT posts.*, message_norm, regexp_extract_all(lower(coalesce(message_norm, '')), '[a-z0-9]+') AS tokens
            FROM {table} AS posts LEFT JOIN cleaned ON message = raw)"""


def embedded(table: str) -> str:
    """Build the CTEs ``word_elements`` and ``embedded``, which adds ``known_tokens`` and the mean word ``vector``."""
    return f"""{tokenized(table)},
        word_elements AS (
            SELECT word, generate_subscripts(embedding, 1) AS dimension, unnest(embedding)::DOUBLE AS element
            FROM word_vectors),
        mean_elements AS (
            SELECT raw, dimension, avg(element) AS element, count(*) AS known
            FROM (SELECT raw, unnest(regexp_extract_all(lower(message_norm), '[a-z0-9]+')) AS word FROM cleaned)
            JOIN word_elements USING (word) GROUP BY ALL),
        means AS (
            SELECT raw, list(element ORDER BY dimension) AS mean, max(known) AS known FROM mean_elements GROUP BY raw),
        embedded AS MATERIALIZED (
            SELECT tokenized.*, coalesce(known, 0)::INT AS known_tokens,
                coalesce(mean, list_resize([]::DOUBLE[], 32, 0)) AS vector
            FROM tokenized LEFT JOIN means ON message = raw)"""


def cosine(left: str, right: str) -> str:
    """Build an expression for the cosine similarity of two lists, or 0 if either is null or all zeros."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def affinity(target: str, background: str) -> str:
    """Build an expression for the zero-shot score of the ``vector`` column."""
    return f"1 / (1 + exp(-10 * ({cosine('vector', target)} - {cosine('vector', background)})))"


def mean_of(relation: str) -> str:
    """Build a subquery for the mean vector of ``(dimension, element)`` rows."""
    means = (
        f"(SELECT dimension, avg(element) AS mean FROM {relation} GROUP BY dimension)"
    )
    return f"(SELECT list(mean ORDER BY dimension) FROM {means})"


def scored(table: str) -> str:
    """Build the ``scored`` CTE, which adds ``mnli_proba``."""
    return f"""{embedded(table)},
        scored AS (
            SELECT *, {affinity("target", "background")} AS mnli_proba
            FROM (SELECT *, (SELECT embedding::DOUBLE[] FROM word_vectors WHERE word = 'snacking') AS target,
                {mean_of("word_elements")} AS background FROM embedded))"""


def usable(table: str, id_col: str) -> str:
    """Build a subquery of distinct ``(id, vector)`` rows with valid vectors: 48 finite elements, not all zero."""
    return f"""(
        SELECT DISTINCT {id_col} AS id, embedding::DOUBLE[] AS vector FROM {table}
        WHERE len(embedding) = 48 AND len(list_filter(embedding, lambda x: isfinite(x))) = 48
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""
