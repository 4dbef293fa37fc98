"""The cleaning rules for social-media text, as JVM expressions.

Every rule maps null to null and mentions its input exactly once, so rules nest without the
expression growing, even when the optimizer copies it into a filter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    when,
)

from hitsieve.functions.lookups import look_up_text

Rule = Callable[[Column], Column]

# Social-media markup, in the order in which it is removed. Classes are spelled out in ASCII
# because regular-expression dialects disagree about \s and \w. Any character may follow "www".
WORD = "[0-9A-Za-z_]"
SPACES = r"\t-\r\x1c-\x20"
REPOST_MARKER = f"(?<!{WORD})RT(?!{WORD})"
REPLY_PREFIX = f"@{WORD}+:"
LINK = rf"http[^{SPACES}]+|www[^\n][^{SPACES}]+"
LINK_PLACEHOLDER = "[URL]"
IRREGULAR_SPACE = f"[{SPACES}](?:[{SPACES}]+|(?<! ))"
HANDLE = f"@{WORD}+"
HANDLE_MASK = "@USER"
HASHTAG_SIGN = "#"

TOKEN = "[a-z0-9]+"
ASCII_RUN = r"[\x00-\x7f]+"
NON_ASCII = r"[^\x00-\x7f]"

# The well-formed multi-byte sequences of UTF-8 (RFC 3629), with bytes read as Latin-1 characters.
MOJIBAKE_PATTERN = "|".join(
    [
        r"[\xc2-\xdf][\x80-\xbf]",
        r"\xe0[\xa0-\xbf][\x80-\xbf]",
        r"[\xe1-\xec\xee\xef][\x80-\xbf]{2}",
        r"\xed[\x80-\x9f][\x80-\xbf]",
        r"\xf0[\x90-\xbf][\x80-\xbf]{2}",
        r"[\xf1-\xf3][\x80-\xbf]{3}",
        r"\xf4[\x80-\x8f][\x80-\xbf]{2}",
    ]
)
# The 32 bytes on which Latin-1 and Windows-1252 differ, as each of the two reads them.
LATIN_1_CHARS = bytes(range(0x80, 0xA0)).decode("latin-1")
WINDOWS_1252_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")


def _apply_if(text: Column, test: Rule, rule: Rule) -> Column:
    """Apply ``rule`` where the much cheaper ``test`` holds, evaluating ``text`` once."""
    return transform(
        array(text), lambda value: when(test(value), rule(value)).otherwise(value)
    )[0]


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def _rewrite_non_ascii(text: Column, pattern: str, rewrite: Rule) -> Column:
    """Cut text into ASCII runs, matches of ``pattern`` and single characters; rewrite all but the runs."""

    def rewritten(value: Column) -> Column:
        pieces = regexp_extract_all(value, lit(f"{ASCII_RUN}|{pattern}|{NON_ASCII}"), 0)
        return array_join(
            transform(
                pieces,
                lambda piece: when(F.ascii(piece) > 127, rewrite(piece)).otherwise(
                    piece
                ),
            ),
            "",
        )

    return _apply_if(text, _has_non_ascii, rewritten)


def _replace_matches(
    text: Column, pattern: str, replacement: str, starts: tuple[str, ...]
) -> Column:
    """Replace a pattern, running it only on texts that hold one of the strings it can start with."""
    return _apply_if(
        text,
        lambda value: reduce(
            Column.__or__, [value.contains(start) for start in starts]
        ),
        lambda value: regexp_replace(value, pattern, replacement),
    )


def repair_encoding(text: Column) -> Column:
    """Undo one level of UTF-8 or Windows-1252 bytes having been read as Latin-1; sound text stays."""

    def decoded(piece: Column) -> Column:
        as_utf8 = encode(piece, "ISO-8859-1").cast("string")
        return when(length(piece) > 1, as_utf8).otherwise(
            translate(piece, LATIN_1_CHARS, WINDOWS_1252_CHARS)
        )

    return _rewrite_non_ascii(text, MOJIBAKE_PATTERN, decoded)


def _build_emoji_preserving_folds(
    folds: Mapping[str, str], emoji: Mapping[str, str]
) -> dict[str, str]:
    return {
        **folds,
        **{character: character for sequence in emoji for character in sequence},
    }


def fold_to_ascii(
    text: Column, folds: Mapping[str, str], emoji: Mapping[str, str]
) -> Column:
    """Transliterate listed symbols, keep the characters of listed emoji and delete other non-ASCII."""
    replacements = _build_emoji_preserving_folds(folds, emoji)
    return _rewrite_non_ascii(
        text, NON_ASCII, lambda symbol: look_up_text(symbol, replacements)
    )


def count_unfoldable(
    text: Column, folds: Mapping[str, str], emoji: Mapping[str, str]
) -> Column:
    """How many characters :func:`fold_to_ascii` deletes because neither list knows them."""
    replacements = _build_emoji_preserving_folds(folds, emoji)
    symbols = regexp_extract_all(text, lit(NON_ASCII), 0)
    return array_size(
        F.filter(symbols, lambda symbol: look_up_text(symbol, replacements).isNull())
    )


def _emoji_pattern(emoji: Mapping[str, str]) -> str:
    """Matches the longest listed sequence, else one character. Emoji hold no ASCII, so none needs escaping.

    Alternatives are tried one by one, so they are grouped by first character and skipped for a lone character.
    """
    endings: dict[str, list[str]] = {}
    for sequence in sorted(
        (each for each in emoji if len(each) > 1), key=lambda text: (-len(text), text)
    ):
        endings.setdefault(sequence[0], []).append(sequence[1:])
    groups = [f"{first}(?:{'|'.join(rest)})" for first, rest in endings.items()]
    return (
        f"(?={NON_ASCII}{{2}})(?:{'|'.join(groups)})|{NON_ASCII}"
        if groups
        else NON_ASCII
    )


def name_emoji(text: Column, emoji: Mapping[str, str]) -> Column:
    """Replace emoji by their names, longest match first and without delimiters; delete other non-ASCII."""
    return _rewrite_non_ascii(
        text, _emoji_pattern(emoji), lambda piece: look_up_text(piece, emoji)
    )


def count_emoji(text: Column, emoji: Mapping[str, str]) -> Column:
    """How many replacements :func:`name_emoji` makes."""
    pieces = regexp_extract_all(text, lit(_emoji_pattern(emoji)), 0)
    return array_size(
        F.filter(pieces, lambda piece: look_up_text(piece, emoji).isNotNull())
    )


def drop_repost_marks(text: Column) -> Column:
    """Delete "RT" where it stands as a word."""
    return _replace_matches(text, REPOST_MARKER, "", starts=("RT",))


def drop_reply_prefixes(text: Column) -> Column:
    """Delete a handle that is followed by a colon."""
    return _replace_matches(text, REPLY_PREFIX, "", starts=("@",))


def drop_links(text: Column) -> Column:
    """Delete from "http" or "www" up to the next white space, even inside a word."""
    return _replace_matches(text, LINK, "", starts=("http", "www"))


def drop_link_placeholders(text: Column) -> Column:
    """Delete the marker that some feeds leave in place of a link."""
    return replace(text, lit(LINK_PLACEHOLDER), lit(""))


def collapse_spaces(text: Column) -> Column:
    """Make each run of white space one space and trim both ends. Lone spaces are not rewritten."""
    return trim(regexp_replace(text, IRREGULAR_SPACE, " "))


def mask_handles(text: Column) -> Column:
    """Give every handle the same name."""
    return _replace_matches(text, HANDLE, HANDLE_MASK, starts=("@",))


def drop_hashtag_signs(text: Column) -> Column:
    """Keep a hashtag's word and delete its sign."""
    return replace(text, lit(HASHTAG_SIGN), lit(""))


MARKUP_RULES: tuple[Rule, ...] = (
    drop_repost_marks,
    drop_reply_prefixes,
    drop_links,
    drop_link_placeholders,
    collapse_spaces,
    mask_handles,
)


def cleaning_rules(folds: Mapping[str, str], emoji: Mapping[str, str]) -> list[Rule]:
    """All ten rules in order. Emoji are named after handles are masked, so a name never joins a handle."""
    return [
        repair_encoding,
        partial(fold_to_ascii, folds=folds, emoji=emoji),
        *MARKUP_RULES,
        partial(name_emoji, emoji=emoji),
        drop_hashtag_signs,
    ]


def strip_social_markup(text: Column) -> Column:
    """Apply the six markup rules alone."""
    return reduce(lambda value, rule: rule(value), MARKUP_RULES, text)


def normalize(
    text: Column, folds: Mapping[str, str], emoji: Mapping[str, str]
) -> Column:
    """Apply the whole chain. The result is ASCII and keeps its case."""
    return reduce(lambda value, rule: rule(value), cleaning_rules(folds, emoji), text)


def tokens(clean_text: Column) -> Column:
    """The lower-cased runs of letters and digits of a cleaned text; none for null."""
    return regexp_extract_all(lower(coalesce(clean_text, lit(""))), lit(TOKEN), 0)
