"""PII entity types, with their candidate patterns and labeling functions.

Patterns are anchored to the start of a character run and use possessive quantifiers. They find the same
leftmost matches as the plain patterns, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    conv,
    forall,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from hitsieve.llm.expressions import total

FOR, AGAINST = True, False


@dataclass(frozen=True)
class Labeler:
    """A labeling function that casts a positive or negative vote when ``fires`` is true for a match.

    A match is a struct with the matched text, ``value``, and its preceding context, ``before``.
    """

    name: str
    is_for: bool
    fires: Callable[[Column], Column]


@dataclass(frozen=True)
class EntityType:
    """A PII type whose candidates are matches of ``pattern``. Only texts that match ``trigger`` are searched.

    A type with a ``check`` is a base type: validation alone decides which matches are kept, and votes score them.
    """

    name: str
    trigger: str
    pattern: str
    labelers: tuple[Labeler, ...]
    check: Callable[[Column], Column] | None = None


def regex_labeler(name: str, is_positive: bool, pattern: str) -> Labeler:
    """Build a labeler that votes when ``pattern`` is found in the span."""
    return Labeler(name, is_positive, lambda match: match["value"].rlike(pattern))


def gazetteer_labeler(name: str, is_positive: bool, entries: str) -> Labeler:
    """Build a labeler that votes when a word in the span is one of the space-separated ``entries``."""
    return regex_labeler(
        name,
        is_positive,
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(entries.split())})(?!\p{{L}})",
    )


def context(name: str, is_positive: bool, cues: str, max_gap_words: int = 2) -> Labeler:
    """Build a labeler that votes when a cue word precedes the span with at most ``max_gap_words`` in between."""
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues.split())})(?:\P{{L}}+\p{{L}}+){{0,{max_gap_words}}}\P{{L}}*\z"
    return Labeler(name, is_positive, lambda match: match["before"].rlike(pattern))


def complement_labeler(name: str, other: Labeler) -> Labeler:
    """Build a labeler that casts the opposite vote whenever ``other`` abstains."""
    return Labeler(name, not other.is_for, lambda match: ~other.fires(match))


def validation_labelers(check: Callable[[Column], Column]) -> tuple[Labeler, Labeler]:
    """Build a positive labeler for matches that pass ``check`` and a negative one for those that fail."""
    return Labeler("passes_check", FOR, check), Labeler(
        "fails_check", AGAINST, lambda match: ~check(match)
    )


def _extract_digits(match: Column) -> Column:
    return regexp_extract_all(match["value"], lit("[0-9]"), 0)


def _is_ip(match: Column) -> Column:
    return forall(
        split(match["value"], r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4].|1..|.?.?)$"),
    )


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    digits = reverse(_extract_digits(match)).cast("array<int>")
    return array_size(digits).between(12, 19) & (
        total(transform(digits, luhn_term)) % 10 == 0
    )


def _is_phone(match: Column) -> Column:
    return array_size(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char < "A", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(match["value"], "^(....)(.*)$", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_mod97)
        == 1
    )


_PHONE_CUE = context(
    "phone_cue",
    FOR,
    "phone tel telephone mobile cell fax call telefon téléphone teléfono",
)
_NUMBERING_CUE = context(
    "numbering_cue",
    AGAINST,
    "order invoice isbn serial tracking sku part ref version section",
    1,
)
_PLACEHOLDER = regex_labeler(
    "placeholder",
    AGAINST,
    r"(?i)example|changeme|redacted|your[_-]|x{5}|\*{3}|^[$<{\[%]",
)
_MAIL_CUE = context("mail_cue", FOR, "email mail mailto contact write courriel correo")
_ROLE_ACCOUNT = gazetteer_labeler(
    "role_account", AGAINST, "admin info noreply postmaster sales support webmaster"
)
_NETWORK_CUE = context("network_cue", FOR, "ip host server client address")
_FUNCTION_WORD = gazetteer_labeler(
    "function_word",
    AGAINST,
    "the of and to in is for der die das und le les et el los que",
)
_FAMILY_NAME = gazetteer_labeler(
    "family_name",
    FOR,
    "bernard brown davis doe dubois fischer garcia garcía johnson jones lópez martin martínez miller "
    "moreau müller rodriguez schmidt schneider smith taylor weber williams wilson",
)
_BIRTH_CUE = context(
    "birth_cue",
    FOR,
    "born birth birthday dob geboren né née naissance nacido nacida",
    1,
)

_CAPITALISED = r"(?:\x20\p{Lu}\p{Ll}++)"
_PARTICLES = r"(?:\x20(?:del|des|de|du|la)\b){0,2}"
# English, French, Spanish and German formats for house number and street.
_STREET_PATTERNS = (
    rf"(?<![\w.-])[0-9]{{1,5}}{_CAPITALISED}{{2,4}}",
    rf"(?<![\w.-])[0-9]{{1,4}},?\x20(?:rue|avenue|boulevard|chemin){_PARTICLES}{_CAPITALISED}{{1,3}}",
    rf"(?:Calle|Avenida|Plaza|Paseo){_PARTICLES}{_CAPITALISED}{{1,3}},?\x20[0-9]{{1,4}}\b",
    r"\p{Lu}\p{Ll}++(?<=straße|strasse|gasse|allee|platz|weg)\x20[0-9]{1,3}[a-z]?\b",
)

# This order breaks ties between spans with the same start. The gazetteers are short lists of common
# email providers, role accounts, names, function words and street types.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (
            regex_labeler("lettered_domain", FOR, r"\.[A-Za-z]{2,}$"),
            gazetteer_labeler(
                "mail_provider",
                FOR,
                "gmail gmx hotmail icloud mail outlook proton yahoo",
            ),
            _MAIL_CUE,
            _ROLE_ACCOUNT,
        ),
        check=lambda match: lit(True),
    ),
    EntityType(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        (
            *validation_labelers(_is_ip),
            _NETWORK_CUE,
            regex_labeler("private_range", AGAINST, r"^(?:0|10|127|192\.168|255)\."),
            _NUMBERING_CUE,
        ),
        check=_is_ip,
    ),
    EntityType(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        (
            *validation_labelers(_is_card),
            regex_labeler(
                "issuer_prefix",
                FOR,
                r"^(?:4.|5[1-5]|3[47]|6[05])(?:[\x20-]?[0-9]){13,14}$",
            ),
            context("card_cue", FOR, "card visa mastercard amex karte carte tarjeta"),
            _NUMBERING_CUE,
        ),
        check=_is_card,
    ),
    EntityType(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        (*validation_labelers(_is_phone), _PHONE_CUE),
        check=_is_phone,
    ),
    EntityType(
        "local_phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\([0-9]{2,4}\)\x20?|[0-9]{3,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
        (
            regex_labeler("area_code", FOR, r"^(?:\([2-9]..\)\x20?|[2-9]..-)[2-9]..-"),
            _PHONE_CUE,
            _NUMBERING_CUE,
        ),
    ),
    EntityType(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        (
            *validation_labelers(
                lambda match: match["value"].rlike(
                    "^(?!000|666|9)...-(?!00)..-(?!0000)"
                )
            ),
            context("id_cue", FOR, "ssn social taxpayer"),
            _NUMBERING_CUE,
        ),
    ),
    EntityType(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        (
            *validation_labelers(_is_iban),
            gazetteer_labeler(
                "country", FOR, "at be ch de dk es fi fr gb ie it nl no pl pt se"
            ),
            context("bank_cue", FOR, "iban account bank konto compte cuenta"),
        ),
    ),
    EntityType(
        "address",
        "[0-9]",
        "|".join(_STREET_PATTERNS),
        (
            gazetteer_labeler(
                "street_type",
                FOR,
                "street avenue road boulevard lane drive court terrace square rue chemin calle avenida plaza paseo "
                r"\p{L}+(?:straße|strasse|gasse|allee|platz|weg)",
            ),
            context(
                "address_cue",
                FOR,
                "address lives live living resides ship deliver adresse wohnt habite vive",
            ),
            gazetteer_labeler(
                "month",
                AGAINST,
                "january february march april june july august september october november",
            ),
        ),
    ),
    EntityType(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])(?:[12][0-9]{3}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3})\b",
        (_BIRTH_CUE, complement_labeler("other_date", _BIRTH_CUE)),
    ),
    EntityType(
        "secret",
        "[0-9_]|[A-Z]{8}",
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
        (
            regex_labeler(
                "key_prefix",
                FOR,
                r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[oprsu]_|[ps]k[_-]|xox[abpr]-|AIza|eyJ)",
            ),
            regex_labeler("scattered_digits", FOR, "[0-9][A-Za-z]{1,12}[0-9]"),
            regex_labeler(
                "key_alphabet", FOR, "^(?![0-9]++$)(?:[0-9a-f]++|A[A-Z]IA[A-Z2-7]{16})$"
            ),
            context(
                "key_cue", FOR, "token key apikey secret bearer password credential", 1
            ),
            regex_labeler(
                "word_or_number", AGAINST, "^(?:[A-Z]?[a-z_/-]++|[0-9_/+-]++)$"
            ),
            context(
                "digest_cue", AGAINST, "commit sha md checksum hash uuid revision", 1
            ),
            _PLACEHOLDER,
        ),
    ),
    EntityType(
        "password",
        "[=:]",
        r"""(?<=[=:]\x20?["']?)[^\s"',;]{6,}+""",
        (
            context(
                "password_cue",
                FOR,
                "password passwd pwd passphrase passwort passe contraseña",
                0,
            ),
            regex_labeler(
                "letters_and_digits", FOR, "^(?=.*[0-9])(?=.*[A-Za-z])[^/@]*+$"
            ),
            Labeler(
                "other_setting",
                AGAINST,
                lambda match: ~match["before"].rlike("(?i)pass|pwd|secret|token|seña"),
            ),
            _PLACEHOLDER,
        ),
    ),
    EntityType(
        "device_address",
        "[=:]",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+(?!\w|:\p{XDigit})",
        (
            regex_labeler(
                "ipv6_or_hardware",
                FOR,
                r"^[23fF]\w{3}(?=:).*::|^(?:\w++:){7}\w++$|^(?:\w\w:){5}\w\w$",
            ),
            _NETWORK_CUE,
            regex_labeler("clock_time", AGAINST, "^[0-9]++(?::[0-9]++){2,3}$"),
        ),
    ),
    EntityType(
        "spelled_email",
        r"[\[(]at[\])]",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        (
            regex_labeler("lettered_domain", FOR, r"\W[A-Za-z]{2,}$"),
            _MAIL_CUE,
            _ROLE_ACCOUNT,
        ),
    ),
    EntityType(
        "person",
        "",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Dear|Hi|Hello|Call|Contact|Mrs?|Ms|Dr|Prof|Mme|Herr|Frau|Señora?))"
        rf"{_CAPITALISED}{{1,2}}",
        (
            gazetteer_labeler(
                "given_name",
                FOR,
                "alice anna bob carlos carmen david elizabeth emma hans james jane jean jennifer john josé juan "
                "laura linda maria marie mary michael paul peter pierre robert sarah sophie thomas william",
            ),
            _FAMILY_NAME,
            context(
                "title",
                FOR,
                "mr mrs ms dr prof dear herr frau mme señor señora name signed",
                0,
            ),
            gazetteer_labeler(
                "institution",
                AGAINST,
                "license university company inc street avenue city bank park school",
            ),
            _FUNCTION_WORD,
        ),
    ),
    EntityType(
        "titled_name",
        "",
        rf"\p{{Lu}}(?<=\b(?:(?:Mrs?|Ms|Dr|Prof|Mme)\.?|Herr|Frau|Señora?)\x20.)\p{{Ll}}++{_CAPITALISED}{{0,2}}",
        (
            _FAMILY_NAME,
            _FUNCTION_WORD,
            complement_labeler("other_word", _FUNCTION_WORD),
        ),
    ),
)

# Span classifier features in addition to the votes: regexes on the matched text or its preceding context.
SHAPE_FEATURES = (
    ("value", "[0-9]"),
    ("value", r"\p{Lu}"),
    ("value", r"\p{Ll}"),
    ("value", "^.{24}"),
    ("before", r"""[=:]\x20?["']?\z"""),
    ("before", r"(?:^|[.!?]\x20|\n)\z"),
)
