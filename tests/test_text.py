"""Test text normalization. All texts, handles and links are synthetic, and some are intentionally malformed."""

import codecs
import random

import pytest
from pyspark.sql.functions import col

from hitsieve.functions import text
from hitsieve.functions.fields import quoted_list_items
from hitsieve.plans.cleaning import normalize_messages
from hitsieve.plans.cleaning_sql import NORMALIZE_MESSAGES
from hitsieve.stages import MessageCleaner
from tests.support import assert_same_rows, copy_tables, get_physical_plan, run_sql

CHAR_REPLACEMENTS = {
    "\xe9": "e",
    "\xdf": "ss",
    "’": "'",
    "\xa0": " ",
    "＃": "#",
    "❤": "<3",
    "\xad": "",
}
EMOJI = {
    "\U0001f600": "grinning_face",
    "❤": "heart",
    "❤\ufe0f": "red_heart",
    "❤\ufe0f\u200d\U0001f525": "ablaze",
}

EXAMPLES = {
    "RT @bob: love chips http://t.invalid/x #snack": "love chips snack",
    "RT@bob: x": "x",
    "START RT! PART": "START ! PART",
    "rt hello": "rt hello",
    "@bob hi": "@USER hi",
    "@bob : x": "@USER : x",
    "@a:@b: c": "c",
    "@RT hi": "@ hi",
    "mail me@x.invalid": "mail me@USER.invalid",
    "see www.foo.invalid/a b": "see b",
    "awww yes": "a",
    "awww\nyes": "awww yes",
    "awww\ryes": "a",
    "wwwX": "wwwX",
    "wwwXY": "",
    "xhttps://a b": "x b",
    "http": "http",
    "[http://x] y": "[ y",
    "[URL] chips [URL]": "chips",
    "a\x1cb\tc\n d\x0be": "a b c d e",
    "foo #": "foo ",
    "a # b": "a  b",
    "#RT": "",
    "": "",
    None: None,
    "caf\xe9 caf\xc3\xa9": "cafe cafe",
    "Stra\xdfe": "Strasse",
    "it’s it\x92s it\xe2\x80\x99s": "it's it's it's",
    "a\xa0\xa0＃b 中文": "a b",
    "@ab\U0001f600": "@USERgrinning_face",
    "RT\U0001f600": "grinning_face",
    "❤❤\ufe0f❤\ufe0f\u200d❤\ufe0f\u200d\U0001f525": "heartred_heartred_heartablaze",
}


def normalize(column):
    return text.normalize(column, CHAR_REPLACEMENTS, EMOJI)


def apply_rule(spark, rule, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return [
        value for _, value in sorted(df.select("number", rule(col("text"))).collect())
    ]


def test_normalize_applies_all_rules(spark):
    cleaned = apply_rule(spark, normalize, EXAMPLES)
    assert dict(zip(EXAMPLES, cleaned)) == EXAMPLES


def test_normalization_matches_sql_on_random_markup(spark, tiny_dir, tmp_path):
    fragments = [
        "RT",
        "http",
        "www",
        "[URL]",
        "[",
        "URL]",
        "ＲＴ",
        "\xc3\xa9",
        *EMOJI,
        *CHAR_REPLACEMENTS,
    ]
    fragments += (
        "@@::##_ab1.   \n\r\t\x1f\x85\x92\xe2\x80\u200d\u2028\U0001f44d\U0001f3fd中"
    )
    rng = random.Random(2)
    posts = [
        {"_unit_id": i, "message": "".join(rng.choices(fragments, k=i % 14))}
        for i in range(10_000)
    ]
    data_dir = copy_tables(tiny_dir, tmp_path, train_posts=posts)
    assert_same_rows(
        normalize_messages(spark, data_dir), run_sql(NORMALIZE_MESSAGES, data_dir)
    )


def test_empty_mappings_strip_non_ascii_characters(spark):
    assert apply_rule(
        spark, lambda column: text.normalize(column, {}, {}), ["caf\xe9 \U0001f600!"]
    ) == ["caf !"]


def test_large_mappings_are_not_truncated(spark, tiny_dir, tmp_path):
    symbol_codes = range(0x20000, 0x54000)
    emoji_codes = range(0x1F400, 0x1F440)
    folds = [
        {"symbol": chr(code_point), "ascii_text": f"{code_point:x}"}
        for code_point in symbol_codes
    ]
    emoji = [
        {"emoji": f"{chr(a)}\u200d{chr(b)}", "emoji_name": f"_{a:x}_{b:x}"}
        for a in emoji_codes
        for b in emoji_codes
    ]
    posts = [
        {
            "_unit_id": 1,
            "message": "\U00020000 \U00053fff \U0001f43f\u200d\U0001f400\U0001f401 \U00054000.",
        }
    ]
    data_dir = copy_tables(
        tiny_dir, tmp_path, ascii_folds=folds, emoji_names=emoji, train_posts=posts
    )
    assert (
        normalize_messages(spark, data_dir).collect()[0]["message_norm"]
        == "20000 53fff _1f43f_1f400 ."
    )


def test_repair_encoding_matches_python_codecs_on_random_bytes(spark):
    def decode_byte_as_cp1252(error):
        return (
            error.object[error.start : error.start + 1].decode("cp1252", "replace"),
            error.start + 1,
        )

    codecs.register_error("one_byte_as_cp1252", decode_byte_as_cp1252)
    rng = random.Random(1)
    boundary_bytes = b"a \x80\x81\x8f\x90\x9f\xa0\xbf\xc0\xc1\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    samples = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(9))) for _ in range(5000)
    ]
    repaired = apply_rule(
        spark, text.repair_encoding, [sample.decode("latin-1") for sample in samples]
    )
    assert repaired == [
        sample.decode("utf-8", "one_byte_as_cp1252") for sample in samples
    ]


def test_repair_encoding_decodes_one_level_and_preserves_valid_text(spark):
    assert apply_rule(spark, text.repair_encoding, ["\xc3\x83\xc2\xa9 中 \xe9"]) == [
        "\xc3\xa9 中 \xe9"
    ]


def test_ascii_folding_is_idempotent(spark):
    def fold(column):
        return text.fold_to_ascii(column, CHAR_REPLACEMENTS, EMOJI)

    assert apply_rule(spark, lambda column: fold(fold(column)), EXAMPLES) == apply_rule(
        spark, fold, EXAMPLES
    )


def test_very_long_inputs_are_not_truncated(spark):
    [cleaned] = apply_rule(spark, normalize, ["\xc3\xa9\U0001f600 " * 100_000 + "end"])
    assert cleaned == "egrinning_face " * 100_000 + "end"
    assert apply_rule(spark, quoted_list_items, [str(["a"] * 50_000)]) == [
        ["a"] * 50_000
    ]


@pytest.mark.parametrize(
    ("clean", "tokens"),
    [("It's A_b 42x", ["it", "s", "a", "b", "42x"]), ("--", []), (None, [])],
)
def test_tokens(spark, clean, tokens):
    assert apply_rule(spark, text.tokens, [clean]) == [tokens]


def test_cleaning_runs_in_jvm_without_shuffle_and_prunes_columns(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/train_posts.parquet")
    plan = get_physical_plan(
        MessageCleaner(folds=CHAR_REPLACEMENTS, emoji=EMOJI)
        .transform(df)
        .select("message_norm")
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<message:string>" in plan
