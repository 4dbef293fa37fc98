"""Preprocessing jobs: text cleaning (individual rules and the full pipeline) and label encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from hitsieve.functions import text
from hitsieve.functions.labels import LABEL
from hitsieve.plans.inputs import Inputs
from hitsieve.stages import ColumnSelector, DictionaryEncoder, NewColumns, StageChain


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training posts with ``message_norm``, the normalized ASCII text used by all models."""
    inputs = Inputs(spark, data_dir)
    return inputs.cleaned(
        inputs.posts("train").select("_unit_id", "is_relevant", "message")
    )


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair UTF-8 and Windows-1252 mojibake in unlabelled messages and flag the rows that changed."""
    posts = (
        Inputs(spark, data_dir)
        .posts("live")
        .withColumn("repaired", text.repair_encoding(col("message")))
    )
    return posts.select(
        "source_id",
        "repaired",
        (~col("repaired").eqNullSafe(col("message"))).alias("changed"),
    )


def fold_to_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate unlabelled messages to ASCII, preserving emoji, and count the characters with no mapping."""
    inputs = Inputs(spark, data_dir)
    return inputs.posts("live").select(
        "source_id",
        text.fold_to_ascii(col("message"), inputs.folds, inputs.emoji).alias("folded"),
        text.count_unfoldable(col("message"), inputs.folds, inputs.emoji).alias(
            "dropped"
        ),
    )


def strip_social_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip repost markers, reply prefixes, URLs and extra whitespace from unlabelled messages and mask handles."""
    posts = Inputs(spark, data_dir).posts("live")
    return posts.select(
        "source_id", text.strip_social_markup(col("message")).alias("stripped")
    )


def name_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emoji in unlabelled messages and replace them with their names so text models can use them."""
    inputs = Inputs(spark, data_dir)
    return inputs.posts("live").select(
        "source_id",
        text.name_emoji(col("message"), inputs.emoji).alias("named"),
        text.count_emoji(col("message"), inputs.emoji).alias("emoji_count"),
    )


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows changed, rows emptied and net length change for each of the ten rules on unlabelled messages."""
    inputs = Inputs(spark, data_dir)
    rules = text.cleaning_rules(inputs.folds, inputs.emoji)
    texts = inputs.posts("live").select(col("message").alias("text0"))
    rule_stats = []
    for step, rule in enumerate(rules, start=1):
        before = col(f"text{step - 1}")
        after = col(f"text{step}")
        texts = texts.withColumn(f"text{step}", rule(before))
        rule_stats.append(
            struct(
                lit(step).alias("rule_number"),
                count_if(after != before).alias("rows_changed"),
                count_if((after == "") & (before != "")).alias("rows_emptied"),
                coalesce(F.sum(length(after) - length(before)), lit(0)).alias(
                    "length_change"
                ),
            )
        )
    return texts.agg(array(*rule_stats).alias("effects")).select(inline("effects"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training posts per raw label. Nulls are not counted, so the null group reports 0."""
    posts = Inputs(spark, data_dir).table("train_posts")
    return posts.groupBy("is_relevant").agg(count("is_relevant").alias("count"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw training labels. Anything other than exactly "relevant" or "irrelevant" becomes null."""
    return DictionaryEncoder().transform(
        Inputs(spark, data_dir).table("train_posts").select("_unit_id", "is_relevant")
    )


def encode_integer_codes(
    spark: SparkSession, data_dir: str, codes: dict[int, int] | None = None
) -> DataFrame:
    """Remap the embeddings table's integer labels (1 to 10 by default), leaving unmapped values unchanged."""
    encoder = DictionaryEncoder(
        codes={1: 10} if codes is None else codes,
        inputCol="label",
        outputCol="label_code",
    )
    return encoder.transform(
        Inputs(spark, data_dir).table("embeddings").select("vec_id", "label")
    )


def frame_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the columns that preprocessing adds to the training posts: the normalized keyword and the label."""
    inputs = Inputs(spark, data_dir)
    preprocessing = StageChain(
        [
            inputs.cleaner(outputCol="message"),
            inputs.cleaner(inputCol="inclusion", outputCol="inclusion_norm"),
            DictionaryEncoder(),
        ]
    )
    return NewColumns(preprocessing).transform(inputs.table("train_posts"))


def nested_stage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the test posts with a chain that reuses the cleaning chain as a nested stage."""
    inputs = Inputs(spark, data_dir)
    cleaning = StageChain(
        [
            ColumnSelector(columns=["_unit_id", "is_relevant", "message"]),
            inputs.cleaner(),
        ]
    )
    output_selector = ColumnSelector(
        columns=[LABEL, "_unit_id", "message_norm", "is_relevant"]
    )
    chain = StageChain(
        [cleaning, NewColumns(DictionaryEncoder(), passthrough=True), output_selector]
    )
    return chain.transform(inputs.posts("test"))
