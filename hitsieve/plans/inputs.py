"""Access to the tables in a data directory and the pipeline stages configured from its lookup tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitsieve.functions.labels import RELEVANCE_CODES
from hitsieve.functions.vectors import SENTENCE_VECTOR_SIZE
from hitsieve.operators.joins import attach_vectors, filter_valid_vectors
from hitsieve.operators.versions import get_latest_versions
from hitsieve.operators.word_model import WordModel
from hitsieve.sources.characters import read_emoji, read_ascii_folds
from hitsieve.sources.tables import read_table, repartition_small_scan
from hitsieve.stages import DictionaryEncoder, MessageCleaner, TopicScorer

SPLITS = ("train", "test")


class Inputs:
    """Reader for a job's input tables. Lookup tables are loaded lazily and cached."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        vector_size: int = SENTENCE_VECTOR_SIZE,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.vector_size = vector_size

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def posts(self, dataset: str) -> DataFrame:
        """Read the train, test or live posts, partitioned across all cores for text processing."""
        return repartition_small_scan(self.table(f"{dataset}_posts"))

    def posts_with_vectors(self, dataset: str) -> DataFrame:
        """Return a dataset's posts joined to their ``embedding``, which is null if missing or invalid."""
        join_key = "source_id" if dataset == "live" else "_unit_id"
        return attach_vectors(
            self.posts(dataset),
            self.table(f"{dataset}_vectors"),
            join_key,
            size=self.vector_size,
        )

    def labelled_posts(self, split: str) -> DataFrame:
        """Return the train or test posts that have a valid relevance tag, with the tag encoded as a label."""
        return DictionaryEncoder().transform(
            self.posts(split).filter(col("is_relevant").isin(*RELEVANCE_CODES))
        )

    def latest_live_posts(self) -> DataFrame:
        """Return the most recently fetched message for each untagged post."""
        return get_latest_versions(self.table("live_posts"))

    def train_points(self) -> DataFrame:
        """Return ``(id, vector)`` for training posts with a valid vector."""
        return filter_valid_vectors(
            self.table("train_vectors"), "_unit_id", self.vector_size
        ).toDF("id", "vector")

    def live_points(self) -> DataFrame:
        """Return ``(id, vector)`` for untagged posts with a valid vector, deduplicated by id."""
        points = filter_valid_vectors(
            self.table("live_vectors"), "source_id", self.vector_size
        )
        return points.toDF("id", "vector").dropDuplicates(["id"])

    @cached_property
    def folds(self) -> dict[str, str]:
        """Mapping from symbols to their ASCII replacements."""
        return read_ascii_folds(self.spark, self.data_dir)

    @cached_property
    def emoji(self) -> dict[str, str]:
        """Mapping from emoji to their names."""
        return read_emoji(self.spark, self.data_dir)

    @cached_property
    def words(self) -> WordModel:
        """The pretrained word vectors."""
        return WordModel(self.table("word_vectors"))

    def cleaner(self, **kwargs: str) -> MessageCleaner:
        """Create the text cleaning stage, which reads ``message`` and writes ``message_norm`` by default."""
        return MessageCleaner(folds=self.folds, emoji=self.emoji, **kwargs)

    def cleaned(self, posts: DataFrame) -> DataFrame:
        """Add the cleaned message text as ``message_norm``."""
        return self.cleaner().transform(posts)

    def scored(self, posts: DataFrame) -> DataFrame:
        """Add ``message_norm`` and ``mnli_proba``, the zero-shot probability that the post is about snacking."""
        return TopicScorer(self.words).transform(self.cleaned(posts))
