"""Spark ML stages. All can be used in a ``Pipeline`` and are saved and loaded with their dependencies."""

from hitsieve.stages.base import load_model, save_model
from hitsieve.stages.classifier import RelevanceClassifier, RelevanceModel
from hitsieve.stages.columns import (
    ColumnSelector,
    DictionaryEncoder,
    MessageCleaner,
    VectorColumns,
)
from hitsieve.stages.compose import NewColumns, StageChain
from hitsieve.stages.context import ContextTerms
from hitsieve.stages.hashing import TokenHasher, TokenHashingModel
from hitsieve.stages.manifold import ManifoldClusterer, ManifoldModel
from hitsieve.stages.pretrained import EntailmentScorer, SentenceEncoder
from hitsieve.stages.words import TopicScorer, WordMeanEmbedder

__all__ = [
    "ColumnSelector",
    "ContextTerms",
    "DictionaryEncoder",
    "EntailmentScorer",
    "ManifoldClusterer",
    "ManifoldModel",
    "MessageCleaner",
    "NewColumns",
    "RelevanceClassifier",
    "RelevanceModel",
    "SentenceEncoder",
    "StageChain",
    "TokenHasher",
    "TokenHashingModel",
    "TopicScorer",
    "VectorColumns",
    "WordMeanEmbedder",
    "load_model",
    "save_model",
]
