"""Inference with pretrained transformer models that the user has exported to ONNX.

Each model is a directory on shared storage containing ``model.onnx`` and ``tokenizer.json``.
Texts longer than the model's context window are split into as many windows as needed. Requires the
optional packages ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import SparkFiles
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType

from hitsieve.functions.inference import TextModel, apply_text_model
from hitsieve.sources.files import hadoop_path
from hitsieve.stages.base import Setting, Stage
from hitsieve.stages.words import TOPIC_SCORE

# For each window in a batch: the index of its source text, its attention mask and the model output.
Windows = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class _OnnxStage(Stage, Transformer):
    modelDir = Setting("folder with model.onnx and tokenizer.json")
    inputCol = Setting("cleaned text", "message_norm")
    windowTokens = Setting("most tokens that the model reads at once", 256)
    batchSize = Setting("windows per call of the model", 64)

    def _apply(
        self,
        dataset: DataFrame,
        pooling_fn: Callable[[Windows, int], np.ndarray],
        result_type: DataType,
        text_pair: str | None = None,
    ) -> DataFrame:
        get_local_dir = _distribute_model_dir(dataset.sparkSession, self["modelDir"])
        window_tokens = self["windowTokens"]
        batch_size = self["batchSize"]

        def load_text_model() -> TextModel:
            run_inference = _load_runner(
                get_local_dir(), window_tokens, batch_size, text_pair
            )
            return lambda texts: pooling_fn(run_inference(texts), len(texts))

        result = apply_text_model(
            col(self["inputCol"]), load_text_model, result_type, batch_size
        )
        return dataset.withColumn(self["outputCol"], result)


class SentenceEncoder(_OnnxStage):
    """Embeds a text by mean pooling the token embeddings in the model's first output."""

    outputCol = Setting("sentence vector", "embedding")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def mean_pool(windows: Windows, text_count: int) -> np.ndarray:
            sums, counts = 0.0, 0
            for text_indices, attention_mask, token_embeddings in windows:
                text_mask = text_indices == np.arange(text_count)[:, None]
                sums = sums + text_mask @ np.einsum(
                    "wt,wtd->wd", attention_mask, token_embeddings
                )
                counts = counts + text_mask @ attention_mask.sum(axis=1)
            return (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)

        return self._apply(dataset, mean_pool, ArrayType(FloatType()))


class EntailmentScorer(_OnnxStage):
    """Computes a label's zero-shot entailment (vs. contradiction) probability, maximized over a text's windows."""

    label = Setting("topic to test for", "snacking")
    hypothesis = Setting(
        "sentence to test, with {} for the label", "This example is {}."
    )
    entailmentIndex = Setting("place of entailment among the model's logits", 2)
    contradictionIndex = Setting("place of contradiction among the model's logits", 0)
    outputCol = Setting("probability", TOPIC_SCORE)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entailment_index = self["entailmentIndex"]
        contradiction_index = self["contradictionIndex"]

        def max_pool(windows: Windows, text_count: int) -> np.ndarray:
            margins = np.full(text_count, -np.inf)
            for text_indices, _, logits in windows:
                np.maximum.at(
                    margins,
                    text_indices,
                    logits[:, entailment_index] - logits[:, contradiction_index],
                )
            return 1.0 / (1.0 + np.exp(-margins))

        return self._apply(
            dataset, max_pool, DoubleType(), self["hypothesis"].format(self["label"])
        )


def _distribute_model_dir(spark: SparkSession, model_dir: str) -> Callable[[], str]:
    """Make the model directory available to executors and return a function that resolves its local path.

    A mounted directory is read in place. Otherwise, Spark copies it to each executor once.
    """
    _, location = hadoop_path(spark, model_dir)
    path = location.toUri().getPath()
    name = location.getName()
    if location.toUri().getScheme() == "file":
        return lambda: path
    spark.sparkContext.addFile(location.toString(), recursive=True)
    return lambda: SparkFiles.get(name)


def _load_runner(
    model_dir: str, window_tokens: int, batch_size: int, text_pair: str | None
) -> Callable[[list[str]], Windows]:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    pair_encoding = (
        None
        if text_pair is None
        else tokenizer.encode(text_pair, add_special_tokens=False)
    )
    max_length = (
        window_tokens
        - tokenizer.num_special_tokens_to_add(pair_encoding is not None)
        - len(pair_encoding or ())
    )
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

    def encode_windows(text: str) -> list:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        # No tokens are lost: those beyond the first window move to ``overflowing``.
        encoding.truncate(max_length)
        encoding = tokenizer.post_process(encoding, pair_encoding)
        return [encoding, *encoding.overflowing]

    def run_inference(texts: list[str]) -> Windows:
        windows = [
            (text_index, window)
            for text_index, text in enumerate(texts)
            for window in encode_windows(text)
        ]
        for start in range(0, len(windows), batch_size):
            text_indices, batch = zip(*windows[start : start + batch_size])
            padded = np.zeros((3, len(batch), max(1, *map(len, batch))), dtype=np.int64)
            for row, window in enumerate(batch):
                padded[:, row, : len(window)] = (
                    window.ids,
                    window.attention_mask,
                    window.type_ids,
                )
            inputs = dict(
                zip(("input_ids", "attention_mask", "token_type_ids"), padded)
            )
            outputs = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )
            yield np.array(text_indices), inputs["attention_mask"], outputs[0]

    return run_inference
