"""Batch inference with a user-supplied text model inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

TextModel = Callable[[list[str]], Sequence]


def apply_text_model(
    text: Column,
    load_model: Callable[[], TextModel],
    result_type: DataType,
    batch_size: int = 64,
) -> Column:
    """Return a column with the model's output for each text, preserving nulls.

    ``load_model`` is called once per task and returns a function that maps a list of texts to one
    result per text. Texts are deduplicated within each Arrow batch so reposts are computed once,
    then batched by length to minimize padding.
    """
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            unique_texts = pc.unique(texts.drop_null())
            unique_texts = unique_texts.take(
                pc.sort_indices(pc.binary_length(unique_texts))
            )
            results: list = []
            for start in range(0, len(unique_texts), batch_size):
                results.extend(
                    model(unique_texts[start : start + batch_size].to_pylist())
                )
            if len(results) != len(unique_texts):
                raise ValueError(
                    f"The model returned {len(results)} results for {len(unique_texts)} texts."
                )
            yield pa.array(results, arrow_type).take(pc.index_in(texts, unique_texts))

    return infer(text)
