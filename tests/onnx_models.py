"""Minimal ONNX test models, serialized to protobuf by hand to avoid a test dependency on the onnx package."""

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

FLOAT, INT64 = 1, 7


def write_model(model_dir, vectors, summed=False):
    """Write a tokenizer and an embedding lookup model, sum-pooled if ``summed``. Other tokens map to zero vectors."""
    vocabulary = ["[UNK]", "[SEP]", *vectors]
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(vocabulary)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "$A", "$A [SEP] $B:1", special_tokens=[("[SEP]", 1)]
    )
    embeddings = np.pad(list(vectors.values()), [(2, 0), (0, 0)]).astype("<f4")

    equation = _encode_message((1, b"equation"), (4, b"wtd->wd"), (20, 3))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, b"tokens"), (2, b"sums"), (4, b"Einsum"), (5, equation)
            ),
        ),
        (2, b"model"),
        (
            5,
            _encode_message(
                *[(1, dim) for dim in embeddings.shape],
                (2, FLOAT),
                (8, b"table"),
                (9, embeddings.tobytes())
            ),
        ),
        (11, _encode_value_info(b"input_ids", INT64)),
        (12, _encode_value_info(b"sums" if summed else b"tokens", FLOAT)),
    )
    model_dir.mkdir()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir)


def _encode_value_info(name, element_type):
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        is_bytes = isinstance(value, bytes)
        encoded += _encode_varint(8 * field_number + 2 * is_bytes) + (
            _encode_varint(len(value)) + value if is_bytes else _encode_varint(value)
        )
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
