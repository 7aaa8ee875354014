"""Test that a small neural network produces the same scores in JSON, ONNX and pickle formats."""

import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from heliolake.models.foreign import ForeignModel
from tests.building import table, collect_tuples

HIDDEN_WEIGHTS = np.array([[0.1, -0.2, 0.05], [0.3, 0.4, -0.1]])
OUTPUT_WEIGHTS = np.array([[0.5], [-1.5], [2.0]])


def hidden_layer(features) -> np.ndarray:
    return np.maximum(np.asarray(features) @ HIDDEN_WEIGHTS, 0)


def probabilities(hidden) -> np.ndarray:
    return 1 / (1 + np.exp(-np.asarray(hidden) @ OUTPUT_WEIGHTS))


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(
        (
            encode_varint(8 * tag) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * tag + 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def onnx_layer(weights: np.ndarray, activation: bytes) -> bytes:
    """Serialise ``y = activation(x @ weights)`` as an ONNX model using raw protobuf field numbers."""
    float32_type = 1
    shape = [(1, length) for length in weights.shape]
    tensor_type = encode_protobuf((1, encode_protobuf((1, float32_type))))
    graph = encode_protobuf(
        (1, encode_protobuf((1, b"x"), (1, b"w"), (2, b"product"), (4, b"MatMul"))),
        (1, encode_protobuf((1, b"product"), (2, b"y"), (4, activation))),
        (2, b"layer"),
        (
            5,
            encode_protobuf(
                *shape,
                (2, float32_type),
                (8, b"w"),
                (9, weights.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_protobuf((1, b"x"), (2, tensor_type))),
        (12, encode_protobuf((1, b"y"), (2, tensor_type))),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def json_layer(weights: np.ndarray, activation: str) -> bytes:
    layer = {"weights": weights.T.tolist(), "bias": 0, "activation": activation}
    return json.dumps({"layers": [layer]}).encode()


def pickled_stages() -> tuple[bytes, bytes]:
    projection = SimpleNamespace(
        transform=lambda x: np.maximum(
            x[["tou_t1__maximum", "tou_t1__minimum"]] @ HIDDEN_WEIGHTS, 0
        )
    )
    classifier = SimpleNamespace(
        predict_proba=lambda x: 1
        / (1 + np.exp(x.to_numpy() @ OUTPUT_WEIGHTS * [1, -1]))
    )
    return cloudpickle.dumps(projection), cloudpickle.dumps(classifier)


STAGES = {
    "json": (
        json_layer(HIDDEN_WEIGHTS, "relu"),
        json_layer(OUTPUT_WEIGHTS, "logistic"),
    ),
    "onnx": (
        onnx_layer(HIDDEN_WEIGHTS, b"Relu"),
        onnx_layer(OUTPUT_WEIGHTS, b"Sigmoid"),
    ),
    "pkl": pickled_stages(),
}


def write_model(model_dir, file_format: str) -> str:
    (model_dir / "features.json").write_text('["tou_t1__minimum", "tou_t1__maximum"]')
    for stage, content in zip(("projection", "classifier"), STAGES[file_format]):
        (model_dir / f"{stage}.{file_format}").write_bytes(content)
    return str(model_dir)


@pytest.mark.parametrize("file_format", STAGES)
def test_loaded_model_scores_all_valid_windows(spark, tmp_path, file_format):
    readings = [[20.0, 1.0, 5.0], [3.0], []]
    windows_df = table(
        spark,
        "window_records",
        [*(dict(end_ms=7, tou_t1=x) for x in readings), dict(tou_t1=[1.0])],
    )
    model = ForeignModel.load(
        spark, write_model(tmp_path, file_format), allow_pickle=True
    )
    actual, verdicts = zip(
        *collect_tuples(model.predict(windows_df, ["seq"]), "probability", "verdict")
    )
    assert actual == pytest.approx(
        probabilities(hidden_layer([[20, 1], [3, 3]])).ravel(), abs=1e-6
    )
    assert verdicts == ("kritisch", "unkritisch")


def test_load_rejects_pickle_by_default(spark, tmp_path):
    with pytest.raises(ValueError, match="trust"):
        ForeignModel.load(spark, write_model(tmp_path, "pkl"))


def test_load_requires_classifier(spark, tmp_path):
    (tmp_path / "features.json").write_text('["tou_t1__mean"]')
    with pytest.raises(ValueError, match="no classifier"):
        ForeignModel.load(spark, str(tmp_path))
