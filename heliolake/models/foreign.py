"""Inference with an externally trained model, supplied as a directory of files.

``features.json``
    The list of feature names. Stages receive the features as columns sorted by name.
``projection.<format>``
    Optional. Maps the features to the classifier's inputs, including any scaling.
``classifier.<format>``
    Maps those inputs to the probability of a critical state.

Supported formats:

``json``
    ``{"layers": [{"weights": [[...]], "bias": [...], "activation": "relu"}]}``, with one list of
    weights per output. This covers scalers, PCA, linear models and small neural networks.
``onnx``
    A graph with one matrix input. Its last output is used. Executors need ``onnxruntime``.
``pkl``
    A pickled object with ``transform``, or with ``predict_proba`` or ``predict``. Unpickling can
    execute arbitrary code, so it must be enabled explicitly.
"""

import json
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from heliolake.features.extraction import (
    drop_undefined,
    extract_features,
    get_required_series,
)
from heliolake.functions.text import quoted
from heliolake.models.predictions import with_verdict
from heliolake.sources.files import Folder

Stage = Callable[[pd.DataFrame], object]

_ACTIVATIONS = {
    "identity": lambda x: x,
    "relu": lambda x: np.maximum(x, 0),
    "tanh": np.tanh,
    "logistic": lambda x: (1 + np.tanh(x / 2)) / 2,
}


@dataclass(frozen=True)
class ForeignModel:
    """An externally trained model: its feature names, and the format and serialised bytes of each stage."""

    feature_names: list[str]
    stages: dict[str, tuple[str, bytes]]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, allow_pickle: bool = False
    ) -> "ForeignModel":
        """Load and validate a model directory. File sizes are checked because the stages are broadcast."""
        model_dir = Folder(spark, path)
        feature_names = sorted(json.loads(model_dir.read_bytes("features.json")))
        get_required_series(feature_names)
        stages = {}
        for file_name in model_dir.find("{projection,classifier}.*"):
            role, _, file_format = file_name.partition(".")
            if role in stages or file_format not in _LOADERS:
                raise ValueError(
                    f"expected one {role} file in one of the formats {list(_LOADERS)}"
                )
            if file_format == "pkl" and not allow_pickle:
                raise ValueError(
                    f"{file_name} can run any code; allow pickles only if you trust it"
                )
            stages[role] = (file_format, model_dir.read_bytes(file_name))
        if "classifier" not in stages:
            raise ValueError(f"{path} has no classifier file")
        return cls(feature_names, stages)

    def predict(self, packed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score the windows that have an end time and all features. Supports streaming DataFrames."""
        feature_names = self.feature_names
        broadcast_stages = packed_df.sparkSession.sparkContext.broadcast(self.stages)

        @pandas_udf("double")
        def predict_probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            stages = {
                role: _LOADERS[fmt](content, role)
                for role, (fmt, content) in broadcast_stages.value.items()
            }
            for inputs in batches:
                if "projection" in stages:
                    inputs = pd.DataFrame(
                        np.asarray(stages["projection"](inputs))
                    ).add_prefix("pca_")
                yield pd.Series(
                    _extract_critical_probability(
                        stages["classifier"](inputs), len(inputs)
                    )
                )

        timestamped_df = packed_df.where("end_ms IS NOT NULL")
        features_df = drop_undefined(
            extract_features(timestamped_df, feature_names, [*keep_cols, "end_ms"])
        )
        scored_df = features_df.withColumn(
            "probability", predict_probability(struct(*map(quoted, feature_names)))
        )
        return with_verdict(scored_df, "probability > 0.5").select(
            *keep_cols, "from_ms", "to_ms", "probability", "verdict"
        )


def _extract_critical_probability(output: object, num_rows: int) -> np.ndarray:
    """Return the last class's probability from labels, probabilities, per-class columns or per-row dicts."""
    if isinstance(output, list) and output and isinstance(output[0], dict):
        output = [class_probs[max(class_probs)] for class_probs in output]
    return np.asarray(output, np.float64).reshape(num_rows, -1)[:, -1]


def _load_json(content: bytes, role: str) -> Stage:
    layers = []
    for layer in json.loads(content)["layers"]:
        activation = _ACTIVATIONS[layer.get("activation", "identity")]
        layers.append(
            (np.array(layer["weights"]).T, np.array(layer["bias"]), activation)
        )

    def forward(inputs: pd.DataFrame) -> np.ndarray:
        values = inputs.to_numpy()
        for weights, bias, activation in layers:
            values = activation(values @ weights + bias)
        return values

    return forward


def _load_onnx(content: bytes, role: str) -> Stage:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    (graph_input,) = session.get_inputs()
    dtype = np.float64 if graph_input.type == "tensor(double)" else np.float32
    return lambda inputs: session.run(None, {graph_input.name: inputs.to_numpy(dtype)})[
        -1
    ]


def _load_pickle(content: bytes, role: str) -> Stage:
    model = pickle.loads(content)
    if role == "projection":
        return model.transform
    return model.predict_proba if hasattr(model, "predict_proba") else model.predict


_LOADERS = {"json": _load_json, "onnx": _load_onnx, "pkl": _load_pickle}
