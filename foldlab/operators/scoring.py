"""Scoring image tensors with a network exported as an ONNX file.

A network trained elsewhere (for example a ResNet over 3 x 128 x 128 inputs)
is scored on the executors through Spark's ``predict_batch_udf``: each Python
worker opens the model once and runs it on Arrow batches of tensors. The model
file must be readable from every executor (shared storage or files shipped
with the job).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldlab.functions import logits as LG
from foldlab.session import ship_package


def onnx_logits(model_path: str, input_shape: Sequence[int], batch_size: int = 64):
    """A column function: flat float tensors in, the model's first output (logits) out.

    ``input_shape`` is one sample's shape, e.g. (3, 128, 128); rows are reshaped
    to (batch, *input_shape), or kept flat when the model's first input has
    rank 2, before they are fed to it.
    """
    shape = tuple(int(d) for d in input_shape)

    def make_predict_fn():
        import onnxruntime

        session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        first = session.get_inputs()[0]
        # A network takes (batch, *input_shape); a head over flat features takes (batch, n).
        feed = (-1, *shape) if len(first.shape) == len(shape) + 1 else (-1, int(np.prod(shape)))

        def predict(x: np.ndarray) -> np.ndarray:
            out = session.run(None, {first.name: x.reshape(feed).astype(np.float32)})[0]
            return np.asarray(out, dtype=np.float64).reshape(len(x), -1)

        return predict

    return predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[int(np.prod(shape))]],
    )


def score_tensors(tensors: DataFrame, model_path: str, input_shape: Sequence[int], values: str = "values",
                  keep: Sequence[str] = ("file_id",), batch_size: int = 64) -> DataFrame:
    """Logits, softmax probabilities and the first-largest class of every tensor row.

    Rows whose tensor does not have ``input_shape`` are left out; resize them
    first (see ``images.preprocess``).
    """
    ship_package(tensors.sparkSession)
    n = int(np.prod(input_shape))
    fits: Column = F.size(values) == F.lit(n)
    score = onnx_logits(model_path, input_shape, batch_size)
    scored = tensors.filter(fits).select(*keep, score(F.col(values)).alias("logits"))
    return scored.select(*keep, "logits", LG.softmax("logits").alias("probs"), LG.argmax("logits").alias("prediction"))
