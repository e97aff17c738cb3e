"""Tensors scored on executors by an ONNX model equal the same product in NumPy."""

from __future__ import annotations

import os
import struct
import tempfile

import numpy as np
import pytest

from foldlab.operators import scoring


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _varint(v: int) -> bytes:
    out = b""
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out += bytes([b | 0x80])
        else:
            return out + bytes([b])


def _bytes(field: int, data: bytes) -> bytes:
    return _key(field, 2) + _varint(len(data)) + data


def _int(field: int, v: int) -> bytes:
    return _key(field, 0) + _varint(v)


def _tensor(name: str, arr: np.ndarray) -> bytes:
    dims = b"".join(_int(1, d) for d in arr.shape)
    return dims + _int(2, 1) + _bytes(8, name.encode()) + _bytes(9, arr.astype("<f4").tobytes())


def _value_info(name: str, dims: list) -> bytes:
    shape = b"".join(_bytes(1, _bytes(2, d.encode()) if isinstance(d, str) else _int(1, d)) for d in dims)
    tensor_type = _int(1, 1) + _bytes(2, shape)
    return _bytes(1, name.encode()) + _bytes(2, _bytes(1, tensor_type))


def _gemm_model(w: np.ndarray, b: np.ndarray) -> bytes:
    """A one-node ONNX model, y = x W^T + b, encoded by hand (made up for the test)."""
    attr = _bytes(1, b"transB") + _int(3, 1) + _int(20, 2)
    node = b"".join(_bytes(1, n.encode()) for n in ("x", "W", "b")) + _bytes(2, b"y") + _bytes(4, b"Gemm") + _bytes(5, attr)
    graph = (
        _bytes(1, node) + _bytes(2, b"linear_head")
        + _bytes(5, _tensor("W", w)) + _bytes(5, _tensor("b", b))
        + _bytes(11, _value_info("x", ["n", w.shape[1]])) + _bytes(12, _value_info("y", ["n", w.shape[0]]))
    )
    return _int(1, 8) + _bytes(8, _bytes(1, b"") + _int(2, 13)) + _bytes(7, graph)


def test_onnx_scores_equal_numpy(spark):
    pytest.importorskip("onnxruntime")
    rng = np.random.default_rng(11)
    shape = (3, 4, 5)
    d = int(np.prod(shape))
    w = rng.normal(size=(4, d)).astype(np.float32)
    b = rng.normal(size=4).astype(np.float32)
    path = os.path.join(tempfile.mkdtemp(prefix="onnx-"), "head.onnx")
    with open(path, "wb") as f:
        f.write(_gemm_model(w, b))
    # Made-up tensors; the last row has the wrong size and is left out.
    xs = [rng.random(d).astype(np.float32) for _ in range(70)]
    rows = [(i, x.tolist()) for i, x in enumerate(xs)] + [(70, [0.0] * 7)]
    tensors = spark.createDataFrame(rows, "file_id long, values array<float>").repartition(3)
    got = {r.file_id: r for r in scoring.score_tensors(tensors, path, shape).collect()}
    assert set(got) == set(range(70))
    for i, x in enumerate(xs):
        want = x.astype(np.float64) @ w.T.astype(np.float64) + b
        assert np.allclose(got[i].logits, want, atol=1e-4)
        assert got[i].prediction == int(np.argmax(got[i].logits))
        assert sum(got[i].probs) == pytest.approx(1.0)
