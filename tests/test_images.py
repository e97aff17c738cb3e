"""Pixel laws: identities, constants, channel order, ranges and draw independence."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldlab.functions import pixels as PX
from foldlab.functions.random import py_uniform
from foldlab.operators import images as I

SCHEMA = "file_id long, height int, width int, channels int, mode string, pixels binary, decoded_at timestamp"


def _images(spark, n=12, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c, mode = [(1, "L"), (3, "RGB"), (4, "RGBA")][i % 3]
        h, w = (16, 16) if i % 2 else (12, 20)
        px = rng.integers(0, 256, size=(h, w, c), dtype=np.uint8)
        rows.append((i, h, w, c, mode, px.tobytes(), datetime.datetime(2024, 1, 1)))
    rows.append((100, 16, 16, 1, "L", b"\x00" * 10, datetime.datetime(2024, 1, 1)))  # made-up corrupt file
    rows.append((101, 16, 16, 1, "L", None, datetime.datetime(2024, 1, 1)))  # made-up unreadable file
    return spark.createDataFrame(rows, SCHEMA)


def _arr(r, c=None):
    c = c or (len(r.pixels) // (r.height * r.width))
    return np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width, c)


def test_readable_skips_damaged(spark):
    assert I.readable(_images(spark)).count() == 12


def test_to_rgb_laws(spark):
    src = {r.file_id: r for r in _images(spark).collect()}
    for r in I.to_rgb(I.readable(_images(spark))).collect():
        a, s = _arr(r, 3), src[r.file_id]
        orig = _arr(s, s.channels)
        if s.channels == 1:
            assert (a[:, :, 0] == a[:, :, 1]).all() and (a[:, :, 1] == a[:, :, 2]).all()
        else:
            assert (a == orig[:, :, :3]).all()


def test_same_size_resize_is_identity_and_constant_stays():
    img = np.random.default_rng(0).integers(0, 256, (16, 16, 3), dtype=np.uint8)
    assert (PX.resize(img, 16, 16) == img).all()
    const = np.full((12, 20, 3), 77, np.uint8)
    assert (PX.resize(const, 128, 128) == 77).all()
    assert (PX.resize(const, 5, 7) == 77).all()


def test_resize_weights_follow_triangle_rule():
    w = PX.resize_weights(4, 2)
    # Output 0 samples at 0.5 with radius 2: taps at 0, 1, 2 get 0.75, 0.75, 0.25.
    assert np.allclose(w[0], np.array([0.75, 0.75, 0.25, 0.0]) / 1.75)


def test_flip_twice_is_identity(spark):
    imgs = I.readable(_images(spark))
    once = I.random_flip(imgs, "vertical", seed=9).select("file_id", "height", "width", F.lit(0).alias("channels"), "pixels", "flipped")
    src = {r.file_id: r for r in imgs.collect()}
    flipped = 0
    for r in once.collect():
        s = src[r.file_id]
        a, b = _arr(r, s.channels), _arr(s, s.channels)
        assert (a == (b[::-1] if r.flipped else b)).all()
        flipped += r.flipped
    assert 0 < flipped < 12


def test_draws_do_not_depend_on_partitioning(spark):
    a = I.random_flip(I.readable(_images(spark)), "horizontal", seed=4).select("file_id", "flipped").collect()
    b = I.random_flip(I.readable(_images(spark)).repartition(5), "horizontal", seed=4).select("file_id", "flipped").collect()
    assert sorted(a) == sorted(b)


def test_rotation_zero_is_identity_and_blur_keeps_constant():
    t = np.random.default_rng(1).random((3, 9, 7)).astype(np.float32)
    assert np.array_equal(PX.rotate_nearest(t, 0.0), t)
    assert np.array_equal(PX.warp_nearest(t, 0.0, 0, 0, 1.0), t)
    const = np.full((3, 9, 7), 0.4, np.float32)
    assert np.allclose(PX.gaussian_blur3(const, 1.3), 0.4)
    blurred = PX.gaussian_blur3(t, 0.7)
    assert blurred.min() >= t.min() - 1e-6 and blurred.max() <= t.max() + 1e-6


def test_blur_reflects_without_repeating_edge():
    t = np.zeros((1, 1, 3), np.float32)
    t[0, 0, 0] = 1.0
    k = PX.gaussian_kernel3(1.0)
    out = PX.gaussian_blur3(t, 1.0)
    # Index -1 reads index 1 (value 0), so column 0 keeps only the centre tap.
    assert out[0, 0, 0] == pytest.approx(k[1])


def test_crop_box_fits_and_falls_back():
    box = PX.crop_box(16, 16, lambda name: 0.5)
    top, left, ch, cw = box
    assert 0 <= top <= 16 - ch and 0 <= left <= 16 - cw and ch > 0 and cw > 0
    # A draw that never fits ends in the centre crop within the ratio range.
    assert PX.crop_box(10, 40, lambda name: 0.999999) == (0, 14, 10, 11)


def test_channel_stats_use_n_minus_one():
    img = np.array([0, 0, 255, 255], np.uint8).reshape(2, 2, 1)
    mean, std = PX.channel_stats(img)
    assert mean[0] == pytest.approx(0.5) and std[0] == pytest.approx(np.std([0, 0, 1, 1], ddof=1))


def test_tensor_and_normalize(spark):
    t = I.to_tensor(I.readable(_images(spark)))
    n = I.normalize(t, (0.2, 0.2, 0.2), (0.25, 0.25, 0.25))
    for a, b in zip(sorted(t.collect()), sorted(n.collect())):
        assert len(a.values) == 3 * a.height * a.width
        assert np.allclose((np.array(a.values) - 0.2) / 0.25, np.array(b.values), atol=1e-5)
    with pytest.raises(ValueError):
        I.normalize(t, (0.2, 0.2, 0.2), (0.25, 0.0, 0.25))


def test_build_samples_applies_a_user_transform(spark, data_root):
    from foldlab.plans import images as plans

    small = os.path.join(data_root, "sf0.001")
    plain = {r.sample_id: r for r in plans.build_samples(spark, small).collect()}
    flipped = {r.sample_id: r for r in plans.build_samples(spark, small, transform=lambda t: 1.0 - t[:, ::-1, :]).collect()}
    assert plain and set(plain) == set(flipped)
    for sid, r in plain.items():
        a = np.asarray(r["values"], np.float32).reshape(3, r.height, r.width)
        b = np.asarray(flipped[sid]["values"], np.float32).reshape(3, r.height, r.width)
        assert np.allclose(b, 1.0 - a[:, ::-1, :], atol=1e-6)


def test_a_grey_image_is_resized_once_for_all_channels(monkeypatch):
    sizes = []
    resized = PX.resize_planes
    monkeypatch.setattr(PX, "resize_planes", lambda planes, h, w: sizes.append(planes.shape) or resized(planes, h, w))
    grey = np.arange(48, dtype=np.uint8).reshape(6, 8, 1)
    row = {"pixels": grey.tobytes(), "height": 6, "width": 8, "channels": 1, "mean": [0.1, 0.2, 0.3], "std": [0.5, 0.6, 0.7]}
    found = I.preprocess_one(row, (16, 12))
    assert sizes == [(1, 6, 8)]
    assert np.array_equal(found, PX.normalize(PX.to_tensor(PX.resize(PX.to_rgb(grey), 16, 12)), row["mean"], row["std"]))


def test_augmenting_a_grey_image_equals_all_steps_on_its_normalised_channels(monkeypatch):
    row = {"height": 16, "width": 16, "channels": 1, "mean": [0.1, 0.2, 0.3], "std": [0.5, 0.6, 0.7]}
    warped, sizes = PX.warp_nearest, []
    monkeypatch.setattr(PX, "warp_nearest", lambda t, *a: sizes.append(len(t)) or warped(t, *a))
    for rid in range(6):
        row["pixels"] = np.random.default_rng(rid).integers(0, 256, 256, dtype=np.uint8).tobytes()
        found = I.augment_one(row, rid, 3, size=(32, 32))
        assert set(sizes) == {2}  # the grey plane and the covered part, not three channels
        draw = lambda purpose, *name: py_uniform(purpose, 1, rid, 3, *name)
        t = I.preprocess_one(row, (32, 32)).astype(np.float64)
        t = t[:, ::-1] if draw("vflip") < 0.5 else t
        t = t[:, :, ::-1] if draw("hflip") < 0.5 else t
        top, left, height, width = PX.crop_box(32, 32, lambda name: draw("crop", name))
        t = PX.resize_planes(t[:, top:top + height, left:left + width], 32, 32)
        t = PX.gaussian_blur3(warped(t, *I.affine_params(rid, 1, 3, 32, 32)), 0.1 + 1.9 * draw("blur"))
        assert np.allclose(found, warped(t, 10.0 - 20.0 * draw("rotate")), atol=1e-5)
