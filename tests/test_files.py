"""Image folders read as a listing table and a decoded-pixel table."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np

from foldlab.operators import listing as L
from foldlab.sources import files


def _png(path: str, arr: np.ndarray) -> None:
    """Write an 8-bit PNG (grey, RGB or RGBA) without an imaging library."""
    h, w = arr.shape[:2]
    c = 1 if arr.ndim == 2 else arr.shape[2]
    raw = b"".join(b"\x00" + arr[i].tobytes() for i in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2, 4: 6}[c], 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _folder():
    # Made-up images for the test: random pixels under two class folders and
    # one folder that is no class, plus a file that is not an image.
    rng = np.random.default_rng(5)
    root = tempfile.mkdtemp(prefix="scans-")
    for d in ("0_No_Impairment", "3_Moderate_Impairment", "unsorted"):
        os.makedirs(os.path.join(root, d))
    made = {
        "0_No_Impairment/scan (1).png": rng.integers(0, 256, (4, 5, 3), dtype=np.uint8),
        "0_No_Impairment/a+b%20_7.png": rng.integers(0, 256, (3, 2), dtype=np.uint8),
        "3_Moderate_Impairment/é_2.png": rng.integers(0, 256, (2, 3, 4), dtype=np.uint8),
        "unsorted/x.png": rng.integers(0, 256, (2, 2, 3), dtype=np.uint8),
    }
    for name, arr in made.items():
        _png(os.path.join(root, name), arr)
    with open(os.path.join(root, "0_No_Impairment", "broken.png"), "wb") as f:
        f.write(b"not an image")
    return root, made


def test_listing_and_pixels_of_a_folder(spark):
    root, made = _folder()
    listing = files.list_files(spark, root, with_hash=True)
    rows = {r.path: r for r in listing.collect()}
    expected = {os.path.join(root, n) for n in made} | {os.path.join(root, "0_No_Impairment", "broken.png")}
    assert set(rows) == expected
    assert sorted(r.file_id for r in rows.values()) == list(range(len(expected)))
    assert [r.path for r in sorted(rows.values(), key=lambda r: r.file_id)] == sorted(expected, key=lambda p: p.encode())
    for path, r in rows.items():
        assert r.folder + "/" + r.file_name == path
        assert r.size_bytes == os.path.getsize(path) and len(r.content_hash) == 16

    images = {r.file_id: r for r in files.read_images(spark, root, listing).collect()}
    assert len(images) == len(expected)
    for name, arr in made.items():
        img = images[rows[os.path.join(root, name)].file_id]
        c = 1 if arr.ndim == 2 else arr.shape[2]
        assert (img.height, img.width, img.channels, img.mode) == (arr.shape[0], arr.shape[1], c, {1: "L", 3: "RGB", 4: "RGBA"}[c])
        assert img.pixels == arr.tobytes()
    broken = images[rows[os.path.join(root, "0_No_Impairment", "broken.png")].file_id]
    assert broken.pixels is None and broken.mode == "unknown"


def test_folder_listing_feeds_the_labelling_jobs(spark):
    root, _ = _folder()
    class_map = spark.createDataFrame(
        [("0_No_Impairment", 0, "none"), ("3_Moderate_Impairment", 3, "moderate")], "category string, target int, description string"
    )
    labelled = L.scan_labelled_files(files.list_files(spark, root), class_map).collect()
    assert sorted((r.file_name, r.target) for r in labelled) == [
        ("a+b%20_7.png", 0), ("broken.png", 0), ("scan (1).png", 0), ("é_2.png", 3),
    ]
