"""Near copies of images against the correlation of all pairs."""

from __future__ import annotations

import os

import numpy as np

from foldlab.functions import pixels as PX
from foldlab.operators import near_copies as N
from foldlab.plans import reviews


def test_resized_and_brightened_copies_are_found_and_others_are_not(spark):
    draw = np.random.default_rng(2)
    images = []
    for _ in range(60):
        image = PX.resize(draw.integers(40, 200, (6, 6, 3), dtype=np.uint8), 32, 32)
        noise = draw.normal(0, draw.choice([1, 2, 4, 9]), image.shape)
        images += [image, PX.resize(image, 20, 24), np.clip(image * 0.8 + 30, 0, 255), np.clip(image + noise, 0, 255), image[..., :1]]
    images += [np.full((8, 8, 3), 7)] * 2
    rows = [(i, *image.shape, image.astype(np.uint8).tobytes()) for i, image in enumerate(images)] + [(999, 4, 4, 1, None)]
    df = spark.createDataFrame(rows, "sample_id long, height int, width int, channels int, pixels binary")
    found = {(r.sample_id, r.other_id): r.similarity for r in N.near_copies(N.pictures(df, "sample_id"), "sample_id").collect()}

    names = ("height", "width", "channels", "pixels")
    small = np.array([N.picture(dict(zip(names, r[1:], strict=True))) for r in rows[:-3]])
    alike = np.corrcoef(small)
    want = {(i, j): alike[i, j] for i in range(len(small)) for j in range(i + 1, len(small)) if alike[i, j] >= 0.998}
    assert len(want) > 150 and len(want) < 900
    assert set(found) <= set(want) and len(found) >= 0.99 * len(want)
    assert all(abs(found[pair] - want[pair]) < 1e-9 for pair in found)


def test_pictures_that_only_resemble_each_other_are_not_listed_as_pairs(spark):
    draw = np.random.default_rng(3)
    # Made-up scans that share most of one shape, as scans of one organ do.
    shape = PX.resize(draw.integers(40, 200, (4, 4, 1), dtype=np.uint8), 16, 16).astype(float)
    rows = [(i, 16, 16, 1, np.clip(shape + draw.normal(0, 5, shape.shape), 0, 255).astype(np.uint8).tobytes()) for i in range(300)]
    rows.append((300, *rows[7][1:]))
    df = spark.createDataFrame(rows, "sample_id long, height int, width int, channels int, pixels binary")
    pictures = N.pictures(df, "sample_id")
    places = [set(enumerate(r.places)) for r in pictures.collect()]
    assert sum(bool(a & b) for i, a in enumerate(places) for b in places[:i]) > 20
    assert [tuple(r) for r in N._met(pictures, "sample_id", 0.998).collect()] == [(7, 300)]


def test_connecting_pairs_join_what_all_pairs_join():
    draw = np.random.default_rng(5)
    angles = draw.integers(0, 12, 300) * 0.5 + draw.uniform(0, 0.25, 300)
    pictures = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    least = np.cos(0.1)

    def groups(pairs):
        group = list(range(len(angles)))
        for one, other in pairs:
            group = [min(group[one], group[other]) if g in (group[one], group[other]) else g for g in group]
        return group

    every, few = ([p for found in f(pictures, least) for p in zip(*found, strict=True)] for f in (N._all_pairs, N._connecting_pairs))
    assert groups(every) == groups(few) and len(few) < len(every) / 2


def test_leaks_between_parts(spark, data_root):
    rows = reviews.near_copies_across_splits(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(r.sample_id < r.other_id and r.similarity >= 0.998 for r in rows)
    for r in rows:
        tested = (r.split == "test") + (r.other_split == "test")
        assert r.leaks == (tested == 1 or (tested == 0 and r.fold == r.other_fold and r.split != r.other_split))
