"""Near copies of images, such as resized or brightened ones, found by hashed directions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldlab.functions import pixels as PX
from foldlab.operators import images as I
from foldlab.session import Steps

#: Height and width of the small grey pictures that are compared.
SIDE = 16
#: Each table files a picture under the side of BITS random planes on which it lies. Two
#: pictures with a correlation of 0.998 lie on one side of a plane in 98 of 100 cases, so
#: they share a place in one of the TABLES in over 99.6 of 100.
BITS, TABLES = 48, 12
#: Pictures travel to their places in whole steps of 1 / STEPS. Their products there are off by
#: less than BAND, so what comes that close to the limit is compared again in full.
STEPS, BAND = 32767, 2e-4
#: Pictures of one place that are compared with the others at once.
TILE = 1024


def _planes() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(TABLES * BITS, SIDE * SIDE))


def picture(r: dict) -> np.ndarray | None:
    """An image as a small grey picture with mean 0 and length 1; null if it is blank.

    The product of two pictures is their correlation, which neither brightness nor
    contrast changes.
    """
    rgb = PX.to_rgb(PX.decode(r["pixels"], r["height"], r["width"], r["channels"])).astype(np.float64)
    small = PX.resize_float(rgb, SIDE, SIDE).astype(np.float64).mean(axis=2).ravel()
    if small.max() - small.min() < 1:
        return None
    small = small - small.mean()
    return small / np.sqrt((small**2).sum())


def pictures(images: DataFrame, id_col: str) -> DataFrame:
    """The small grey ``picture`` of each image and its ``places``, one in each table.

    ``steps`` holds the picture in a quarter of the room. Unreadable and blank images are left out.
    """
    planes, weights = _planes(), np.int64(1) << np.arange(BITS)
    schema = T.StructType([
        T.StructField(id_col, T.LongType()), T.StructField("picture", T.ArrayType(T.DoubleType())), T.StructField("places", T.ArrayType(T.LongType())),
        T.StructField("steps", T.BinaryType()),
    ])

    def filed(r: dict) -> list[dict]:
        small = picture(r)
        if small is None:
            return []
        sides = (planes @ small > 0).reshape(TABLES, BITS)
        return [{id_col: r[id_col], "picture": small.tolist(), "places": (sides @ weights).tolist(), "steps": np.rint(small * STEPS).astype(np.int16).tobytes()}]

    return I.map_rows(I.readable(images).select(id_col, "height", "width", "channels", "pixels"), filed, schema)


def _alike(pairs: DataFrame, pictures: DataFrame, id_col: str, least: float) -> DataFrame:
    """The ``pairs`` (``id_col``, ``other_id``) whose pictures correlate by ``least`` or more."""
    one, other = pictures.select(id_col, "picture"), pictures.select(F.col(id_col).alias("other_id"), F.col("picture").alias("other_picture"))
    product = F.aggregate(F.zip_with("picture", "other_picture", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return pairs.join(one, id_col).join(other, "other_id").select(id_col, "other_id", product.alias("similarity")).where(F.col("similarity") >= least)


def _all_pairs(pictures: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs whose product is ``least`` or more."""
    for start in range(0, len(pictures), TILE):
        one, other = np.nonzero(pictures[start:start + TILE] @ pictures[start:].T >= least)
        later = other > one
        yield one[later] + start, other[later] + start


def _connecting_pairs(pictures: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As few of :func:`_all_pairs` as connect the same pictures, and all pairs close to the limit."""
    unseen = np.arange(len(pictures))
    while len(unseen):
        reached, unseen = [unseen[:1]], unseen[1:]
        while reached and len(unseen):
            group = reached.pop()
            for start in range(0, len(group), TILE):
                from_ = group[start:start + TILE]
                products = pictures[from_] @ pictures[unseen].T
                one, other = np.nonzero((products >= least) & (products < least + 2 * BAND))
                yield from_[one], unseen[other]
                nearest = products.argmax(axis=0)
                new = products[nearest, np.arange(len(unseen))] >= least + 2 * BAND
                yield from_[nearest[new]], unseen[new]
                reached.append(unseen[new])
                unseen = unseen[~new]


def _met(pictures: DataFrame, id_col: str, least: float, connecting: bool = False) -> DataFrame:
    """Pairs (``id_col``, ``other_id``) that share a place and seem to correlate by ``least`` or more.

    Pictures are compared where they meet, so pairs that are no near copies are never listed.
    """
    pairs_of = _connecting_pairs if connecting else _all_pairs
    filed = pictures.select(id_col, "steps", F.posexplode("places").alias("table", "place")).select(F.xxhash64("table", "place").alias("key"), id_col, "steps")

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, ids, steps = rows["key"].to_numpy(), rows[id_col].to_numpy(), rows["steps"].to_pylist()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(keys))
        found = [(np.empty(0, np.int64),) * 2]
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            here = np.frombuffer(b"".join(steps[start:end]), np.int16).reshape(end - start, -1).astype(np.float32) / np.float32(STEPS)
            found += [(ids[start + one], ids[start + other]) for one, other in pairs_of(here, least - BAND)]
        one, other = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], [id_col, "other_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch["key"][-1]
            if held and held[0]["key"][0] == last:
                held.append(batch)
                continue
            # The last place may go on in the next batch.
            cut = int(np.argmax(batch["key"].to_numpy() == last.as_py()))
            yield from compared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield from compared(pa.Table.from_batches(held))

    met = filed.repartition("key").sortWithinPartitions("key", id_col).mapInArrow(run, f"{id_col} long, other_id long")
    return met.where(F.col(id_col) < F.col("other_id")).distinct()


def near_copies(pictures: DataFrame, id_col: str, least: float = 0.998) -> DataFrame:
    """Pairs of :func:`pictures` that correlate by ``least`` or more.

    Returns ``id_col`` (the smaller id), ``other_id`` and ``similarity``. No pair is wrong;
    a few in a thousand at the threshold may be missed.
    """
    return _alike(_met(pictures, id_col, least), pictures, id_col, least)


def near_copy_links(steps: Steps, pictures: DataFrame, id_col: str, least: float = 0.998) -> DataFrame:
    """Links ``a``, ``b`` that join what :func:`near_copies` would pair, without listing all pairs.

    Equal pictures link to the smallest id among them, which stands for all. Of the others
    that share a place, only as many pairs are listed as connect them. A group of many
    copies thus costs a link for each.
    """
    # Pictures of equal steps correlate by over 0.9999. Only their ids and digests are shuffled.
    digests = pictures.select(F.md5("steps").alias("digest"), F.col(id_col).alias("b"))
    equal = digests.join(digests.groupBy("digest").agg(F.min("b").alias("a")), "digest").where("a < b").select("a", "b")
    equal = steps.keep(equal, "equal-pictures")
    first = pictures.join(equal.select(F.col("b").alias(id_col)), id_col, "left_anti")
    near = _alike(_met(first, id_col, least, connecting=True), first, id_col, least)
    return equal.unionByName(near.select(F.col(id_col).alias("a"), F.col("other_id").alias("b")))
