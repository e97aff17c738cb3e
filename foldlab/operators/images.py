"""Pixel jobs over image tables, run as Arrow batches in Python workers.

Image rows carry ``height``, ``width``, ``channels`` and ``pixels`` (8-bit, HWC).
Tensor rows carry ``channels``, ``height``, ``width`` and ``values`` (float32,
CHW, flat). Every random step draws from (purpose, seed, row id, epoch), so the
output does not depend on partitioning. Steps that follow each other are fused
into one Arrow pass, because Spark does not merge Python map stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from foldlab.functions import pixels as PX
from foldlab.functions.random import py_uniform
from foldlab.session import ship_package

OUT_ROWS = 256
FLOATS = T.ArrayType(T.FloatType())


def readable(images: DataFrame) -> DataFrame:
    """Rows whose pixels are present and as long as height x width x channels."""
    return images.filter(
        F.col("pixels").isNotNull()
        & (F.length("pixels") == F.col("height") * F.col("width") * F.col("channels"))
    )


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal a scan's rows over the session's cores before a Python-heavy map.

    Pixel work costs CPU per image, not per byte, so a table stored in a few
    files or row groups can leave most cores idle. When the scan has fewer
    partitions than the session's default parallelism, its rows are dealt
    round-robin over that many; a large scan already has more partitions and is
    left alone, so no shuffle is added at scale. Only for plans without a
    shuffle (scans, filters, projections), whose partitions are known without
    running a job.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def keyed_for_python(df: DataFrame, key: str = "file_id") -> DataFrame:
    """Hash-partition the pixel side of a join on ``key`` before a Python-heavy map.

    The join on ``key`` reuses this partitioning, so no exchange is added.
    Unlike a plain join shuffle, whose partitions adaptive execution merges by
    byte size, the count stays at ``spark.sql.shuffle.partitions`` (at least the
    session's cores), so a small but CPU-heavy pixel table is not squeezed into
    one Python task.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, key)


def image_status(images: DataFrame) -> F.Column:
    """'ok', 'corrupt' (wrong pixel length) or 'missing' (null pixels)."""
    return (
        F.when(F.col("pixels").isNull(), F.lit("missing"))
        .when(F.length("pixels") != F.col("height") * F.col("width") * F.col("channels"), F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType) -> DataFrame:
    """Apply ``fn`` to each row dict inside Arrow batches.

    ``fn`` returns one output row (a dict) or a list of them.

    Float-array outputs may be NumPy arrays; they are packed into one Arrow list
    column per batch without a Python float per element.
    """
    arrow_schema = to_arrow_schema(schema)
    names = [f.name for f in schema.fields]
    float_lists = {f.name for f in schema.fields if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.FloatType)}

    def columns(batch: pa.RecordBatch) -> dict:
        out = {}
        for name in batch.schema.names:
            col = batch.column(name)
            if pa.types.is_list(col.type) and pa.types.is_floating(col.type.value_type):
                offsets = col.offsets.to_numpy()
                flat = col.values.to_numpy(zero_copy_only=False)
                nulls = col.is_null().to_numpy(zero_copy_only=False)
                out[name] = [None if nulls[i] else flat[offsets[i]:offsets[i + 1]] for i in range(len(col))]
            else:
                out[name] = col.to_pylist()
        return out

    def build(rows: list[dict]) -> pa.RecordBatch:
        arrays = []
        for name, field in zip(names, arrow_schema):
            vals = [r[name] for r in rows]
            if name in float_lists:
                lengths = np.array([0 if v is None else len(v) for v in vals], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                flat = np.concatenate([np.asarray(v, dtype=np.float32).ravel() for v in vals if v is not None]) if lengths.sum() else np.zeros(0, np.float32)
                mask = pa.array([v is None for v in vals])
                arrays.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.float32()), mask=mask))
            else:
                arrays.append(pa.array(vals, type=field.type))
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = columns(batch)
            n = batch.num_rows
            pending: list[dict] = []
            for i in range(n):
                res = fn({k: v[i] for k, v in cols.items()})
                if isinstance(res, list):
                    pending.extend(res)
                else:
                    pending.append(res)
                if len(pending) >= OUT_ROWS:
                    yield build(pending)
                    pending = []
            if pending:
                yield build(pending)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def _img(r: dict) -> np.ndarray:
    return PX.decode(r["pixels"], r["height"], r["width"], r["channels"])


def _tensor(r: dict) -> np.ndarray:
    return np.asarray(r["values"], dtype=np.float32).reshape(r["channels"], r["height"], r["width"])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def to_rgb(images: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Three channels in R, G, B order; same height and width."""
    schema = _schema((id_col, T.LongType()), ("height", T.IntegerType()), ("width", T.IntegerType()), ("pixels", T.BinaryType()))

    def fn(r):
        return {id_col: r[id_col], "height": r["height"], "width": r["width"], "pixels": PX.to_rgb(_img(r)).tobytes()}

    return map_rows(images.select(id_col, "height", "width", "channels", "pixels"), fn, schema)


def resize(images: DataFrame, size: tuple[int, int] = (128, 128), id_col: str = "file_id") -> DataFrame:
    """RGB form, resized to ``size`` with the antialiased triangle filter."""
    h, w = size
    schema = _schema((id_col, T.LongType()), ("height", T.IntegerType()), ("width", T.IntegerType()), ("pixels", T.BinaryType()))

    def fn(r):
        img = _img(r)
        # A grey image is resized once, not once for each of its equal channels.
        out = PX.to_rgb(PX.resize(img[:, :, :1] if img.shape[2] < 3 else PX.to_rgb(img), h, w))
        return {id_col: r[id_col], "height": h, "width": w, "pixels": np.ascontiguousarray(out).tobytes()}

    return map_rows(images.select(id_col, "height", "width", "channels", "pixels"), fn, schema)


TENSOR_FIELDS = (("channels", T.IntegerType()), ("height", T.IntegerType()), ("width", T.IntegerType()), ("values", FLOATS))


def to_tensor(
    images: DataFrame,
    id_col: str = "file_id",
    keep: Sequence[tuple[str, T.DataType]] = (),
    transform: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """RGB form as channel-first floats in [0, 1].

    ``transform``, when given, maps each (3, height, width) float tensor to a
    new tensor inside the same Arrow pass; the output takes its shape.
    """
    schema = _schema((id_col, T.LongType()), *keep, *TENSOR_FIELDS)
    keep_names = [k for k, _ in keep]

    def fn(r):
        t = PX.to_tensor(PX.to_rgb(_img(r)))
        if transform is not None:
            t = np.asarray(transform(t), dtype=np.float32)
        c, h, w = t.shape
        return {id_col: r[id_col], **{k: r[k] for k in keep_names}, "channels": c, "height": h, "width": w, "values": t.ravel()}

    return map_rows(images.select(id_col, *keep_names, "height", "width", "channels", "pixels"), fn, schema)


def normalize(tensors: DataFrame, mean: Sequence[float], std: Sequence[float]) -> DataFrame:
    """(x - mean[c]) / std[c] per channel, as a native array expression.

    A zero deviation is an error.
    """
    if any(s == 0 for s in std):
        raise ValueError("normalize: a channel deviation is zero")
    means = F.array(*[F.lit(float(m)) for m in mean])
    stds = F.array(*[F.lit(float(s)) for s in std])
    plane = F.col("height") * F.col("width")

    def one(x, i):
        c = (i / plane).cast("int") + 1
        return ((x - F.element_at(means, c)) / F.element_at(stds, c)).cast("float")

    return tensors.withColumn("values", F.transform("values", one))


def random_flip(images: DataFrame, axis: str, p: float = 0.5, seed: int = 1, epoch: int = 0, id_col: str = "file_id") -> DataFrame:
    """Reverse rows (``axis='vertical'``) or columns (``'horizontal'``) with probability p.

    The pixels keep their channels (HWC). ``flipped`` tells which rows changed.
    """
    purpose = {"vertical": "vflip", "horizontal": "hflip"}[axis]
    schema = _schema((id_col, T.LongType()), ("flipped", T.BooleanType()), ("height", T.IntegerType()), ("width", T.IntegerType()), ("pixels", T.BinaryType()))

    def fn(r):
        img = _img(r)
        flipped = py_uniform(purpose, seed, r[id_col], epoch) < p
        if flipped:
            img = img[::-1] if axis == "vertical" else img[:, ::-1]
        return {id_col: r[id_col], "flipped": flipped, "height": r["height"], "width": r["width"], "pixels": np.ascontiguousarray(img).tobytes()}

    return map_rows(images.select(id_col, "height", "width", "channels", "pixels"), fn, schema)


def random_resized_crop(
    images: DataFrame,
    size: tuple[int, int] = (128, 128),
    scale: tuple[float, float] = (0.8, 1.0),
    ratio: tuple[float, float] = (0.9, 1.1),
    seed: int = 1,
    epoch: int = 0,
    id_col: str = "file_id",
) -> DataFrame:
    """A random box of 80-100% of the area, resized to ``size``; RGB, HWC."""
    h, w = size
    schema = _schema(
        (id_col, T.LongType()), ("top", T.IntegerType()), ("left", T.IntegerType()),
        ("crop_height", T.IntegerType()), ("crop_width", T.IntegerType()), ("pixels", T.BinaryType()),
    )

    def fn(r):
        img = PX.to_rgb(_img(r))
        top, left, ch, cw = PX.crop_box(r["height"], r["width"], lambda name: py_uniform("crop", seed, r[id_col], epoch, name), scale, ratio)
        out = PX.resize(np.ascontiguousarray(img[top:top + ch, left:left + cw]), h, w)
        return {id_col: r[id_col], "top": top, "left": left, "crop_height": ch, "crop_width": cw, "pixels": np.ascontiguousarray(out).tobytes()}

    return map_rows(images.select(id_col, "height", "width", "channels", "pixels"), fn, schema)


def affine_params(file_id, seed: int, epoch: int, height: int, width: int, degrees=10.0, translate=(0.1, 0.1), scale=(0.9, 1.1)):
    def u(name: str) -> float:
        return py_uniform("affine", seed, file_id, epoch, name)

    angle = -degrees + 2 * degrees * u("angle")
    shift_x = int(round((-translate[0] + 2 * translate[0] * u("shift_x")) * width))
    shift_y = int(round((-translate[1] + 2 * translate[1] * u("shift_y")) * height))
    s = scale[0] + (scale[1] - scale[0]) * u("scale")
    return angle, shift_x, shift_y, s


def random_affine(tensors: DataFrame, seed: int = 1, epoch: int = 0, id_col: str = "file_id") -> DataFrame:
    """Rotation within 10 degrees, shift within 10%, scale 0.9-1.1; nearest, fill 0."""
    schema = _schema((id_col, T.LongType()), ("angle", T.DoubleType()), ("shift_x", T.IntegerType()), ("shift_y", T.IntegerType()), ("scale", T.DoubleType()), ("values", FLOATS))

    def fn(r):
        angle, sx, sy, s = affine_params(r[id_col], seed, epoch, r["height"], r["width"])
        out = PX.warp_nearest(_tensor(r), angle, sx, sy, s)
        return {id_col: r[id_col], "angle": angle, "shift_x": sx, "shift_y": sy, "scale": s, "values": out.ravel()}

    return map_rows(tensors.select(id_col, "channels", "height", "width", "values"), fn, schema)


def gaussian_blur(tensors: DataFrame, sigma: tuple[float, float] = (0.1, 2.0), seed: int = 1, epoch: int = 0, id_col: str = "file_id") -> DataFrame:
    """3 x 3 Gaussian blur with one seeded sigma per image; always applied."""
    schema = _schema((id_col, T.LongType()), ("sigma", T.DoubleType()), ("values", FLOATS))

    def fn(r):
        sg = sigma[0] + (sigma[1] - sigma[0]) * py_uniform("blur", seed, r[id_col], epoch)
        return {id_col: r[id_col], "sigma": sg, "values": PX.gaussian_blur3(_tensor(r).astype(np.float64), sg).ravel()}

    return map_rows(tensors.select(id_col, "channels", "height", "width", "values"), fn, schema)


def random_rotation(tensors: DataFrame, degrees: float = 10.0, seed: int = 1, epoch: int = 0, id_col: str = "file_id") -> DataFrame:
    """Uniform angle within +-degrees on the same canvas; nearest, fill 0."""
    schema = _schema((id_col, T.LongType()), ("angle", T.DoubleType()), ("values", FLOATS))

    def fn(r):
        angle = -degrees + 2 * degrees * py_uniform("rotate", seed, r[id_col], epoch)
        return {id_col: r[id_col], "angle": angle, "values": PX.rotate_nearest(_tensor(r), angle).ravel()}

    return map_rows(tensors.select(id_col, "channels", "height", "width", "values"), fn, schema)


def channel_stats(images: DataFrame, id_col: str = "file_id", keep: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Per image: arrays of channel means and n-1 deviations (RGB form, [0, 1] units)."""
    keep_names = [k for k, _ in keep]
    schema = _schema((id_col, T.LongType()), *keep, ("means", T.ArrayType(T.DoubleType())), ("stds", T.ArrayType(T.DoubleType())))

    def fn(r):
        mean, std = PX.channel_stats(PX.to_rgb(_img(r)))
        return {id_col: r[id_col], **{k: r[k] for k in keep_names}, "means": [float(x) for x in mean], "stds": [None if np.isnan(x) else float(x) for x in std]}

    return map_rows(images.select(id_col, *keep_names, "height", "width", "channels", "pixels"), fn, schema)


def channel_rows(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long form of :func:`channel_stats`: one row per image and channel."""
    return stats.select(*keys, F.posexplode(F.arrays_zip("means", "stds")).alias("channel", "_s")).select(
        *keys, F.col("channel").cast("int"), F.col("_s.means").alias("mean"), F.col("_s.stds").alias("std")
    )


def preprocess_one(r: dict, size=(128, 128), mean_col: str = "mean", std_col: str = "std") -> np.ndarray:
    """Validation and test chain for one image row: resize, tensor, normalise."""
    return PX.prepared(_img(r), *size, r[mean_col], r[std_col])


def augmented_planes(r: dict, rid, epoch: int, seed: int = 1, size=(128, 128)) -> np.ndarray:
    """:func:`augment_one` before it is normalised: the 8-bit values of one or three channels,
    and last a plane that tells how much of each pixel the image covers."""
    h, w = size
    planes = PX.resized_channels(_img(r), h, w)
    if py_uniform("vflip", seed, rid, epoch) < 0.5:
        planes = planes[:, ::-1, :]
    if py_uniform("hflip", seed, rid, epoch) < 0.5:
        planes = planes[:, :, ::-1]
    top, left, ch, cw = PX.crop_box(h, w, lambda name: py_uniform("crop", seed, rid, epoch, name))
    # Every step from here on is linear. So a grey image takes them once, not once for each
    # channel, beside a plane of ones that tells how much of each pixel the image covers.
    t = np.ones((len(planes) + 1, h, w), np.float32)
    t[:-1] = PX.resize_planes(planes[:, top:top + ch, left:left + cw].astype(np.float32), h, w)
    angle, sx, sy, s = affine_params(rid, seed, epoch, h, w)
    t = PX.warp_nearest(t, angle, sx, sy, s)
    t = PX.gaussian_blur3(t, 0.1 + 1.9 * py_uniform("blur", seed, rid, epoch))
    return PX.rotate_nearest(t, -10.0 + 20.0 * py_uniform("rotate", seed, rid, epoch))


def augment_one(r: dict, rid, epoch: int, seed: int = 1, size=(128, 128), mean_col: str = "mean", std_col: str = "std") -> np.ndarray:
    """Training chain for one image row: resize, tensor, normalise, vertical and
    horizontal flip, resized crop, affine, blur, rotation, in that order."""
    t = augmented_planes(r, rid, epoch, seed, size)
    return PX.normalize_covered(t[:-1], t[-1], r[mean_col], r[std_col])


def preprocess(images: DataFrame, size=(128, 128), mean_col: str = "mean", std_col: str = "std",
               id_col: str = "file_id", keep: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Validation and test chain in one pass: resize, to tensor, normalise per row stats."""
    h, w = size
    keep_names = [k for k, _ in keep]
    schema = _schema((id_col, T.LongType()), *keep, *TENSOR_FIELDS)

    def fn(r):
        t = preprocess_one(r, size, mean_col, std_col)
        return {id_col: r[id_col], **{k: r[k] for k in keep_names}, "channels": 3, "height": h, "width": w, "values": t.ravel()}

    return map_rows(images.select(id_col, *keep_names, mean_col, std_col, "height", "width", "channels", "pixels"), fn, schema)


def augment(images: DataFrame, size=(128, 128), seed: int = 1, epoch_col: str = "epoch", mean_col: str = "mean",
            std_col: str = "std", id_col: str = "file_id", keep: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Training chain, fused into one pass; draws depend on (seed, row id, epoch)."""
    h, w = size
    keep_names = [k for k, _ in keep]
    schema = _schema((id_col, T.LongType()), (epoch_col, T.IntegerType()), *keep, *TENSOR_FIELDS)

    def fn(r):
        t = augment_one(r, r[id_col], r[epoch_col], seed, size, mean_col, std_col)
        return {id_col: r[id_col], epoch_col: r[epoch_col], **{k: r[k] for k in keep_names}, "channels": 3, "height": h, "width": w, "values": t.ravel()}

    cols = [id_col, epoch_col, *keep_names, mean_col, std_col, "height", "width", "channels", "pixels"]
    return map_rows(images.select(*cols), fn, schema)
