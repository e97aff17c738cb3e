"""Image folders as tables: a file listing and decoded pixels.

``list_files`` turns a folder tree into the listing table the dataset jobs read
(the ``scan_files`` schema), and ``read_images`` decodes the image files under it
into the pixel table (the ``scan_images`` schema), so a folder of class
sub-folders runs through the same jobs as stored tables.

Spark's ``binaryFile`` source reports raw paths (``file:/data/a b.jpg``), its
``image`` source percent-encoded URIs (``file:///data/a%20b.jpg``). Both are
brought to the plain path (scheme ``file:`` dropped, escapes decoded, a literal
``+`` kept) before they are joined. Both sources skip files whose names start
with ``_`` or ``.``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldlab.functions.paths import file_name_of, parent_folder
from foldlab.operators.images import map_rows
from foldlab.operators.ranking import global_row_number

# Channel count of a decoded image to its mode name.
MODES = {1: "L", 3: "RGB", 4: "RGBA"}


def plain_file_path(uri: Column, encoded: bool = False) -> Column:
    """A path as the file system names it: ``file:`` scheme dropped, and for
    ``encoded`` URIs percent-escapes decoded with a literal ``+`` kept."""
    path = F.regexp_replace(uri, r"^file:(//)?(?=/)", "")
    if encoded:
        path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return path


def list_files(spark: SparkSession, root: str, pattern: str | None = None, with_hash: bool = False) -> DataFrame:
    """One listing row per file under ``root`` (any depth), in the ``scan_files`` schema.

    Only path, size and modification time are read; file contents are read
    only for ``with_hash`` (a 16-hex-digit xxHash64 of the bytes). ``file_id``
    numbers the files densely in path order; ``listed_at`` is the listing time.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    digest = F.lpad(F.lower(F.hex(F.xxhash64("content"))), 16, "0") if with_hash else F.lit(None).cast("string")
    rows = files.select(
        plain_file_path(F.col("path")).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        digest.alias("content_hash"),
    )
    numbered = global_row_number(rows, ["path"], out="file_id")
    return numbered.select(
        "file_id",
        F.current_timestamp().alias("listed_at"),
        parent_folder("path").alias("folder"),
        file_name_of("path").alias("file_name"),
        "path",
        "size_bytes",
        "modified_at",
        "content_hash",
    )


def _bgr_to_rgb(r: dict) -> dict:
    c = r["channels"]
    pixels = r["data"]
    if pixels is not None and c in (3, 4):
        img = np.frombuffer(pixels, dtype=np.uint8).reshape(-1, c).copy()
        img[:, [0, 2]] = img[:, [2, 0]]
        pixels = img.tobytes()
    return {"path": r["path"], "height": r["height"], "width": r["width"], "channels": c, "pixels": pixels}


def read_images(spark: SparkSession, root: str, listing: DataFrame, pattern: str | None = None) -> DataFrame:
    """Decode the image files under ``root`` into the ``scan_images`` schema.

    Pixels are 8-bit, row-major, channels interleaved in R, G, B(, A) order
    (Spark's image source gives B, G, R). A file that cannot be decoded keeps
    its row with null pixels, sizes of -1 and mode 'unknown', as an unreadable
    image. ``file_id`` comes from ``listing`` (see :func:`list_files`), joined
    on the plain path; files the listing does not hold are dropped.
    """
    reader = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    decoded = reader.load(root).select(
        plain_file_path(F.col("image.origin"), encoded=True).alias("path"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.when(F.col("image.height") >= 0, F.col("image.data")).alias("data"),
    )
    schema = T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
    ])
    rgb = map_rows(decoded, _bgr_to_rgb, schema)
    mode = F.try_element_at(F.create_map(*[x for k, v in MODES.items() for x in (F.lit(k), F.lit(v))]), F.col("channels"))
    return rgb.join(listing.select("file_id", "path"), "path", "inner").select(
        "file_id", "height", "width", "channels",
        F.coalesce(mode, F.lit("unknown")).alias("mode"),
        "pixels",
        F.current_timestamp().alias("decoded_at"),
    )
