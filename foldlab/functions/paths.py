"""Column helpers for file listings: paths, suffixes, indices and class folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes counted as images by the folder report, compared lower-cased.
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png")


def build_path(folder: Column | str, name: Column | str) -> Column:
    """Folder, '/', file name; no trimming, decoding or case change."""
    return F.concat(_c(folder), F.lit("/"), _c(name))


def has_suffix(name: Column | str, suffix: str = ".jpg") -> Column:
    """Case-sensitive suffix test."""
    return _c(name).endswith(F.lit(suffix))


def extract_file_index(name: Column | str, suffix: str = ".jpg") -> Column:
    """Digits between the last '_' and a final suffix, as a long; else null.

    '_007.jpg' gives 7; ' (1).jpg', '_1.JPG', '_1a.jpg' and names without '_'
    give null, and so does a value beyond the long range.
    """
    digits = F.regexp_extract(_c(name), "_([0-9]+)" + re.escape(suffix) + r"\z", 1)
    return digits.try_cast("long")


def last_segment(folder: Column | str) -> Column:
    """Last '/'-separated part of a folder path."""
    return F.substring_index(_c(folder), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Everything before the last '/' of a path ('' when there is none)."""
    path = _c(path)
    return F.when(path.contains("/"), F.regexp_extract(path, r"(?s)^(.*)/[^/]*\z", 1)).otherwise(F.lit(""))


def file_name_of(path: Column | str) -> Column:
    return F.substring_index(_c(path), "/", -1)


def is_image_name(name: Column | str) -> Column:
    low = F.lower(_c(name))
    cond = F.lit(False)
    for s in IMAGE_SUFFIXES:
        cond = cond | low.endswith(F.lit(s))
    return cond


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

