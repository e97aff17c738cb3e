"""Seeded, partition-independent random draws.

Every draw is a function of (purpose, seed, row key, ...) only, so a job gives the
same answer under any partitioning, after a lost executor is recomputed, and in a
plain SQL engine that has ``md5``. ``purpose`` keeps the steps of a job independent.

key     = md5(concat_ws(':', purpose, seed, id, ...)) as 32 lowercase hex digits
uniform = first eight hex digits of the key read as an integer, divided by 2^32
bucket  = first three hex digits read as an integer (0..4095); it is monotone in
          the key, so ranks can be computed bucket by bucket
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BUCKETS = 4096


def random_key(purpose: str, seed: int, *parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *[c.cast("string") for c in cols]))


def key_bucket(key: Column) -> Column:
    return F.conv(F.substring(key, 1, 3), 16, 10).cast("int")


def uniform(purpose: str, seed: int, *parts: Column | str) -> Column:
    key = random_key(purpose, seed, *parts)
    return F.conv(F.substring(key, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def py_uniform(purpose: str, seed: int, *parts) -> float:
    """The same draw as :func:`uniform`, computed in Python inside a task."""
    text = ":".join([purpose, str(seed), *[str(p) for p in parts]])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 4294967296.0
