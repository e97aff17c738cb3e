"""Label helpers: the loose spelling of class names used by audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_category(c: Column | str) -> Column:
    """Trimmed, lower-cased, with spaces read as underscores.

    White space is Java's \\s class plus the no-break space U+00A0, which
    hand-typed labels often carry in place of an underscore.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^[\s\u00a0]+|[\s\u00a0]+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[ \u00a0]", "_")
