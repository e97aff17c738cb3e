"""Column functions over per-row class scores (arrays of logits).

All of them stay inside the JVM as native array expressions. A row whose logits
are null, empty or hold a null gets a null result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_logits(z: Column | str) -> Column:
    z = _c(z)
    return z.isNotNull() & (F.size(z) > 0) & ~F.exists(z, lambda x: x.isNull())


def softmax(z: Column | str) -> Column:
    """exp(z - max z) / sum(exp(z - max z)); finite for large logits."""
    z = _c(z)
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(valid_logits(z), F.transform(e, lambda x: x / total))


def argmax(z: Column | str) -> Column:
    """0-based index of the largest element; the first one wins a tie."""
    z = _c(z)
    return F.when(valid_logits(z), (F.array_position(z, F.array_max(z)) - 1).cast("int"))


def log_sum_exp(z: Column | str) -> Column:
    z = _c(z)
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def log_odds(z: Column | str) -> Column:
    """Log-odds of each class against all others, to nine decimals.

    They rank rows as the class probabilities do, but rows whose logits differ by a
    constant get equal values. Probabilities that a double rounds to 1 or 0 are ties.
    """
    z = _c(z)

    def one(x: Column, i: Column) -> Column:
        odds = x - log_sum_exp(F.filter(z, lambda _, j: j != i))
        return F.round(F.greatest(F.lit(-745.0), F.least(F.lit(36.7368), F.coalesce(odds, F.lit(36.7368)))), 9)

    return F.when(valid_logits(z), F.transform(z, one))


def cross_entropy(z: Column | str, target: Column | str) -> Column:
    """log(sum exp z) - z[target], computed stably; null for a bad target."""
    z, t = _c(z), _c(target)
    ok = valid_logits(z) & t.isNotNull() & (t >= 0) & (t < F.size(z))
    return F.when(ok, log_sum_exp(z) - F.element_at(z, (t + 1).cast("int")))
