"""Cheap first filter for joins in which few rows of a large table find a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter is a bitmap of this many 64-bit words, whatever the size of the tables.
WORDS = 1 << 17


def _place(value: Column) -> tuple[Column, Column]:
    """The bitmap word and the bit in it that stand for a value."""
    spread = F.xxhash64(value)
    return F.pmod(spread, F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(spread, 40), F.lit(64)).cast("int"))


def _against_bitmap(rows: DataFrame, column: str, wanted: DataFrame, how: str) -> DataFrame:
    word, bit = _place(F.col(column).cast("long"))
    wanted_word, wanted_bit = _place(F.col(column).cast("long"))
    bitmap = wanted.select(wanted_word.alias("_word"), wanted_bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), how)


def rows_that_may_match(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose integer ``column`` does not occur in ``wanted``.

    No row with a matching value is lost; rows without one can remain, more of them
    the fuller the bitmap, so an exact join has to follow. It then shuffles little of
    the large table. Only the bitmap is broadcast: ``WORDS`` rows at most.
    """
    return _against_bitmap(rows, column, wanted, "left_semi")


def rows_without_match(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows that ``rows_that_may_match`` leaves out; none of them has a match."""
    return _against_bitmap(rows, column, wanted, "left_anti")
