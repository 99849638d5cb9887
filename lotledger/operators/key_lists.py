"""Telling rows apart by a list of keys, without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table that says which keys may be in a list; it takes a few MB however long the list is.
LIST_BITS = 1 << 24


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def split_by_list(rows: DataFrame, listed: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be in ``listed``, and those whose key certainly is not.

    Every task gets a table of bits that the listed keys set by their hash. So rows
    that a join with the list would not change need not be shuffled for it.
    """
    bit = F.pmod(F.xxhash64(on), F.lit(LIST_BITS))
    word, bits = free_name(rows, "_word"), free_name(rows, "_bits")
    table = listed.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias(word)).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias(bits))
    marked = rows.withColumn(word, F.shiftright(bit, 6)).join(F.broadcast(table), word, "left")
    own = F.lit(1).cast("long").bitwiseAND(F.call_function("shiftright", F.col(bits), bit.bitwiseAND(63).cast("int")))
    held = F.coalesce(own == 1, F.lit(False))
    return marked.where(held).select(*rows.columns), marked.where(~held).select(*rows.columns)
