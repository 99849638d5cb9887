"""Distinct lots per group and housing band, kept as bitmaps that merge.

Distinct counts cannot be added across batches: a lot bought again in a year must
not count twice. A set of lots can: every lot has a number, a group's lots are the
bits set in its bitmaps, and a batch adds its own bits. So the counts stay current
without reading the deeds of earlier batches again. The bitmaps grow with the lots
and groups, not with the deeds.

Layout under ``root``::

    numbers/         the number of every lot
    bitmaps/v=<id>/  all bitmaps after batch <id>
    result/v=<id>/   the counts after batch <id>

Each version is written whole, and repeating a batch sets the same bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.operators.bands import ALL_BANDS, band_condition
from lotledger.plans.keystore import latest_version
from lotledger.sources.sinks import is_committed, write_table


def number_lots(lots: DataFrame) -> DataFrame:
    """``lots`` with ``number``: 1 for the first ``bbl``, no numbers left out, repeated lots alike.

    Lots are numbered within their block (the first six digits), and blocks by the
    lots before them, so no task sorts more than one block or the list of blocks.
    """
    block = F.substring("bbl", 1, 6).alias("block")
    keys = lots.where("bbl IS NOT NULL").select("bbl", block).distinct()
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbers = keys.join(offsets, "block").select("bbl", (F.col("offset") + F.row_number().over(Window.partitionBy("block").orderBy("bbl"))).alias("number"))
    return lots.join(numbers, "bbl")


class LotBitmaps:
    """Counts of distinct lots per group and band under ``root``.

    ``lots`` has each lot's ``bbl``, ``unitsres`` and ``rent_stab``; lots elsewhere are
    not counted. It is read once, when the first batch arrives.
    """

    def __init__(self, spark: SparkSession, root: str, lots: DataFrame, group_cols: Sequence[str], bands: Sequence[str] = ALL_BANDS):
        self.spark, self.root, self.lots = spark, root.rstrip("/"), lots
        self.group_cols, self.bands = list(group_cols), list(bands)

    def _version(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/v={batch_id:012d}"

    def _bits(self, keys: DataFrame) -> DataFrame:
        """The bitmaps of some (group, ``bbl``) rows, repeated ones too."""
        numbers = f"{self.root}/numbers"
        if not is_committed(self.spark, numbers):
            write_table(number_lots(self.lots), numbers)
        place = F.bitmap_bit_position("number")
        bitmaps = [F.bitmap_construct_agg(F.when(band_condition(b), place)).alias(b) for b in self.bands]
        return keys.join(self.spark.read.parquet(numbers), "bbl").groupBy(*self.group_cols, F.bitmap_bucket_number("number").alias("part")).agg(*bitmaps)

    def merge(self, batch_id: int, keys: DataFrame) -> None:
        """Add the lots of one batch; the same ``batch_id`` again changes nothing."""
        path = self._version("bitmaps", batch_id)
        if not is_committed(self.spark, path):
            bits = self._bits(keys)
            prior = latest_version(self.spark, f"{self.root}/bitmaps", before=batch_id)
            if prior is not None:
                both = self.spark.read.parquet(self._version("bitmaps", prior)).unionByName(bits)
                bits = both.groupBy(*self.group_cols, "part").agg(*[F.bitmap_or_agg(b).alias(b) for b in self.bands])
            write_table(bits, path)
        if not is_committed(self.spark, self._version("result", batch_id)):
            counts = [F.sum(F.bitmap_count(b)).alias(b) for b in self.bands]
            write_table(self.spark.read.parquet(path).groupBy(*self.group_cols).agg(*counts), self._version("result", batch_id))

    def result(self) -> DataFrame | None:
        version = latest_version(self.spark, f"{self.root}/result")
        return None if version is None else self.spark.read.parquet(self._version("result", version))
