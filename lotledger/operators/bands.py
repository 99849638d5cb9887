"""The overlapping housing bands and their distinct-lot counts.

The bands overlap (a 4-unit lot is in "3+", "4+", "5 or less" and "3 to 5"),
so they are separate filtered distinct counts, not one bucketed pivot.

A distinct count per band would make Spark expand every row once per band.
Instead the rows are first reduced to one row per group and lot, holding one
flag per band (``bool_or``), and each band is then a plain ``count_if``.  Both
steps are hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _u() -> Column:
    return F.col("unitsres")


# (column name, condition on unitsres and the rent_stab flag), in output order.
BANDS: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("bldg_sales_all_residential", lambda: F.lit(True)),
    ("bldg_sales_2_plus_unit", lambda: _u() > 1),
    ("bldg_sales_3_plus_unit", lambda: _u() > 2),
    ("bldg_sales_4_plus_unit", lambda: _u() > 3),
    ("bldg_sales_6_plus_unit", lambda: _u() > 5),
    ("bldg_sales_5_or_less_unit", lambda: _u() <= 5),
    ("bldg_sales_3_to_5_unit", lambda: (_u() >= 3) & (_u() <= 5)),
    ("bldg_sales_2_or_less_unit", lambda: _u() < 3),
    ("bldg_sales_1_unit", lambda: _u() == 1),
    ("bldg_sales_rent_stab", lambda: F.col("rent_stab")),
)

ALL_BANDS = tuple(name for name, _ in BANDS)
NEIGHBORHOOD_BANDS = (
    "bldg_sales_all_residential",
    "bldg_sales_rent_stab",
    "bldg_sales_3_to_5_unit",
    "bldg_sales_2_or_less_unit",
)
LONG_BANDS = ("bldg_sales_2_or_less_unit", "bldg_sales_3_to_5_unit", "bldg_sales_rent_stab")

_BAND_CONDITIONS = dict(BANDS)


def band_condition(name: str) -> Column:
    return _BAND_CONDITIONS[name]()


def count_lots_by_band(df: DataFrame, keys: Sequence[str], bands: Sequence[str] = ALL_BANDS) -> DataFrame:
    """Distinct ``bbl`` per group for each band.

    ``df`` has the group keys, ``bbl``, ``unitsres`` and (for the rent band)
    ``rent_stab``; repeated rows are fine.  The result has the keys and one
    BIGINT column per band, in the order given.
    """
    keys = list(keys)
    flags = [F.bool_or(F.coalesce(band_condition(b), F.lit(False))).alias(b) for b in bands]
    per_lot = df.filter(F.col("bbl").isNotNull()).groupBy(*keys, "bbl").agg(*flags)
    return per_lot.groupBy(*keys).agg(*[F.count_if(F.col(b)).alias(b) for b in bands])
