"""Row filters on the source tables.

Each is a single ``filter`` on built-in comparisons, so Catalyst pushes it
below the joins and, for Parquet, into the scan (``PushedFilters``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_doctype(df: DataFrame, doctype: str = "DEED") -> DataFrame:
    """Exact document type: case and trailing blanks matter."""
    return df.filter(F.col("doctype") == F.lit(doctype))


def filter_since(df: DataFrame, since=_dt.date(2003, 1, 1), col: str = "docdate") -> DataFrame:
    """Inclusive lower date bound; there is no upper bound."""
    if isinstance(since, str):
        since = _dt.date.fromisoformat(since)
    return df.filter(F.col(col) >= F.lit(since))


def filter_amount(df: DataFrame, min_amount=100) -> DataFrame:
    """Strictly more than ``min_amount``: nominal transfers drop."""
    return df.filter(F.col("docamount") > F.lit(min_amount))


def filter_units(df: DataFrame, min_units: int = 1) -> DataFrame:
    """Lots with at least ``min_units`` residential units; NULL fails."""
    return df.filter(F.col("unitsres") >= F.lit(min_units))


def filter_located(df: DataFrame) -> DataFrame:
    """Both coordinates present."""
    return df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def filter_has_zip(df: DataFrame) -> DataFrame:
    """ZIP not NULL after trimming: blank ZIPs stay, untrimmed."""
    return df.filter(F.trim(F.col("zipcode")).isNotNull())


def filter_type_changed(df: DataFrame) -> DataFrame:
    """Corp to person or person to corp."""
    return df.filter(F.col("sellertype") != F.col("buyertype"))


def filter_years(df: DataFrame, years=None, start: int | None = None, end: int | None = None,
                 col: str = "year") -> DataFrame:
    """A set of years, or an inclusive range."""
    if years is not None:
        return df.filter(F.col(col).isin(list(years)))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= start)
    if end is not None:
        cond = cond & (F.col(col) <= end)
    return df.filter(cond)
