"""Per-document aggregates used by the deed roll-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deed_date(col: str = "docdate") -> Column:
    """Aggregate: the latest qualifying date of a document."""
    return F.max(col)
