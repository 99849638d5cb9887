"""Projections and wide-to-long reshaping."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.functions.predicates import band_name


def select_columns(df: DataFrame, names: Sequence[str] | None = None, prefix: str | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Projection by name list, by name prefix, or all columns; ``keep`` columns come first."""
    cols = list(keep)
    if names is not None:
        cols += [c for c in names if c not in cols]
    elif prefix is not None:
        cols += [c for c in df.columns if c.startswith(prefix) and c not in cols]
    else:
        cols += [c for c in df.columns if c not in cols]
    return df.select(*cols)


def _snake(name: str) -> str:
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Column names in unique snake_case (``ZIPCODE`` -> ``zipcode``, ``Shape Area`` -> ``shape_area``)."""
    seen: dict[str, int] = {}
    out = []
    for c in df.columns:
        s = _snake(c)
        if s[0].isdigit():
            s = "x" + s
        n = seen.get(s, 0)
        seen[s] = n + 1
        out.append(s if n == 0 else f"{s}_{n + 1}")
    return df.toDF(*out)


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str = "bldg_type",
            value_col: str = "sales", prefix: str = "bldg_sales_") -> DataFrame:
    """Wide to long over exactly ``values`` (only the wanted columns are expanded),
    with the prefix stripped from the band names."""
    long = df.unpivot(list(ids), list(values), name_col, value_col)
    return long.withColumn(name_col, band_name(name_col, prefix))
