"""Tax-lot scopes, rent-stabilized lists and per-ZIP lot stock."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.predicates import neighborhood
from lotledger.operators.filters import filter_has_zip, filter_located, filter_units
from lotledger.rules import NEIGHBORHOODS
from lotledger.sources.tables import PropertyTables


def residential_lots(t: PropertyTables, min_units: int = 1) -> DataFrame:
    """Lots in scope for sales counts: ``unitsres >= min_units``."""
    return filter_units(t.tax_lots, min_units).select("bbl", "unitsres", "zipcode")


def located_lots(t: PropertyTables) -> DataFrame:
    """Lots with both coordinates."""
    return filter_located(t.tax_lots).select("bbl", "latitude", "longitude")


def lots_with_zip(t: PropertyTables) -> DataFrame:
    """Lots whose ZIP is not NULL after trimming; blank ZIPs stay and are returned untrimmed."""
    return filter_has_zip(t.tax_lots).select("bbl", "zipcode")


def neighborhood_lots(t: PropertyTables, areas: Mapping[str, str] = NEIGHBORHOODS) -> DataFrame:
    """Lots whose ZIP is exactly one of the study ZIPs, with the area label."""
    return (t.tax_lots.filter(F.col("zipcode").isin(list(areas)))
            .select("bbl", "zipcode", neighborhood("zipcode", areas).alias("neighborhood")))


def stabilized_lots(t: PropertyTables) -> DataFrame:
    """Each distinct non-NULL ``ucbbl`` on either rent list, with which lists hold it.

    One shuffle: the two lists are tagged, unioned and grouped by ``ucbbl``
    (equivalent to the full outer join of the two lists on a merged key).
    """
    v1 = t.rentstab_list.select("ucbbl", F.lit(True).alias("on_v1"), F.lit(False).alias("on_v2"))
    v2 = t.rentstab_list_v2.select("ucbbl", F.lit(False).alias("on_v1"), F.lit(True).alias("on_v2"))
    return (v1.unionByName(v2).filter(F.col("ucbbl").isNotNull())
            .groupBy("ucbbl").agg(F.bool_or("on_v1").alias("on_v1"), F.bool_or("on_v2").alias("on_v2")))


def stabilized_keys(t: PropertyTables) -> DataFrame:
    """Distinct ``ucbbl`` of either list, for existence tests."""
    return (t.rentstab_list.select("ucbbl").unionByName(t.rentstab_list_v2.select("ucbbl"))
            .filter(F.col("ucbbl").isNotNull()).distinct())


_UNIT_YEAR = re.compile(r"^uc(\d{4})$")


def stabilized_units(t: PropertyTables) -> DataFrame:
    """Rent-stabilized units per lot and list year: ``bbl, year, units``.

    Both lists carry one unit-count column per year (``ucYYYY``); they are
    unpivoted to long rows (a JVM-side ``Expand``, no shuffle), NULL counts
    dropped, and a lot listed more than once for a year keeps its largest
    count.  The year columns are read from the schemas, so a list that gains
    a year needs no code change.
    """
    return (_stabilized_unit_rows(t).groupBy("bbl", "year")
            .agg(F.max("units").alias("units")))


def stabilized_units_by_lot(t: PropertyTables) -> DataFrame:
    """``bbl, _units``: each lot's (year, units) list entries, gathered per lot.

    A lot has at most one entry per list row and year column, so the array is
    bounded by the lists' width; grouping on ``bbl`` alone (a partial
    aggregate before the shuffle) lets a caller already partitioned on
    ``bbl`` join it without shuffling again.  Read a year's count with
    :func:`units_in_year`.
    """
    return (_stabilized_unit_rows(t).groupBy("bbl")
            .agg(F.collect_list(F.struct("year", "units")).alias("_units")))


def units_in_year(entries: str = "_units", year: str = "year") -> Column:
    """The largest count among the ``entries`` of the given year; NULL if none."""
    same_year = F.filter(F.col(entries), lambda e: e["year"] == F.col(year))
    return F.array_max(F.transform(same_year, lambda e: e["units"]))


def _stabilized_unit_rows(t: PropertyTables) -> DataFrame:
    """``bbl, year, units`` of both lists, one row per list row and year with a count."""
    parts = []
    for lst in (t.rentstab_list, t.rentstab_list_v2):
        years = [c for c in lst.columns if _UNIT_YEAR.match(c)]
        if not years:
            continue
        long = lst.select("ucbbl", *[F.col(c).cast("int") for c in years]).unpivot(
            "ucbbl", years, "_col", "units")
        parts.append(long.select(
            F.col("ucbbl").alias("bbl"),
            F.regexp_extract("_col", _UNIT_YEAR.pattern, 1).cast("int").alias("year"),
            "units"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.filter(F.col("bbl").isNotNull() & F.col("units").isNotNull())


def flag_stabilized(df: DataFrame, stabilized: DataFrame, key: str = "bbl") -> DataFrame:
    """Add ``rent_stab``: the row's lot is on either list.  Rows are never repeated
    because ``stabilized`` has distinct keys."""
    s = stabilized.select(F.col("ucbbl"), F.lit(True).alias("_on_list"))
    return (df.join(s, df[key] == s["ucbbl"], "left")
            .withColumn("rent_stab", F.coalesce(F.col("_on_list"), F.lit(False)))
            .drop("ucbbl", "_on_list"))


def flag_stabilized_lots(t: PropertyTables) -> DataFrame:
    """Every tax lot with its rent-stabilized flag."""
    return flag_stabilized(t.tax_lots.select("bbl"), stabilized_keys(t))


def zip_stock(t: PropertyTables, min_units: int = 3) -> DataFrame:
    """Lots with ``unitsres >= min_units`` per exact ZIP (NULL one group), sold or not."""
    return (filter_units(t.tax_lots, min_units)
            .groupBy("zipcode").agg(F.count(F.lit(1)).alias("res_bldgs")))


def validate_lot_keys(t: PropertyTables) -> DataFrame:
    """Lot keys that occur more than once; empty when ``bbl`` is unique."""
    return (t.tax_lots.filter(F.col("bbl").isNotNull())
            .groupBy("bbl").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def lot_attributes(t: PropertyTables, min_units: int = 1, located: bool = False,
                   with_zip: bool = False, zipcodes=None, rent_stab: bool = False) -> DataFrame:
    """The lots in scope of an analysis with the attributes the counts read."""
    lots = filter_units(t.tax_lots, min_units)
    if located:
        lots = filter_located(lots)
    if with_zip:
        lots = filter_has_zip(lots)
    if zipcodes is not None:
        zips = list(zipcodes)
        lots = lots.filter(F.col("zipcode").isin(zips) if zips else F.lit(False))
    lots = lots.select("bbl", "unitsres", "zipcode", "latitude", "longitude")
    if rent_stab:
        lots = flag_stabilized(lots, stabilized_keys(t))
    return lots
