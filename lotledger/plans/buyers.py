"""Analyses over buyer rows: each kept buyer of a qualifying deed, per lot and year.

A lot bought by a company and a person in one year counts under both types;
a lot counts once per group however many deeds, buyers or master rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import building_era, neighborhood, ratio, sale_timestamp, sale_year
from lotledger.functions.projection import lcc_x_y
from lotledger.operators.bands import ALL_BANDS, NEIGHBORHOOD_BANDS, count_lots_by_band
from lotledger.operators.deeds import (
    buyer_doc_years,
    buyer_fanout,
    buyer_lot_years,
    buyer_name_lots,
    qualifying_buyers,
    qualifying_deeds,
)
from lotledger.operators.filters import filter_units, filter_years
from lotledger.operators.joins import join_legals
from lotledger.operators.lots import lot_attributes, stabilized_units_by_lot, units_in_year
from lotledger.operators.registrations import corporate_owner_counts
from lotledger.rules import DEFAULT_RULES, INTENDED, STUDY_ZIPCODES, Rules
from lotledger.session import checkpoint_table, has_shared_dir
from lotledger.sources.tables import PropertyTables


def sales_by_buyer_type(t: PropertyTables, rules: Rules = DEFAULT_RULES, zipcodes=None,
                        doc_years: DataFrame | None = None) -> DataFrame:
    """Distinct residential lots bought per buyer type and year in the ten housing bands.

    ``zipcodes`` optionally limits the lots to exact ZIP codes (``None``: all).
    ``doc_years``: buyer types and years per document already written by a
    run (see :func:`~lotledger.operators.deeds.buyer_lot_years`).
    """
    lots = lot_attributes(t, min_units=1, zipcodes=zipcodes, rent_stab=True)
    rows = buyer_lot_years(t, lots, rules, doc_years, narrow=zipcodes is not None)
    return count_lots_by_band(rows, ["ptype", "year"], ALL_BANDS)


def sales_by_buyer_type_intended(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``sales_by_buyer_type`` with fiduciary names dropped when they hold any phrase."""
    return sales_by_buyer_type(t, rules.with_mode(INTENDED))


def sales_by_buyer_type_for_zips(t: PropertyTables, zipcodes=STUDY_ZIPCODES,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_by_buyer_type(t, rules, zipcodes=zipcodes)


def sales_by_neighborhood(t: PropertyTables, rules: Rules = DEFAULT_RULES,
                          doc_years: DataFrame | None = None) -> DataFrame:
    """Four bands per buyer type, study neighbourhood and year."""
    areas = rules.neighborhoods
    lots = lot_attributes(t, min_units=1, zipcodes=list(areas), rent_stab=True)
    lots = lots.withColumn("neighborhood", neighborhood("zipcode", areas))
    rows = buyer_lot_years(t, lots, rules, doc_years, narrow=True)
    return count_lots_by_band(rows, ["ptype", "neighborhood", "year"], NEIGHBORHOOD_BANDS)


def sales_by_zip(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3,
                 doc_years: DataFrame | None = None, years=None) -> DataFrame:
    """Per year and ZIP: lots bought, and lots with at least one corporate buyer that year.

    ZIPs must be non-NULL after trimming; blank ZIPs stay and group untrimmed.
    ``years``: the only years wanted; purchases of others are dropped before they
    are joined to their lots.
    """
    if years is not None:
        doc_years = filter_years(doc_years if doc_years is not None else buyer_doc_years(t, rules), years=years)
    lots = lot_attributes(t, min_units=min_units, with_zip=True).select("bbl", "zipcode")
    rows = buyer_lot_years(t, lots, rules, doc_years)
    per_lot = rows.groupBy("year", "zipcode", "bbl").agg(F.bool_or(F.col("ptype") == "corp").alias("corp"))
    return (per_lot.groupBy("year", "zipcode")
            .agg(F.count_if("corp").alias("corp_sales"), F.count(F.lit(1)).alias("total_sales"))
            .select("corp_sales", "total_sales", "year", "zipcode"))


def sales_by_zip_all_sizes(t: PropertyTables, min_units: int = 1, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_by_zip(t, rules, min_units=min_units)


def approx_sales_by_zip(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3,
                        rsd: float = 0.01) -> DataFrame:
    """``sales_by_zip`` with HyperLogLog++ distinct counts (relative error ``rsd``).

    By default every estimate, of thousands of groups, can be relied on to within 5%.

    Each bought lot feeds two fixed-size sketches per group. Sketches ignore
    repeats, so none are removed first: where the exact counts shuffle every lot of
    every year, only sketches leave the tasks here.
    """
    lots = lot_attributes(t, min_units=min_units, with_zip=True).select("bbl", "zipcode")
    legals = t.deed_legals.select("documentid", "bbl").join(lots, "bbl")
    rows = join_legals(buyer_doc_years(t, rules), legals)
    corp_bbl = F.when(F.col("ptype") == "corp", F.col("bbl"))
    return (rows.groupBy("year", "zipcode")
            .agg(F.approx_count_distinct(corp_bbl, rsd).cast("double").alias("corp_sales"),
                 F.approx_count_distinct("bbl", rsd).cast("double").alias("total_sales"))
            .select("corp_sales", "total_sales", "year", "zipcode"))


def lots_sold_by_year(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct residential lots bought per year by anyone."""
    lots = lot_attributes(t, min_units=1).select("bbl")
    rows = buyer_lot_years(t, lots, rules).select("year", "bbl").distinct()
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("lots"))


def corporate_share_by_year(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Citywide per year: 3+ unit lots bought, those with a corporate buyer, and the share."""
    lots = lot_attributes(t, min_units=min_units).select("bbl")
    per_lot = (buyer_lot_years(t, lots, rules).groupBy("year", "bbl")
               .agg(F.bool_or(F.col("ptype") == "corp").alias("corp")))
    agg = per_lot.groupBy("year").agg(F.count_if("corp").alias("corp_sales"),
                                      F.count(F.lit(1)).alias("total_sales"))
    return agg.select("year", "corp_sales", "total_sales",
                      ratio("corp_sales", "total_sales").alias("corp_share"))


def rent_stab_corp_purchases_by_zip(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per exact ZIP (NULL a group) and year: rent-stabilized lots bought, and those
    with a corporate buyer."""
    lots = (lot_attributes(t, min_units=1, rent_stab=True)
            .filter(F.col("rent_stab")).select("bbl", "zipcode"))
    per_lot = (buyer_lot_years(t, lots, rules, narrow=True).groupBy("zipcode", "year", "bbl")
               .agg(F.bool_or(F.col("ptype") == "corp").alias("corp")))
    return (per_lot.groupBy("zipcode", "year")
            .agg(F.count(F.lit(1)).alias("rent_stab_sales"),
                 F.count_if("corp").alias("corp_rent_stab_sales")))


def stabilized_units_bought_by_corp(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per sale year: rent-stabilized units on residential lots bought, and on those
    with a corporate buyer, weighting each lot by its stabilized units that year.

    A lot counts in a year when it was bought on a qualifying deed that year
    and a list gives it a unit count for that same year; it is corporate when
    any kept buyer that year is.  Years the lists do not cover have no row.
    Both sides of the join hold a bounded number of rows per lot (years
    bought; list entries), so no lot can skew it.
    """
    lots = lot_attributes(t, min_units=1).select("bbl")
    per_lot = (buyer_lot_years(t, lots, rules).groupBy("year", "bbl")
               .agg(F.bool_or(F.col("ptype") == "corp").alias("corp")))
    # Keyed on the lot alone, so the per-lot rows, already partitioned on
    # ``bbl``, are not shuffled again; the sale year's count is read after.
    rows = (per_lot.join(stabilized_units_by_lot(t), "bbl")
            .select("year", "bbl", "corp", units_in_year().alias("units"))
            .filter(F.col("units").isNotNull()))
    corp_units = F.sum(F.when(F.col("corp"), F.col("units")).otherwise(0))
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("stab_lots"),
        F.sum("units").alias("stab_units"),
        F.count_if("corp").alias("corp_stab_lots"),
        corp_units.alias("corp_stab_units"))
    return agg.select("year", "stab_lots", "stab_units", "corp_stab_lots", "corp_stab_units",
                      ratio("corp_stab_units", "stab_units").alias("corp_unit_share"))


def top_corporate_buyers(t: PropertyTables, k: int = 100, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` corporate buyer names with the most distinct residential lots.

    Ties are broken by name in binary order.  The buyers are joined to their lots
    once and written to the session's shared folder, if it names one; the two
    distinct counts read that and are joined by name.  The top ``k`` is a
    ``TakeOrderedAndProject`` (per-partition top-k, then a k-row merge), so no
    task ever holds more than ``k`` candidate rows.
    """
    lots = lot_attributes(t, min_units=1).select("bbl")
    rows = buyer_name_lots(t, lots, rules).filter(F.col("ptype") == "corp")
    if has_shared_dir(rows.sparkSession):
        rows = checkpoint_table(rows.select("name", "documentid", "bbl"))
    by_lots = rows.select("name", "bbl").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("lots"))
    by_deeds = (rows.select("name", "documentid").distinct().groupBy("name")
                .agg(F.count(F.lit(1)).alias("deeds")))
    top = by_lots.join(by_deeds, "name").orderBy(F.desc("lots"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("lots"), F.asc("name")))
    return top.select(rank.alias("rank"), "name", "lots", "deeds")


def sale_points(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One located event per kept buyer, qualifying master row and legal row of a
    residential lot; repeated inputs repeat events."""
    lots = lot_attributes(t, min_units=1, located=True).select("bbl", "unitsres", "latitude", "longitude")
    rows = buyer_fanout(t, lots, rules)
    return rows.select("ptype", sale_timestamp("docdate").alias("docdate"), "unitsres",
                       "latitude", "longitude")


def sale_points_projected(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``sale_points`` with state-plane ``x, y`` of each event's lot."""
    x, y = lcc_x_y("latitude", "longitude")
    return sale_points(t, rules).select("*", x.alias("x"), y.alias("y"))


def _corp_name_rows(t: PropertyTables, rules: Rules) -> DataFrame:
    """(year, name, bbl) for each kept corporate buyer name, sale year and legal row
    of a qualifying deed, repeats kept.

    Buyer names and sale years are each reduced per document before the join,
    so both come out partitioned on ``documentid``; the legal-row join spreads
    documents with very many lots over several tasks.
    """
    buyers = qualifying_buyers(t, rules).filter(F.col("ptype") == "corp").select("documentid", "name")
    years = (qualifying_deeds(t, rules).groupBy("documentid")
             .agg(F.collect_set(sale_year("docdate")).alias("_years")))
    per_doc = buyers.join(years, "documentid").select("documentid", "name", F.explode("_years").alias("year"))
    return (join_legals(per_doc, t.deed_legals.select("documentid", "bbl").filter(F.col("bbl").isNotNull()))
            .select("year", "name", "bbl"))


def _corp_name_lot_years(t: PropertyTables, rules: Rules, min_units: int) -> DataFrame:
    """Distinct (year, name, bbl): a kept corporate buyer name took the lot on a
    qualifying deed in that sale year; lots with ``min_units``+ residential units."""
    lots = lot_attributes(t, min_units=min_units).select("bbl")
    return _corp_name_rows(t, rules).distinct().join(lots, "bbl")


def corporate_buyer_concentration(t: PropertyTables, k: int = 10, rules: Rules = DEFAULT_RULES,
                                  min_units: int = 3) -> DataFrame:
    """Per year: lots of ``min_units``+ units with a corporate buyer, the lots bought by
    that year's ``k`` largest corporate buyer names, and the share they take.

    Names are ranked per year by distinct lots, ties by name in binary order.
    The per-year ranking filters ``row_number() <= k``, which Spark applies
    as a partial limit per task before the shuffle, so a year's names never
    all land in one task.  The top list holds at most ``k`` names per year.
    """
    keys = _corp_name_lot_years(t, rules, min_units)
    per_name = keys.groupBy("year", "name").agg(F.count(F.lit(1)).alias("lots"))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("lots"), F.asc("name")))
    top = (per_name.withColumn("_rank", rank).filter(F.col("_rank") <= k)
           .select("year", "name", F.lit(True).alias("_top")))
    # One pass over (year, lot) gives both counts: every corporate lot, and those
    # with at least one top name.  Every year with a corporate lot has a top name.
    # The top list is at most k rows per sale year, so it is broadcast: the keys
    # of a name holding a large share of all rows then never meet in one task.
    per_lot = (keys.join(F.broadcast(top), ["year", "name"], "left").groupBy("year", "bbl")
               .agg(F.bool_or(F.coalesce(F.col("_top"), F.lit(False))).alias("_top")))
    agg = per_lot.groupBy("year").agg(F.count(F.lit(1)).alias("corp_lots"),
                                      F.count_if("_top").alias("top_lots"))
    return agg.select("year", "corp_lots", "top_lots", ratio("top_lots", "corp_lots").alias("top_share"))


def corporate_buyer_portfolio_growth(t: PropertyTables, rules: Rules = DEFAULT_RULES,
                                     min_units: int = 1) -> DataFrame:
    """Per corporate buyer name and each year it bought: distinct residential lots it
    bought that year, the lots it bought for the first time, and the distinct lots
    it had bought up to and including that year.

    This follows how fast single firms build up their holdings.  Each (name,
    lot) gathers the set of years it was bought in (at most the years covered,
    combined map-side, so a lot on many deeds leaves a task as one row per
    name); its smallest year is the first purchase.  The yearly counts per
    (name, year) combine partially before their shuffle, and the running total
    is a window per name over its years only (at most one row per year), so a
    name that buys a large share of all lots never gathers its lots in one task.
    """
    lots = lot_attributes(t, min_units=min_units).select("bbl")
    per_lot = (_corp_name_rows(t, rules).groupBy("name", "bbl")
               .agg(F.collect_set("year").alias("_years"))
               .join(lots, "bbl"))
    bought = per_lot.select("name", F.array_min("_years").alias("_first"), F.explode("_years").alias("year"))
    rows = bought.groupBy("name", "year").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count_if(F.col("year") == F.col("_first")).alias("new_lots"))
    upto = (Window.partitionBy("name").orderBy("year")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("name", "year", "lots", "new_lots",
                       F.sum("new_lots").over(upto).alias("cumulative_lots"))


def _corp_share_by(t: PropertyTables, rules: Rules, min_units: int, groups: dict) -> DataFrame:
    """Per year and the lot attributes in ``groups`` (name to column over ``tax_lots``):
    ``min_units``+ unit lots bought, those with a corporate buyer that year, and the share."""
    lots = filter_units(t.tax_lots, min_units).select("bbl", *[c.alias(n) for n, c in groups.items()])
    keys = list(groups)
    per_lot = (buyer_lot_years(t, lots, rules).groupBy("year", *keys, "bbl")
               .agg(F.bool_or(F.col("ptype") == "corp").alias("corp")))
    agg = per_lot.groupBy("year", *keys).agg(F.count(F.lit(1)).alias("total_sales"),
                                              F.count_if("corp").alias("corp_sales"))
    return agg.select("year", *keys, "total_sales", "corp_sales",
                      ratio("corp_sales", "total_sales").alias("corp_share"))


def corporate_share_by_borough(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Per year and borough of the lot: 3+ unit lots bought, those with a corporate
    buyer that year, and the corporate share, to compare the five boroughs."""
    return _corp_share_by(t, rules, min_units, {"borough": F.col("borough")})


def corporate_share_by_building_era(t: PropertyTables, rules: Rules = DEFAULT_RULES,
                                    min_units: int = 3) -> DataFrame:
    """Per year and construction era of the lot: 3+ unit lots bought, those with a
    corporate buyer that year, and the corporate share.

    Older multi-unit buildings are the ones rent regulation covers, so this
    shows whether corporate buying leans towards the regulated housing stock.
    """
    return _corp_share_by(t, rules, min_units, {"era": building_era("yearbuilt")})


def registered_owner_vs_deed_buyer(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Per sale year: ``min_units``+ unit lots bought, those with a building
    registration, the registered ones with a corporate buyer that year, the
    registered ones whose registration names a corporate owner, the ones that
    are corporate by both, and the share of deed-corporate registered lots the
    registrations confirm.

    Deeds and registrations are two independent records of corporate
    ownership; this sets one against the other.  The registrations are one
    snapshot, so a lot resold later can differ without either being wrong.
    Both sides are unique per lot before the join (per year and lot on the
    deed side), so the join cannot fan out or skew on a busy lot.
    """
    lots = lot_attributes(t, min_units=min_units).select("bbl")
    per_lot = (buyer_lot_years(t, lots, rules).groupBy("year", "bbl")
               .agg(F.bool_or(F.col("ptype") == "corp").alias("corp")))
    # The bought lots are already tax lots, so the registrations' per-lot counts
    # join them directly.
    registered = (corporate_owner_counts(t).filter(F.col("bbl").isNotNull())
                  .select("bbl", (F.col("corpowners") > 0).alias("_reg_corp")))
    rows = per_lot.join(registered, "bbl", "left")
    is_reg = F.col("_reg_corp").isNotNull()
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("lots_bought"),
        F.count_if(is_reg).alias("registered_lots"),
        F.count_if(F.col("corp") & is_reg).alias("deed_corp_lots"),
        F.count_if(F.coalesce(F.col("_reg_corp"), F.lit(False))).alias("registry_corp_lots"),
        F.count_if(F.col("corp") & F.coalesce(F.col("_reg_corp"), F.lit(False))).alias("both_corp_lots"))
    return agg.select("year", "lots_bought", "registered_lots", "deed_corp_lots", "registry_corp_lots",
                      "both_corp_lots", ratio("both_corp_lots", "deed_corp_lots").alias("confirmed_share"))
