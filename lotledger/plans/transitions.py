"""Analyses over the deed roll-up: which way a whole deed moved a lot.

A deed's side is ``corp`` when any kept name on it holds a keyword, and a
side with no kept party reads as ``person``.  A document with several
qualifying master rows falls in the year of its latest date only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import sale_timestamp, sale_year
from lotledger.operators.bands import ALL_BANDS, count_lots_by_band
from lotledger.operators.deeds import deed_lot_keys, deed_rollup, few_keys_per_lot, lot_sale_history
from lotledger.operators.filters import filter_type_changed
from lotledger.operators.joins import join_legals, join_zip_stock
from lotledger.operators.lots import lot_attributes, zip_stock
from lotledger.rules import DEFAULT_RULES, INTENDED, Rules
from lotledger.sources.tables import PropertyTables


def transition_matrix_by_year(t: PropertyTables, rules: Rules = DEFAULT_RULES,
                              rollup: DataFrame | None = None) -> DataFrame:
    """All four seller-type to buyer-type directions per year in the ten bands.

    ``rollup``: the per-document roll-up already written by a run (see
    :func:`~lotledger.operators.deeds.deed_rollup`); otherwise computed.
    """
    lots = lot_attributes(t, min_units=1, rent_stab=True).select("bbl", "unitsres", "rent_stab")
    d = (rollup if rollup is not None else deed_rollup(t, rules)).select("documentid", "sellertype", "buyertype",
                                     sale_year("date").alias("year"))
    rows = join_legals(d, t.deed_legals.select("documentid", "bbl").filter(F.col("bbl").isNotNull()))
    keys = few_keys_per_lot(rows, ["sellertype", "buyertype", "year"], lots)
    return count_lots_by_band(keys, ["sellertype", "buyertype", "year"], ALL_BANDS)


def sales_by_transition(t: PropertyTables, rules: Rules = DEFAULT_RULES,
                        rollup: DataFrame | None = None) -> DataFrame:
    """Person-to-corp and corp-to-person directions per year in the ten bands.

    Deeds that change no type are dropped before they are joined to their lots.
    """
    changed = filter_type_changed(rollup if rollup is not None else deed_rollup(t, rules))
    return transition_matrix_by_year(t, rules, changed)


def sales_by_transition_intended(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sales_by_transition(t, rules.with_mode(INTENDED))


def person_to_corp_by_zip(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3,
                          rollup: DataFrame | None = None, period: tuple[int, int] | None = None) -> DataFrame:
    """Per year of the deed's date and exact ZIP (NULL a group): lots on deeds read
    as person-to-corp, beside the ZIP's stock of lots of that size.

    In ``literal`` mode a seller side is "not corp" unless its kept names
    jointly hold every keyword, so corp-to-corp deeds usually count.  Groups
    whose count is 0 are kept.  ``period``: the first and last year wanted; other
    deeds are dropped before they are joined to their lots.
    """
    if period is not None:
        rollup = rollup if rollup is not None else deed_rollup(t, rules)
        rollup = rollup.filter(sale_year("date").between(*period))
    lots = lot_attributes(t, min_units=min_units).select("bbl", "zipcode")
    keys = deed_lot_keys(t, lots, [sale_year("date").alias("year"), "person_to_corp"], rules, rollup,
                         few_per_lot=True)
    per_lot = keys.groupBy("year", "zipcode", "bbl").agg(F.bool_or("person_to_corp").alias("p2c"))
    counts = per_lot.groupBy("year", "zipcode").agg(F.count_if("p2c").alias("person_to_corp_sales"))
    return (join_zip_stock(counts, zip_stock(t, min_units))
            .select("year", "zipcode", "person_to_corp_sales", "res_bldgs"))


def person_to_corp_by_zip_intended(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return person_to_corp_by_zip(t, rules.with_mode(INTENDED))


def transition_points(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3,
                      rollup: DataFrame | None = None) -> DataFrame:
    """Distinct located lot events on deeds whose owner type changed.

    Lot attributes are a function of ``bbl``, so the whole-row distinct is
    taken on (direction, date, bbl), gathered per lot before the lot join.
    """
    lots = (lot_attributes(t, min_units=min_units, located=True)
            .select("bbl", "unitsres", "latitude", "longitude"))
    d = (rollup if rollup is not None else deed_rollup(t, rules)).filter(
        F.col("sellertype") != F.col("buyertype"))
    rows = (join_legals(d, t.deed_legals.select("documentid", "bbl").filter(F.col("bbl").isNotNull()))
            .select("sellertype", "buyertype", sale_timestamp("date").alias("date"), "bbl"))
    # A lot has at most two directions times the days of the covered years.
    keys = few_keys_per_lot(rows, ["sellertype", "buyertype", "date"], lots)
    return keys.select("sellertype", "buyertype", "date", "bbl", "unitsres", "latitude", "longitude")


def transition_points_intended(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return transition_points(t, rules.with_mode(INTENDED))


def portfolio_deeds_by_year(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Per year: deeds carrying two or more distinct residential lots, their lots, the largest."""
    lots = lot_attributes(t, min_units=min_units).select("bbl")
    keys = deed_lot_keys(t, lots, ["documentid", "date"], rules)
    per_deed = keys.groupBy("documentid", "date").agg(F.count(F.lit(1)).alias("n"))
    return (per_deed.filter(F.col("n") >= 2)
            .groupBy(sale_year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("deeds"), F.sum("n").cast("bigint").alias("lots"),
                 F.max("n").cast("bigint").alias("max_lots")))


def repeat_sale_lots(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Residential lots on two or more combined deeds, with first and last sale dates."""
    lots = lot_attributes(t, min_units=min_units).select("bbl")
    deeds = deed_rollup(t, rules).select("documentid", "date", "buyertype")
    keys = join_legals(deeds, t.deed_legals.select("documentid", "bbl").filter(F.col("bbl").isNotNull())).distinct()
    # Counted per lot where the rows lie, so a busy lot leaves each task as one row.
    per_lot = keys.groupBy("bbl").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("buyertype") == "corp").alias("corp_buys"))
    return per_lot.filter(F.col("sales") >= 2).join(lots, "bbl")


def owner_tenure_by_lot(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Per residential lot, each combined deed with the deed before it on that lot.

    Columns: ``bbl, documentid, date, sellertype, buyertype, prev_documentid,
    prev_date, prev_buyertype, days_held``.  Deeds on a lot are ordered by
    date, then ``documentid``; ``prev_buyertype`` is the owner type that held
    the lot until this deed and ``days_held`` the days between the two
    recordings.  A lot's first deed has NULL for the ``prev_`` columns.

    The predecessor is found in two levels so that no single lot lands whole in
    one window partition: first within each (lot, day), then, for the first
    deed of a day, from the last deed of the lot's previous day, found by a
    window over one summary row per (lot, day).  That second window holds at
    most one row per calendar day of the period, however busy the lot.
    """
    # The history comes partitioned by lot; spread by lot and day, a busy lot's days part.
    h = lot_sale_history(t, rules, min_units).repartition("bbl", "date")
    last = F.max(F.struct("documentid", "buyertype"))
    in_day = Window.partitionBy("bbl", "date").orderBy("documentid")
    rows = h.select("*", F.lag(F.struct("documentid", "buyertype")).over(in_day).alias("_same_day"))
    days = h.groupBy("bbl", "date").agg(last.alias("_last"))
    by_day = Window.partitionBy("bbl").orderBy("date")
    prev_day = days.select(
        "bbl", "date",
        F.lag("date").over(by_day).alias("_prev_date"),
        F.lag("_last").over(by_day).alias("_prev_last"))
    j = rows.join(prev_day, ["bbl", "date"])
    same = F.col("_same_day").isNotNull()
    prev_date = F.when(same, F.col("date")).otherwise(F.col("_prev_date"))
    prev = F.when(same, F.col("_same_day")).otherwise(F.col("_prev_last"))
    return j.select(
        "bbl", "documentid", "date", "sellertype", "buyertype",
        prev.getField("documentid").alias("prev_documentid"),
        prev_date.alias("prev_date"),
        prev.getField("buyertype").alias("prev_buyertype"),
        F.datediff("date", prev_date).alias("days_held"))


def holding_period_by_owner_type(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1,
                                 quick_days: int = 730, accuracy: int = 10000) -> DataFrame:
    """Per resale year and owner type that held the lot: how long lots were held.

    Built on :func:`owner_tenure_by_lot`: every deed on a residential lot that
    has an earlier deed on the same lot is a resale, ``held_by`` is the
    buyer type of that earlier deed and the holding period is the days
    between the two.  Columns: ``year, held_by, resales, avg_days_held,
    median_days_held, quick_resales`` (resales within ``quick_days`` days).
    The median is ``percentile_approx`` (rank error at most ``1/accuracy`` of
    the group), a sketch merged across tasks, so no group's values are ever
    gathered in one place.
    """
    held = owner_tenure_by_lot(t, rules, min_units).filter(F.col("prev_documentid").isNotNull())
    return (held.groupBy(sale_year("date").alias("year"), F.col("prev_buyertype").alias("held_by"))
            .agg(F.count(F.lit(1)).alias("resales"),
                 F.avg("days_held").alias("avg_days_held"),
                 F.percentile_approx("days_held", F.lit(0.5), F.lit(accuracy)).alias("median_days_held"),
                 F.count_if(F.col("days_held") <= quick_days).alias("quick_resales")))
