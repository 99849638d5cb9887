"""What follows a sale: who holds the lots, evictions on them, and their regulated units.

All analyses start from the deeds on each residential lot. A busy lot (a large
co-op) has thousands of deeds, so each step first reduces them to at most a row per
calendar day or year, where the rows lie, before anything is gathered by lot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio, sale_year
from lotledger.operators.deeds import deeds_per_lot, few_keys_per_lot
from lotledger.operators.lots import lot_attributes, stabilized_units_by_lot, units_in_year
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.tables import PropertyTables

#: Days compared on either side of a purchase.
SPAN_DAYS = 730
#: First day of the eviction map's period.
MAP_PERIOD_START = dt.date(2020, 3, 23)
#: Sale years whose stabilized units the lists cover both then and three years later.
FOLLOWED_YEARS = (2007, 2019)
YEARS_LATER = 3


def corporate_held_stock_by_year(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Per year end: lots and units with a known holder, and those that corporations hold.

    The holder is the buyer type of the lot's latest deed so far (of equal dates the
    greatest ``documentid``). Every year from the first deed to the last has a row.
    Only changes are counted, a lot's first deed and each change of holder type, and
    summed up over the years, so no lot is repeated for years without deeds.
    """
    lots = lot_attributes(t, min_units).select("bbl", "unitsres")
    year_ends = (deeds_per_lot(t, rules).groupBy("bbl", sale_year("date").alias("year"))
                 .agg(F.max(F.struct("date", "documentid", "buyertype")).alias("_last"))
                 .join(lots, "bbl"))
    corp = (F.col("_last.buyertype") == "corp").cast("long")
    before = F.lag(corp).over(Window.partitionBy("bbl").orderBy("year"))
    changes = year_ends.select("year", F.col("unitsres").cast("long").alias("_units"),
                               before.isNull().cast("long").alias("_new"), (corp - F.coalesce(before, F.lit(0))).alias("_corp"))
    per_year = changes.groupBy("year").agg(
        F.sum("_new").alias("lots"), F.sum(F.col("_new") * F.col("_units")).alias("units"),
        F.sum("_corp").alias("corp_lots"), F.sum(F.col("_corp") * F.col("_units")).alias("corp_units"))
    # One row per year from here on.
    years = per_year.agg(F.min("year").alias("_from"), F.max("year").alias("_to")).where("_from IS NOT NULL").select(
        F.explode(F.sequence("_from", "_to")).alias("year"))
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).alias(c) for c in ("lots", "units", "corp_lots", "corp_units")]
    return (years.join(per_year, "year", "left").select("year", *sums)
            .withColumn("corp_unit_share", ratio("corp_units", "units")))


def evictions_after_purchase(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Per year and buyer type: eviction filings on lots in the two years before and after a purchase.

    Only purchases whose whole span lies within the dates of ``eviction_filings``
    count. A filing counts for every purchase whose span holds it. Filings in a span
    are the difference of two running totals, so purchases and filings of a lot are
    never paired: each purchase asks for its lot's total on three days.
    """
    filed = t.eviction_filings.where("fileddate IS NOT NULL")
    first, last = (filed.agg(f("fileddate")).scalar() for f in (F.min, F.max))
    lots = lot_attributes(t, min_units).select("bbl", F.col("unitsres").cast("long").alias("_units"))
    bought = (deeds_per_lot(t, rules)
              .where((F.date_sub("date", SPAN_DAYS) >= first) & (F.date_add("date", SPAN_DAYS - 1) <= last))
              .groupBy("bbl", "date", "buyertype").agg(F.count(F.lit(1)).alias("_n")).join(lots, "bbl"))

    def ask(day, before, after, counted):
        n = F.col("_n")
        return F.struct(day.alias("day"), (n * before).alias("before"), (n * after).alias("after"),
                        (n * counted).alias("purchases"), (n * counted * F.col("_units")).alias("units"))

    asked = bought.select("bbl", sale_year("date").alias("year"), "buyertype", F.explode(F.array(
        ask(F.date_sub("date", SPAN_DAYS + 1), -1, 0, 0),
        ask(F.date_sub("date", 1), 1, -1, 1),
        ask(F.date_add("date", SPAN_DAYS - 1), 0, 1, 0))).alias("_a")).select("bbl", "year", "buyertype", "_a.*")
    daily = (filed.where("bbl IS NOT NULL").groupBy("bbl", F.col("fileddate").alias("day"))
             .agg(F.count(F.lit(1)).alias("_filings")))
    until = Window.partitionBy("bbl").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (asked.unionByName(daily, allowMissingColumns=True)
            .withColumn("_total", F.coalesce(F.sum("_filings").over(until), F.lit(0))).where("buyertype IS NOT NULL"))
    agg = rows.groupBy("year", "buyertype").agg(
        F.sum("purchases").alias("purchases"), F.sum("units").alias("units"),
        F.sum(F.col("before") * F.col("_total")).alias("filings_before"),
        F.sum(F.col("after") * F.col("_total")).alias("filings_after"))
    return agg.select("*", ratio(F.col("filings_before") * 1000, "units").alias("rate_before"),
                      ratio(F.col("filings_after") * 1000, "units").alias("rate_after"))


def eviction_filing_rates_by_zip(t: PropertyTables, first: dt.date = MAP_PERIOD_START, last: dt.date | None = None,
                                 min_units: int = 2) -> DataFrame:
    """Per exact ZIP: eviction filings from ``first`` to ``last`` (both included) per 1,000 units.

    Columns are those of ``zip_eviction_rates``, whose place the result can take.
    Filings are counted per lot before they are joined to the buildings.
    """
    filed = t.eviction_filings.where(F.col("bbl").isNotNull() & (F.col("fileddate") >= F.lit(first)))
    if last is not None:
        filed = filed.where(F.col("fileddate") <= F.lit(last))
    buildings = lot_attributes(t, min_units).where("zipcode IS NOT NULL").select("bbl", "zipcode", "unitsres")
    per_lot = filed.groupBy("bbl").agg(F.count(F.lit(1)).alias("_filings"))
    agg = buildings.join(per_lot, "bbl", "left").groupBy("zipcode").agg(
        F.coalesce(F.sum("_filings"), F.lit(0)).alias("filings_2plus"), F.sum("unitsres").alias("units_2plus"))
    return agg.withColumn("filingsrate_2plus", ratio(F.col("filings_2plus") * 1000, "units_2plus"))


def stabilized_units_after_purchase(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Per sale year and buyer type: rent-stabilized units of the lots bought, then and three years later.

    A lot counts once per year and buyer type if it had stabilized units in that
    year; both sums take only lots whose later count is known.
    """
    first, last = FOLLOWED_YEARS
    deeds = (deeds_per_lot(t, rules).select("bbl", "buyertype", sale_year("date").alias("year"))
             .where(F.col("year").between(first, last)))
    bought = few_keys_per_lot(deeds, ["buyertype", "year"], lot_attributes(t, min_units).select("bbl"))
    counts = (bought.join(stabilized_units_by_lot(t), "bbl").withColumn("_later_year", F.col("year") + YEARS_LATER)
              .select("year", "buyertype", units_in_year().alias("_then"), units_in_year(year="_later_year").alias("_later"))
              .where("_then > 0"))
    followed = F.col("_later").isNotNull()
    agg = counts.groupBy("year", "buyertype").agg(
        F.count(F.lit(1)).alias("lots"), F.count_if(followed).alias("lots_followed"),
        F.sum(F.when(followed, F.col("_then")).otherwise(0)).alias("units_at_sale"),
        F.sum(F.coalesce("_later", F.lit(0))).alias("units_later"))
    return agg.withColumn("share_lost", 1 - ratio("units_later", "units_at_sale"))
