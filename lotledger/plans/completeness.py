"""How many sales of recent quarters are still to be recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio
from lotledger.operators.deeds import few_keys_per_lot, qualifying_buyers, sale_rows
from lotledger.operators.joins import join_legals
from lotledger.operators.lots import lot_attributes
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.tables import PropertyTables


def quarter_number(day) -> Column:
    """Quarters since the year 0, so that differences count quarters."""
    return F.year(day) * 4 + F.quarter(day) - 1


def recording_delays(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Lots per buyer type, quarter of sale and quarters until it was recorded: ptype, q, delay, lots.

    Only sales and recordings before the quarter of the latest recording count, since
    that quarter is not over. ``cut`` is its number.
    """
    cut = t.deed_master.agg(quarter_number(F.max("recordedfiled"))).scalar()
    buyers = qualifying_buyers(t, rules).groupBy("documentid").agg(F.collect_set("ptype").alias("_types"))
    dates = (sale_rows(t, rules).select("documentid", quarter_number("docdate").alias("q"), quarter_number("recordedfiled").alias("r"))
             .where((F.col("q") < cut) & (F.col("r") < cut))
             .groupBy("documentid").agg(F.collect_set(F.struct("q", "r")).alias("_dates")))
    documents = (buyers.join(dates, "documentid").select("documentid", F.explode("_types").alias("ptype"), "_dates")
                 .select("documentid", "ptype", F.inline("_dates")))
    rows = join_legals(documents, t.deed_legals.select("documentid", "bbl").where("bbl IS NOT NULL"))
    sold = few_keys_per_lot(rows, ["ptype", "q", "r"], lot_attributes(t, min_units).select("bbl"))
    first = sold.groupBy("bbl", "ptype", "q").agg(F.min("r").alias("r"))
    return (first.groupBy("ptype", "q", F.greatest(F.col("r") - F.col("q"), F.lit(0)).alias("delay"))
            .agg(F.count(F.lit(1)).alias("lots")).withColumn("cut", cut))


def recent_sales_completeness(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Per buyer type and quarter: lots known to be sold, lots expected once all is recorded, and the share known.

    The chain-ladder method of insurers: how much the known sales of a quarter grow
    from one delay to the next is learned from all quarters old enough to show it,
    and the growth still to come is multiplied up. Past the first counts there is a row
    per buyer type, quarter and delay only.
    """
    counts = recording_delays(t, rules, min_units)
    by_delay = F.map_from_entries(F.collect_list(F.struct("delay", "lots")))
    quarters = counts.groupBy("ptype", "q").agg(by_delay.alias("_lots"), (F.max("cut") - 1 - F.col("q")).alias("_known"))
    until = Window.partitionBy("ptype", "q").orderBy("delay")
    known = (quarters.select("*", F.explode(F.sequence(F.lit(0), "_known")).alias("delay"))
             .withColumn("c", F.sum(F.coalesce(F.try_element_at("_lots", F.col("delay")), F.lit(0))).over(until))
             .select("ptype", "q", "delay", "_known", "c", F.lead("c").over(until).alias("_next")))
    growth = (known.where("_next IS NOT NULL").groupBy("ptype", "delay")
              .agg(F.coalesce(ratio(F.sum("_next"), F.sum("c")), F.lit(1.0)).alias("f")))
    onwards = Window.partitionBy("ptype").orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = growth.select("ptype", "delay", F.product("f").over(onwards).alias("_growth"))
    rows = known.where("delay = _known AND c > 0").join(to_come, ["ptype", "delay"], "left")
    expected = F.col("c") * F.coalesce("_growth", F.lit(1.0))
    return rows.select("ptype", F.make_date(F.floor(F.col("q") / 4).cast("int"), F.col("q") % 4 * 3 + 1, F.lit(1)).alias("quarter"),
                       F.col("c").alias("known_sales"), expected.alias("expected_sales"), ratio("c", expected).alias("completeness"))
