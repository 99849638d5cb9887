"""Landlords behind many single-building companies: lots whose registrations share owners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio
from lotledger.operators.deeds import deeds_per_lot
from lotledger.operators.graph import connected_components, spread_join
from lotledger.operators.lots import stabilized_units
from lotledger.plans.after_sales import MAP_PERIOD_START
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.session import stored_table
from lotledger.sources.tables import PropertyTables

OWNER_TYPES = ("CorporateOwner", "IndividualOwner", "JointOwner", "HeadOfficer")


def _identity(*parts: str) -> Column:
    """One text for the columns ``parts``, whatever their case and blanks; NULL if one is NULL or blank."""
    plain = [F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")) for p in parts]
    # No part holds a line break any more, so it can separate them.
    return F.concat(F.lit("owner"), *(F.concat(F.lit("\n"), F.when(p != "", p)) for p in plain))


def owner_portfolios(t: PropertyTables) -> DataFrame:
    """Each registered lot with its portfolio: all lots linked by shared owners, directly or through a chain.

    Owners are the companies and the persons (name and business ZIP) that a lot's
    registrations name. Lots and owners are the nodes of one graph, with an edge for
    each naming, so a name on very many lots never pairs them. A portfolio is named
    after its smallest ``bbl``; unknown units count as 0.
    """
    registered = t.bldg_registrations.where("bbl IS NOT NULL").select("registrationid", "bbl")
    named = t.registration_contacts.where(F.col("type").isin(*OWNER_TYPES)).select("registrationid", F.explode(F.array(
        _identity("corporationname"), _identity("firstname", "lastname", "businesszip"))).alias("owner")).where("owner IS NOT NULL")
    node = F.concat(F.lit("lot\n"), "bbl")
    roots = connected_components(registered.join(named, "registrationid").select(node.alias("a"), F.col("owner").alias("b")))
    lots = (registered.select("bbl").distinct().withColumn("node", node).join(roots, "node", "left")
            .join(t.tax_lots.select("bbl", "unitsres"), "bbl", "left")
            .select("bbl", F.coalesce("root", "node").alias("root"), F.coalesce("unitsres", F.lit(0)).alias("unitsres")))
    totals = lots.groupBy("root").agg(F.min("bbl").alias("portfolio"), F.count(F.lit(1)).alias("lots"), F.sum("unitsres").alias("units"))
    return spread_join(lots, totals, ["root"]).select("bbl", "portfolio", "lots", "units")


def _owner_name() -> Column:
    """A contact's company as written or, without one, the person's names; NULL if all are blank."""
    def filled(c: str) -> Column:
        return F.when(F.trim(c) != "", F.col(c))

    person = F.concat_ws(" ", filled("firstname"), filled("lastname"))
    return F.coalesce(filled("corporationname"), F.when(person != "", person))


def evictions_by_portfolio(t: PropertyTables, first: dt.date = MAP_PERIOD_START, last: dt.date | None = None) -> DataFrame:
    """Every portfolio with the eviction cases filed on its lots from ``first`` to ``last`` (both included), and its rank.

    A portfolio bears the name of the owner that its registrations give most often.
    Portfolios with equally many filings share a rank. Ranks are counted over the
    different numbers of filings, of which there are at most about the root of twice all
    filings, so the portfolios themselves are never sorted in one task.
    """
    filed = t.eviction_filings.where(F.col("bbl").isNotNull() & (F.col("fileddate") >= F.lit(first)))
    if last is not None:
        filed = filed.where(F.col("fileddate") <= F.lit(last))
    lots = stored_table(owner_portfolios(t), "evictions_by_portfolio")
    per_lot = filed.groupBy("bbl").agg(F.count(F.lit(1)).alias("_filings"))
    found = stored_table(lots.join(per_lot, "bbl", "left").groupBy("portfolio").agg(
        F.max("lots").alias("lots"), F.max("units").alias("units"),
        F.coalesce(F.sum("_filings"), F.lit(0)).alias("filings"), F.count("_filings").alias("lots_with_filings")), "evictions_by_portfolio")
    more = Window.orderBy(F.desc("filings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (found.groupBy("filings").agg(F.count(F.lit(1)).alias("_n"))
             .select("filings", (F.coalesce(F.sum("_n").over(more), F.lit(0)) + 1).alias("rank")))
    owners = t.registration_contacts.where(F.col("type").isin(*OWNER_TYPES)).select("registrationid", _owner_name().alias("name")).where("name IS NOT NULL")
    names = (t.bldg_registrations.select("registrationid", "bbl").join(owners, "registrationid").join(lots.select("bbl", "portfolio"), "bbl")
             .groupBy("portfolio", "name").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("portfolio").agg(F.max_by("name", F.struct("_n", "name")).alias("name")))
    return (spread_join(found, ranks, ["filings"]).join(names, "portfolio", "left")
            .select("portfolio", "name", "lots", "units", "filings", "lots_with_filings",
                    ratio(F.col("filings") * 1000, "units").alias("filings_rate"), "rank"))


def building_profiles(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """One record per residential lot: its sales, corporate owners, portfolio, rent-stabilized units and eviction filings.

    Each table is reduced to a row per lot before it is joined. Lists without entries
    are empty; a lot without a registration has no portfolio.
    """
    lots = t.tax_lots.where(F.col("unitsres") >= min_units).select("bbl", "address", "zipcode", "unitsres")
    sales = deeds_per_lot(t, rules).groupBy("bbl").agg(
        F.sort_array(F.collect_list(F.struct("date", "documentid", "sellertype", "buyertype"))).alias("sales"))
    companies = t.registration_contacts.where("type = 'CorporateOwner' AND corporationname IS NOT NULL").select("registrationid", "corporationname")
    owners = (t.bldg_registrations.where("bbl IS NOT NULL").select("registrationid", "bbl").join(companies, "registrationid")
              .groupBy("bbl").agg(F.sort_array(F.collect_set("corporationname")).alias("corporate_owners")))
    stabilized = stabilized_units(t).groupBy("bbl").agg(F.sort_array(F.collect_list(F.struct("year", "units"))).alias("stabilized_units"))
    filed = t.eviction_filings.where("bbl IS NOT NULL").groupBy("bbl").agg(F.count(F.lit(1)).alias("filings"))
    portfolios = stored_table(owner_portfolios(t).select("bbl", "portfolio", F.col("lots").alias("portfolio_lots")), "building_profiles")
    for per_lot in (sales, owners, portfolios, stabilized, filed):
        lots = lots.join(per_lot, "bbl", "left")
    return lots.select(
        "bbl", "address", "zipcode", "unitsres", *(F.coalesce(c, F.array()).alias(c) for c in ("sales", "corporate_owners")),
        "portfolio", "portfolio_lots", F.coalesce("stabilized_units", F.array()).alias("stabilized_units"),
        F.coalesce("filings", F.lit(0)).alias("filings"))
