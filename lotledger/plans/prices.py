"""What buildings were sold for: the loans taken out on purchases, and an index of repeat sales."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio, sale_year
from lotledger.operators.deeds import lot_sale_history, qualifying_deeds
from lotledger.operators.filters import filter_doctype
from lotledger.operators.graph import spread_join
from lotledger.operators.joins import join_legals
from lotledger.operators.lots import lot_attributes
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.tables import PropertyTables

MORTGAGE = "MTGE"
#: Days after a purchase in which a mortgage counts as its financing.
FINANCING_DAYS = 90
#: The group that the price index compares all others with.
BASE_YEAR, BASE_TYPE = 2003, "person"


def deed_prices(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The price of each sale: the largest amount among the document's qualifying rows."""
    return qualifying_deeds(t, rules).groupBy("documentid").agg(F.max("docamount").alias("price"))


def purchase_financing(t: PropertyTables, days: int = FINANCING_DAYS, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Per year and buyer type: purchases, those with a mortgage soon after, and the sums of both.

    A mortgage belongs to the latest purchase of one of its lots up to ``days`` days
    before it (of equal dates the greatest ``documentid``). Purchases and mortgages
    of a lot are never paired: the latest purchase as of each day comes from a
    running maximum over one row per lot and calendar day, however busy the lot.
    """
    sold = lot_sale_history(t, rules, min_units)
    loans = (filter_doctype(t.deed_master, MORTGAGE).where("docamount > 0 AND docdate IS NOT NULL")
             .groupBy("documentid").agg(F.max("docdate").alias("day"), F.max("docamount").alias("loan")))
    lots = lot_attributes(t, min_units).select("bbl")
    # The loan's columns are constant per document, so whole rows are distinct per lot and loan.
    pledged = (join_legals(loans, t.deed_legals.select("documentid", "bbl").where("bbl IS NOT NULL"))
               .join(lots, "bbl").distinct())
    latest = F.max(F.struct(F.col("date"), F.col("documentid")))
    purchase_days = sold.groupBy("bbl", F.col("date").alias("day")).agg(latest.alias("_sale"))
    loan_days = pledged.select("bbl", "day").distinct()
    as_of = Window.partitionBy("bbl").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (purchase_days.unionByName(loan_days, allowMissingColumns=True).groupBy("bbl", "day").agg(F.max("_sale").alias("_sale"))
            .select("bbl", "day", F.max("_sale").over(as_of).alias("_sale"))
            .where(F.datediff("day", "_sale.date") <= days))
    financed = (spread_join(pledged, held, ["bbl", "day"]).groupBy("documentid").agg(F.max("_sale").alias("_sale"), F.max("loan").alias("loan"))
                .groupBy(F.col("_sale.documentid").alias("documentid")).agg(F.sum("loan").alias("loan")))
    purchases = sold.select("documentid", sale_year("date").alias("year"), "buyertype").distinct()
    agg = (purchases.join(deed_prices(t, rules), "documentid").join(financed, "documentid", "left").groupBy("year", "buyertype").agg(
        F.count(F.lit(1)).alias("purchases"), F.count("loan").alias("financed"),
        F.sum("price").cast("decimal(28,2)").alias("price_total"),
        F.coalesce(F.sum("loan"), F.lit(0)).cast("decimal(28,2)").alias("loan_total")))
    return agg.withColumn("loan_share", ratio("loan_total", "price_total"))


def single_lot_documents(t: PropertyTables) -> DataFrame:
    """Documents whose legal rows all name the same lot.

    The least and the greatest lot are compared, so a document with very many rows
    leaves each task as one.
    """
    lot = F.struct("borough", "block", "lot")
    return (t.deed_legals.groupBy("documentid").agg(F.min(lot).alias("_least"), F.max(lot).alias("_most"))
            .where("_least = _most").select("documentid"))


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Each of ``sales`` (bbl, date, documentid, ...) with the one before it on the lot, as ``before``; NULL for the first.

    Within a day the one before is found among the day's sales, and for a day's first sale
    in one summary row per lot and day, so no window holds all sales of a busy lot.
    """
    sale = F.struct(*["documentid", *(c for c in sales.columns if c not in ("bbl", "date", "documentid"))])
    sales = sales.repartition("bbl", "date")
    in_day = Window.partitionBy("bbl", "date").orderBy("documentid")
    by_day = Window.partitionBy("bbl").orderBy("date")
    days = sales.groupBy("bbl", "date").agg(F.max(sale).alias("_last"))
    earlier = days.select("bbl", "date", F.lag("_last").over(by_day).alias("_earlier"))
    rows = sales.withColumn("_same_day", F.lag(sale).over(in_day)).join(earlier, ["bbl", "date"])
    return rows.withColumn("before", F.coalesce("_same_day", "_earlier")).drop("_same_day", "_earlier")


def fitted_levels(steps: pd.DataFrame) -> dict[tuple[int, str], float]:
    """The level of every (year, buyer type) that pairs of sales link to the base group, by least squares.

    ``steps`` has a row for each two groups with pairs between them: the groups
    (from_year, from_type, year, buyertype), the number of pairs and the sum of their
    logarithmic price changes. The base group has level 0.
    """
    base = (BASE_YEAR, BASE_TYPE)
    ends = [((int(r.from_year), r.from_type), (int(r.year), r.buyertype), r.pairs, r.change) for r in steps.itertuples()]
    linked, grew = {base}, True
    while grew:
        more = {g for a, b, _, _ in ends if a in linked or b in linked for g in (a, b)}
        grew = not more <= linked
        linked |= more
    place = {g: i for i, g in enumerate(sorted(linked - {base}))}
    weights, changes = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, pairs, change in ends:
        if a == b or a not in linked:
            continue
        for own, other, sign in ((a, b, -1), (b, a, 1)):
            if own in place:
                weights[place[own], place[own]] += pairs
                changes[place[own]] += sign * change
                if other in place:
                    weights[place[own], place[other]] -= pairs
    levels = np.linalg.solve(weights, changes)
    return {base: 0.0} | {g: float(levels[i]) for g, i in place.items()}


def repeat_sale_price_index(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Per year and buyer type: sales of single lots, and their price level against persons' purchases in 2003.

    Only price changes between two sales of the same lot count (Bailey, Muth and
    Nourse, 1963). They are summed up per pair of groups, and only these sums, at most
    one for every two groups, are solved together. A group that no chain of
    repeat sales links to the base has no index.
    """
    sales = (lot_sale_history(t, rules, min_units).join(single_lot_documents(t), "documentid").join(deed_prices(t, rules), "documentid")
             .select("bbl", "date", "documentid", sale_year("date").alias("year"), "buyertype", F.ln(F.col("price").cast("double")).alias("_price")))
    groups = repeat_sale_pairs(sales).groupBy("year", "buyertype", F.col("before.year").alias("from_year"), F.col("before.buyertype").alias("from_type")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("_price") - F.col("before._price")).alias("change"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = pd.concat(batches, ignore_index=True)
        levels = fitted_levels(steps.dropna(subset=["from_year"]))
        sold = steps.groupby(["year", "buyertype"], as_index=False)["pairs"].sum().rename(columns={"pairs": "sales"})
        sold["price_index"] = [float(np.exp(levels[k])) if (k := (int(y), b)) in levels else None for y, b in zip(sold["year"], sold["buyertype"])]
        yield sold

    # One row for every two groups at most, so a single task takes them.
    return groups.coalesce(1).mapInPandas(solve, "year int, buyertype string, sales long, price_index double")
