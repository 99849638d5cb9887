"""The chance that a corporation buys a building in the coming year, learned from all earlier years.

Every building is looked at once for each past year: what was known when the year
began, and whether a corporation then bought it. All facts take few values, so the
buildings are counted per combination of facts where they lie, and a logistic
regression learns from those counts, whose number does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio
from lotledger.operators.deeds import buyer_doc_years, buyer_lot_years
from lotledger.rules import BUILDING_ERAS, DEFAULT_RULES, Rules
from lotledger.session import checkpoint_table
from lotledger.sources.tables import PropertyTables

TARGET_YEAR = 2023
BOROUGHS = ("MN", "BX", "BK", "QN", "SI")


def _level(value: Column, starts) -> Column:
    """How many of ``starts`` the value reaches; 0 for NULL."""
    return sum((F.coalesce(value >= s, F.lit(False)).cast("int") for s in starts), F.lit(0))


def _facts() -> dict[str, tuple[Column, int]]:
    """What is known of a building when ``year`` begins: each fact's value, from 0, and its greatest value."""
    past = F.filter("_bought", lambda s: s["year"] < F.col("year"))

    def times(kind: str) -> Column:
        return F.size(F.filter(past, lambda s: s["ptype"] == kind))

    since = F.col("year") - F.array_max(F.transform(past, lambda s: s["year"]))
    return {
        "size": (_level(F.col("unitsres"), (6, 10, 20, 50)), 4),
        "era": (_level(F.col("yearbuilt"), (1, *(start for start, _ in BUILDING_ERAS))), 3),
        "borough": (F.coalesce(F.array_position(F.array(*map(F.lit, BOROUGHS)), F.col("borough")), F.lit(0)).cast("int"), 5),
        "by_corp": (_level(times("corp"), (1, 2, 3)), 3),
        "by_person": (_level(times("person"), (1, 2)), 2),
        "since": (_level(since, (1, 2, 4, 9)), 4),
    }


def building_years(t: PropertyTables, target_year: int = TARGET_YEAR, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Each building in each year up to ``target_year``: bbl, year, the facts known before it, and ``bought`` in it by a corporation."""
    lots = t.tax_lots.where(F.col("unitsres") >= min_units).select("bbl", "unitsres", "yearbuilt", "borough")
    years = buyer_doc_years(t, rules).where(F.col("year") <= target_year)
    sales = (buyer_lot_years(t, lots.select("bbl"), rules, years).groupBy("bbl")
             .agg(F.collect_list(F.struct("year", "ptype")).alias("_bought")))
    rows = lots.join(sales, "bbl", "left").withColumn("_bought", F.coalesce("_bought", F.array())).withColumn(
        "year", F.explode(F.sequence(F.lit(rules.since.year), F.lit(target_year))))
    bought = F.exists("_bought", lambda s: (s["year"] == F.col("year")) & (s["ptype"] == "corp"))
    return rows.select("bbl", "year", *(value.alias(name) for name, (value, _) in _facts().items()), bought.alias("bought"))


def _shift(scores: list[tuple[float, int]], share: float) -> float:
    """What to add to the scores (score, buildings) so that the mean chance is ``share``, which lies between 0 and 1."""
    total = sum(n for _, n in scores)
    low, high = -60.0, 60.0
    for _ in range(80):
        middle = (low + high) / 2
        mean = sum(n / (1 + math.exp(-(s + middle))) for s, n in scores) / total
        low, high = (middle, high) if mean < share else (low, middle)
    return low


def corporate_purchase_risk(t: PropertyTables, target_year: int = TARGET_YEAR, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Every building of ``min_units`` or more: bbl, the risk that a corporation buys it in ``target_year``, and whether one did.

    Only purchases of earlier years are learned from. The mean risk is the mean yearly
    share of buildings bought in those years. Without any purchase to learn from, the risk is 0.
    """
    rows = building_years(t, target_year, rules, min_units)
    facts = _facts()
    now = F.col("year") == target_year
    # At most one row for each combination of facts, and that twice.
    counts = checkpoint_table(rows.groupBy(*facts, now.alias("now")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("bought")).coalesce(1))
    past = counts.where("NOT now")
    total, bought = past.agg(F.sum("n"), F.sum("bought")).first()
    scored = rows.where(now)
    if not bought or bought == total:
        return scored.select("bbl", F.lit(1.0 if bought else 0.0).alias("risk"), "bought")

    flags = [(F.col(name) == value).cast("double") for name, (_, most) in facts.items() for value in range(1, most + 1)]
    label = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("bought").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("bought")).alias("weight"))))
    examples = past.select(array_to_vector(F.array(*flags)).alias("features"), label.alias("_l")).select(
        "features", "_l.label", F.col("_l.weight").cast("double").alias("weight")).where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(examples)
    score = sum((flag * float(w) for flag, w in zip(flags, model.coefficients)), F.lit(float(model.intercept)))
    shift = _shift([(r.score, r.n) for r in counts.where("now").select(score.alias("score"), "n").collect()], bought / total)
    return scored.select("bbl", (1 / (1 + F.exp(-(score + shift)))).alias("risk"), "bought")


def ranking_quality(risks: DataFrame) -> DataFrame:
    """How well ``risk`` ranks the buildings that were bought: one row with buildings, bought and auc.

    ``auc`` is the chance that a building that was bought has a higher risk than one that was not,
    ties counting half: 0.5 says nothing, 1 is a perfect order. NULL if all or none were bought.
    Buildings are counted per risk first, which takes one value per combination of facts.
    """
    below = Window.orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)
    counts = risks.groupBy("risk").agg(F.count_if("bought").alias("yes"), F.count_if(~F.col("bought")).alias("no"))
    won = F.col("yes") * (F.coalesce(F.sum("no").over(below), F.lit(0)) + F.col("no") / 2)
    sums = counts.select("yes", "no", won.alias("won")).agg(
        F.coalesce(F.sum("yes"), F.lit(0)).alias("bought"), F.coalesce(F.sum("no"), F.lit(0)).alias("_not"), F.sum("won").alias("_won"))
    return sums.select((F.col("bought") + F.col("_not")).alias("buildings"), "bought", ratio("_won", F.col("bought") * F.col("_not")).alias("auc"))
