"""Hot keys: one document holding a third of all legal rows, one lot on a third of all deeds.

The tables are generated here (all names, ids and amounts are made up for
the test), written as Parquet, and each analysis is compared with its result worked
out document by document.  Broadcast joins are switched off and
adaptive execution is told to split any partition above a few kilobytes, so
the sort-merge joins run with their skewed partitions split, as they would
on a cluster when one key holds a large share of the rows.
"""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from lotledger import jobs
from lotledger.operators.joins import hot_keys, join_legals
from lotledger.sources.schemas import SCHEMAS
from tests.golden_case import _frame
from tests.plain_results import ANALYSES, PlainTables, check

NAMES = ["ANN LEE", "BO KIM", "ACME LLC", "OAK CORP", "ELM BANK", "FIRST ASSOC", "JO DOE TRUSTEE",
         "CY ROE", "DI FOX", "VINCENT ROE", "TRUSTEE REFEREE WILL AND TESTAMENT", None, "acme llc"]

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
}


def _tables(rng):
    lots = [f"B{i}" for i in range(300)]
    master, parties, legals = [], [], []
    for d in range(600):
        doc = f"D{d:04d}"
        for _ in range(rng.choice([1, 1, 2])):
            master.append({"documentid": doc, "doctype": rng.choice(["DEED"] * 5 + ["MTGE"]),
                           "docdate": dt.date(2002, 6, 1) + dt.timedelta(days=rng.randrange(6000)),
                           "docamount": Decimal(rng.choice([50, 100, 101, 250000, 900000])).quantize(Decimal("0.01"))})
        for role in (1, 2):
            for _ in range(rng.randrange(0, 3)):
                parties.append({"documentid": doc, "partytype": role, "name": rng.choice(NAMES)})
        # A third of the deeds carry the hot lot B0 besides their own lot.
        own = [rng.choice(lots)] + (["B0"] if d % 3 == 0 else [])
        legals += [{"documentid": doc, "bbl": b} for b in own]
    # The hot document: as many legal rows as all the others together, repeats included.
    master.append({"documentid": "HOT", "doctype": "DEED", "docdate": dt.date(2014, 5, 5),
                   "docamount": Decimal("5000000.00")})
    parties += [{"documentid": "HOT", "partytype": 1, "name": "ANN LEE"},
                {"documentid": "HOT", "partytype": 2, "name": "ACME LLC"},
                {"documentid": "HOT", "partytype": 2, "name": "BO KIM"}]
    legals += [{"documentid": "HOT", "bbl": lots[i % 250]} for i in range(len(legals))]
    tax = [{"bbl": b, "unitsres": rng.choice([None, 0, 1, 2, 3, 4, 6, 12]),
            "zipcode": rng.choice(["10468", "11238", " ", None]),
            "latitude": rng.choice([None, 40.7]), "longitude": -73.9} for b in lots]
    # Boroughs and construction years by position, era boundaries and unknown years included.
    for i, row in enumerate(tax):
        row["borough"] = ["MN", "BX", "BK", "QN", "SI"][i % 5]
        row["yearbuilt"] = [0, 1920, 1946, 1947, 1973, 1974, 2005, None][i % 8]
    v1 = [{"ucbbl": b, "uc2014": rng.choice([None, 3, 8])} for b in lots[:60]]
    v2 = [{"ucbbl": b, "uc2018": 5} for b in lots[40:80]] + [{"ucbbl": "B41", "uc2018": 7}]
    return {"deed_master": master, "deed_parties": parties, "deed_legals": legals, "tax_lots": tax,
            "rentstab_list": v1, "rentstab_list_v2": v2}


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    generated = _tables(random.Random(7))
    for name in SCHEMAS:
        _frame(spark, name, generated.get(name, [])).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def plain(spark, hot_folder):
    return PlainTables(spark, hot_folder)


@pytest.mark.parametrize("name", ANALYSES)
def test_hot_keys_match_plain_results(skewed, hot_folder, plain, name):
    check(name, getattr(jobs, name)(skewed, hot_folder), plain)


def test_hot_document_is_split_among_many_warm_ones(skewed):
    """One document on 90% of the rows is found, however many others there are."""
    rows = skewed.range(100_000).select(
        F.when(F.col("id") % 10 > 0, "HOT").otherwise(F.concat(F.lit("D"), F.col("id") % 3000)).alias("documentid"),
        F.col("id").cast("string").alias("bbl"))
    found = {r.documentid: r._parts for r in hot_keys(rows, "documentid", ["bbl"]).collect()}
    assert found["HOT"] > 800 and len(found) < 1000


def test_hot_document_rows_spread_over_salts(skewed, hot_folder):
    legals = skewed.read.parquet(os.path.join(hot_folder, "deed_legals.parquet")).select("documentid", "bbl")
    per_doc = legals.select("documentid").distinct().withColumn("one", F.lit(1))
    joined = join_legals(per_doc, legals)
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(
        map(tuple, per_doc.join(legals, "documentid").collect()), key=repr)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
