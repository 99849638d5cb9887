"""Gathering each lot's distinct keys before the lot join gives the distinct-then-join result."""

import random

from lotledger.operators.deeds import few_keys_per_lot


def test_matches_distinct_then_join(spark):
    rng = random.Random(3)
    # A busy lot "L0" on most rows, repeats, a lot missing from the lot table,
    # and NULL keys, which count as values of their own.
    rows = [(rng.choice(["L0", "L0", "L0", "L1", "L2", "GONE"]), rng.choice(["corp", "person", None]),
             rng.choice([2003, 2004, 2010, None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "bbl string, ptype string, year int")
    lots = spark.createDataFrame([("L0", 40, "10468"), ("L1", 3, None), ("L2", None, "11238")],
                                 "bbl string, unitsres int, zipcode string")
    got = few_keys_per_lot(df, ["ptype", "year"], lots)
    want = df.select("ptype", "year", "bbl").distinct().join(lots, "bbl")
    assert got.columns == want.columns == ["bbl", "ptype", "year", "unitsres", "zipcode"]
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert got.count() == got.distinct().count()


def test_units_in_year_takes_the_largest_count_of_that_year(spark):
    from lotledger.operators.lots import units_in_year
    entries = "array<struct<year:int,units:int>>"
    df = spark.createDataFrame(
        [(2015, [(2015, 4), (2016, 9), (2015, 7)]),  # the year listed twice: largest wins
         (2019, [(2015, 4), (2016, 9)]),             # no entry for the year
         (2018, [])],                                 # no entries at all
        f"year int, _units {entries}")
    assert [r.u for r in df.select(units_in_year().alias("u")).collect()] == [7, None, None]
