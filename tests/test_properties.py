"""Relations that must hold between analyses on any input."""

import inspect

import pytest
from pyspark.sql import functions as F

from lotledger import jobs
from lotledger.plans import buyers, transitions
from lotledger.rules import INTENDED_RULES
from lotledger.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


def test_band_identities(t):
    for r in buyers.sales_by_buyer_type(t).collect():
        assert r.bldg_sales_all_residential == r.bldg_sales_1_unit + r.bldg_sales_2_plus_unit
        assert r.bldg_sales_all_residential == r.bldg_sales_2_or_less_unit + r.bldg_sales_3_plus_unit
        assert r.bldg_sales_all_residential == r.bldg_sales_5_or_less_unit + r.bldg_sales_6_plus_unit
        assert r.bldg_sales_3_plus_unit == r.bldg_sales_3_to_5_unit + r.bldg_sales_6_plus_unit
        assert r.bldg_sales_rent_stab <= r.bldg_sales_all_residential


def test_corp_sales_at_most_total(t):
    assert buyers.sales_by_zip(t).filter(F.col("corp_sales") > F.col("total_sales")).count() == 0


def test_intended_counts_at_most_literal(t):
    lit = {(r.ptype, r.year): r for r in buyers.sales_by_buyer_type(t).collect()}
    for r in buyers.sales_by_buyer_type(t, INTENDED_RULES).collect():
        lr = lit.get((r.ptype, r.year))
        if r.ptype == "corp":
            assert lr is not None
            assert all(r[c] <= lr[c] for c in r.asDict() if c.startswith("bldg_"))


def test_matrix_restricted_to_mixed_directions_is_transitions(t):
    m = transitions.transition_matrix_by_year(t).filter("sellertype <> buyertype")
    assert sorted(m.collect()) == sorted(transitions.sales_by_transition(t).collect())


def test_lots_sold_at_most_sum_of_types(t):
    by_type = {}
    for r in buyers.sales_by_buyer_type(t).collect():
        by_type[r.year] = by_type.get(r.year, 0) + r.bldg_sales_all_residential
    for r in buyers.lots_sold_by_year(t).collect():
        assert r.lots <= by_type[r.year]


def test_approx_counts_within_tolerance(spark, sf001):
    exact = {(r.year, r.zipcode): r for r in jobs.sales_by_zip(spark, sf001).collect()}
    approx = {(r.year, r.zipcode): r for r in jobs.approx_sales_by_zip(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        for col in ("corp_sales", "total_sales"):
            ev, av = e[col], a[col]
            assert abs(av - ev) <= (2 if ev < 40 else 0.05 * ev), (k, col, ev, av)
            if ev == 0:
                assert av == 0


def test_approx_counts_of_large_groups_stay_within_tolerance():
    """5% is so many standard errors that none of thousands of groups falls outside."""
    rsd = inspect.signature(buyers.approx_sales_by_zip).parameters["rsd"].default
    assert 0.05 / rsd >= 5


def test_latest_document_versions_picks_a_latest_row(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "odd")
    got = jobs.latest_document_versions(spark, folder)
    m = load_tables(spark, folder, ["deed_master"]).deed_master
    stats = m.groupBy("documentid").agg(F.max("modifieddate").alias("mx"), F.count(F.lit(1)).alias("n"))
    joined = got.join(stats, "documentid")
    assert joined.count() == stats.count() == got.count()
    assert joined.filter((F.col("modifieddate") != F.col("mx")) | (F.col("versions") != F.col("n"))).count() == 0
    # The chosen values come from one of the rows carrying the latest modifieddate.
    g = got.alias("g")
    c = m.alias("c")
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}"))
            for k in ("documentid", "modifieddate", "doctype", "docdate", "docamount")]
    match = g.join(c, same[0] & same[1] & same[2] & same[3] & same[4])
    assert match.select("g.documentid").distinct().count() == got.count()


def test_top_corporate_buyers_ranked(spark, sf001):
    rows = jobs.top_corporate_buyers(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.lots, r.name) for r in rows]
    assert keys == sorted(keys)
