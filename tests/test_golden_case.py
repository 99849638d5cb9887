"""Every analysis on the hand-made fifteen-document case, with results worked out by hand."""

import datetime as dt

import pytest

from lotledger.operators import deeds, registrations
from lotledger.plans import buyers, reports, transitions
from lotledger.rules import INTENDED_RULES
from tests.golden_case import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_corporate_unit_share(t):
    r = registrations.corporate_unit_share(t).collect()[0]
    assert (r.total_registered_units, r.corp_owned_units) == (14, 3)
    assert r.percent_corp == pytest.approx(3 / 14)


def test_sales_by_buyer_type(t):
    expected = [
        ("corp", 2003, 1, 0, 0, 0, 0, 1, 0, 1, 1, 0),
        ("corp", 2014, 3, 3, 3, 2, 0, 3, 3, 0, 0, 2),
        ("person", 2014, 2, 2, 2, 1, 0, 2, 2, 0, 0, 1),
        ("corp", 2015, 2, 2, 1, 1, 1, 1, 0, 1, 0, 1),
        ("corp", 2016, 1, 1, 1, 1, 0, 1, 1, 0, 0, 1),
        ("person", 2016, 1, 1, 1, 0, 0, 1, 1, 0, 0, 0),
        ("corp", 2017, 1, 1, 1, 0, 0, 1, 1, 0, 0, 0),
        ("person", 2017, 1, 1, 1, 1, 1, 0, 0, 0, 0, 1),
        ("person", 2018, 1, 1, 1, 1, 1, 0, 0, 0, 0, 1),
    ]
    assert rows(buyers.sales_by_buyer_type(t)) == sorted(expected)


def test_sales_by_transition(t):
    expected = [
        ("person", "corp", 2003, 1, 0, 0, 0, 0, 1, 0, 1, 1, 0),
        ("person", "corp", 2014, 3, 3, 3, 2, 0, 3, 3, 0, 0, 2),
        ("corp", "person", 2014, 1, 1, 1, 0, 0, 1, 1, 0, 0, 0),
        ("person", "corp", 2015, 1, 1, 0, 0, 0, 1, 0, 1, 0, 0),
        ("person", "corp", 2016, 1, 1, 1, 1, 0, 1, 1, 0, 0, 1),
        ("person", "corp", 2017, 1, 1, 1, 0, 0, 1, 1, 0, 0, 0),
        ("corp", "person", 2018, 1, 1, 1, 1, 1, 0, 0, 0, 0, 1),
    ]
    assert rows(transitions.sales_by_transition(t)) == sorted(expected)


def test_sales_by_neighborhood(t):
    expected = [
        ("corp", "prospect", 2003, 1, 0, 0, 1),
        ("corp", "fordham", 2014, 2, 1, 2, 0),
        ("person", "fordham", 2014, 2, 1, 2, 0),
        ("corp", "prospect", 2015, 1, 0, 0, 1),
        ("corp", "fordham", 2016, 1, 1, 1, 0),
        ("person", "fordham", 2016, 1, 0, 1, 0),
        ("corp", "fordham", 2017, 1, 0, 1, 0),
    ]
    assert rows(buyers.sales_by_neighborhood(t)) == sorted(expected)


def test_sales_by_zip_and_predominant_label(t, spark):
    z = buyers.sales_by_zip(t)
    assert rows(z) == sorted([
        (2, 2, 2014, "10468"), (1, 1, 2015, "10001"), (1, 2, 2016, "10468"),
        (1, 1, 2017, "10468"), (0, 1, 2017, "10001"), (0, 1, 2018, "10001"),
    ])
    shapes = spark.createDataFrame(
        [(1, "10468", [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0},
                         {"x": 0.0, "y": 0.0}]]]),
         (2, "10001", [[[{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0},
                         {"x": 0.0, "y": 0.0}]]])],
        "feature_id int, zipcode string, geometry array<array<array<struct<x:double,y:double>>>>")
    p = reports.predominant_buyer_by_zip(z, shapes)
    labels = sorted((r.year, r.zipcode, r.predom) for r in p.collect())
    assert labels == sorted([(2014, "10468", "corp"), (2015, "10001", "corp"), (2016, "10468", "person"),
                             (2017, "10468", "corp"), (2017, "10001", "person"),
                             (2018, "10001", "person")])


def test_person_to_corp_by_zip_and_conversion_rate(t):
    p2c = transitions.person_to_corp_by_zip(t)
    assert rows(p2c.fillna("NULL", ["zipcode"])) == sorted([
        (2014, "10468", 2, 4), (2014, "NULL", 1, None), (2015, "10001", 1, 1),
        (2016, "10468", 0, 4), (2017, "10468", 1, 4), (2018, "10001", 0, 1),
    ])
    d5 = {r.zipcode: r for r in reports.zip_conversion_rate(p2c).collect()}
    assert (d5["10468"].person_to_corp_sales, d5["10468"].res_bldgs, d5["10468"].pct_corp) == (3, 4, 0.75)
    assert (d5["10001"].person_to_corp_sales, d5["10001"].res_bldgs, d5["10001"].pct_corp) == (1, 1, 1.0)
    assert (d5[None].person_to_corp_sales, d5[None].res_bldgs, d5[None].pct_corp) == (1, None, None)


def test_sale_points(t):
    pts = buyers.sale_points(t).collect()
    assert len(pts) == 13
    assert sum(r.ptype == "corp" for r in pts) == 7


def test_transition_points(t):
    got = sorted((r.sellertype, r.buyertype, r.date.date(), r.bbl)
                 for r in transitions.transition_points(t).collect())
    d = dt.date
    assert got == sorted([
        ("person", "corp", d(2014, 3, 1), "L3"), ("person", "corp", d(2014, 3, 1), "L4"),
        ("corp", "person", d(2014, 6, 1), "L3"), ("person", "corp", d(2016, 1, 15), "L4"),
        ("person", "corp", d(2017, 9, 1), "L3"), ("corp", "person", d(2018, 1, 2), "L5"),
    ])


def test_combined_deeds_repeats_and_missing_side(t):
    c = {r.documentid: r for r in deeds.combined_deeds(t).collect()}
    # d02: two buyers and one seller, two lots: each lot once per party.
    assert c["d02"].bbls == ["L3"] * 3 + ["L4"] * 3
    assert c["d02"].seller == "ANN LEE, ANN LEE"
    assert c["d02"].buyer == "ACME LLC, ACME LLC, BO KIM, BO KIM"
    assert c["d06"].seller is None
    # d15: two master rows, the latest date wins, names repeat per master row.
    assert c["d15"].date == dt.date(2018, 1, 2)
    assert c["d15"].buyer == "BO KIM, BO KIM"
    assert "d13" not in c and "d14" not in c


def test_intended_mode_drops_fiduciaries(t):
    lit = {(r.ptype, r.year): r for r in buyers.sales_by_buyer_type(t).collect()}
    intended = {(r.ptype, r.year): r for r in buyers.sales_by_buyer_type(t, INTENDED_RULES).collect()}
    # JO DOE TRUSTEE is a corp buyer in 2017 only under the literal reading.
    assert ("corp", 2017) in lit and ("corp", 2017) not in intended
    sides = {r.documentid: r for r in deeds.deed_sides(t, INTENDED_RULES).collect()}
    assert "d08" not in sides  # every party of d08 is a fiduciary


def test_deed_lot_rows_and_history(t):
    r = deeds.deed_lot_rows(t)
    assert r.filter("documentid = 'd02'").count() == 6
    h = rows(deeds.lot_sale_history(t).filter("bbl = 'L3'").select("documentid", "sellertype", "buyertype"))
    assert h == [("d02", "person", "corp"), ("d03", "corp", "person"), ("d07", "person", "person"),
                 ("d08", "person", "corp")]
