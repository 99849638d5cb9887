"""Holding periods per lot and rent-stabilized units bought, on hand-made rows.

All names, ids and counts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from lotledger import jobs
from lotledger.operators import deeds
from lotledger.operators.lots import stabilized_units
from lotledger.plans import buyers, transitions
from tests.golden_case import _frame, golden_tables

D = dt.date


def _with(t, **tables):
    return t.__class__(**{**{f: getattr(t, f) for f in t.__dataclass_fields__}, **tables})


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def busy_lot(spark, golden):
    """One lot with three deeds on one day, then two later deeds; one lot with one deed."""
    docs = [("h3", D(2014, 1, 1), "ANN LEE", "ACME LLC"), ("h1", D(2014, 1, 1), "BO KIM", "CY ROE"),
            ("h2", D(2014, 1, 1), "CY ROE", "OAK CORP"), ("h4", D(2014, 3, 1), "OAK CORP", "DI FOX"),
            ("h5", D(2015, 1, 1), "DI FOX", "ELM BANK")]
    master = [{"documentid": d, "doctype": "DEED", "docdate": day, "docamount": Decimal("1000.00")}
              for d, day, _, _ in docs]
    master.append({"documentid": "s1", "doctype": "DEED", "docdate": D(2016, 5, 5),
                   "docamount": Decimal("1000.00")})
    parties = [{"documentid": d, "partytype": r, "name": n}
               for d, _, s, b in docs for r, n in ((1, s), (2, b))]
    parties.append({"documentid": "s1", "partytype": 2, "name": "GUS HO"})
    legals = [{"documentid": d, "bbl": "H1"} for d, _, _, _ in docs]
    legals += [{"documentid": "h4", "bbl": "H1"}, {"documentid": "s1", "bbl": "H2"}]
    lots = [{"bbl": "H1", "unitsres": 4}, {"bbl": "H2", "unitsres": 1}]
    return _with(golden,
                 deed_master=_frame(spark, "deed_master", master),
                 deed_parties=_frame(spark, "deed_parties", parties),
                 deed_legals=_frame(spark, "deed_legals", legals),
                 tax_lots=_frame(spark, "tax_lots", lots))


def test_owner_tenure_orders_deeds_within_a_day(busy_lot):
    got = sorted(tuple(r) for r in transitions.owner_tenure_by_lot(busy_lot).select(
        "bbl", "documentid", "prev_documentid", "prev_buyertype", "days_held").collect())
    assert got == [
        ("H1", "h1", None, None, None),
        ("H1", "h2", "h1", "person", 0),
        ("H1", "h3", "h2", "corp", 0),
        ("H1", "h4", "h3", "corp", 59),
        ("H1", "h5", "h4", "person", 306),
        ("H2", "s1", None, None, None),
    ]


def test_owner_tenure_matches_a_per_lot_sort(golden):
    history = [r.asDict() for r in deeds.lot_sale_history(golden).collect()]
    expected = []
    for bbl in {h["bbl"] for h in history}:
        seq = sorted((h for h in history if h["bbl"] == bbl), key=lambda h: (h["date"], h["documentid"]))
        prev = None
        for h in seq:
            expected.append((bbl, h["documentid"], h["date"], prev and prev["documentid"],
                             prev and prev["date"], prev and prev["buyertype"],
                             prev and (h["date"] - prev["date"]).days))
            prev = h
    got = transitions.owner_tenure_by_lot(golden).select(
        "bbl", "documentid", "date", "prev_documentid", "prev_date", "prev_buyertype", "days_held")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def counted_lists(spark, golden):
    v1 = [{"ucbbl": "L4", "uc2014": 5, "uc2016": 4}, {"ucbbl": "L5", "uc2015": 6, "uc2017": 2}]
    # L5 is listed twice on the second list with different counts; the larger one counts.
    v2 = [{"ucbbl": "L5", "uc2018": 3}, {"ucbbl": "L5", "uc2018": 1}, {"ucbbl": "L7"},
          {"ucbbl": None, "uc2019": 9}]
    return _with(golden, rentstab_list=_frame(spark, "rentstab_list", v1),
                 rentstab_list_v2=_frame(spark, "rentstab_list_v2", v2))


def test_stabilized_units_long_rows(counted_lists):
    got = sorted(tuple(r) for r in stabilized_units(counted_lists).collect())
    assert got == [("L4", 2014, 5), ("L4", 2016, 4), ("L5", 2015, 6), ("L5", 2017, 2), ("L5", 2018, 3)]


def test_stabilized_units_bought_by_corp(counted_lists):
    got = sorted(tuple(r) for r in buyers.stabilized_units_bought_by_corp(counted_lists).collect())
    assert got == [
        (2014, 1, 5, 1, 5, 1.0),
        (2015, 1, 6, 1, 6, 1.0),
        (2016, 1, 4, 1, 4, 1.0),
        (2017, 1, 2, 0, 0, 0.0),
        (2018, 1, 3, 0, 0, 0.0),
    ]


def test_holding_period_by_owner_type_on_sf001(spark, sf001):
    tenure = [r for r in jobs.owner_tenure_by_lot(spark, sf001).collect() if r.prev_documentid is not None]
    groups = {}
    for r in tenure:
        groups.setdefault((r.date.year, r.prev_buyertype), []).append(r.days_held)
    got = {(r.year, r.held_by): r for r in jobs.holding_period_by_owner_type(spark, sf001).collect()}
    assert set(got) == set(groups) and groups
    for k, days in groups.items():
        r = got[k]
        assert r.resales == len(days)
        assert r.avg_days_held == pytest.approx(sum(days) / len(days))
        assert r.quick_resales == sum(d <= 730 for d in days)
        ordered = sorted(days)
        # Within the sketch's rank error the median is an element near the middle.
        lo, hi = (len(days) - 1) // 2, len(days) // 2
        assert r.median_days_held in ordered[max(0, lo - 1):hi + 2]


def test_holding_period_counts_only_resales(busy_lot):
    rows = sorted(tuple(r) for r in transitions.holding_period_by_owner_type(busy_lot).collect())
    # h2 and h3 follow same-day deeds (held by person, then corp), h4 follows h3 (corp), h5 follows h4 (person).
    assert rows == [(2014, "corp", 2, 29.5, 0, 2), (2014, "person", 1, 0.0, 0, 1), (2015, "person", 1, 306.0, 306, 1)]
