"""What follows a sale, map layers and the key audit, on small made-up tables worked out by hand."""

import datetime as dt
import math
from collections import Counter

import pytest

from lotledger.operators.deeds import lot_sale_history
from lotledger.plans import after_sales, key_audit, map_layers
from lotledger.plans.buyers import sale_points
from lotledger.sources.schemas import FURTHER_SCHEMAS
from tests.golden_case import _frame, golden_tables

D = dt.date
# bbl, day; made up for the tests.
FILINGS = [("L3", D(2012, 1, 1)), ("L3", D(2014, 5, 31)), ("L3", D(2014, 6, 1)), ("L3", D(2014, 6, 1)), ("L3", D(2016, 5, 30)),
           ("L3", D(2016, 5, 31)), ("L4", D(2014, 2, 28)), (None, D(2014, 3, 1)), ("L4", None), ("LX", D(2020, 3, 23)),
           ("L5", D(2020, 3, 22)), ("L5", D(2020, 3, 23)), ("L2", D(2021, 1, 1)), ("L7", D(2021, 1, 1))]


@pytest.fixture(scope="module")
def tables(spark):
    t = golden_tables(spark)
    filings = [(i, b, d, "Holdover") for i, (b, d) in enumerate(FILINGS)]
    square = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)], [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]
    triangle = [[(9.0, 0.0), (20.0, 0.0), (20.0, 20.0), (9.0, 0.0)]]
    shapes = [{"feature_id": i, "zipcode": z, "geometry": g} for i, (z, g) in enumerate(
        [("10001", [square]), (None, [triangle, square[:1]]), ("10468", [])])]
    return t.with_tables(eviction_filings=spark.createDataFrame(filings, FURTHER_SCHEMAS["eviction_filings"]),
                         zip_shapes=_frame(spark, "zip_shapes", shapes),
                         zip_eviction_rates=_frame(spark, "zip_eviction_rates", [{"zipcode": "10001"}, {"zipcode": " "}]))


def test_held_stock_follows_the_latest_deed(tables):
    history = [r.asDict() for r in lot_sale_history(tables).collect()]
    units = {r.bbl: r.unitsres for r in tables.tax_lots.collect()}
    expected = {}
    for year in range(min(r["date"].year for r in history), max(r["date"].year for r in history) + 1):
        holder = {}
        for r in sorted(history, key=lambda r: (r["date"], r["documentid"])):
            if r["date"].year <= year:
                holder[r["bbl"]] = r["buyertype"]
        corp = [b for b, h in holder.items() if h == "corp"]
        total, held = sum(units[b] for b in holder), sum(units[b] for b in corp)
        expected[year] = (len(holder), total, len(corp), held, held / total)
    found = {r.year: tuple(r)[1:] for r in after_sales.corporate_held_stock_by_year(tables).collect()}
    assert found == expected and len(found) == 16


def test_evictions_around_purchases_equal_pairs(tables):
    days = [d for _, d in FILINGS if d]
    units = {r.bbl: r.unitsres for r in tables.tax_lots.collect()}
    expected = {}
    for r in lot_sale_history(tables).collect():
        first, last = r.date - dt.timedelta(730), r.date + dt.timedelta(729)
        if units[r.bbl] < 3 or first < min(days) or last > max(days):
            continue
        own = [d for b, d in FILINGS if b == r.bbl and d and first <= d <= last]
        row = expected.setdefault((r.date.year, r.buyertype), [0, 0, 0, 0])
        for i, n in enumerate((1, units[r.bbl], sum(d < r.date for d in own), sum(d >= r.date for d in own))):
            row[i] += n
    found = {(r.year, r.buyertype): [r.purchases, r.units, r.filings_before, r.filings_after]
             for r in after_sales.evictions_after_purchase(tables).collect()}
    assert found == expected and sum(r[3] for r in found.values()) > 0
    none = tables.with_tables(eviction_filings=tables.eviction_filings.limit(0))
    assert after_sales.evictions_after_purchase(none).count() == 0


def test_filing_rates_by_zip(tables):
    rates = {r.zipcode: tuple(r)[1:] for r in after_sales.eviction_filing_rates_by_zip(tables).collect()}
    assert rates == {"11205": (1, 2, 500.0), "10468": (0, 21, 0.0), "10001": (1, 6, 1000 / 6)}
    early = after_sales.eviction_filing_rates_by_zip(tables, D(2012, 1, 1), D(2020, 3, 22)).collect()
    assert {r.zipcode: r.filings_2plus for r in early} == {"11205": 0, "10468": 7, "10001": 1}


def test_stabilized_units_three_years_later(spark, tables):
    v1 = _frame(spark, "rentstab_list", [{"ucbbl": "L3", "uc2014": 3, "uc2016": 2, "uc2017": 1}, {"ucbbl": "L4", "uc2014": 5},
                                         {"ucbbl": "L5", "uc2015": 6}])
    v2 = _frame(spark, "rentstab_list_v2", [{"ucbbl": "L5", "uc2018": 0}, {"ucbbl": "L5", "uc2018": 4}, {"ucbbl": "L3", "uc2019": 4}])
    found = after_sales.stabilized_units_after_purchase(tables.with_tables(rentstab_list=v1, rentstab_list_v2=v2)).collect()
    assert {(r.year, r.buyertype): tuple(r)[2:] for r in found} == {
        (2014, "corp"): (2, 1, 3, 1, 1 - 1 / 3), (2014, "person"): (1, 1, 3, 1, 1 - 1 / 3),
        (2015, "corp"): (1, 1, 6, 4, 1 - 4 / 6), (2016, "person"): (1, 1, 2, 4, -1.0),
        # The lists end before the later year of these two.
        (2017, "corp"): (1, 0, 0, 0, None), (2018, "person"): (1, 0, 0, 0, None)}


def test_tiles_count_every_event_on_each_level(tables):
    expected = Counter()
    for r in sale_points(tables).collect():
        p = math.radians(r.latitude)
        for z in (10, 13, 16):
            x = math.floor((r.longitude + 180) / 360 * 2**z)
            y = math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2**z)
            expected[z, x, y, r.docdate.year, r.ptype] += 1
    assert {tuple(r)[:5]: r.events for r in map_layers.sale_map_tiles(tables, (10, 13, 16)).collect()} == expected


def test_lots_find_the_features_around_them(spark, tables, monkeypatch):
    places = {"in": (1, 1), "hole": (5, 5), "both": (9.5, 0.2), "out": (30, 30)}
    monkeypatch.setattr(map_layers, "project_coordinates", lambda df, srid: df.withColumnsRenamed({"longitude": "x", "latitude": "y"}))
    monkeypatch.setattr(map_layers, "SQUARE", 4.0)
    lots = _frame(spark, "tax_lots", [{"bbl": b, "latitude": float(y), "longitude": float(x)} for b, (x, y) in places.items()])
    found = {(r.bbl, r.feature_id) for r in map_layers.lots_in_zip_features(tables.with_tables(tax_lots=lots)).collect()}
    assert found == {("in", 0), ("in", 1), ("hole", 1), ("both", 0), ("both", 1), ("out", None)}


def test_key_audit_has_every_link(tables):
    found = {(r.child, r.parent): tuple(r)[2:] for r in key_audit.orphan_key_audit(tables, key_audit.orphan_keys(tables)).collect()}
    assert set(found) == set(key_audit.LINKS)
    assert found["deed_legals.bbl", "tax_lots.bbl"] == (18, 0, 1, 1)
    assert found["eviction_filings.bbl", "tax_lots.bbl"] == (14, 1, 1, 1)
    assert found["zip_eviction_rates.zipcode", "zip_shapes.zipcode"] == (2, 0, 1, 1)
    assert found["registration_contacts.registrationid", "bldg_registrations.registrationid"] == (5, 0, 0, 0)
