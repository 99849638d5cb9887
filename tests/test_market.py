"""Loans, prices, delays, hotspots, portfolios, profiles and purchase risks against results worked
out row by row, on tables with NULLs, repeated rows and repeated keys."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger import jobs, load_tables
from lotledger.operators.geometry import project_coordinates
from lotledger.plans.portfolios import OWNER_TYPES, owner_portfolios
from lotledger.plans.purchase_risk import corporate_purchase_risk, ranking_quality
from lotledger.sources.schemas import TABLE_NAMES
from tests.plain_results import PlainTables, lot_sale_history, owner


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def plain(spark, folder):
    return PlainTables(spark, folder)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in (*TABLE_NAMES, "eviction_filings")}


def is_sale(r):
    return r.doctype == "DEED" and r.docdate and r.docdate >= dt.date(2003, 1, 1) and r.docamount and r.docamount > 100


@pytest.fixture(scope="module")
def prices(rows):
    found = defaultdict(int)
    for r in filter(is_sale, rows["deed_master"]):
        found[r.documentid] = max(found[r.documentid], r.docamount)
    return found


def test_financing_equals_every_pair(spark, folder, plain, rows, prices):
    bought = defaultdict(set)
    for lot, d, day, _, buyer in lot_sale_history(plain):
        if plain.units(lot) > 2:
            bought[d, day, buyer].add(lot)
    loans, places = {}, defaultdict(set)
    for r in rows["deed_master"]:
        if r.doctype == "MTGE" and r.docdate and (r.docamount or 0) > 0:
            day, amount = loans.get(r.documentid, (r.docdate, r.docamount))
            loans[r.documentid] = max(day, r.docdate), max(amount, r.docamount)
    for r in rows["deed_legals"]:
        places[r.documentid].add(r.bbl)
    lent = defaultdict(int)
    for m, (day, amount) in loans.items():
        fits = [(at, d) for (d, at, _), lots in bought.items() if 0 <= (day - at).days <= 90 and lots & places[m]]
        if fits:
            lent[max(fits)[1]] += amount
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for d, day, buyer in bought:
        for i, n in enumerate((1, d in lent, prices[d], lent.get(d, 0))):
            expected[day.year, buyer][i] += n
    found = {(r.year, r.buyertype): [r.purchases, r.financed, r.price_total, r.loan_total] for r in jobs.purchase_financing(spark, folder).collect()}
    assert found == expected and sum(r[1] for r in found.values()) > 0


def test_price_index_equals_least_squares_over_pairs(spark, folder, plain, rows, prices):
    named = defaultdict(set)
    for r in rows["deed_legals"]:
        named[r.documentid].add((r.borough, r.block, r.lot))
    sold = defaultdict(list)
    for lot, d, day, _, buyer in lot_sale_history(plain):
        if len(named[d]) == 1:
            sold[lot].append((day, d, (day.year, buyer)))
    counts = Counter(s[2] for sales in sold.values() for s in sales)
    base = (2003, "person")
    pairs = [(a[2], b[2], math.log(prices[b[1]] / prices[a[1]])) for sales in sold.values() for a, b in zip(sorted(sales), sorted(sales)[1:])]
    linked = {base}
    for _ in counts:
        linked |= {g for a, b, _ in pairs if {a, b} & linked for g in (a, b)}
    place = {g: i for i, g in enumerate(sorted(linked - {base}))}
    pairs = [p for p in pairs if p[0] in linked]
    design = np.zeros((len(pairs), len(place)))
    for i, (a, b, _) in enumerate(pairs):
        for g, sign in ((a, -1), (b, 1)):
            if g != base:
                design[i, place[g]] += sign
    levels = np.linalg.lstsq(design, np.array([p[2] for p in pairs]), rcond=None)[0]
    expected = {g: math.exp(levels[place[g]]) if g in place else 1.0 if g == base else None for g in counts}
    found = jobs.repeat_sale_price_index(spark, folder).collect()
    assert {(r.year, r.buyertype): r.sales for r in found} == counts
    assert {(r.year, r.buyertype): r.price_index for r in found} == pytest.approx(expected, rel=1e-6)


def test_completeness_equals_the_triangle(spark, folder, plain, rows):
    def quarter(day):
        return day.year * 4 + (day.month - 1) // 3

    cut = quarter(max(r.recordedfiled for r in rows["deed_master"]))
    people = {d: {owner(n) for role, n in people if role == 2} for d, _, people, _ in plain.deeds}
    lots = {d: own for d, _, _, own in plain.deeds}
    first = {}
    for r in filter(is_sale, rows["deed_master"]):
        q, recorded = quarter(r.docdate), quarter(r.recordedfiled)
        if q < cut and recorded < cut:
            for kind in people.get(r.documentid, ()):
                for lot in lots[r.documentid]:
                    if plain.units(lot) > 2:
                        key = kind, q, lot
                        first[key] = min(first.get(key, recorded), recorded)
    delays = Counter((kind, q, max(0, r - q)) for (kind, q, _), r in first.items())

    def upto(kind, q, d):
        return sum(delays[kind, q, i] for i in range(d + 1))

    expected = {}
    for kind in ("corp", "person"):
        quarters = sorted({q for k, q, _ in delays if k == kind})
        for q in quarters:
            known = upto(kind, q, cut - 1 - q)
            if known:
                total = float(known)
                for d in range(cut - 1 - q, cut - min(quarters)):
                    old = [p for p in quarters if p + d + 1 < cut]
                    before = sum(upto(kind, p, d) for p in old)
                    total *= sum(upto(kind, p, d + 1) for p in old) / before if before else 1
                expected[kind, dt.date(q // 4, q % 4 * 3 + 1, 1)] = known, total, known / total
    found = {(r.ptype, r.quarter): tuple(r)[2:] for r in jobs.recent_sales_completeness(spark, folder).collect()}
    assert set(found) == set(expected) and any(r[1] > r[0] for r in found.values())
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_hotspots_equal_counts_of_neighbours(spark, folder, plain):
    t = load_tables(spark, folder, ("tax_lots",))
    bought = {b for _, dates, people, lots in plain.deeds for b in lots
              if any(2013 <= d.year <= 2017 for d in dates) and any(role == 2 and owner(n) == "corp" for role, n in people)}
    placed = project_coordinates(t.tax_lots.where("unitsres > 2 AND latitude IS NOT NULL AND longitude IS NOT NULL"), 4326).collect()
    lots, hits = Counter(), Counter()
    for r in placed:
        square = math.floor(r.x / 500), math.floor(r.y / 500)
        lots[square] += 1
        hits[square] += r.bbl in bought
    total, p = len(placed), sum(hits.values()) / len(placed)
    found = jobs.corporate_buying_hotspots(spark, folder).collect()
    assert len(found) == len(lots) and 0 < p < 1
    for r in found:
        near = [(r.square_x + i, r.square_y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        n, k = sum(lots[s] for s in near), sum(hits[s] for s in near)
        root = math.sqrt(n * p * (1 - p) * (total - n) / (total - 1))
        assert tuple(r)[2:6] == (lots[near[4]], hits[near[4]], n, k)
        assert r.score == pytest.approx((k - n * p) / root)


def test_portfolios_are_ranked_by_filings(spark, folder, rows):
    lots = owner_portfolios(load_tables(spark, folder, ("bldg_registrations", "registration_contacts", "tax_lots"))).collect()
    home = {r.bbl: r.portfolio for r in lots}
    filed = [r.bbl for r in rows["eviction_filings"] if r.bbl in home and r.fileddate and r.fileddate >= dt.date(2020, 3, 23)]
    filings, places = Counter(home[b] for b in filed), Counter(home[b] for b in set(filed))
    contacts, names = defaultdict(list), defaultdict(set)
    for c in rows["registration_contacts"]:
        if c.type in OWNER_TYPES:
            contacts[c.registrationid] += [c.corporationname, " ".join(n for n in (c.firstname, c.lastname) if n and n.strip())]
    for r in rows["bldg_registrations"]:
        names[home.get(r.bbl)].update(n for n in contacts[r.registrationid] if n and n.strip())
    found = {r.portfolio: r for r in jobs.evictions_by_portfolio(spark, folder).collect()}
    assert set(found) == set(home.values()) and filings
    for r in lots:
        row = found[r.portfolio]
        assert (row.lots, row.units, row.filings, row.lots_with_filings) == (r.lots, r.units, filings[r.portfolio], places[r.portfolio])
        assert row.filings_rate == (pytest.approx(1000 * row.filings / row.units) if row.units else None)
        assert row.name in names[r.portfolio] or (row.name is None and not names[r.portfolio])
    assert all(r.rank == 1 + sum(o.filings > r.filings for o in found.values()) for r in found.values())


def test_profiles_gather_every_table(spark, folder, plain, rows):
    sales, owners, units = defaultdict(list), defaultdict(set), defaultdict(dict)
    for lot, d, day, seller, buyer in lot_sale_history(plain):
        sales[lot].append((day, d, seller, buyer))
    named = defaultdict(set)
    for c in rows["registration_contacts"]:
        if c.type == "CorporateOwner" and c.corporationname is not None:
            named[c.registrationid].add(c.corporationname)
    for r in rows["bldg_registrations"]:
        owners[r.bbl] |= named[r.registrationid]
    for r in rows["rentstab_list"] + rows["rentstab_list_v2"]:
        for c, n in r.asDict().items():
            if c.startswith("uc2") and n is not None:
                units[r.ucbbl][int(c[2:])] = max(n, units[r.ucbbl].get(int(c[2:]), n))
    filed = Counter(r.bbl for r in rows["eviction_filings"])
    registered = {r.bbl for r in rows["bldg_registrations"]}
    found = {r.bbl: r for r in jobs.building_profiles(spark, folder).collect()}
    assert set(found) == {b for b, r in plain.lots.items() if (r.unitsres or 0) > 0}
    for b, r in found.items():
        assert [tuple(s) for s in r.sales] == sorted(sales[b])
        assert r.corporate_owners == sorted(owners[b], key=str.encode)
        assert [tuple(u) for u in r.stabilized_units] == sorted(units[b].items())
        assert (r.filings, r.portfolio is not None) == (filed[b], b in registered)


def test_risk_follows_earlier_years_only(spark, folder, plain):
    t = load_tables(spark, folder)
    early = t.with_tables(deed_master=t.deed_master.where("docdate < '2023-01-01'"))
    scored = corporate_purchase_risk(t)
    found = {r.bbl: (r.risk, r.bought) for r in scored.collect()}
    assert {b: r.risk for b, r in ((r.bbl, r) for r in corporate_purchase_risk(early).collect())} == pytest.approx({b: r for b, (r, _) in found.items()}, abs=1e-3)
    years = defaultdict(set)
    for _, dates, people, lots in plain.deeds:
        if any(role == 2 and owner(n) == "corp" for role, n in people):
            for day in dates:
                years[day.year].update(b for b in lots if plain.units(b) > 2)
    assert {b for b, (_, bought) in found.items() if bought} == years[2023]
    share = sum(len(years[y]) for y in range(2003, 2023)) / 20 / len(found)
    assert sum(r for r, _ in found.values()) / len(found) == pytest.approx(share, rel=1e-3)
    assert all(0 <= r <= 1 for r, _ in found.values())
    none = t.with_tables(deed_master=t.deed_master.limit(0))
    assert {r.risk for r in corporate_purchase_risk(none).collect()} == {0.0}


def test_ranking_quality_counts_ties_half(spark):
    risks = [(0.1, False), (0.1, True), (0.2, False), (0.3, True)]
    df = spark.createDataFrame(risks, "risk double, bought boolean")
    assert tuple(ranking_quality(df).first()) == (4, 2, (0.5 + 2) / 4)
    assert ranking_quality(df.where(F.col("bought"))).first().auc is None
    assert tuple(ranking_quality(df.limit(0)).first()) == (0, 0, None)
