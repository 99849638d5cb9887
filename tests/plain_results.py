"""Results of the main analyses worked out document by document in plain Python.

For small tables only. Each function follows the definition of its analysis over
rows held in lists; nothing is shared with the library.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

KEYWORDS = ("LLC", "CORP", "INC", "BANK", "ASSOC", "TRUST")
PHRASES = ("TRUSTEE", "REFEREE", "WILL AND TESTAMENT")
TEN_BANDS = (
    lambda u, s: True, lambda u, s: u >= 2, lambda u, s: u >= 3, lambda u, s: u >= 4, lambda u, s: u >= 6,
    lambda u, s: u <= 5, lambda u, s: 3 <= u <= 5, lambda u, s: u <= 2, lambda u, s: u == 1, lambda u, s: s,
)


def owner(name: str) -> str:
    return "corp" if any(k in name for k in KEYWORDS) else "person"


class PlainTables:
    """The rows of a folder's tables, grouped by document."""

    def __init__(self, spark, folder: str):
        def rows(name):
            return spark.read.parquet(f"{folder}/{name}.parquet").collect()

        self.lots = {r.bbl: r for r in rows("tax_lots")}
        self.listed = {r.ucbbl for name in ("rentstab_list", "rentstab_list_v2") for r in rows(name)}
        sales, people, places = defaultdict(list), defaultdict(list), defaultdict(list)
        for r in rows("deed_master"):
            if r.doctype == "DEED" and r.docdate and r.docdate >= dt.date(2003, 1, 1) and r.docamount and r.docamount > 100:
                sales[r.documentid].append(r.docdate)
        for r in rows("deed_parties"):
            if r.name is not None and not all(p in r.name for p in PHRASES):
                people[r.documentid].append((r.partytype, r.name))
        for r in rows("deed_legals"):
            if r.bbl in self.lots and (self.lots[r.bbl].unitsres or 0) >= 1:
                places[r.documentid].append(r.bbl)
        #: (document, dates, parties, residential lots) of documents that have all three.
        self.deeds = [(d, sales[d], people[d], places[d]) for d in sales if people[d] and places[d]]

    def units(self, lot: str) -> int:
        return self.lots[lot].unitsres

    def bands(self, groups: dict) -> set:
        """Groups of lots as rows of the group and the number of its lots in each band."""
        return {(*g, *(sum(bool(f(self.units(b), b in self.listed)) for b in lots) for f in TEN_BANDS)) for g, lots in groups.items()}

    def sides(self):
        """(document, last date, seller type, buyer type, lots) of each deed."""
        for d, dates, people, lots in self.deeds:
            corp = {role: any(owner(n) == "corp" for r, n in people if r == role) for role in (1, 2)}
            yield d, max(dates), *("corp" if corp[r] else "person" for r in (1, 2)), lots


def sales_by_buyer_type(t: PlainTables) -> set:
    groups = defaultdict(set)
    for _, dates, people, lots in t.deeds:
        for day in dates:
            for role, name in people:
                if role == 2:
                    groups[owner(name), day.year].update(lots)
    return t.bands(groups)


def sales_by_transition(t: PlainTables) -> set:
    groups = defaultdict(set)
    for _, day, seller, buyer, lots in t.sides():
        if seller != buyer:
            groups[seller, buyer, day.year].update(lots)
    return t.bands(groups)


def sales_by_zip(t: PlainTables) -> set:
    bought = defaultdict(lambda: defaultdict(set))
    for _, dates, people, lots in t.deeds:
        for day in dates:
            for role, name in people:
                for lot in lots:
                    if role == 2 and t.units(lot) >= 3 and t.lots[lot].zipcode is not None:
                        bought[day.year, t.lots[lot].zipcode][lot].add(owner(name))
    return {(sum("corp" in kinds for kinds in lots.values()), len(lots), *group) for group, lots in bought.items()}


def person_to_corp_by_zip(t: PlainTables) -> set:
    stock = Counter(r.zipcode for r in t.lots.values() if (r.unitsres or 0) >= 3)
    groups = defaultdict(lambda: defaultdict(bool))
    for d, dates, people, lots in t.deeds:
        sellers = [n for role, n in people if role == 1]
        moved = bool(sellers) and not all(any(k in n for n in sellers) for k in KEYWORDS) and any(role == 2 and owner(n) == "corp" for role, n in people)
        for lot in lots:
            if t.units(lot) >= 3:
                groups[max(dates).year, t.lots[lot].zipcode][lot] |= moved
    return {(year, place, sum(lots.values()), stock[place] if place is not None else None) for (year, place), lots in groups.items()}


def deed_sides(t: PlainTables) -> set:
    roles = {d: {r for r, _ in people} for d, _, people, _ in t.deeds}
    return {(d, day, seller, buyer, 1 in roles[d], 2 in roles[d]) for d, day, seller, buyer, _ in t.sides()}


def lot_sale_history(t: PlainTables) -> set:
    return {(lot, d, day, seller, buyer) for d, day, seller, buyer, lots in t.sides() for lot in lots}


def repeat_sale_lots(t: PlainTables) -> set:
    sold = defaultdict(list)
    for lot, _, day, _, buyer in lot_sale_history(t):
        sold[lot].append((day, buyer))
    return {(lot, len(s), min(s)[0], max(s)[0], sum(b == "corp" for _, b in s)) for lot, s in sold.items() if len(s) > 1}


def owner_tenure_by_lot(t: PlainTables) -> set:
    sold, out = defaultdict(list), set()
    for lot, d, day, seller, buyer in lot_sale_history(t):
        sold[lot].append((day, d, seller, buyer))
    for lot, deeds in sold.items():
        before = (None, None, None, None)
        for day, d, seller, buyer in sorted(deeds):
            out.add((lot, d, day, seller, buyer, before[1], before[0], before[3], (day - before[0]).days if before[0] else None))
            before = day, d, seller, buyer
    return out


def top_corporate_buyers(t: PlainTables) -> set:
    lots, deeds = defaultdict(set), defaultdict(set)
    for d, _, people, own in t.deeds:
        for role, name in people:
            if role == 2 and owner(name) == "corp":
                lots[name].update(own)
                deeds[name].add(d)
    ranked = sorted(lots, key=lambda n: (-len(lots[n]), n.encode()))[:100]
    return {(i, n, len(lots[n]), len(deeds[n])) for i, n in enumerate(ranked, 1)}


def lots_sold_by_year(t: PlainTables) -> set:
    sold = defaultdict(set)
    for _, dates, people, lots in t.deeds:
        if any(role == 2 for role, _ in people):
            for day in dates:
                sold[day.year].update(lots)
    return {(year, len(lots)) for year, lots in sold.items()}


def sale_points(t: PlainTables) -> Counter:
    """Events with their repeats."""
    found = Counter()
    for _, dates, people, lots in t.deeds:
        for lot in lots:
            r = t.lots[lot]
            if r.latitude is not None and r.longitude is not None:
                found.update((owner(n), dt.datetime.combine(day, dt.time()), r.unitsres, r.latitude, r.longitude)
                             for day in dates for role, n in people if role == 2)
    return found


def transition_points(t: PlainTables) -> set:
    return {(seller, buyer, dt.datetime.combine(day, dt.time()), lot, r.unitsres, r.latitude, r.longitude)
            for _, day, seller, buyer, lots in t.sides() if seller != buyer for lot in lots
            for r in [t.lots[lot]] if r.unitsres >= 3 and r.latitude is not None and r.longitude is not None}


ANALYSES = {f.__name__: f for f in (
    sales_by_buyer_type, sales_by_transition, sales_by_zip, person_to_corp_by_zip, deed_sides, lot_sale_history,
    repeat_sale_lots, owner_tenure_by_lot, top_corporate_buyers, lots_sold_by_year, sale_points, transition_points)}


def check(name: str, df, t: PlainTables) -> None:
    """Compare a job's rows, repeats included, with the plain result."""
    got, expected = Counter(map(tuple, df.collect())), Counter(ANALYSES[name](t))
    assert got == expected, (list((expected - got).items())[:3], list((got - expected).items())[:3])
