"""A hand-made set of fifteen documents whose expected results are worked out by hand.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.tables import PropertyTables

D = dt.date

# documentid, doctype, docdates, docamount, lots, sellers, buyers
DOCUMENTS = [
    ("d01", "DEED", [D(2003, 1, 1)], 500000, ["L1"], ["ANN LEE"], ["ACME LLC"]),
    ("d02", "DEED", [D(2014, 3, 1)], 900000, ["L3", "L4"], ["ANN LEE"], ["ACME LLC", "BO KIM"]),
    ("d03", "DEED", [D(2014, 6, 1)], 950000, ["L3"], ["ACME LLC"], ["CY ROE"]),
    ("d04", "DEED", [D(2015, 2, 1)], 800000, ["L5"], ["OAK CORP"], ["ELM BANK"]),
    ("d05", "DEED", [D(2015, 5, 1)], 300000, ["L2"], ["DI FOX"], ["VINCENT ROE"]),
    ("d06", "DEED", [D(2016, 1, 15)], 400000, ["L4"], [], ["ACME LLC"]),
    ("d07", "DEED", [D(2016, 7, 1)], 450000, ["L3"], ["CY ROE"], ["acme llc"]),
    ("d08", "DEED", [D(2017, 9, 1)], 700000, ["L3"], ["ED POE REFEREE"], ["JO DOE TRUSTEE"]),
    ("d09", "DEED", [D(2014, 8, 1)], 101, ["L7"], ["ANN LEE"], ["OAK CORP"]),
    ("d10", "DEED", [D(2014, 1, 1)], 100, ["L5"], ["ANN LEE"], ["OAK CORP"]),
    ("d11", "MTGE", [D(2014, 1, 1)], 500000, ["L5"], ["ANN LEE"], ["OAK CORP"]),
    ("d12", "DEED", [D(2002, 12, 31)], 500000, ["L5"], ["ANN LEE"], ["OAK CORP"]),
    ("d13", "DEED", [D(2014, 1, 1)], 500000, ["L6", "L8", "LX"], ["ANN LEE"], ["OAK CORP"]),
    ("d14", "DEED", [D(2014, 2, 1)], 500000, ["L5"], [None], ["TRUSTEE REFEREE WILL AND TESTAMENT"]),
    ("d15", "DEED", [D(2017, 12, 30), D(2018, 1, 2)], 600000, ["L5"], ["ELM BANK"], ["BO KIM"]),
]

# bbl, unitsres, zipcode, latitude, longitude
LOTS = [
    ("L1", 1, "11238", 40.68, -73.96),
    ("L2", 2, "11205", 40.69, -73.97),
    ("L3", 3, "10468", 40.87, -73.90),
    ("L4", 5, "10468", 40.86, -73.89),
    ("L5", 6, "10001", 40.75, -74.00),
    ("L6", 0, "10001", 40.75, -73.99),
    ("L7", 4, None, None, None),
    ("L8", None, "10001", 40.74, -73.99),
    ("L9", 10, "10468", 40.88, -73.91),
    ("L10", 3, "10468", 40.88, -73.90),
]

STAB_V1 = ["L4", "L5"]
STAB_V2 = ["L5", "L7"]
REGISTRATIONS = [(1, "L3"), (2, "L3"), (3, "L4"), (4, "L5"), (5, "LX"), (6, "L8")]
CONTACTS = [
    (1, "CorporateOwner", "ACME LLC"),
    (2, "CorporateOwner", "OAK CORP"),
    (3, "CorporateOwner", None),
    (3, "Agent", "ELM BANK"),
    (5, "CorporateOwner", "ACME LLC"),
]


def _frame(spark, name, rows):
    schema = SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def golden_tables(spark) -> PropertyTables:
    master, parties, legals = [], [], []
    for doc, doctype, dates, amount, lots, sellers, buyers in DOCUMENTS:
        for d in dates:
            master.append({"documentid": doc, "doctype": doctype, "docdate": d,
                           "docamount": Decimal(amount).quantize(Decimal("0.01"))})
        for b in lots:
            legals.append({"documentid": doc, "bbl": b})
        for n in sellers:
            parties.append({"documentid": doc, "partytype": 1, "name": n})
        for n in buyers:
            parties.append({"documentid": doc, "partytype": 2, "name": n})
    lots = [dict(zip(("bbl", "unitsres", "zipcode", "latitude", "longitude"), r)) for r in LOTS]
    return PropertyTables(
        deed_master=_frame(spark, "deed_master", master),
        deed_parties=_frame(spark, "deed_parties", parties),
        deed_legals=_frame(spark, "deed_legals", legals),
        tax_lots=_frame(spark, "tax_lots", lots),
        rentstab_list=_frame(spark, "rentstab_list", [{"ucbbl": u} for u in STAB_V1]),
        rentstab_list_v2=_frame(spark, "rentstab_list_v2", [{"ucbbl": u} for u in STAB_V2]),
        bldg_registrations=_frame(spark, "bldg_registrations",
                                  [{"registrationid": r, "bbl": b} for r, b in REGISTRATIONS]),
        registration_contacts=_frame(spark, "registration_contacts",
                                     [{"registrationid": r, "type": ty, "corporationname": n,
                                       "registrationcontactid": i}
                                      for i, (r, ty, n) in enumerate(CONTACTS)]),
    )
