"""Units whose corporate owner gives a business address outside the home state."""

from lotledger.operators.registrations import out_of_state_corp_owners_by_zip
from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.tables import PropertyTables


def _frame(spark, name, rows):
    schema = SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def test_state_compared_trimmed_and_case_blind(spark):
    # Made-up registrations: lot A is owned from " ny " (home), lot B from "nj",
    # lot C has two registrations, one with a home owner and one with a Florida one,
    # lot D has only an unnamed corporate owner abroad, lot E has no contacts at all.
    lots = [{"bbl": b, "unitsres": u, "zipcode": z}
            for b, u, z in [("A", 10, "1"), ("B", 4, "1"), ("C", 6, "2"), ("D", 3, "2"), ("E", 2, None)]]
    regs = [{"registrationid": r, "bbl": b} for r, b in [(1, "A"), (2, "B"), (3, "C"), (4, "C"), (5, "D"), (6, "E")]]
    contacts = [
        (1, "CorporateOwner", "A LLC", " ny "),
        (2, "CorporateOwner", "B LLC", "nj"),
        (3, "CorporateOwner", "C LLC", "NY"),
        (4, "CorporateOwner", "C2 LLC", "FL "),
        (4, "Agent", "C AGENT INC", "CA"),
        (5, "CorporateOwner", None, "CA"),
    ]
    t = PropertyTables(
        tax_lots=_frame(spark, "tax_lots", lots),
        bldg_registrations=_frame(spark, "bldg_registrations", regs),
        registration_contacts=_frame(spark, "registration_contacts", [
            {"registrationcontactid": i, "registrationid": r, "type": ty, "corporationname": n,
             "businessstate": s} for i, (r, ty, n, s) in enumerate(contacts)]),
    )
    got = {r.zipcode: tuple(r)[1:] for r in out_of_state_corp_owners_by_zip(t).collect()}
    assert got == {
        "1": (14, 14, 4, 4 / 14),
        "2": (9, 6, 6, 1.0),
        None: (2, None, None, None),
    }
