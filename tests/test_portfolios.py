"""Owner portfolios on made-up registrations."""

from lotledger.plans.portfolios import owner_portfolios
from tests.golden_case import _frame, golden_tables

# registration, type, company, first name, last name, ZIP; made up for the tests.
CONTACTS = [
    (1, "CorporateOwner", "Acme  llc ", None, None, None),
    (2, "HeadOfficer", " ACME LLC", "Ann", "Lee", "10001"),
    (3, "IndividualOwner", None, "ann", "LEE ", "10001"),
    (4, "IndividualOwner", " ", "ann", "lee", "10002"),
    (5, "Agent", "acme llc", None, None, None),
    (6, "JointOwner", "", "ann", "lee", None),
    (7, "CorporateOwner", "acme llc", None, None, None),
    (9, "CorporateOwner", "acme llc", None, None, None),
]
REGISTRATIONS = [(1, "L3"), (2, "L4"), (3, "L5"), (4, "L1"), (5, "L2"), (6, "LX"), (7, None), (8, "L8"), (3, "L5")]


def test_lots_are_linked_through_chains_of_owners(spark):
    names = ("registrationid", "type", "corporationname", "firstname", "lastname", "businesszip")
    contacts = _frame(spark, "registration_contacts", [dict(zip(names, c)) for c in CONTACTS + CONTACTS[:2]])
    registrations = _frame(spark, "bldg_registrations", [{"registrationid": r, "bbl": b} for r, b in REGISTRATIONS])
    t = golden_tables(spark).with_tables(registration_contacts=contacts, bldg_registrations=registrations)
    assert {tuple(r) for r in owner_portfolios(t).collect()} == {
        ("L3", "L3", 3, 14), ("L4", "L3", 3, 14), ("L5", "L3", 3, 14),
        ("L1", "L1", 1, 1), ("L2", "L2", 1, 2), ("LX", "LX", 1, 0), ("L8", "L8", 1, 0)}
    empty = t.with_tables(registration_contacts=contacts.limit(0))
    assert {r.lots for r in owner_portfolios(empty).collect()} == {1}
