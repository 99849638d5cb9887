"""Repeated party or legal rows change only the fan-out of located events,
never a distinct-lot count (checked on the hand-made case, rows chosen by hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotledger.operators import registrations
from lotledger.plans import buyers, transitions
from tests.golden_case import golden_tables

COUNTS = {
    "sales_by_buyer_type": buyers.sales_by_buyer_type,
    "sales_by_transition": transitions.sales_by_transition,
    "sales_by_neighborhood": buyers.sales_by_neighborhood,
    "sales_by_zip": buyers.sales_by_zip,
    "person_to_corp_by_zip": transitions.person_to_corp_by_zip,
    "transition_points": transitions.transition_points,
    "corporate_unit_share": registrations.corporate_unit_share,
}

_cache = {}


def _baseline(spark):
    if not _cache:
        t = golden_tables(spark)
        _cache.update(
            t=t,
            rows={k: sorted(map(tuple, f(t).collect()), key=repr) for k, f in COUNTS.items()},
            points=buyers.sale_points(t).count(),
            parties=t.deed_parties.collect(),
            legals=t.deed_legals.collect(),
        )
    return _cache


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(party_picks=st.lists(st.integers(0, 10_000), max_size=3),
       legal_picks=st.lists(st.integers(0, 10_000), min_size=1, max_size=3))
def test_repeated_rows_change_only_the_fan_out(spark, party_picks, legal_picks):
    base = _baseline(spark)
    t = base["t"]
    parties, legals = base["parties"], base["legals"]
    extra_p = [parties[i % len(parties)] for i in party_picks]
    extra_l = [legals[i % len(legals)] for i in legal_picks]
    t2 = t.with_tables(
        deed_parties=t.deed_parties.unionByName(spark.createDataFrame(extra_p, t.deed_parties.schema))
        if extra_p else t.deed_parties,
        deed_legals=t.deed_legals.unionByName(spark.createDataFrame(extra_l, t.deed_legals.schema)))
    for name, f in COUNTS.items():
        assert sorted(map(tuple, f(t2).collect()), key=repr) == base["rows"][name], name
    assert buyers.sale_points(t2).count() >= base["points"]
