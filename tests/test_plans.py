"""Plan shape: filters reach the scans, no Python in the row path, no cartesian
products, and no per-band row expansion."""

import contextlib
import io
import re

import pytest

from lotledger import jobs
from lotledger.plans import buyers, transitions
from lotledger.sources.tables import load_tables

#: Jobs that export their rows return a stored table; these are the analyses behind them.
EXPORTED = {"sale_points": buyers.sale_points, "transition_points": transitions.transition_points}

HEADLINE = ["sales_by_buyer_type", "sales_by_transition", "sales_by_neighborhood", "sales_by_zip",
            "person_to_corp_by_zip", "sale_points", "transition_points", "corporate_unit_share",
            "combined_deeds", "deed_lot_rows", "top_corporate_buyers", "simplify_boundaries",
            "predominant_buyer_by_zip", "zip_conversion_layer", "lot_sale_history",
            "corporate_share_by_borough", "corporate_share_by_building_era", "corporate_buyer_portfolio_growth",
            "out_of_state_corp_owners_by_zip", "registered_owner_vs_deed_buyer"]


def analysis(spark, folder, name):
    return EXPORTED[name](load_tables(spark, folder)) if name in EXPORTED else getattr(jobs, name)(spark, folder)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_no_cartesian_no_expand(spark, sf001, name):
    plan = physical(analysis(spark, sf001, name))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Expand" not in plan


def formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scan_block(plan, table):
    """The formatted-plan entry of the scan of ``table``."""
    blocks = plan.split("\n\n")
    return next(b for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b and table in b)


def test_sale_filters_reach_the_master_scan(spark, sf001):
    scan = scan_block(formatted(jobs.sales_by_buyer_type(spark, sf001)), "deed_master.parquet")
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "EqualTo(doctype,DEED)" in pushed
    assert "GreaterThanOrEqual(docdate,2003-01-01)" in pushed
    assert "GreaterThan(docamount,100.00)" in pushed
    assert "ReadSchema: struct<documentid:string,doctype:string,docdate:date,docamount:decimal(18,2)>" in scan


def test_only_needed_columns_are_read(spark, sf001):
    scan = scan_block(formatted(jobs.sales_by_zip(spark, sf001)), "tax_lots.parquet")
    assert "ReadSchema: struct<bbl:string,zipcode:string,unitsres:int>" in scan


def test_transition_roll_up_does_not_join_parties_to_lots(spark, sf001):
    """The deed roll-up reduces parties per document before any lot join."""
    with_broadcast_off(spark)
    try:
        plan = physical(jobs.sales_by_transition(spark, sf001))
    finally:
        restore(spark)
    assert "bit_or" in plan
    # Parties are aggregated (partial + final) on documentid before joining legal rows.
    assert plan.count("Exchange hashpartitioning(documentid") == 3


_saved = {}


def with_broadcast_off(spark):
    _saved["t"] = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    _saved["a"] = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")


def restore(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", _saved["t"])
    spark.conf.set("spark.sql.adaptive.enabled", _saved["a"])


@pytest.mark.parametrize("name", ["sales_by_buyer_type", "sales_by_zip", "sales_by_transition",
                                  "person_to_corp_by_zip", "corporate_share_by_building_era",
                                  "transition_points"])
def test_lot_keys_cross_one_shuffle(spark, sf001, name):
    """Each lot's distinct type and year keys are gathered in the shuffle on ``bbl``
    that also feeds the lot join; they get no shuffle of their own."""
    with_broadcast_off(spark)
    try:
        plan = physical(analysis(spark, sf001, name))
    finally:
        restore(spark)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keyed_on_lot = [e for e in exchanges if re.search(r"\bbbl\b", e)]
    assert keyed_on_lot and all(re.sub(r"#\d+", "", e).startswith("bbl,") for e in keyed_on_lot)
    assert "partial_collect_set(struct(" in plan


def plan_without_broadcasts(spark, job, folder):
    with_broadcast_off(spark)
    try:
        return re.sub(r"#\d+L?", "", physical(job(spark, folder)))
    finally:
        restore(spark)


def test_study_lots_filter_legal_rows_before_the_document_join(spark, sf001):
    assert re.search(r"SortMergeJoin \[bbl\], \[bbl\], LeftSemi", plan_without_broadcasts(spark, jobs.sales_by_neighborhood, sf001))


@pytest.mark.parametrize("name, condition", [
    ("sales_by_transition", r"NOT \(CASE WHEN"), ("zip_conversion_rate", r"year\(date\) <= 2017"),
    ("predominant_buyer_in_years", r"year IN \(2003,2014\)")])
def test_deeds_are_filtered_below_the_legal_join(spark, sf001, name, condition):
    """In the plan's tree, the filter stands deeper than the join with the legal rows."""
    lines = plan_without_broadcasts(spark, getattr(jobs, name), sf001).splitlines()
    joins = [i for i, x in enumerate(lines) if "SortMergeJoin [documentid], [documentid], Inner" in x]
    assert any(re.search(condition, x) for x in lines[joins[0]:]), "\n".join(lines)


def test_busy_lots_are_reduced_or_spread(spark, sf001):
    assert "partial_count(1)" in plan_without_broadcasts(spark, jobs.repeat_sale_lots, sf001)
    assert "hashpartitioning(bbl, date" in plan_without_broadcasts(spark, jobs.owner_tenure_by_lot, sf001)


def test_simplification_needs_no_window(spark, sf001):
    assert "Window" not in physical(jobs.simplify_boundaries(spark, sf001))
