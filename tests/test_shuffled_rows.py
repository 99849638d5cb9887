"""What the analyses leave out of their shuffles."""

from pyspark.sql import functions as F

from lotledger.operators.deeds import with_rows_of_sales
from lotledger.plans import portfolios, report_run
from lotledger.plans.key_audit import LINKS, orphan_keys
from lotledger.streaming import sales
from tests.golden_case import _frame, golden_tables
from tests.test_plans import physical


def with_evictions(spark):
    filings = spark.createDataFrame([(1, "L3", None, None)], "filingid long, bbl string, fileddate date, casetype string")
    return golden_tables(spark).with_tables(eviction_filings=filings)


def test_linked_keys_are_counted_without_joins(spark):
    zips = {name: _frame(spark, name, [{"zipcode": "10001"}]) for name in ("zip_shapes", "zip_eviction_rates")}
    plan = physical(orphan_keys(with_evictions(spark).with_tables(**zips)))
    assert "Join" not in plan
    # One shuffle for document ids, lots, registrations and ZIP codes each.
    assert plan.count("Exchange hashpartitioning") == 4 < len(LINKS)


def test_rows_of_other_documents_are_dropped_where_they_lie(spark):
    t = golden_tables(spark)
    near = with_rows_of_sales(t)
    for rows in (near.deed_parties, near.deed_legals):
        assert {r.documentid for r in rows.select("documentid").collect()} <= {f"d{i:02d}" for i in range(1, 16) if i not in (10, 11, 12)}
    kept = near.deed_legals.where("documentid = 'd13'").count()
    assert kept == t.deed_legals.where("documentid = 'd13'").count() == 3


def test_arriving_and_staged_documents_bring_only_their_own_rows(spark, scratch, monkeypatch):
    t = golden_tables(spark)
    seen = []
    monkeypatch.setattr(sales, "buyer_lot_years", lambda tables, *a: seen.append(tables) or buyer_lot_years(tables, *a))
    buyer_lot_years = report_run.buyers.buyer_lot_years
    sales.zip_sale_keys(t, t.deed_master.where("documentid = 'd02'"))
    assert {r.documentid for r in seen[0].deed_legals.collect()} == {"d02"}
    staged = report_run.stage_sale_inputs(spark, t, scratch)
    assert "d11" not in {r.documentid for r in staged.deed_parties.collect()}


def test_rows_of_arriving_sales_are_read_once(spark, scratch):
    t = golden_tables(spark)
    for name in ("deed_parties", "deed_legals"):
        # Rows come twice, and some have no document.
        rows = getattr(t, name)
        odd = rows.union(rows).union(rows.withColumn("documentid", F.lit(None).cast("string")))
        odd.write.parquet(f"{scratch}/{name}")
        t = t.with_tables(**{name: spark.read.schema(rows.schema).parquet(f"{scratch}/{name}")})
    without_id = t.deed_master.withColumn("documentid", F.lit(None).cast("string"))
    batch = t.deed_master.where("documentid IN ('d02', 'd04', 'd10')").union(without_id)
    with sales.arrived_sales(t, batch) as arrived:
        kept = (arrived.deed_master, arrived.deed_legals)
        assert all(rows.storageLevel.useDisk for rows in kept)
        assert "GreaterThanOrEqual(documentid,d02), LessThanOrEqual(documentid,d04)" in physical(arrived.deed_parties)
        got = sorted(map(tuple, sales.zip_lot_keys(arrived, min_units=1).collect()))
    assert got == sorted(map(tuple, sales.zip_sale_keys(t, batch, min_units=1).collect())) != []
    assert not any(rows.storageLevel.useDisk for rows in kept)
    with sales.arrived_sales(t, t.deed_master.limit(0)) as arrived:
        assert sales.zip_lot_keys(arrived).isEmpty() and sales.sale_points(arrived).isEmpty()


def test_profiles_join_portfolios_that_are_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(portfolios, "stored_table", lambda df, job: stored.append(df.columns) or df)
    portfolios.building_profiles(with_evictions(spark))
    assert stored == [["bbl", "portfolio", "portfolio_lots"]]
