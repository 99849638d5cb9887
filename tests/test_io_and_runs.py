"""Sources, sinks and the runs that write tables: loading with quarantine, CSV
export, SQL files, JDBC settings, incremental merges, streams and the full report."""

import csv
import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from lotledger.operators.bands import ALL_BANDS
from lotledger.plans import buyers, transitions
from lotledger.plans.incremental import IncrementalBuyerSales, latest_document_versions, upsert_document_versions
from lotledger.plans.lot_bitmaps import number_lots
from lotledger.plans.loading import (
    SchemaMismatch,
    check_schema,
    load_property_tables,
    loaded_table,
    quarantined_table,
)
from lotledger.plans.report_run import REPORT_TABLES, full_report_run, input_fingerprint
from lotledger.rules import DEFAULT_RULES, INTENDED_RULES
from lotledger.sources import jdbc
from lotledger.sources.jdbc import conform, jdbc_options_from_env, key_ranges
from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.sinks import write_csv
from lotledger.sources.sql_files import run_sql_file
from lotledger.sources.tables import PropertyTables, load_tables
from lotledger.streaming.sales import (
    read_master_stream,
    sale_point_events,
    start_sale_points,
    start_sales_by_zip,
    zip_sales_store,
)
from tests.golden_case import _frame, golden_tables
from tests.test_plans import physical


def sorted_rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_schema_check_reports_missing_and_unreadable_columns():
    declared = SCHEMAS["zip_eviction_rates"]
    stored = declared
    check_schema(stored, declared)
    from pyspark.sql import types as T
    bad = T.StructType([f if f.name != "filings_2plus" else T.StructField("filings_2plus", T.StringType())
                        for f in declared.fields if f.name != "units_2plus"])
    with pytest.raises(SchemaMismatch) as e:
        check_schema(bad, declared, "zip_eviction_rates")
    assert "missing column units_2plus" in str(e.value) and "filings_2plus" in str(e.value)


def test_load_quarantines_rows_without_key(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    report = {r.table_name: r for r in load_property_tables(spark, odd, scratch).collect()}
    assert set(report) == set(SCHEMAS)
    for name, r in report.items():
        raw = spark.read.parquet(f"{odd}/{name}.parquet")
        key = raw.columns[0]
        assert r.rows_read == raw.count()
        assert r.rows_rejected == raw.filter(F.col(key).isNull()).count()
        assert r.rows_loaded == r.rows_read - r.rows_rejected
        assert quarantined_table(spark, scratch, name).count() == r.rows_rejected
        assert loaded_table(spark, scratch, name).filter(F.col(key).isNull()).count() == 0
        assert loaded_table(spark, scratch, name).count() == r.rows_loaded
    assert report["tax_lots"].lot_key_repeats == 0
    assert report["deed_master"].lot_key_repeats is None
    # A second run over the same folder finds every table committed and reports the same.
    again = {r.table_name: tuple(r) for r in load_property_tables(spark, odd, scratch).collect()}
    assert again == {k: tuple(v) for k, v in report.items()}


def test_csv_export_writes_null_as_empty_field(spark, scratch):
    df = spark.createDataFrame([("corp", None, 1.5), ("person", 3, None)], "ptype string, n int, v double")
    write_csv(df, f"{scratch}/out")
    lines = []
    for f in sorted(glob.glob(f"{scratch}/out/*.csv")):
        with open(f) as fh:
            lines += list(csv.reader(fh))
    header = lines[0]
    assert header == ["ptype", "n", "v"]
    body = sorted(line for line in lines if line != header)
    assert body == [["corp", "", "1.5"], ["person", "3", ""]]
    back = spark.read.option("header", True).schema("ptype string, n int, v double").csv(f"{scratch}/out")
    assert sorted_rows(back) == sorted_rows(df)


def test_run_sql_file(spark, sf001, scratch):
    path = os.path.join(scratch, "q.sql")
    with open(path, "w") as f:
        f.write("SELECT doctype, count(*) AS n FROM deed_master WHERE doctype = :t GROUP BY doctype;\n")
    t = load_tables(spark, sf001, ["deed_master"])
    got = run_sql_file(spark, t, path, {"t": "DEED"}).collect()
    assert got[0].doctype == "DEED"
    assert got[0].n == t.deed_master.filter("doctype = 'DEED'").count()


def test_jdbc_options_from_environment():
    # Made-up connection settings for the test.
    env = {"PROPERTY_DB_HOST": "db.example", "PROPERTY_DB_NAME": "deeds", "PROPERTY_DB_USER": "reader",
           "PROPERTY_DB_PASSWORD": "not-a-real-password"}
    opts = jdbc_options_from_env(env)
    assert opts["url"] == "jdbc:postgresql://db.example:5432/deeds"
    assert opts["user"] == "reader" and opts["driver"] == "org.postgresql.Driver"
    with pytest.raises(ValueError):
        jdbc_options_from_env({})


def test_text_key_ranges_cover_every_row_once(spark):
    keys = spark.createDataFrame([(None,), ("2009x",), ("2010",), ("2015",), ("2020",), ("2031'",)], "documentid string")
    for cuts in ([], ["2010"], ["2020", "2010", "2010"], ["2031'"]):
        parts = [keys.filter(p) for p in key_ranges("documentid", cuts)]
        assert sum(p.count() for p in parts) == 6


def test_relations_get_declared_types(spark, sf001):
    stored = load_tables(spark, sf001, ["zip_shapes"]).zip_shapes
    as_text = stored.select("*", F.to_json("geometry").alias("g")).drop("geometry").withColumnRenamed("g", "geometry")
    assert sorted_rows(conform(as_text, stored.schema)) == sorted_rows(stored)
    with pytest.raises(ValueError, match="srid"):
        conform(stored.drop("srid"), stored.schema)


def test_rows_of_one_document_may_arrive_in_any_batch(spark, data_dir, scratch):
    t = load_tables(spark, os.path.join(data_dir, "odd"))
    names = ("deed_master", "deed_parties", "deed_legals")
    for turn in range(2):
        inc = IncrementalBuyerSales(spark, f"{scratch}/{turn}", t, bucket_digits=2)
        for k in range(3):
            # Rows are dealt by a hash of the row, so documents are split over the batches.
            dealt = {n: getattr(t, n).filter(F.pmod(F.xxhash64(*getattr(t, n).columns) * (1 - 2 * turn), F.lit(3)) == k) for n in names}
            inc.merge(k + 1, t.with_tables(**dealt))
        cols = ["ptype", "year", *ALL_BANDS]
        assert sorted_rows(inc.result(), cols) == sorted_rows(buyers.sales_by_buyer_type(t), cols)


def test_a_batch_reads_only_the_months_of_its_documents(spark, sf001, scratch, capsys):
    t = load_tables(spark, sf001)
    inc = IncrementalBuyerSales(spark, scratch, t)

    def recorded(prefix):
        return t.with_tables(**{n: getattr(t, n).filter(F.col("documentid").startswith(prefix)) for n in ("deed_master", "deed_parties", "deed_legals")})

    inc.receive(1, recorded("2010"))
    rows = inc.receive(2, recorded("201005")).deed_master
    assert rows.count() == 2 * recorded("201005").deed_master.count() > 0
    rows.explain()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = 201005", capsys.readouterr().out)


def test_only_rows_of_other_batches_are_compared_with_the_documents_of_a_batch(spark, scratch):
    names = ("deed_master", "deed_parties", "deed_legals")

    def batch(*ids):
        return PropertyTables(**{n: _frame(spark, n, [{"documentid": i} for i in ids]) for n in names})

    def ids(rows):
        return sorted(r.documentid for r in rows.collect())

    # Made-up ids: one comes twice, one has signs that folder names cannot hold, two are missing.
    inc = IncrementalBuyerSales(spark, scratch, golden_tables(spark))
    first = inc.receive(1, batch("201005a", "201005a", "201005b", "20/0=%c", "", None))
    for n in names:
        assert ids(getattr(first, n)) == ["20/0=%c", "201005a", "201005a", "201005b"]
        assert not re.search("Join|Exchange", physical(getattr(first, n)))
    second = inc.receive(2, batch("201005a", "201006d"))
    for n in names:
        assert ids(getattr(second, n)) == ["201005a", "201005a", "201005a", "201006d"]
    assert ids(inc.receive(3, batch()).deed_legals) == []


def test_lots_are_numbered_without_gaps(spark):
    lots = spark.createDataFrame([(b,) for b in ("1000010001", "1000010007", "1000010007", "1000020001", "5000010009", None)], "bbl string")
    assert sorted(map(tuple, number_lots(lots).collect())) == [("1000010001", 1), ("1000010007", 2), ("1000010007", 2), ("1000020001", 3), ("5000010009", 4)]


def _doc_batches(t, cuts):
    yr = F.substring(F.col("documentid"), 1, 4).cast("int")
    bounds = [0] + list(cuts) + [10_000]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        cond = (yr >= lo) & (yr < hi)
        yield i + 1, t.with_tables(deed_master=t.deed_master.filter(cond),
                                   deed_parties=t.deed_parties.filter(cond),
                                   deed_legals=t.deed_legals.filter(cond))


@pytest.mark.parametrize("cuts", [(2005, 2012, 2019), (2015,)])
def test_incremental_merges_equal_full_computation(spark, sf001, scratch, cuts):
    t = load_tables(spark, sf001)
    inc = IncrementalBuyerSales(spark, scratch, t, bucket_digits=4)
    for batch_id, batch in _doc_batches(t, cuts):
        inc.merge(batch_id, batch)
    # Replaying a batch changes nothing.
    last_id, last = list(_doc_batches(t, cuts))[-1]
    inc.merge(last_id, last)
    cols = ["ptype", "year", *ALL_BANDS]
    assert sorted_rows(inc.result(), cols) == sorted_rows(buyers.sales_by_buyer_type(t), cols)


def test_document_upserts_in_any_order(spark, data_dir, scratch):
    t = load_tables(spark, os.path.join(data_dir, "odd"), ["deed_master"])
    m = t.deed_master
    # Split on the whole row, so rows tied on modifieddate land in different batches.
    a = m.filter(F.hash(*m.columns) % 2 == 0)
    b = m.filter(F.hash(*m.columns) % 2 != 0)
    upsert_document_versions(spark, f"{scratch}/ab", 1, a)
    ab = upsert_document_versions(spark, f"{scratch}/ab", 2, b)
    upsert_document_versions(spark, f"{scratch}/ba", 1, b)
    ba = upsert_document_versions(spark, f"{scratch}/ba", 2, a)
    full = latest_document_versions(t)
    cols = ["documentid", "doctype", "docdate", "docamount", "modifieddate", "versions"]
    assert sorted_rows(ab, cols) == sorted_rows(ba, cols) == sorted_rows(full, cols)


def _land(spark, t, folder, part, parts):
    m = t.deed_master.filter(F.abs(F.hash("documentid")) % parts == part)
    m.coalesce(1).write.parquet(f"{folder}/chunk={part:03d}")


def test_streaming_sales_by_zip_survives_restart(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    for wave in ((0, 1), (2, 3)):
        for p in wave:
            _land(spark, t, landing, p, 4)
        q = start_sales_by_zip(read_master_stream(spark, f"{landing}/*", 1), lambda: t, store, ckpt)
        q.awaitTermination()
    # A restart with nothing new leaves the result as it is.
    start_sales_by_zip(read_master_stream(spark, f"{landing}/*", 1), lambda: t, store, ckpt).awaitTermination()
    got = zip_sales_store(spark, store).result()
    cols = ["corp_sales", "total_sales", "year", "zipcode"]
    assert sorted_rows(got, cols) == sorted_rows(buyers.sales_by_zip(t), cols)


def test_streaming_sale_points_exactly_once(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ckpt"
    for wave in ((0, 1, 2), (3,)):
        for p in wave:
            _land(spark, t, landing, p, 4)
        start_sale_points(read_master_stream(spark, f"{landing}/*", 2), lambda: t, out, ckpt).awaitTermination()
    start_sale_points(read_master_stream(spark, f"{landing}/*", 2), lambda: t, out, ckpt).awaitTermination()
    got = sale_point_events(spark, out)
    assert sorted_rows(got) == sorted_rows(buyers.sale_points(t))


def test_stream_sees_side_tables_grow(spark, sf001, scratch):
    """Parties and legals appended with each wave are found, though the stream began without them."""
    t = load_tables(spark, sf001)
    landing, side, out, ckpt = f"{scratch}/landing", f"{scratch}/side", f"{scratch}/events", f"{scratch}/ckpt"

    def load():
        return t.with_tables(**{n: spark.read.parquet(f"{side}/{n}") for n in ("deed_parties", "deed_legals")})

    for wave in range(2):
        for n in ("deed_parties", "deed_legals"):
            getattr(t, n).filter(F.abs(F.hash("documentid")) % 2 == wave).write.mode("append").parquet(f"{side}/{n}")
        _land(spark, t, landing, wave, 2)
        start_sale_points(read_master_stream(spark, f"{landing}/*", 2), load, out, ckpt).awaitTermination()
    assert sorted_rows(sale_point_events(spark, out)) == sorted_rows(buyers.sale_points(t))


def test_changed_inputs_start_a_new_report_run(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    before = input_fingerprint(spark, t, DEFAULT_RULES)
    assert before == input_fingerprint(spark, load_tables(spark, sf001), DEFAULT_RULES)
    t.zip_eviction_rates.write.parquet(f"{scratch}/rates")
    changed = t.with_tables(zip_eviction_rates=spark.read.parquet(f"{scratch}/rates"))
    assert len({before, input_fingerprint(spark, changed, DEFAULT_RULES), input_fingerprint(spark, t, INTENDED_RULES)}) == 3


def test_full_report_run_restarts_without_duplicates(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    first = {r.table_name: r.row_count for r in full_report_run(spark, t, scratch, run_id="r1").collect()}
    assert set(first) == set(REPORT_TABLES)
    # Simulate a run stopped while writing one table: its folder has no commit marker.
    tdir = f"{scratch}/run-r1/tables/sales_by_zip"
    os.remove(f"{tdir}/_SUCCESS")
    again = {r.table_name: r.row_count for r in full_report_run(spark, t, scratch, run_id="r1").collect()}
    assert again == first
    assert first["sales_by_buyer_type"] == buyers.sales_by_buyer_type(t).count()
    assert first["sale_points"] == buyers.sale_points(t).count()
    assert glob.glob(f"{scratch}/run-r1/csv/sale_points/*.csv")
    # Tables built from the staged per-document roll-ups equal the direct analyses.
    for name, direct in (("sales_by_buyer_type", buyers.sales_by_buyer_type),
                         ("sales_by_neighborhood", buyers.sales_by_neighborhood),
                         ("sales_by_zip", buyers.sales_by_zip),
                         ("sales_by_transition", transitions.sales_by_transition),
                         ("person_to_corp_by_zip", transitions.person_to_corp_by_zip),
                         ("transition_points", transitions.transition_points)):
        written = spark.read.parquet(f"{scratch}/run-r1/tables/{name}")
        expected = direct(t)
        got = sorted(map(tuple, written.select(*expected.columns).collect()), key=repr)
        assert got == sorted(map(tuple, expected.collect()), key=repr), name


def test_text_keys_are_cut_into_ranges_of_equal_size(spark):
    ids = spark.range(40_000).select(F.when(F.col("id") % 100 == 0, None).when(F.col("id") % 4 == 0, "2011000000").otherwise(
        F.concat((2000 + F.col("id") % 23).cast("string"), F.lpad(F.col("id").cast("string"), 6, "0"))).alias("documentid"))
    cuts = jdbc.quantile_cuts(ids, "documentid", 8)
    parts = [ids.where(condition).count() for condition in jdbc.key_ranges("documentid", cuts)]
    assert sum(parts) == 40_000 and 6 <= len(parts) <= 8
    # A fourth of all rows have one value, which no range can divide.
    assert sorted(parts)[-2] < 2 * 40_000 / 8 and max(parts) < 40_000 / 4 + 2 * 40_000 / 8
    assert jdbc.quantile_cuts(ids.where("documentid IS NULL"), "documentid", 8) == []
    assert jdbc.key_ranges("documentid", []) == ["1 = 1"]
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, "deed_master", {"url": "jdbc:none"}, text_key="documentid")
