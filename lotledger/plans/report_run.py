"""The end-to-end run: every analysis, report and layer written as a result table.

Layout under ``{out_dir}/run-<run_id>``::

    staging/<table>      qualifying master rows and the parties and legals of their documents
    staging/deed_rollup  per document: date and owner type of each side
    staging/doc_years    per document: buyer types and sale years
    tables/<name>        one folder per result table
    csv/<name>           CSV exports of the located events

Tables are written whole through the file commit protocol and a committed
folder (with ``_SUCCESS``) is never written again, so a run stopped midway
and started again with the same ``run_id`` writes only what is missing and
ends with the same tables as an uninterrupted run: none missing, doubled or
partly written.  Without a ``run_id`` it is a fingerprint of the input files and
the rules, so changed inputs or rules write a new set of tables, and nothing is
ever appended to an old one.

Derived tables read the written analyses instead of recomputing them, which
also cuts their lineage.  Staging the sale inputs once prunes the master,
party and legal tables to qualifying deeds a single time rather than in each
of the analyses that filter them the same way, and the two per-document
tables (the deed roll-up, and buyer types and years) are aggregated once and
read by the three deed-side and the three buyer-side counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.deeds import buyer_doc_years, deed_rollup, with_rows_of_sales
from lotledger.operators.filters import filter_amount, filter_doctype, filter_since
from lotledger.operators.geometry import base_map_layer, simplify_boundaries
from lotledger.operators.joins import join_legals
from lotledger.operators.registrations import corporate_unit_share
from lotledger.plans import buyers, reports, transitions
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.sinks import file_version, is_committed, write_csv, write_table
from lotledger.sources.tables import PropertyTables

ANALYSES = (
    "corporate_unit_share", "sales_by_buyer_type", "sales_by_transition", "sales_by_neighborhood",
    "sales_by_zip", "person_to_corp_by_zip", "sale_points", "transition_points",
)
DERIVED = (
    "transition_sales_long", "neighborhood_sales_long", "predominant_buyer_by_zip",
    "predominant_buyer_in_years", "zip_conversion_rate", "zip_conversion_layer", "zip_eviction_layer",
)
SERIES = ("buyer_trend_series", "transition_trend_series")
LAYERS = ("base_map_layer",)
REPORT_TABLES = ANALYSES + DERIVED + SERIES + LAYERS
CSV_EXPORTS = ("sale_points", "transition_points")


def stage_sale_inputs(spark: SparkSession, t: PropertyTables, path: str, rules: Rules = DEFAULT_RULES) -> PropertyTables:
    """Write qualifying master rows and the party and legal rows of their documents.

    Every sales analysis joins parties and legals to qualifying master rows
    on ``documentid``, so the staged bundle gives the same results.
    """
    master = filter_amount(filter_since(filter_doctype(t.deed_master, rules.doctype), rules.since),
                           rules.min_amount)
    docs = master.select("documentid").distinct()
    near = with_rows_of_sales(t, rules)
    staged = {
        "deed_master": master,
        "deed_parties": near.deed_parties.join(docs, "documentid", "left_semi"),
        "deed_legals": join_legals(docs, near.deed_legals).select(*t.deed_legals.columns),
    }
    out = {}
    for name, df in staged.items():
        p = f"{path}/{name}"
        if not is_committed(spark, p):
            write_table(df, p)
        out[name] = spark.read.schema(t.as_dict()[name].schema).parquet(p)
    return t.with_tables(**out)


def input_fingerprint(spark: SparkSession, t: PropertyTables, rules: Rules) -> str:
    """A digest of the rules and of every input file's path, length and time of change."""
    digest = hashlib.sha256(repr(rules).encode())
    for name, df in sorted(t.as_dict().items()):
        digest.update(name.encode())
        for path in sorted(df.inputFiles()):
            digest.update(repr((path, *file_version(spark, path))).encode())
    return digest.hexdigest()[:16]


def full_report_run(spark: SparkSession, t: PropertyTables, out_dir: str, run_id: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run every analysis, derived dataset, series and the base map; return
    ``table_name, row_count`` of each written table."""
    run_id = run_id or input_fingerprint(spark, t, rules)
    run_dir = f"{out_dir.rstrip('/')}/run-{run_id}"
    s = stage_sale_inputs(spark, t, f"{run_dir}/staging", rules)
    paths: dict[str, str] = {}

    def produce(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{run_dir}/tables/{name}"
        if not is_committed(spark, path):
            write_table(build(), path)
        paths[name] = path
        return spark.read.parquet(path)

    def staged(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{run_dir}/staging/{name}"
        if not is_committed(spark, path):
            write_table(build(), path)
        return spark.read.parquet(path)

    rollup = staged("deed_rollup", lambda: deed_rollup(s, rules))
    doc_years = staged("doc_years", lambda: buyer_doc_years(s, rules))

    produce("corporate_unit_share", lambda: corporate_unit_share(t))
    sbt = produce("sales_by_buyer_type", lambda: buyers.sales_by_buyer_type(s, rules, doc_years=doc_years))
    tr = produce("sales_by_transition", lambda: transitions.sales_by_transition(s, rules, rollup=rollup))
    nb = produce("sales_by_neighborhood", lambda: buyers.sales_by_neighborhood(s, rules, doc_years=doc_years))
    zs = produce("sales_by_zip", lambda: buyers.sales_by_zip(s, rules, doc_years=doc_years))
    p2c = produce("person_to_corp_by_zip",
                  lambda: transitions.person_to_corp_by_zip(s, rules, rollup=rollup))
    sp = produce("sale_points", lambda: buyers.sale_points(s, rules))
    tp = produce("transition_points", lambda: transitions.transition_points(s, rules, rollup=rollup))

    full = t.zip_shapes
    produce("transition_sales_long", lambda: reports.transition_sales_long(tr))
    produce("neighborhood_sales_long", lambda: reports.neighborhood_sales_long(nb))
    produce("predominant_buyer_by_zip", lambda: reports.predominant_buyer_by_zip(zs, simplify_boundaries(t)))
    produce("predominant_buyer_in_years", lambda: reports.predominant_buyer_in_years(zs, full))
    conv = produce("zip_conversion_rate", lambda: reports.zip_conversion_rate(p2c))
    produce("zip_conversion_layer", lambda: reports.zip_conversion_layer(conv, full))
    produce("zip_eviction_layer", lambda: reports.zip_eviction_layer(t.zip_eviction_rates, full))
    produce("buyer_trend_series", lambda: reports.buyer_trend_series(sbt))
    produce("transition_trend_series", lambda: reports.transition_trend_series(tr))
    produce("base_map_layer", lambda: base_map_layer(t))

    for name, df in (("sale_points", sp), ("transition_points", tp)):
        cpath = f"{run_dir}/csv/{name}"
        if not is_committed(spark, cpath):
            write_csv(df, cpath)

    counts = [spark.read.parquet(paths[n]).groupBy().count()
              .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count"))
              for n in REPORT_TABLES]
    return reduce(DataFrame.unionByName, counts)
