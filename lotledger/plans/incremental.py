"""Refreshing stored results from batches of new recorded documents.

* :class:`IncrementalBuyerSales` keeps ``sales_by_buyer_type`` current.  Rows of
  one document may arrive in different batches and in any order, so received rows
  are kept in buckets of ``documentid``, and the lots of every document that a batch
  touches are found from all its rows.  They are added to stored bitmaps of lots.
* :func:`latest_document_versions` and :func:`upsert_document_versions`
  keep one current row per document, the most recently modified version
  winning (ties broken by a fixed order of the other columns), with the same
  table whatever the order or split of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.operators.deeds import buyer_lot_years
from lotledger.operators.lots import lot_attributes
from lotledger.plans.keystore import latest_version
from lotledger.plans.lot_bitmaps import LotBitmaps
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.sinks import is_committed, partition_values, write_table
from lotledger.sources.tables import PropertyTables

BUYER_GROUPS = ["ptype", "year"]
DOCUMENT_TABLES = ("deed_master", "deed_parties", "deed_legals")


class IncrementalBuyerSales:
    """``sales_by_buyer_type`` maintained batch by batch under ``root``.

    ``lots`` supplies ``tax_lots`` and both rent lists (the lot snapshot the
    bands read); each batch supplies new ``deed_master``, ``deed_parties`` and
    ``deed_legals`` rows. Received rows are kept by month of recording, or by year if
    ``bucket_digits`` is 4, which makes fewer files where there are few rows.
    """

    def __init__(self, spark: SparkSession, root: str, lots: PropertyTables, rules: Rules = DEFAULT_RULES, bucket_digits: int = 6):
        self.spark = spark
        self.bucket_digits = bucket_digits
        self.rules = rules
        self.lots = lots
        self.received = f"{root.rstrip('/')}/received"
        attrs = lot_attributes(lots, min_units=1, rent_stab=True).select("bbl", "unitsres", "rent_stab")
        self.store = LotBitmaps(spark, root, attrs, BUYER_GROUPS)

    def receive(self, batch_id: int, batch: PropertyTables) -> PropertyTables:
        """Keep the rows of a batch; return all rows received of the documents in it.

        A bucket holds the documents whose ids begin with the same digits, which are
        the date of recording. The batch's own rows are all wanted, so only rows of other
        batches in its buckets are compared with its documents.
        """
        arrived, others, buckets = {}, {}, set()
        for name in DOCUMENT_TABLES:
            schema = (getattr(self.lots, name, None) or getattr(batch, name)).schema
            path = f"{self.received}/{name}/batch={batch_id:012d}"
            if not is_committed(self.spark, path):
                rows = getattr(batch, name).withColumn("bucket", F.coalesce(F.substring("documentid", 1, self.bucket_digits), F.lit("")))
                # Tasks gather whole buckets, and several share a very large one.
                write_table(rows.hint("rebalance", "bucket"), path, partition_by=["bucket"])
            # As many as there are recording months, or years, in the batch.
            buckets |= partition_values(self.spark, path, "bucket")
            reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType()), T.StructField("bucket", T.StringType())]))
            stored = reader.parquet(f"{self.received}/{name}")
            own = F.col("batch") == f"{batch_id:012d}"
            arrived[name], others[name] = stored.where(own), stored.where(~own)
        documents = reduce(DataFrame.union, (df.select("documentid") for df in arrived.values())).distinct()
        rows = {}
        for name in DOCUMENT_TABLES:
            mine, near = (df.where(F.col("bucket").isin(buckets)).drop("batch", "bucket") for df in (arrived[name], others[name]))
            rows[name] = mine if near.isEmpty() else mine.union(near.join(documents, "documentid", "left_semi"))
        return batch.with_tables(**rows)

    def document_keys(self, rows: PropertyTables) -> DataFrame:
        """Distinct (buyer type, year, lot) of whole documents."""
        t = self.lots.with_tables(**{n: getattr(rows, n) for n in DOCUMENT_TABLES})
        scope = lot_attributes(self.lots, min_units=1).select("bbl")
        return buyer_lot_years(t, scope, self.rules).select("ptype", "year", "bbl")

    def merge(self, batch_id: int, batch: PropertyTables) -> None:
        """Merge what a batch adds into the result table (idempotent per id)."""
        self.store.merge(batch_id, self.document_keys(self.receive(batch_id, batch)))

    def result(self) -> DataFrame | None:
        return self.store.result()


def _version_rows(master: DataFrame) -> DataFrame:
    return master.select("documentid", "doctype", "docdate", "docamount", "modifieddate",
                         F.lit(1).cast("bigint").alias("versions"))


# Among rows tied on ``modifieddate`` the winner has a ``docdate``, then the later
# one, then a ``docamount``, the larger one, then a ``doctype``, the greater one.
TIE_BREAK = ("docdate", "docamount", "doctype")


def version_order() -> F.Column:
    """Total order of a document's rows: ``modifieddate``, then :data:`TIE_BREAK`.

    Rows equal under it have equal values, so the winner does not depend on
    the order or split in which rows arrive, nor on which task attempt ran.
    """
    parts = [F.col("modifieddate")]
    for c in TIE_BREAK:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def _merge_versions(rows: DataFrame) -> DataFrame:
    """One row per document: the values of its latest ``modifieddate``, version counts summed."""
    latest = F.max_by(F.struct("doctype", "docdate", "docamount", "modifieddate"), version_order())
    return (rows.groupBy("documentid")
            .agg(latest.alias("_v"), F.sum("versions").cast("bigint").alias("versions"))
            .select("documentid", "_v.doctype", "_v.docdate", "_v.docamount", "_v.modifieddate", "versions"))


def latest_document_versions(t: PropertyTables) -> DataFrame:
    """The current row of each document and how many rows it has, repeats counted."""
    return _merge_versions(_version_rows(t.deed_master))


def upsert_document_versions(spark: SparkSession, root: str, batch_id: int, master_rows: DataFrame) -> DataFrame:
    """Upsert a batch of master rows into the document table under ``root``.

    The new version is the previous table and the batch merged per document
    (max-by is associative and version counts add), written whole to its own
    folder; re-running a batch id leaves the table unchanged.
    """
    path = f"{root.rstrip('/')}/v={batch_id:012d}"
    if not is_committed(spark, path):
        prior = latest_version(spark, root, before=batch_id)
        rows = _version_rows(master_rows)
        if prior is not None:
            prev = spark.read.parquet(f"{root.rstrip('/')}/v={prior:012d}")
            rows = prev.unionByName(rows)
        write_table(_merge_versions(rows), path)
    return spark.read.parquet(path)
