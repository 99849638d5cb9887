"""Sales analyses kept current while recorded documents arrive as a stream.

``deed_master`` is the stream; parties, legals and lots are tables that each
micro-batch loads afresh, so rows appended while the stream runs are seen.  A
document's parties and legals must be there when its master row is.  Both jobs
are exactly-once across a stop and restart from their checkpoint:

* :func:`start_sale_points` writes each micro-batch's events to a folder of its
  own, which a replayed batch writes again.
* :func:`start_sales_by_zip` stores each micro-batch's distinct
  (year, ZIP, lot, corporate) keys under the batch id and recounts only
  the touched years (:class:`~lotledger.plans.keystore.DistinctKeyStore`),
  so a replayed batch rewrites its own folders and never double counts.
  Late rows, dated years before they were recorded, count in their own
  year: no watermark drops them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.operators.deeds import buyer_lot_years, qualifying_deeds, with_rows_of_sales
from lotledger.operators.lots import lot_attributes
from lotledger.plans.buyers import sale_points
from lotledger.plans.keystore import DistinctKeyStore
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.schemas import DEED_MASTER
from lotledger.sources.sinks import write_table
from lotledger.sources.tables import PropertyTables

ZIP_GROUPS = ["year", "zipcode"]


def read_master_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``deed_master`` rows arriving as Parquet files under ``path`` (a folder or glob)."""
    r = spark.readStream.schema(DEED_MASTER)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


@contextmanager
def arrived_sales(t: PropertyTables, master_batch: DataFrame, rules: Rules = DEFAULT_RULES) -> Iterator[PropertyTables]:
    """The sales of a micro-batch as ``deed_master``, with their party and legal rows.

    The sales and their legal rows are read repeatedly by the analyses, so both are kept
    on the executors' disks until the block ends. Ids begin with the date of recording:
    of party and legal tables that grow in this order, only the files are read that hold
    ids between the least and the greatest one of the batch.
    """
    sales = qualifying_deeds(t.with_tables(deed_master=master_batch), rules).persist(StorageLevel.DISK_ONLY)
    kept = [sales]
    try:
        least, greatest = sales.agg(F.min("documentid"), F.max("documentid")).first()
        near = {n: getattr(t, n).where(F.col("documentid").between(least, greatest)) for n in ("deed_parties", "deed_legals")}
        arrived = with_rows_of_sales(t.with_tables(deed_master=sales, **near), rules)
        kept.append(arrived.deed_legals.select("documentid", "bbl").persist(StorageLevel.DISK_ONLY))
        yield arrived.with_tables(deed_legals=kept[-1])
    finally:
        for rows in kept:
            rows.unpersist()


def _zip_counts(keys: DataFrame) -> DataFrame:
    per_lot = keys.groupBy("year", "zipcode", "bbl").agg(F.bool_or("corp").alias("corp"))
    return (per_lot.groupBy("year", "zipcode")
            .agg(F.count_if("corp").alias("corp_sales"), F.count(F.lit(1)).alias("total_sales"))
            .select("corp_sales", "total_sales", "year", "zipcode"))


def zip_sales_store(spark: SparkSession, root: str) -> DistinctKeyStore:
    return DistinctKeyStore(spark, root, ZIP_GROUPS, _zip_counts)


def zip_sale_keys(t: PropertyTables, master_batch: DataFrame, rules: Rules = DEFAULT_RULES,
                  min_units: int = 3) -> DataFrame:
    """Distinct (year, zipcode, bbl, corp) keys contributed by a batch of master rows."""
    return zip_lot_keys(with_rows_of_sales(t.with_tables(deed_master=master_batch), rules), rules, min_units)


def zip_lot_keys(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Distinct (year, zipcode, bbl, corp) keys of all sales in ``t``."""
    lots = lot_attributes(t, min_units=min_units, with_zip=True).select("bbl", "zipcode")
    rows = buyer_lot_years(t, lots, rules)
    return rows.select("year", "zipcode", "bbl", (F.col("ptype") == "corp").alias("corp")).distinct()


def start_sales_by_zip(master_stream: DataFrame, load: Callable[[], PropertyTables], store_root: str, checkpoint: str,
                       rules: Rules = DEFAULT_RULES, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the job that keeps ``sales_by_zip`` current under ``store_root``.

    ``load`` returns the tables other than ``deed_master`` as they are now.  The
    current result is ``zip_sales_store(spark, store_root).result()``.
    """
    spark = master_stream.sparkSession
    store = zip_sales_store(spark, store_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with arrived_sales(load(), batch, rules) as arrived:
            store.merge(batch_id, zip_lot_keys(arrived, rules))

    w = master_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def start_sale_points(master_stream: DataFrame, load: Callable[[], PropertyTables], out_path: str, checkpoint: str,
                      rules: Rules = DEFAULT_RULES, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the job adding ``sale_points`` events of arriving documents under ``out_path``.

    ``load`` is as in :func:`start_sales_by_zip`; :func:`sale_point_events` reads the events.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with arrived_sales(load(), batch, rules) as arrived:
            write_table(sale_points(arrived, rules), f"{out_path}/batch={batch_id:012d}")

    w = master_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def sale_point_events(spark: SparkSession, out_path: str) -> DataFrame:
    """All events that :func:`start_sale_points` has written."""
    return spark.read.parquet(f"{out_path}/batch=*")
