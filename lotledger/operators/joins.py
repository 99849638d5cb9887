"""The single-key equi-joins the analyses are built from.

Each is a plain DataFrame join, so Spark picks the algorithm: a broadcast
hash join when one side is measured below ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks with runtime sizes), otherwise a sort-merge
join whose skewed partitions adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.lots import flag_stabilized

#: A key is hot when it holds more than this share of all rows; fewer than
#: 1 / HOT_SHARE keys can be.
HOT_SHARE = 0.001
#: One row in this many is counted to find the hot keys.
COUNTED_ONE_IN = 20
#: Counted rows below which a key is never hot: any task can take so few.
LEAST_COUNTED = 20


def join_parties_master(parties: DataFrame, master: DataFrame) -> DataFrame:
    """Each party with each master row of its document (inner)."""
    return parties.join(master, "documentid")


def join_legals(df: DataFrame, legals: DataFrame) -> DataFrame:
    """Each row with each legal (lot) row of its document: many-to-many, inner.

    ``df`` holds a few rows per document (a roll-up, or its parties); a
    document carrying a large share of all legal rows is split over several
    tasks by the hash of ``bbl`` (see :func:`join_spreading_hot_keys`).
    Columns are those of ``df.join(legals, "documentid")``.
    """
    cols = ["documentid"] + [c for c in df.columns if c != "documentid"] + \
        [c for c in legals.columns if c != "documentid"]
    return join_spreading_hot_keys(legals, df, "documentid", ["bbl"]).select(*cols)


def hot_keys(rows: DataFrame, key: str, spread_by: Sequence[str], share: float = HOT_SHARE,
             one_in: int = COUNTED_ONE_IN) -> DataFrame:
    """Keys with more than ``share`` of ``rows``, and how many parts to split each into.

    The rows are counted over a sample chosen by a hash of their key and
    ``spread_by`` columns, so the count's shuffle is ``one_in`` times smaller than
    the join's. Fewer than ``1 / share`` keys can qualify, whatever the table's
    size. ``_parts`` leaves each part about ``share`` of the rows. The list only
    steers where rows go, so an estimate is enough.  Keys with only a few hundred
    rows are left out: they cannot hold up a task.
    """
    sampled = rows.filter(F.pmod(F.xxhash64(key, *spread_by), F.lit(one_in)) == 0)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = sampled.agg(F.count(F.lit(1)) * F.lit(share)).scalar()
    return counts.filter((F.col("_n") > limit) & (F.col("_n") >= LEAST_COUNTED)).select(
        key, F.greatest(F.ceil(F.col("_n") / limit), F.lit(2)).cast("int").alias("_parts"))


def join_spreading_hot_keys(rows: DataFrame, per_key: DataFrame, key: str,
                            spread_by: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` (many per key) with ``per_key`` (few per key), with hot
    keys split over several tasks.

    Adaptive execution splits a skewed join partition only when both inputs
    are plain shuffles; here ``per_key`` is usually an aggregate or a join
    already partitioned on ``key``, so a key holding a large share of
    ``rows`` (a portfolio deed with most of the legal rows) would be joined
    in one task.  Instead, a small job lists the hot keys first (:func:`hot_keys`,
    fewer than 1,000 rows).  Rows of a hot key get a salt from a hash of
    ``spread_by`` (stable across task retries); the ``per_key`` rows of a hot key
    are repeated once per salt.  Other keys keep salt 0, so their rows are not
    copied.  Without hot keys this is a plain join.

    Columns are those of ``rows.join(per_key, key)``.
    """
    hot = hot_keys(rows, key, spread_by)
    found = hot.collect()
    if not found:
        return rows.join(per_key, key)
    listed = F.broadcast(rows.sparkSession.createDataFrame(found, hot.schema))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    salted = (rows.join(listed, key, "left")
              .withColumn("_salt", F.pmod(F.xxhash64(*spread_by), parts.cast("long")).cast("int"))
              .drop("_parts"))
    copies = (per_key.join(listed, key, "left")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1)))
              .drop("_parts"))
    return salted.join(copies, [key, "_salt"]).drop("_salt")


def join_lots(df: DataFrame, lots: DataFrame, how: str = "left") -> DataFrame:
    """Lot attributes by exact ``bbl``; left keeps rows whose lot is unknown."""
    return df.join(lots, "bbl", how)


def join_contacts(registrations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Registrations with their contacts; registrations without contacts stay."""
    return registrations.join(contacts, "registrationid", "left")


def join_registered_lots(lots: DataFrame, owners: DataFrame) -> DataFrame:
    """Lots joined to a per-lot aggregate (one row per ``bbl``), so units count once."""
    return lots.join(owners, "bbl")


def join_zip_stock(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach the per-ZIP lot stock; a NULL ZIP finds no stock."""
    return df.join(stock, "zipcode", "left")


__all__ = [
    "flag_stabilized",
    "hot_keys",
    "join_spreading_hot_keys",
    "join_contacts",
    "join_legals",
    "join_lots",
    "join_parties_master",
    "join_registered_lots",
    "join_zip_stock",
]
