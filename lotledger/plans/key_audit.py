"""Keys that link the property tables, and the rows whose key leads nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.sources.tables import PropertyTables

#: (child, parent), both as table.column.
LINKS = (
    ("deed_parties.documentid", "deed_master.documentid"),
    ("deed_legals.documentid", "deed_master.documentid"),
    ("deed_master.documentid", "deed_parties.documentid"),
    ("deed_master.documentid", "deed_legals.documentid"),
    ("deed_legals.bbl", "tax_lots.bbl"),
    ("bldg_registrations.bbl", "tax_lots.bbl"),
    ("eviction_filings.bbl", "tax_lots.bbl"),
    ("rentstab_list.ucbbl", "tax_lots.bbl"),
    ("rentstab_list_v2.ucbbl", "tax_lots.bbl"),
    ("registration_contacts.registrationid", "bldg_registrations.registrationid"),
    ("tax_lots.zipcode", "zip_shapes.zipcode"),
    ("zip_eviction_rates.zipcode", "zip_shapes.zipcode"),
)


def _keys(t: PropertyTables, column: str) -> DataFrame:
    table, name = column.split(".")
    return getattr(t, table).select(F.col(name).cast("string").alias("key"))


def _linked_columns() -> list[list[str]]:
    """The columns of ``LINKS`` in groups, of which no link leads from one to another."""
    groups: list[list[str]] = []
    for link in LINKS:
        near = [g for g in groups if set(link) & set(g)]
        groups = [g for g in groups if g not in near] + [list(dict.fromkeys(c for g in [*near, link] for c in g))]
    return groups


def orphan_keys(t: PropertyTables) -> DataFrame:
    """``child, parent, key, rows``: each key of a child column that its parent column lacks.

    Keys compare exactly. Columns that links connect are counted together, so each
    is read and shuffled once however many links it has, and no join has to hold
    both sides of one. A frequent key moves as one row per task.
    """
    def orphans(columns):
        rows = reduce(DataFrame.unionByName, (_keys(t, c).withColumn("_at", F.lit(i)) for i, c in enumerate(columns)))
        counted = rows.where("key IS NOT NULL").groupBy("key").agg(*(F.count_if(F.col("_at") == i).alias(f"_{i}") for i in range(len(columns))))
        links = [F.when((F.col(f"_{columns.index(c)}") > 0) & (F.col(f"_{columns.index(p)}") == 0),
                        F.struct(F.lit(c).alias("child"), F.lit(p).alias("parent"), F.col(f"_{columns.index(c)}").alias("rows")))
                 for c, p in LINKS if c in columns]
        return counted.select("key", F.explode(F.array_compact(F.array(*links))).alias("_link")).select("_link.child", "_link.parent", "key", "_link.rows")

    return reduce(DataFrame.unionByName, map(orphans, _linked_columns()))


def orphan_key_audit(t: PropertyTables, orphans: DataFrame) -> DataFrame:
    """Per link: rows of the child table, those without a key, orphan rows and distinct orphan keys.

    ``orphans`` is :func:`orphan_keys` of ``t``, computed or read back. Clean links have a row too.
    """
    def totals(child):
        return _keys(t, child).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("key").isNull()).alias("null_keys")).select(
            F.lit(child).alias("child"), F.array(*(F.lit(p) for c, p in LINKS if c == child)).alias("_parents"), "row_count", "null_keys")

    rows = reduce(DataFrame.unionByName, (totals(child) for child in dict.fromkeys(c for c, _ in LINKS)))
    found = orphans.groupBy("child", "parent").agg(F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    return (rows.select("child", F.explode("_parents").alias("parent"), "row_count", "null_keys")
            .join(found, ["child", "parent"], "left").na.fill(0, ["orphan_rows", "orphan_keys"]))
