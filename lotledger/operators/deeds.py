"""Sales, parties and the per-deed roll-up.

Two shapes of work start here.

*Buyer rows* (``party_lot_rows``): every kept buyer of a qualifying deed
paired with every qualifying master row and every lot of the deed.  Counts of
distinct lots only need the *set* of (buyer type, year, lot) triples, so
:func:`buyer_lot_years` reduces buyers and master rows to one row per document
and type or year first, joins the lots on ``documentid``, and gathers the
distinct (type, year) pairs of each lot with a map-side partial aggregate
*before* the lot attributes are joined on ``bbl``.  Very busy lots (large
co-ops on thousands of deeds) then reach the ``bbl`` shuffle once per map
task instead of once per deed, and that one shuffle both removes repeats and
places the keys for the lot join.

*Deed roll-up* (``combined_deeds``): one row per deed with its lots, its
seller names, its buyer names and its latest date, where a side is ``corp``
when any of its names holds a keyword.  Building the party x master x lot
rows of a deed and folding them into strings is quadratic on portfolio
deeds.  :func:`deed_rollup` reduces each table per document instead: the
latest date from the master rows and a ``bit_or`` of keyword bit masks per
side from the parties.  A side is ``corp`` when its mask is non-zero; "the
joined seller names hold every keyword" is "the mask is all ones".  This
equals matching the joined strings because no keyword can match across the
``', '`` separator (checked by :func:`check_rollup_keywords`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.predicates import (
    check_rollup_keywords,
    full_mask,
    is_fiduciary_excluded,
    is_kept_party,
    keyword_mask,
    owner_type,
    sale_year,
)
from lotledger.operators.aggregates import deed_date
from lotledger.operators.filters import filter_amount, filter_doctype, filter_since
from lotledger.operators.joins import join_legals, join_lots, join_parties_master
from lotledger.operators.key_lists import split_by_list
from lotledger.operators.lots import lot_attributes
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.tables import PropertyTables

# ---------------------------------------------------------------------------
# Row-level sets


def sale_rows(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Master rows that count as sales, with all their columns, repeats included."""
    return filter_amount(filter_since(filter_doctype(t.deed_master, rules.doctype), rules.since), rules.min_amount)


def with_rows_of_sales(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> PropertyTables:
    """``t`` without most party and legal rows of documents that are no sales.

    A table of bits finds them where they lie, so they are in no shuffle of the
    joins that follow. A few such rows may stay; those joins drop them.
    """
    sales = sale_rows(t, rules).select("documentid")
    return t.with_tables(deed_parties=split_by_list(t.deed_parties, sales, "documentid")[0],
                         deed_legals=split_by_list(t.deed_legals, sales, "documentid")[0])


def qualifying_deeds(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Master rows that count as sales, repeats included."""
    return sale_rows(t, rules).select("documentid", "doctype", "docdate", "docamount")


def kept_parties(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Party rows of any role that survive the fiduciary exclusion of ``rules.mode``."""
    return (t.deed_parties.filter(is_kept_party("name", rules))
            .select("documentid", "partytype", "name"))


def qualifying_buyers(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kept buyer rows with their owner type."""
    p = kept_parties(t, rules).filter(F.col("partytype") == rules.buyer_role)
    return p.select("documentid", "name", owner_type("name", rules.corp_keywords).alias("ptype"))


def fiduciary_excluded_parties(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Party rows the literal exclusion removes: NULL names and names with every phrase."""
    return (t.deed_parties.filter(is_fiduciary_excluded("name", rules.fiduciary_phrases))
            .select("documentid", "partytype", "name"))


def owner_type_labels(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct non-NULL party name with its owner type.

    The label is a function of the name, so it is computed after the
    distinct (whose partial aggregate collapses very common names map-side).
    """
    names = t.deed_parties.select("name").filter(F.col("name").isNotNull()).distinct()
    return names.select("name", owner_type("name", rules.corp_keywords).alias("ptype"))


def deed_dates(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per document: latest qualifying date, qualifying master rows, distinct years."""
    return (qualifying_deeds(t, rules).groupBy("documentid").agg(
        deed_date("docdate").alias("date"),
        F.count(F.lit(1)).alias("master_rows"),
        F.count_distinct(sale_year("docdate")).alias("years")))


def _legal_lots(t: PropertyTables) -> DataFrame:
    return t.deed_legals.select("documentid", "bbl").filter(F.col("bbl").isNotNull())


# ---------------------------------------------------------------------------
# Buyer rows


def party_lot_rows(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every kept buyer x qualifying master row x legal row of a document, repeats
    multiplying, with lot attributes where the lot is known."""
    buyers = qualifying_buyers(t, rules).select("documentid", "ptype")
    masters = qualifying_deeds(t, rules).select("documentid", "docdate")
    legals = t.deed_legals.select("documentid", "bbl")
    lots = t.tax_lots.select("bbl", "unitsres", "zipcode")
    rows = join_legals(join_parties_master(buyers, masters), legals)
    return (join_lots(rows, lots, "left")
            .select("documentid", "ptype", "docdate", "bbl", "unitsres", "zipcode"))


def buyer_fanout(t: PropertyTables, lots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Buyer rows restricted to the lots of ``lots`` (inner join), repeats kept."""
    buyers = qualifying_buyers(t, rules).select("documentid", "ptype")
    masters = qualifying_deeds(t, rules).select("documentid", "docdate")
    rows = join_legals(join_parties_master(buyers, masters), _legal_lots(t))
    return join_lots(rows, lots, "inner")


def buyer_doc_years(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (documentid, ptype, year) of kept buyers and qualifying master rows.

    Both sides are reduced per ``documentid`` (a document has at most two buyer
    types and a handful of master rows), so they come out hash-partitioned on
    the join key and the join, and the later join with legal rows, add no
    shuffle of their own; the sets are exploded after the join.
    """
    buyers = qualifying_buyers(t, rules).groupBy("documentid").agg(F.collect_set("ptype").alias("_ptypes"))
    years = (qualifying_deeds(t, rules).groupBy("documentid")
             .agg(F.collect_set(sale_year("docdate")).alias("_years")))
    j = buyers.join(years, "documentid")
    return (j.select("documentid", F.explode("_ptypes").alias("ptype"), "_years")
            .select("documentid", "ptype", F.explode("_years").alias("year")))


def buyer_lot_years(t: PropertyTables, lots: DataFrame, rules: Rules = DEFAULT_RULES,
                    doc_years: DataFrame | None = None, narrow: bool = False) -> DataFrame:
    """Distinct (ptype, year, bbl) bought, joined to the in-scope lot attributes of ``lots``.

    This is the input of every distinct-lot count over buyer rows.
    ``doc_years`` is :func:`buyer_doc_years` for ``t`` and ``rules`` when a
    run has already written it; otherwise it is computed.  ``narrow`` says
    that ``lots`` is usually a small share of all lots (a few ZIP codes, the
    rent-stabilized lots): the legal rows are then limited to them before they
    are joined to documents.
    """
    dy = doc_years if doc_years is not None else buyer_doc_years(t, rules)
    legals = _legal_lots(t)
    if narrow:
        legals = legals.join(lots.select("bbl"), "bbl", "left_semi")
    # A lot has at most two buyer types times the years covered.
    return few_keys_per_lot(join_legals(dy, legals), ["ptype", "year"], lots)


def few_keys_per_lot(rows: DataFrame, names, lots: DataFrame) -> DataFrame:
    """Distinct (``bbl``, ``names``) of ``rows``, joined to the lot attributes of ``lots``
    (inner); columns ``bbl``, ``names``, then the other columns of ``lots``.

    For key columns that take few values per lot whatever the data volume
    (owner types, years, calendar days; not documents or names): each lot's
    distinct keys are gathered into a set with a map-side partial aggregate,
    so a lot named on thousands of deeds leaves each task as one row, and
    grouping on ``bbl`` alone leaves the sets partitioned for the lot join.
    The keys thus cross the network once, where a distinct on all the
    columns and then the join would shuffle them twice.
    """
    keys = rows.groupBy("bbl").agg(F.collect_set(F.struct(*names)).alias("_keys"))
    attrs = [c for c in lots.columns if c != "bbl"]
    return (keys.join(lots, "bbl")
            .select("bbl", F.explode("_keys").alias("_k"), *attrs)
            .select("bbl", *[F.col("_k")[n].alias(n) for n in names], *attrs))


def buyer_name_lots(t: PropertyTables, lots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (name, ptype, documentid, bbl) of kept buyers on qualifying deeds, in-scope lots."""
    buyers = qualifying_buyers(t, rules)
    docs = qualifying_deeds(t, rules).groupBy("documentid").agg(F.count(F.lit(1)).alias("_rows")).drop("_rows")
    keys = (join_legals(buyers.join(docs, "documentid"), _legal_lots(t))
            .select("name", "ptype", "documentid", "bbl").distinct())
    return keys.join(lots.select("bbl"), "bbl")


# ---------------------------------------------------------------------------
# Deed roll-up


def deed_rollup(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per document with qualifying master rows and kept parties.

    Columns: ``documentid, date, master_rows, party_rows, has_seller,
    has_buyer, seller_mask, buyer_mask, sellertype, buyertype,
    person_to_corp``.  Lots are not tested here; a deed is a combined deed
    once it also has an in-scope lot, which every join with lots implies.
    """
    kw = rules.corp_keywords
    check_rollup_keywords(kw)
    masters = qualifying_deeds(t, rules).groupBy("documentid").agg(
        deed_date("docdate").alias("date"), F.count(F.lit(1)).alias("master_rows"))
    is_seller = F.col("partytype") == rules.seller_role
    is_buyer = F.col("partytype") == rules.buyer_role
    parties = kept_parties(t, rules).withColumn("mask", keyword_mask("name", kw))
    sides = parties.groupBy("documentid").agg(
        F.count(F.lit(1)).alias("party_rows"),
        F.coalesce(F.bool_or(is_seller), F.lit(False)).alias("has_seller"),
        F.coalesce(F.bool_or(is_buyer), F.lit(False)).alias("has_buyer"),
        F.bit_or(F.when(is_seller, F.col("mask"))).alias("seller_mask"),
        F.bit_or(F.when(is_buyer, F.col("mask"))).alias("buyer_mask"))
    seller_corp = F.coalesce(F.col("seller_mask"), F.lit(0)) != 0
    buyer_corp = F.coalesce(F.col("buyer_mask"), F.lit(0)) != 0
    if rules.intended:
        seller_not_corp = F.col("has_seller") & ~seller_corp
    else:
        seller_not_corp = F.col("has_seller") & (F.col("seller_mask") != full_mask(kw))
    return (masters.join(sides, "documentid").select(
        "documentid", "date", "master_rows", "party_rows", "has_seller", "has_buyer",
        "seller_mask", "buyer_mask",
        F.when(seller_corp, "corp").otherwise("person").alias("sellertype"),
        F.when(buyer_corp, "corp").otherwise("person").alias("buyertype"),
        (seller_not_corp & buyer_corp).alias("person_to_corp")))


def deed_lots(t: PropertyTables, lots: DataFrame) -> DataFrame:
    """Legal rows whose lot is in ``lots`` (repeats kept), with the lot attributes."""
    return _legal_lots(t).join(lots, "bbl")


def deed_lot_keys(t: PropertyTables, lots: DataFrame, cols, rules: Rules = DEFAULT_RULES,
                  rollup: DataFrame | None = None, few_per_lot: bool = False) -> DataFrame:
    """Distinct (deed columns ``cols``, bbl) over in-scope lots, with the lot attributes.

    The distinct runs before the ``bbl`` join, so busy lots are collapsed
    map-side before that shuffle.  With ``few_per_lot`` (the columns take few
    values per lot, such as types and years) the keys are gathered per lot by
    :func:`few_keys_per_lot`, saving a shuffle.  ``rollup`` is
    :func:`deed_rollup` for ``t`` and ``rules`` when a run has already written
    it; otherwise it is computed.
    """
    d = (rollup if rollup is not None else deed_rollup(t, rules)).select("documentid", *cols)
    keep_doc = any(isinstance(c, str) and c == "documentid" for c in cols)
    names = d.columns if keep_doc else [c for c in d.columns if c != "documentid"]
    rows = join_legals(d, _legal_lots(t))
    if few_per_lot and not keep_doc:
        return few_keys_per_lot(rows, names, lots)
    return rows.select(*names, "bbl").distinct().join(lots, "bbl")


def deed_sides(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Per combined deed: date, both owner types and whether each side exists."""
    in_scope = deed_lots(t, lot_attributes(t, min_units).select("bbl")).select("documentid").distinct()
    return (deed_rollup(t, rules).join(in_scope, "documentid", "left_semi")
            .select("documentid", "date", "sellertype", "buyertype", "has_seller", "has_buyer"))


def combined_deeds(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1,
                   located: bool = False) -> DataFrame:
    """One row per deed: ``documentid, bbls, seller, buyer, date``.

    ``bbls`` holds a lot once per combination of kept party, qualifying
    master row and legal row (sorted); ``seller`` and ``buyer`` join the kept
    names of each role once per master row and in-scope legal row, with
    ``', '`` (names sorted, NULL when the side has no kept party).  The
    repeats are produced by ``array_repeat`` from per-document counts, never
    by joining parties to lots.
    """
    masters = qualifying_deeds(t, rules).groupBy("documentid").agg(
        deed_date("docdate").alias("date"), F.count(F.lit(1)).alias("master_rows"))
    parties = kept_parties(t, rules).groupBy("documentid").agg(
        F.count(F.lit(1)).alias("party_rows"),
        F.collect_list(F.when(F.col("partytype") == rules.seller_role, F.col("name"))).alias("sellers"),
        F.collect_list(F.when(F.col("partytype") == rules.buyer_role, F.col("name"))).alias("buyers"))
    lots = deed_lots(t, lot_attributes(t, min_units, located=located).select("bbl"))
    legal = lots.groupBy("documentid").agg(F.collect_list("bbl").alias("legal_bbls"))
    d = masters.join(parties, "documentid").join(legal, "documentid")
    name_reps = F.col("master_rows") * F.size("legal_bbls")

    def repeated(col, times):
        # The short list is sorted, then each element repeated in place.
        return F.flatten(F.transform(F.sort_array(col), lambda v: F.array_repeat(v, times.cast("int"))))

    def joined(col):
        return F.when(F.size(col) > 0, F.array_join(repeated(col, name_reps), ", "))

    bbl_reps = F.col("party_rows") * F.col("master_rows")
    return d.select(
        "documentid",
        repeated("legal_bbls", bbl_reps).alias("bbls"),
        joined("sellers").alias("seller"),
        joined("buyers").alias("buyer"),
        "date")


def deed_lot_rows(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """``combined_deeds`` unnested: one row per element of ``bbls``, repeats kept, with
    both side labels and the lot's units.  The repeats come from counts per
    (deed, lot) expanded with ``sequence``, not from the party x lot product."""
    lots = lot_attributes(t, min_units).select("bbl", "unitsres")
    d = deed_rollup(t, rules).select("documentid", "date", "sellertype", "buyertype",
                                     "party_rows", "master_rows")
    # Legal rows are counted per (deed, lot) after the documentid join, which
    # leaves them partitioned by documentid (unless a hot deed was split), so
    # the count needs no new shuffle.
    per_lot = (join_legals(d, _legal_lots(t))
               .groupBy("documentid", "bbl", "date", "sellertype", "buyertype", "party_rows", "master_rows")
               .agg(F.count(F.lit(1)).alias("legal_rows")))
    reps = (F.col("party_rows") * F.col("master_rows") * F.col("legal_rows")).cast("int")
    rows = per_lot.join(lots, "bbl")
    return (rows.select("documentid", "bbl", "date", "sellertype", "buyertype", "unitsres",
                        F.explode(F.sequence(F.lit(1), reps)).alias("_rep"))
            .drop("_rep"))


def deeds_per_lot(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (documentid, bbl) of deeds with their date and both owner types, whatever the lot."""
    d = deed_rollup(t, rules).select("documentid", "date", "sellertype", "buyertype")
    # The deed's columns are constant per document, so whole rows are distinct per lot and deed.
    return join_legals(d, _legal_lots(t)).distinct()


def lot_sale_history(t: PropertyTables, rules: Rules = DEFAULT_RULES, min_units: int = 1) -> DataFrame:
    """Distinct (bbl, documentid) of combined deeds with the deed's date and both owner types."""
    lots = lot_attributes(t, min_units).select("bbl")
    return deeds_per_lot(t, rules).join(lots, "bbl").select("bbl", "documentid", "date", "sellertype", "buyertype")
