"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler or a notebook calls.  Each loads the
tables it reads (lazily, with declared schemas) and returns the lazy result;
jobs that write tables put them in a fresh folder inside the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import deeds as _deeds
from lotledger.operators import geometry as _geo
from lotledger.operators import lots as _lots
from lotledger.operators import registrations as _regs
from lotledger.plans import after_sales as _after
from lotledger.plans import buyers as _buyers
from lotledger.plans import completeness as _complete
from lotledger.plans import incremental as _incr
from lotledger.plans import key_audit as _audit
from lotledger.plans import loading as _loading
from lotledger.plans import map_layers as _maps
from lotledger.plans import portfolios as _portfolios
from lotledger.plans import prices as _prices
from lotledger.plans import purchase_risk as _risk
from lotledger.plans import report_run as _run
from lotledger.plans import reports as _reports
from lotledger.plans import transitions as _trans
from lotledger.rules import DEFAULT_RULES, INTENDED_RULES, Rules
from lotledger.session import new_run_dir, shared_work_dir
from lotledger.sources import sql_files as _sql
from lotledger.sources.sinks import write_csv, write_table
from lotledger.sources.schemas import TABLE_NAMES
from lotledger.sources.tables import PropertyTables, load_tables

_log = logging.getLogger(__name__)

EXAMPLE_SQL = os.path.join(os.path.dirname(__file__), "sql", "documents_by_type_and_year.sql")


def _t(spark: SparkSession, source: str, *names: str) -> PropertyTables:
    return load_tables(spark, source, names or None)


def _conversion(t: PropertyTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    counts = _trans.person_to_corp_by_zip(t, rules, period=_reports.CONVERSION_PERIOD)
    return _reports.zip_conversion_rate(counts)


# Analyses ------------------------------------------------------------------

def corporate_unit_share(spark, source) -> DataFrame:
    return _regs.corporate_unit_share(_t(spark, source, "bldg_registrations", "registration_contacts", "tax_lots"))


def sales_by_buyer_type(spark, source) -> DataFrame:
    return _buyers.sales_by_buyer_type(_t(spark, source))


def sales_by_transition(spark, source) -> DataFrame:
    return _trans.sales_by_transition(_t(spark, source))


def sales_by_neighborhood(spark, source) -> DataFrame:
    return _buyers.sales_by_neighborhood(_t(spark, source))


def sales_by_zip(spark, source) -> DataFrame:
    return _buyers.sales_by_zip(_t(spark, source))


def person_to_corp_by_zip(spark, source) -> DataFrame:
    return _trans.person_to_corp_by_zip(_t(spark, source))


def _exported(spark, name: str, rows: DataFrame) -> DataFrame:
    """``rows``, computed once into a table of the shared work folder and exported from there as CSV."""
    folder = new_run_dir(spark, name)
    write_table(rows, f"{folder}/table")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/table")
    write_csv(rows, f"{folder}/csv")
    return rows


def sale_points(spark, source) -> DataFrame:
    return _exported(spark, "sale_points", _buyers.sale_points(_t(spark, source)))


def transition_points(spark, source) -> DataFrame:
    return _exported(spark, "transition_points", _trans.transition_points(_t(spark, source)))


# Variants ------------------------------------------------------------------

def sales_by_buyer_type_intended(spark, source) -> DataFrame:
    return _buyers.sales_by_buyer_type(_t(spark, source), INTENDED_RULES)


def sales_by_transition_intended(spark, source) -> DataFrame:
    return _trans.sales_by_transition(_t(spark, source), INTENDED_RULES)


def person_to_corp_by_zip_intended(spark, source) -> DataFrame:
    return _trans.person_to_corp_by_zip(_t(spark, source), INTENDED_RULES)


def transition_points_intended(spark, source) -> DataFrame:
    return _trans.transition_points(_t(spark, source), INTENDED_RULES)


def zip_conversion_rate_intended(spark, source) -> DataFrame:
    return _conversion(_t(spark, source), INTENDED_RULES)


def sales_by_buyer_type_for_zips(spark, source) -> DataFrame:
    return _buyers.sales_by_buyer_type_for_zips(_t(spark, source))


def transition_matrix_by_year(spark, source) -> DataFrame:
    return _trans.transition_matrix_by_year(_t(spark, source))


def sales_by_zip_all_sizes(spark, source) -> DataFrame:
    return _buyers.sales_by_zip_all_sizes(_t(spark, source))


def approx_sales_by_zip(spark, source) -> DataFrame:
    return _buyers.approx_sales_by_zip(_t(spark, source))


# Building blocks -----------------------------------------------------------

def combined_deeds(spark, source) -> DataFrame:
    return _deeds.combined_deeds(_t(spark, source))


def deed_lot_rows(spark, source) -> DataFrame:
    return _deeds.deed_lot_rows(_t(spark, source))


def deed_sides(spark, source) -> DataFrame:
    return _deeds.deed_sides(_t(spark, source))


def deed_dates(spark, source) -> DataFrame:
    return _deeds.deed_dates(_t(spark, source, "deed_master"))


def lot_sale_history(spark, source) -> DataFrame:
    return _deeds.lot_sale_history(_t(spark, source))


def party_lot_rows(spark, source) -> DataFrame:
    return _deeds.party_lot_rows(_t(spark, source))


def qualifying_deeds(spark, source) -> DataFrame:
    return _deeds.qualifying_deeds(_t(spark, source, "deed_master"))


def qualifying_buyers(spark, source) -> DataFrame:
    return _deeds.qualifying_buyers(_t(spark, source, "deed_parties"))


def owner_type_labels(spark, source) -> DataFrame:
    return _deeds.owner_type_labels(_t(spark, source, "deed_parties"))


def fiduciary_excluded_parties(spark, source) -> DataFrame:
    return _deeds.fiduciary_excluded_parties(_t(spark, source, "deed_parties"))


def corporate_owner_counts(spark, source) -> DataFrame:
    return _regs.corporate_owner_counts(_t(spark, source, "bldg_registrations", "registration_contacts"))


def registered_lot_units(spark, source) -> DataFrame:
    return _regs.registered_lot_units(_t(spark, source, "bldg_registrations", "registration_contacts", "tax_lots"))


def registered_corp_share_by_zip(spark, source) -> DataFrame:
    return _regs.registered_corp_share_by_zip(
        _t(spark, source, "bldg_registrations", "registration_contacts", "tax_lots"))


def out_of_state_corp_owners_by_zip(spark, source) -> DataFrame:
    return _regs.out_of_state_corp_owners_by_zip(
        _t(spark, source, "bldg_registrations", "registration_contacts", "tax_lots"))


def zip_stock(spark, source) -> DataFrame:
    return _lots.zip_stock(_t(spark, source, "tax_lots"))


def residential_lots(spark, source) -> DataFrame:
    return _lots.residential_lots(_t(spark, source, "tax_lots"))


def located_lots(spark, source) -> DataFrame:
    return _lots.located_lots(_t(spark, source, "tax_lots"))


def lots_with_zip(spark, source) -> DataFrame:
    return _lots.lots_with_zip(_t(spark, source, "tax_lots"))


def neighborhood_lots(spark, source) -> DataFrame:
    return _lots.neighborhood_lots(_t(spark, source, "tax_lots"))


def stabilized_lots(spark, source) -> DataFrame:
    return _lots.stabilized_lots(_t(spark, source, "rentstab_list", "rentstab_list_v2"))


def flag_stabilized_lots(spark, source) -> DataFrame:
    return _lots.flag_stabilized_lots(_t(spark, source, "tax_lots", "rentstab_list", "rentstab_list_v2"))


def validate_lot_keys(spark, source) -> DataFrame:
    return _lots.validate_lot_keys(_t(spark, source, "tax_lots"))


# Further analyses ----------------------------------------------------------

def lots_sold_by_year(spark, source) -> DataFrame:
    return _buyers.lots_sold_by_year(_t(spark, source))


def corporate_share_by_year(spark, source) -> DataFrame:
    return _buyers.corporate_share_by_year(_t(spark, source))


def rent_stab_corp_purchases_by_zip(spark, source) -> DataFrame:
    return _buyers.rent_stab_corp_purchases_by_zip(_t(spark, source))


def top_corporate_buyers(spark, source) -> DataFrame:
    return _buyers.top_corporate_buyers(_t(spark, source))


def corporate_buyer_concentration(spark, source) -> DataFrame:
    return _buyers.corporate_buyer_concentration(_t(spark, source))


def corporate_buyer_portfolio_growth(spark, source) -> DataFrame:
    return _buyers.corporate_buyer_portfolio_growth(_t(spark, source))


def corporate_share_by_borough(spark, source) -> DataFrame:
    return _buyers.corporate_share_by_borough(_t(spark, source))


def corporate_share_by_building_era(spark, source) -> DataFrame:
    return _buyers.corporate_share_by_building_era(_t(spark, source))


def registered_owner_vs_deed_buyer(spark, source) -> DataFrame:
    return _buyers.registered_owner_vs_deed_buyer(_t(spark, source))


def sale_points_projected(spark, source) -> DataFrame:
    return _buyers.sale_points_projected(_t(spark, source))


def portfolio_deeds_by_year(spark, source) -> DataFrame:
    return _trans.portfolio_deeds_by_year(_t(spark, source))


def repeat_sale_lots(spark, source) -> DataFrame:
    return _trans.repeat_sale_lots(_t(spark, source))


def stabilized_units_bought_by_corp(spark, source) -> DataFrame:
    return _buyers.stabilized_units_bought_by_corp(_t(spark, source))


def owner_tenure_by_lot(spark, source) -> DataFrame:
    return _trans.owner_tenure_by_lot(_t(spark, source))


def holding_period_by_owner_type(spark, source) -> DataFrame:
    return _trans.holding_period_by_owner_type(_t(spark, source))


def owner_portfolios(spark, source) -> DataFrame:
    return _portfolios.owner_portfolios(
        _t(spark, source, "bldg_registrations", "registration_contacts", "tax_lots"))


def corporate_held_stock_by_year(spark, source) -> DataFrame:
    return _after.corporate_held_stock_by_year(_t(spark, source))


def evictions_after_purchase(spark, source) -> DataFrame:
    return _after.evictions_after_purchase(_t(spark, source, *TABLE_NAMES, "eviction_filings"))


def eviction_filing_rates_by_zip(spark, source) -> DataFrame:
    return _after.eviction_filing_rates_by_zip(_t(spark, source, "tax_lots", "eviction_filings"))


def stabilized_units_after_purchase(spark, source) -> DataFrame:
    return _after.stabilized_units_after_purchase(_t(spark, source))


def evictions_by_portfolio(spark, source) -> DataFrame:
    return _portfolios.evictions_by_portfolio(
        _t(spark, source, "bldg_registrations", "registration_contacts", "tax_lots", "eviction_filings"))


def building_profiles(spark, source) -> DataFrame:
    return _portfolios.building_profiles(_t(spark, source, *TABLE_NAMES, "eviction_filings"))


def purchase_financing(spark, source) -> DataFrame:
    return _prices.purchase_financing(_t(spark, source))


def repeat_sale_price_index(spark, source) -> DataFrame:
    return _prices.repeat_sale_price_index(_t(spark, source))


def recent_sales_completeness(spark, source) -> DataFrame:
    return _complete.recent_sales_completeness(_t(spark, source))


def corporate_buying_hotspots(spark, source) -> DataFrame:
    return _maps.corporate_buying_hotspots(_t(spark, source))


def corporate_purchase_risk(spark, source) -> DataFrame:
    """Write the risks, and beside them the table ``ranking``, which tells how well they rank the buildings bought."""
    folder = new_run_dir(spark, "corporate_purchase_risk")
    risks = _risk.corporate_purchase_risk(_t(spark, source))
    write_table(risks, f"{folder}/risks")
    risks = spark.read.schema(risks.schema).parquet(f"{folder}/risks")
    write_table(_risk.ranking_quality(risks), f"{folder}/ranking")
    quality = spark.read.parquet(f"{folder}/ranking").first()
    _log.info("%s of %s buildings were bought; AUC of their risks: %s", quality.bought, quality.buildings, quality.auc)
    return risks


def orphan_key_audit(spark, source) -> DataFrame:
    """Write the orphan keys of every link as a table, and return the counts per link."""
    t = _t(spark, source, *TABLE_NAMES, "eviction_filings")
    path = f"{new_run_dir(spark, 'orphan_key_audit')}/orphan_keys"
    _audit.orphan_keys(t).write.parquet(path)
    return _audit.orphan_key_audit(t, spark.read.parquet(path))


def latest_document_versions(spark, source) -> DataFrame:
    """Upsert the document rows into a new document table and return it."""
    rows = _t(spark, source, "deed_master").deed_master
    return _incr.upsert_document_versions(spark, new_run_dir(spark, "latest_document_versions"), 1, rows)


# Reports and layers --------------------------------------------------------

def transition_sales_long(spark, source) -> DataFrame:
    return _reports.transition_sales_long(_trans.sales_by_transition(_t(spark, source)))


def neighborhood_sales_long(spark, source) -> DataFrame:
    return _reports.neighborhood_sales_long(_buyers.sales_by_neighborhood(_t(spark, source)))


def predominant_buyer_by_zip(spark, source) -> DataFrame:
    t = _t(spark, source)
    return _reports.predominant_buyer_by_zip(_buyers.sales_by_zip(t), _geo.simplify_boundaries(t))


def predominant_buyer_in_years(spark, source) -> DataFrame:
    t = _t(spark, source)
    return _reports.predominant_buyer_in_years(_buyers.sales_by_zip(t, years=_reports.COMPARED_YEARS), t.zip_shapes)


def zip_conversion_rate(spark, source) -> DataFrame:
    return _conversion(_t(spark, source))


def zip_conversion_layer(spark, source) -> DataFrame:
    t = _t(spark, source)
    return _reports.zip_conversion_layer(_conversion(t), t.zip_shapes)


def zip_eviction_layer(spark, source) -> DataFrame:
    t = _t(spark, source, "zip_shapes", "zip_eviction_rates")
    return _reports.zip_eviction_layer(t.zip_eviction_rates, t.zip_shapes)


def eviction_vs_conversion_by_zip(spark, source) -> DataFrame:
    t = _t(spark, source)
    return _reports.eviction_vs_conversion_by_zip(_conversion(t), t.zip_eviction_rates)


def buyer_trend_series(spark, source) -> DataFrame:
    return _reports.buyer_trend_series(_buyers.sales_by_buyer_type(_t(spark, source)))


def transition_trend_series(spark, source) -> DataFrame:
    return _reports.transition_trend_series(_trans.sales_by_transition(_t(spark, source)))


def base_map_layer(spark, source) -> DataFrame:
    return _geo.base_map_layer(_t(spark, source, "zip_shapes"))


def sale_map_tiles(spark, source) -> DataFrame:
    return _maps.sale_map_tiles(_t(spark, source))


def lots_in_zip_features(spark, source) -> DataFrame:
    return _maps.lots_in_zip_features(_t(spark, source, "tax_lots", "zip_shapes"))


def boundary_vertices(spark, source) -> DataFrame:
    return _geo.boundary_vertices(_t(spark, source, "zip_shapes"))


def simplify_boundaries(spark, source) -> DataFrame:
    return _geo.simplify_boundaries(_t(spark, source, "zip_shapes"))


def project_lot_coordinates(spark, source) -> DataFrame:
    lots = _lots.located_lots(_t(spark, source, "tax_lots"))
    return _geo.project_coordinates(lots, 4326).select("bbl", "x", "y")


# Runs that write -----------------------------------------------------------

def load_property_tables(spark, source) -> DataFrame:
    return _loading.load_property_tables(spark, source, new_run_dir(spark, "load_property_tables"))


def full_report_run(spark, source) -> DataFrame:
    """Write all tables; a run over the same files and rules goes on where the last one stopped."""
    return _run.full_report_run(spark, _t(spark, source), f"{shared_work_dir(spark)}/lotledger/full_report_run")


def run_sql_file(spark, source, path: str = EXAMPLE_SQL) -> DataFrame:
    return _sql.run_sql_file(spark, _t(spark, source), path)
