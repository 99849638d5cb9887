"""Building registrations and their corporate-owner contacts.

Contacts are first reduced to one row per registration (a partial aggregate
on ``registrationid``), so the join to registrations is one-to-one and the
per-lot roll-up never sees contact fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio
from lotledger.operators.joins import join_contacts, join_registered_lots
from lotledger.sources.tables import PropertyTables

CORPORATE_OWNER = "CorporateOwner"


def named_corporate_owner(type_col: str = "type", name_col: str = "corporationname"):
    """Contact of type exactly ``CorporateOwner`` with a non-NULL name (empty counts)."""
    return (F.col(type_col) == CORPORATE_OWNER) & F.col(name_col).isNotNull()


def corporate_contacts_per_registration(t: PropertyTables) -> DataFrame:
    return (t.registration_contacts.groupBy("registrationid")
            .agg(F.count_if(named_corporate_owner()).alias("corp_contacts")))


def corporate_owner_counts(t: PropertyTables) -> DataFrame:
    """Per registered ``bbl`` (NULL one group): named corporate-owner contacts,
    counted once per joined contact row."""
    regs = t.bldg_registrations.select("registrationid", "bbl")
    joined = join_contacts(regs, corporate_contacts_per_registration(t))
    return (joined.groupBy("bbl")
            .agg(F.coalesce(F.sum("corp_contacts"), F.lit(0)).cast("bigint").alias("corpowners")))


def _registered_lots(t: PropertyTables) -> DataFrame:
    owners = corporate_owner_counts(t).filter(F.col("bbl").isNotNull())
    lots = t.tax_lots.select("bbl", "unitsres", "zipcode")
    return (join_registered_lots(lots, owners)
            .select("bbl", "unitsres", (F.col("corpowners") > 0).alias("corporate"), "zipcode"))


def registered_lot_units(t: PropertyTables) -> DataFrame:
    """Tax lots with a registration: units as stored and whether a corporate owner is named."""
    return _registered_lots(t).select("bbl", "unitsres", "corporate")


def unit_totals(df: DataFrame, keys=()) -> DataFrame:
    """Sum of units, sum over corporate lots (NULL if none), and their ratio."""
    total = F.sum("unitsres").cast("bigint")
    corp = F.sum(F.when(F.col("corporate"), F.col("unitsres"))).cast("bigint")
    agg = df.groupBy(*keys).agg(total.alias("total_registered_units"),
                                corp.alias("corp_owned_units"))
    return agg.withColumn("percent_corp", ratio("corp_owned_units", "total_registered_units"))


def corporate_unit_share(t: PropertyTables) -> DataFrame:
    """Citywide residential units on registered lots, on corporate-owned ones, and the share."""
    return unit_totals(_registered_lots(t))


def registered_corp_share_by_zip(t: PropertyTables) -> DataFrame:
    """The same shares per exact ZIP code of the registered lot (NULL one group)."""
    return (unit_totals(_registered_lots(t), ["zipcode"])
            .select("zipcode", "total_registered_units", "corp_owned_units", "percent_corp"))


HOME_STATE = "NY"


def out_of_state_corp_owners_by_zip(t: PropertyTables, home_state: str = HOME_STATE) -> DataFrame:
    """Per exact ZIP code of the registered lot (NULL one group): registered units,
    units on lots with a named corporate owner, units on lots where a named
    corporate owner gives a business address outside ``home_state``, and that
    share of the corporate-owned units.

    The business state is compared after trimming blanks and upper-casing, as
    it is entered in varying case.  Contacts are reduced per registration and
    registrations per lot before the lot join, so no join sees contact fan-out.
    """
    away = named_corporate_owner() & (F.upper(F.trim(F.col("businessstate"))) != F.lit(home_state.upper()))
    per_reg = (t.registration_contacts.groupBy("registrationid")
               .agg(F.count_if(named_corporate_owner()).alias("corp_contacts"),
                    F.count_if(away).alias("away_contacts")))
    regs = t.bldg_registrations.select("registrationid", "bbl").filter(F.col("bbl").isNotNull())
    per_lot = (join_contacts(regs, per_reg).groupBy("bbl")
               .agg(F.sum("corp_contacts").alias("corp_contacts"),
                    F.sum("away_contacts").alias("away_contacts")))
    lots = join_registered_lots(t.tax_lots.select("bbl", "unitsres", "zipcode"), per_lot)
    units = F.col("unitsres")
    agg = lots.groupBy("zipcode").agg(
        F.sum(units).cast("bigint").alias("total_registered_units"),
        F.sum(F.when(F.col("corp_contacts") > 0, units)).cast("bigint").alias("corp_owned_units"),
        F.sum(F.when(F.col("away_contacts") > 0, units)).cast("bigint").alias("out_of_state_corp_units"))
    return agg.select("zipcode", "total_registered_units", "corp_owned_units", "out_of_state_corp_units",
                      ratio("out_of_state_corp_units", "corp_owned_units").alias("out_of_state_share"))
