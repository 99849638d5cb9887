"""Declared schemas of the ten source tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

VERTEX = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DEED_MASTER = _schema(
    ("documentid", _S), ("recordedborough", _I), ("doctype", _S), ("docdate", T.DateType()),
    ("docamount", T.DecimalType(18, 2)), ("percenttrans", _D),
    ("recordedfiled", T.TimestampNTZType()), ("modifieddate", T.TimestampNTZType()),
)
DEED_PARTIES = _schema(
    ("documentid", _S), ("partytype", _I), ("name", _S), ("address1", _S), ("city", _S),
    ("state", _S), ("zip", _S),
)
DEED_LEGALS = _schema(
    ("documentid", _S), ("bbl", _S), ("borough", _I), ("block", _I), ("lot", _I),
    ("propertytype", _S), ("streetnumber", _S), ("streetname", _S), ("unit", _S),
)
TAX_LOTS = _schema(
    ("bbl", _S), ("borough", _S), ("block", _I), ("lot", _I), ("zipcode", _S), ("address", _S),
    ("ownername", _S), ("bldgclass", _S), ("unitsres", _I), ("unitstotal", _I),
    ("yearbuilt", _I), ("latitude", _D), ("longitude", _D),
)
RENTSTAB_LIST = _schema(("ucbbl", _S), ("borough", _S), *[(f"uc{y}", _I) for y in range(2007, 2018)])
RENTSTAB_LIST_V2 = _schema(("ucbbl", _S), ("borough", _S), *[(f"uc{y}", _I) for y in range(2018, 2023)])
BLDG_REGISTRATIONS = _schema(
    ("registrationid", _L), ("buildingid", _L), ("bbl", _S), ("boroid", _I), ("block", _I),
    ("lot", _I), ("housenumber", _S), ("streetname", _S), ("lastregistrationdate", T.DateType()),
    ("registrationenddate", T.DateType()),
)
REGISTRATION_CONTACTS = _schema(
    ("registrationcontactid", _L), ("registrationid", _L), ("type", _S),
    ("contactdescription", _S), ("corporationname", _S), ("firstname", _S), ("lastname", _S),
    ("businesscity", _S), ("businessstate", _S), ("businesszip", _S),
)
ZIP_SHAPES = _schema(
    ("feature_id", _I), ("zipcode", _S), ("po_name", _S), ("shape_area", _D),
    ("geometry", GEOMETRY), ("srid", _I),
)
ZIP_EVICTION_RATES = _schema(
    ("zipcode", _S), ("filings_2plus", _L), ("units_2plus", _L), ("filingsrate_2plus", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "deed_master": DEED_MASTER,
    "deed_parties": DEED_PARTIES,
    "deed_legals": DEED_LEGALS,
    "tax_lots": TAX_LOTS,
    "rentstab_list": RENTSTAB_LIST,
    "rentstab_list_v2": RENTSTAB_LIST_V2,
    "bldg_registrations": BLDG_REGISTRATIONS,
    "registration_contacts": REGISTRATION_CONTACTS,
    "zip_shapes": ZIP_SHAPES,
    "zip_eviction_rates": ZIP_EVICTION_RATES,
}

TABLE_NAMES = tuple(SCHEMAS)

#: Tables that single analyses read besides the ten.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "eviction_filings": _schema(("filingid", _L), ("bbl", _S), ("fileddate", T.DateType()), ("casetype", _S)),
}
