"""Spark analyses of residential property moving between people and companies.

From deed records, tax lots, building registrations and rent-regulation
lists, the library labels buyers and sellers as ``corp`` or ``person``,
counts lots sold by year, building size, neighbourhood and ZIP code, and
builds trend tables, located sale events and ZIP map layers.  Every
analysis is a function from DataFrames to a lazy DataFrame.
"""

from lotledger.rules import DEFAULT_RULES, INTENDED_RULES, Rules
from lotledger.sources.tables import PropertyTables, load_tables

__all__ = ["DEFAULT_RULES", "INTENDED_RULES", "PropertyTables", "Rules", "load_tables"]
