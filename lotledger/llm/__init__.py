"""Preparation of training text: filters, deduplication, mixing, sharding and archives.

Nothing else in the library imports this subpackage. Each module holds one
operator that takes DataFrames, and a job of (session, folder) that runs it over
the tables in a folder.
"""
