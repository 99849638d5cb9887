"""Source tables: declared schemas, Parquet, catalog and JDBC readers, SQL files and sinks."""

from lotledger.sources.schemas import SCHEMAS, TABLE_NAMES
from lotledger.sources.tables import PropertyTables, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "PropertyTables", "load_tables", "read_table"]
