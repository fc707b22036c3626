"""Locate a table in a folder, whether stored as a single dataset or in the CRM's native layout.

A CRM stores custom fields in separate tables and splits shipments into frozen history and today's
input. Such a dump needs no configuration if its files use the names below.
"""

from pyspark.sql import SparkSession

from leadloom.sinks.files import Folder
from leadloom.sources.locations import Location, ParquetTable, UnionTable, EnrichedTable
from leadloom.sources.schemas import SCHEMAS

# Tables to union as a fallback when the named table is missing.
TABLE_PARTS = {"shipments": ("shipments_frozen", "shipments_today")}
# Side tables that may supply a table's missing columns, with their join keys, in join order.
SIDE_TABLES = {
    "deals": {"deal_fields": "deal_id"},
    "leads": {"lead_fields": "lead_id", "agents": "agent_id"},
    "packages": {"categories": "category_id"},
}


def resolve_table_location(spark: SparkSession, folder: str, name: str) -> Location:
    """Locate `<folder>/<name>.parquet`, or else its `TABLE_PARTS`, with any needed `SIDE_TABLES`."""

    def get_table(table: str) -> ParquetTable:
        return ParquetTable(f"{folder}/{table}.parquet")

    def exists(table: str) -> bool:
        return Folder(spark, folder).has(f"{table}.parquet")

    location: Location = get_table(name)
    if name in TABLE_PARTS and not exists(name) and any(map(exists, TABLE_PARTS[name])):
        location = UnionTable(*map(get_table, TABLE_PARTS[name]))
    for side_table, join_key in SIDE_TABLES.get(name, {}).items():
        if exists(side_table):
            missing = set(SCHEMAS[name].names) - set(
                map(str.lower, location.columns(spark))
            )
            if missing.intersection(
                map(str.lower, get_table(side_table).columns(spark))
            ):
                location = EnrichedTable(location, get_table(side_table), join_key)
    return location
