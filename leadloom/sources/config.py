"""Load source table definitions from a TOML file. See the README for an example."""

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from leadloom.sources.locations import (
    DatabaseTable,
    ExportedTable,
    Location,
    ParquetTable,
    RenamedTable,
    UnionTable,
    EnrichedTable,
)
from leadloom.sources.mirror import MirroredTable
from leadloom.sources.tables import Sources


def load_sources(spark: SparkSession, config_path: str | Path) -> Sources:
    """Load the sources defined in a local TOML file.

    `${NAME}` in a database option expands to that environment variable, which keeps credentials
    out of the file and off the command line.
    """
    config = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    databases = {
        name: {
            key: Template(str(value)).substitute(os.environ)
            for key, value in options.items()
        }
        for name, options in config.get("databases", {}).items()
    }
    tables = {
        name: _parse_location(entry, databases)
        for name, entry in config.get("tables", {}).items()
    }
    return Sources(spark, config.get("folder"), **tables)


def _parse_location(
    entry: Mapping | list, databases: Mapping[str, Mapping[str, str]]
) -> Location:
    if isinstance(entry, list):
        return UnionTable(*[_parse_location(part, databases) for part in entry])
    if "database" in entry:
        partition_options = {
            key: entry[key] for key in ("slices", "bounds") if key in entry
        }
        connection_options = databases[entry["database"]]
        location = DatabaseTable(
            connection_options, entry["table"], entry["id_column"], **partition_options
        )
        if "mirror" in entry:
            location = MirroredTable(location, **entry["mirror"])
    elif "export" in entry:
        location = ExportedTable(entry["export"], entry.get("table", ""))
    else:
        location = ParquetTable(entry["path"])
    if "rename" in entry:
        location = RenamedTable(location, entry["rename"])
    for side_table in entry.get("sides", []):
        location = EnrichedTable(
            location, _parse_location(side_table, databases), side_table["key"]
        )
    return location
