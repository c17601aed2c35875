"""Readers, writers and ingest jobs."""

from blotter.sources.files import (
    read_csv_inferred,
    read_csv_strings,
    read_lines,
    read_parquet,
    write_csv,
    write_lines,
    write_parquet,
)
from blotter.sources.tables import (
    CODE_LINES,
    EARLY_INCIDENTS,
    INCOME,
    INCIDENT_COLUMNS,
    INCIDENT_FILES,
    LATE_INCIDENTS,
    POPULATION,
    RAW_CSV_TABLES,
    STATIONS,
    Tables,
    incident_schema,
)

__all__ = [
    "CODE_LINES",
    "EARLY_INCIDENTS",
    "INCIDENT_COLUMNS",
    "INCIDENT_FILES",
    "INCOME",
    "LATE_INCIDENTS",
    "POPULATION",
    "RAW_CSV_TABLES",
    "STATIONS",
    "Tables",
    "incident_schema",
    "read_csv_inferred",
    "read_csv_strings",
    "read_lines",
    "read_parquet",
    "write_csv",
    "write_lines",
    "write_parquet",
]
