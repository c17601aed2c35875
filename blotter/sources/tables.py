"""The standard input tables and how to load them.

A data root holds one Parquet dataset per table, named ``<table>.parquet``.
Every raw column is a nullable string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARLY_INCIDENTS = "crimes_2010_2019"
LATE_INCIDENTS = "crimes_2020_2025"
INCIDENT_FILES = (EARLY_INCIDENTS, LATE_INCIDENTS)
STATIONS = "police_stations"
CODE_LINES = "mo_code_lines"
POPULATION = "census_population"
INCOME = "median_income"
# Tables that arrive as headered CSV files (the code list arrives as plain text).
RAW_CSV_TABLES = (EARLY_INCIDENTS, LATE_INCIDENTS, STATIONS, POPULATION, INCOME)

# The 22 incident columns, in file order.
INCIDENT_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area",
    "area_name",
    "rpt_dist_no",
    "crm_cd",
    "crm_cd_desc",
    "mocodes",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "premis_desc",
    "weapon_used_cd",
    "weapon_desc",
    "status",
    "status_desc",
    "location",
    "cross_street",
    "lat",
    "lon",
)


# Columns of the lookup tables, in file order; every column is a nullable string.
STATION_COLUMNS = ("fid", "division", "location", "prec", "x", "y")
CODE_LINE_COLUMNS = ("value",)
POPULATION_COLUMNS = (
    "zip_code",
    "total_population",
    "median_age",
    "total_males",
    "total_females",
    "total_households",
    "average_household_size",
)
INCOME_COLUMNS = ("zip_code", "community", "estimated_median_income")


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def incident_schema() -> T.StructType:
    """Declared all-string schema of an incident file (used by streaming reads)."""
    return string_schema(INCIDENT_COLUMNS)


DECLARED = {
    EARLY_INCIDENTS: INCIDENT_COLUMNS,
    LATE_INCIDENTS: INCIDENT_COLUMNS,
    STATIONS: STATION_COLUMNS,
    CODE_LINES: CODE_LINE_COLUMNS,
    POPULATION: POPULATION_COLUMNS,
    INCOME: INCOME_COLUMNS,
}


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the standard tables below ``root``.

    The named tables are read with their declared all-string schemas, so no
    file footer is read to infer them and a file with extra columns still reads
    the same columns. :meth:`table` reads any table with its schema as stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return _path(self.root, name)

    def table(self, name: str) -> DataFrame:
        """A table with the schema stored in its files."""
        return self.spark.read.parquet(self.path(name))

    def declared(self, name: str) -> DataFrame:
        """A standard table read with its declared all-string schema."""
        return self.spark.read.schema(string_schema(DECLARED[name])).parquet(self.path(name))

    @property
    def early(self) -> DataFrame:
        return self.declared(EARLY_INCIDENTS)

    @property
    def late(self) -> DataFrame:
        return self.declared(LATE_INCIDENTS)

    @property
    def incidents(self) -> DataFrame:
        """Both period files appended by column name; repeated rows are kept."""
        return self.early.unionByName(self.late)

    def incidents_with_source(self, source_col: str = "source") -> DataFrame:
        """Both period files with a column naming the file each row came from."""
        parts = [self.declared(n).withColumn(source_col, F.lit(n)) for n in INCIDENT_FILES]
        return reduce(DataFrame.unionByName, parts)

    def incidents_with_row_key(self, key_col: str = "row_key") -> DataFrame:
        """Both period files with a number per row that follows from its file and place in it, however the files are split."""
        key = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(key_col)
        return reduce(DataFrame.unionByName, [self.declared(n).select("*", key) for n in INCIDENT_FILES])

    @property
    def stations(self) -> DataFrame:
        return self.declared(STATIONS)

    @property
    def code_lines(self) -> DataFrame:
        return self.declared(CODE_LINES)

    @property
    def population(self) -> DataFrame:
        return self.declared(POPULATION)

    @property
    def income(self) -> DataFrame:
        return self.declared(INCOME)
