"""File readers and writers.

Paths are arguments and may live on any filesystem Spark supports. CSV is read
and written with the double quote as both quote and escape character, so a
field holding doubled quotes and commas survives a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Never present in text data: makes only unquoted empty fields read as NULL.
NULL_SENTINEL = "\u0001"
# Quoted fields may hold line breaks. Pass multiLine=False for files that have none (see has_line_breaks): Spark can then split them.
CSV_DIALECT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan Parquet, optionally keeping only some columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_csv_strings(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headered CSV with every column read as a string, values untouched.

    Outer spaces are kept. An unquoted empty field is NULL and a quoted empty
    field (``""``) is an empty string, so NULL and '' both survive a round trip
    through :func:`write_csv`.
    """
    opts = dict(CSV_DIALECT)
    opts.update(
        {
            "inferSchema": "false",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "emptyValue": "",
            "nullValue": NULL_SENTINEL,
        }
    )
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a CSV file may hold line breaks inside quoted values, so that its lines are not its records.

    Every line is looked at, in as many tasks as the file has parts, up to the first such one: it holds an odd
    number of quotes, or a carriage return before its end. Lines of nothing but white space count too, as
    Spark skips them when it reads line by line.
    """
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"')))
    inner_return = F.instr(value, "\r").between(1, F.length(value) - 1)
    unlike = (quotes % 2 == 1) | inner_return | value.rlike(r"^[\x00-\x20]+$")
    return not spark.read.text(path, lineSep="\n").filter(unlike).isEmpty()


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headered CSV with column types inferred by an extra pass over the data.

    Inference turns ZIP codes such as '00501' into the integer 501; callers
    that need text keys should use :func:`read_csv_strings`.
    """
    opts = dict(CSV_DIALECT)
    opts["inferSchema"] = "true"
    if "multiLine" not in options:
        opts["multiLine"] = str(has_line_breaks(spark, path)).lower()
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a single column ``value``."""
    return spark.read.text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write headered CSV, replacing earlier output. Strings keep leading zeros."""
    opts = dict(CSV_DIALECT)
    opts.update(
        {"quoteAll": "false", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    )
    opts.update({k: str(v) for k, v in options.items()})
    df.write.mode("overwrite").options(**opts).csv(path)


def write_lines(df: DataFrame, path: str, line: Column | str | None = None) -> None:
    """Write one text line per row; fails if ``path`` already exists.

    ``line`` is the column holding the rendered text (default: the only column).
    """
    if line is None:
        if len(df.columns) != 1:
            raise ValueError("pass line= when the DataFrame has more than one column")
        line = df.columns[0]
    df.select(line).write.mode("errorifexists").text(path)
