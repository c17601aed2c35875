"""Ingest jobs: raw headered CSV files to all-string Parquet datasets."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.files import has_line_breaks, read_csv_inferred, read_csv_strings, write_parquet


def dataset_stem(path: str) -> str:
    """File or folder name without directories and extension: '/x/crimes_2010_2019.csv' -> 'crimes_2010_2019'."""
    name = posixpath.basename(path.rstrip("/"))
    return name.split(".", 1)[0] if "." in name else name


def normalize_header(name: str) -> str:
    """Column name as the jobs expect it: lower case, runs of other characters as one '_'.

    'Date Rptd' -> 'date_rptd', 'AREA NAME' -> 'area_name', 'Zip Code' -> 'zip_code'.
    """
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def _named(sources: Mapping[str, str] | Sequence[str]) -> dict[str, str]:
    if isinstance(sources, Mapping):
        return dict(sources)
    return {dataset_stem(p): p for p in sources}


def csv_to_parquet(
    spark: SparkSession, sources: Mapping[str, str] | Sequence[str], out_dir: str, normalize_headers: bool = False, line_breaks: bool | None = None
) -> DataFrame:
    """Convert each headered CSV into its own all-string Parquet dataset ``<out_dir>/<stem>.parquet``.

    No type inference, trimming, deduplication or filtering: values are copied
    as text and NULL stays NULL. Column names are the header names, or with
    ``normalize_headers`` the names the jobs expect (see :func:`normalize_header`),
    for raw files whose headers are written like 'Date Rptd'. A large file is split over
    many tasks unless it has line breaks inside quoted values, which only one task can
    follow. ``line_breaks`` tells whether it has; by default an extra pass over
    the lines finds out. Earlier output is replaced. Returns one row per source with the row count of the written
    dataset, read back from Parquet.
    """
    counts = []
    for name, path in _named(sources).items():
        target = f"{out_dir.rstrip('/')}/{name}.parquet"
        whole = has_line_breaks(spark, path) if line_breaks is None else line_breaks
        df = read_csv_strings(spark, path, multiLine=str(whole).lower())
        if normalize_headers:
            renamed = [normalize_header(c) for c in df.columns]
            if len(set(renamed)) != len(renamed):
                raise ValueError(f"headers of {path} collide after normalising: {df.columns}")
            df = df.toDF(*renamed)
        write_parquet(df, target)
        counts.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("source"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def inferred_column_types(spark: SparkSession, sources: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Column types the CSV reader infers for each file (one row per source and column).

    Inference reads every file once; a ZIP column written as numbers comes back
    as an integer and loses its leading zeros, which is why the ingest job reads
    all columns as strings.
    """
    rows = []
    for name, path in _named(sources).items():
        schema = read_csv_inferred(spark, path).schema
        rows.extend((name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields))
    schema = T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
