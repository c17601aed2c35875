"""blotter: Spark jobs over incident reports, police stations and regional statistics.

The package is organised by layer:

* ``blotter.functions`` - Column expressions that clean string-typed input
  (strict dates, integer ages, money, ZIP codes, coordinates, distances).
* ``blotter.sources`` - readers and writers (Parquet, CSV, text) and ingest jobs.
* ``blotter.operators`` - reusable DataFrame operators (filters, aggregates,
  windows, joins, sketches, graph algorithms).
* ``blotter.plans`` - the analyses themselves, each a function from input
  DataFrames to a result DataFrame, plus a ``*_job(spark, root)`` form that
  reads the standard tables below ``root``.
* ``blotter.streaming`` - Structured Streaming versions of the incremental jobs.

Most functions are lazy: they return a DataFrame and leave the action to the caller.
Numbering, graph, model and streaming functions run jobs when called.
"""

__version__ = "0.1.0"
