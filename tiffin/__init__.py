"""tiffin: Spark jobs for restaurant listings, railway routes, post streams and access logs.

The package is a set of plain functions over Spark DataFrames:

* ``tiffin.functions`` - Column -> Column expressions (text cleaning, link tests,
  list splitting, rating and cost parsing, topic names, access-log fields).
* ``tiffin.sources`` - declared schemas, table readers, the distributed repair of
  multi-line CSV exports, JSON/CSV/Parquet readers and sinks.
* ``tiffin.operators`` - DataFrame -> DataFrame building blocks (cleaning,
  per-group rankings, review statistics, message routing, feature flattening).
* ``tiffin.plans`` - end-to-end batch jobs, one function per job taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``tiffin.streaming`` - Structured Streaming versions of the jobs that run
  continuously and resume from a checkpoint.
"""

__version__ = "0.1.0"
