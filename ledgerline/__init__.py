"""ledgerline: warehouse building blocks on Spark DataFrames.

The package turns raw landed data (API responses, flat exports, trip
records, profile loads) into staged tables, star schemas, history tables
and reporting marts, and checks their quality, in batch and with
Structured Streaming.

Layout:

* ``sources``    -- readers and writers (Parquet, CSV, JSON, JDBC, HTTP).
* ``functions``  -- column expressions (text cleaning, dates, masking).
* ``operators``  -- reusable DataFrame-to-DataFrame operators (keys,
  picks, loads, history, windows, quality rules).
* ``plans``      -- the jobs built from the operators, one function per
  product table, each taking ``(spark, source_dir)``.
* ``streaming``  -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
