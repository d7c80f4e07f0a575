"""marketstats: DataFrame operators for daily stock prices and trade tapes on Spark.

The package is organised the way a Spark job is:

* ``sources``   - schemas, readers for the price feed and trade tape, overwrite sinks,
                  and the shared folder that jobs write to.
* ``functions`` - column expressions (returns, exact rounded means, calendar helpers, the
                  reproducible train/test hash).
* ``operators`` - DataFrame -> DataFrame building blocks (current bars, windows, rankings,
                  aggregates, trade-tape cleaning, quality rules, sketches, the linear model).
* ``plans``     - end-to-end jobs and the named queries, each a function of
                  ``(spark, data_dir)`` that reads the tables under ``data_dir``.
* ``streaming`` - Structured Streaming versions of the feed and tape jobs.

Every operator is lazy and built from Spark SQL expressions, so Catalyst prunes columns,
pushes filters into the Parquet scan and pairs partial with final aggregation.
"""

__version__ = "0.1.0"
