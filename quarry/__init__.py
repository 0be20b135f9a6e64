"""quarry: analytics jobs on Spark DataFrames.

The package turns raw tables, text lines and streams into cleaned tables,
reports and fitted models.  Every job is a DataFrame / Spark SQL /
Structured Streaming / ``pyspark.ml`` plan, so Spark decides partitioning,
shuffles and join strategies.

Layout:

- ``sources``   reading and writing: tables, text lines, JSON Lines, JDBC.
- ``functions`` column expressions (cleaning, rounding, tokenising).
- ``operators`` reusable DataFrame operators (profiles, grouped reports,
  deduplication, set operations, keyed splits, graph search).
- ``models``    feature pipelines, estimators and evaluation helpers.
- ``plans``     the jobs themselves, one module per data domain; each job
  has a ``(spark, base_dir)`` entry point that reads its tables from
  ``base_dir``.
- ``streaming`` Structured Streaming jobs over the line feed.
"""

__version__ = "0.1.0"
