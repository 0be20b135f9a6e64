"""Copying a relational table into the lake with a parallel ranged read.

The table is read as ``num_partitions`` ranges of an integral key column,
one query per range, so the database is scanned by many tasks at once.
Spark's ranged read assigns rows below the lower bound to the first range
and rows above the upper bound to the last, so every row is read exactly
once whatever the bounds; reading the real bounds first only evens out the
ranges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str]) -> tuple[int, int] | None:
    """(min, max) of the key column, computed by the database."""
    row = (spark.read.format("jdbc").options(url=url, **properties)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .load().first())
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table_ranges(spark: SparkSession, url: str, table: str, key: str,
                      num_partitions: int, properties: Mapping[str, str]) -> DataFrame:
    """The whole table, read in ``num_partitions`` key ranges in parallel."""
    bounds = key_bounds(spark, url, table, key, properties)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **properties)
    if bounds is None or num_partitions <= 1:
        return reader.load()
    lo, hi = bounds
    return (reader.option("partitionColumn", key).option("lowerBound", lo)
            .option("upperBound", hi + 1).option("numPartitions", num_partitions).load())


def copy_table(spark: SparkSession, url: str, table: str, key: str, out_dir: str,
               num_partitions: int, properties: Mapping[str, str]) -> DataFrame:
    """Copy a table to Parquet under ``out_dir`` and return the written copy."""
    read_table_ranges(spark, url, table, key, num_partitions, properties) \
        .write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
