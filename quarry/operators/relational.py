"""Grouped reports, deduplication and other relational operators.

Everything here is a declarative DataFrame plan.  Aggregates are written so
that Spark can combine partial results before the shuffle (``count``,
``sum``, ``max_by``, ``approx_*``), which keeps a key holding a large share
of the rows from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def rate_by_group(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Total rows, flagged sum and the whole-percent rate per group.

    The percentage is rounded half away from zero, as SQL ``ROUND`` does.
    """
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("total"),
                   F.sum(F.col(flag).cast("double")).alias("defaults"))
              .withColumn("per_default",
                          F.round(F.col("defaults") * F.lit(100.0) / F.col("total"), 0)))


def rounded_mean_by_key(df: DataFrame, key: str, value: str,
                        value_sum: str = "value_sum", rows: str = "rows",
                        mean: str = "mean") -> DataFrame:
    """Per-key row count, sum and mean rounded half to even to a whole number."""
    return (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias(rows), F.sum(value).alias(value_sum))
              .withColumn(mean, F.bround(F.col(value_sum) / F.col(rows), 0).cast("double")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per key.

    Written as ``max_by`` over a struct instead of a ranking window: the
    aggregate merges partial results map-side, so a hot key is reduced
    before the shuffle rather than sorted whole in one task.
    """
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def distinct_count_with_null(df: DataFrame, col: str) -> Column:
    """Expression counting distinct values where NULL counts as one value."""
    return (F.count_distinct(F.col(col))
            + F.max(F.col(col).isNull().cast("int")).cast("long"))


def join_per_key(df: DataFrame, per_key: DataFrame, key: str, how: str = "inner",
                 salts: int = 16) -> DataFrame:
    """Join one row per ``key`` onto ``df``, whose rows may crowd on a few keys.

    An aggregate keeps the partitioning of its key, which stops adaptive execution from
    splitting a hot one.  So each key's rows are dealt over ``salts`` parts by a hash of their
    other columns, and the small side is repeated once per part.
    """
    salt = F.pmod(F.xxhash64(*[c for c in df.columns if c != key]), F.lit(salts)).cast("int")
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return df.withColumn("_salt", salt).join(repeated, [key, "_salt"], how).drop("_salt")


def attach_group_count(df: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Left-join per-key aggregates onto each row; a NULL key gets NULLs.

    The aggregate side is reduced map-side before its shuffle, and the join spreads the rows
    of a hot key over several tasks.
    """
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return join_per_key(df, per_key, key, "left")


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` they are the first in that order.

    Without an order Spark may return any ``n`` rows.  With one, Spark keeps
    the best ``n`` per partition and merges them, so no full sort happens.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def numbered_rows(df: DataFrame, order_by: Sequence[str], path: str, out: str = "position") -> DataFrame:
    """``df`` with each row's place, from 0, in the order of the whole table.

    Rows are dealt by ranges of the order and written to ``path``; a range starts where the
    rows before it end, so no task sorts more than its own range.
    """
    spark = df.sparkSession
    (df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
     .write.mode("errorifexists").parquet(path))
    ranged = spark.read.parquet(path)
    starts, total = {}, 0
    for row in ranged.groupBy("_range").count().orderBy("_range").collect():
        starts[row["_range"]], total = total, total + row["count"]
    first = F.get(F.array(*[F.lit(starts.get(i, 0)).cast("long") for i in range(max(starts, default=0) + 1)]),
                  F.col("_range"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    return ranged.withColumn(out, first + within).drop("_range")


def top_values(df: DataFrame, col: str, k: int = 20, out: str = "count") -> DataFrame:
    """The ``k`` most frequent values, ties broken by value (NULL last)."""
    counts = group_count(df, [col], out)
    return counts.orderBy(F.col(out).desc(), F.col(col).asc_nulls_last()).limit(k)


def top_n_rows(df: DataFrame, key: str, weight: str, n: int, buckets: int = 1024) -> DataFrame:
    """Exactly ``n`` rows with the highest ``weight`` (ties broken by ``key``), without a
    single-task top-k.

    The Spark driver only sees two small summaries: the histogram of distinct
    weights (to find the cut-off weight) and per-bucket counts of the rows
    tied at the cut-off (at most ``buckets`` rows).  Rows above the cut-off
    are kept by a filter; the tied rows are numbered within hash buckets and
    kept up to each bucket's quota, a table of at most ``buckets`` rows.
    """
    hist = (df.groupBy(weight).agg(F.count(F.lit(1)).alias("_c"))
              .orderBy(F.col(weight).desc()).collect())
    if sum(r["_c"] for r in hist) <= n:
        return df
    above, cut, remaining = 0, None, 0
    for row in hist:
        if above + row["_c"] >= n:
            cut, remaining = row[weight], n - above
            break
        above += row["_c"]
    keep = df.filter(F.col(weight) > F.lit(cut))
    ties = df.filter(F.col(weight) == F.lit(cut)).withColumn(
        "_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    quotas, left = [], remaining
    for row in ties.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")).orderBy("_b").collect():
        take = min(row["_c"], left)
        quotas.append((row["_b"], take))
        left -= take
    quota_df = df.sparkSession.createDataFrame(quotas, "_b long, _q long")
    ranked = (ties.join(F.broadcast(quota_df), "_b")
                  .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key))))
    chosen = ranked.filter(F.col("_r") <= F.col("_q")).drop("_b", "_q", "_r")
    return keep.unionByName(chosen)
