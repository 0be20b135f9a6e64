"""Bag and set operations between two subsets of one table.

When both operands are filters over the same table, a single grouped count
gives every result: per key, ``a`` rows in the first bag and ``b`` in the
second; the bag union has ``a + b`` copies, the set union holds keys with
``a + b > 0`` and the intersection keys with ``a > 0 and b > 0``.  That is
one scan and one (map-side combined) shuffle instead of one per operator.
For operands from different tables use ``unionByName``, ``distinct`` and
``intersect`` directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bag_set_operations(df: DataFrame, key: str, in_a: Column, in_b: Column) -> DataFrame:
    """Rows (op, key, copies) for 'union_all', 'union' and 'intersect'."""
    counts = (df.groupBy(key)
                .agg(F.count_if(in_a).alias("a"), F.count_if(in_b).alias("b"))
                .filter((F.col("a") + F.col("b")) > 0))
    ops = F.array(
        F.struct(F.lit("union_all").alias("op"), (F.col("a") + F.col("b")).alias("copies")),
        F.struct(F.lit("union").alias("op"), F.lit(1).cast("long").alias("copies")),
        F.when((F.col("a") > 0) & (F.col("b") > 0),
               F.struct(F.lit("intersect").alias("op"), F.lit(1).cast("long").alias("copies"))))
    return (counts.select(key, F.explode(ops).alias("o"))
                  .filter(F.col("o").isNotNull())
                  .select(F.col("o.op").alias("op"), key, F.col("o.copies").cast("long").alias("copies")))
