"""Idempotent micro-batch sinks and helpers to run a stream to the end of its input.

``foreachBatch`` may run a batch again after a failure or restart.  Each
batch therefore writes to its own folder named by batch id, overwriting it,
so a replayed batch replaces its earlier output instead of adding to it.
Readers combine the batch folders: the latest row per key for update-mode
aggregates, or a sum of partial aggregates for stateless per-batch ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.relational import latest_per_key
from quarry.sources.tables import path_exists


def batch_folder_writer(out_dir: str, partition_cols: Sequence[str] = ()) -> Callable:
    """foreachBatch function writing each batch to ``<out_dir>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    return write


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batch folders as one table with a ``batch_id`` column (empty if none was written)."""
    full = schema + ", batch_id long"
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.option("basePath", out_dir).schema(full).parquet(out_dir)


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode output: each key's row from the latest batch that wrote it."""
    cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    return latest_per_key(batches, list(keys), ["batch_id"], cols + ["batch_id"]).drop("batch_id")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def require_all_rows(query: StreamingQuery) -> None:
    """Fail if a finished query left out rows that came too late for its watermark."""
    dropped = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if dropped:
        raise RuntimeError(f"{dropped} rows came after their window had left the state")


def summed(batches: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For per-batch partial counts: the total per key over all batches."""
    return batches.groupBy(*keys).agg(F.sum(value).alias(value))
