"""Preparing training data for repeated model fits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

# Bytes per partition of cached training data: enough that per-task overhead does not
# dominate the many small passes an iterative fit makes.
PARTITION_BYTES = 16 << 20


def _cached_bytes(cached: DataFrame) -> int:
    """Size in memory of a cached and counted table."""
    plan = cached.select("*")._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes())


def cached_for_fitting(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """Cache ``df`` with a partition count sized to its bytes.

    Tree, forest and logistic fits scan their input once per level or iteration; on small
    inputs most of each scan is task start-up.  Small partitions are merged without a shuffle
    (``coalesce``) once their size is known; large inputs keep their partitioning.
    """
    cached = df.cache()
    cached.count()
    wanted = max(1, math.ceil(_cached_bytes(cached) / partition_bytes))
    if wanted >= cached.rdd.getNumPartitions():
        return cached
    merged = cached.coalesce(wanted).cache()
    merged.count()
    cached.unpersist()
    return merged


@contextmanager
def fitting_cache(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> Iterator[DataFrame]:
    """``cached_for_fitting`` for the duration of a ``with`` block, released afterwards.

    Scoring after the block reads the source again, so no cache outlives the
    fit it was made for.
    """
    cached = cached_for_fitting(df, partition_bytes)
    try:
        yield cached
    finally:
        cached.unpersist()


def require_settled(model: KMeansModel) -> None:
    """Fail if k-means ran out of iterations before its assignments stopped changing."""
    if model.summary.numIter >= model.getMaxIter():
        raise RuntimeError(f"k-means did not settle within {model.getMaxIter()} iterations")


def require_converged(model: LogisticRegressionModel) -> None:
    """Fail if a logistic fit ran out of iterations before its loss stopped falling."""
    if model.summary.totalIterations >= model.getMaxIter():
        raise RuntimeError(f"the logistic fit did not converge within {model.getMaxIter()} iterations")
