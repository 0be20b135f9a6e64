"""Table profiles computed in a single scan.

Each profile is one aggregate over all requested columns followed by an
``unpivot`` into one row per column, so a wide table is read once however
many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose type (not a sampled value) is numeric."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"))


def _stack(df: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn ``<field>__<i>`` columns of a one-row frame into one row per column."""
    structs = [F.struct(F.lit(name).alias("column"),
                        *[F.col(f"{fld}__{i}").alias(fld) for fld in fields])
               for i, name in enumerate(cols)]
    return (df.select(F.explode(F.array(*structs)).alias("s"))
              .select("s.*"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    Returns typed columns (``describe`` returns strings).  The standard
    deviation is NULL for fewer than two values; mean, min and max are NULL
    for a column with no values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"mean__{i}"),
                 F.stddev_samp(x).alias(f"stddev__{i}"), F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}")]
    return _stack(df.agg(*aggs), cols, ["n", "mean", "stddev", "min", "max"])


def guarded_corr(x, y):
    """Pearson correlation over rows where both sides are non-NULL.

    NULL (never an error) when fewer than two pairs exist or either side is
    constant over them; the value is clamped to [-1, 1] against rounding.
    """
    x = x.cast("double")
    y = y.cast("double")
    both = x.isNotNull() & y.isNotNull()
    xp = F.when(both, x)
    yp = F.when(both, y)
    cov = F.covar_samp(xp, yp)
    denom = F.sqrt(F.var_samp(xp) * F.var_samp(yp))
    r = F.try_divide(cov, denom)
    return F.when(denom > F.lit(0.0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def target_correlations(df: DataFrame, target: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of each numeric column with ``target`` (itself included)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = [guarded_corr(F.col(c), F.col(target)).alias(f"correlation__{i}")
            for i, c in enumerate(cols)]
    return _stack(df.agg(*aggs), cols, ["correlation"])


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, NULL count) for every column holding at least one NULL.

    NaN, empty and blank text are values, not NULLs.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nulls__{i}") for i, c in enumerate(cols)]
    return _stack(df.agg(*aggs), cols, ["nulls"]).filter(F.col("nulls") > 0)
