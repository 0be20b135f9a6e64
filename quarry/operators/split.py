"""Repeatable train/test splits keyed by an id.

``randomSplit`` draws per partition, so its result changes with the
partitioning and row order.  Here a row's side depends only on the seed and
its key: the first 32 bits of MD5("<seed>:<key>") as a fraction of 2^32 is
compared with the train share.  Rows with equal keys always land together,
and adding rows never moves an existing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_fraction(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key's text."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def keyed_split_flag(key: str | Column, seed: int, train_share: float = 0.8) -> Column:
    """True for rows on the train side."""
    return key_fraction(key, seed) < F.lit(float(train_share))


def keyed_split(df: DataFrame, key: str, seed: int, train_share: float = 0.8,
                out: str = "split") -> DataFrame:
    """Add a ``split`` column holding 'train' or 'test'."""
    return df.withColumn(out, F.when(keyed_split_flag(key, seed, train_share), F.lit("train"))
                         .otherwise(F.lit("test")))


def split_frames(df: DataFrame, key: str, seed: int, train_share: float = 0.8):
    """(train, test) DataFrames; disjoint and covering ``df``."""
    flag = keyed_split_flag(key, seed, train_share)
    return df.filter(flag), df.filter(~flag)


def key_fraction_sql(key_sql: str, seed: int) -> str:
    """DuckDB expression matching :func:`key_fraction`."""
    return (f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS UBIGINT)"
            f" / 4294967296.0)")
