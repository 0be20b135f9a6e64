"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage at a point that survives the loss of executors.  The copy has
    no known partitioning, so a later join shuffles both of its sides and adaptive
    execution may split a key that holds most of the rows.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_filesystem(uri: str):
    """The file system and inner path of a Hadoop-style ``uri``, for use inside tasks."""
    from pyarrow import fs
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
