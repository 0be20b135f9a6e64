"""Current-state table of credit accounts, merged export file by export file.

Export files are merged in order of their smallest line_id.  A run takes
every file not yet recorded in the merge log, keeps the latest valid line
per CUSTID over the current snapshot plus those files (``max_by`` on
line_id, combined map-side), writes the result as the next snapshot version
and only then records the files in the log.  So:

- the result does not depend on how files are grouped into runs, because
  "latest line_id per CUSTID" is associative;
- merging a file again changes nothing, because logged files are skipped
  and a line already in the snapshot cannot win twice;
- a run stopped part-way leaves at most an unlogged snapshot folder, which
  the next run overwrites.

Bad lines of merged files go to a quarantine folder per version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import latest_per_key
from quarry.plans.credit import classify_lines, clean_line, quarantine
from quarry.session import work_path
from quarry.sources.tables import path_exists, read_table

STATE_COLUMNS = ["custid", "line_id", "source_file", "value"]
STATE_SCHEMA = "custid string, line_id bigint, source_file string, value string"
LOG_SCHEMA = "source_file string, first_line_id bigint, version bigint"


def merge_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files merged so far, with the snapshot version that first included them."""
    path = os.path.join(state_dir, "log")
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def current_version(spark: SparkSession, state_dir: str) -> int:
    latest = merge_log(spark, state_dir).agg(F.max("version")).first()[0]
    return int(latest) if latest is not None else 0


def snapshot(spark: SparkSession, state_dir: str, version: int | None = None) -> DataFrame:
    """The state table at ``version`` (default: the latest committed one)."""
    version = current_version(spark, state_dir) if version is None else version
    if version == 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(state_dir, f"v={version}"))


def pending_files(lines: DataFrame, log: DataFrame, max_files: int | None = None) -> list[str]:
    """Export files not yet merged, in order of their smallest line_id.

    Only one row per file reaches the Spark driver.
    """
    files = (lines.groupBy("source_file").agg(F.min("line_id").alias("first_line_id"))
                  .join(log.select("source_file"), "source_file", "left_anti")
                  .orderBy("first_line_id"))
    rows = files.collect()
    names = [r["source_file"] for r in rows]
    return names[:max_files] if max_files else names


def merge_files(lines: DataFrame, state_dir: str, max_files: int | None = None) -> int:
    """Merge pending export files into the state table; return the new version.

    Returns the current version unchanged when no file is pending.
    """
    spark = lines.sparkSession
    log = merge_log(spark, state_dir)
    version = current_version(spark, state_dir)
    files = pending_files(lines, log, max_files)
    if not files:
        return version
    batch = classify_lines(lines.filter(F.col("source_file").isin(files)))
    valid = (batch.filter(F.col("status") == "valid")
             .select("line_id", "source_file", clean_line().alias("value"))
             .select(F.split("value", ",", 2)[0].alias("custid"), "line_id", "source_file", "value"))
    merged = latest_per_key(snapshot(spark, state_dir, version).unionByName(valid),
                            ["custid"], ["line_id"], STATE_COLUMNS)
    new_version = version + 1
    merged.write.mode("overwrite").parquet(os.path.join(state_dir, f"v={new_version}"))
    (quarantine(batch)
          .write.mode("overwrite").parquet(os.path.join(state_dir, "quarantine", f"v={new_version}")))
    first_ids = (lines.filter(F.col("source_file").isin(files)).groupBy("source_file")
                 .agg(F.min("line_id").alias("first_line_id")))
    (first_ids.withColumn("version", F.lit(new_version).cast("long"))
              .write.mode("append").parquet(os.path.join(state_dir, "log")))
    return new_version


def credit_account_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          files_per_run: int | None = None) -> DataFrame:
    """Merge every export file into the account state table and return it."""
    state_dir = state_dir or work_path(spark, "credit_account_upsert")
    lines = read_table(spark, base_dir, "card_lines")
    while True:
        before = current_version(spark, state_dir)
        after = merge_files(lines, state_dir, files_per_run)
        if after == before:
            break
    return snapshot(spark, state_dir)


# --------------------------------------------------------- SQL oracles

CREDIT_ACCOUNT_UPSERT_SQL = r"""
WITH cleaned AS (
  SELECT line_id, source_file,
         regexp_replace(regexp_replace(value, '\r$', ''), '^\s+|\s+$', '', 'g') AS clean
  FROM card_lines
), split AS (
  SELECT *, string_split(clean, ',') AS p FROM cleaned
  WHERE NOT contains(clean, 'CUSTID') AND NOT contains(clean, 'aaaaaaaaa') AND clean <> ''
), valid AS (
  SELECT * FROM split
  WHERE len(p) = 25 AND p[1] <> '' AND p[3] IN ('M', 'F', '1', '2')
    AND list_bool_and(list_transform(list_concat([p[2]], p[4:25]),
          lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
)
SELECT p[1] AS custid, line_id, source_file, clean AS value FROM valid
QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY line_id DESC) = 1
"""
