"""The account state table does not depend on how files are grouped, and resumes safely."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import credit_accounts
from quarry.sources.tables import read_table


def _three_files(spark, base_dir):
    """card_lines with its rows spread over three export files by line order."""
    lines = read_table(spark, base_dir, "card_lines")
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    third = (hi - lo + 1) / 3
    part = F.floor((F.col("line_id") - F.lit(lo)) / F.lit(third)).cast("int")
    return lines.withColumn("source_file", F.concat(F.lit("exports/part-"), part.cast("string"), F.lit(".csv")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_grouping_into_runs_does_not_matter(spark, small_dir):
    lines = _three_files(spark, small_dir)
    one_by_one = tempfile.mkdtemp(prefix="accounts-")
    while credit_accounts.pending_files(lines, credit_accounts.merge_log(spark, one_by_one)):
        credit_accounts.merge_files(lines, one_by_one, max_files=1)
    all_at_once = tempfile.mkdtemp(prefix="accounts-")
    credit_accounts.merge_files(lines, all_at_once)
    assert credit_accounts.current_version(spark, one_by_one) == 3
    assert credit_accounts.current_version(spark, all_at_once) == 1
    assert _rows(credit_accounts.snapshot(spark, one_by_one)) == \
        _rows(credit_accounts.snapshot(spark, all_at_once))


def test_merging_again_changes_nothing(spark, small_dir):
    lines = _three_files(spark, small_dir)
    state = tempfile.mkdtemp(prefix="accounts-")
    first = credit_accounts.merge_files(lines, state)
    before = _rows(credit_accounts.snapshot(spark, state))
    assert credit_accounts.merge_files(lines, state) == first
    assert _rows(credit_accounts.snapshot(spark, state)) == before


def test_resume_after_a_stop_before_the_log_entry(spark, small_dir):
    lines = _three_files(spark, small_dir)
    state = tempfile.mkdtemp(prefix="accounts-")
    credit_accounts.merge_files(lines, state, max_files=1)
    # A stopped run: the next snapshot folder exists but was never logged.
    stale = credit_accounts.snapshot(spark, state).limit(3)
    stale.write.parquet(os.path.join(state, "v=2"))
    while credit_accounts.pending_files(lines, credit_accounts.merge_log(spark, state)):
        credit_accounts.merge_files(lines, state, max_files=1)
    all_at_once = tempfile.mkdtemp(prefix="accounts-")
    credit_accounts.merge_files(lines, all_at_once)
    assert _rows(credit_accounts.snapshot(spark, state)) == _rows(credit_accounts.snapshot(spark, all_at_once))
    logged = credit_accounts.merge_log(spark, state).select("source_file").distinct().count()
    assert logged == 3
