"""Physical plans: what runs where, checked on the planned (not executed) plans."""

from __future__ import annotations

import re

import pytest

from quarry.plans import credit, headlines, loans, mileage, passengers, vehicles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> int:
    return len(re.findall(r"FileScan parquet|Scan parquet", text))


@pytest.mark.parametrize("job", [credit.credit_describe, credit.credit_target_correlations,
                                 mileage.mileage_describe, mileage.mileage_correlations,
                                 headlines.headline_null_profile, passengers.passenger_null_profile],
                         ids=lambda j: j.__name__)
def test_profiles_scan_once(spark, small_dir, job):
    assert scans(plan(job(spark, small_dir))) == 1


def test_column_pruning_reaches_the_scan(spark, small_dir):
    text = plan(passengers.passenger_group_counts(spark, small_dir))
    assert "ReadSchema: struct<survived:int,pclass:int,sex:string>" in text
    text = plan(vehicles.hp_mean_by_make(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in text


def test_filters_are_pushed_to_the_scan(spark, small_dir):
    text = plan(headlines.headline_duplicate_titles(spark, small_dir))
    assert "PushedFilters: [IsNotNull(title)]" in text


def test_code_names_need_no_join(spark, small_dir):
    assert "Join" not in plan(credit.credit_features(spark, small_dir))


def test_loan_dedupe_is_hash_based(spark, small_dir):
    assert "SortAggregate" not in plan(loans.loan_type_counts(spark, small_dir))


def test_line_validity_filter_does_not_split_lines(spark, small_dir):
    parsed = credit.parsed_lines(spark, small_dir)
    text = plan(parsed)
    filter_lines = [line for line in text.splitlines() if "Filter" in line]
    assert filter_lines and not any("split(" in line for line in filter_lines)


def test_parsed_lines_read_only_the_valid_partition(spark, small_dir):
    text = plan(credit.credit_line_ingest(spark, small_dir))
    partition_filters = [line for line in text.splitlines() if "PartitionFilters:" in line]
    assert partition_filters and all("valid" in line for line in partition_filters)
