"""Attaching a small table to many rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm.attach import attach_to_few


def test_equals_a_left_join(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("key"), F.col("id").alias("value")).union(
        spark.createDataFrame([(None, 1), (-1, 2), (0, 3)], "key long, value long"))
    for step in (1, 50, 10_000):
        table = spark.range(0, 5000, step).select(F.xxhash64("id").alias("key"), F.array("id").alias("more"))
        want = rows.join(table, "key", "left").select("key", "value", "more")
        got = attach_to_few(rows, "key", table)
        assert got.columns == want.columns
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert attach_to_few(rows, "key", table.limit(0)).filter("more IS NULL").count() == 5003


def test_moves_only_what_is_needed_of_the_rows(spark):
    rows = spark.range(200).select(
        F.xxhash64("id").alias("key"), F.repeat(F.lit("long text "), F.col("id").cast("int")).alias("text"))
    table = spark.range(0, 200, 10).select(F.xxhash64("id").alias("key"), F.col("id").alias("more"))
    got = attach_to_few(rows, "key", table, lambda rows: rows.select("key", F.length("text").alias("size")))
    assert got.columns == ["key", "size", "more"]
    assert {(r.size, r.more) for r in got.collect()} == {(10 * i, None if i % 10 else i) for i in range(200)}
    join = got._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    assert "text" not in join.children().head().output().toString()
