"""Hot join keys, strict number parsing, written tables and replaceable row functions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions.cleaning import impute_sentinel, lenient_int, whole_or_null
from quarry.operators.relational import join_per_key
from quarry.plans import credit, messages
from quarry.sources.files import column_types


def test_rows_of_a_hot_key_are_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3900, 0).otherwise(F.col("id")).alias("k"), "id")
    counts = rows.groupBy("k").count()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = join_per_key(rows, counts, "k").withColumn("task", F.spark_partition_id())
        per_task = out.filter("k = 0").groupBy("task").count().collect()
        assert sum(r["count"] for r in per_task) == 3900 and len(per_task) >= 4
        assert out.count() == 4000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_numbers_are_whole_fields_that_fit(spark):
    values = ["31", "31\n", "99999999999", "9" * 30, "-1", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(lenient_int("v"), whole_or_null("v")).collect()
    assert [r[0] for r in got] == [31, 0, 99999999999, 0, 0, 0, 0]
    assert [r[1] for r in got] == [31, None, None, None, None, None, None]
    df = spark.createDataFrame([("?",), (" ? ",), (" 7 ",)], "v string")
    assert [r[0] for r in df.select(impute_sentinel("v", "?", 80)).collect()] == [80.0, None, 7.0]


def test_credit_features_are_written(spark, small_dir, tmp_path):
    out = credit.credit_features(spark, small_dir, str(tmp_path))
    written = spark.read.parquet(os.path.join(str(tmp_path), "features"))
    assert out.count() > 0 and written.exceptAll(credit.features(spark, small_dir)).count() == 0


def test_contact_points_and_own_extractors(spark, small_dir):
    # Made-up messages.
    assert messages.contact_points('12345http://a.b/99999" call 0123456789 or 1234 HTTPS://x') == [
        ("number", "12345"), ("url", "http://a.b/99999"), ("number", "0123456789"), ("url", "HTTPS://x")]
    whole = messages.message_contact_points(spark, small_dir, lambda text: [("all", text)])
    source = spark.read.parquet(os.path.join(small_dir, "sms_messages.parquet")).filter("message IS NOT NULL")
    assert whole.select("msg_id", "text").exceptAll(source.select("msg_id", "message")).count() == 0
    assert whole.count() == source.count()


def test_column_types_come_from_all_values(spark):
    rows = [("1", "1.5", "1", None, "9" * 19), ("-2", "NaN", "x", "", "1"), ("", "1e3", "2", None, "2")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    assert [tuple(r) for r in column_types(df).collect()] == [
        (1, "a", "bigint", 1), (2, "b", "double", 0), (3, "c", "string", 0), (4, "d", "string", 3),
        (5, "e", "double", 0)]
