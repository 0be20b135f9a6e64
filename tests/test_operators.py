"""Operators on small hand-built inputs, odd rows included, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from quarry.functions import cleaning
from quarry.functions.text import english_stop_words, headline_terms
from quarry.operators import graph, profile, relational, sets, split


def test_strip_and_fields(spark):
    df = spark.createDataFrame([("  a,,b, \r",), ("\t",), (None,)], "value string")
    rows = df.select(cleaning.strip("value").alias("s"),
                     cleaning.split_fields(cleaning.strip("value")).alias("p")).collect()
    assert rows[0]["s"] == "a,,b," and rows[0]["p"] == ["a", "", "b", ""]
    assert rows[1]["s"] == "" and rows[2]["s"] is None


def test_number_checks(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("2.5",), ("",), ("?",), (None,), ("+.5",)], "v string")
    rows = df.select(cleaning.is_whole_number("v").alias("w"), cleaning.is_decimal_number("v").alias("d"),
                     cleaning.lenient_int("v").alias("l")).collect()
    assert [r["w"] for r in rows] == [True, False, False, False, False, False, False]
    assert [r["d"] for r in rows] == [True, True, True, False, False, False, True]
    assert [r["l"] for r in rows] == [12, 0, 0, 0, 0, 0, 0]


def test_sentinel_and_rounding(spark):
    df = spark.createDataFrame([("?", 25.0), (" 97 ", 35.0), ("x", -25.0), (None, None)], "h string, a double")
    rows = df.select(cleaning.impute_sentinel("h", "?", 80.0).alias("h"),
                     cleaning.round_to_multiple("a", 10).alias("r")).collect()
    assert [r["h"] for r in rows] == [80.0, 97.0, None, None]
    assert [r["r"] for r in rows] == [20.0, 40.0, -20.0, None]


def test_ratio_bucket_divides_safely(spark):
    df = spark.createDataFrame([(50.0, 99.0), (1.0, -1.0), (10.0, 9.0)], "n double, d double")
    assert [r[0] for r in df.select(cleaning.ratio_bucket("n", "d")).collect()] == [50.0, None, 100.0]


def test_decode_codes_unknown_is_null(spark):
    df = spark.createDataFrame([(1.0,), (7.0,), (None,)], "c double")
    got = [r[0] for r in df.select(cleaning.decode_codes("c", {1.0: "one"})).collect()]
    assert got == ["one", None, None]


def test_latest_per_key_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 5), rng.random()) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {r["k"]: (r["t"], r["v"]) for r in relational.latest_per_key(df, ["k"], ["t", "v"]).collect()}
    expected = {}
    for k, t, v in rows:
        if k not in expected or (t, v) > expected[k]:
            expected[k] = (t, v)
    assert got == expected


def test_describe_and_correlations_on_odd_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, None, 2.0), (2.0, 5.0, None, 4.0), (None, 5.0, None, 7.0),
                                (4.0, 5.0, None, None)], "x double, const double, empty double, y double")
    d = {r["column"]: r for r in profile.describe_columns(df, ["x", "empty"]).collect()}
    assert d["x"]["n"] == 3 and d["x"]["stddev"] == pytest.approx(1.5275252316519468)
    assert d["empty"]["n"] == 0 and d["empty"]["mean"] is None and d["empty"]["stddev"] is None
    c = {r["column"]: r["correlation"] for r in
         profile.target_correlations(df, "y", ["x", "const", "empty", "y"]).collect()}
    assert c["x"] == pytest.approx(1.0) and c["const"] is None and c["empty"] is None
    assert c["y"] == pytest.approx(1.0)


def test_null_profile_skips_nan_and_blank(spark):
    df = spark.createDataFrame([(float("nan"), "", None), (1.0, " ", None)], "a double, b string, c string")
    assert [(r["column"], r["nulls"]) for r in profile.null_profile(df).collect()] == [("c", 2)]


def test_bag_set_operations(spark):
    df = spark.createDataFrame([("x", True, False), ("x", True, True), ("y", False, True),
                                ("z", False, False)], "make string, a boolean, b boolean")
    got = {(r["op"], r["make"]): r["copies"]
           for r in sets.bag_set_operations(df, "make", F.col("a"), F.col("b")).collect()}
    a, b = ["x", "x"], ["x", "y"]
    union_all = Counter(a + b)
    expected = {("union_all", k): v for k, v in union_all.items()}
    expected.update({("union", k): 1 for k in set(a) | set(b)})
    expected.update({("intersect", k): 1 for k in set(a) & set(b)})
    assert got == expected


def test_top_n_rows_is_exact(spark):
    rng = random.Random(5)
    rows = [(f"t{i}", rng.choice([1, 1, 1, 2, 2, 3, 9])) for i in range(500)]
    df = spark.createDataFrame(rows, "term string, total long")
    for n in (1, 37, 250, 499, 500, 800):
        got = relational.top_n_rows(df, "term", "total", n, buckets=7).collect()
        assert len(got) == min(n, len(rows))
        kept = sorted(r["total"] for r in got)
        assert kept == sorted((t for _, t in rows), reverse=True)[: len(got)][::-1]


def test_keyed_split_is_stable(spark):
    base = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = split.keyed_split(base, "k", seed=9)
    b = split.keyed_split(base.repartition(7).union(spark.range(20000, 20500).withColumnRenamed("id", "k")),
                          "k", seed=9)
    joined = a.join(b.withColumnRenamed("split", "split2"), "k")
    assert joined.filter("split <> split2").count() == 0
    share = a.filter("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.01


def test_bfs_matches_python_on_cyclic_graph(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 3), (6, 1), (2, 7), (7, 4)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["distance"] for r in graph.bfs_distances(df, 1).collect()}
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    dist, q = {1: 0}, deque([1])
    while q:
        u = q.popleft()
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    assert got == dist


def test_headline_terms_drop_digits_and_stop_words(spark):
    # Made-up headlines for the test.
    df = spark.createDataFrame([("The 2024 Café-Prices ARE up_3 again!!",), (None,)], "title string")
    terms = [r[0] for r in df.select(headline_terms("title")).collect()]
    assert terms[0] == ["caf", "prices", "up_"]
    assert terms[1] is None
    from pyspark.ml.feature import StopWordsRemover
    assert list(english_stop_words()) == StopWordsRemover.loadDefaultStopWords("english")


def test_distinct_count_with_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "t string")
    assert df.agg(relational.distinct_count_with_null(df, "t")).first()[0] == 3
    df2 = spark.createDataFrame([("a",), ("b",)], "t string")
    assert df2.agg(relational.distinct_count_with_null(df2, "t")).first()[0] == 2


def test_rate_by_group_rounds_half_up(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 0.0), ("h", 1.0), ("h", 0.0), ("h", 0.0), ("h", 0.0),
                                ("h", 0.0), ("h", 0.0), ("h", 0.0), ("h", 0.0)], "k string, f double")
    got = {r["k"]: r["per_default"] for r in relational.rate_by_group(df, ["k"], "f").collect()}
    assert got == {"g": 50.0, "h": 13.0}
    assert math.isclose(12.5, 100 / 8)


def test_window_timestamps_are_epoch_aligned(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 4),)], "ts timestamp")
    start = df.select(F.window("ts", "3 seconds").start).first()[0]
    assert start == dt.datetime(2026, 3, 1, 0, 0, 3)


def test_replace_literal_and_concat_text(spark):
    df = spark.createDataFrame([('"a",M,F', 3, "x"), (None, 1, None)], "s string, n int, t string")
    rows = df.select(cleaning.replace_literal("s", [(",", "\t"), ('"', ""), ("M", "1"), ("F", "2")]).alias("r"),
                     cleaning.concat_text("t", "n").alias("c")).collect()
    assert rows[0]["r"] == "a\t1\t2" and rows[0]["c"] == "x3"
    assert rows[1]["r"] is None and rows[1]["c"] is None


def test_limit_rows_with_and_without_order(spark):
    df = spark.range(0, 1000).repartition(7)
    assert [r["id"] for r in relational.limit_rows(df, 5, ["id"]).collect()] == [0, 1, 2, 3, 4]
    assert relational.limit_rows(df, 5).count() == 5
    assert relational.limit_rows(df, 5000, ["id"]).count() == 1000


def test_links_of_a_hub_spread_over_tasks(spark, tmp_path):
    """A made-up graph: node 0 links to 20,000 others, the last of which starts a chain."""
    edges = spark.range(1, 20_001).selectExpr("0L AS src", "id AS dst").union(
        spark.createDataFrame([(20_000, 20_001), (20_001, 20_002), (20_002, 0)], "src long, dst long"))
    links, _ = graph.links_in_parts(edges.toDF("node", "next"), 500, str(tmp_path / "links"))
    sizes = [r["count"] for r in links.groupBy("node", "part").count().collect()]
    assert sum(sizes) == 20_003 and max(sizes) < 700
    got = {r.node: r.distance for r in graph.bfs_distances(edges, 0, hub_links=500).collect()}
    assert got == {0: 0, **dict.fromkeys(range(1, 20_001), 1), 20_001: 2, 20_002: 3}
