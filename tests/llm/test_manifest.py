"""Merkle proofs against a plain tree over small tables.  All texts are invented."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import verify_documents

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, received string, "
          "place string, digest string, tree string, size string, path string")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    fields = (doc_id, source, lang, n_chars, text)
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _climb(nodes):
    """The root over ``nodes``, and per node its siblings by level as (before, after)."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, at in enumerate(places):
            run, own = runs[at // 16], at % 16
            paths[i].append(("".join(run[:own]), "".join(run[own + 1:])))
            places[i] = at // 16
        nodes = [_sha("".join(run)) for run in runs]
    return nodes[0], paths


def _expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for name in names:
        order = sorted((r[0] is not None, r[0] or 0, _leaf(*r[:5]), r) for r in trees[name])
        built[name] = (*_climb([x[2] for x in order]), order)
    root, above = _climb([built[name][0] for name in names])
    out = []
    for name, upper in zip(names, above):
        subroot, paths, order = built[name]
        for (_, _, leaf, row), path in zip(order, paths):
            path = path + upper
            node = _leaf(*row[:4], row[5])
            for before, after in path:
                node = _sha(before + node + after)
            out.append((row[0], leaf, subroot, root, _sha("".join(a + b for a, b in path)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [256, 15], [257, 2, 1, 300], [4100] + [1] * 40])
def test_equals_plain_tree(spark, sizes):
    names = [None, "", "a", "é", "Z", "\U0001f642", "￮"] + [f"host-{i}" for i in range(100)]
    rows, key = [], 0
    for name, size in zip(names, sizes):
        for _ in range(size):
            key += 1
            text = None if key % 7 == 0 else f"Text {key}" if key % 11 else ""
            received = text.lower() if text and key % 5 == 0 else text
            rows.append(((key * 7919) % 10_007, name, None if key % 3 else "en", key, text, received))
    docs = spark.createDataFrame([(*r, *"abcde") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, verify_documents(docs, "received").collect()), key=str) == _expected(rows)


def test_repeated_and_missing_ids_and_nulls(spark):
    rows = [(1, "s", "en", 3, "one", "one"), (1, "s", "en", 3, "one", "one"), (1, "s", "en", 3, "two", None),
            (None, "s", None, None, None, None), (None, None, None, None, None, ""), (2, "s", "en", 0, "", None),
            (3, "t", "en", 9, "long " * 400_000, "long " * 400_000)]
    got = verify_documents(spark.createDataFrame([(*r, *"abcde") for r in rows], SCHEMA), "received")
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)
    assert got.filter("NOT verified").count() == 3


def test_empty_table(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA), "received").collect() == []


def test_one_changed_row_changes_the_root(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "'s' AS source", "'en' AS lang", "3L AS n_chars",
                                       "concat('text ', id) AS text")
    root = lambda d: {r.root for r in verify_documents(d, "text").select("root").distinct().collect()}
    before = root(docs)
    assert len(before) == 1 and before == root(docs.repartition(7))
    assert before != root(docs.withColumn("text", F.when(F.col("doc_id") == 599, "other").otherwise(F.col("text"))))
