"""Scores and predictions compared with small computations of their own."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quarry.operators.graph import influence_scores, with_inflow
from quarry.operators.relational import numbered_rows
from quarry.plans import comments, credit, headlines, links


def _exact_influence(nodes, edges, damping=0.85):
    n, at = len(nodes), {v: i for i, v in enumerate(nodes)}
    move = np.zeros((n, n))
    for src, dst in edges:
        move[at[dst], at[src]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - damping * move, np.full(n, (1 - damping) / n))


@pytest.mark.parametrize("edges", [
    [(1, 2), (2, 1), (1, 100)], [(1, 2), (2, 3), (3, 1), (4, 1), (4, 4), (5, 4), (1, 6)], [(i, i + 1) for i in range(1, 30)], []])
def test_influence_solves_the_equations(spark, edges):
    nodes = sorted({v for e in edges for v in e} | {100})
    got = influence_scores(spark.createDataFrame(edges, "src long, dst long"),
                           spark.createDataFrame([(v,) for v in nodes], "node long")).collect()
    found = {r.node: r for r in got}
    for node, score in zip(nodes, _exact_influence(nodes, edges)):
        assert found[node].score == pytest.approx(score, rel=1e-3)
        assert found[node].in_links == sum(dst == node for _, dst in edges)


def test_link_influence_covers_every_node(spark, small_dir):
    raw = links.adjacency(spark, small_dir)
    edges = [tuple(r) for r in links.edges_from_lines(raw).collect()]
    nodes = sorted({r.node for r in links.nodes_from_lines(raw).collect()} | {d for _, d in edges})
    got = {r.node: r.score for r in links.link_influence(spark, small_dir).collect()}
    assert sorted(got) == nodes
    assert np.allclose([got[v] for v in nodes], _exact_influence(nodes, edges), rtol=1e-3)


def test_rows_are_numbered_in_order(spark, tmp_path):
    df = spark.range(1000).select((F.col("id") * 7 % 10).alias("a"), F.col("id").alias("b"))
    rows = numbered_rows(df.repartition(5), ["a", "b"], str(tmp_path / "rows")).collect()
    ordered = sorted(rows, key=lambda r: (r.a, r.b))
    assert [r.position for r in ordered] == list(range(1000))
    assert numbered_rows(df.limit(0), ["a", "b"], str(tmp_path / "none")).count() == 0


def test_headline_predictions_follow_from_the_train_rows(spark, small_dir):
    terms = {r.story_id: r.terms for r in headlines.with_terms(
        headlines.headlines(spark, small_dir).select("story_id", "title")).collect()}
    rows = headlines.headline_classification(spark, small_dir).collect()
    assert sorted(r.story_id for r in rows) == sorted(terms)
    train = [r for r in rows if r.split == "train"]
    assert not ({tuple(terms[r.story_id]) for r in train}
                & {tuple(terms[r.story_id]) for r in rows if r.split == "test"})
    stories = Counter(r.category for r in train)
    counts = Counter((t, r.category) for r in train for t in terms[r.story_id])
    totals = {c: sum(n for (_, k), n in counts.items() if k == c) for c in stories}
    known = {t for t, _ in counts}
    for r in rows:
        score = {c: math.log(stories[c] + 1) + sum(
            math.log((counts[t, c] + 1) / (totals[c] + len(known))) for t in terms[r.story_id] if t in known)
            for c in stories}
        assert score[r.predicted] == pytest.approx(max(score.values()), abs=1e-9)


def test_default_scores_rank_every_customer(spark, small_dir):
    feats = credit.features(spark, small_dir)
    rows = credit.default_scores(feats).collect()
    assert sorted(r.custid for r in rows) == sorted(r.custid for r in feats.collect())
    assert all(0 <= r.probability <= 1 and 1 <= r.fold <= 5 for r in rows)
    rows.sort(key=lambda r: (r.probability, r.custid))
    groups = np.array_split(np.arange(len(rows)), 10)
    assert [r.risk_decile for r in rows] == [i + 1 for i, g in enumerate(groups) for _ in g]


def test_label_quality_tells_a_learnable_label_from_noise(spark):
    """Made-up comments: one word decides the first label, chance the second."""
    rows = [(f"c{i}", f"word{i % 7} {'awful' if i % 3 == 0 else 'lovely'} day", "train",
             int(i % 3 == 0), i * 7919 % 11 % 2, 0, 1, 0, 0) for i in range(120)]
    schema = "comment_id string, comment_text string, set string, " + ", ".join(
        f"{c} int" for c in comments.LABELS)
    got = {r.label: r for r in comments.label_quality(spark.createDataFrame(rows, schema)).collect()}
    assert got["toxic"].auc > 0.99 and got["toxic"].positives == 40
    assert 0.2 < got["severe_toxic"].auc < 0.8
    assert got["obscene"].auc is None and got["threat"].auc is None
    assert got["threat"].positives == got["threat"].comments == 120


def test_customers_are_scored_by_any_function(spark, small_dir):
    parsed = credit.parsed_lines(spark, small_dir)
    latest = {}
    for r in parsed.collect():
        if r.custid not in latest or r.line_id > latest[r.custid].line_id:
            latest[r.custid] = r
    score = lambda *f: {r.custid: r.score for r in credit.score_customers(parsed, *f).collect()}
    assert score() == {k: float(round(sum(max(r[f"pay_{i}"], 0) for i in range(1, 7)) / 6)) for k, r in latest.items()}
    assert score(lambda rows: rows["limit_bal"]) == {k: r.limit_bal for k, r in latest.items()}
    assert set(score(lambda rows: [None] * len(rows)).values()) == {None}
    with pytest.raises(Exception, match="results for"):
        score(lambda rows: rows["limit_bal"][1:])


def test_influence_rounds_of_many_nodes_broadcast_nothing(spark, capsys):
    scores = spark.createDataFrame([(1, 0.5, 1), (2, 0.5, 0)], "node long, score double, out_links long")
    flow = with_inflow(scores, spark.createDataFrame([(1, 2)], "src long, dst long"), 10**6)
    assert {r.node: r.inflow for r in flow.collect()} == {1: 0.0, 2: 0.5}
    flow.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_models_of_comments_hold_only_buckets_in_use(spark):
    rows = [(Vectors.sparse(9, {1: 2.0, 5: 1.0}),), (Vectors.sparse(9, {1: 2.0, 7: 3.0}),)]
    weights = spark.createDataFrame(rows, ["weights"])
    got = [r.features.toArray().tolist() for r in comments._in_use(weights)(weights).collect()]
    assert got == [[1.0, 0.0], [0.0, 3.0]]
    alike = weights.limit(1)
    assert comments._in_use(alike)(alike).first().features == rows[0][0]
