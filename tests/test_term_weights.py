"""Term weights of comments against plain Python, over invented comments."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from quarry.plans import comments

SCHEMA = "comment_id string, set string, comment_text string"
ROWS = [("a", "train", "The cat\tthe DOG"), ("b", "train", "the end"), ("b", "train", "the  end again"),
        (None, "train", "the cat"), (None, "train", "cat"), ("c", "train", ""), ("d", "test", "the new cat new"),
        ("d", "test", "the new cat new"), ("e", "test", " \n")]


def _by_definition(rows):
    counts = Counter((i, kind, term) for i, kind, text in rows for term in text.lower().split())
    frequency = Counter(term for _, kind, term in counts if kind == "train")
    n = sum(kind == "train" for _, kind, _ in rows)
    return {(i, term): (k, k * math.log((n + 1) / (frequency[term] + 1))) for (i, _, term), k in counts.items()}


@pytest.mark.parametrize("share", [1, 2, 1000])
def test_weights_by_definition_whether_terms_are_common_or_rare(spark, monkeypatch, share):
    monkeypatch.setattr(comments, "COMMON_SHARE", share)
    for rows in (ROWS, ROWS[6:], []):
        got = comments.term_weights(spark.createDataFrame(rows, SCHEMA)).collect()
        want = _by_definition(rows)
        assert len(got) == len(want)
        assert {(r.comment_id, r.term): (r["count"], pytest.approx(r.weight)) for r in got} == want


def test_terms_are_counted_after_the_texts_have_moved(spark):
    plan = comments.term_weights(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(comment_id" in plan
    assert not [line for line in plan.split("\n") if "hashpartitioning(comment_id" in line and "term" in line]
