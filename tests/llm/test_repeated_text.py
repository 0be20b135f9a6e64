"""Repeated strings against a comparison of all windows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import repeated_text as rt

LENGTH = 400


def _plain(texts, keep_first):
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for p in range(len(text) - LENGTH + 1):
            places[text[p:p + LENGTH]].append((i, p))
    gone = [np.zeros(len(t), bool) for t in texts]
    for where in places.values():
        for i, p in where[keep_first:] if len(where) > 1 else []:
            gone[i][p:p + LENGTH] = True
    return [bytes(np.frombuffer(t, np.uint8)[~g]) for t, g in zip(texts, gone)]


def _texts():
    """Invented texts: copies, edits, shared passages with other neighbours, periodic text."""
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(1, 9)))) for _ in range(n))
    page, passage = prose(600), prose(110)
    texts = [page, page, page[:900] + "é" + page[900:], page[300:1200], passage, None, "", "short"]
    texts += [f"{prose(90)} {passage[i:len(passage) - i]} {prose(30)}" for i in range(0, 60, 7)]
    texts += [passage + passage, "ab" * 700, "x" * 401, "x" * 400, page[:399], page[5:405] + "!"]
    return texts


@pytest.mark.parametrize("keep_first, max_classes", [(False, 5000), (True, 5000), (False, 1)])
def test_removal_equals_a_comparison_of_all_windows(spark, keep_first, max_classes):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string")
    got = {r.doc_id: r for r in rt.without_repeats(docs, LENGTH, keep_first, max_classes).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, kept in enumerate(_plain(raw, keep_first)):
        assert bytes(got[i].kept) == kept, i
        assert (got[i].n_bytes, got[i].n_removed) == (len(raw[i]), len(raw[i]) - len(kept))


def test_equal_rows_and_no_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "own " * 3)], "doc_id long, text string")
    out = rt.without_repeats(docs, LENGTH, keep_first=False).collect()
    assert sorted((r.n_removed, r.n_spans) for r in out) == [(0, 0), (500, 1), (500, 1)]
    assert rt.without_repeats(docs.limit(0)).count() == 0
