"""Document likelihoods against plain counts, and the network against its definition.

All texts are made up of invented words.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.language_model import (DocumentModel, _chunks, all_tokens, document_likelihoods, document_tokens,
                                       fit_document_model, score_documents, word_counts)
from quarry.llm.recurrent import GatedNetwork, Lanes

SCHEMA = "doc_id long, text string, held_out boolean, word string, n string, row string"


def _network(n, n_single, hidden):
    net = GatedNetwork(np.ones(n), n_single, hidden)
    net.weights = {k: w.astype(float) for k, w in net.weights.items()}
    return net


def test_slopes_are_those_of_the_loss():
    net, rng = _network(150, 3, 5), np.random.default_rng(0)
    lanes = Lanes.of([rng.integers(0, 150, n).astype(np.int32) for n in (7, 3, 5, 9, 2)], 2)
    state = np.zeros((lanes.symbols.shape[1], 5))

    def loss():
        before, _ = net._read(lanes, slice(None), state)
        used = lanes.sequence >= 0
        return -net._outputs(before[used].astype(float), lanes.symbols[used]).sum()

    for name, slope in net.slopes(lanes, slice(None), state)[0].items():
        if isinstance(slope, tuple):
            full = np.zeros_like(net.weights[name])
            full[slope[0]] = slope[1]
            slope = full
        at, weights = np.unravel_index(np.argmax(abs(slope)), slope.shape), net.weights[name]
        weights[at] += 1e-3
        above = loss()
        weights[at] -= 2e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=1e-3), name
        weights[at] += 1e-3


def test_state_is_carried_through_the_whole_document():
    net, rng = _network(80, 2, 6), np.random.default_rng(1)
    docs = [rng.integers(0, 80, n).astype(np.int32) for n in (1, 200, 33, 90)]
    whole = net.log_probabilities(docs, lanes=1, places=1000)
    assert np.allclose(whole, net.log_probabilities(docs, lanes=3, places=20), rtol=1e-4)
    assert np.allclose(whole, [net.log_probabilities([d])[0] for d in docs], rtol=1e-4)


def test_next_word_probabilities_sum_to_one():
    counts = Counter({b"w%d" % i: 400 // (i + 1) + 1 for i in range(300)}) + Counter({b"": 40})
    held = counts.most_common(250)
    model = DocumentModel([w for w, _ in held], np.array([float(n) for _, n in held]), len(counts),
                          counts.total(), predicted=100)
    model.fit(["w1 w2 w1 w2 w9"] * 20)

    def chance(text):  # of the text without the chance of its end
        *_, log, outside = next(model.score([text]))
        return log + sum(k * math.log10(counts[w] + 1) for w, k in outside)

    # A document is some first word and what follows, so the ends after one word add up to less than 1.
    single = model.network.log_probabilities([model.symbol[model.numbers([w])] for w in (*counts, b"new")]) / math.log(10)
    total = 0.0
    for word, log in zip((*counts, b"new"), single):
        number = model.numbers([word])[0]
        inside = model.share[number] if word in model.number else math.log10((counts[word] + 1) / model.rare_total)
        total += 10 ** (log + inside)
    assert total == pytest.approx(1, abs=1e-4)
    assert chance("w1 w2 w1 w2 w1 w2") > chance("w1 w1 w1 w2 w2 w2")


def test_tokens_of_many_texts_are_those_of_each():
    texts = [None, "", " ", "A b", "\t\x0bÄb  C\r\n", "x\x1cy\x85z\u2003\x00 Q", "end\x0c"]
    tokens, ends = all_tokens(pa.array(texts))
    assert [part.tolist() for part in np.split(np.array(tokens.to_pylist(), object), ends[:-1])] == [
        document_tokens(t) for t in texts]


def test_many_documents_are_read_side_by_side():
    # Each text has 40,000 bytes; 900 of them are 36 MB.
    few, many = (list(_chunks(pa.array(["word " * 8000] * n))) for n in (400, 900))
    assert [len(chunk) for chunk in few] == [400] and [len(chunk) for chunk in many] == [450, 450]
    assert np.concatenate(many).tolist() == list(range(900)) and not list(_chunks(pa.array([], pa.string())))


def _corpus(n=600):
    """Texts in two invented languages with a long tail of words that occur once."""
    rng, rows = random.Random(3), []
    for i in range(n):
        letter = "ab"[i % 2]
        words = [f"{letter}{min(int(rng.expovariate(0.1)), 80)}" if rng.random() < 0.9 else f"{letter}-{rng.random()}"
                 for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(words).title(), i % 5 == 0))
    return rows


def _base(rows):
    counts = Counter(t for _, text, held in rows if not held for t in document_tokens(text))
    total = counts.total() + len(counts) + 1
    return counts, {(key, text): (len(tokens), sum(t in counts for t in tokens),
                                  sum(math.log10((counts[t] + 1) / total) for t in tokens))
                    for key, text, _ in rows for tokens in [document_tokens(text)]}


def _scores(spark, rows, **fitting):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    return score_documents(docs, F.col("held_out"), **fitting).collect()


def test_counts_equal_plain_ones_and_the_network_adds_to_them(spark):
    rows = _corpus()
    rows += [(-1, None, False), (-2, "", True), (None, "a1 a2", None), (7, rows[7][1], False),
             (7, "other words", True), (-3, "b1 " * 200_000 + "a\x00\x0bb\x1c" + "x" * 100_000, True)]
    counts, expected = _base(rows)
    got = _scores(spark, rows, held_words=60, predicted=40, sample=500)
    plain = sorted((e for (key, text, _) in rows for e in [expected[key, text]]))
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {counts.total()}
    for r, e in zip(sorted(got, key=lambda r: (r.n_tokens, r.n_known, r.base_score)), plain):
        assert (r.n_tokens, r.n_known) == e[:2] and r.base_score == pytest.approx(e[2], rel=1e-9)
    unseen = [r for r in got if r.held_out and (r.doc_id or 0) >= 0]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_documents_outside_the_first_sample_train_the_network_too(spark):
    rows = _corpus(6000)
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    model = fit_document_model(docs, word_counts(docs), held_words=60, predicted=40, sample=0)
    texts = [text for _, text, _ in rows[:500]]
    learned = sum(log for *_, log, _ in model.score(texts))
    model.network = GatedNetwork(model.network.counts, model.network.n_single, model.network.hidden)
    assert learned > 0.98 * sum(log for *_, log, _ in model.score(texts))


def test_without_documents_or_without_training(spark):
    assert _scores(spark, []) == []
    only_held_out = _scores(spark, [(1, "a b", True), (2, None, True)])
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in sorted(only_held_out)] == [(3, 0, 0), (1, 0, 0)]
    assert all(r.base_score == 0 and abs(r.score) < 1e-6 for r in only_held_out)


def test_held_out_documents_score_better_than_by_counts(spark, medium_dir):
    found = document_likelihoods(spark, medium_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.95 * found[1]
