"""Personal data by definition, and terms that disclose it.  All values are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from quarry.llm import privacy
from quarry.llm.near_equal import text_hash

TEXTS = [None, "", "a.b@c.de x@y z@y.com@w.org %@a.b. .@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255",
         "4111 1111 1111 1111, 4111-1111-1111-1112 0000000000000", "+1 (412) 555-1832. +12 +123456789",
         "é\U0001f642 me@example.com" + " 9" * 5000, "ſ@example.com a@é.com", "4111111111111111 5 1.1.1.1"]


def _plain(text):
    text, found = text or "", []
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x))))
                         for i, x in enumerate(reversed(d))) % 10 == 0
    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x, d: all(int(p) < 256 for p in x.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda x, d: 12 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x, d: 9 <= len(d) <= 15)]
    for i, (kind, pattern, good) in enumerate(tests):
        found += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)
                  if good(m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(x for *_, x in sorted(found))


def test_values_by_definition():
    for text in TEXTS:
        assert privacy.spans_text(privacy.value_spans(text)) == _plain(text), text


def test_disclosing_terms_and_stage(spark):
    words = ["river", "house", "green", "table", "paper", "light", "stone", "cloud"]
    texts = [f"{a} {b} zyxomat writes to ann@example.com {b} {a}" for a, b in zip(words, words[1:])]
    texts += [f"{a} writes {b} again and {a}" for a in words for b in words]
    texts += ["copied rareword bob@example.com end"] * 5
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], (None, None, None, None, None), (0, "other text 1.2.3.4", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    out = privacy.sanitise_documents(spark, docs, "")
    assert out.columns == docs.columns
    got = sorted(tuple(r) for r in out.collect() if r.doc_id is not None)
    want = []
    for key, text, lang, source, n in rows:
        if key is not None:
            new = (text.replace("ann@example.com", "[email]").replace("bob@example.com", "[email]")
                   .replace("zyxomat", "[term]").replace("1.2.3.4", "[ip]"))
            want.append((key, new, lang, source, len(new)))
    assert got == sorted(want) and out.count() == len(rows)
    assert privacy.sanitise_documents(spark, docs.limit(0), "").count() == 0


def _sanitised(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return {r.doc_id: r.text for r in privacy.sanitise_documents(spark, docs, "").collect()}


def _filler(i):
    return " ".join(f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}{'abcdefghij'[k % 10]}{'uvwxyz'[k // 10]}"
                    for k in range(40))


def test_terms_far_from_the_value_are_marked_everywhere(spark):
    texts = [f"Zyxomat {_filler(i)} ann@example.com {_filler(i + 50)} zyxomat" for i in range(2)]
    got = _sanitised(spark, texts + [_filler(i) for i in range(10, 50)])
    assert [got[i] for i in range(2)] == [
        f"[term] {_filler(i)} [email] {_filler(i + 50)} [term]" for i in range(2)]


def test_copies_do_not_hide_disclosing_terms(spark):
    texts = [f"zyxomat {_filler(i)} ann@example.com" for i in range(3)]
    got = _sanitised(spark, texts + [texts[0]] * 60 + [_filler(i) for i in range(10, 50)])
    assert all(got[i].startswith("[term] ") and got[i].endswith(" [email]") for i in range(63))


def test_digest_covers_pattern_spans():
    text = "a@b.cd"
    assert privacy.spans_digest(privacy.value_spans(text)) == hashlib.sha256(b"email:0:6").hexdigest()


def test_names_on_pages_of_one_template_are_found(spark):
    """40 made-up pages that share 200 words; 5 of them name one person beside the address."""
    template = "\n".join(_filler(90 + i) for i in range(5))
    own = lambda i: " ".join(_filler(i).split()[:12])
    texts = [f"{template}\n{own(i)}\n" + ("zyxomat ann@example.com" if i < 5 else "nobody") for i in range(40)]
    got = _sanitised(spark, texts)
    assert all(got[i].endswith("\n[term] [email]") for i in range(5))
    assert all(got[i] == texts[i] for i in range(5, 40))


def _disclosing_by_definition(texts, max_disclosure=0.8, min_texts=2):
    """Pairs every value with every term of its text, over unlike texts."""
    values = [{(k, t[a:b].lower()) for k, a, b in privacy.value_spans(t)} for t in texts]
    terms = [{w for w, *_ in privacy._near_terms(t, privacy.value_spans(t))} for t in texts]
    n, out = len(texts), [set() for _ in texts]
    for i, own in enumerate(values):
        for value in own:
            n_value = sum(value in v for v in values)
            for term in terms[i]:
                n_term, n_both = (sum(term in t for t in terms),
                                  sum(value in v and term in t for v, t in zip(values, terms)))
                if min_texts <= n_both and n_value < n and math.log(
                        n_both * n / (n_value * n_term)) >= max_disclosure * math.log(n / n_value) - 1e-12:
                    out[i].add(term)
    return out


def test_terms_equal_the_definition(spark):
    """Made-up texts in which some names keep to an address and others do not."""
    rng = random.Random(5)
    names = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(30)]
    texts = []
    for i in range(60):
        own = [f"{names[k]} u{k % 7}@example.com {names[(k + 1) % 30]}" for k in rng.sample(range(30), 2)] if i % 2 else []
        texts.append(" ".join(own + rng.sample(names, 3) + [_filler(i)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.text_hash: set(r.terms) for r in privacy.disclosing_terms(docs).collect()}
    hashes = {r.doc_id: r.text_hash for r in docs.select("doc_id", text_hash()).collect()}
    want = _disclosing_by_definition(texts)
    assert any(want) and [found.get(hashes[i], set()) for i in range(60)] == want


def test_common_words_are_left_out_before_all_texts_are_counted(spark, monkeypatch):
    """Made-up texts; a few of them tell the common word, and the rare one keeps its chance."""
    monkeypatch.setattr(privacy, "_FIRST_TEXTS", 60)
    docs = spark.createDataFrame([(f"common {_filler(i % 90)} {'zyxomat' if i < 3 else 'nobody'} {i}",)
                                  for i in range(120)], "text string")
    weights = spark.createDataFrame([], "text_hash long, weight double")
    terms = spark.createDataFrame([("common", 1, 10.0), ("zyxomat", 2, 10.0)], "term string, texts long, most double")
    assert [r.term for r in privacy._possible_terms(docs, weights, terms, 120.0).collect()] == ["zyxomat"]


def test_terms_are_counted_without_moving_the_texts(spark):
    """Made-up texts: one repeated row, one of near-equal texts that weigh a half, and odd ones."""
    texts = ["Common zyxomat common", "common half", "other, COMMON!", "other, COMMON!", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    weights = docs.filter("text = 'common half'").select(text_hash(), F.lit(0.5).alias("weight"))
    terms = spark.createDataFrame([("common",), ("zyxomat",), ("half",), ("absent",)], "term string")
    got = privacy._term_frequencies(docs, weights, terms)
    counts = {r.term: r.n_term for r in got.join(terms, "term").collect()}
    assert counts == {"common": 3.5, "zyxomat": 1.0, "half": 0.5}
    join = got._jdf.queryExecution().optimizedPlan()
    while join.nodeName() != "Join":
        join = join.children().head()
    assert "text#" not in join.children().head().output().toString()
