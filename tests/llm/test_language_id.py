"""Language filters: membership, odd texts and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np

from quarry.llm import language_id as li


def test_filter_returns_all_languages_of_a_gram():
    grams = {"a": li.letter_grams("shared alpha"), "b": li.letter_grams("shared beta")}
    found = li.LanguageFilter(grams)
    assert set(found.contains(li.letter_grams("shared")).tolist()) == {3}
    assert (found.contains(li.letter_grams("alpha")) & 1).all()
    assert len(li.letter_grams("a1b")) == 2 and len(li.letter_grams("Ab")) == 2


def test_odd_texts_and_no_labels(spark):
    known = li.LanguageFilter({"en": li.letter_grams("the house"), "xx": np.empty(0, np.uint64)})
    assert known.predict("12 + \n") == known.predict(None) == known.predict("") == ("und", 0.0)
    assert known.predict("The HOUSE")[0] == "en" and known.predict("жж") == ("en", 0.0)
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    empty = li.learn_languages(docs)
    assert li.predict_languages(docs, empty).collect()[0].lang_pred == "und"


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = li.document_languages(spark, base).join(docs, "doc_id").filter("held_out").collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert len(rows) > 150 and right >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_more_languages_than_bits_in_a_slot(spark):
    """100 made-up languages, each with words of its own."""
    word = lambda i: f"{'bcdfghjklm'[i % 10]}{'aeiouyäöüå'[i // 10]}" * 3
    rows = [(i, f"{word(i)} {word(i)}n", f"l{i:02}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = li.predict_languages(docs, li.learn_languages(docs)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == [(i, name) for i, _, name in rows]


def _counted_language(text, known):
    """The language by plain sets of grams, without a filter."""
    grams = li.letter_grams(text).tolist()
    hits = {name: sum(g in own for g in grams) for name, own in known.items()}
    return max(sorted(hits), key=hits.get) if grams else "und"


def test_filter_equals_plain_sets_of_grams():
    rng = np.random.default_rng(3)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    text = lambda name, n: " ".join("".join(rng.choice(list(letters[name]), 5)) for _ in range(n))
    known = {name: np.unique(li.letter_grams(text(name, 80))) for name in letters}
    languages, sets = li.LanguageFilter(known), {name: set(g.tolist()) for name, g in known.items()}
    for name in letters:
        for _ in range(20):
            sample = text(name, 30)
            assert languages.predict(sample)[0] == _counted_language(sample, sets) == name


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, lang string, lang_pred string, score string, gram long"
    long = "the house and the garden " * 20_000
    rows = [(1, long, "en", "x", "y", 1)] * 2 + [(1, "das haus", "de", "x", "y", 1), (None, None, "de", None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    languages = li.learn_languages(docs)
    got = li.predict_languages(docs, languages).select("doc_id", "lang_pred").collect()
    assert sorted(map(str, got)) == sorted(map(str, [
        *[type(got[0])(doc_id=1, lang_pred=x) for x in ("en", "en", "de")],
        type(got[0])(doc_id=None, lang_pred="und")]))
    assert li.predict_languages(docs.limit(0), li.learn_languages(docs.limit(0))).count() == 0
