"""Quality rules against plain Python over small invented documents."""

from __future__ import annotations

import re

from quarry.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(inside), failed)


def test_measures_by_definition(spark):
    prose = " ".join(f"w{i}é" for i in range(60))
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c d", "a b c a b c", "x x x x", prose,
             f"{prose}\n{prose}", "\U0001f642 # $\x0b% <b>\r\n l\n l\nl\n\n", " lead a b c lead a b c ",
             "a\xa0b c\x85d", "same line\nsame line \nsame line", "tie tie tie. " * 400]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in quality_rules.document_measures(docs).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def _prose(seed):
    return "\n".join(" ".join(f"{seed}{'abcdefghij'[i]}{'abcdefghij'[j]}x" for i in range(10))
                     for j in range(8))


def test_boilerplate_goes_and_copies_stay(spark):
    footer = "All rights reserved.\nTerms of 2024"
    letters = "abcdefghijklmnopqrst"
    texts = [_prose(c) + "\n" + footer for c in letters]
    texts += [_prose("copied") + "\nown " + c for c in letters]  # copies of one page
    menu = [f"menu item {c}" for c in letters]
    texts += [f"{m}\nunique{'z' * i} {'y' * i}" for i, m in enumerate(menu)]
    thin = "\n".join(f"{w}\nq{w}q" for w in ["Subscribe to all of our daily newsletters now"] * 12)
    texts += [thin.replace("q", c * 2) + "\n" + " ".join(c * k for k in range(3, 60)) for c in letters]
    rows = [(i, t, "en", "host", len(t)) for i, t in enumerate(texts)]
    rows += [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert all(kept[i] for i in range(40)) and not kept[None]
    out = quality_rules.keep_good_documents(spark, docs, "")
    assert out.columns == docs.columns
    text = {r.doc_id: r for r in out.collect()}
    assert set(text) == {i for i, k in kept.items() if k}
    assert text[3].text == _prose("d") and text[3].n_chars == len(text[3].text)
    assert text[25].text == texts[25]


def test_long_shared_passages_go_and_edited_copies_stay(spark):
    letters = "abcdefghijklmnopqrst"
    licence = _prose("licence")
    texts = [_prose(c) + "\n" + _prose(c + "k") + "\n" + licence for c in letters] + [licence]
    words = _prose("copied").split(" ")
    texts += [" ".join([*words[:3 * i], f"edited{c}", *words[3 * i + 1:]]) for i, c in enumerate(letters)]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in enumerate(texts)], SCHEMA)
    out = {r.doc_id: r.text for r in quality_rules.keep_good_documents(spark, docs, "").collect()}
    want = dict(enumerate(texts))
    want.pop(20)
    assert out == want | {i: _prose(c) + "\n" + _prose(c + "k") for i, c in enumerate(letters)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge_documents(docs).count() == 0
    assert quality_rules.keep_good_documents(spark, docs, "").count() == 0


def test_pages_of_one_template_are_rejected_whatever_little_they_add(spark):
    """40 pages of 200 shared and 10 to 50 own words, beside 40 copies of a page with one edit each."""
    shared, good = (list(_prose(c).replace("\n", " ").split()) * 3 for c in ("shared", "good"))
    lines = lambda words: "\n".join(" ".join(words[i:i + 20]) for i in range(0, len(words), 20))
    number = lambda i: "abcdefghijklmnopqrst"[i % 20] + "uv"[i // 20]
    shared, good = ([f"{w}{'abc'[i // 80]}" for i, w in enumerate(x[:200])] for x in (shared, good))
    texts = [lines(shared) + "\n" + " ".join(f"own{number(i)}{'abcdefghij' [k % 10]}{'klmno'[k // 10]}"
                                            for k in range(10 + i)) for i in range(40)]
    texts += [lines([*good[:5 * i], "edit" + number(i), *good[5 * i + 1:]]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).filter("kept").collect()}
    assert kept == set(range(40, 80))


def test_rows_that_share_an_id_are_judged_each_by_itself(spark):
    footer = "\n".join(["read all about it in our weekly letter"] * 30)
    rows = [(i, f"{footer}\n{_prose(c)[:60]}", "en", "host", 9) for i, c in enumerate("abcdefghijklmno")]
    rows += [(0, _prose("fine"), "en", "host", 9)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()
    assert [(r.doc_id, r.removed_chars) for r in found] == [(0, 0)]
