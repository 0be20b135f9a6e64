"""Fill-in-middle texts against a plain version for one text.  All texts are invented."""

from __future__ import annotations

import hashlib
import os
import random
import re

from quarry.llm.fill_in_middle import document_infills, fill_in_middle

SCHEMA = "doc_id long, text string, form string, output string, draw_0 string"


def _expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    a, b = sorted(x % (n + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = (f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm"
              else f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), output, text


def _queried(spark, folder, rows):
    """Rows of the query over a table with further columns named like its own."""
    (spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
     .write.parquet(str(folder / "documents.parquet")))
    return sorted(map(tuple, document_infills(spark, str(folder)).collect()), key=str)


def _digests(rows):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return sorted(((*r[:5], sha(r[5]), sha(r[6])) for r in (_expected(*row) for row in rows)), key=str)


def test_equals_plain_version(spark, tmp_path):
    rng = random.Random(5)
    pieces = ["ab", "Cd", " ", "\n", "é", "日", "\U0001f642", "\x00", "\x7f", "é", "9", "<", "P", ">", "\u0080"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randrange(60)))) for i in range(400)]
    rows += [(-5, ""), (-6, None), (None, "some words here"), (None, None), (7, rows[7][1]),
             (-8, "has a <M> mark"), (-9, "word " * 300_000), (-10, "x" * 2_000_000), (-11, "日" * 100_000)]
    got = _queried(spark, tmp_path, rows)
    assert got == _digests(rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark, tmp_path):
    assert _queried(spark, tmp_path, []) == []


def test_shares_of_forms(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one two three' AS text")
    n = {r.form: r["count"] for r in fill_in_middle(docs, plain_percent=50, spm_percent=0)
         .groupBy("form").count().collect()}
    assert set(n) == {"plain", "psm"} and 1800 < n["plain"] < 2200


def test_every_document_is_restored(spark, odd_dir):
    texts = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    got = sorted(map(tuple, document_infills(spark, odd_dir).collect()), key=str)
    assert got == _digests([tuple(r) for r in texts])
