"""Near-equal texts, over invented ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm.near_equal import repeated_texts, text_hash


def _page(seed, lines=12):
    return "\n".join(" ".join(f"{seed}{i}x{j}" for i in range(10)) for j in range(lines))


def test_edited_copies_are_repeated_and_pages_with_own_lines_are_not(spark):
    words = _page("copied").split(" ")
    edited = [" ".join([*words[:20 * i], f"edit{i}", *words[20 * i + 1:]]) for i in range(5)]
    own = [_page("template", 40) + "\n" + _page(f"own{c}", 1) for c in "xyz"]
    texts = [*edited, *own, _page("single"), "few words", "", None]
    once = spark.createDataFrame([(t,) for t in texts], "text string")
    hashes = {r.text: r.text_hash for r in once.select("text", text_hash()).collect()}
    first = min(hashes[t] for t in edited)
    want = {hashes[t]: first for t in edited if hashes[t] != first}
    want[max(hashes[""], hashes[None])] = min(hashes[""], hashes[None])
    for docs in (once, once.union(once).union(once.filter("text IS NULL"))):
        found = repeated_texts(docs).collect()
        assert {r.text_hash: r.first_hash for r in found} == want and len(found) == len(want)
    assert repeated_texts(once.filter(F.lit(False))).count() == 0
