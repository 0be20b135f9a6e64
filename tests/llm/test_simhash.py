"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash
from quarry.llm.components import component_roots


def _plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints: dict, links) -> dict:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_by_definition():
    for text in ["", None, " \n", "One", "Á B\tc\x0bD e\xa0f g h", "tie " * 9, "a b c d " * 30]:
        assert simhash.fingerprint(text) == _plain_fingerprint(text), text


@pytest.mark.parametrize("max_bits", [1, 4])
def test_trie_join_finds_the_groups_of_all_pairs(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    seeds = rng.integers(0, 2**63, 30, np.uint64) | (rng.integers(0, 2, 30, np.uint64) << np.uint64(63))
    prints = {0, 2**64 - 1}
    for seed in seeds.tolist():
        for _ in range(30):
            seed ^= sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 6))))
            prints.add(seed)
    node = dict(enumerate(sorted(prints)))
    links = [(a, b) for a in node for b in node if a < b and (node[a] ^ node[b]).bit_count() <= max_bits]
    signed = [(k, p - 2**64 if p >= 2**63 else p) for k, p in node.items()]
    df = spark.createDataFrame(signed, "node long, fingerprint long")
    roots = {r.node: r.root for r in component_roots(simhash.close_stars(df, max_bits)).collect()}
    assert {k: roots.get(k, k) for k in node} == _plain_components(node, links)


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(900, 500)], "high long, low long")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 900: 500}


def test_documents_and_stage(spark):
    # Invented texts: copies, near copies, empty and repeated rows.
    base = " ".join(f"word{i}" for i in range(3000))
    texts = [base, base, base + " more", None, "", "  ", "short", "Short", "another text of words here"]
    rows = [(i + 10, t, "en", "s", 0) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id here at all", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == {
        10: 10, 11: 10, 12: 10, 13: 13, 14: 13, 15: 13, 16: 16, 17: 16, 18: 18, None: None}
    assert all(int(r.fingerprint, 16) == _plain_fingerprint(dict((x[0], x[1]) for x in rows)[k])
               and len(r.fingerprint) == 16 for k, r in got.items())
    kept = simhash.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 10, 13, 16, 18]
    empty = docs.limit(0)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(spark, empty, "").count() == 0


def test_unlike_texts_with_one_id_both_stay(spark):
    """Invented texts of merged sources whose ids clash; one of them has a copy under another id."""
    one, two = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "kt")
    docs = spark.createDataFrame([(5, one), (5, two), (6, two), (7, one), (8, "by itself"), (8, "by itself")],
                                 "doc_id long, text string")
    kept = simhash.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([one, two, "by itself"])
