"""Greedy string tiling and the documents it catches.  All texts are invented."""

from __future__ import annotations

import random

from quarry.llm import decontamination as dc


def _plain_tiling(item, doc, width):
    """Greedy string tiling by definition: mark the longest unmarked match, again and again."""
    a, b, tiles = [False] * len(item), [False] * len(doc), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                k = 0
                while (i + k < len(item) and j + k < len(doc) and item[i + k] == doc[j + k]
                       and not a[i + k] and not b[j + k]):
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < width:
            return sorted(tiles)
        tiles.append((i, j, k))
        a[i:i + k], b[j:j + k] = [True] * k, [True] * k


def test_tiles_by_definition():
    rng = random.Random(3)
    for _ in range(60):
        item = [rng.choice("abc") for _ in range(rng.randint(3, 25))]
        doc = [rng.choice("abc") for _ in range(rng.randint(3, 40))]
        pairs = [(i, j) for i in range(len(item) - 2) for j in range(len(doc) - 2)
                 if item[i:i + 3] == doc[j:j + 3]]
        assert sorted(dc.greedy_tiles(pairs, 3)) == _plain_tiling(item, doc, 3)


def test_reordered_passages_are_caught_and_others_stay(spark, tmp_path):
    one = "Which river runs through the old town? It passes under seven bridges of grey stone."
    two = "A train leaves at noon with forty people aboard and returns before the evening bells."
    items = spark.createDataFrame([(1, one), (2, two), (3, "too short"), (4, None), (1, one)],
                                  "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    swapped = "it passes under seven bridges of GREY stone! And then: which river runs through the old town"
    texts = [one, "word " * 3000 + swapped + " word" * 3000, "Which river runs through the old forest of pines",
             None, "", "too short", f"{two} {one}", "a train leaves at noon and that is all there is to say"]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)] + [(None, "plain", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for block in (20_000, 1):
        found = dc.contaminated_documents(docs, items, block_items=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (6, 1), (6, 2)}
    kept = dc.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 5, 7, None}
    assert dc.contaminated_documents(docs, items.limit(0)).count() == 0
    assert dc.drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_scripts_without_spaces_are_matched_by_character(spark):
    assert dc.words_of("Rivière 12 東京の川 end") == ["rivière", "12", "東", "京", "の", "川", "end"]
    item = "古い町を流れる川はどれですか"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"問題集より。{item}。答えは次のページ"), (2, "古い町の話を聞いた")], "doc_id long, text string")
    assert [r.doc_id for r in dc.contaminated_documents(docs, items).collect()] == [1]
