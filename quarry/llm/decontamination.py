"""Benchmark passages in training documents, found by greedy string tiling.

A document that quotes a test item rarely does so in one piece: sentences are reordered,
words inserted.  Greedy string tiling covers the item with tiles, the longest matches first,
none of them overlapping in either text, and judges the share of the item's words covered.

Matches grow from seeds: all windows of ``min_match`` words of the items are hashed with a
rolling Karp-Rabin hash and looked up in the document's windows, so only documents that
share a window are tiled.  Items are shared with the tasks in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.  Each character is a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Words without case and punctuation."""
    return _WORD.findall((text or "").lower())


def _window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Rolling hash of every window of ``width`` word numbers, modulo 2**64."""
    n = len(ids) - width + 1
    hashes = np.zeros(max(0, n), np.uint64)
    for k in range(width if n > 0 else 0):
        hashes = hashes * _BASE + ids[k:k + n]
    return hashes


def greedy_tiles(pairs: list[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Tiles ``(item start, document start, words)`` from matching windows of ``width`` words.

    Windows that follow each other in both texts are one match.  The longest match is marked
    first; what another one loses to marked words is cut off, and the rest competes again if
    it is still ``width`` words long.  Ties go to the first place in the item, then document.
    """
    runs: dict[int, list[int]] = defaultdict(list)
    for item, doc in pairs:
        runs[doc - item].append(item)
    matches = []
    for shift, starts in runs.items():
        starts = sorted(set(starts))
        first = previous = starts[0]
        for start in [*starts[1:], None]:
            if start != previous + 1:
                matches.append((-(previous - first + width), first, first + shift))
                first = start
            previous = start
    heapq.heapify(matches)
    in_item, in_doc, tiles = set(), set(), []
    while matches:
        size, item, doc = heapq.heappop(matches)
        free = [k for k in range(-size) if item + k not in in_item and doc + k not in in_doc]
        if len(free) == -size:
            tiles.append((item, doc, -size))
            in_item.update(range(item, item - size))
            in_doc.update(range(doc, doc - size))
            continue
        start = 0
        for i in range(1, len(free) + 1):  # the stretches left between marked words
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - start >= width:
                    heapq.heappush(matches, (start - i, item + free[start], doc + free[start]))
                start = i
    return tiles


class ItemBlock:
    """A block of test items, ready to be looked up from documents."""

    def __init__(self, items: list[tuple[int | None, str | None]], width: int):
        self.width, self.keys = width, []
        self.numbers: dict[str, int] = {}
        hashes, places, self.items = [], [], []
        for key, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)],
                           np.uint64)
            found = _window_hashes(ids, width)
            places += [(len(self.keys), p) for p in range(len(found))]
            hashes.append(found)
            self.keys.append(key)
            self.items.append(ids)
        joined = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.places = np.array(places, np.int64).reshape(-1, 2)[order]

    def covered(self, text: str | None, min_coverage: float) -> Iterator[tuple]:
        """``(item key, coverage, tiles)`` of the items covered well enough by a text."""
        words = words_of(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        hashes = _window_hashes(ids, self.width)
        if not len(self.hashes) or not len(hashes):
            return
        low = np.searchsorted(self.hashes, hashes)
        at = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)
        pairs = defaultdict(list)
        for doc, first in zip(at.tolist(), low[at].tolist()):
            last = np.searchsorted(self.hashes, hashes[doc], side="right")
            for item, start in self.places[first:last].tolist():
                if (self.items[item][start:start + self.width] == ids[doc:doc + self.width]).all():
                    pairs[item].append((start, doc))
        for item, found in sorted(pairs.items()):
            tiles = greedy_tiles(found, self.width)
            coverage = sum(t[2] for t in tiles) / len(self.items[item])
            if coverage >= min_coverage:
                yield self.keys[item], coverage, tiles


def contaminated_documents(docs: DataFrame, items: DataFrame, min_match: int = 5,
                           min_coverage: float = 0.5, block_items: int = 20_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` of documents that hold test items.

    A tile is ``item word:document word:words``.  An item counts if at least ``min_coverage``
    of its words are covered by matches of ``min_match`` words or more; shorter items can't
    be told from ordinary text and never count.  Items beyond ``block_items`` are matched in
    further passes over the documents.  Null texts hold nothing; each row is judged alone.
    """
    n_blocks = max(1, -(-items.count() // block_items))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def search(number: int) -> DataFrame:
        rows = items.filter(block == number).select("item_id", "text").distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            ItemBlock([(r.item_id, r.text) for r in rows], min_match))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc.as_py(), key, coverage, ",".join("%d:%d:%d" % t for t in sorted(tiles)))
                         for doc, text in zip(*batch.columns)
                         for key, coverage, tiles in shared.value.covered(text.as_py(), min_coverage)]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.string()))],
                    names=["doc_id", "item_id", "coverage", "tiles"])

        return docs.select("doc_id", "text").mapInArrow(
            match, "doc_id long, item_id long, coverage double, tiles string")

    return reduce(DataFrame.union, map(search, range(n_blocks)))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it covers."""
    return contaminated_documents(read_table(spark, base_dir, "documents"),
                                  read_table(spark, base_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Corpus pipeline stage: documents that hold a benchmark item go, all others stay.

    Rows are told apart by a hash of their text, so missing or repeated ids do no harm.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contaminated_documents(texts, read_table(spark, base_dir, "benchmark"))
    hashes = stored(found.select(F.col("doc_id").alias("hash")).distinct(), "contaminated")
    return docs.join(hashes, F.xxhash64(docs["text"]) == hashes["hash"], "left_anti")
