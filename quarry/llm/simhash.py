"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

The trie of all fingerprints is walked in pairs of nodes.  A pair adds up the bits in which
its two paths differ and is dropped as soon as they exceed the error budget, so only
fingerprints that stay close down to the last bit meet.

To spread the walk over tasks, fingerprints are cut into one block more than the budget has
bits.  Two fingerprints within the budget agree in at least one whole block, so the walk of
each (block, value) starts at a trie of its own and no link is lost.  Copies share one
fingerprint and enter the trie once, and a task returns a spanning star for each group of
linked fingerprints rather than its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.attach import attach_to_few
from quarry.llm.components import component_roots
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

SEED = 42
_WEIGHTS = np.uint64(1) << np.arange(64, dtype=np.uint64)
# Node pairs with at most so many fingerprint pairs are compared directly.
_LEAF_PAIRS = 64
# Node pairs walked at a time; more are split, which bounds a task's memory.
_FRONTIER = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the text's word shingles; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.  A bit is set if more than half the hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(_WEIGHTS[2 * ones > len(hashes)].sum())


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


class TrieJoin:
    """Groups sorted distinct fingerprints by links of at most ``max_bits`` differing bits."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints, self.max_bits = prints, max_bits
        self.labels = np.arange(len(prints))
        self._ones: dict[int, np.ndarray] = {}

    def groups(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Walk the tries over rows [start, end); returns each row's group number."""
        stack = [(63, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
        while stack:
            bit, *pairs = stack.pop()
            if len(pairs[0]) > _FRONTIER:
                half = len(pairs[0]) // 2
                stack += [(bit, *(p[:half] for p in pairs)), (bit, *(p[half:] for p in pairs))]
                continue
            pairs = self._compare_leaves(bit, *pairs)
            if bit >= 0 and len(pairs[0]):
                stack.append((bit - 1, *self._descend(bit, *pairs)))
        return self.labels

    def _split(self, bit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the children with this bit set begin in the nodes [low, high)."""
        if bit not in self._ones:
            ones = (self.prints >> np.uint64(bit)) & np.uint64(1)
            self._ones[bit] = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
        return high - (self._ones[bit][high] - self._ones[bit][low])

    def _descend(self, bit, a_low, a_high, b_low, b_high, differing):
        a_mid, b_mid = self._split(bit, a_low, a_high), self._split(bit, b_low, b_high)
        own = a_low == b_low  # a node paired with itself needs its mixed children once
        children = [(a_low, a_mid, b_low, b_mid, differing),
                    (a_mid, a_high, b_mid, b_high, differing),
                    (a_low, a_mid, b_mid, b_high, differing + 1),
                    tuple(x[~own] for x in (a_mid, a_high, b_low, b_mid, differing + 1))]
        joined = [np.concatenate(x) for x in zip(*children)]
        keep = ((joined[1] > joined[0]) & (joined[3] > joined[2])
                & (joined[4] <= self.max_bits))
        return tuple(x[keep] for x in joined)

    def _compare_leaves(self, bit, a_low, a_high, b_low, b_high, differing):
        """Compare small node pairs row by row; returns the pairs still to walk."""
        single = (a_low == b_low) & (a_high - a_low == 1)
        size = (a_high - a_low) * (b_high - b_low)
        leaf = ((size <= _LEAF_PAIRS) | (bit < 0)) & ~single
        wide, count = (b_high - b_low)[leaf], size[leaf]
        if len(count):
            pair = np.repeat(np.arange(len(count)), count)
            inner = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            left = a_low[leaf][pair] + inner // wide[pair]
            right = b_low[leaf][pair] + inner % wide[pair]
            near = np.bitwise_count(self.prints[left] ^ self.prints[right]) <= self.max_bits
            self._link(left[near], right[near])
        rest = ~(leaf | single)
        return tuple(x[rest] for x in (a_low, a_high, b_low, b_high, differing))

    def _link(self, left: np.ndarray, right: np.ndarray) -> None:
        labels = self.labels
        while True:
            a, b = labels[left], labels[right]
            open_ = a != b
            if not open_.any():
                return
            left, right, a, b = left[open_], right[open_], a[open_], b[open_]
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(labels, jumped := labels[labels]):
                labels[:] = jumped


def close_stars(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (high, low) that link all ``node`` whose fingerprints are close.

    ``prints`` has distinct ``fingerprint`` and a ``node`` number for each.
    """
    n_blocks = max(max_bits + 1, 4)
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])
    dealt = (prints.select("node", "fingerprint", F.explode(blocks).alias("at"))
             .select("at.block", "at.value", "fingerprint", "node")
             .repartition("block", "value").sortWithinPartitions("block", "value"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns]).astype(np.int64)
            rest = np.concatenate([rest, rows], axis=1)
            key = rest[0] << 32 | rest[1]
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if whole > 100_000:  # all groups but the last, which may go on
                yield _stars(rest[:, :whole], max_bits)
                rest = rest[:, whole:]
        if rest.shape[1]:
            yield _stars(rest, max_bits)

    return dealt.mapInArrow(join, "high long, low long")


def _stars(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    prints = rows[2].astype(np.int64).view(np.uint64)
    key = rows[0] << 32 | rows[1]
    order = np.lexsort((prints, key))
    key, prints, node = key[order], prints[order], rows[3][order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    labels = TrieJoin(prints, max_bits).groups(starts, np.append(starts[1:], len(key)))
    least = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, node)
    low = least[labels]
    edge = node > low
    return pa.RecordBatch.from_arrays([pa.array(node[edge]), pa.array(low[edge])],
                                      names=["high", "low"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own
    included.  Texts without words have fingerprint zero and are linked like any other.
    Rows with the same ``doc_id`` count as one document with several texts.  A row without
    ``doc_id`` gets the component of its fingerprint, null if no other row has it.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    edges = close_stars(distinct.filter("node IS NOT NULL"), max_bits)
    repeated = found.groupBy("doc_id").agg(F.min("fingerprint").alias("a"),
                                           F.max("fingerprint").alias("b")).filter("a != b")
    own = (found.join(stored(repeated.select("doc_id"), "repeated"), "doc_id")
           .join(distinct, "fingerprint").filter("doc_id > node")
           .select(F.col("doc_id").alias("high"), F.col("node").alias("low")))
    roots = component_roots(edges.union(own))
    groups = stored(distinct.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")), "groups")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, four bits."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Corpus pipeline stage: the document with the smallest id of each group stays.

    Rows that share a ``doc_id`` but not their text are different documents, told apart by a
    hash of both that stands for the id; of equal ones one stays.  Rows without ``doc_id`` all
    stay.
    """
    texts = F.xxhash64("text")
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(texts).alias("a"), F.max(texts).alias("b"))
                      .filter("a != b").select("doc_id", F.lit(True).alias("repeated")), "repeated-ids")
    rows = attach_to_few(docs.select(F.struct("*").alias("row"), "doc_id"), "doc_id", repeated).select(
        "row", F.when(F.col("repeated"), F.xxhash64("doc_id", "row.text")).otherwise(F.col("doc_id")).alias("key"))
    found = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"))
    copies = stored(found.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n_rows"))
        .filter("component_id < key OR n_rows > 1").select("key", (F.col("component_id") == F.col("key")).alias("first")),
        "copies")
    # Only rows that have copies are shuffled with their texts.
    marked = attach_to_few(rows, "key", copies)
    return (marked.filter("first IS NULL").select("row.*")
            .union(marked.filter("first").dropDuplicates(["key"]).select("row.*")))
