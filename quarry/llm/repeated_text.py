"""Removal of byte strings that occur more than once in a corpus, by longest previous factors.

A position is repeated if the ``length`` bytes from it also start elsewhere: its longest
previous factor, or the longest next one, reaches ``length``.  Both follow from suffix order,
where equal beginnings stand side by side; among these the previous smaller position is the
earlier copy.  A suffix array of a whole corpus fits no task, so the order is built in parts:

1. Anchors: every window of ``length`` bytes picks the 64-byte gram of least hash among its
   first 256.  Equal windows pick the same place, so they meet under the hash of the text
   that all windows of an anchor share, its core.
2. Neighbouring positions with the same anchor form a run.  If all runs of a core are equal
   as a whole, they are copies (or the only one), and no text needs to be compared.
3. Of the others, mostly the ends of copied passages, one run of each text is sent to a task
   per core.  There a suffix array is built by prefix doubling and answers position by position.

Cores with more than ``max_classes`` different runs, such as a passage that much of the corpus
quotes, are not gathered: their positions are dealt out by the hash of their whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

_GRAM, _REACH = 64, 256
_BASE = 0x9E3779B97F4A7C15
# Bytes of run texts whose suffix array is built at a time.
_ARRAY_BYTES = 4_000_000
_KEY = ["doc", "text_hash"]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row))
    return out[0], out[1]


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (exclusive) and anchors of the runs of window positions of a text."""
    positions = len(text) - length + 1
    if positions < 1:
        return (np.empty(0, np.int64),) * 3
    power, inverse = _powers(1 << max(16, len(text).bit_length()))
    values = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * power[:len(text)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    grams = positions + _REACH - 1
    hashes = (sums[_GRAM:_GRAM + grams] - sums[:grams]) * inverse[:grams] * np.uint64(_BASE)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_BASE)
    # The place in the low half breaks ties towards the left.
    order = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(grams, dtype=np.uint64)
    order = np.concatenate([order, np.full(-grams % _REACH, 2**64 - 1, np.uint64)])
    blocks = order.reshape(-1, _REACH)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(tail[:positions], head[_REACH - 1:_REACH - 1 + positions])
    anchors = (least & np.uint64(2**32 - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return starts, np.append(starts[1:], positions), anchors[starts]


def repeated_positions(pieces: list[bytes], length: int, earlier_only: bool) -> list[np.ndarray]:
    """Per piece, which of its windows of ``length`` bytes also start elsewhere in the pieces.

    ``earlier_only`` asks for an earlier start; the pieces are in text order.  Suffixes are
    ranked by prefix doubling up to the largest power of two below ``length``; two such ranks
    that overlap order them by their first ``length`` bytes.
    """
    text = np.frombuffer(b"".join(pieces) + bytes(length), np.uint8).astype(np.uint64)
    size, width = len(text) - length, 1
    rank = text
    while width < 8 and 2 * width <= length:
        rank = rank[:len(rank) - width] << np.uint64(8 * width) | rank[width:]
        width *= 2
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while 2 * width <= length:
        rank = np.unique(rank[:-width] << np.uint64(32) | rank[width:], return_inverse=True)[1]
        rank, width = rank.astype(np.uint64), 2 * width
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    first = ends - sizes
    whole = np.ones(size, bool)
    for end, n in zip(ends, sizes):  # windows that would leave their piece do not count
        whole[end - min(n, length - 1):end] = False
    at = np.flatnonzero(whole)
    prefix = rank[at] << np.uint64(32) | rank[at + length - width]
    order = np.lexsort((at, prefix))
    equal = prefix[order][1:] == prefix[order][:-1]
    found = np.zeros(size, bool)
    found[at[order[1:][equal]]] = True  # has a previous position with the same beginning
    if not earlier_only:
        found[at[order[:-1][equal]]] = True
    return [found[a:max(a, b - length + 1)] for a, b in zip(first, ends)]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows told apart by id and text, so that repeated and missing ids do no harm."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("doc", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn(
        "text_hash", F.xxhash64(text))


_RUN = "doc long, text_hash long, start long, `end` long, core long, whole long"


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs with the hash of their core and of their whole text."""
    core_bytes = length - _REACH + 1
    signed = lambda hashes: pa.array(np.array(hashes, np.uint64).view(np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for doc, text_hash, text in zip(*batch.columns):
                raw = (text.as_py() or "").encode()
                starts, ends, anchors = anchored_runs(raw, length)
                if not len(starts):
                    continue
                cores = [digest(raw[a:a + core_bytes]) for a in anchors.tolist()]
                whole = [digest(raw[s:e + length - 1], a - s) for s, e, a in
                         zip(starts.tolist(), ends.tolist(), anchors.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(starts)), pa.array([text_hash.as_py()] * len(starts)),
                     pa.array(starts), pa.array(ends), signed(cores), signed(whole)],
                    names=["doc", "text_hash", "start", "end", "core", "whole"])

    return _keyed(docs).select(*_KEY, "text").mapInArrow(find, _RUN)


def _run_texts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``runs`` with the bytes that their windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_hash, text, found in zip(*batch.columns):
                raw, found = text.as_py().encode(), found.as_py()
                yield pa.RecordBatch.from_pydict({
                    "doc": [doc.as_py()] * len(found), "text_hash": [text_hash.as_py()] * len(found),
                    "start": [r["start"] for r in found], "core": [r["core"] for r in found],
                    "piece": [raw[r["start"]:r["end"] + length - 1] for r in found]})

    wanted = runs.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end", "core")).alias("runs"))
    once = _keyed(docs).select(*_KEY, "text").join(stored(wanted, "wanted-runs"), _KEY)
    return once.mapInArrow(cut, "doc long, text_hash long, start long, core long, piece binary").distinct()


def _intervals(rows: list[tuple], flags: list[np.ndarray], length: int) -> pa.RecordBatch:
    """Covered intervals of runs whose repeated positions are flagged."""
    out = []
    for (doc, text_hash, start), found in zip(rows, flags):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
        out += [(doc, text_hash, start + a, start + b + length - 1)
                for a, b in edge.reshape(-1, 2).tolist()]
    columns = zip(*out) if out else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc", "text_hash", "start", "end"])


_INTERVAL = "doc long, text_hash long, start long, `end` long"


def _by_suffix_order(texts: DataFrame, length: int, earlier_only: bool) -> DataFrame:
    """Intervals that are repeated among the runs of the same core."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def solve():
            held.sort(key=lambda r: r[:3])
            flags = repeated_positions([r[3] for r in held], length, earlier_only)
            return _intervals([r[:3] for r in held], flags, length)

        for batch in batches:
            for core, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if core != last and size > _ARRAY_BYTES:
                    yield solve()
                    held, size = [], 0
                held.append(tuple(row))
                size, last = size + len(row[3]), core
        if held:
            yield solve()

    return (texts.select("core", *_KEY, "start", "piece").repartition("core")
            .sortWithinPartitions("core").mapInArrow(compare, _INTERVAL))


def _by_window_hash(texts: DataFrame, length: int, earlier_only: bool) -> DataFrame:
    """The same for cores with too many runs for one task: one row per position."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_hash, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(piece) - length + 1
                yield pa.RecordBatch.from_pydict({
                    "doc": [doc] * n, "text_hash": [text_hash] * n, "start": list(range(start, start + n)),
                    "window": [xxhash.xxh3_128_digest(piece[i:i + length]) for i in range(n)]})

    places = texts.select(*_KEY, "start", "piece").mapInArrow(
        spread, "doc long, text_hash long, start long, window binary")
    groups = places.groupBy("window").agg(F.count(F.lit(1)).alias("n"),
                                          F.min(F.struct(*_KEY, "start")).alias("first")).filter("n > 1")
    found = places.join(stored(groups, "repeated-windows"), "window")
    if earlier_only:
        found = found.filter(F.struct(*_KEY, "start") != F.col("first"))
    return found.select(*_KEY, "start", (F.col("start") + length).alias("end"))


def repeated_intervals(docs: DataFrame, length: int = 400, keep_first: bool = True,
                       max_classes: int = 5000) -> DataFrame:
    """``doc``, ``text_hash``, ``start`` and ``end`` of byte intervals, possibly overlapping,
    that cover every repeated string of ``length`` bytes; with ``keep_first`` all but the
    first copy, in order of ``doc_id`` and place."""
    if length < _REACH + _GRAM:
        raise ValueError(f"strings of at least {_REACH + _GRAM} bytes can be found")
    runs = stored(_runs(docs, length), "runs")
    place = F.struct(*_KEY, "start")
    cores = stored(runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") == F.max("whole")).alias("same"),
        *([F.min(place).alias("first")] if keep_first else [])).filter("n > 1"), "cores")
    shared = stored(runs.join(cores, "core"), "shared-runs")
    copies = shared.filter("same")
    # A text that repeats itself has one row per class here, however many runs it has of it.
    mixed = stored(shared.filter("NOT same").groupBy("core", "whole", *_KEY).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("places")), "mixed-runs")
    classes = stored(mixed.groupBy("core", "whole").agg(
        F.sum(F.size("places")).alias("n"),
        F.min(F.struct(*_KEY, F.col("places")[0]["start"].alias("start"),
                       F.col("places")[0]["end"].alias("end"))).alias("one")), "classes")
    of_class = mixed.join(classes.filter("n > 1"), ["core", "whole"]).select(
        *_KEY, "one", F.inline("places"))
    if keep_first:
        copies = copies.filter(place != F.col("first"))
        of_class = of_class.filter(F.struct(*_KEY, "start", "end") != F.col("one"))
    covered = copies.select(*_KEY, "start", "end").union(of_class.select(*_KEY, "start", "end")).select(
        *_KEY, "start", (F.col("end") + length - 1).alias("end"))
    crowded = stored(classes.groupBy("core").count().filter(F.col("count") > max_classes), "crowded")
    texts = stored(_run_texts(docs, classes.select("one.*", "core"), length), "run-texts")
    few = texts.join(crowded, "core", "left_anti")
    many = texts.join(crowded, "core", "left_semi")
    return (covered.union(_by_suffix_order(few, length, keep_first))
            .union(_by_window_hash(many, length, keep_first)))


def merged(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted intervals with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True,
                    max_classes: int = 5000) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Null texts are empty.  Matches never cross rows; rows with the same ``doc_id`` are texts
    of their own, and equal rows are copies of each other, all of one place in the order.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode()
                spans = merged([(s["start"], s["end"]) for s in found.as_py() or []])
                cuts = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                rows.append((kept, len(raw), len(raw) - len(kept), len(spans)))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = stored(repeated_intervals(docs, length, keep_first, max_classes).groupBy(*_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    return (_keyed(docs).select("doc_id", "text", *_KEY).join(spans, _KEY, "left")
            .select("doc_id", "text", "spans").mapInArrow(
                remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without any string of 400 bytes that occurs twice."""
    found = without_repeats(read_table(spark, base_dir, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
