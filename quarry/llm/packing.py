"""Packing of training examples into fixed-length token sequences.

Every example is a vector of three demands: tokens, segments and loss-bearing tokens.
A sequence is a bin with a limit for each of them.  Bins are filled one at a time by the
dot-product heuristic: of the waiting examples that fit, the one whose demands, weighted
by the room left, are largest goes in next.  Examples may be cut, so the room that no
whole example fits is filled by the head of a longer one.

Each task packs the rows of its own partition, holding a bounded pool of examples, so
nothing is shuffled, whatever source or key a row belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.token_ids import id_bytes, shared_encoder, tokenizer_file
from quarry.sources.tables import read_table

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "`offset` long, n_loss long, ids binary")
_PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                          ("offset", pa.int64()), ("n_loss", pa.int64()), ("ids", pa.binary())])


@dataclass(frozen=True)
class PackLimits:
    """What one sequence may hold.  ``min_cut`` is the shortest gap worth cutting for."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    min_cut: int = 8


class SequencePacker:
    """Packs a stream of examples, keeping at most ``pool`` of them waiting.

    ``add`` and ``finish`` yield pieces ``(key, start, length, example tokens, sequence,
    offset, loss tokens, ids)``; sequences are numbered from ``first_sequence``.
    """

    def __init__(self, limits: PackLimits, first_sequence: int = 0, pool: int = 1024):
        self.limits = limits
        self.pool = pool
        self.sequence = first_sequence
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        # One row per pool slot: tokens, segments (always 1) and loss tokens; 0 tokens is free.
        self.demand = np.zeros((2 * pool, 3))
        self.slots: list[tuple | None] = [None] * (2 * pool)
        self.free = list(range(2 * pool))

    def add(self, key, ids: bytes, loss: np.ndarray | None = None) -> Iterator[tuple]:
        """Take an example of 32-bit ids; ``loss`` flags its loss-bearing tokens (None: all)."""
        total = len(ids) // 4
        before = np.concatenate([[0], np.cumsum(loss, dtype=np.int64)]) if loss is not None else None
        start = 0
        while total - start > self.limits.tokens:  # long examples fill sequences of their own
            item = (key, start, total, ids, total, before)
            length = self._longest_head(item, self.capacity)
            yield self._piece(item, length, 0)
            self.sequence += 1
            start += length
        if total > start:
            self._store((key, start, total, ids, total, before))
        if len(self.free) <= self.pool:
            while len(self.free) < 3 * self.pool // 2:
                yield from self._fill_sequence()

    def finish(self) -> Iterator[tuple]:
        while len(self.free) < len(self.slots):
            yield from self._fill_sequence(last=True)

    def _store(self, item: tuple) -> None:
        slot = self.free.pop()
        self.slots[slot] = item
        self.demand[slot] = (item[2] - item[1], 1, self._loss(item, item[2] - item[1]))

    def _take(self, slot: int) -> tuple:
        item, self.slots[slot] = self.slots[slot], None
        self.demand[slot] = 0
        self.free.append(slot)
        return item

    @staticmethod
    def _loss(item: tuple, length: int) -> int:
        before, start = item[5], item[1]
        return length if before is None else int(before[start + length] - before[start])

    def _longest_head(self, item: tuple, room: np.ndarray) -> int:
        """How many of the item's first tokens fit ``room``."""
        length = int(min(room[0], item[2] - item[1]))
        if item[5] is None:
            return int(min(length, room[2]))
        most = np.searchsorted(item[5], item[5][item[1]] + room[2], side="right") - 1 - item[1]
        return int(min(length, most))

    def _piece(self, item: tuple, length: int, offset: int) -> tuple:
        key, start, _, ids, total, _ = item
        return (key, start, length, total, self.sequence, offset, self._loss(item, length),
                ids[4 * start:4 * (start + length)])

    def _fill_sequence(self, last: bool = False) -> Iterator[tuple]:
        room, chosen = self.capacity.copy(), []
        while room[0] and room[1]:
            tokens = self.demand[:, 0]
            fits = (tokens > 0) & (self.demand <= room).all(axis=1)
            score = np.where(fits, self.demand @ (room / self.capacity**2), -1.0)
            slot = int(score.argmax())
            gap = room[0] - tokens[slot] if score[slot] > 0 else room[0]
            if score[slot] <= 0 or (room[1] == 1 and gap >= self.limits.min_cut):
                cut = self._cut_slot(room)
                if cut is not None:
                    item = self._take(cut)
                    length = self._longest_head(item, room)
                    chosen.append((item, length))
                    if item[1] + length < item[2]:
                        self._store((item[0], item[1] + length, *item[2:]))
                    room -= (length, 1, self._loss(item, length))
                    continue
                if score[slot] <= 0:
                    break
            item = self._take(slot)
            length = item[2] - item[1]
            chosen.append((item, length))
            room -= (length, 1, self._loss(item, length))
        if last and len(self.free) == len(self.slots) and room[0]:
            yield from self._short_sequences(chosen)
            return
        offset = 0
        for item, length in chosen:
            yield self._piece(item, length, offset)
            offset += length
        self.sequence += 1

    def _cut_slot(self, room: np.ndarray) -> int | None:
        """The waiting example to cut for the room left: the one with most tokens."""
        if room[0] < self.limits.min_cut or room[2] < 1:
            return None
        slot = int(self.demand[:, 0].argmax())
        item = self.slots[slot]
        if item is None or self._longest_head(item, room) < self.limits.min_cut:
            return None
        return slot

    def _short_sequences(self, chosen: list[tuple]) -> Iterator[tuple]:
        """Lay the last tokens of a task out in sequences of a power of two, unpadded."""
        left = sum(length for _, length in chosen)
        room, offset = 1 << (left.bit_length() - 1), 0
        for item, length in chosen:
            while length:
                part = min(length, room - offset)
                yield self._piece(item, part, offset)
                item, length = (item[0], item[1] + part, *item[2:]), length - part
                left, offset = left - part, offset + part
                if offset == room and left:
                    room, offset = 1 << (left.bit_length() - 1), 0
                    self.sequence += 1
        self.sequence += 1


def _batches(rows: Iterator[tuple], bytes_per_batch: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 64
        if size >= bytes_per_batch:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), _PIECE_ARROW)], schema=_PIECE_ARROW)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held), _PIECE_ARROW)], schema=_PIECE_ARROW)


def pack_examples(examples: DataFrame, limits: PackLimits = PackLimits()) -> DataFrame:
    """Pack tokenized examples; one row per piece, with its ids.

    ``examples`` has ``doc_id``, ``ids`` (unsigned little-endian 32-bit integers) and
    ``loss_mask`` (one byte per token, null: every token bears loss).  Each id lands in
    exactly one piece.  Empty or null ids give no piece; repeated rows are packed each.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(limits, TaskContext.get().partitionId() << 33)

        def pieces():
            for batch in batches:
                for key, ids, mask in zip(*(c.to_pylist() for c in batch.columns)):
                    loss = None if mask is None else np.frombuffer(mask, np.uint8)
                    yield from packer.add(key, ids or b"", loss)
            yield from packer.finish()
        yield from _batches(pieces())

    return examples.select("doc_id", "ids", "loss_mask").mapInArrow(pack, PIECE_SCHEMA)


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int,
               limits: PackLimits = PackLimits()) -> DataFrame:
    """Tokenize ``text``, end each document with ``end_id`` and pack the ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``n_loss`` and
    ``ids``.  A null text counts as empty: its only id is ``end_id``.  Other columns of
    ``docs`` are ignored; rows with the same ``doc_id`` are packed as separate documents.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer_path), id_bytes(end_id)
        packer = SequencePacker(limits, TaskContext.get().partitionId() << 33)

        def pieces():
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.add(key, encoder.encode(text.as_py()) + end)
            yield from packer.finish()
        yield from _batches(pieces())

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum per piece."""
    return _with_checksum(pack_texts(read_table(spark, base_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json"), end_id=1))


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Corpus pipeline stage: the packed sequences of the documents given, with their ids."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
