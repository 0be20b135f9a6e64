"""Token ids on disk, each stored in the fewest bits that the vocabulary needs.

A file holds the ids of consecutive documents in blocks of 65,536 ids.  All ids take the
same number of bits, so any id's place follows from its number, and a block is packed and
unpacked by a few vectorised shifts.  Layout, all numbers little-endian:

    magic "QTOKENS1"
    the blocks, each a whole number of 64-bit words
    footer: block offsets, document keys, document lengths (64-bit integers)
    trailer: bits per id, blocks, documents, ids (64-bit integers), magic
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import new_folder, open_filesystem, stored
from quarry.llm.token_ids import id_bytes, ids_crc32, shared_encoder, tokenizer_file
from quarry.sources.tables import read_table

MAGIC = b"QTOKENS1"
BLOCK_IDS = 65_536
_LANES = 64
_TRAILER = struct.Struct("<4q8s")
_NULL_KEY = -(2**63)


def bits_for(vocabulary_size: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary_size`` - 1."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids; every 64 of them take ``bits`` 64-bit words."""
    rows = -(-len(ids) // _LANES)
    lanes = np.zeros(rows * _LANES, np.uint64)
    lanes[:len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.reshape(rows, _LANES).T)
    words = np.zeros((bits, rows), np.uint64)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block as 32-bit integers."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    lanes = np.empty((_LANES, words.shape[1]), "<u4")
    mask = np.uint64(2**bits - 1)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        lanes[lane] = value & mask
    return lanes.T.reshape(-1)[:count]


class TokenFileWriter:
    """Writes documents one after another to an open binary stream."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting, self.n_waiting = [], 0
        self.keys, self.lengths, self.offsets = [], [], []
        self.position = stream.write(MAGIC) or len(MAGIC)

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(_NULL_KEY if key is None else key)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(self.n_waiting - self.n_waiting % BLOCK_IDS)

    def _write_blocks(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for start in range(0, count, BLOCK_IDS):
            packed = pack_ids(ids[start:min(start + BLOCK_IDS, count)], self.bits)
            self.offsets.append(self.position)
            self.stream.write(packed)
            self.position += len(packed)
        self.waiting, self.n_waiting = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> int:
        """Write what is left and the footer; returns the number of ids in the file."""
        if self.n_waiting:
            self._write_blocks(self.n_waiting)
        total = sum(self.lengths)
        for numbers in (self.offsets, self.keys, self.lengths):
            self.stream.write(np.array(numbers, "<i8").tobytes())
        self.stream.write(_TRAILER.pack(self.bits, len(self.offsets), len(self.keys), total, MAGIC))
        return total


class TokenFileReader:
    """Random access to the documents of an open, seekable token file of ``size`` bytes."""

    def __init__(self, stream, size: int):
        self.stream = stream
        self.bits, n_blocks, n_docs, self.n_ids, magic = _TRAILER.unpack(
            self._read(size - _TRAILER.size, _TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file, or one that was not finished")
        length = 8 * (n_blocks + 2 * n_docs)
        footer = np.frombuffer(self._read(size - _TRAILER.size - length, length), "<i8")
        self.offsets = footer[:n_blocks]
        self.keys = footer[n_blocks:n_blocks + n_docs]
        self.lengths = footer[n_blocks + n_docs:]
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:n_docs]
        self._block, self._block_ids = -1, None

    def _read(self, offset: int, length: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(length)

    def block(self, number: int) -> np.ndarray:
        if number != self._block:
            count = min(BLOCK_IDS, self.n_ids - number * BLOCK_IDS)
            size = 8 * self.bits * -(-count // _LANES)
            packed = self._read(int(self.offsets[number]), size)
            self._block, self._block_ids = number, unpack_ids(packed, self.bits, count)
        return self._block_ids

    def ids(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from number ``start`` of the file, reading only their blocks."""
        parts, end = [], start + length
        while start < end:
            number, inner = divmod(start, BLOCK_IDS)
            part = self.block(number)[inner:inner + end - start]
            parts.append(part)
            start += len(part)
        return np.concatenate(parts) if parts else np.empty(0, "<u4")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's key, first id number in the file and ids, in file order."""
        for key, start, length in zip(self.keys.tolist(), self.starts.tolist(),
                                      self.lengths.tolist()):
            yield None if key == _NULL_KEY else key, start, self.ids(start, length)


_MANIFEST = "path string, size long, first_doc long, n_ids long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, vocabulary_size: int,
                      end_id: int) -> DataFrame:
    """Tokenize ``text`` and write the ids in ascending ``doc_id`` order under ``folder``.

    Returns the list of files (``path``, ``size``, ``first_doc``, ``n_ids``).  Documents are
    dealt into ranges of ``doc_id``, one file each.  A task that is run again writes a file
    of another name, and only files in the returned list count.  Null texts are empty, a
    null ``doc_id`` comes first, and repeated ids stay separate documents.
    """
    bits = bits_for(vocabulary_size)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder, end = shared_encoder(tokenizer_path), id_bytes(end_id)
                path = f"{folder}/{uuid.uuid4().hex}.tokens"
                fs, inner = open_filesystem(path)
                fs.create_dir(inner.rpartition("/")[0], recursive=True)
                stream = fs.open_output_stream(inner)
                writer, first = TokenFileWriter(stream, bits), batch.column(0)[0].as_py()
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(key, encoder.encode(text.as_py()) + end)
        if writer is not None:
            n_ids = writer.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{
                "path": path, "size": fs.get_file_info(inner).size,
                "first_doc": first, "n_ids": n_ids}], schema=pa.schema([
                    ("path", pa.string()), ("size", pa.int64()), ("first_doc", pa.int64()),
                    ("n_ids", pa.int64())]))

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, _MANIFEST), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``start`` in the corpus, tokens and a checksum.

    The running start of each file is a window over the list, which has one short row per
    file; the files themselves are read in parallel, block by block.
    """
    before = (Window.orderBy(F.col("first_doc").asc_nulls_first(), "path")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                fs, inner = open_filesystem(file["path"])
                with fs.open_input_file(inner) as stream:
                    rows = [(key, file["before"] + start, len(ids), ids_crc32(ids.tobytes()))
                            for key, start, ids in TokenFileReader(stream, file["size"]).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    n_files = max(1, files.count())
    return placed.repartition(n_files, "path").mapInArrow(read, _DOCUMENTS)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and report what the files hold."""
    files = write_token_files(read_table(spark, base_dir, "documents"),
                              new_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"),
                              vocabulary_size=50_257, end_id=0)
    return read_token_files(files)
