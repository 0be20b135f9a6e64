"""Bit-packed token files: exact round trips and random access."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import token_files as tf
from quarry.llm.storage import new_folder
from quarry.llm.token_ids import tokenizer_file


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype("<u4")
    packed = tf.pack_ids(ids, bits)
    assert len(packed) == 8 * bits * 16
    assert (tf.unpack_ids(packed, bits, 1000) == ids).all()


def test_random_access_across_blocks():
    ids = np.random.default_rng(0).integers(0, 50_257, 3 * tf.BLOCK_IDS + 5).astype("<u4")
    stream = io.BytesIO()
    writer = tf.TokenFileWriter(stream, tf.bits_for(50_257))
    cuts = [0, 3, 3, 70_000, 190_000, len(ids)]
    for key, (a, b) in enumerate(zip(cuts, cuts[1:])):
        writer.add(key, ids[a:b].tobytes())
    assert writer.close() == len(ids)
    reader = tf.TokenFileReader(stream, len(stream.getvalue()))
    assert (reader.ids(65_530, 70_000) == ids[65_530:135_530]).all()
    assert [len(d) for _, _, d in reader.documents()] == np.diff(cuts).tolist()
    with pytest.raises(ValueError):
        tf.TokenFileReader(io.BytesIO(bytes(100)), 100)


def test_documents_round_trip_in_id_order(spark):
    texts = ["b c", None, "", "same", "same", "long text. " * 9000, "Ü \U0001f642"]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = tf.write_token_files(docs, new_folder(spark, "t"), tokenizer_file("byte_bpe_50k.json"),
                                 50_257, end_id=0)
    got = {r.doc_id: r for r in tf.read_token_files(files).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    for key, text, _ in sorted(rows, key=lambda r: r[0] or -1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        row = got.pop(key)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = tf.write_token_files(docs, new_folder(spark, "t"), tokenizer_file("byte_bpe_50k.json"), 9, 0)
    assert tf.read_token_files(files).count() == 0
