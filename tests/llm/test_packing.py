"""Packing: every id in one piece, limits kept, little padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.token_ids import WordCacheEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, length string, ids string"
# Texts invented for the tests.
TEXTS = ["", None, "one", "A b.  C", "word " * 5000, "tie tie", "tie tie", "x" * 4000,
         "é Ünd\tso weiter <|endoftext|> \U0001f642 don't", "漢字 かな", "\n\n"]


def test_encoder_equals_the_tokenizer_on_whole_texts():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(tokenizer_file(name))
        encoder = WordCacheEncoder(tokenizer_file(name), max_entries=3)
        for text in [*filter(None, TEXTS), "ab.'s don't. He'll, 3.", "x<|endoftext|>y <|ENDOFTEXT|>", "a  b.\n\nc ,d", "a.b, c.,d\n"]:
            want = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


def _sequences(pieces):
    out = defaultdict(list)
    for p in pieces:
        out[p[4]].append(p)
    return out


def test_limits_hold_in_every_dimension_and_every_id_is_placed_once():
    rng = np.random.default_rng(1)
    limits = packing.PackLimits(tokens=128, segments=4, loss_tokens=60, min_cut=4)
    packer = packing.SequencePacker(limits, pool=16)
    examples, pieces = {}, []
    for key in range(400):
        n = int(rng.integers(1, 300)) if key % 10 == 0 else int(rng.integers(1, 60))
        ids, loss = rng.integers(0, 999, n).astype("<u4"), rng.random(n) < rng.random()
        examples[key] = (ids, loss)
        pieces += packer.add(key, ids.tobytes(), loss)
    pieces += packer.finish()
    got = defaultdict(list)
    for key, start, length, total, _, _, n_loss, ids in pieces:
        assert length * 4 == len(ids) and total == len(examples[key][0])
        assert n_loss == examples[key][1][start:start + length].sum()
        got[key].append((start, ids))
    for key, (ids, _) in examples.items():
        assert b"".join(x for _, x in sorted(got[key])) == ids.tobytes()
    for parts in _sequences(pieces).values():
        parts.sort(key=lambda p: p[5])
        assert [p[5] for p in parts] == np.cumsum([0, *[p[2] for p in parts]])[:-1].tolist()
        assert sum(p[2] for p in parts) <= 128 and sum(p[6] for p in parts) <= 60
        assert len(parts) <= 4


def test_documents_are_packed_whole_with_little_padding(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS * 20)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    got = defaultdict(list)
    for r in out:
        got[r.doc_id].append((r.start, bytes(r.ids)))
    for key, text, *_ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(x for _, x in sorted(got[key])), "<u4").tolist() == want
    lengths = [sum(r.length for r in parts) for parts in
               _sequences([(0, 0, 0, 0, r.sequence_id, r) for r in out]).values()
               for parts in [[p[5] for p in parts]]]
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in lengths)
    assert max(lengths) <= 2048 and padding < 0.01 * sum(lengths)


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"), 1).count() == 0


def test_examples_with_loss_masks(spark):
    ids = np.arange(10, dtype="<u4").tobytes()
    rows = [(1, ids, bytes([0, 1] * 5)), (2, ids, None), (3, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, ids binary, loss_mask binary").coalesce(1)
    out = packing.pack_examples(df, packing.PackLimits(tokens=16, loss_tokens=12)).collect()
    assert {r.doc_id for r in out} == {1, 2}
    assert sum(r.length for r in out) == 20 and sum(r.n_loss for r in out) == 15
