"""Exact token ids at the speed of a dictionary lookup per word.

Byte-pair tokenizers split a text into words first and then encode each word by
itself, and a word never reaches over the border between a visible character and
a following space or line end.  A corpus repeats its words, so each piece between
such borders is encoded once per worker process and looked up afterwards.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache

# White space other than the plain space and line end, in any of the definitions
# that regular expression engines use.  A text that holds one is encoded whole.
_OTHER_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b"
                          "\u2028\u2029\u202f\u205f\u3000\ufeff]")

# Letters that stand for themselves in every Unicode normal form of composed text.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_WORD = re.compile(f" ?[{_LETTERS}]+")
_PIECES = re.compile(f" ?[{_LETTERS}]++(?![^ \n.,])"  # a plain word up to its punctuation
                     r"|[.,](?=[ \n])"
                     f"|\n(?=[{_LETTERS}])"
                     r"|[ \n]*[^ \n]+"  # anything else up to the next space
                     r"|[ \n]+\Z")


def tokenizer_file(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _lower_latin(text: str) -> str:
    """Lower-case a text of Latin-1 characters, for which all definitions of case agree."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


def id_bytes(*ids: int) -> bytes:
    """Ids as unsigned little-endian 32-bit integers."""
    return b"".join(i.to_bytes(4, "little") for i in ids)


def ids_crc32(ids: bytes) -> int:
    return zlib.crc32(ids)


class WordCacheEncoder(dict):
    """Encodes texts with a ``tokenizers`` file; maps each piece of text to its ids.

    ``encode`` returns the ids as unsigned little-endian 32-bit integers in one bytes
    object.  They equal those of the tokenizer applied to the whole text with
    ``add_special_tokens=False``: a special token written out in a text gets its own id.
    At most ``max_entries`` pieces are remembered, then the cache starts anew, so its
    memory is bounded whatever the vocabulary of the corpus.
    """

    def __init__(self, path: str, max_entries: int = 800_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._max_entries = max_entries
        # Tokens that the tokenizer looks for in the whole text, before it splits it into words.
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        self._symbols = str.maketrans({c: self._model_symbols(c) for c in letters})
        self._symbols[ord(" ")] = self._model_symbols(" a").removesuffix(self._symbols[ord("a")])
        self._folds_case = self._symbols[ord("A")] == self._symbols[ord("a")]

    def _model_symbols(self, word: str) -> str:
        """The characters by which the tokenizer's model knows a word."""
        steps = self._tokenizer
        if steps.normalizer:
            word = steps.normalizer.normalize_str(word)
        return steps.pre_tokenizer.pre_tokenize_str(word)[0][0]

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            tokens = self._tokenizer.model.tokenize(piece.translate(self._symbols))
            found = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        else:
            found = self._encode_whole(piece)
        if len(piece) <= 64:
            self[piece] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _OTHER_SPACE.search(text) or self._added.search(text):
            return self._encode_whole(text)
        if self._folds_case:
            text = _lower_latin(text)
        if len(self) > self._max_entries:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))


@cache
def shared_encoder(path: str) -> WordCacheEncoder:
    """One encoder per process, so that a worker's later tasks find the words of its earlier ones."""
    return WordCacheEncoder(path)
