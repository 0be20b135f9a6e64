"""Secrets in text: known patterns, and strings that nothing around them explains.

The patterns catch assignments to telling names, access keys and long hexadecimal strings.
Beyond them, a string near a telling word is weighed by its novelty: the bytes it adds to a
zstandard frame that is primed with the text around it and with common identifiers.  Names,
paths and words repeat what the dictionary holds and add little; what adds nearly as much as
random text of the same length and alphabet is reported, unless its letters follow each other
as they do in words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.spans import Span, in_order, marked_places, spans_digest, spans_text
from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

# Whole words or parts of a name like apiKey, not the beginnings of words like "author".
_TELLING = re.compile(r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
                      r"(?i:pass(?:word|wd|phrase)|secret|token|api[_ -]?key|credential|private[_ -]?key"
                      r"|auth(?:entication|orization)?|signature|bearer)s?(?![a-z]|(?<=[A-Z])[A-Z])", re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# How far after a telling word a candidate may start, and how much text primes the frame.
_REACH, _AROUND = 48, 400
# Telling words inside a measured string longer than this are chance and not followed up.
_LONG = 4096
# Names that occur in code and configuration files everywhere.
IDENTIFIERS = """
abstract access account action address admin application array async await base64 boolean buffer
build bytes cache callback certificate class client code column command common component config
connection const constructor container content context controller cookie count create credentials
data database debug default delete description development device directory document domain
element email enabled encoding environment error event example exception export extends false
field file filename filter final float format function generate get github group handler hash
header host html http https identifier image implements import index init input instance integer
interface internal json language length level library license limit list local localhost location
login main manager message method model module name namespace null number object option output
package page param parameter parent password path pattern port prefix private process production
profile project property protected protocol provider public query random read record reference
region register release remote request require resource response result return root route schema
script secret section select self server service session set settings signature source start state
static status storage stream string struct style suffix system table target template test text
throw timeout timestamp title token true type undefined update upload url user username utils uuid
value variable vector version view void width window write www xml yaml your-key-here xxxxxxxx
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""

# Ordinary words of some languages, for how letters follow each other where a text is short.
ORDINARY_WORDS = """
the people thought about their children when they were coming through another house with nothing
between before because something important information government international understanding
gesellschaft versicherung schiff fahrt kapitaen witwe recht schutz arbeit zeitung wissenschaft
freundschaft entwicklung geschwindigkeit zwischen verschiedene menschen strassen bahnhof regierung
les hommes pensaient que leurs enfants seraient toujours heureux dans cette maison constitution
gouvernement developpement connaissance quelque chose nouvelle entreprise comprehensible
los hombres pensaban que sus hijos estarian siempre felices en aquella casa desarrollo gobierno
conocimiento informacion empresa nueva ciudad universidad trabajo
"""


_ALPHABETS = ("0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz",
              "0123456789abcdefghijklmnopqrstuvwxyz")


def _added(packer: zstandard.ZstdCompressor, raw: bytes) -> int:
    return len(packer.compress(raw)) - len(packer.compress(b""))


@lru_cache(maxsize=4096)
def _random_size(length: int, alphabet: str) -> int:
    """Bytes that random text takes: one per character if short, fewer once it is entropy-coded."""
    raw = "".join(random.Random(length).choices(alphabet, k=length)).encode()
    return min(length, _added(zstandard.ZstdCompressor(level=19), raw))


def novelty(candidate: str, around: str) -> float:
    """Bytes the candidate adds, given the dictionaries, as a share of what random text of its
    length and alphabet takes.

    Case is folded, so that the words of a mixed-case name match wherever they stand.
    """
    raw, around = candidate.lower().encode(), around.lower()
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        min_match=3, strategy=zstandard.STRATEGY_BTULTRA2, search_log=9, window_log=17, chain_log=16,
        hash_log=16, write_content_size=False, write_checksum=False, write_dict_id=False)
    packer = zstandard.ZstdCompressor(dict_data=primer, compression_params=settings)
    used = set(candidate.lower()) - set("+/_=-")
    alphabet = next(a for a in _ALPHABETS if used <= set(a))
    return _added(packer, raw) / _random_size(len(raw), alphabet)


def _letter_pairs(text: str) -> np.ndarray:
    """Neighbouring ASCII letters of a text as numbers, whatever their case."""
    letters = np.frombuffer(text.lower().encode("ascii", "replace"), np.uint8).astype(np.int64) - ord("a")
    inside = (letters >= 0) & (letters < 26)
    return (26 * letters[:-1] + letters[1:])[inside[:-1] & inside[1:]]


def reads_like_words(candidate: str, text: str) -> bool:
    """Whether letters follow each other as in the text and in common names rather than at random.

    True for long words, compounds and titles joined by hyphens.  A string in which fewer than
    half of the neighbours are both letters cannot be told from random ones this way.
    """
    pairs = _letter_pairs(candidate)
    if 2 * len(pairs) < len(candidate):
        return False
    usual = np.bincount(_letter_pairs(f"{IDENTIFIERS} {ORDINARY_WORDS} {text.replace(candidate, ' ')}"), minlength=26 * 26) + 0.3
    table = usual.reshape(26, 26)
    return float(np.log2(26 * table / table.sum(axis=1, keepdims=True)).ravel()[pairs].mean()) > 0


def _pattern_spans(text: str, hinted: bool) -> list[Span]:
    found = []
    if hinted:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _novel_spans(text: str, known: list[Span], threshold: float) -> list[Span]:
    found, taken, done = [], marked_places(text, known), 0
    for word in _TELLING.finditer(text):
        if word.end() < done:
            continue
        for near in _CANDIDATE.finditer(text, word.end(), word.end() + _REACH + 16):
            start, end = _CANDIDATE.match(text, near.start()).span()
            if 1 in taken[start:end]:
                continue
            if end - start > _LONG:
                done = end
            around = text[max(0, start - _AROUND):start] + text[end:end + _AROUND]
            if novelty(text[start:end], around) >= threshold and not reads_like_words(text[start:end], text):
                found.append(("novel", start, end))
                taken[start:end] = b"\x01" * (end - start)
    return found


def secret_spans(text: str | None, threshold: float = 0.8) -> list[Span]:
    """All spans of a text in order; null and empty texts have none."""
    if not text:
        return []
    lower = text.lower()
    found = _pattern_spans(text, any(h in lower for h in _ASSIGN_HINTS))
    if any(h in lower for h in (*_ASSIGN_HINTS, "credential", "private", "auth", "signature",
                                "bearer", "passphrase")):
        found += _novel_spans(text, found, threshold)
    return in_order(found, KINDS)


def scan_secrets(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per row ``doc_id``, counts per kind, ``base_sha256`` over the pattern spans and all
    ``spans``.  Each text is judged whole and by itself, so nothing is shuffled."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(t.as_py(), threshold) for t in batch.column(1)]
            counts = [pa.array([sum(s[0] == k for s in x) for x in found], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([spans_digest([s for s in x if s[0] != "novel"]) for x in found], pa.string()),
                 pa.array([spans_text(x) for x in found], pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, "
              "base_sha256 string, spans string")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel")
