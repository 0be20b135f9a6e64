"""Personal data, and the terms that give it away.

Patterns find the data itself: email and network addresses, payment cards and phone numbers.
Taking only these out can leave a text in which a rare word still points to the person.  How
much a term reveals is estimated from the corpus: the pointwise mutual information of a
protected value and a term in the same text, as a share of the value's own information,

    log(p(value, term) / (p(value) p(term)))  /  -log p(value)

It is 1 for a term that occurs nowhere without the value, and falls to 0 for a term that is
as common elsewhere.  Terms that reach ``max_disclosure`` are marked wherever they stand in a
text with the value, and generalised by the sanitiser.  All counts are over different texts:
equal and nearly equal ones weigh as one, so copies are no evidence and hide none.  A term
needs ``min_texts`` of them with the same value, as every word that occurs in a single text
would otherwise disclose the values there.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.attach import attach_to_few
from quarry.llm.near_equal import text_hash, text_weights
from quarry.llm.spans import Span, in_order, marked_places, spans_digest, spans_text
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# An address starts with its first digit, so a long run of digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
# Bits of the filters that pick possible texts and terms from the corpus before they are counted.
_FILTER_BITS = 1 << 23
# Texts whose terms a task holds at once.
_TEXTS_AT_ONCE = 500
# Texts in which terms are counted before all texts are.
_FIRST_TEXTS = 32_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches in order, found from their ``@`` so that long words cost no retries."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_CHARS[min(ord(text[start - 1]), 128)]:
            start -= 1
        m = _EMAIL.match(text, start) if start < at else None
        if m:
            yield m.span()
            done = m.end()
        at = text.find("@", max(at + 1, done))


_LOCAL_CHARS = [bool(_LOCAL.fullmatch(chr(i))) for i in range(128)] + [False]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def value_spans(text: str | None) -> list[Span]:
    """Personal data by pattern, in order; null and empty texts have none."""
    found: list[Span] = []
    if not text:
        return found
    if "@" in text:
        found += [("email", *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return in_order(found, KINDS)


def _near_terms(text: str, spans: list[Span]) -> list[tuple[str, int, int]]:
    """The terms beside the values of a text, in lower case, with their places."""
    taken = marked_places(text, spans)
    return [(m[0].lower(), *m.span()) for m in _TERM.finditer(text) if 1 not in taken[m.start():m.end()]]


def _values(text: str | None) -> list[int]:
    """A hash of each different value in a text."""
    return list({xxhash.xxh64_intdigest(f"{kind}:{text[start:end].lower()}") >> 1
                 for kind, start, end in value_spans(text)})


def _text_values(docs: DataFrame) -> DataFrame:
    """``text_hash`` and ``value`` of every row and value."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_values(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             names=["text_hash", "found"])

    return docs.select(text_hash(), "text").mapInArrow(
        scan, "text_hash long, found array<long>").select("text_hash", F.explode("found").alias("value"))


def _filter(keys: DataFrame, slot: Column):
    """A broadcast bit map of fixed size with the slots of ``keys`` set."""
    marked = np.zeros(_FILTER_BITS, bool)
    slots = keys.select(F.pmod(slot, F.lit(_FILTER_BITS)).cast("int").alias("slot")).distinct()
    marked[slots.toPandas()["slot"].to_numpy(int)] = True
    return keys.sparkSession.sparkContext.broadcast(np.packbits(marked).tobytes())


def _unpacked(packed) -> bytes:
    return np.unpackbits(np.frombuffer(packed.value, np.uint8)).tobytes()


def _text_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_hash`` and ``term`` of the different terms in ``texts``, and in some others."""
    packed = _filter(texts, F.col("text_hash"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _unpacked(packed)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if wanted[key % _FILTER_BITS] and (text := text.as_py()):
                    terms = list({t for t, *_ in _near_terms(text, value_spans(text))})
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(terms), pa.int64()), pa.array(terms, pa.string())],
                        names=["text_hash", "term"])

    return docs.select(text_hash(), "text").mapInArrow(scan, "text_hash long, term string").distinct()


def _term_frequencies(docs: DataFrame, weights: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many different texts of ``docs`` each of ``terms`` occurs.

    A bit map of fixed size picks the words that can be among the terms.  Only these are moved
    to the weight of their text, and tasks add up their own counts first, so a common word costs
    a few rows per task.
    """
    packed = _filter(terms, F.crc32(F.encode("term", "UTF-8")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _unpacked(packed)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                found = [[word for word in set(_TERM.findall((text.as_py() or "").lower()))
                          if wanted[zlib.crc32(word.encode()) % _FILTER_BITS]] for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.string()))],
                                                 names=["text_hash", "terms"])

    words = attach_to_few(docs.select(text_hash(), "text"), "text_hash", weights,
                          lambda rows: rows.mapInArrow(pick, "text_hash long, terms array<string>"))
    return (words.select(F.explode("terms").alias("term"), F.coalesce("weight", F.lit(1.0)).alias("n"))
            .groupBy("term").agg(F.round(F.sum("n"), 6).alias("n_term")))


def _possible_terms(docs: DataFrame, weights: DataFrame, terms: DataFrame, total: float) -> DataFrame:
    """``terms`` without those that some of the texts already show to be in more than ``most``.

    Most terms are common words, which a bounded number of texts tells.  Every task would hand
    on a count of each, so they are left out before the corpus is counted.  Counts over some
    texts never exceed those over all, so no term within its limit is lost.
    """
    steps = 1 << 30
    first = docs.filter(F.pmod(text_hash(), F.lit(steps)) < int(min(1.0, _FIRST_TEXTS / max(total, 1)) * steps))
    seen = _term_frequencies(first, weights, terms)
    common = seen.join(terms, "term").filter(F.col("n_term") > F.col("most")).select("term")
    return stored(terms.join(common, "term", "left_anti"), "possible-terms")


def _same_texts(key: str) -> Column:
    """Equal for all ``key`` that occur in the same texts, when aggregated over the texts of each."""
    return F.xxhash64(F.lit(key), F.count(F.lit(1)), F.bit_xor("text_hash"),
                      F.bit_xor(F.xxhash64("text_hash")), F.bit_xor(F.xxhash64("text_hash", F.lit(1))))


def disclosing_terms(docs: DataFrame, max_disclosure: float = 0.8, min_texts: int = 2) -> DataFrame:
    """``text_hash`` and the disclosing ``terms`` of every text that has any.

    Values that occur in exactly the same texts form one class, and so do such terms, for all
    their counts agree.  Classes are paired, so a directory page with thousands of addresses
    and words gives few pairs.
    """
    weights = text_weights(docs)
    weight = F.coalesce("weight", F.lit(1.0))
    total = (docs.select(text_hash()).join(weights, "text_hash", "left")
             .agg(F.round(F.sum(weight), 6)).first()[0] or 0.0)
    # Equal texts add up here, so that each text and value is one row below.
    held = stored(_text_values(docs).join(weights, "text_hash", "left")
                  .groupBy("text_hash", "value").agg(F.sum(weight).alias("weight")), "text-values")
    values = stored(held.groupBy("value").agg(F.round(F.sum("weight"), 6).alias("n_value"),
                                              _same_texts("value").alias("values"))
                    .filter(F.col("n_value") >= min_texts), "values")
    held = stored(held.join(values, "value").select("text_hash", "weight", "values", "n_value").distinct(),
                  "repeated-values")
    terms = stored(_text_terms(docs, held), "text-terms")
    # A term in more texts than this falls short even if it is in all texts with the value.
    most = total * F.pow(F.col("n_value") / total, F.lit(max_disclosure)) * 1.001
    # A term in fewer texts with values cannot share enough of them with any value.
    limits = held.groupBy("text_hash").agg(F.max(most).alias("most"))
    repeated = stored(terms.join(limits, "text_hash").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), _same_texts("term").alias("texts"), F.max("most").alias("most"))
                      .filter(F.col("n") >= min_texts).drop("n"), "repeated-terms")
    possible = _possible_terms(docs, weights, repeated, total)
    counts = stored(_term_frequencies(docs, weights, possible).join(possible, "term").select(
        "term", "n_term", F.xxhash64("texts", "n_term").alias("terms")), "terms")
    counted = stored(terms.join(counts, "term").select("text_hash", "terms", "n_term").distinct(), "counted-terms")
    both = held.join(counted, "text_hash").filter(F.col("n_term") <= most)
    information = F.log(F.lit(total) / F.col("n_value"))
    mutual = F.log(F.col("n_both") * total / (F.col("n_value") * F.greatest("n_term", "n_both")))
    telling = stored(both.groupBy("values", "terms", "n_value", "n_term")
                     .agg(F.round(F.sum("weight"), 6).alias("n_both"))
                     .filter((F.col("n_both") >= min_texts) & (mutual >= max_disclosure * information)
                             & (information > 0)).select("values", "terms"), "disclosing")
    found = stored(both.join(telling, ["values", "terms"]).select("text_hash", "terms").distinct(), "telling-classes")
    return stored(found.join(counts.select("terms", "term"), "terms").groupBy("text_hash")
                  .agg(F.collect_set("term").alias("terms")), "disclosing-terms")


def _all_spans(text: str | None, terms: list[str] | None) -> list[Span]:
    """Values and every occurrence of the given terms, in order."""
    spans = value_spans(text)
    if terms:
        telling = set(terms)
        spans = in_order(spans + [("term", start, end) for term, start, end in _near_terms(text, spans)
                                  if term in telling], KINDS)
    return spans


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of the pattern spans."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_all_spans(x, t) for x, t in zip(*(batch.column(i).to_pylist() for i in (1, 2)))]
            base = [[s for s in x if s[0] != "term"] for x in spans]
            counts = [pa.array([sum(s[0] == k for s in x) for x in spans], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([spans_digest(b) for b in base], pa.string()),
                 pa.array([spans_text(s) for s in spans], pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    docs = read_table(spark, base_dir, "documents")
    found = attach_to_few(docs.select("doc_id", "text", text_hash()), "text_hash", disclosing_terms(docs))
    return found.select("doc_id", "text", "terms").mapInArrow(
        digest, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_term long, "
                "base_sha256 string, spans string").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_term")


def sanitised(text: str, spans: list[Span]) -> str:
    """Every span replaced by its kind in brackets; overlapping spans take the first's."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitise_documents(spark: SparkSession, docs: DataFrame, base_dir: str,
                       max_disclosure: float = 0.8, min_texts: int = 2) -> DataFrame:
    """Corpus pipeline stage: personal data and disclosing terms give way to their kind.

    Every row stays, and texts without personal data stay as they are.  ``n_chars`` follows
    a changed text.  Further columns pass through, whatever their names.  Values are found
    again in the pass that replaces them, so only disclosing terms are joined to the texts.
    """
    columns = docs.columns
    text_at, chars_at = columns.index("text"), columns.index("n_chars")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *row, terms = batch.columns
            texts, chars = row[text_at].to_pylist(), row[chars_at].to_pylist()
            for i, telling in enumerate(terms.to_pylist()):
                spans = _all_spans(texts[i], telling)
                if spans:
                    texts[i] = sanitised(texts[i], spans)
                    chars[i] = len(texts[i])
            row[text_at], row[chars_at] = pa.array(texts, pa.string()), pa.array(chars, pa.int64())
            yield pa.RecordBatch.from_arrays(row, names=columns)

    terms = disclosing_terms(docs, max_disclosure, min_texts)
    rows = attach_to_few(docs.select(F.struct("*").alias("row"), text_hash()), "text_hash", terms)
    numbered = rows.select("row.*", "terms").toDF(*(f"c{i}" for i in range(len(columns) + 1)))
    return numbered.mapInArrow(rewrite, docs.schema)
