"""Language of a text by one Bloom filter that answers for all languages at once.

The filter's slots hold one bit per language.  The slots of a three-letter gram, combined
with AND, are the set of languages that contain it.  Counted over a text's grams, each
language gets its number of hits, less the hits its filled share of slots gives by chance.

The filter is learned from a bounded sample: about ``max_documents`` labelled documents per
language, drawn by a hash of their id.  A language keeps the grams that make up at least one
in ``1 / min_rate`` of its own, which bounds the filter whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UNDETERMINED = "und"
_SLOT_BITS = 20
_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> np.ndarray:
    """The three-character grams of a text's words, each packed into 63 bits.

    Case is folded; whatever is not a letter ends a word, and a word's grams include the
    borders.  A text without letters has none.
    """
    if not text:
        return np.empty(0, np.uint64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    letter = _is_letter()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:]
    points = np.where(letter, points, 32)[keep].astype(np.uint64)
    grams = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
    return grams[points[1:-1] != 32]


class LanguageFilter:
    """Bit-sliced Bloom filter over ``{language: grams}``, with one array of slots per 64 languages."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        width = next(w for w in (8, 16, 32, 64) if w >= min(64, len(grams)))
        self.slots = [np.zeros(1 << _SLOT_BITS, f"u{width // 8}") for _ in range(0, len(grams), 64)]
        chance = []
        for number, language in enumerate(self.languages):
            slots = self.slots[number // 64]
            mark = slots.dtype.type(1 << number % 64)
            for places in self._places(np.asarray(grams[language], np.uint64)):
                slots[places] |= mark
            chance.append(((slots & mark) != 0).mean() ** len(_HASHES))
        self.chance = np.array(chance)

    @staticmethod
    def _places(grams: np.ndarray) -> list[np.ndarray]:
        mixed = grams ^ (grams >> np.uint64(29))
        return [(mixed * h) >> np.uint64(64 - _SLOT_BITS) for h in _HASHES]

    def contains(self, grams: np.ndarray, block: int = 0) -> np.ndarray:
        """Per gram the bit set of those languages that contain it, among the given block of 64."""
        a, b, c = (self.slots[block][p] for p in self._places(grams))
        return a & b & c

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most hits, and its share of all languages' hits.

        Without letters the language is undetermined; without hits it is the first one
        learned, with score 0.  Ties go to the first in alphabetical order.
        """
        grams = letter_grams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        found = [self.contains(grams, block) for block in range(len(self.slots))]
        hits = np.array([np.count_nonzero(found[i // 64] & found[i // 64].dtype.type(1 << i % 64))
                         for i in range(len(self.languages))])
        hits = np.maximum(0, (hits - len(grams) * self.chance) / (1 - self.chance))
        best = int(hits.argmax())
        return self.languages[best], float(hits[best] / hits.sum()) if hits[best] else 0.0


def _by_language(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(x) for item in values.items() for x in item))[F.col("lang")]


def learn_languages(labelled: DataFrame, max_documents: int = 2000, min_rate: float = 2e-5,
                    min_share: float = 0.2) -> LanguageFilter:
    """Learn a filter from ``doc_id``, ``text`` and ``lang``; rows without text or language
    do not count.  A gram belongs to the languages that use it at least ``min_share`` times
    as often as the language that uses it most."""
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter({})
    drawn = F.pmod(F.xxhash64(F.lit("languages"), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = drawn < _by_language({name: max_documents / count for name, count in sizes.items()})

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in dict.fromkeys(names):
                texts = batch.column(1).filter(pa.array(names == name)).to_pylist()
                grams, counts = np.unique(np.concatenate([letter_grams(t) for t in texts]),
                                          return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(counts)], names=["lang", "gram", "n"])

    grams = (labelled.filter(chosen).select("lang", "text")
             .mapInArrow(count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist())
    totals = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rows = (grams.withColumn("rate", F.col("n") / _by_language(totals)).filter(F.col("rate") >= min_rate)
            .select("lang", "gram", "rate").toPandas())
    grams.unpersist()
    rows = rows[rows["rate"] >= min_share * rows.groupby("gram")["rate"].transform("max")]
    found = {name: part["gram"].to_numpy(np.uint64) for name, part in rows.groupby("lang")}
    return LanguageFilter({name: found.get(name, np.empty(0, np.uint64)) for name in sizes})


def predict_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id; never used for learning."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    languages = learn_languages(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    return predict_languages(docs, languages).select("doc_id", held_out().alias("held_out"),
                                                     "lang_pred", "score")
