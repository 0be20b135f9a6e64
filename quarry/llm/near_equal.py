"""Equal and nearly equal texts, so that a count over texts can take each only once.

The hashed word pairs of a text fall into 32 ranges, and the smallest hash of each range is
kept.  Texts that keep the same hashes in four neighbouring ranges are near-equal.  An edit
changes few of the kept hashes, so one of the eight parts that a text is compared by nearly
always survives it, while texts that merely share a passage seldom agree in a whole part.
Texts of few words must keep the same hashes in all ranges.

Pages made from one template can share most of their words and still be different texts.  What
tells them from edited copies is a line of their own: one of whose word pairs none of the
others has any.  An edited line keeps most of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.attach import attach_to_few
from quarry.llm.storage import stored


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _part(number: int) -> Column:
    """One hash for the kept hashes of four neighbouring ranges; null if there are none."""
    kept = F.filter("least", lambda x: F.shiftright(x, 61) == number)
    return F.when(F.size(kept) > 0, F.xxhash64(kept))


def _sketches(docs: DataFrame) -> DataFrame:
    """``text_hash`` and up to eight ``parts`` of every text."""
    words = docs.select(text_hash(), F.split(F.coalesce("text", F.lit("")), r"\s+", -1).alias("words"))
    pairs = words.select("text_hash", F.sort_array(F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("pairs"))
    least = pairs.select("text_hash", F.filter("pairs", lambda x, i: ~F.shiftright(x, 59).eqNullSafe(
        F.shiftright(F.get("pairs", i - 1), 59))).alias("least"))
    parts = F.array_compact(F.array(*map(_part, range(-4, 4))))
    return least.select("text_hash", F.when(F.size("least") < 16, F.array(F.xxhash64("least")))
                        .otherwise(parts).alias("parts"))


def _line_pairs(text: str = "text") -> Column:
    """For each line of at least four words the smallest four hashes of its word pairs."""
    lines = F.transform(F.split(text, "\n", -1), lambda x: F.filter(F.split(x, r"\s+", -1), lambda w: w != ""))
    hashes = lambda words: F.transform(F.slice(words, 1, F.size(words) - 1), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    return F.transform(F.filter(lines, lambda words: F.size(words) > 3),
                       lambda words: F.slice(F.sort_array(hashes(words)), 1, 4))


def _texts_with_own_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``text_hash`` of texts with a line that shares no word pair with the rest of their group."""
    members = repeated.union(repeated.select("first_hash", "first_hash")).distinct()
    groups = stored(members.groupBy("text_hash").agg(F.min("first_hash").alias("first_hash")), "text-members")
    texts = (attach_to_few(docs.select(text_hash(), "text"), "text_hash", groups,
                           lambda rows: rows.select("text_hash", _line_pairs().alias("lines")))
             .filter("first_hash IS NOT NULL").dropDuplicates(["text_hash"]))
    # A plain posexplode adds a filter on the array, which would work out the pairs again before the shuffle.
    lines = (texts.select("text_hash", "first_hash", F.posexplode_outer("lines").alias("line", "pairs"))
             .withColumn("pairs", F.array_distinct("pairs")))
    # Hashed with the group, so that a pair is only compared within it.
    pairs = stored(lines.select("text_hash", "line", F.size("pairs").alias("n_pairs"), F.explode("pairs").alias("pair"),
                                "first_hash").select("text_hash", "line", "n_pairs", F.xxhash64("first_hash", "pair")
                                                     .alias("pair")), "line-pairs")
    own = stored(pairs.groupBy("pair").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b"))
                 .filter("a = b").select("pair", F.lit(1).alias("own")), "own-pairs")
    return (attach_to_few(pairs, "pair", own).filter("own IS NOT NULL").groupBy("text_hash", "line", "n_pairs")
            .count().filter("count = n_pairs").select("text_hash").distinct())


def repeated_texts(docs: DataFrame) -> DataFrame:
    """``text_hash`` of the texts that are near-equal to one with a smaller hash, and the
    smallest such hash as ``first_hash``.  All other texts stand for themselves."""
    parts = stored(_sketches(docs), "sketches").select("text_hash", F.explode("parts").alias("part"))
    first = stored(parts.groupBy("part").agg(F.min("text_hash").alias("first_hash"),
                                             F.max("text_hash").alias("last_hash"))
                   .filter("first_hash < last_hash").drop("last_hash"), "first-texts")
    alike = stored(attach_to_few(parts, "part", first).filter("first_hash < text_hash").groupBy("text_hash")
                   .agg(F.min("first_hash").alias("first_hash")), "alike-texts")
    return stored(alike.join(_texts_with_own_lines(docs, alike), "text_hash", "left_anti"), "repeated-texts")


def text_weights(docs: DataFrame) -> DataFrame:
    """``text_hash`` and ``weight`` of the texts that have equal or near-equal ones: the rows of
    such a group weigh 1 together.  Any other row weighs 1 by itself."""
    rows = docs.groupBy(text_hash()).agg(F.count(F.lit(1)).alias("n"))
    grouped = stored(rows.join(repeated_texts(docs), "text_hash", "left").select(
        "text_hash", "n", F.coalesce("first_hash", "text_hash").alias("first_hash")), "text-groups")
    sizes = stored(grouped.groupBy("first_hash").agg(F.sum("n").alias("size")).filter("size > 1"),
                   "group-sizes")
    return stored(grouped.join(sizes, "first_hash").select(
        "text_hash", (1 / F.col("size")).alias("weight")), "text-weights")
