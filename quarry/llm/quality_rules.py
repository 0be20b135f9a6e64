"""Rule-based quality filter with cross-document line frequencies, in DataFrame functions only.

Two kinds of rule decide.  The base rules judge a document by itself: its number of words
and the share of words in repeated three-word windows.  The line rule looks across the
documents of a host (``source``): lines are normalised and hashed, and a line found in more
than ``max_documents`` different documents of the host is boilerplate and removed, be it a
footer or part of a long licence.  Equal and nearly equal texts count as one document, so
copies of a good page do not reject each other.  A document that loses more than
``max_removed`` of its characters this way is depleted and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.attach import attach_to_few
from quarry.llm.near_equal import repeated_texts, text_hash
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

_SPACE = r"\x20\x09-\x0D"
_SPACES = " \t\n\x0b\x0c\r"


def document_measures(docs: DataFrame, *keys: str) -> DataFrame:
    """Per row, after its ``doc_id`` and ``keys``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``.  Null texts have no words.

    Words in repeated windows are found by sorting the hashed windows of a document, so the
    work per document stays near linear in its length.
    """
    text = F.coalesce("text", F.lit(""))
    line_with_word = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{_SPACE}]"))
    split = docs.select(
        "doc_id", *keys, F.split(F.btrim(text, F.lit(_SPACES)), f"[{_SPACE}]+", -1).alias("words"),
        line_with_word.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    n_words = F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long")
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
        F.xxhash64(*(F.get("words", i + k) for k in range(3))).alias("hash"), i.alias("at")))
    counted = split.select(
        "doc_id", *keys, "n_symbols", n_words.alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 3, F.sort_array(windows)).alias("windows"))
    found_twice = F.filter("windows", lambda w, i: (
        (w["hash"] == F.get("windows", i - 1)["hash"]) & (i > 0))
        | F.coalesce(w["hash"] == F.get("windows", i + 1)["hash"], F.lit(False)))
    covered = F.flatten(F.transform(found_twice, lambda w: F.array(*(w["at"] + k for k in range(3)))))
    repeats = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
    measured = counted.select(
        "doc_id", *keys, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("windows").isNull(), 0).otherwise(repeats).cast("long").alias("n_repeat_words"))
    return measured.withColumn("base_failed", base_failed("n_words", "n_repeat_words"))


def base_failed(n_words: str, n_repeat_words: str) -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col(n_words) < 50) | (100 * F.col(n_repeat_words) > 50 * F.col(n_words))


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the hash and length of each line with letters.

    Case, digits, punctuation and spacing do not tell lines apart.  The host is part of the
    hash, so lines of different hosts differ.
    """
    host = F.coalesce("source", F.lit(""))
    letters = F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        F.btrim(F.regexp_replace(F.lower(x), r"\P{L}+", " ")).alias("letters"),
        F.char_length(x).alias("chars")))
    hashed = F.transform(F.filter(letters, lambda x: x["letters"] != ""), lambda x: F.struct(
        F.xxhash64(x["letters"], host).alias("hash"), x["chars"].alias("chars")))
    return docs.select("doc_id", text_hash(), hashed.alias("lines"))


def boilerplate_lines(docs: DataFrame, max_documents: int) -> DataFrame:
    """``doc_id``, ``line`` (number among the lines with letters), ``chars`` and ``hash`` of
    every line to remove.  The lines of repeated rows are returned once."""
    lines = _hashed_lines(docs)
    once = F.array_distinct(F.transform("lines", lambda x: x["hash"]))
    common = stored(lines.select(F.explode_outer(once).alias("hash")).groupBy("hash").count()
                    .filter((F.col("count") > max_documents) & F.col("hash").isNotNull())
                    .select("hash"), "common-lines")
    each = (lines.select("doc_id", "text_hash", F.posexplode_outer("lines").alias("line", "x"))
            .select("doc_id", "text_hash", "line", "x.hash", "x.chars"))
    frequent = stored(each.join(common, "hash", "left_semi"), "frequent-lines")
    # Only lines in many rows can be in many different texts, so the others are not counted again.
    texts = frequent.select("hash", "text_hash").distinct().join(
        repeated_texts(docs), "text_hash", "left")
    boilerplate = stored(
        texts.groupBy("hash")
        .agg(F.count_distinct(F.coalesce("first_hash", "text_hash")).alias("n_texts"))
        .filter(F.col("n_texts") > max_documents).select("hash"), "boilerplate-lines")
    return (frequent.join(boilerplate, "hash", "left_semi")
            .select("doc_id", "line", "chars", "hash").distinct())


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows told apart by id, host and text, so that neither missing nor repeated ids do harm."""
    return docs.select("doc_id", F.xxhash64("doc_id", "source", "text").alias("row_hash"), "source", "text")


def judge_documents(docs: DataFrame, max_documents: int = 10, max_removed: float = 0.5) -> DataFrame:
    """The measures of every row, ``removed_chars`` and the verdict ``kept``.

    Null texts are empty.  Rows that share a ``doc_id`` or have none are judged each by itself,
    equal rows alike.  Empty tables give none.
    """
    rows = _keyed(docs)
    return _judged(rows, _boilerplate(rows, max_documents), max_removed)


def _boilerplate(rows: DataFrame, max_documents: int) -> DataFrame:
    """Per row that loses lines: their numbers and how many characters they hold."""
    found = boilerplate_lines(rows.select(F.col("row_hash").alias("doc_id"), "source", "text"), max_documents)
    return stored(found.groupBy(F.col("doc_id").alias("row_hash")).agg(
        F.collect_set("line").alias("drop_lines"), F.sum("chars").alias("removed_chars")), "boilerplate")


def _judged(rows: DataFrame, boilerplate: DataFrame, max_removed: float) -> DataFrame:
    sizes = document_measures(rows, "row_hash").join(boilerplate.drop("drop_lines"), "row_hash", "left").withColumn(
        "removed_chars", F.coalesce("removed_chars", F.lit(0)))
    depleted = F.col("removed_chars") > max_removed * (F.col("word_chars") + F.col("n_words"))
    # One expression over both: a filter on half of it would be pushed down to the raw texts
    # and split them anew for every word.
    return sizes.withColumn("kept", ~F.greatest("base_failed", depleted))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str,
                        max_documents: int = 10, max_removed: float = 0.5) -> DataFrame:
    """Corpus pipeline stage: rejected documents go, boilerplate lines leave the others.

    ``n_chars`` follows the text.  Rows are told apart by a hash of id, host and text, so one
    without ``doc_id`` is judged like any other, and further columns pass through.
    """
    rows = _keyed(docs)
    boilerplate = _boilerplate(rows, max_documents)
    gone = stored(_judged(rows, boilerplate, max_removed).filter("NOT kept")
                  .select("row_hash", F.lit(True).alias("gone")).distinct(), "rejected")
    changes = stored(boilerplate.select("row_hash", "drop_lines").join(gone, "row_hash", "full"), "changes")
    has_letters = lambda x: x.rlike(r"\p{L}")
    numbered = F.aggregate(
        F.split("row.text", "\n", -1),
        F.struct(F.lit(0).alias("line"), F.array().cast("array<string>").alias("kept")),
        lambda s, x: F.struct(
            (s["line"] + has_letters(x).cast("int")).alias("line"),
            F.when(has_letters(x) & F.array_contains("drop_lines", s["line"]), s["kept"])
            .otherwise(F.concat(s["kept"], F.array(x))).alias("kept")))
    whole = docs.select(F.xxhash64("doc_id", "source", "text").alias("row_hash"), F.struct("*").alias("row"))
    kept = attach_to_few(whole, "row_hash", changes).filter("gone IS NULL")
    text = F.when(F.col("drop_lines").isNull(), F.col("row.text")).otherwise(
        F.array_join(numbered["kept"], "\n"))
    cleaned = kept.select("drop_lines", "row", text.alias("new_text"))
    chars = F.when(F.col("drop_lines").isNull(), F.col("row.n_chars")).otherwise(
        F.char_length("new_text").cast("long"))
    new = {"text": F.col("new_text"), "n_chars": chars}
    return cleaned.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
