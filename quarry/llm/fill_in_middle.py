"""Fill-in-middle training texts: a document is cut twice and its middle moved to the end.

A model that reads prefix and suffix before it writes the middle learns to complete code and
prose inside a text.  Cuts fall between units, which are runs of ASCII letters or single other
characters, so no word is torn.

Each batch is one pipeline of ``pyarrow.compute`` calls: texts are split into lists of units,
the lists flattened with the row of every unit, units numbered within their row and filtered by
the part they fall into, and each part's lists rebuilt and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"
# A character that is not an ASCII letter, in UTF-8.  Byte 255 occurs in no UTF-8 text.
_SINGLE, _BORDER = rb"([^A-Za-z\x80-\xbf][\x80-\xbf]*)", b"\xff"
_NOTHING = pa.scalar(b"", pa.large_binary())
# Bytes of text whose units are held at a time; a longer text is taken by itself.
_SLICE_BYTES = 4_000_000


def text_units(texts: pa.LargeBinaryArray) -> tuple[pa.Array, pa.Array]:
    """The units of all texts in order, and the row of each."""
    bordered = pc.replace_substring_regex(texts, pattern=_SINGLE, replacement=_BORDER + rb"\1" + _BORDER)
    lists = pc.split_pattern(bordered, pattern=_BORDER)
    units, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(units), 0)
    return units.filter(filled), rows.filter(filled)


def _joined(units: pa.Array, rows: pa.Array, ordinals: pa.Array, first: pa.Array, end: pa.Array) -> pa.Array:
    """Per row, its units numbered from ``first`` up to ``end`` as one text."""
    chosen = pc.and_(pc.greater_equal(ordinals, first.take(rows)), pc.less(ordinals, end.take(rows)))
    sizes = pc.subtract(end, first).to_numpy()
    lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), units.filter(chosen))
    return pc.binary_join(lists, _NOTHING).cast(pa.large_string())


def _remainder(numbers: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, by), by))


def rearranged(texts: pa.Array, draws: list[pa.Array], plain_percent: int, spm_percent: int) -> list[pa.Array]:
    """``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each text.

    ``draws`` are four columns of random whole numbers: two for the cuts, two for the form.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    units, rows = text_units(texts.cast(pa.large_binary()))
    counts = np.bincount(rows.to_numpy(), minlength=len(texts))
    n_units, zero = pa.array(counts), pa.array(np.zeros_like(counts))
    ordinals = pc.subtract(pa.array(np.arange(len(units))), pa.array(np.cumsum(counts) - counts).take(rows))
    cuts = [_remainder(draw, pc.add(n_units, 1)) for draw in draws[:2]]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    prefix, middle, suffix = (_joined(units, rows, ordinals, a, b)
                              for a, b in ((zero, low), (low, high), (high, n_units)))
    plain = pc.or_(pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, _MARKS)),
                   pc.greater_equal(_remainder(draws[2], 100), 100 - plain_percent))
    spm = pc.less(_remainder(draws[3], 100), spm_percent)
    join = lambda *parts: pc.binary_join_element_wise(
        *(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")))
    moved = pc.if_else(spm, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                       join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    unless_plain = lambda values: pc.if_else(plain, pa.scalar(None, pa.int64()), values.cast(pa.int64()))
    return [n_units, pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
            unless_plain(pc.utf8_length(prefix)), unless_plain(pc.utf8_length(middle)),
            pc.if_else(plain, texts, moved).cast(pa.string())]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Offsets and lengths of neighbouring rows that hold a bounded amount of text."""
    sizes, start, held = pc.fill_null(pc.binary_length(texts), 0).to_numpy(), 0, 0
    for at, size in enumerate(sizes.tolist()):
        if at > start and held + size > _SLICE_BYTES:
            yield start, at - start
            start, held = at, 0
        held += size
    if len(sizes):
        yield start, len(sizes) - start


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` per row.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``:
    the text as it is, for ``plain_percent`` of the rows, for empty and null texts and for those
    that already hold a marker.  All draws come from a hash of ``seed`` and ``doc_id``, so rows
    with the same id are cut by the same numbers, and rows without one count as having an
    empty id.  An empty table gives an empty table.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *[
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in _slices(batch.column(1)):
                ids, texts, *draws = batch.slice(start, length).columns
                yield pa.RecordBatch.from_arrays(
                    [ids, *rearranged(texts, draws, plain_percent, spm_percent)],
                    names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return drawn.mapInArrow(rearrange, "doc_id long, n_units long, form string, prefix_chars long, "
                                       "middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given (an empty one for null)."""
    part = F.split(F.col(output), _MARKS, -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def document_infills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-middle text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))
