"""Joining a table about few texts to all of them without moving the others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

# Size of the bit map of keys, which is broadcast whatever the number of keys: 1 MB.
_BITS = 1 << 23


def attach_to_few(rows: DataFrame, key: str, table: DataFrame,
                  reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``rows`` with the further columns of ``table``, null where it has no such ``key``.

    ``key`` is a hash (long), once in ``table``.  A bit map of the table's keys tells nearly all
    rows that have no match; they stay where they are, and only the others are shuffled.  Many
    keys fill the map, and then more rows move in vain, but the result is the same.

    ``reduce`` selects what is needed of the rows, which keep their ``key``.  It is applied
    before the shuffle, so that a long text need not move for the little taken from it.
    """
    slot = F.pmod(F.col(key), F.lit(_BITS))
    marked = stored(table.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")), "marked-keys")
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.withColumn("_bucket", F.coalesce(F.bitmap_bucket_number(slot), F.lit(0))).join(
        F.broadcast(marked), "_bucket", "left").withColumn("_found", found)
    possible, rest = (reduce(looked_up.filter(c).select(*rows.columns)) for c in ("_found", "NOT _found"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name != key]
    # The table grows with the corpus, so it is never broadcast.
    return possible.join(table.hint("merge"), key, "left").select(*possible.columns, *[
        c for c in table.columns if c != key]).union(rest.select("*", *missing))
