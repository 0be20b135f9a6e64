"""Column expressions for cleaning and deriving values.

All functions return ``Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, as Python's str.strip() removes it.
_EDGE_SPACE = r"^\s+|\s+$"
# A plain whole number: ASCII digits only.
WHOLE_NUMBER = r"^[0-9]+\z"
# A decimal number with an optional sign and fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator keeping every empty field, trailing ones too."""
    return F.split(col_(c), _regex_literal(sep), -1)


def field(parts: Column, position: int) -> Column:
    """1-based field of a split array; NULL when the line has fewer fields."""
    return F.get(parts, position - 1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def is_whole_number(c: str | Column) -> Column:
    """True when the text is ASCII digits only (so not '', '-3' or '2.5')."""
    return F.coalesce(col_(c).rlike(WHOLE_NUMBER), F.lit(False))


def is_decimal_number(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike(DECIMAL_NUMBER), F.lit(False))


def lenient_int(c: str | Column) -> Column:
    """The value of an all-digit field that fits 64 bits, else 0."""
    return F.when(is_whole_number(c), F.coalesce(col_(c).try_cast("long"), F.lit(0))).otherwise(F.lit(0))


def whole_or_null(c: str | Column, type_: str = "int") -> Column:
    """The value of an all-digit field that fits the type, else NULL."""
    return F.when(is_whole_number(c), col_(c).try_cast(type_))


def impute_sentinel(c: str | Column, sentinel: str, default: float) -> Column:
    """Replace a sentinel text with a default number; read other text, stripped, as a number.

    Text that is not a number becomes NULL instead of failing the job.
    """
    text = strip(col_(c))
    return (F.when(col_(c) == F.lit(sentinel), F.lit(float(default)))
            .when(is_decimal_number(text), text.cast("double")))


def round_to_multiple(c: str | Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``, ties to even (25 -> 20, 35 -> 40)."""
    return F.bround(col_(c) / F.lit(step)) * F.lit(step)


def row_mean(cols: Sequence[str | Column], scale: int | None = None) -> Column:
    """Mean across columns of one row, optionally rounded half to even."""
    total = sum((col_(c) for c in cols[1:]), col_(cols[0]))
    mean = total / F.lit(float(len(cols)))
    return F.bround(mean, scale) if scale is not None else mean


def row_mean_abs(cols: Sequence[str | Column]) -> Column:
    """Mean of absolute values across columns, rounded half to even to a whole number."""
    return F.bround(row_mean([F.abs(col_(c)) for c in cols]))


def ratio_bucket(num: str | Column, den: str | Column, step: float = 25.0) -> Column:
    """``num / (den + 1) * 100`` to the nearest ``step``; NULL when ``den + 1`` is 0."""
    pct = F.try_divide(col_(num), col_(den) + F.lit(1.0)) * F.lit(100.0)
    return round_to_multiple(pct, step)


def binary_code(condition: Column, then: float = 0.0, otherwise: float = 1.0) -> Column:
    """Two-way code with a catch-all branch (``no`` -> 0, anything else -> 1)."""
    return F.when(condition, F.lit(then)).otherwise(F.lit(otherwise))


def indicator_columns(c: str | Column, levels: Iterable[str],
                      names: Mapping[str, str] | None = None) -> list[Column]:
    """One 0/1 double column per listed level; unlisted values give all zeros."""
    names = names or {}
    return [F.when(col_(c) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
            .alias(names.get(level, level)) for level in levels]


def decode_codes(c: str | Column, mapping: Mapping) -> Column:
    """Look a code up in a small literal mapping; unknown codes give NULL.

    The mapping is a literal map expression evaluated in generated code, so
    decoding needs no join and no shuffle whatever the size of the table.
    """
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), col_(c))


def replace_literal(c: str | Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Replace every occurrence of each literal substring, in order (e.g. ',' -> '\\t')."""
    out = col_(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def concat_text(*cols: str | Column) -> Column:
    """Concatenate columns as text; a NULL anywhere gives NULL."""
    return F.concat(*[col_(c).cast("string") for c in cols])
