"""Text tokenising expressions shared by the text jobs.

These are SQL higher-order functions over arrays, so tokenising runs in the
JVM next to the scan with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cleaning import col_

# Any character that is not an ASCII letter, digit or underscore.
NON_WORD = r"[^A-Za-z0-9_]"


# Spark's built-in English stop words, which ``StopWordsRemover`` drops by default.
_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
"""


def english_stop_words() -> tuple[str, ...]:
    """Spark's English stop words, without asking a running session for them."""
    return tuple(_STOP_WORDS.split())


def stop_words_sql_list() -> str:
    """The stop list as a DuckDB list literal."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words()) + "]"


def drop_digits(c: str | Column) -> Column:
    """Remove every run of ASCII digits."""
    return F.regexp_replace(col_(c), "[0-9]+", "")


def word_tokens(c: str | Column) -> Column:
    """Lower-case, split at non-word characters, drop empty tokens."""
    return F.filter(F.split(F.lower(col_(c)), NON_WORD, -1), lambda t: t != "")


def without_stop_words(tokens: Column, stop_words=None) -> Column:
    """Tokens not in the stop list (compared case-insensitively), order and repeats kept."""
    words = F.array(*[F.lit(w.lower()) for w in (stop_words or english_stop_words())])
    return F.filter(tokens, lambda t: ~F.array_contains(words, F.lower(t)))


def headline_terms(c: str | Column) -> Column:
    """Digits dropped, word tokens, stop words removed; NULL text gives NULL."""
    return without_stop_words(word_tokens(drop_digits(c)))


def whitespace_tokens(c: str | Column, lower: bool = True) -> Column:
    """Split at each white-space character, empty tokens dropped, punctuation kept."""
    text = F.lower(col_(c)) if lower else col_(c)
    return F.filter(F.split(text, r"\s", -1), lambda t: t != "")


def space_words(c: str | Column) -> Column:
    """Pieces between single spaces, empty pieces kept."""
    return F.split(col_(c), " ", -1)
