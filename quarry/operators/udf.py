"""Applying a caller's Python function to rows, in Arrow batches.

For logic that built-in expressions cannot state.  Rows travel to Python in
Arrow record batches (``mapInPandas``) and the work stays partitioned: each task
transforms its own batches.  ``map_rows`` hands a function whole batches;
``flat_map_rows`` calls it once per row, for logic that has no vectorised form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each batch; ``fn`` may transform or filter rows (a predicate
    is a function returning the rows to keep)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str,
                  columns: list[str]) -> DataFrame:
    """Apply ``fn`` to each row (as a dict); it yields zero or more output tuples."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [t for rec in batch.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=columns)
    return df.mapInPandas(run, schema)
