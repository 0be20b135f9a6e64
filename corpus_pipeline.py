"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on; the last
one returns packed sequences.  Between stages the documents are written as Parquet to the
shared folder and read back, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.packing import pack_stage
from quarry.llm.privacy import sanitise_documents
from quarry.llm.quality_rules import keep_good_documents
from quarry.llm.simhash import drop_near_duplicates
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", sanitise_documents),
    ("packing", pack_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
