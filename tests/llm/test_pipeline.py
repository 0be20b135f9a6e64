"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, small_dir):
    docs = corpus_pipeline.read_table(spark, small_dir, "documents")
    packed = corpus_pipeline.run(spark, small_dir)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
