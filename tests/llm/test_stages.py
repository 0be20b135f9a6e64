"""The filtering stages on rows without id and tables with further columns.  All texts are invented."""

from __future__ import annotations

import pytest

from quarry.llm import decontamination, privacy, quality_rules, simhash

EXTRA = ["row", "row_hash", "base", "terms", "hash", "drop_lines", "new_text", "fingerprint", "line"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          + ", ".join(f"{name} string" for name in EXTRA))
STAGES = [quality_rules.keep_good_documents, simhash.drop_near_duplicates,
          decontamination.drop_contaminated, privacy.sanitise_documents]


def _prose(letter):
    return " ".join(f"{letter}{'abcdefgh'[i]}{'abcdefgh'[j]}" for i in range(8) for j in range(8))


def _rows(texts):
    return [(key, text, "en", "host", len(text), *EXTRA) for key, text in texts]


@pytest.fixture(scope="module")
def items_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("items")
    item = "A train leaves at noon with forty people aboard and returns before the evening bells."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet"))
    return str(folder), item


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_clean_rows_pass_unchanged(spark, items_dir, stage):
    rows = _rows([(1, _prose("k")), (2, _prose("m")), (None, _prose("p")), (None, _prose("t"))])
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, items_dir[0])
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)


def test_decisions_reach_rows_without_id(spark, items_dir):
    folder, item = items_dir
    docs = spark.createDataFrame(_rows([
        (None, "too short"), (None, _prose("k") + " write to ann@example.com"),
        (7, _prose("m")), (7, item), (None, item)]), SCHEMA)
    good = quality_rules.keep_good_documents(spark, docs, folder).collect()
    assert sorted(r.text[:3] for r in good) == ["kaa", "maa"]
    clean = decontamination.drop_contaminated(spark, docs, folder).collect()
    assert sorted(r.text[:3] for r in clean) == ["kaa", "maa", "too"]
    texts = {r.text: r for r in privacy.sanitise_documents(spark, docs, folder).collect()}
    changed = _prose("k") + " write to [email]"
    assert texts[changed].n_chars == len(changed) and texts[changed].base == "base"


def test_long_runs_of_digits_and_values_take_linear_time():
    assert privacy.value_spans("7" * 300_000) == []
    many = " ".join(f"u{i}@example.com" for i in range(20_000))
    spans = privacy.value_spans(many)
    assert len(spans) == 20_000 and privacy._near_terms(many, spans) == []
