"""Sources, sinks and row functions: exact round trips and brute-force checks."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.udf import flat_map_rows, map_rows
from quarry.plans import vehicles
from quarry.sources.files import numbered_lines, parse_delimited, read_lines, read_quoted_csv, write_lines
from quarry.sources.tables import read_table


def test_cleansed_lines_round_trip_through_text(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="lines-"), "run")
    result = vehicles.vehicle_lines_cleanse(spark, small_dir, out_dir=out)
    back = read_lines(spark, os.path.join(out, "lines"))
    assert sorted(r["value"] for r in back.collect()) == sorted(r["value"] for r in result.collect())


def test_write_and_read_lines(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="lines-"), "text")
    df = spark.createDataFrame([("a,b",), ("",), ("  x  ",)], "value string")
    write_lines(df, folder)
    assert sorted(r["value"] for r in read_lines(spark, folder).collect()) == ["", "  x  ", "a,b"]


def test_parse_delimited_positions_and_bad_fields(spark):
    df = spark.createDataFrame([("1;2.5;x",), ("7;?",), ("",)], "value string")
    got = parse_delimited(df, {"a": (1, "int"), "b": (2, "double"), "c": (3, "string")}, sep=";").collect()
    assert [tuple(r) for r in got] == [(1, 2.5, "x"), (7, None, None), (None, None, None)]


def test_quoted_multiline_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up comments for the test, one spanning two lines and one missing.
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write('id,text\n1,"line one\nline ""two"""\n2,\n3,plain\n')
    df = read_quoted_csv(spark, folder, "id int, text string", blank_text=["text"]).orderBy("id")
    assert [tuple(r) for r in df.collect()] == [(1, 'line one\nline "two"'), (2, ""), (3, "plain")]


def test_map_rows_and_flat_map_rows(spark, small_dir):
    lines = vehicles.data_lines(read_table(spark, small_dir, "vehicle_lines"))

    def long_lines(batch: pd.DataFrame) -> pd.DataFrame:
        return batch[batch["value"].str.len() > 60][["line_id", "value"]]

    kept = map_rows(lines.select("line_id", "value"), long_lines, "line_id long, value string")
    expected = lines.filter(F.length("value") > 60).count()
    assert kept.count() == expected

    def fields(rec):
        for i, part in enumerate(rec["value"].split(","), 1):
            yield rec["line_id"], i, part

    exploded = flat_map_rows(lines.select("line_id", "value"), fields,
                             "line_id long, position int, field string", ["line_id", "position", "field"])
    builtin = vehicles.vehicle_field_explode(spark, small_dir)
    assert sorted(map(tuple, exploded.collect())) == sorted(map(tuple, builtin.collect()))


def test_csv_round_trip_with_header_and_inferred_types(spark, small_dir):
    contacts = read_table(spark, small_dir, "campaign_contacts")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "contacts")
    contacts.write.option("header", True).csv(folder)
    as_text = spark.read.option("header", True).csv(folder)
    assert set(as_text.dtypes) == {(c, "string") for c in contacts.columns}
    typed = spark.read.option("header", True).option("inferSchema", True).csv(folder)
    assert dict(typed.dtypes)["age"] == "int" and dict(typed.dtypes)["balance"] == "double"
    assert sorted(map(tuple, typed.select(*contacts.columns).collect())) == \
        sorted(map(tuple, contacts.collect()))


def test_lines_are_numbered_however_files_are_read(spark, tmp_path):
    """Made-up lines with carriage returns, blanks and very different lengths."""
    texts = {name: [f"{name} {i}" + "x" * (i * 37 % 900) + "\r" * (i % 3 == 0) if i % 7 else "" for i in range(n)]
             for name, n in (("a", 3000), ("b", 1), ("c", 40))}
    for name, lines in texts.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{name}.txt").write_bytes("".join(f"{x}\n" for x in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("20k", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = numbered_lines(spark, str(tmp_path / "in"), str(tmp_path / f"out-{size}")).collect()
            for name, lines in texts.items():
                found = sorted((r.line_number, r.value) for r in got if r.source_file.endswith(f"{name}.txt"))
                assert found == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
