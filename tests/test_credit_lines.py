"""Credit export lines with every odd case, against a plain-Python reading of the rules."""

from __future__ import annotations

import re

import pytest

from quarry.plans import credit

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
NAMES_SEX = {1.0: "Male", 2.0: "Female"}
NAMES_ED = {1.0: "Graduate", 2.0: "University", 3.0: "High School", 4.0: "Others"}
NAMES_MAR = {1.0: "Single", 2.0: "Married", 3.0: "Others"}


def _line(custid, sex="M", age="35", bills=(100,) * 6, pays=(10,) * 6, ed="2", mar="1",
          delays=(0, 1, -1, 2, 0, 0), defaulted="0", limit="50000"):
    fields = [custid, limit, sex, ed, mar, age, *map(str, delays), *map(str, bills),
              *map(str, pays), defaulted]
    return ",".join(fields)


# Made-up export lines for the test, including malformed ones.
LINES = [
    "CUSTID,LIMIT_BAL,SEX,EDUCATION,MARRIAGE,AGE,PAY_1,...",
    _line("100"),
    _line("101", sex="F", age="25") + "\r",
    "  " + _line("102", sex="2", age="45", bills=(-1,) * 6) + "  ",
    _line("103", age="NA"),
    _line("104", age=""),
    ",".join(_line("105").split(",")[:24]),
    _line("", sex="M"),
    _line("106", sex="X"),
    "aaaaaaaaa,aaaaaaaaa,aaaaaaaaa",
    "",
    "   \r",
    _line("107", ed="5", age="31.5", bills=(2.5, -3, 0, 0, 0, 0)),
    _line("100", sex="F", age="64", defaulted="1"),
    _line("108", mar="0"),
]


def _python_features(lines):
    valid = []
    for line_id, raw in enumerate(lines):
        clean = re.sub(r"\r$", "", raw).strip()
        if "CUSTID" in clean or "aaaaaaaaa" in clean or clean == "":
            continue
        p = clean.split(",")
        if (len(p) == 25 and p[0] != "" and p[2] in ("M", "F", "1", "2")
                and all(NUM.fullmatch(x) for x in [p[1]] + p[3:])):
            valid.append((line_id, p))
    latest = {}
    for line_id, p in valid:
        if p[0] not in latest or line_id > latest[p[0]][0]:
            latest[p[0]] = (line_id, p)
    out = {}
    for custid, (_, p) in latest.items():
        v = [float(x) for x in p[3:]]
        sex = {"M": 1.0, "F": 2.0}.get(p[2], None) or float(p[2])
        bills, pays = v[9:15], v[15:21]
        avg_bil, avg_pay = round(sum(bills) / 6, 3), round(sum(pays) / 6, 3)
        per_paid = None if avg_bil == -1 else int(round(avg_pay / (avg_bil + 1) * 100 / 25) * 25)
        row = (float(p[1]), sex, v[0], v[1], int(round(v[2] / 10) * 10),
               int(round(sum(abs(x) for x in v[3:9]) / 6)), avg_bil, avg_pay, per_paid, v[21])
        names = (NAMES_SEX.get(sex), NAMES_ED.get(v[0]), NAMES_MAR.get(v[1]))
        if None not in names:
            out[custid] = row + names
    return out, len(valid)


@pytest.fixture()
def lines_df(spark):
    return spark.createDataFrame([(i, "exports/a.csv", v) for i, v in enumerate(LINES)],
                                 "line_id long, source_file string, value string")


def test_features_match_python(spark, lines_df):
    expected, n_valid = _python_features(LINES)
    classified = credit.classify_lines(lines_df)
    assert credit.parse_valid(classified).count() == n_valid
    got = {r["custid"]: tuple(r)[1:] for r in credit.features_from_parsed(credit.parse_valid(classified)).collect()}
    assert got == expected
    assert got["100"][4] == 60  # the later corrected line wins (age 64 rounds to 60)
    assert got["102"][8] is None  # all bills -1: no paid ratio


def test_every_bad_line_is_quarantined_once(spark, lines_df):
    classified = credit.classify_lines(lines_df)
    bad = {r["line_id"]: r["reason"] for r in credit.quarantine(classified).collect()}
    valid = {r["line_id"] for r in credit.parse_valid(classified).collect()}
    assert not (set(bad) & valid)
    assert bad == {4: "non-numeric field", 5: "non-numeric field", 6: "expected 25 fields, got 24",
                   7: "empty CUSTID", 8: "unknown SEX code"}


def test_one_pass_ingest_writes_parsed_and_quarantine(spark, lines_df):
    import tempfile

    from pyspark.sql import functions as F
    path = credit.ingest_lines(lines_df, tempfile.mkdtemp(prefix="ingest-"))
    written = spark.read.parquet(path)
    parsed = written.filter(F.col("status") == "valid").select(*credit.PARSED_COLUMNS)
    bad = written.filter(F.col("status") == "bad").select("line_id", "source_file", "value", "reason")
    classified = credit.classify_lines(lines_df)
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, credit.parse_valid(classified).collect()))
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, credit.quarantine(classified).collect()))
    assert written.select("status").distinct().count() == 2
