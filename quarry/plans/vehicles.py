"""Vehicle catalogue lines: line-level operations, parsing and segments.

The catalogue arrives as raw CSV lines (``vehicle_lines``) whose header
recurs throughout the file.  Every job here first keeps the data lines
(neither blank nor a header once stripped) and then works on the fields of
the unstripped line, so a job sees exactly what the file holds.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import (field, is_decimal_number, is_whole_number, lenient_int,
                                      replace_literal,
                                      split_fields, strip,
                                      whole_or_null)
from quarry.models.training import fitting_cache, require_settled
from quarry.operators.relational import rounded_mean_by_key
from quarry.operators.sets import bag_set_operations
from quarry.session import work_path
from quarry.sources.files import write_lines
from quarry.sources.tables import read_table

# The catalogue's header line.
HEADER = "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE"
COLUMNS = ["make", "fueltype", "aspire", "doors", "body", "drive", "cylinders", "hp", "rpm",
           "mpg_city", "mpg_hwy", "price"]
DEFAULT_KEYWORDS = ("sedan", "hatchback")


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vehicle_lines")


# A blank line, and the header line, each allowing surrounding white space.
BLANK_LINE = r"^\s*$"
HEADER_LINE = r"^\s*\Q" + HEADER + r"\E\s*$"
# A well-formed data line: 12 fields with whole-number HP, RPM and MPG-HWY (fields 8, 9
# and 11), white space allowed around every field.
_ANY = r"[^,]*"
_WHOLE = r"\s*[0-9]+\s*"
VALID_LINE = "^" + ",".join([_ANY] * 7 + [_WHOLE, _WHOLE, _ANY, _WHOLE, _ANY]) + "$"


def line_kind(value="value"):
    """'blank', 'header' or 'data' for a raw line."""
    v = F.col(value)
    return (F.when(v.rlike(BLANK_LINE), F.lit("blank")).when(v.rlike(HEADER_LINE), F.lit("header"))
            .otherwise(F.lit("data")))


def data_lines(raw: DataFrame) -> DataFrame:
    """Rows whose stripped value is neither empty nor the header; value unchanged.

    Both tests are regular expressions on the raw value, so the filter needs
    no stripped copy of the line.
    """
    v = F.col("value")
    return raw.filter(~v.rlike(BLANK_LINE) & ~v.rlike(HEADER_LINE))


def fields(value="value"):
    return split_fields(value, ",")


# ------------------------------------------------------------ line jobs

def vehicle_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All, header, blank and data lines of the catalogue, in one scan."""
    kind = line_kind()
    return lines(spark, base_dir).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "header").alias("header_lines"),
        F.count_if(kind == "blank").alias("blank_lines"),
        F.count_if(kind == "data").alias("data_lines"))


def lines_containing(raw: DataFrame, token: str) -> DataFrame:
    """Lines holding ``token`` anywhere, case-sensitively."""
    if not token:
        raise ValueError("token must be a non-empty string")
    return raw.filter(F.col("value").contains(token)).select("line_id", "value")


def vehicle_lines_containing(spark: SparkSession, base_dir: str, token: str = "turbo") -> DataFrame:
    """Catalogue lines holding a token (default 'turbo'), header and repeats included."""
    return lines_containing(lines(spark, base_dir), token)


def vehicle_header_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line unchanged; header and blank lines removed."""
    return data_lines(lines(spark, base_dir)).select("line_id", "value")


def shortest_line(df: DataFrame) -> DataFrame:
    """The shortest line; the later line wins a tie.

    A global ``min_by`` keeps one candidate per partition before the final
    merge, so no sort of the whole table is needed.
    """
    length = F.length("value")
    best = F.min_by(F.struct(F.col("line_id"), F.col("value"), length.alias("length")),
                    F.struct(length, -F.col("line_id")))
    return (df.agg(best.alias("s")).filter(F.col("s").isNotNull())
              .select("s.line_id", "s.value", F.col("s.length").cast("int").alias("length")))


def shortest_vehicle_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest data line by character count; ties go to the greatest line_id."""
    return shortest_line(data_lines(lines(spark, base_dir)))


def lenient_field_mean(df: DataFrame, position: int) -> DataFrame:
    """Mean of a field where anything but an all-digit value counts as 0."""
    value = lenient_int(field(fields(), position))
    return df.agg(F.count(F.lit(1)).alias("data_lines"),
                  (F.sum(value) / F.count(F.lit(1))).cast("double").alias("mean_city_mpg"))


def lenient_city_mpg_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean MPG-CITY over data lines, counting non-numeric fields as zero."""
    return lenient_field_mean(data_lines(lines(spark, base_dir)), 10)


def hp_mean_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per make (stripped, lower-cased): lines, HP sum and mean rounded half to even.

    The group-by combines partial sums map-side, so the make holding a large
    share of the lines does not become one hot task.
    """
    parts = fields()
    df = data_lines(lines(spark, base_dir)).select(
        F.lower(strip(field(parts, 1))).alias("make"), field(parts, 8).alias("hp"))
    df = df.select("make", whole_or_null("hp", "long").alias("hp")).filter(F.col("hp").isNotNull())
    return rounded_mean_by_key(df, "make", "hp", value_sum="hp_sum", rows="lines", mean="hp_mean")


def keyword_line_counts(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Lines holding each keyword (case-sensitive); one scan for all keywords."""
    aggs = [F.count_if(F.col("value").contains(k)).alias(f"k{i}") for i, k in enumerate(keywords)]
    pairs = [F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("lines"))
             for i, k in enumerate(keywords)]
    return df.agg(*aggs).select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def vehicle_keyword_counts(spark: SparkSession, base_dir: str,
                           keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Data lines holding each body keyword; a line may count for several."""
    return keyword_line_counts(data_lines(lines(spark, base_dir)), list(keywords))


def vehicle_field_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per data line and field position, empty fields kept."""
    return (data_lines(lines(spark, base_dir))
            .select("line_id", F.posexplode(fields()).alias("pos", "field"))
            .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "field"))


def make_set_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union, set union and intersection of diesel makes and turbo makes."""
    parts = fields()
    df = data_lines(lines(spark, base_dir)).select(
        F.lower(strip(field(parts, 1))).alias("make"),
        (field(parts, 2) == "diesel").alias("in_a"),
        (field(parts, 3) == "turbo").alias("in_b"))
    return bag_set_operations(df, "make", F.coalesce("in_a", F.lit(False)),
                              F.coalesce("in_b", F.lit(False)))


def cleanse_lines(df: DataFrame) -> DataFrame:
    """DOORS to '2' for 'two' and '4' otherwise, DRIVE upper-cased, other fields kept."""
    parts = fields()
    rewritten = F.transform(parts, lambda x, i: F.when(i == 3, F.when(x == "two", F.lit("2"))
                                                       .otherwise(F.lit("4")))
                            .when(i == 5, F.upper(x)).otherwise(x))
    return (df.filter(F.size(parts) >= 6)
              .select("line_id", F.array_join(rewritten, ",").alias("value")))


def vehicle_lines_cleanse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite data lines and save them as a text folder; return the rewritten lines."""
    out_dir = out_dir or work_path(spark, "vehicle_lines_cleanse")
    cleaned = cleanse_lines(data_lines(lines(spark, base_dir)))
    text_dir = os.path.join(out_dir, "lines")
    write_lines(cleaned, text_dir)
    cleaned.write.mode("errorifexists").parquet(os.path.join(out_dir, "table"))
    return spark.read.parquet(os.path.join(out_dir, "table"))


def vehicle_tsv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every catalogue line with tabs for commas as a text folder; return the lines."""
    out_dir = out_dir or work_path(spark, "vehicle_tsv_export")
    table, text = os.path.join(out_dir, "table"), os.path.join(out_dir, "lines")
    converted = lines(spark, base_dir).select(
        "line_id", replace_literal("value", [(",", "\t")]).alias("value"))
    converted.write.mode("errorifexists").parquet(table)
    write_lines(spark.read.parquet(table), text)
    return spark.read.parquet(table)


def vehicle_mpg_by_doors(spark: SparkSession, base_dir: str, max_rpm: float = 5100) -> DataFrame:
    """Mean mileage per number of doors among vehicles whose RPM is below ``max_rpm``.

    Fields are found by the names in the header; text that is no number is left out of a mean.
    """
    at = {name: i for i, name in enumerate(HEADER.split(","), 1)}
    number = lambda name: F.when(is_decimal_number(name), F.col(name).try_cast("double"))
    named = data_lines(lines(spark, base_dir)).select(
        *[strip(field(fields(), at[name])).alias(name) for name in ("DOORS", "RPM", "MPG-CITY", "MPG-HWY")])
    return (named.filter(number("RPM") < max_rpm).groupBy(F.col("DOORS").alias("doors"))
            .agg(F.count(F.lit(1)).alias("vehicles"), F.avg(number("MPG-CITY")).alias("avg_city"),
                 F.avg(number("MPG-HWY")).alias("avg_hwy")))


VEHICLE_TSV_EXPORT_SQL = """
SELECT line_id, replace(value, ',', chr(9)) AS value FROM vehicle_lines
"""

VEHICLE_MPG_BY_DOORS_SQL = r"""
WITH f AS (
  SELECT list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM vehicle_lines
  WHERE regexp_replace(value, '^\s+|\s+$', '', 'g')
        NOT IN ('', 'MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE')
)
SELECT f[4] AS doors, count(*) AS vehicles, avg(TRY_CAST(f[10] AS DOUBLE)) AS avg_city,
       avg(TRY_CAST(f[11] AS DOUBLE)) AS avg_hwy
FROM f WHERE TRY_CAST(f[9] AS DOUBLE) < 5100 GROUP BY 1
"""


# ---------------------------------------------------------------- parse

def parse_catalogue(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of the data lines.

    A valid line has exactly 12 fields (each stripped) with whole-number HP,
    RPM and MPG-HWY; MPG-CITY and PRICE become NULL when not whole numbers.
    """
    data = data_lines(raw)
    valid = F.col("value").rlike(VALID_LINE)
    f = F.col("f")
    typed = data.filter(valid).select(
        "line_id", F.transform(fields(), lambda x: strip(x)).alias("f")).select(
        "line_id", F.lower(field(f, 1)).alias("make"),
        *[field(f, i + 1).alias(COLUMNS[i]) for i in range(1, 7)],
        field(f, 8).try_cast("int").alias("hp"), field(f, 9).try_cast("int").alias("rpm"),
        whole_or_null(field(f, 10)).alias("mpg_city"),
        field(f, 11).try_cast("int").alias("mpg_hwy"),
        whole_or_null(field(f, 12)).alias("price"))
    n = F.size(fields())
    reason = (F.when(n != 12, F.concat(F.lit("expected 12 fields, got "), n.cast("string")))
              .otherwise(F.lit("HP, RPM or MPG-HWY is not a whole number")))
    bad = data.filter(~valid).select("line_id", "value", reason.alias("reason"))
    return typed, bad


def vehicle_catalogue_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse data lines into a typed table, writing it and the quarantine."""
    out_dir = out_dir or work_path(spark, "vehicle_catalogue_ingest")
    typed, bad = parse_catalogue(lines(spark, base_dir))
    typed.write.mode("errorifexists").parquet(os.path.join(out_dir, "catalogue"))
    bad.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "catalogue"))


def vehicle_catalogue_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed catalogue data lines per reason, with the first offending line_id."""
    _, bad = parse_catalogue(lines(spark, base_dir))
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                     F.min("line_id").alias("first_line_id"))


# ------------------------------------------------------------- segments

def segment_vehicles(raw: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """k-means on standardised body, doors, HP and city MPG codes.

    Standardisation statistics are computed in one distributed pass by
    ``StandardScaler`` and travel inside the model, so no join is needed to
    apply them.
    """
    parts = fields()
    df = data_lines(raw).filter(is_whole_number(field(parts, 8))
                                & is_whole_number(field(parts, 10)))
    df = df.select(
        "line_id",
        F.when(field(parts, 5) == "sedan", F.lit(1.0)).otherwise(F.lit(2.0)).alias("body"),
        F.when(field(parts, 4) == "two", F.lit(1.0)).otherwise(F.lit(2.0)).alias("doors"),
        field(parts, 8).cast("double").alias("hp"),
        field(parts, 10).cast("double").alias("mpg"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["body", "doors", "hp", "mpg"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=1000, tol=0.0, predictionCol="cluster")])
    with fitting_cache(df) as data:
        model = pipeline.fit(data)
        require_settled(model.stages[-1])
    scored = model.transform(df)
    z = vector_to_array("features")
    return scored.select("line_id", F.col("cluster").cast("int"),
                         z[0].alias("body_z"), z[1].alias("doors_z"),
                         z[2].alias("hp_z"), z[3].alias("mpg_z"))


def vehicle_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three vehicle segments with standardised coordinates per line."""
    return segment_vehicles(lines(spark, base_dir))


# --------------------------------------------------------- SQL oracles

_DATA_LINES_CTE = r"""
WITH data AS (
  SELECT line_id, value, string_split(value, ',') AS p FROM vehicle_lines
  WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
    AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> 'MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE'
)
"""

VEHICLE_LINE_COUNT_SQL = r"""
WITH k AS (
  SELECT CASE WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
              WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') = 'MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE' THEN 'header'
              ELSE 'data' END AS kind FROM vehicle_lines
)
SELECT count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines
FROM k
"""

VEHICLE_LINES_CONTAINING_SQL = "SELECT line_id, value FROM vehicle_lines WHERE contains(value, 'turbo')"

VEHICLE_HEADER_DROP_SQL = _DATA_LINES_CTE + "SELECT line_id, value FROM data"

SHORTEST_VEHICLE_LINE_SQL = _DATA_LINES_CTE + """
SELECT line_id, value, CAST(length(value) AS INTEGER) AS length FROM data
ORDER BY length(value), line_id DESC LIMIT 1
"""

LENIENT_CITY_MPG_MEAN_SQL = _DATA_LINES_CTE + """
SELECT count(*) AS data_lines,
  sum(CASE WHEN regexp_full_match(coalesce(p[10], ''), '[0-9]+') THEN CAST(p[10] AS BIGINT) ELSE 0 END)
    / count(*) AS mean_city_mpg
FROM data
"""

HP_MEAN_BY_MAKE_SQL = _DATA_LINES_CTE + r"""
SELECT lower(regexp_replace(p[1], '^\s+|\s+$', '', 'g')) AS make, count(*) AS lines,
  CAST(sum(CAST(p[8] AS BIGINT)) AS BIGINT) AS hp_sum,
  round_even(sum(CAST(p[8] AS BIGINT)) / count(*), 0) AS hp_mean
FROM data WHERE regexp_full_match(coalesce(p[8], ''), '[0-9]+') GROUP BY 1
"""

VEHICLE_KEYWORD_COUNTS_SQL = _DATA_LINES_CTE + """
SELECT 'sedan' AS keyword, count(*) FILTER (WHERE contains(value, 'sedan')) AS lines FROM data
UNION ALL
SELECT 'hatchback', count(*) FILTER (WHERE contains(value, 'hatchback')) FROM data
"""

VEHICLE_FIELD_EXPLODE_SQL = _DATA_LINES_CTE + """
SELECT line_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS position, unnest(p) AS field FROM data
"""

MAKE_SET_OPERATIONS_SQL = _DATA_LINES_CTE + r""", m AS (
  SELECT lower(regexp_replace(p[1], '^\s+|\s+$', '', 'g')) AS make,
         coalesce(p[2] = 'diesel', false) AS in_a, coalesce(p[3] = 'turbo', false) AS in_b
  FROM data
), c AS (
  SELECT make, count(*) FILTER (WHERE in_a) AS a, count(*) FILTER (WHERE in_b) AS b FROM m GROUP BY make
)
SELECT 'union_all' AS op, make, CAST(a + b AS BIGINT) AS copies FROM c WHERE a + b > 0
UNION ALL SELECT 'union', make, 1 FROM c WHERE a + b > 0
UNION ALL SELECT 'intersect', make, 1 FROM c WHERE a > 0 AND b > 0
"""

VEHICLE_LINES_CLEANSE_SQL = _DATA_LINES_CTE + """
SELECT line_id, array_to_string(list_transform(p, lambda x, i:
    CASE WHEN i = 4 THEN (CASE WHEN x = 'two' THEN '2' ELSE '4' END)
         WHEN i = 6 THEN upper(x) ELSE x END), ',') AS value
FROM data WHERE len(p) >= 6
"""

VEHICLE_CATALOGUE_INGEST_SQL = _DATA_LINES_CTE + r""", f AS (
  SELECT line_id, list_transform(p, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM data
)
SELECT line_id, lower(f[1]) AS make, f[2] AS fueltype, f[3] AS aspire, f[4] AS doors, f[5] AS body,
  f[6] AS drive, f[7] AS cylinders, TRY_CAST(f[8] AS INTEGER) AS hp, TRY_CAST(f[9] AS INTEGER) AS rpm,
  CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS mpg_city,
  TRY_CAST(f[11] AS INTEGER) AS mpg_hwy,
  CASE WHEN regexp_full_match(f[12], '[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS price
FROM f
WHERE len(f) = 12 AND regexp_full_match(f[8], '[0-9]+') AND regexp_full_match(f[9], '[0-9]+')
  AND regexp_full_match(f[11], '[0-9]+')
"""

VEHICLE_CATALOGUE_QUARANTINE_SUMMARY_SQL = _DATA_LINES_CTE + r""", f AS (
  SELECT line_id, list_transform(p, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM data
), bad AS (
  SELECT line_id, CASE WHEN len(f) <> 12 THEN 'expected 12 fields, got ' || CAST(len(f) AS VARCHAR)
                       ELSE 'HP, RPM or MPG-HWY is not a whole number' END AS reason
  FROM f
  WHERE NOT (len(f) = 12 AND regexp_full_match(f[8], '[0-9]+') AND regexp_full_match(f[9], '[0-9]+')
             AND regexp_full_match(f[11], '[0-9]+'))
)
SELECT reason, count(*) AS lines, min(line_id) AS first_line_id FROM bad GROUP BY reason
"""
