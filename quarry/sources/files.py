"""Text, CSV and JSON Lines sources and the text sink.

Plain reads are single Spark calls (``spark.read.text``, ``.csv``,
``.json``) and need no wrapper; the helpers here add what those calls leave
to the caller: explicit schemas for delimited lines, quoted multi-line CSV
with blanked-out missing text, and writing lines as a text folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), header lines included, with the source file name."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("source_file"))


def numbered_lines(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Every line of text files as a table: ``source_file``, ``line_number`` (from 1) and ``value``.

    Only a line feed ends a line.  Large files are read in pieces by many tasks.  The lines are
    first written to ``out_dir`` with their piece and their order in it; a piece then starts at
    the number that follows the lines of the pieces before it.  ``source_file`` is the file's
    path, or the value of a partition column of that name.
    """
    lines = spark.read.option("lineSep", "\n").option("inferSchema", False).text(path)
    name = "source_file" if "source_file" in lines.columns else "_metadata.file_path"
    (lines.select(F.col(name).cast("string").alias("source_file"), "value", F.col("_metadata.file_path").alias("file"),
                  F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("row"))
     .write.mode("errorifexists").parquet(out_dir))
    stored = spark.read.parquet(out_dir)
    pieces = stored.groupBy("file", "piece").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("file", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return stored.join(starts, ["file", "piece"]).select(
        "source_file", (F.col("row") + F.col("shift") + 1).alias("line_number"), "value")


def read_quoted_csv(spark: SparkSession, path: str, schema: str | None = None,
                    blank_text: Sequence[str] = ()) -> DataFrame:
    """CSV with a header whose quoted fields may span lines; NULL text becomes ''.

    An explicit ``schema`` avoids the extra pass that type inference costs.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"'))
    reader = reader.schema(schema) if schema else reader
    df = reader.csv(path)
    return df.na.fill("", list(blank_text)) if blank_text else df


# Decimal numbers with an optional sign, point and exponent.
_DECIMAL = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def column_types(texts: DataFrame) -> DataFrame:
    """``position``, ``column``, ``type`` and ``missing`` of a table read as text.

    The type is the narrowest of bigint, double and string that holds every value of the
    whole column; missing values (null or empty) do not count.  One pass finds all columns.
    """
    parts = []
    for i, name in enumerate(texts.columns, 1):
        value = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        whole = F.when(value.isNotNull(), value.rlike(r"^[+-]?[0-9]+\z")
                       & value.try_cast("bigint").isNotNull())
        kind = (F.when(F.count(value) == 0, "string").when(F.min(whole), "bigint")
                .when(F.min(value.rlike(_DECIMAL)), "double").otherwise("string"))
        missing = F.count(F.lit(1)) - F.count(value)
        parts.append(F.struct(F.lit(i).alias("position"), F.lit(name).alias("column"),
                              kind.alias("type"), missing.alias("missing")))
    return texts.agg(F.array(*parts).alias("columns")).select(F.inline("columns"))


def typed_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write a CSV export as a Parquet table with the types its content shows.

    Returns the report of ``column_types``.
    """
    texts = read_quoted_csv(spark, path)
    report = column_types(texts).collect()
    texts.select(*[F.when(F.col(f"`{r.column}`") != "", F.col(f"`{r.column}`")).try_cast(r.type)
                   .alias(r.column) for r in report]).write.mode("errorifexists").parquet(out_dir)
    return spark.createDataFrame(report, "position int, column string, type string, missing long")


def parse_delimited(lines: DataFrame, columns: Mapping[str, tuple[int, str]], sep: str = ",",
                    value: str = "value") -> DataFrame:
    """Pick fields of delimited lines by 1-based position and cast them.

    ``columns`` maps an output name to (position, Spark type).  Fields that
    are missing or do not parse become NULL instead of failing the job.
    """
    parts = F.split(F.col(value), _literal(sep), -1)
    return lines.select(*[F.get(parts, pos - 1).try_cast(type_).alias(name)
                          for name, (pos, type_) in columns.items()])


def write_lines(df: DataFrame, path: str, value: str = "value") -> None:
    """Write one string column as a text folder, one line per row, from every task."""
    df.select(F.col(value).cast("string")).write.mode("errorifexists").text(path)


def _literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
