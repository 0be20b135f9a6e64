"""Fuel economy records: typed ingest, profiles and least-squares fits."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import impute_sentinel
from quarry.models.training import fitting_cache
from quarry.operators.profile import describe_columns, target_correlations
from quarry.operators.split import split_frames
from quarry.session import work_path
from quarry.sources.tables import read_table

NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
           "model_year", "origin"]
COLUMNS = ["car_id", "car_name"] + NUMERIC
REGRESSION_FEATURES = ["acceleration", "displacement", "weight"]
INDEXED_FEATURES = ["cylinders", "displacement", "horsepower", "weight", "acceleration",
                    "model_year", "origin"]
# Horsepower is recorded as '?' when unknown; the case study imputes 80.
HORSEPOWER_SENTINEL = "?"
HORSEPOWER_DEFAULT = 80.0


def clean_records(raw: DataFrame) -> DataFrame:
    """One row per car_id with horsepower as a number ('?' imputed).

    Rows sharing a car_id are exact copies, so ``distinct`` keeps one; it is
    a hash aggregate that drops copies map-side before shuffling.
    """
    return (raw.select(*COLUMNS).distinct()
               .withColumn("horsepower", impute_sentinel("horsepower", HORSEPOWER_SENTINEL,
                                                         HORSEPOWER_DEFAULT))
               .select(*COLUMNS))


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_records(read_table(spark, base_dir, "mileage_records"))


def mileage_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed, deduplicated records and return them."""
    out_dir = out_dir or work_path(spark, "mileage_ingest")
    path = os.path.join(out_dir, "records")
    records(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def mileage_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column."""
    return describe_columns(records(spark, base_dir), NUMERIC)


def mileage_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each numeric column with mpg."""
    return target_correlations(records(spark, base_dir), "mpg", NUMERIC)


def ols(train: DataFrame, features_col: str = "features", label: str = "label"):
    """Ordinary least squares with intercept and no penalty (normal equations)."""
    return LinearRegression(featuresCol=features_col, labelCol=label, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=False,
                            solver="normal").fit(train)


def r2(model, df: DataFrame, label: str = "label") -> float | None:
    if df.isEmpty():
        return None
    return RegressionEvaluator(labelCol=label, metricName="r2").evaluate(model.transform(df))


def regression_report(recs: DataFrame, seed: int = 42, train_share: float = 0.9) -> DataFrame:
    """Coefficients, intercept and R-squared on train and test rows."""
    spark = recs.sparkSession
    df = recs.dropna(subset=["mpg"] + REGRESSION_FEATURES)
    df = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="features").transform(df)
    df = df.select(F.col("mpg").alias("label"), "features", "car_id")
    train, test = split_frames(df, "car_id", seed, train_share)
    with fitting_cache(train) as data:
        model = ols(data)
        rows = [(name, float(v)) for name, v in zip(REGRESSION_FEATURES, model.coefficients)]
        rows += [("intercept", float(model.intercept)),
                 ("r2_train", r2(model, data)), ("r2_test", r2(model, test))]
    return spark.createDataFrame(rows, "term string, value double")


def fuel_economy_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit of mpg on acceleration, displacement and weight."""
    return regression_report(records(spark, base_dir))


def indexed_regression_report(recs: DataFrame, seed: int = 42, train_share: float = 0.6,
                              max_categories: int = 4) -> DataFrame:
    """OLS of mpg on all numeric columns, low-cardinality ones as category indices.

    ``VectorIndexer`` is fitted on train only: a slot with at most
    ``max_categories`` distinct values is replaced by its category index
    (0 keeps index 0, other values ascending).  Standard errors, t-values and
    two-sided p-values come from the normal-equation solution.
    """
    spark = recs.sparkSession
    df = recs.dropna(subset=["mpg"] + INDEXED_FEATURES)
    df = VectorAssembler(inputCols=INDEXED_FEATURES, outputCol="raw").transform(df)
    df = df.select(F.col("mpg").alias("label"), "raw", "car_id")
    train, test = split_frames(df, "car_id", seed, train_share)
    with fitting_cache(train) as data:
        indexer = VectorIndexer(inputCol="raw", outputCol="features",
                                maxCategories=max_categories, handleInvalid="keep").fit(data)
        model = ols(indexer.transform(data))
        summary = model.summary
        r2_test = r2(model, indexer.transform(test))
        terms = INDEXED_FEATURES + ["intercept"]
        coefs = list(model.coefficients) + [model.intercept]
        rows = [(t, float(c), float(se), float(tv), float(p), r2_test)
                for t, c, se, tv, p in zip(terms, coefs, summary.coefficientStandardErrors,
                                           summary.tValues, summary.pValues)]
    return spark.createDataFrame(
        rows, "term string, coefficient double, std_error double, t_value double, "
              "p_value double, r2_test double")


def indexed_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression with category-indexed low-cardinality columns and its summary."""
    return indexed_regression_report(records(spark, base_dir))


# --------------------------------------------------------- SQL oracles

MILEAGE_RECORDS_CTE_SQL = r"""
WITH recs AS (
  SELECT car_id, any_value(car_name) AS car_name, any_value(mpg) AS mpg,
    any_value(cylinders) AS cylinders, any_value(displacement) AS displacement,
    any_value(CASE WHEN regexp_replace(horsepower, '^\s+|\s+$', '', 'g') = '?' THEN 80.0
         WHEN regexp_full_match(regexp_replace(horsepower, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(regexp_replace(horsepower, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS horsepower,
    any_value(weight) AS weight, any_value(acceleration) AS acceleration,
    any_value(model_year) AS model_year, any_value(origin) AS origin
  FROM mileage_records GROUP BY car_id
), named AS (SELECT * FROM recs)
"""

MILEAGE_INGEST_SQL = MILEAGE_RECORDS_CTE_SQL + "SELECT * FROM recs"


def _union(cols, expr):
    return " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {expr(c)} FROM named" for c in cols)


MILEAGE_DESCRIBE_SQL = MILEAGE_RECORDS_CTE_SQL + _union(
    NUMERIC, lambda c: (f"count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
                        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
                        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max"))

MILEAGE_CORRELATIONS_SQL = MILEAGE_RECORDS_CTE_SQL + _union(
    NUMERIC, lambda c: (f"CASE WHEN var_samp(CASE WHEN mpg IS NOT NULL THEN {c} END) > 0 "
                        f"AND var_samp(CASE WHEN {c} IS NOT NULL THEN mpg END) > 0 "
                        f"THEN greatest(-1.0, least(1.0, corr({c}, mpg))) END AS correlation"))
