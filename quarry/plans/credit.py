"""Credit card default case study.

Raw export lines (``card_lines``) are validated and parsed, reduced to the
latest valid line per customer, turned into features, and reported on:
default rates by group, correlations, profiles, tree models and segments.

Parsing is a single projection over the split line (no Python per row);
the latest line per customer is a ``max_by`` aggregate that combines
map-side, so a customer with very many lines is not a hot task.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import (decode_codes, field, is_decimal_number, ratio_bucket,
                                       round_to_multiple, row_mean, row_mean_abs, split_fields,
                                       strip)
from quarry.models.training import cached_for_fitting, fitting_cache, require_settled
from quarry.operators.profile import describe_columns, target_correlations
from quarry.operators.relational import latest_per_key, numbered_rows, rate_by_group
from quarry.operators.split import key_fraction, keyed_split_flag
from quarry.operators.udf import map_rows
from quarry.session import work_path
from quarry.sources.tables import read_table

Scorer = Callable[[pd.DataFrame], pd.Series]
NUMERIC_FIELDS = (["limit_bal"] + ["education", "marriage", "age"]
                  + [f"pay_{i}" for i in range(1, 7)]
                  + [f"bill_amt{i}" for i in range(1, 7)]
                  + [f"pay_amt{i}" for i in range(1, 7)] + ["defaulted"])
# Field positions (1-based) of the 25-field export line.
FIELD_POSITIONS = {"custid": 1, "limit_bal": 2, "sex": 3, "education": 4, "marriage": 5,
                   "age": 6, **{f"pay_{i}": 6 + i for i in range(1, 7)},
                   **{f"bill_amt{i}": 12 + i for i in range(1, 7)},
                   **{f"pay_amt{i}": 18 + i for i in range(1, 7)}, "defaulted": 25}
PARSED_COLUMNS = (["line_id", "source_file", "custid", "limit_bal", "sex", "education",
                   "marriage", "age"] + [f"pay_{i}" for i in range(1, 7)]
                  + [f"bill_amt{i}" for i in range(1, 7)]
                  + [f"pay_amt{i}" for i in range(1, 7)] + ["defaulted"])
SEX_CODES = ["M", "F", "1", "2"]

# Code-to-name lookups of the case study.
SEX_NAMES = {1.0: "Male", 2.0: "Female"}
EDUCATION_NAMES = {1.0: "Graduate", 2.0: "University", 3.0: "High School", 4.0: "Others"}
MARRIAGE_NAMES = {1.0: "Single", 2.0: "Married", 3.0: "Others"}

FEATURE_NUMERIC = ["limit_bal", "sex", "education", "marriage", "age", "avg_pay_dur",
                   "avg_bil_amt", "avg_pay_amt", "per_paid", "defaulted"]
MODEL_FEATURES = ["age", "avg_pay_dur", "avg_pay_amt", "avg_bil_amt", "education",
                  "marriage", "limit_bal"]
SEGMENT_FEATURES = ["sex", "education", "marriage", "age"]


# ---------------------------------------------------------------- ingest

# One decimal number field.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# A whole valid export line, surrounding white space allowed: a non-empty CUSTID,
# LIMIT_BAL, a SEX code, then 22 numeric fields (25 fields in all).
VALID_LINE = (r"^\s*[^,\s][^,]*," + _NUM + r",(?:M|F|1|2)," + ",".join([_NUM] * 22) + r"\s*$")


def clean_line(value: str = "value"):
    """The line without a trailing carriage return and surrounding white space."""
    return strip(F.regexp_replace(F.col(value), "\r$", ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every raw line 'header', 'junk', 'blank', 'valid' or 'bad' (column ``status``).

    Validity is one anchored regular expression over the raw line, so the
    filter that consumers put on ``status`` is cheap and needs no split.
    """
    value = F.col("value")
    status = (F.when(value.contains("CUSTID"), F.lit("header"))
              .when(value.contains("aaaaaaaaa"), F.lit("junk"))
              .when(value.rlike(r"^\s*$"), F.lit("blank"))
              .when(value.rlike(VALID_LINE), F.lit("valid"))
              .otherwise(F.lit("bad")))
    return lines.withColumn("status", status)


def bad_line_reason(parts):
    """Why a non-valid line was rejected, from its fields."""
    n = F.size(parts)
    others_numeric = F.lit(True)
    for name, pos in FIELD_POSITIONS.items():
        if name not in ("custid", "sex"):
            others_numeric = others_numeric & is_decimal_number(field(parts, pos))
    return (F.when(n != 25, F.concat(F.lit("expected 25 fields, got "), n.cast("string")))
            .when(field(parts, 1) == "", F.lit("empty CUSTID"))
            .when(~field(parts, 3).isin(*SEX_CODES), F.lit("unknown SEX code"))
            .when(~others_numeric, F.lit("non-numeric field")))


def parse_valid(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: text CUSTID and SEX, doubles elsewhere."""
    valid = (classified.filter(F.col("status") == "valid")
             .select("line_id", "source_file", split_fields(clean_line()).alias("parts")))
    parts = F.col("parts")
    cols = [F.col("line_id"), F.col("source_file"), field(parts, 1).alias("custid")]
    for name in PARSED_COLUMNS[3:]:
        pos = FIELD_POSITIONS[name]
        expr = field(parts, pos) if name == "sex" else field(parts, pos).cast("double")
        cols.append(expr.alias(name))
    return valid.select(*cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad lines with their reason; header, junk and blank lines are neither kept nor bad."""
    bad = (classified.filter(F.col("status") == "bad")
           .select("line_id", "source_file", "value", split_fields(clean_line()).alias("parts")))
    return bad.select("line_id", "source_file", "value", bad_line_reason(F.col("parts")).alias("reason"))


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_valid(classify_lines(read_table(spark, base_dir, "card_lines")))


def ingest_lines(lines: DataFrame, out_dir: str) -> str:
    """Write valid and bad lines in one pass, as one table partitioned by ``status``.

    The ``status=valid`` partition is the parsed table (typed columns) and
    ``status=bad`` the quarantine (raw value and reason); header, junk and
    blank lines are not written.  One scan of the lines feeds both.
    """
    kept = (classify_lines(lines).filter(F.col("status").isin("valid", "bad"))
            .select("line_id", "source_file", "value", "status",
                    split_fields(clean_line()).alias("parts")))
    parts = F.col("parts")
    is_valid = F.col("status") == "valid"
    cols = [F.col("line_id"), F.col("source_file"), F.when(is_valid, field(parts, 1)).alias("custid")]
    for name in PARSED_COLUMNS[3:]:
        pos = FIELD_POSITIONS[name]
        expr = field(parts, pos) if name == "sex" else field(parts, pos).cast("double")
        cols.append(F.when(is_valid, expr).alias(name))
    cols += [F.when(~is_valid, F.col("value")).alias("value"),
             F.when(~is_valid, bad_line_reason(parts)).alias("reason"), F.col("status")]
    path = os.path.join(out_dir, "lines")
    kept.select(*cols).write.mode("errorifexists").partitionBy("status").parquet(path)
    return path


def credit_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse ``card_lines``, writing parsed rows and quarantined lines; return the parsed table."""
    path = ingest_lines(read_table(spark, base_dir, "card_lines"),
                        work_path(spark, "credit_line_ingest"))
    return spark.read.parquet(path).filter(F.col("status") == "valid").select(*PARSED_COLUMNS)


def credit_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad export lines per file and reason, with the first offending line.

    A data-quality report for the people who produce the exports: it shows
    which files carry malformed lines and why, without reading the lines.
    """
    bad = quarantine(classify_lines(read_table(spark, base_dir, "card_lines")))
    return bad.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.min("line_id").alias("first_line_id"))


def account_changes(parsed: DataFrame) -> DataFrame:
    """Every field in which a customer's line differs from their line before it."""
    fields = PARSED_COLUMNS[3:]
    values = parsed.select("custid", "line_id", F.struct(*[
        (_sex_number() if c == "sex" else F.col(c)).alias(c) for c in fields]).alias("new"))
    in_order = Window.partitionBy("custid").orderBy("line_id")
    pairs = values.select("custid", "line_id", F.lag("line_id").over(in_order).alias("previous_line_id"),
                          F.lag("new").over(in_order).alias("old"), "new").filter("old != new")
    compared = F.array(*[F.struct(F.lit(c).alias("field"), F.col("old")[c].alias("old_value"),
                                  F.col("new")[c].alias("new_value")) for c in fields])
    return (pairs.select("custid", "line_id", "previous_line_id", F.inline(compared))
            .filter("old_value != new_value"))


def credit_account_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of the account fields that corrected export lines changed."""
    return account_changes(parsed_lines(spark, base_dir))


# -------------------------------------------------------------- features

def payment_delay(customers: pd.DataFrame) -> pd.Series:
    """Mean months of payment delay, early payments counting as none, rounded half to even."""
    return customers[[f"pay_{i}" for i in range(1, 7)]].clip(lower=0).mean(axis=1, skipna=False).round()


def score_customers(parsed: DataFrame, scorer: Scorer = payment_delay) -> DataFrame:
    """``custid`` and the ``score`` that an analyst's function gives its latest valid line.

    ``scorer`` takes a batch of customers with the columns of the parsed lines and returns one
    number or null for each, in the same order; any other number of results is an error.
    """
    def score(batch: pd.DataFrame) -> pd.DataFrame:
        found = scorer(batch)
        if len(found) != len(batch):
            raise ValueError(f"the scorer returned {len(found)} results for {len(batch)} customers")
        return pd.DataFrame({"custid": batch["custid"].to_numpy(), "score": pd.Series(list(found), dtype="float64")})

    latest = latest_per_key(parsed, ["custid"], ["line_id"], PARSED_COLUMNS)
    return map_rows(latest.select(*PARSED_COLUMNS), score, "custid string, score double")


def credit_custom_score(spark: SparkSession, base_dir: str, scorer: Scorer = payment_delay) -> DataFrame:
    """Every credit customer scored by a function that the caller may replace."""
    return score_customers(parsed_lines(spark, base_dir), scorer)


def _sex_number():
    return (F.when(F.col("sex") == "M", F.lit(1.0)).when(F.col("sex") == "F", F.lit(2.0))
            .otherwise(F.col("sex").cast("double")))


def features_from_parsed(parsed: DataFrame, decode: bool = True) -> DataFrame:
    """Per-customer features from the latest valid line of each CUSTID."""
    bills = [f"bill_amt{i}" for i in range(1, 7)]
    pays = [f"pay_amt{i}" for i in range(1, 7)]
    delays = [f"pay_{i}" for i in range(1, 7)]
    # Derived first: the latest line is then picked among far narrower rows.
    derived = parsed.select(
        "custid", "line_id", "limit_bal", _sex_number().alias("sex"), "education", "marriage",
        round_to_multiple("age", 10).cast("long").alias("age"),
        row_mean_abs(delays).cast("long").alias("avg_pay_dur"),
        row_mean(bills, 3).alias("avg_bil_amt"),
        row_mean(pays, 3).alias("avg_pay_amt"),
        "defaulted")
    feats = latest_per_key(derived, ["custid"], ["line_id"])
    feats = feats.drop("line_id").withColumn("per_paid", ratio_bucket("avg_pay_amt", "avg_bil_amt").cast("long"))
    if not decode:
        return feats
    named = feats.select(
        "*", decode_codes("sex", SEX_NAMES).alias("sex_name"),
        decode_codes("education", EDUCATION_NAMES).alias("ed_str"),
        decode_codes("marriage", MARRIAGE_NAMES).alias("marr_desc"))
    named = named.filter(F.col("sex_name").isNotNull() & F.col("ed_str").isNotNull()
                         & F.col("marr_desc").isNotNull())
    return named.select("custid", "limit_bal", "sex", "education", "marriage", "age",
                        "avg_pay_dur", "avg_bil_amt", "avg_pay_amt", "per_paid", "defaulted",
                        "sex_name", "ed_str", "marr_desc")


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features_from_parsed(parsed_lines(spark, base_dir))


def credit_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-customer credit features with decoded sex, education and marriage names."""
    path = os.path.join(out_dir or work_path(spark, "credit_features"), "features")
    features(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- reports

def default_rate_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, defaults and whole-percent default rate per sex name."""
    return rate_by_group(features(spark, base_dir), ["sex_name"], "defaulted")


# Default rate per marital status and education; {credit} is the feature table.
RATE_BY_MARRIAGE_EDUCATION_SPARK_SQL = """
SELECT marr_desc, ed_str, count(*) AS total, sum(defaulted) AS defaults,
       round(sum(defaulted) * 100.0 / count(*), 0) AS per_default
FROM {credit}
GROUP BY marr_desc, ed_str
ORDER BY marr_desc, ed_str
"""


def default_rate_by_marriage_education(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per marital status and education, sorted by both.

    Written as Spark SQL over the feature table, passed to ``spark.sql`` as a
    DataFrame argument rather than a session-wide view name, so concurrent
    jobs cannot see each other's tables.  The plan is the same as the
    DataFrame form's.
    """
    report = spark.sql(RATE_BY_MARRIAGE_EDUCATION_SPARK_SQL, credit=features(spark, base_dir))
    return report.select("marr_desc", "ed_str", "total", F.col("defaults").cast("double"),
                         F.col("per_default").cast("double"))


def default_rate_by_pay_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per rounded mean payment delay, sorted by delay."""
    return (rate_by_group(features(spark, base_dir), ["avg_pay_dur"], "defaulted")
            .orderBy("avg_pay_dur"))


def credit_target_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with the default flag."""
    return target_correlations(features(spark, base_dir), "defaulted", FEATURE_NUMERIC)


def credit_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric feature."""
    return describe_columns(features(spark, base_dir), FEATURE_NUMERIC)


LIMIT_BAND = 50000


def credit_default_by_limit_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, defaults and whole-percent default rate per 50,000 band of credit limit.

    Shows whether the credit limit granted tracks the default risk.
    """
    feats = features(spark, base_dir).withColumn(
        "band_start", (F.floor(F.col("limit_bal") / LIMIT_BAND) * LIMIT_BAND).cast("long"))
    return rate_by_group(feats, ["band_start"], "defaulted").orderBy("band_start")


# ---------------------------------------------------------------- models

def default_models(feats: DataFrame, seed: int = 2019, folds: int = 5,
                   tree_depths=(4, 5, 6), forest_depths=(3, 4, 5, 6),
                   forest_min_rows=(3, 5, 7, 9), parallelism: int | None = None) -> DataFrame:
    """Tuned tree, tuned forest and boosted trees predicting default.

    Customers are split 80/20 by a hash of seed and CUSTID, and train rows
    are assigned to folds by the same kind of hash, so the result does not
    depend on partitioning.  Each grid is cross-validated on train only
    (weighted F1), the winner is refit on all of train, and test accuracy
    is reported.  Grid points are fitted ``parallelism`` at a time (default:
    the cluster's default parallelism); each fit is itself a distributed job.
    """
    spark = feats.sparkSession
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    data = (feats.select("custid", F.col("defaulted").alias("label"), *MODEL_FEATURES)
            .withColumn("is_train", keyed_split_flag("custid", seed, 0.8))
            .withColumn("fold", F.floor(key_fraction("custid", seed + 1) * folds).cast("int")))
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    data = assembler.transform(data).select("label", "features", "is_train", "fold")
    train = cached_for_fitting(data.filter("is_train").select("label", "features", "fold"))
    test = cached_for_fitting(data.filter(~F.col("is_train")).select("label", "features"))
    f1 = MulticlassClassificationEvaluator(metricName="f1")
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy")
    tree = DecisionTreeClassifier(seed=seed)
    tree_grid = ParamGridBuilder().addGrid(tree.maxDepth, list(tree_depths)).build()
    forest = RandomForestClassifier(seed=seed)
    forest_grid = (ParamGridBuilder().addGrid(forest.maxDepth, list(forest_depths))
                   .addGrid(forest.minInstancesPerNode, list(forest_min_rows)).build())

    def tuned(est, grid):
        cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=f1,
                            numFolds=folds, foldCol="fold", parallelism=parallelism)
        return cv.fit(train).bestModel

    try:
        # Cross-validation already fits ``parallelism`` grid points at once, which
        # keeps the cluster busy, so the three searches run one after another.
        results = [("decision_tree", tuned(tree, tree_grid)),
                   ("random_forest", tuned(forest, forest_grid)),
                   ("boosted_trees", GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1,
                                                   seed=seed).fit(train))]
        test_rows = test.count()
        rows = []
        for name, model in results:
            acc = accuracy.evaluate(model.transform(test)) if test_rows else None
            rows.append((name, int(model.getOrDefault("maxDepth")),
                         int(model.getOrDefault("minInstancesPerNode")), test_rows,
                         float(acc) if acc is not None else None))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(
        rows, "model string, max_depth int, min_rows int, test_rows bigint, test_accuracy double")


def credit_default_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy of a tuned tree, a tuned forest and boosted trees."""
    return default_models(features(spark, base_dir))


def default_scores(feats: DataFrame, folds: int = 5, seed: int = 2019) -> DataFrame:
    """Each customer's probability of default from a model fitted without their fold.

    Folds depend on seed and CUSTID alone.  ``risk_decile`` cuts the customers into ten equal
    groups by probability, 10 being the riskiest.  Where the other folds are empty, nothing is
    known and the probability is 0.5.
    """
    spark = feats.sparkSession
    fold = (F.floor(key_fraction("custid", seed) * folds) + 1).cast("int")
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    data = assembler.transform(feats.withColumn("fold", fold)).select("custid", "fold", "defaulted", "features")
    trees = GBTClassifier(labelCol="defaulted", maxIter=20, maxDepth=5, stepSize=0.1, seed=seed)
    with fitting_cache(data) as cached:
        sizes = {r["fold"]: r["count"] for r in cached.groupBy("fold").count().collect()}
        models = {k: trees.fit(cached.filter(F.col("fold") != k)) for k in sizes if len(sizes) > 1}
    scored = [(models[k].transform(part).withColumn("probability", vector_to_array("probability")[1])
               if k in models else part.withColumn("probability", F.lit(0.5)))
              .select("custid", "fold", "defaulted", "probability")
              for k in range(1, folds + 1) for part in [data.filter(F.col("fold") == k)]]
    ranked = numbered_rows(reduce(DataFrame.union, scored), ["probability", "custid"],
                           work_path(spark, "credit_default_scores"))
    small, larger = divmod(sum(sizes.values()), 10)  # the first groups hold one more
    place, wide = F.col("position"), larger * (small + 1)
    decile = F.when(place < wide, F.floor(place / (small + 1))).otherwise(
        larger + F.floor((place - wide) / max(small, 1)))
    return ranked.select("custid", "fold", "defaulted", "probability",
                         (decile + 1).cast("int").alias("risk_decile"))


def credit_default_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default risk and risk decile of every customer, by models that never saw them."""
    return default_scores(features(spark, base_dir))


def segments(feats: DataFrame, k: int = 4, seed: int = 2019) -> DataFrame:
    """k-means segments on standardised sex, education, marriage and age.

    Standardisation uses the mean and sample standard deviation over all
    rows; CUSTID is carried as a key and never used as a feature.
    """
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=1000, tol=0.0, featuresCol="features",
                    predictionCol="cluster")
    with fitting_cache(feats.select("custid", *SEGMENT_FEATURES)) as data:
        model = Pipeline(stages=[assembler, scaler, kmeans]).fit(data)
        require_settled(model.stages[-1])
    return model.transform(feats).select("custid", F.col("cluster").cast("int"))


def credit_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four customer segments by standardised sex, education, marriage and age."""
    return segments(features(spark, base_dir))


# --------------------------------------------------------- SQL oracles

# DuckDB SQL over the ``card_lines`` view: valid lines parsed into fields.
CREDIT_VALID_LINES_SQL = r"""
WITH cleaned AS (
  SELECT line_id, source_file, value,
         regexp_replace(regexp_replace(value, '\r$', ''), '^\s+|\s+$', '', 'g') AS clean
  FROM card_lines
), split AS (
  SELECT *, string_split(clean, ',') AS p FROM cleaned
  WHERE NOT contains(clean, 'CUSTID') AND NOT contains(clean, 'aaaaaaaaa') AND clean <> ''
), valid AS (
  SELECT * FROM split
  WHERE len(p) = 25 AND p[1] <> '' AND p[3] IN ('M', 'F', '1', '2')
    AND list_bool_and(list_transform(list_concat([p[2]], p[4:25]),
          lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
)
"""

CREDIT_LINE_INGEST_SQL = CREDIT_VALID_LINES_SQL + """
SELECT line_id, source_file, p[1] AS custid, CAST(p[2] AS DOUBLE) AS limit_bal, p[3] AS sex,
  CAST(p[4] AS DOUBLE) AS education, CAST(p[5] AS DOUBLE) AS marriage, CAST(p[6] AS DOUBLE) AS age,
  CAST(p[7] AS DOUBLE) AS pay_1, CAST(p[8] AS DOUBLE) AS pay_2, CAST(p[9] AS DOUBLE) AS pay_3,
  CAST(p[10] AS DOUBLE) AS pay_4, CAST(p[11] AS DOUBLE) AS pay_5, CAST(p[12] AS DOUBLE) AS pay_6,
  CAST(p[13] AS DOUBLE) AS bill_amt1, CAST(p[14] AS DOUBLE) AS bill_amt2,
  CAST(p[15] AS DOUBLE) AS bill_amt3, CAST(p[16] AS DOUBLE) AS bill_amt4,
  CAST(p[17] AS DOUBLE) AS bill_amt5, CAST(p[18] AS DOUBLE) AS bill_amt6,
  CAST(p[19] AS DOUBLE) AS pay_amt1, CAST(p[20] AS DOUBLE) AS pay_amt2,
  CAST(p[21] AS DOUBLE) AS pay_amt3, CAST(p[22] AS DOUBLE) AS pay_amt4,
  CAST(p[23] AS DOUBLE) AS pay_amt5, CAST(p[24] AS DOUBLE) AS pay_amt6,
  CAST(p[25] AS DOUBLE) AS defaulted
FROM valid
"""

# Per-customer features (the ``features`` CTE) on top of the valid lines.
CREDIT_FEATURES_CTE_SQL = CREDIT_VALID_LINES_SQL + r""", latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY line_id DESC) = 1
), nums AS (
  SELECT p[1] AS custid, CAST(p[2] AS DOUBLE) AS limit_bal,
    CASE p[3] WHEN 'M' THEN 1.0 WHEN 'F' THEN 2.0 ELSE CAST(p[3] AS DOUBLE) END AS sex,
    CAST(p[4] AS DOUBLE) AS education, CAST(p[5] AS DOUBLE) AS marriage,
    CAST(round_even(CAST(p[6] AS DOUBLE) / 10, 0) * 10 AS BIGINT) AS age,
    CAST(round_even((abs(CAST(p[7] AS DOUBLE)) + abs(CAST(p[8] AS DOUBLE)) + abs(CAST(p[9] AS DOUBLE))
      + abs(CAST(p[10] AS DOUBLE)) + abs(CAST(p[11] AS DOUBLE)) + abs(CAST(p[12] AS DOUBLE))) / 6, 0) AS BIGINT) AS avg_pay_dur,
    round_even((CAST(p[13] AS DOUBLE) + CAST(p[14] AS DOUBLE) + CAST(p[15] AS DOUBLE)
      + CAST(p[16] AS DOUBLE) + CAST(p[17] AS DOUBLE) + CAST(p[18] AS DOUBLE)) / 6, 3) AS avg_bil_amt,
    round_even((CAST(p[19] AS DOUBLE) + CAST(p[20] AS DOUBLE) + CAST(p[21] AS DOUBLE)
      + CAST(p[22] AS DOUBLE) + CAST(p[23] AS DOUBLE) + CAST(p[24] AS DOUBLE)) / 6, 3) AS avg_pay_amt,
    CAST(p[25] AS DOUBLE) AS defaulted
  FROM latest
), features AS (
  SELECT custid, limit_bal, sex, education, marriage, age, avg_pay_dur, avg_bil_amt, avg_pay_amt,
    CAST(CASE WHEN avg_bil_amt = -1 THEN NULL
         ELSE round_even(avg_pay_amt / (avg_bil_amt + 1) * 100 / 25, 0) * 25 END AS BIGINT) AS per_paid,
    defaulted,
    CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex_name,
    CASE education WHEN 1 THEN 'Graduate' WHEN 2 THEN 'University' WHEN 3 THEN 'High School'
      WHEN 4 THEN 'Others' END AS ed_str,
    CASE marriage WHEN 1 THEN 'Single' WHEN 2 THEN 'Married' WHEN 3 THEN 'Others' END AS marr_desc
  FROM nums
), named AS (
  SELECT * FROM features WHERE sex_name IS NOT NULL AND ed_str IS NOT NULL AND marr_desc IS NOT NULL
)
"""

CREDIT_FEATURES_SQL = CREDIT_FEATURES_CTE_SQL + "SELECT * FROM named"

DEFAULT_RATE_BY_SEX_SQL = CREDIT_FEATURES_CTE_SQL + """
SELECT sex_name, count(*) AS total, sum(defaulted) AS defaults,
       round(sum(defaulted) * 100.0 / count(*), 0) AS per_default
FROM named GROUP BY sex_name
"""

DEFAULT_RATE_BY_MARRIAGE_EDUCATION_SQL = CREDIT_FEATURES_CTE_SQL + """
SELECT marr_desc, ed_str, count(*) AS total, sum(defaulted) AS defaults,
       round(sum(defaulted) * 100.0 / count(*), 0) AS per_default
FROM named GROUP BY marr_desc, ed_str ORDER BY marr_desc, ed_str
"""

DEFAULT_RATE_BY_PAY_DELAY_SQL = CREDIT_FEATURES_CTE_SQL + """
SELECT avg_pay_dur, count(*) AS total, sum(defaulted) AS defaults,
       round(sum(defaulted) * 100.0 / count(*), 0) AS per_default
FROM named GROUP BY avg_pay_dur ORDER BY avg_pay_dur
"""


def _unpivot_sql(cols, select_fn, names) -> str:
    parts = [f"SELECT '{c}' AS \"column\", {select_fn(c)} FROM named" for c in cols]
    return " UNION ALL ".join(parts)


def _corr_sql(c: str, target: str) -> str:
    return (f"CASE WHEN var_samp(CASE WHEN {target} IS NOT NULL THEN {c} END) > 0 "
            f"AND var_samp(CASE WHEN {c} IS NOT NULL THEN {target} END) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr({c}, {target}))) END AS correlation")


def _describe_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (f"count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, max({x}) AS max")


CREDIT_TARGET_CORRELATIONS_SQL = CREDIT_FEATURES_CTE_SQL + _unpivot_sql(
    FEATURE_NUMERIC, lambda c: _corr_sql(c, "defaulted"), None)

CREDIT_DESCRIBE_SQL = CREDIT_FEATURES_CTE_SQL + _unpivot_sql(FEATURE_NUMERIC, _describe_sql, None)

CREDIT_QUARANTINE_SUMMARY_SQL = r"""
WITH cleaned AS (
  SELECT line_id, source_file,
         regexp_replace(regexp_replace(value, '\r$', ''), '^\s+|\s+$', '', 'g') AS clean
  FROM card_lines
), split AS (
  SELECT *, string_split(clean, ',') AS p FROM cleaned
  WHERE NOT contains(clean, 'CUSTID') AND NOT contains(clean, 'aaaaaaaaa') AND clean <> ''
), tagged AS (
  SELECT line_id, source_file,
    CASE WHEN len(p) <> 25 THEN 'expected 25 fields, got ' || CAST(len(p) AS VARCHAR)
         WHEN p[1] = '' THEN 'empty CUSTID'
         WHEN p[3] NOT IN ('M', 'F', '1', '2') THEN 'unknown SEX code'
         WHEN NOT list_bool_and(list_transform(list_concat([p[2]], p[4:25]),
                lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
           THEN 'non-numeric field' END AS reason
  FROM split
)
SELECT source_file, reason, count(*) AS lines, min(line_id) AS first_line_id
FROM tagged WHERE reason IS NOT NULL GROUP BY source_file, reason
"""

CREDIT_DEFAULT_BY_LIMIT_BAND_SQL = CREDIT_FEATURES_CTE_SQL + """
SELECT CAST(floor(limit_bal / 50000) * 50000 AS BIGINT) AS band_start, count(*) AS total,
       sum(defaulted) AS defaults, round(sum(defaulted) * 100.0 / count(*), 0) AS per_default
FROM named GROUP BY 1 ORDER BY 1
"""

CREDIT_ACCOUNT_CHANGES_SQL = f"""
WITH parsed AS ({CREDIT_LINE_INGEST_SQL}), fields AS (
  UNPIVOT (SELECT * EXCLUDE (source_file) REPLACE (
             CAST(CASE sex WHEN 'M' THEN '1' WHEN 'F' THEN '2' ELSE sex END AS DOUBLE) AS sex) FROM parsed)
  ON COLUMNS(* EXCLUDE (custid, line_id)) INTO NAME field VALUE new_value
), compared AS (
  SELECT custid, line_id, lag(line_id) OVER w AS previous_line_id, field,
         lag(new_value) OVER w AS old_value, new_value
  FROM fields WINDOW w AS (PARTITION BY custid, field ORDER BY line_id)
)
SELECT * FROM compared WHERE old_value <> new_value
"""
