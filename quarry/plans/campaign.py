"""Bank marketing contacts: numeric encodings, reports, PCA and a forest."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import binary_code, indicator_columns
from quarry.models.evaluation import confusion_counts
from quarry.models.training import fitting_cache
from quarry.operators.split import key_fraction_sql, keyed_split, split_frames
from quarry.sources.tables import read_table

MARITAL_LEVELS = ["single", "married", "divorced"]
EDUCATION_LEVELS = ["primary", "secondary", "tertiary"]
NUMERIC_FEATURES = ["age", "balance", "in_default", "loan", "single", "married", "divorced",
                    "primary", "secondary", "tertiary"]
DUMMY_CATEGORICAL = ["job", "marital", "education", "contact", "housing", "loan"]
DUMMY_CONTINUOUS = ["age", "balance", "duration"]


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "campaign_contacts")


def numeric_contacts(raw: DataFrame) -> DataFrame:
    """Outcome flag, age, balance, default and loan flags and six indicators."""
    return raw.select(
        "contact_id",
        binary_code(F.col("outcome") == "no").alias("outcome"),
        F.col("age").cast("double").alias("age"),
        F.col("balance").cast("double").alias("balance"),
        binary_code(F.col("in_default") == "no").alias("in_default"),
        binary_code(F.col("loan") == "no").alias("loan"),
        *indicator_columns("marital", MARITAL_LEVELS),
        *indicator_columns("education", EDUCATION_LEVELS))


def campaign_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric contact table: flags and marital / education indicators."""
    return numeric_contacts(contacts(spark, base_dir))


def campaign_balance_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: contacts, mean / min / max balance and oldest age."""
    return (contacts(spark, base_dir).groupBy("job")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.avg("balance").alias("avg_balance"),
                 F.min("balance").alias("min_balance"),
                 F.max("balance").alias("max_balance"),
                 F.max("age").alias("max_age")))


def campaign_distinct_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (marital, education) pairs, NULL being a value, with their number.

    The count is a window over the grouped pairs, which are few (bounded by
    the two columns' category counts), never over the contacts themselves.
    """
    pairs = contacts(spark, base_dir).select("marital", "education").distinct()
    return pairs.withColumn("pairs", F.count(F.lit(1)).over(Window.partitionBy()))


def campaign_pca_scores(numeric: DataFrame, k: int = 3) -> DataFrame:
    """Project the ten numeric features on their top-k principal components.

    Spark's PCA computes the covariance matrix with a distributed tree
    aggregate (10 x 10 here) and projects the raw, uncentred vectors.
    """
    assembled = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="x").transform(numeric)
    with fitting_cache(assembled.select("x")) as data:
        model = PCA(k=k, inputCol="x", outputCol="pcs").fit(data)
    pcs = vector_to_array("pcs")
    return model.transform(assembled).select(
        "contact_id", *[pcs[i].alias(f"pc{i + 1}") for i in range(k)])


def campaign_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three principal components of each contact's numeric features."""
    return campaign_pca_scores(numeric_contacts(contacts(spark, base_dir)))


def response_confusion(numeric: DataFrame, seed: int = 7, train_share: float = 0.8) -> DataFrame:
    """Split by contact, fit PCA(3) and a 20-tree forest on train, count confusions."""
    train, test = split_frames(numeric, "contact_id", seed, train_share)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="x"),
        PCA(k=3, inputCol="x", outputCol="features"),
        RandomForestClassifier(labelCol="outcome", featuresCol="features", numTrees=20,
                               maxDepth=5, impurity="gini", seed=seed)])
    with fitting_cache(train) as data:
        model = pipeline.fit(data)
    scored = (model.transform(train).withColumn("split", F.lit("train"))
              .unionByName(model.transform(test).withColumn("split", F.lit("test"))))
    return confusion_counts(scored.select("split", F.col("outcome").alias("label"),
                                          "prediction"), by=("split",))


def campaign_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the PCA + random forest response model on train and test."""
    return response_confusion(numeric_contacts(contacts(spark, base_dir)))


def dummy_encoding(raw: DataFrame) -> DataFrame:
    """One-hot blocks (last level dropped) then continuous columns; indexed label.

    Levels are ordered by falling count, ties alphabetical, so the least
    frequent level of each column is the one without a slot.
    """
    idx_cols = [f"{c}_idx" for c in DUMMY_CATEGORICAL]
    vec_cols = [f"{c}_vec" for c in DUMMY_CATEGORICAL]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=DUMMY_CATEGORICAL, outputCols=idx_cols,
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True),
        StringIndexer(inputCol="outcome", outputCol="label", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=vec_cols + DUMMY_CONTINUOUS, outputCol="features")])
    df = raw.select("contact_id", "outcome", *DUMMY_CATEGORICAL,
                    *[F.col(c).cast("double").alias(c) for c in DUMMY_CONTINUOUS])
    model = pipeline.fit(df)
    return model.transform(df).select("contact_id", "label",
                                      vector_to_array("features").alias("features"))


def campaign_dummy_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot encoded contacts with an indexed outcome label."""
    return dummy_encoding(contacts(spark, base_dir))


def keyed_split_contacts(spark: SparkSession, base_dir: str, seed: int = 2024,
                         train_share: float = 0.8) -> DataFrame:
    """Repeatable 80/20 train/test assignment per contact_id."""
    return keyed_split(contacts(spark, base_dir).select("contact_id"), "contact_id", seed,
                       train_share)


# --------------------------------------------------------- SQL oracles

CAMPAIGN_INDICATORS_SQL = """
SELECT contact_id,
  CASE WHEN outcome = 'no' THEN 0.0 ELSE 1.0 END AS outcome,
  CAST(age AS DOUBLE) AS age, CAST(balance AS DOUBLE) AS balance,
  CASE WHEN in_default = 'no' THEN 0.0 ELSE 1.0 END AS in_default,
  CASE WHEN loan = 'no' THEN 0.0 ELSE 1.0 END AS loan,
  CASE WHEN marital = 'single' THEN 1.0 ELSE 0.0 END AS single,
  CASE WHEN marital = 'married' THEN 1.0 ELSE 0.0 END AS married,
  CASE WHEN marital = 'divorced' THEN 1.0 ELSE 0.0 END AS divorced,
  CASE WHEN education = 'primary' THEN 1.0 ELSE 0.0 END AS "primary",
  CASE WHEN education = 'secondary' THEN 1.0 ELSE 0.0 END AS secondary,
  CASE WHEN education = 'tertiary' THEN 1.0 ELSE 0.0 END AS tertiary
FROM campaign_contacts
"""

CAMPAIGN_BALANCE_BY_JOB_SQL = """
SELECT job, count(*) AS contacts, avg(balance) AS avg_balance, min(balance) AS min_balance,
       max(balance) AS max_balance, max(age) AS max_age
FROM campaign_contacts GROUP BY job
"""

CAMPAIGN_DISTINCT_PROFILES_SQL = """
WITH p AS (SELECT DISTINCT marital, education FROM campaign_contacts)
SELECT marital, education, count(*) OVER () AS pairs FROM p
"""

KEYED_SPLIT_SQL = f"""
SELECT contact_id, CASE WHEN {key_fraction_sql('contact_id', 2024)} < 0.8 THEN 'train' ELSE 'test' END
  AS split FROM campaign_contacts
"""


def _dummy_sql() -> str:
    ranks = []
    blocks = []
    for c in DUMMY_CATEGORICAL:
        ranks.append(f"""r_{c} AS (
  SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS r, count(*) OVER () AS n
  FROM campaign_contacts GROUP BY {c}
)""")
        blocks.append(f"list_transform(range((SELECT max(n) FROM r_{c}) - 1), "
                      f"lambda i: CASE WHEN i = r_{c}.r THEN 1.0 ELSE 0.0 END)")
    ranks.append("""r_outcome AS (
  SELECT outcome AS v, row_number() OVER (ORDER BY count(*) DESC, outcome) - 1 AS r
  FROM campaign_contacts GROUP BY outcome
)""")
    joins = " ".join(f"JOIN r_{c} ON r_{c}.v = t.{c}" for c in DUMMY_CATEGORICAL)
    feats = " || ".join(blocks)
    return (f"WITH {', '.join(ranks)}\n"
            f"SELECT t.contact_id, CAST(r_outcome.r AS DOUBLE) AS label, "
            f"{feats} || [CAST(t.age AS DOUBLE), CAST(t.balance AS DOUBLE), "
            f"CAST(t.duration AS DOUBLE)] AS features\n"
            f"FROM campaign_contacts t {joins} JOIN r_outcome ON r_outcome.v = t.outcome")


CAMPAIGN_DUMMY_ENCODING_SQL = _dummy_sql()
