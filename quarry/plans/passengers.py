"""Ship passenger survival: feature engineering, profiles and a logistic model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import concat_text, strip, decode_codes
from quarry.models.evaluation import accuracy_and_f1
from quarry.models.training import fitting_cache, require_converged
from quarry.operators.profile import null_profile
from quarry.operators.relational import group_count
from quarry.operators.split import split_frames
from quarry.sources.tables import read_table

# A name's title: the first run of ASCII letters directly followed by '.'.
TITLE_PATTERN = r"([A-Za-z]+)\."
# Rare titles folded into the common ones.
TITLE_RECODE = {"Mlle": "Miss", "Mme": "Miss", "Ms": "Miss",
                "Dr": "Mr", "Major": "Mr", "Capt": "Mr", "Sir": "Mr", "Don": "Mr",
                "Lady": "Mrs", "Countess": "Mrs",
                "Jonkheer": "Other", "Col": "Other", "Rev": "Other"}
# Age used for a passenger with unknown age, by recoded title.
AGE_BY_TITLE = {"Miss": 22.0, "Other": 46.0, "Master": 5.0, "Mr": 33.0, "Mrs": 36.0}
DEFAULT_PORT = "S"
SURVIVAL_FEATURES = ["pclass", "age", "sibsp", "parch", "fare", "family_size", "alone",
                     "sex_index", "embarked_index", "title_index"]
OUTPUT = ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare",
          "embarked", "title", "family_size", "alone", "sex_index", "embarked_index",
          "title_index"]


def manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passenger_manifest")


def recoded_title(name: str = "name"):
    """Title from the name ('' when none), rare titles recoded."""
    raw = F.regexp_extract(F.col(name), TITLE_PATTERN, 1)
    return F.coalesce(decode_codes(raw, TITLE_RECODE), raw)


def passenger_features_from(raw: DataFrame) -> DataFrame:
    """Title, imputed age, filled port, family size, alone flag and indexed categories.

    All derived columns come from one projection; the three indexers are fitted
    together (one pass to count the values of the three columns).
    """
    df = raw.withColumn("title", recoded_title())
    family = F.col("sibsp") + F.col("parch")
    df = df.select(
        "passenger_id", "survived", "pclass", "sex",
        F.coalesce(F.col("age"), decode_codes(F.col("title"), AGE_BY_TITLE)).alias("age"),
        "sibsp", "parch", "fare",
        F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)).alias("embarked"),
        "title", family.cast("int").alias("family_size"),
        F.when(family == 0, F.lit(1)).otherwise(F.lit(0)).alias("alone"))
    indexer = StringIndexer(inputCols=["sex", "embarked", "title"],
                            outputCols=["sex_index", "embarked_index", "title_index"],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(df).transform(df).select(*OUTPUT)


def passenger_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engineered survival features per passenger."""
    return passenger_features_from(manifest(spark, base_dir))


def survival_report(feats: DataFrame, seed: int = 11, train_share: float = 0.8) -> DataFrame:
    """Logistic model (no penalty) on train; rows, accuracy and weighted F1 per split."""
    df = feats.filter(F.col("age").isNotNull()).withColumn(
        "label", F.col("survived").cast("double"))
    train, test = split_frames(df, "passenger_id", seed, train_share)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SURVIVAL_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.0, fitIntercept=True, maxIter=1000)])
    with fitting_cache(train) as data:
        model = pipeline.fit(data)
        require_converged(model.stages[-1])
    scored = (model.transform(train).withColumn("split", F.lit("train"))
              .unionByName(model.transform(test).withColumn("split", F.lit("test"))))
    return accuracy_and_f1(scored.select("split", "label", "prediction"), by=("split",))


def passenger_family_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per passenger a family id (surname and family size) and how the relatives fared.

    A passenger's own survival is taken out of the family's, so it never leaks into the row.
    """
    size = (F.col("sibsp") + F.col("parch")).cast("long")
    people = manifest(spark, base_dir).select(
        "passenger_id", "survived", size.alias("size"),
        concat_text(strip(F.substring_index("name", ",", 1)), size).alias("family_id"))
    families = people.filter("size > 0").groupBy("family_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("survived").alias("saved"))
    own = F.when(F.col("size") > 0, F.col("members") - 1).otherwise(0).cast("long")
    saved = F.when(F.col("size") > 0, F.col("saved") - F.col("survived")).otherwise(0).cast("long")
    joined = people.join(families, "family_id", "left").select(
        "passenger_id", "family_id", own.alias("relatives"), saved.alias("relatives_survived"))
    return joined.withColumn("relatives_rate", F.try_divide("relatives_survived", "relatives"))


def passenger_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the survival model on train and test."""
    return survival_report(passenger_features(spark, base_dir))


def passenger_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each passenger column holding NULLs, with its NULL count."""
    return null_profile(manifest(spark, base_dir))


def passenger_title_age_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recoded title: passengers, known ages and mean known age."""
    return (manifest(spark, base_dir).withColumn("title", recoded_title())
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("passengers"), F.count("age").alias("known_ages"),
                 F.avg("age").alias("mean_age")))


def passenger_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per (class, sex, survival); NULL is a group of its own."""
    return group_count(manifest(spark, base_dir), ["pclass", "sex", "survived"], "passengers")


def passenger_survival_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and sex: passengers, survivors and the survival rate (3 decimals).

    The figures the survival features set out to explain; NULL class or sex
    is a group of its own.
    """
    return (manifest(spark, base_dir).groupBy("pclass", "sex")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.sum("survived").cast("long").alias("survivors"))
            .withColumn("survival_rate",
                        F.round(F.col("survivors") / F.col("passengers"), 3)))


# --------------------------------------------------------- SQL oracles

def _recode_sql(expr: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_RECODE.items())
    return f"CASE {expr} {cases} ELSE {expr} END"


_TITLES_CTE = f"""
WITH t AS (
  SELECT *, {_recode_sql("regexp_extract(name, '([A-Za-z]+)\\.', 1)")} AS title
  FROM passenger_manifest
)
"""

PASSENGER_TITLE_AGE_MEANS_SQL = _TITLES_CTE + """
SELECT title, count(*) AS passengers, count(age) AS known_ages, avg(age) AS mean_age
FROM t GROUP BY title
"""

PASSENGER_GROUP_COUNTS_SQL = """
SELECT pclass, sex, survived, count(*) AS passengers FROM passenger_manifest
GROUP BY pclass, sex, survived
"""

_PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp",
                      "parch", "ticket", "fare", "cabin", "embarked"]

PASSENGER_NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM passenger_manifest" for c in _PASSENGER_COLUMNS) + ") WHERE nulls > 0"


def _features_sql() -> str:
    ages = " ".join(f"WHEN '{k}' THEN {v}" for k, v in AGE_BY_TITLE.items())
    idx = []
    for c in ("sex", "embarked", "title"):
        idx.append(f"""i_{c} AS (
  SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS i
  FROM f GROUP BY {c}
)""")
    return _TITLES_CTE + f""", f AS (
  SELECT passenger_id, survived, pclass, sex,
    coalesce(age, CASE title {ages} END) AS age, sibsp, parch, fare,
    coalesce(embarked, 'S') AS embarked, title, CAST(sibsp + parch AS INTEGER) AS family_size,
    CASE WHEN sibsp + parch = 0 THEN 1 ELSE 0 END AS alone
  FROM t
), {', '.join(idx)}
SELECT f.*, i_sex.i AS sex_index, i_embarked.i AS embarked_index, i_title.i AS title_index
FROM f JOIN i_sex ON i_sex.v = f.sex JOIN i_embarked ON i_embarked.v = f.embarked
JOIN i_title ON i_title.v = f.title
"""


PASSENGER_FEATURES_SQL = _features_sql()

PASSENGER_SURVIVAL_RATES_SQL = """
SELECT pclass, sex, count(*) AS passengers, CAST(sum(survived) AS BIGINT) AS survivors,
       round(sum(survived) / count(*), 3) AS survival_rate
FROM passenger_manifest GROUP BY pclass, sex
"""


PASSENGER_FAMILY_FEATURES_SQL = r"""
WITH p AS (
  SELECT passenger_id, survived, sibsp + parch AS size,
         regexp_replace(string_split(name, ',')[1], '^\s+|\s+$', '', 'g') || CAST(sibsp + parch AS VARCHAR) AS family_id
  FROM passenger_manifest
), r AS (
  SELECT p.*, CASE WHEN size > 0 THEN count(*) OVER w - 1 ELSE 0 END AS relatives,
         CASE WHEN size > 0 THEN sum(survived) OVER w - survived ELSE 0 END AS relatives_survived
  FROM p WINDOW w AS (PARTITION BY family_id)
)
SELECT passenger_id, family_id, CAST(relatives AS BIGINT) AS relatives,
       CAST(relatives_survived AS BIGINT) AS relatives_survived,
       CASE WHEN relatives > 0 THEN relatives_survived / relatives END AS relatives_rate
FROM r
"""
