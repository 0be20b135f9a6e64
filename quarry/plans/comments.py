"""Discussion comments: ingest, TF-IDF term weights and per-label toxicity scores."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.models.training import cached_for_fitting, require_converged
from quarry.operators.relational import join_per_key
from quarry.operators.split import key_fraction
from quarry.session import work_path
from quarry.sources.files import read_quoted_csv
from quarry.sources.tables import read_table

LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
HASH_BUCKETS = 262144
LABEL_PENALTY = 0.001
# A term is common if at least one in this many train comments has it.  However many comments
# there are, the common terms are at most this many times the terms of an average comment.
COMMON_SHARE = 1000
# Tasks that count terms, for each that reads comments.
COUNTING_TASKS = 4
# With more buckets in use, picking them from every comment costs more than it saves.
FEW_BUCKETS = HASH_BUCKETS // 8
# More than the fits need; reaching them is an error.
FIT_ITERATIONS = 1000


def classify_comments(raw: DataFrame) -> DataFrame:
    """Blank out missing text and tag each row 'train', 'test' or 'bad'.

    Train rows carry all six labels, test rows none; anything else is bad.
    """
    labelled = sum((F.col(c).isNotNull().cast("int") for c in LABELS[1:]),
                   F.col(LABELS[0]).isNotNull().cast("int"))
    kind = (F.when(labelled == len(LABELS), F.lit("train"))
            .when(labelled == 0, F.lit("test")).otherwise(F.lit("bad")))
    return raw.select("comment_id", F.coalesce(F.col("comment_text"), F.lit("")).alias("comment_text"),
                      kind.alias("set"), *LABELS)


def ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test comments (bad rows left out)."""
    return classify_comments(read_table(spark, base_dir, "forum_comments")).filter(
        F.col("set") != "bad")


def comment_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write train, test and quarantine tables; return train and test rows."""
    out_dir = out_dir or work_path(spark, "comment_ingest")
    df = classify_comments(read_table(spark, base_dir, "forum_comments"))
    df.write.mode("errorifexists").partitionBy("set").parquet(os.path.join(out_dir, "comments"))
    back = spark.read.parquet(os.path.join(out_dir, "comments"))
    return back.filter(F.col("set").isin("train", "test")).select(
        "comment_id", "comment_text", "set", *LABELS)


def exported_comments(spark: SparkSession, path: str) -> DataFrame:
    """Comments of a CSV export whose quoted texts may span lines, by header name.

    Every text is kept character for character; a missing one becomes ''.
    """
    rows = read_quoted_csv(spark, path, blank_text=["comment_text"])
    return rows.select("comment_id", "comment_text", *[F.col(c).try_cast("int").alias(c) for c in LABELS])


def term_weights(comments: DataFrame) -> DataFrame:
    """TF-IDF weight of every (comment, term); document frequencies from train only.

    Texts are dealt by comment, and the terms counted afterwards, as a text is much smaller
    than a row for each of its terms.  Train document frequencies of common terms are
    broadcast; those of the others meet the counts in a join on the term.  N, the number of
    train comments, is a single scalar.
    """
    texts = comments.select("comment_id", "set", "comment_text")
    # Counting holds the terms of a task, so a task gets a part of the texts that one reads.
    parts = COUNTING_TASKS * max(1, texts.rdd.getNumPartitions())
    # explode_outer + NULL filter: a plain explode makes Catalyst add a size() > 0 filter
    # that evaluates the array expression a second and third time.
    terms = (texts.repartition(parts, "comment_id")
             .select("comment_id", "set", F.explode_outer(whitespace_tokens("comment_text")).alias("term"))
             .filter(F.col("term").isNotNull()))
    counts = terms.groupBy("comment_id", "set", "term").agg(F.count(F.lit(1)).alias("count"))
    # Counted over all comments, so that both uses of the counts share one shuffle.
    doc_freq = counts.groupBy("term").agg(F.count_if(F.col("set") == "train").alias("df"))
    n_train = comments.filter(F.col("set") == "train").count()
    known, is_common = doc_freq.filter("df > 0"), F.col("df") * COMMON_SHARE >= n_train
    common, rare = known.filter(is_common), known.filter(~is_common)
    counts = counts.select("comment_id", "term", "count")
    of_common = counts.join(F.broadcast(common), "term")
    of_rare = join_per_key(counts.join(F.broadcast(common.select("term")), "term", "left_anti"), rare, "term", "left")
    idf = F.log(F.lit(float(n_train + 1)) / (F.coalesce(F.col("df"), F.lit(0)) + F.lit(1.0)))
    return of_common.unionByName(of_rare).select("comment_id", "term", "count", (F.col("count") * idf).alias("weight"))


def comment_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every comment."""
    return term_weights(ingested(spark, base_dir))


def _in_use(weights: DataFrame):
    """A function that leaves only those buckets in ``features`` whose weight differs between comments.

    The others have no part in any model.  Every step of a fit sends the driver a number per
    bucket, so a small vocabulary needs much less than all of them.
    """
    selector = VarianceThresholdSelector(featuresCol="weights", outputCol="features").fit(weights)
    if 0 < len(selector.selectedFeatures) <= FEW_BUCKETS:
        return selector.transform
    return lambda df: df.withColumnRenamed("weights", "features")


def label_scores(comments: DataFrame, labels=LABELS, reg: float = LABEL_PENALTY) -> DataFrame:
    """One L2 logistic model per label over hashed TF-IDF fitted on train; score test rows.

    The TF-IDF features of train are computed once and cached; the six
    independent fits are submitted together from a thread pool so their
    Spark jobs share the cluster instead of running one after another.
    Test rows go through one chain of six model transforms, each adding its
    own probability column, so no join is needed.
    """
    featurizer = Pipeline(stages=[
        RegexTokenizer(inputCol="comment_text", outputCol="words", pattern=r"\s", gaps=True,
                       minTokenLength=1, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_BUCKETS),
        IDF(inputCol="tf", outputCol="weights")])
    train_raw = comments.filter(F.col("set") == "train")
    test_raw = comments.filter(F.col("set") == "test")
    tfidf = featurizer.fit(train_raw)
    in_use = _in_use(tfidf.transform(train_raw))
    train = cached_for_fitting(in_use(tfidf.transform(train_raw))
                               .select("features", *[F.col(c).cast("double").alias(c) for c in labels]))

    def fit(label: str):
        lr = LogisticRegression(labelCol=label, regParam=reg, elasticNetParam=0.0,
                                probabilityCol=f"{label}_prob", rawPredictionCol=f"{label}_raw",
                                predictionCol=f"{label}_pred", maxIter=FIT_ITERATIONS)
        model = lr.fit(train)
        require_converged(model)
        return model

    try:
        with ThreadPoolExecutor(max_workers=len(labels)) as pool:
            models = list(pool.map(fit, labels))
    finally:
        train.unpersist()
    scored = in_use(tfidf.transform(test_raw)).select("comment_id", "features")
    for model in models:
        scored = model.transform(scored)
    return scored.select("comment_id", *[vector_to_array(F.col(f"{label}_prob"))[1].alias(label)
                                         for label in labels])


def comment_label_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the probability of each of the six labels for every unlabelled comment."""
    path = os.path.join(out_dir or work_path(spark, "comment_label_scores"), "scores")
    label_scores(ingested(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def label_quality(comments: DataFrame, folds: int = 5, seed: int = 11) -> DataFrame:
    """Per label: train comments, those with value 1, and the AUC of held-out probabilities.

    Each comment is scored by term weights and models learned from the other folds.  The AUC
    is exact, equal probabilities counting half, and null where a label has a single value.
    """
    spark = comments.sparkSession
    train = comments.filter("set = 'train'").withColumn(
        "fold", F.floor(key_fraction("comment_id", seed) * folds).cast("int"))
    path = work_path(spark, "comment_label_quality")
    filled = [r["fold"] for r in train.select("fold").distinct().collect()]
    for k in filled if len(filled) > 1 else []:
        side = F.when(F.col("fold") == k, F.lit("test")).otherwise(F.lit("train"))
        label_scores(train.withColumn("set", side)).write.parquet(f"{path}/fold={k}")
    counts = train.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in LABELS]).first()
    mixed = [c for c in LABELS if 0 < (counts[c] or 0) < counts["n"]] if len(filled) > 1 else []
    areas = {}
    if mixed:
        scores = spark.read.parquet(path).select("comment_id", *[F.col(c).alias(f"{c}_score") for c in mixed])
        judged = scores.join(train.select("comment_id", *[F.col(c).cast("double") for c in mixed]), "comment_id")
        areas = {c: BinaryClassificationEvaluator(rawPredictionCol=f"{c}_score", labelCol=c, numBins=0)
                 .evaluate(judged) for c in mixed}
    return spark.createDataFrame([(c, counts["n"], counts[c] or 0, areas.get(c)) for c in LABELS],
                                 "label string, comments bigint, positives bigint, auc double")


def comment_label_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each comment label is predicted for comments the models have not seen."""
    return label_quality(ingested(spark, base_dir))


# --------------------------------------------------------- SQL oracles

_CLASSIFIED_CTE = """
WITH c AS (
  SELECT comment_id, coalesce(comment_text, '') AS comment_text,
    CASE WHEN toxic IS NOT NULL AND severe_toxic IS NOT NULL AND obscene IS NOT NULL
              AND threat IS NOT NULL AND insult IS NOT NULL AND identity_hate IS NOT NULL THEN 'train'
         WHEN toxic IS NULL AND severe_toxic IS NULL AND obscene IS NULL AND threat IS NULL
              AND insult IS NULL AND identity_hate IS NULL THEN 'test' ELSE 'bad' END AS "set",
    toxic, severe_toxic, obscene, threat, insult, identity_hate
  FROM forum_comments
)
"""

COMMENT_INGEST_SQL = _CLASSIFIED_CTE + """SELECT * FROM c WHERE "set" <> 'bad'"""

COMMENT_TERM_WEIGHTS_SQL = _CLASSIFIED_CTE + r""", t AS (
  SELECT comment_id, "set", unnest(list_filter(regexp_split_to_array(lower(comment_text), '\s'),
                                               lambda x: x <> '')) AS term
  FROM c WHERE "set" <> 'bad'
), counts AS (
  SELECT comment_id, "set", term, count(*) AS count FROM t GROUP BY ALL
), dfs AS (
  SELECT term, count(*) AS df FROM counts WHERE "set" = 'train' GROUP BY term
), n AS (SELECT count(*) AS n FROM c WHERE "set" = 'train')
SELECT comment_id, counts.term, count,
       count * ln((n.n + 1.0) / (coalesce(dfs.df, 0) + 1.0)) AS weight
FROM counts LEFT JOIN dfs ON counts.term = dfs.term CROSS JOIN n
"""

