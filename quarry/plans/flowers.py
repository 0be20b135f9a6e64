"""Flower species classification with an indexed label and a shallow tree.

Flower measurements are derived from the ``part`` table (one flower per
part), so the job's work grows with that table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.evaluation import confusion_counts
from quarry.models.training import fitting_cache
from quarry.operators.split import split_frames
from quarry.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def flowers_from_parts(part: DataFrame) -> DataFrame:
    """Four measurements and a size-based species per part.

    Petal measurements come from the part's size, so a part without a size
    cannot be measured and is left out.
    """
    k = F.col("p_partkey")
    size = F.col("p_size")
    return part.filter(size.isNotNull()).select(
        k.alias("flower_id"),
        ((F.lit(43) + F.pmod(k, F.lit(37))) / F.lit(10.0)).alias("sepal_length"),
        ((F.lit(20) + F.pmod(k, F.lit(23))) / F.lit(10.0)).alias("sepal_width"),
        ((F.lit(10) + size + F.pmod(k, F.lit(5))) / F.lit(10.0)).alias("petal_length"),
        ((size + F.pmod(k, F.lit(7))) / F.lit(20.0)).alias("petal_width"),
        F.when(size <= 17, F.lit("small")).when(size <= 34, F.lit("medium"))
         .otherwise(F.lit("large")).alias("species"))


def species_confusion(flowers: DataFrame, seed: int = 3, train_share: float = 0.9,
                      max_depth: int = 2) -> DataFrame:
    """Index species, fit a Gini tree on train, count (species, predicted) per split."""
    train, test = split_frames(flowers, "flower_id", seed, train_share)
    indexer = StringIndexer(inputCol="species", outputCol="label",
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=MEASUREMENTS, outputCol="features"),
        DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", seed=seed)])
    with fitting_cache(train) as data:
        model = pipeline.fit(data)
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = (to_name.transform(model.transform(train)).withColumn("split", F.lit("train"))
              .unionByName(to_name.transform(model.transform(test))
                           .withColumn("split", F.lit("test"))))
    return confusion_counts(scored, "species", "predicted", by=("split",))


def species_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of a depth-2 species tree on train and test flowers."""
    return species_confusion(flowers_from_parts(read_table(spark, base_dir, "part")))
