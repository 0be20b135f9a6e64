"""Model evaluation as DataFrame aggregates.

Scores stay distributed: confusion counts are a grouped count, and accuracy
and support-weighted F1 are derived from those counts, so the Spark driver only
ever receives a handful of numbers per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """Long-form confusion matrix: (by..., label, prediction, rows); empty cells omitted."""
    return scored.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def accuracy_and_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Rows, accuracy and support-weighted F1 per group of ``by``.

    Per class c: precision = tp / predicted_c, recall = tp / actual_c, and F1
    their harmonic mean (0 when both are 0).  The weighted F1 averages class
    F1 with class sizes as weights, as ``MulticlassClassificationEvaluator``
    does.
    """
    cells = confusion_counts(scored, label, prediction, by)
    actual = (cells.groupBy(*by, F.col(label).alias("cls"))
                   .agg(F.sum("rows").alias("actual")))
    predicted = (cells.groupBy(*by, F.col(prediction).alias("cls"))
                      .agg(F.sum("rows").alias("predicted")))
    tp = (cells.filter(F.col(label) == F.col(prediction))
               .select(*by, F.col(label).alias("cls"), F.col("rows").alias("tp")))
    per_class = (actual.join(predicted, [*by, "cls"], "full")
                       .join(tp, [*by, "cls"], "left")
                       .na.fill(0, ["actual", "predicted", "tp"]))
    precision = F.try_divide(F.col("tp"), F.col("predicted"))
    recall = F.try_divide(F.col("tp"), F.col("actual"))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    per_class = per_class.withColumn("f1", f1)
    return (per_class.groupBy(*by)
                     .agg(F.sum("actual").alias("rows"),
                          (F.sum("tp") / F.sum("actual")).alias("accuracy"),
                          (F.sum(F.col("f1") * F.col("actual")) / F.sum("actual")).alias("weighted_f1")))
