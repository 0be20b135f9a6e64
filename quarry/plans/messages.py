"""Text messages: ham/spam labels and a TF-IDF naive Bayes classifier."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import strip
from quarry.models.evaluation import confusion_counts
from quarry.models.training import fitting_cache
from quarry.operators.split import split_frames
from quarry.operators.udf import flat_map_rows
from quarry.sources.tables import read_table

HASH_BUCKETS = 262144


def label_messages(raw: DataFrame) -> DataFrame:
    """0.0 for ham (any case or padding), else 1.0; the whole message is kept."""
    kind = F.lower(strip("kind"))
    return (raw.filter(F.col("message").isNotNull())
               .select("msg_id", F.when(kind == "ham", F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"),
                       "message"))


def sms_labeling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled messages with their whole text."""
    return label_messages(read_table(spark, base_dir, "sms_messages"))


def spam_confusion(labelled: DataFrame, seed: int = 5, train_share: float = 0.9) -> DataFrame:
    """TF-IDF (fitted on train) and multinomial naive Bayes; confusion counts per split."""
    train, test = split_frames(labelled, "msg_id", seed, train_share)
    pipeline = Pipeline(stages=[
        Tokenizer(inputCol="message", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_BUCKETS),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=1.0)])
    with fitting_cache(train) as data:
        model = pipeline.fit(data)
    scored = (model.transform(train).withColumn("split", F.lit("train"))
              .unionByName(model.transform(test).withColumn("split", F.lit("test"))))
    return confusion_counts(scored.select("split", "label", "prediction"), by=("split",))


def spam_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the spam classifier on train and hold-out messages."""
    return spam_confusion(label_messages(read_table(spark, base_dir, "sms_messages")))


_CONTACT = re.compile(r'[hH][tT][tT][pP][sS]?://[^ \t\r\n"]*|[0-9]{5,}')


def contact_points(text: str) -> list[tuple[str, str]]:
    """Web addresses and numbers of five or more digits, from left to right."""
    return [("number" if found[0].isdigit() else "url", found) for found in _CONTACT.findall(text)]


def extracted_records(messages: DataFrame,
                      extractor: Callable[[str], Iterable[tuple[str, str]]]) -> DataFrame:
    """``msg_id``, ``position``, ``kind`` and ``text`` of what ``extractor`` finds.

    ``extractor`` is any function from a message text to (kind, text) records.
    """
    def rows(row: dict) -> Iterable[tuple]:
        for position, (kind, text) in enumerate(extractor(row["message"]), 1):
            yield row["msg_id"], position, kind, text

    return flat_map_rows(messages.filter("message IS NOT NULL").select("msg_id", "message"), rows,
                         "msg_id long, position int, kind string, text string",
                         ["msg_id", "position", "kind", "text"])


def message_contact_points(spark: SparkSession, base_dir: str,
                           extractor: Callable[[str], Iterable[tuple[str, str]]] = contact_points) -> DataFrame:
    """Web addresses and phone numbers in text messages, by a function users may replace."""
    return extracted_records(read_table(spark, base_dir, "sms_messages"), extractor)


# --------------------------------------------------------- SQL oracles

SMS_LABELING_SQL = r"""
SELECT msg_id,
  CASE WHEN lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'ham' THEN 0.0 ELSE 1.0 END AS label,
  message
FROM sms_messages WHERE message IS NOT NULL
"""
