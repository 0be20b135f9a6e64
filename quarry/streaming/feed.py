"""Line feed stream jobs: landing, per-batch word counts, running and window counts.

The feed is text lines as a socket would deliver them, with ``arrived_at``
(arrival time) and ``sent_at`` (send time).  Batches are 3-second tumbling
windows of arrival time aligned to the epoch, so results depend only on the
data and not on when a trigger fires.  Each job is a Structured Streaming
query with a checkpoint folder: stopping it and starting it again with the
same folders resumes from the last committed batch, and sinks are
idempotent per batch id, so no line is lost or counted twice.

Every job takes a streaming DataFrame (file source, socket, Kafka, ...) and
output folders; the ``*_from`` helpers replay Parquet files of the feed
through the file source until the input available at start is exhausted.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.text import space_words
from quarry.session import work_path
from quarry.streaming.sinks import (batch_folder_writer, latest_rows, read_batches, require_all_rows,
                                    run_available, summed)

FEED_SCHEMA = "line_id long, sent_at timestamp, arrived_at timestamp, value string"
BATCH = "3 seconds"
SLIDING_SIZE = "6 seconds"
HOUR = "1 hour"
ALLOWED_LATENESS = "1 hour"
# How far the files of a feed may be out of arrival order; totals and windows stay open as long.
DISORDER = timedelta(hours=12)


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream from Parquet files landing in ``source``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream_path(base_dir: str, name: str) -> str:
    """Path for streaming a lake table that may be one Parquet file or a folder of files.

    The file source takes a plain path as a folder; written as a one-name
    glob it accepts a single file as well.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


# Live runs fire a micro-batch every 3 seconds; replays drain the input and stop.
LIVE_TRIGGER = {"processingTime": BATCH}
REPLAY_TRIGGER = {"availableNow": True}


def _start(df_writer, checkpoint: str, trigger: dict | None = None):
    return (df_writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or REPLAY_TRIGGER)).start())


def socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as (value, arrived_at), arrival time stamped on receipt.

    For the jobs that only need arrival time and text (batch word counts,
    running and sliding counts, heavy words).  The socket source cannot
    replay after a failure; a file or Kafka source gives exactly-once input.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select("value", F.col("timestamp").alias("arrived_at")))


def batch_start(ts: str = "arrived_at"):
    return F.window(F.col(ts), BATCH).start


# ----------------------------------------------------------------- landing

def land_lines(stream: DataFrame, out_dir: str, checkpoint: str,
               trigger: dict | None = None):
    """Append every line with its batch start to a Parquet table (exactly once).

    The file sink records committed batches in its own log, so a batch that
    is replayed after a restart is not written twice.
    """
    rows = stream.select("line_id", "arrived_at", batch_start().alias("batch_start"), "value")
    return _start(rows.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def feed_ingest_from(spark: SparkSession, source: str, work: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "lines")
    run_available(land_lines(feed_stream(spark, source, max_files_per_trigger), out,
                             os.path.join(work, "checkpoint")))
    return spark.read.schema(
        "line_id long, arrived_at timestamp, batch_start timestamp, value string").parquet(out)


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the feed into a table in 3-second arrival batches."""
    return feed_ingest_from(spark, table_stream_path(base_dir, "feed_lines"),
                            work_path(spark, "feed_ingest"))


# -------------------------------------------------------- batch word count

def batch_word_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None):
    """Words (single-space pieces, '' included) counted per 3-second batch.

    Each micro-batch counts its own lines by (batch start, word) with a
    distributed grouped count and writes the partial counts under its batch
    id; a batch window split across two micro-batches is summed when the
    result is read.  No streaming state is kept, so nothing has to be
    expired, and a replayed micro-batch rewrites the same partials.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # explode_outer + NULL filter: a plain explode makes Catalyst add a size() > 0
        # filter that evaluates the array expression a second and third time.
        (batch.select(batch_start().alias("batch_start"),
                      F.explode_outer(space_words("value")).alias("word"))
              .filter(F.col("word").isNotNull())
              .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))
              .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}")))
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def feed_batch_word_count_from(spark: SparkSession, source: str, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "batches")
    run_available(batch_word_counts(feed_stream(spark, source, max_files_per_trigger), out,
                                    os.path.join(work, "checkpoint")))
    batches = read_batches(spark, out, "batch_start timestamp, word string, count long")
    return summed(batches, ["batch_start", "word"], "count")


def feed_batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 3-second batch of the feed."""
    return feed_batch_word_count_from(spark, table_stream_path(base_dir, "feed_lines"),
                                      work_path(spark, "feed_batch_word_count"))


# ----------------------------------------------------------- running count

def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines per batch start within each Arrow batch, so that few rows reach the keyed state."""
    for batch in batches:
        counted = pa.table([batch.column(0)], names=["start"]).group_by("start").aggregate([([], "count_all")])
        yield from pa.table([counted["start"], counted["count_all"]], names=["start", "lines"]).to_batches()


_TOTALS = "total long, border long, starts array<long>, lines array<long>"


def carry_total(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add counts to the totals so far and return the rows that they change.

    The state holds the count of each open batch and the total of all before ``border``.  A batch
    settles once the feed is ``DISORDER`` past it, so the state does not grow with the feed.
    """
    new = pd.concat(parts).groupby("start")["lines"].sum()
    total, border, starts, lines = state.get if state.exists else (0, -2**63, [], [])
    if state.exists and new.index.min() < border:
        raise ValueError(f"the feed holds a line that is more than {DISORDER} out of arrival order")
    counts = Counter(dict(zip(starts, lines)))
    counts.update({int(start): int(n) for start, n in new.items()})
    border, rows, settled = max(border, max(counts) - int(DISORDER.total_seconds())), [], total
    for start in sorted(counts):
        total += counts[start]
        if start >= new.index.min():
            rows.append((start, counts[start], total))
        if start < border:
            settled = total
    left = [start for start in sorted(counts) if start >= border]
    state.update((settled, border, left, [counts[start] for start in left]))
    yield pd.DataFrame(rows, columns=["start", "lines", "running_total"])


def running_line_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None):
    """Lines per 3-second batch and their running total, carried in checkpointed state.

    Files may be read out of arrival order by up to ``DISORDER``: a line that belongs to an
    earlier batch changes that batch's row and all later totals, which are written again.
    """
    starts = stream.select(F.unix_seconds(batch_start()).alias("start"))
    totals = (starts.mapInArrow(partial_counts, "start long, lines long")
              .withColumn("feed", F.lit(0)).groupBy("feed")
              .applyInPandasWithState(carry_total, "start long, lines long, running_total long", _TOTALS,
                                      "update", GroupStateTimeout.NoTimeout))
    rows = totals.select(F.timestamp_seconds("start").alias("batch_start"), "lines", "running_total")
    return _start(rows.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out_dir)),
                  checkpoint, trigger)


def feed_running_count_from(spark: SparkSession, source: str, work: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "batches")
    run_available(running_line_counts(feed_stream(spark, source, max_files_per_trigger), out,
                                      os.path.join(work, "checkpoint")))
    batches = read_batches(spark, out, "batch_start timestamp, lines long, running_total long")
    return latest_rows(batches, ["batch_start"]).select("batch_start", "lines", "running_total")


def feed_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per 3-second batch and the running total so far."""
    return feed_running_count_from(spark, table_stream_path(base_dir, "feed_lines"),
                                   work_path(spark, "feed_running_count"))


# ----------------------------------------------------------- sliding count

def sliding_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None):
    """Lines per 6-second window sliding by 3 seconds.

    A watermark on arrival time drops windows from the state once the feed is ``DISORDER``
    past them, which is how far files may be read out of arrival order.
    """
    counts = (stream.withWatermark("arrived_at", f"{int(DISORDER.total_seconds())} seconds").groupBy(F.window("arrived_at", SLIDING_SIZE, BATCH).alias("w")).count()
                    .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            F.col("count").alias("lines")))
    return _start(counts.writeStream.outputMode("update")
                  .foreachBatch(batch_folder_writer(out_dir)), checkpoint, trigger)


def feed_sliding_count_from(spark: SparkSession, source: str, work: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "batches")
    require_all_rows(run_available(sliding_counts(feed_stream(spark, source, max_files_per_trigger), out,
                                                  os.path.join(work, "checkpoint"))))
    batches = read_batches(spark, out, "window_start timestamp, window_end timestamp, lines long")
    return latest_rows(batches, ["window_start"]).select("window_start", "window_end", "lines")


def feed_sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per 6-second arrival window sliding every 3 seconds."""
    return feed_sliding_count_from(spark, table_stream_path(base_dir, "feed_lines"),
                                   work_path(spark, "feed_sliding_count"))


# ----------------------------------------------------- hourly word counts

def _lower_words(value: str = "value"):
    return F.filter(F.split(F.lower(F.col(value)), r"\s+", -1), lambda t: t != "")


def hourly_word_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None):
    """Word counts per hour of send time with one hour of allowed lateness.

    A line counts in its send-time hour only if it arrived before that hour
    closed plus one hour; later lines are dropped and counted.  The rule is
    applied to each line from its own times: an engine watermark would drop
    lines by the largest send time seen in earlier micro-batches, so what is
    dropped would depend on where batch boundaries fall.  Each batch writes
    its partial counts and its dropped-line counts to its own folder
    (stateless, replay-safe); readers add the partials up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("sent_at", HOUR)
        tagged = batch.select(hour.alias("w"), "arrived_at", "value")
        on_time = F.col("arrived_at") < F.col("w.end") + F.expr(f"INTERVAL {ALLOWED_LATENESS}")
        tagged = tagged.withColumn("on_time", on_time).cache()
        try:
            # explode_outer + NULL filter: a plain explode makes Catalyst add a size() > 0
            # filter that evaluates the array expression a second and third time.
            (tagged.filter("on_time")
             .select(F.col("w.start").alias("window_start"), F.explode_outer(_lower_words()).alias("word"))
             .filter(F.col("word").isNotNull())
             .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, "counts", f"batch_id={batch_id}")))
            (tagged.filter(~F.col("on_time"))
             .groupBy(F.col("w.start").alias("window_start")).agg(F.count(F.lit(1)).alias("dropped"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, "dropped", f"batch_id={batch_id}")))
        finally:
            tagged.unpersist()
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def feed_hourly_word_counts_from(spark: SparkSession, source: str, work: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "batches")
    run_available(hourly_word_counts(feed_stream(spark, source, max_files_per_trigger), out,
                                     os.path.join(work, "checkpoint")))
    batches = read_batches(spark, os.path.join(out, "counts"),
                           "window_start timestamp, word string, count long")
    return summed(batches, ["window_start", "word"], "count")


def late_line_counts(spark: SparkSession, work: str) -> DataFrame:
    """Lines dropped as late per send-time hour by a finished hourly word count run."""
    dropped = read_batches(spark, os.path.join(work, "batches", "dropped"),
                           "window_start timestamp, dropped long")
    return summed(dropped, ["window_start"], "dropped")


def dropped_late_lines(spark: SparkSession, work: str) -> int:
    """Total lines dropped as late by a finished hourly word count run in ``work``."""
    total = late_line_counts(spark, work).agg(F.sum("dropped")).first()[0]
    return int(total or 0)


def feed_hourly_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per send-time hour, late lines dropped."""
    return feed_hourly_word_counts_from(spark, table_stream_path(base_dir, "feed_lines"),
                                        work_path(spark, "feed_hourly_word_counts"))


def trending_words(counts: DataFrame, top: int = 10) -> DataFrame:
    """Per hour the ``top`` words that rose most on the hour before, from final hourly counts."""
    before = counts.select((F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_start"),
                           "word", F.col("count").alias("previous"))
    rises = (counts.join(before, ["window_start", "word"], "left")
             .withColumn("previous", F.coalesce("previous", F.lit(0)))
             .withColumn("rise", F.col("count") - F.col("previous")).filter("rise > 0"))
    order = Window.partitionBy("window_start").orderBy(F.col("rise").desc(), "word")
    return (rises.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("window_start", "rank", "word", "count", "previous", "rise"))


def feed_trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of each hour that gained most on the hour before."""
    return trending_words(feed_hourly_word_counts(spark, base_dir))


def feed_late_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per send-time hour, the lines the hourly word count dropped as late."""
    work = work_path(spark, "feed_late_line_counts")
    feed_hourly_word_counts_from(spark, table_stream_path(base_dir, "feed_lines"), work)
    return late_line_counts(spark, work)


# --------------------------------------------------------- heavy hitters

# Counters kept by the frequent-words summary: a word's estimate is below its
# true count by at most N / (SUMMARY_COUNTERS + 1) for N words seen so far.
SUMMARY_COUNTERS = 1999


def merge_summary(summary: DataFrame, counts: DataFrame, k: int = SUMMARY_COUNTERS) -> DataFrame:
    """Merge exact (word, count) rows into a frequent-words summary of at most k words.

    Counts of the same word add up; if more than k words remain, the (k+1)-th
    largest count is subtracted from every word and words left at zero or
    below are dropped.  This keeps the summary mergeable (Misra-Gries): every
    estimate is at most the true count and at least the true count minus
    N / (k + 1).  Both steps are distributed; only k + 1 counts reach one
    task, to find the cut.
    """
    merged = summary.unionByName(counts).groupBy("word").agg(F.sum("count").alias("count"))
    cut = merged.orderBy(F.col("count").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("count").alias("cut")).first()
    if cut["n"] <= k:
        return merged
    return (merged.withColumn("count", F.col("count") - F.lit(cut["cut"]))
                  .filter(F.col("count") > 0))


def frequent_words(stream: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None, k: int = SUMMARY_COUNTERS):
    """Maintain the frequent-words summary over the stream, one version per batch.

    Each batch counts its own words exactly (a distributed grouped count),
    merges them into the summary left by the previous batch and writes the
    result under its batch id, so a replayed batch rewrites the same version
    from the same input.  The summary never holds more than k words,
    however large the vocabulary grows.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # explode_outer + NULL filter: a plain explode makes Catalyst add a size() > 0
        # filter that evaluates the array expression a second and third time.
        counts = (batch.select(F.explode_outer(_lower_words()).alias("word"))
                       .filter(F.col("word").isNotNull())
                       .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
        previous = read_batches(spark, out_dir, "word string, count long").filter(
            F.col("batch_id") < batch_id)
        last = previous.agg(F.max("batch_id")).first()[0]
        summary = (previous.filter(F.col("batch_id") == last).select("word", "count")
                   if last is not None else spark.createDataFrame([], "word string, count long"))
        (merge_summary(summary, counts, k)
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}")))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def feed_heavy_words_from(spark: SparkSession, source: str, work: str, top: int = 20,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "batches")
    run_available(frequent_words(feed_stream(spark, source, max_files_per_trigger), out,
                                 os.path.join(work, "checkpoint")))
    batches = read_batches(spark, out, "word string, count long")
    last = batches.agg(F.max("batch_id")).first()[0]
    summary = batches.filter(F.col("batch_id") == F.lit(last)) if last is not None else batches
    return (summary.orderBy(F.col("count").desc(), F.col("word")).limit(top)
                   .select("word", F.col("count").alias("est_count")))


def feed_heavy_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words of the feed, estimated from a bounded summary."""
    return feed_heavy_words_from(spark, table_stream_path(base_dir, "feed_lines"),
                                 work_path(spark, "feed_heavy_words_approx"))


# --------------------------------------------------------- SQL oracles

FEED_INGEST_SQL = """
SELECT line_id, arrived_at,
  to_timestamp(floor(epoch_us(arrived_at) / 3000000) * 3) AS batch_start, value
FROM feed_lines
"""

FEED_BATCH_WORD_COUNT_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 3000000) * 3) AS batch_start, word, count(*) AS count
FROM (SELECT arrived_at, unnest(string_split(value, ' ')) AS word FROM feed_lines)
GROUP BY ALL
"""

FEED_RUNNING_COUNT_SQL = """
WITH b AS (
  SELECT to_timestamp(floor(epoch_us(arrived_at) / 3000000) * 3) AS batch_start, count(*) AS lines
  FROM feed_lines GROUP BY 1
)
SELECT batch_start, lines, CAST(sum(lines) OVER (ORDER BY batch_start) AS BIGINT) AS running_total FROM b
"""

FEED_SLIDING_COUNT_SQL = """
WITH s AS (
  SELECT floor(epoch_us(arrived_at) / 3000000) AS k FROM feed_lines
), w AS (
  SELECT k AS start_k FROM s UNION ALL SELECT k - 1 FROM s
)
SELECT to_timestamp(start_k * 3) AS window_start, to_timestamp(start_k * 3 + 6) AS window_end,
       count(*) AS lines
FROM w GROUP BY start_k
"""

FEED_HOURLY_WORD_COUNTS_SQL = r"""
WITH l AS (
  SELECT to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AS window_start, arrived_at, value
  FROM feed_lines
), kept AS (
  SELECT window_start, value FROM l WHERE arrived_at < window_start + INTERVAL 2 HOUR
)
SELECT window_start, word, count(*) AS count
FROM (SELECT window_start, unnest(list_filter(string_split_regex(lower(value), '\s+'), lambda t: t <> '')) AS word FROM kept)
GROUP BY ALL
"""

FEED_LATE_LINE_COUNTS_SQL = """
WITH l AS (
  SELECT to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AS window_start, arrived_at
  FROM feed_lines
)
SELECT window_start, count(*) AS dropped FROM l
WHERE arrived_at >= window_start + INTERVAL 2 HOUR GROUP BY window_start
"""

FEED_TRENDING_WORDS_SQL = f"""
WITH counts AS ({FEED_HOURLY_WORD_COUNTS_SQL}), rises AS (
  SELECT c.window_start, c.word, c.count, coalesce(p.count, 0) AS previous,
         c.count - coalesce(p.count, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 1 HOUR
)
SELECT window_start, CAST(row_number() OVER w AS INTEGER) AS rank, word, count, previous, rise
FROM rises WHERE rise > 0
WINDOW w AS (PARTITION BY window_start ORDER BY rise DESC, word)
QUALIFY row_number() OVER w <= 10
"""
