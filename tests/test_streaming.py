"""Stream jobs equal the batch answer, also when stopped and restarted part-way."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_matches_sql
from quarry.streaming import feed


def _landing(source_dir: str, parts: int):
    """The feed split into files in arrival order, as a socket would deliver it."""
    table = pq.read_table(os.path.join(source_dir, "feed_lines.parquet")).sort_by("arrived_at")
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _write(folder: str, chunks, start: int):
    """Files land one second apart, as their order on arrival is that of their times."""
    for i, chunk in enumerate(chunks, start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i,) * 2)


JOBS = [
    (feed.feed_ingest_from, feed.FEED_INGEST_SQL),
    (feed.feed_batch_word_count_from, feed.FEED_BATCH_WORD_COUNT_SQL),
    (feed.feed_running_count_from, feed.FEED_RUNNING_COUNT_SQL),
    (feed.feed_sliding_count_from, feed.FEED_SLIDING_COUNT_SQL),
    (feed.feed_hourly_word_counts_from, feed.FEED_HOURLY_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j[0].__name__)
def test_restart_gives_the_batch_answer(spark, small_dir, job):
    run, sql = job
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = tempfile.mkdtemp(prefix="feed-work-")
    chunks = _landing(small_dir, 4)
    _write(landing, chunks[:2], 0)
    run(spark, landing, work, max_files_per_trigger=1)
    _write(landing, chunks[2:], 2)
    result = run(spark, landing, work, max_files_per_trigger=1)
    assert_matches_sql(result, small_dir, sql)
    again = run(spark, landing, work, max_files_per_trigger=1)
    assert_matches_sql(again, small_dir, sql)


@pytest.mark.parametrize("job", JOBS[2:4], ids=lambda j: j[0].__name__)
def test_small_files_out_of_arrival_order_lose_no_line(spark, small_dir, job):
    run, sql = job
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = tempfile.mkdtemp(prefix="feed-work-")
    table = pq.read_table(os.path.join(small_dir, "feed_lines.parquet")).sort_by("line_id")
    step = -(-table.num_rows // 20)
    chunks = [table.slice(i * step, step) for i in range(20)]
    _write(landing, chunks[:9], 0)
    run(spark, landing, work, max_files_per_trigger=1)
    _write(landing, chunks[9:], 9)
    assert_matches_sql(run(spark, landing, work, max_files_per_trigger=1), small_dir, sql)


def _made_feed(folder: str, name: str, hours: list[int]):
    """A file with two made-up lines for each hour, one second apart."""
    at = [dt.datetime(2026, 3, 1) + dt.timedelta(hours=h, seconds=s) for h in hours for s in (0, 1)]
    times = pa.array(at, pa.timestamp("us", "UTC"))
    pq.write_table(pa.table({"line_id": range(len(at)), "sent_at": times, "arrived_at": times,
                             "value": ["a b"] * len(at)}), os.path.join(folder, f"{name}.parquet"))


def test_running_total_comes_from_the_checkpoint_alone(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "checkpoint")
    landing.mkdir()
    totals = []
    for i, hours in enumerate([range(0, 40), range(39, 60), range(60, 80)]):
        _made_feed(str(landing), f"part-{i}", list(hours))
        out = str(tmp_path / f"out-{i}")  # earlier results are out of reach
        feed.run_available(feed.running_line_counts(feed.feed_stream(spark, str(landing)), out, work))
        rows = feed.latest_rows(feed.read_batches(
            spark, out, "batch_start timestamp, lines long, running_total long"), ["batch_start"])
        totals.append([(r.lines, r.running_total) for r in rows.orderBy("batch_start").collect()])
    assert totals[0][-1] == (2, 80)
    assert totals[1][:2] == [(4, 82), (2, 84)]  # the batch at hour 39 got two more lines
    assert totals[2][-1] == (2, 2 * 81)


def test_state_keeps_open_batches_only_and_refuses_settled_ones():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, hour = State(), 3600
    part = lambda *hours: iter([pd.DataFrame({"start": [h * hour for h in hours], "lines": 1})])
    for h in range(100):
        (rows,) = feed.carry_total((0,), part(h), state)
        assert rows.running_total.tolist() == [h + 1]
        assert len(state.get[2]) <= 13
    (rows,) = feed.carry_total((0,), part(95), state)
    assert rows.running_total.tolist() == [97, 98, 99, 100, 101]
    with pytest.raises(ValueError, match="out of arrival order"):
        next(feed.carry_total((0,), part(80), state))


def test_old_windows_leave_the_state_and_lost_lines_are_reported(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    for i in range(4):
        _made_feed(str(landing), f"part-{i}", list(range(30 * i, 30 * i + 30)))
    query = feed.run_available(feed.sliding_counts(feed.feed_stream(spark, str(landing), 1), f"{work}/batches",
                                                   f"{work}/checkpoint"))
    kept = query.lastProgress.stateOperators[0].numRowsTotal
    assert 0 < kept <= 2 * 13  # of 240 windows
    _made_feed(str(landing), "part-9", [1])
    with pytest.raises(RuntimeError, match="left the state"):
        feed.feed_sliding_count_from(spark, str(landing), work)


def test_dropped_late_lines_are_counted(spark, small_dir):
    work = tempfile.mkdtemp(prefix="feed-work-")
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    _write(landing, _landing(small_dir, 3), 0)
    feed.feed_hourly_word_counts_from(spark, landing, work, max_files_per_trigger=1)
    dropped = feed.dropped_late_lines(spark, work)
    lines = spark.read.parquet(os.path.join(small_dir, "feed_lines.parquet"))
    expected = lines.filter(
        "arrived_at >= window(sent_at, '1 hour').end + INTERVAL 1 HOUR").count()
    assert dropped == expected


def test_sliding_windows_hold_each_line_twice(spark, small_dir):
    out = feed.feed_sliding_count(spark, small_dir)
    total = out.agg({"lines": "sum"}).first()[0]
    assert total == 2 * spark.read.parquet(os.path.join(small_dir, "feed_lines.parquet")).count()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j[0].__name__)
def test_empty_feed_gives_empty_results(spark, job):
    run, _ = job
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = tempfile.mkdtemp(prefix="feed-work-")
    assert run(spark, landing, work).count() == 0


def test_frequent_words_summary_bound(spark):
    import random
    rng = random.Random(4)
    words = [f"w{min(int(rng.paretovariate(1.2)), 300)}" for _ in range(20000)]
    summary = spark.createDataFrame([], "word string, count long")
    true, n, k = {}, 0, 9
    for start in range(0, len(words), 2500):
        chunk = words[start:start + 2500]
        counts = spark.createDataFrame(
            list(Counter(chunk).items()), "word string, count long")
        # Materialise each version so the plan stays one merge deep.
        summary = spark.createDataFrame(feed.merge_summary(summary, counts, k).collect(),
                                        "word string, count long")
        for w in chunk:
            true[w] = true.get(w, 0) + 1
        n += len(chunk)
        est = {r["word"]: r["count"] for r in summary.collect()}
        assert len(est) <= k
        for w, c in true.items():
            assert est.get(w, 0) <= c <= est.get(w, 0) + n / (k + 1)


def test_heavy_words_survive_restart(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = tempfile.mkdtemp(prefix="feed-work-")
    chunks = _landing(small_dir, 4)
    _write(landing, chunks[:2], 0)
    feed.feed_heavy_words_from(spark, landing, work, max_files_per_trigger=1)
    _write(landing, chunks[2:], 2)
    got = {r["word"]: r["est_count"] for r in
           feed.feed_heavy_words_from(spark, landing, work, max_files_per_trigger=1).collect()}
    lines = spark.read.parquet(os.path.join(small_dir, "feed_lines.parquet"))
    from pyspark.sql import functions as F
    words = (lines.select(F.explode(F.split(F.lower("value"), r"\s+", -1)).alias("w"))
             .filter("w <> ''").groupBy("w").count().collect())
    n = sum(r["count"] for r in words)
    true = {r["w"]: r["count"] for r in words}
    assert 0 < len(got) <= 20
    for w, c in got.items():
        assert c <= true[w] <= c + 0.001 * n


def test_heavy_words_of_an_empty_feed(spark):
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = tempfile.mkdtemp(prefix="feed-work-")
    assert feed.feed_heavy_words_from(spark, landing, work).count() == 0
