"""Streaming jobs: arrivals in several batches with restarts in between must
end with exactly the batch answers."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from helpers import as_set, as_sorted, lines_df
from loglens.functions.predicates import SERVER_ERROR_PATTERN, SERVER_ERROR_RANGE, in_range, may_be_server_error
from loglens.operators import metrics, quality
from loglens.operators.parse import stored_columns, to_requests
from loglens.schema import QUARANTINE_SCHEMA
from loglens.sources.logs import read_log_lines, read_stored_requests
from loglens.streaming import jobs


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return read_log_lines(spark, f"{small_dir}/log_lines.parquet").cache()


def _arrivals(lines, parts=3):
    cuts = lines.agg(F.percentile_approx("received_at", [i / parts for i in range(1, parts)], 1000)).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("received_at") > F.lit(lo)
        if hi is not None:
            cond &= F.col("received_at") <= F.lit(hi)
        yield lines.filter(cond)


def _replay(spark, scratch, lines, start, repeat_last=True):
    run = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    landing, checkpoint, out = (os.path.join(run, p) for p in ("landing", "checkpoint", "out"))
    for batch in _arrivals(lines):
        batch.write.mode("append").parquet(landing)
        jobs.run_available(start(jobs.read_line_stream(spark, landing, 1), out, checkpoint))
    if repeat_last:
        jobs.run_available(start(jobs.read_line_stream(spark, landing, 1), out, checkpoint))
    return out


def test_stream_ingest_exactly_once(spark, scratch, lines):
    out = _replay(spark, scratch, lines, jobs.stream_ingest)
    assert as_sorted(read_stored_requests(spark, out)) == as_sorted(stored_columns(to_requests(lines)))


def test_stream_quarantine(spark, scratch, lines):
    out = _replay(spark, scratch, lines, jobs.stream_quarantine)
    got = spark.read.schema(QUARANTINE_SCHEMA).parquet(out)
    assert as_sorted(got) == as_sorted(quality.quarantine_rows(lines))


def test_stream_top_ips(spark, scratch, lines):
    out = _replay(spark, scratch, lines, jobs.stream_top_ips)
    answer = jobs.read_latest_answer(spark, out, "ip string, requests bigint")
    got = [tuple(r) for r in answer.orderBy(F.desc("requests"), "ip").collect()]
    assert got == [tuple(r) for r in metrics.top_ips(to_requests(lines)).collect()]


def test_stream_weekday_errors_and_bytes(spark, scratch, lines):
    out = _replay(spark, scratch, lines, jobs.stream_client_errors_by_weekday)
    assert as_set(jobs.read_latest_answer(spark, out, jobs.WEEKDAY_ERRORS)) == as_set(metrics.client_errors_by_weekday(to_requests(lines)))
    out = _replay(spark, scratch, lines, jobs.stream_byte_stats)
    assert tuple(jobs.read_latest_answer(spark, out, jobs.BYTE_STATS).first()) == tuple(metrics.byte_stats(to_requests(lines)).first())


LATENESS = timedelta(days=21)


def _watermark(rows):
    """The latest event time less the lateness, as naive UTC."""
    return rows.agg(F.max("event_time")).first()[0] - LATENESS


def test_every_minute_behind_the_watermark_is_complete(spark, scratch, lines):
    start = partial(jobs.stream_requests_per_minute, lateness="21 days")
    got = {r.minute_start: r.requests for r in spark.read.parquet(_replay(spark, scratch, lines, start)).collect()}
    rows = to_requests(lines).filter(F.col("event_time").isNotNull())
    minutes = rows.groupBy(F.window("event_time", "1 minute").alias("w")).count().select("w.start", "w.end", "count")
    mark = _watermark(rows)
    closed = {r.start: r["count"] for r in minutes.collect() if r.end <= mark}
    assert closed and got == closed


def test_every_visit_behind_the_watermark_is_complete(spark, scratch, lines):
    start = partial(jobs.stream_sessions, lateness="21 days")
    got = spark.read.parquet(_replay(spark, scratch, lines, start))
    rows = to_requests(lines).filter(F.col("is_parsed") & (F.col("ip") != "") & F.col("event_time").isNotNull())
    visits = rows.groupBy("ip", F.session_window("event_time", "30 minutes").alias("w")).agg(F.count("*").alias("n"), F.min("event_time").alias("first"))
    mark = _watermark(rows)
    closed = {(r.ip, r[1], r.n) for r in visits.select("ip", "first", "n", "w.end").collect() if r.end <= mark}
    assert closed and {(r.ip, r.session_start, r.requests) for r in got.collect()} == closed


def test_stream_ingest_survives_a_stop_mid_run(spark, scratch, lines):
    import time

    run = tempfile.mkdtemp(prefix="stream-stop-", dir=scratch)
    landing, checkpoint, out = (os.path.join(run, p) for p in ("landing", "checkpoint", "out"))
    lines.repartition(12).write.parquet(landing)
    query = jobs.stream_ingest(
        jobs.read_line_stream(spark, landing, 1), out, checkpoint, trigger={"processingTime": "0 seconds"}
    )
    deadline = time.time() + 60
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()
    jobs.run_available(jobs.stream_ingest(jobs.read_line_stream(spark, landing, 1), out, checkpoint))
    assert as_sorted(read_stored_requests(spark, out)) == as_sorted(stored_columns(to_requests(lines)))


def test_top_k_merge_matches_batch_with_many_small_triggers(spark, scratch, lines):
    run = tempfile.mkdtemp(prefix="stream-topk-", dir=scratch)
    landing, checkpoint, out = (os.path.join(run, p) for p in ("landing", "checkpoint", "out"))
    lines.repartition(10).write.parquet(landing)
    jobs.run_available(jobs.stream_top_ips(jobs.read_line_stream(spark, landing, 1), out, checkpoint, k=3))
    answer = jobs.read_latest_answer(spark, out, "ip string, requests bigint")
    got = [tuple(r) for r in answer.orderBy(F.desc("requests"), "ip").collect()]
    assert got == [tuple(r) for r in metrics.top_ips(to_requests(lines), 3).collect()]
    assert len([n for n in os.listdir(out) if n.startswith("turn=")]) == jobs.KEPT_VERSIONS


def test_a_replayed_trigger_gives_the_same_top_clients(spark, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="stream-replay-", dir=scratch), "out")
    merge = jobs._merge_top_k(out, "ip", "requests", 2)
    batches = [[("a", 3), ("b", 1)], [("c", 2)], [("b", 5)], [("d", 4)], [("a", 4)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            merge(spark.createDataFrame(rows, "ip string, requests bigint"), batch_id)
    answer = jobs.read_latest_answer(spark, out, "ip string, requests bigint")
    assert as_set(answer) == {("b", 5), ("a", 4)}


def test_retries_meet_their_errors_by_time_slot(spark, scratch):
    """A client that repeats one request all day has its errors compared with near tries only."""
    start = datetime(2024, 3, 1, 10)
    tries = {0: 500, 1: 200, 59: 503, 60: 200, 61: 500, 119: 200, 120: 200, 121: 404, 122: 200, 7200: 200}
    times = {start + timedelta(seconds=s): status for s, status in tries.items()}
    lines = lines_df(spark, [f'a - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET /x HTTP/1.1" {status} 5' for t, status in times.items()])
    run = tempfile.mkdtemp(prefix="stream-retries-", dir=scratch)
    landing, checkpoint, out = (os.path.join(run, p) for p in ("landing", "checkpoint", "out"))
    lines.write.parquet(landing)
    query = jobs.run_available(jobs.stream_retries_after_errors(jobs.read_line_stream(spark, landing), out, checkpoint, "30 days"))
    got = [(r.error_time, r.retry_time, r.retry_status) for r in spark.read.parquet(out).collect()]
    minute = timedelta(seconds=60)
    assert sorted(got) == sorted((e, t, s) for e, bad in times.items() if bad >= 500 for t, s in times.items() if e < t <= e + minute)
    assert "slot" in re.search(r"StreamingSymmetricHashJoin \[([^\]]*)\]", query._jsq.explainInternal(False))[1]
    # The side of the errors parses only lines that can be errors.
    assert SERVER_ERROR_PATTERN in query._jsq.explainInternal(True)


def test_no_server_error_is_lost_before_parsing(spark):
    """The lines are made up for this test: odd statuses, spaces, quotes, and one without text."""
    ends = ['" 500 5', '" 599 -', '"\t \t00503  5', '" 0000000000500 5', '" 5000 5', '" 499 5', '" 50 5', '" 503', '"503 5', '" +503 5', '" 200 5 " 503 5', '" 503 5 "GET /y H" 200 7', '" 99999999503 5']
    lines = lines_df(spark, [*[f'a - - [01/Mar/2024:10:00:00 +0000] "GET /x HTTP/1.1{end}' for end in ends], "", None])
    errors = lambda df: as_sorted(to_requests(df, carry=("line_no",)).filter(in_range(F.col("status"), SERVER_ERROR_RANGE)))
    likely = lines.filter(may_be_server_error(F.col("value")))
    assert len(errors(lines)) >= 4 and errors(likely) == errors(lines)
    assert likely.count() < lines.count()
