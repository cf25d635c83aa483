"""Visits and consecutive-page edges against brute force, over time slices of
several lengths."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loglens.operators import sequences
from loglens.operators.parse import to_requests
from loglens.sources.logs import read_log_lines

GAP = timedelta(minutes=30)


def _brute_sessions(rows):
    by_ip = defaultdict(list)
    for r in rows:
        by_ip[r["ip"]].append(r)
    out = {}
    for ip, items in by_ip.items():
        items.sort(key=lambda r: (r["event_time"], r["log_file"], r["line_no"]))
        current = None
        prev = None
        for r in items:
            if prev is None or r["event_time"] - prev > GAP:
                current = [r["event_time"], r["event_time"], 0, set(), None]
                out[(ip, r["event_time"])] = current
            current[1] = r["event_time"]
            current[2] += 1
            current[3].add(r["path"])
            if r["size"] is not None:
                current[4] = (current[4] or 0) + r["size"]
            prev = r["event_time"]
    return {k: (v[1], v[2], len(v[3]), v[4]) for k, v in out.items()}


def _usable(df):
    return df.filter(F.col("is_parsed") & (F.col("ip") != "") & F.col("event_time").isNotNull())


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir):
    lines = read_log_lines(spark, f"{odd_dir}/log_lines.parquet")
    rows = _usable(to_requests(lines, carry=("log_file", "line_no"))).select(
        "ip", "event_time", "log_file", "line_no", "path", "size", "is_parsed"
    )
    return rows.cache()


@pytest.mark.parametrize("slice_seconds", [600, 3600, 10**9])
def test_sessions_match_brute_force(spark, odd_rows, slice_seconds):
    got = sequences.sessionize_requests(odd_rows, slice_seconds=slice_seconds).collect()
    expected = _brute_sessions([r.asDict() for r in odd_rows.collect()])
    actual = {
        (r.ip, r.session_start): (r.session_end, r.requests, r.distinct_paths, r.bytes) for r in got
    }
    assert len(got) == len(actual)
    assert actual == expected


def test_busy_client_is_split_into_slices(spark, odd_rows):
    sliced = sequences.with_slice(odd_rows, "event_time")
    per_ip = sliced.groupBy("ip").agg(F.countDistinct(sequences.SLICE).alias("slices"), F.count("*").alias("n"))
    busiest = per_ip.orderBy(F.desc("n")).first()
    assert busiest.slices > 10
    assert sliced.groupBy("ip", sequences.SLICE).count().agg(F.max("count")).first()[0] < busiest.n / 5


ROW = "ip string, event_time timestamp, log_file string, line_no bigint, path string, size bigint, is_parsed boolean"


def test_client_that_sends_most_rows_in_one_minute(spark):
    t0 = datetime(2024, 3, 4, 10, 59, 30)
    times = [t0 + timedelta(milliseconds=66 * i) for i in range(900)] + [t0 + timedelta(minutes=7 * i * i) for i in range(1, 100)]
    rows = [("burst", t, "f", i, f"/p{i % 7}", i, True) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, ROW)
    got = {(r.ip, r.session_start): (r.session_end, r.requests, r.distinct_paths, r.bytes) for r in sequences.sessionize_requests(df).collect()}
    assert got == _brute_sessions([r.asDict() for r in df.collect()])
    edges = Counter((a[4], b[4]) for a, b in zip(rows, rows[1:]))
    assert {(r.src, r.dst): r.weight for r in sequences.transition_edges(df).collect()} == dict(edges)


def test_exact_gap_stays_in_one_visit(spark):
    t0 = datetime(2024, 3, 4, 10, 0, 0)
    times = [t0, t0 + GAP, t0 + GAP + GAP + timedelta(seconds=1), t0 + GAP + GAP + timedelta(seconds=1)]
    rows = [("h", t, "f", i, "/p", 1, True) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, ROW)
    got = sorted(tuple(r) for r in sequences.sessionize_requests(df, slice_seconds=1).collect())
    assert got == [("h", t0, t0 + GAP, 2, 1, 2), ("h", times[2], times[2], 2, 1, 2)]


def test_session_summary(spark, odd_rows):
    summary = {r.ip: r for r in sequences.session_summary_by_ip(odd_rows, slice_seconds=600).collect()}
    expected = _brute_sessions([r.asDict() for r in odd_rows.collect()])
    per_ip = defaultdict(list)
    for (ip, start), (end, n, _, _) in expected.items():
        per_ip[ip].append(((end - start).total_seconds(), n))
    for ip, visits in per_ip.items():
        r = summary[ip]
        assert r.sessions == len(visits)
        assert r.mean_session_seconds == pytest.approx(sum(v[0] for v in visits) / len(visits))
        assert r.max_session_requests == max(v[1] for v in visits)


def test_transition_edges_match_brute_force(spark, odd_rows):
    got = {(r.src, r.dst): r.weight for r in sequences.transition_edges(odd_rows, slice_seconds=600).collect()}
    by_ip = defaultdict(list)
    for r in odd_rows.collect():
        by_ip[r.ip].append(r)
    expected = Counter()
    for items in by_ip.values():
        items.sort(key=lambda r: (r.event_time, r.log_file, r.line_no))
        for a, b in zip(items, items[1:]):
            expected[(a.path, b.path)] += 1
    assert got == dict(expected)
