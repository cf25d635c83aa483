"""Line grammar, typed fields and the two clocks (instant and written day)."""

from __future__ import annotations

import re
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import lines_df
from loglens.functions import parsing as P
from loglens.operators.parse import parse_access_log, to_requests
from loglens.sources.logs import read_log_lines

T = "[04/Mar/2024:10:00:00 +0000]"


def _one(spark, line: str):
    rows = to_requests(lines_df(spark, [line])).withColumn(
        "log_date", P.log_date(F.col("timestamp"))
    ).withColumn("weekday", P.weekday_name(F.col("log_date"))).collect()
    assert len(rows) == 1
    return rows[0]


def test_columns_and_fields_of_a_combined_line(spark):
    """A made-up line with an IPv6 client, a user, an odd method and a query string."""
    df = to_requests(lines_df(spark, ['2001:db8::7 - ann [29/Feb/2024:23:59:59 -0100] "PURGE /x?q=[1] HTTP/2" 207 42 "-" "cli/1"']))
    assert df.columns == ["ip", "timestamp", "method", "path", "status", "size", "event_time", "load_month", "is_parsed"]
    r = df.first()
    assert (r.ip, r.method, r.path, r.status, r.size, r.load_month) == ("2001:db8::7", "PURGE", "/x?q=[1]", 207, 42, "2024-03")


def test_urls_with_many_brackets_parse_fast(spark):
    query = "&".join(["f[]=1"] * 1500)
    lines = [f'h - - {T} "GET /s?{query} HTTP/1.1" 200 {end}' for end in ("7", "")] * 5
    start = time.monotonic()
    rows = to_requests(lines_df(spark, lines)).collect()
    assert [r.is_parsed for r in rows] == [True, False] * 5
    assert time.monotonic() - start < 30


def test_dash_size_is_zero(spark):
    r = _one(spark, f'h - - {T} "GET /a HTTP/1.1" 304 -')
    assert r.size == 0 and r.status == 304 and r.is_parsed


@pytest.mark.parametrize("token", ["abc", "12.5", "0x1F", "NaN", "1e3", "", "+", "１２"])
def test_non_integer_size_is_null(spark, token):
    line = f'h - - {T} "GET /a HTTP/1.1" 200 {token}'.rstrip()
    r = _one(spark, line)
    assert r.size is None


def test_large_and_signed_sizes_are_kept(spark):
    assert _one(spark, f'h - - {T} "GET /a HTTP/1.1" 200 3000000000').size == 3_000_000_000
    assert _one(spark, f'h - - {T} "GET /a HTTP/1.1" 200 -1').size == -1
    assert _one(spark, f'h - - {T} "GET /a HTTP/1.1" 200 99999999999999999999').size is None


@pytest.mark.parametrize(
    "line",
    ["junk", "", f' h - - {T} "GET /a HTTP/1.1" 200 5', f'h - - {T} "-" 408 -', "\x16\x03\x01 made-up handshake bytes"],
)
def test_unmatched_lines_are_kept_blank(spark, line):
    r = _one(spark, line)
    assert (r.ip, r.timestamp, r.method, r.path) == ("", "", "", "")
    assert r.status is None and r.size is None and r.event_time is None and r.load_month is None
    assert r.is_parsed is False


def test_combined_tail_ipv6_and_odd_path(spark):
    r = _one(spark, f'::1 - u {T} "POST /a[1] HTTP/2" 201 5 "-" "agent/1.0"')
    assert (r.ip, r.method, r.path, r.status, r.size) == ("::1", "POST", "/a[1]", 201, 5)


def test_missing_protocol(spark):
    assert _one(spark, f'h - - {T} "GET /a" 200 5').path == "/a"


def test_last_bracket_group_is_the_time(spark):
    r = _one(spark, f'h [x] - - {T} "GET /a HTTP/1.1" 200 5')
    assert r.timestamp == "04/Mar/2024:10:00:00 +0000"


def test_two_clocks_near_month_end(spark):
    r = _one(spark, 'h - - [31/Jan/2024:23:30:00 -0800] "GET /a HTTP/1.1" 404 5')
    assert r.log_date == date(2024, 1, 31)
    assert r.weekday == "Wednesday"
    assert r.event_time == datetime(2024, 2, 1, 7, 30, 0)
    assert r.load_month == "2024-02"


def test_impossible_date_counts_as_day_but_has_no_time(spark):
    r = _one(spark, 'h - - [31/Feb/2024:10:00:00 +0000] "GET /a HTTP/1.1" 404 5')
    assert P.DAY_FORMAT and r.log_date is None and r.event_time is None and r.load_month is None
    day = lines_df(spark, ["x"]).select(P.log_day(F.lit("31/Feb/2024:10:00:00 +0000"))).first()[0]
    assert day == "31/Feb/2024"


def test_no_offset_gives_no_instant_but_a_weekday(spark):
    r = _one(spark, 'h - - [04/Mar/2024:10:00:00] "GET /a HTTP/1.1" 404 5')
    assert r.event_time is None and r.load_month is None and r.weekday == "Monday"


@pytest.mark.parametrize(
    "text",
    ["4/Mar/2024:10:00:00 +0000", "04/Mar/2024 10:00:00 +0000", "04/Mar/2024:10:00:00 +05:30", ""],
)
def test_near_miss_times_are_null(spark, text):
    r = _one(spark, f'h - - [{text}] "GET /a HTTP/1.1" 200 5')
    assert r.event_time is None


def test_lower_case_month_parses(spark):
    r = _one(spark, 'h - - [04/mar/2024:10:00:00 +0100] "GET /a HTTP/1.1" 200 5')
    assert r.event_time == datetime(2024, 3, 4, 9, 0, 0)
    assert r.log_date == date(2024, 3, 4)


def test_month_label_format_parameter(spark):
    df = to_requests(lines_df(spark, [f'h - - {T} "GET /a HTTP/1.1" 200 5']), month_format="MM/yyyy")
    assert df.first().load_month == "03/2024"


def test_results_do_not_depend_on_session_time_zone(spark):
    line = 'h - - [31/Jan/2024:23:30:00 -0800] "GET /a HTTP/1.1" 404 5'
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = to_requests(lines_df(spark, [line])).select(
            "load_month", P.utc_hour_of_day(F.col("event_time")).alias("h"), F.unix_seconds("event_time").alias("s")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.load_month == "2024-02" and r.h == 7 and r.s == int(datetime(2024, 2, 1, 7, 30).timestamp() - datetime(1970, 1, 1).timestamp())


def test_ansi_mode_does_not_break_dirty_lines(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    values = ["junk", f'h - - {T} "GET /a HTTP/1.1" 200 abc', 'h - - [31/Feb/2024:10:00:00 +0000] "GET /a HTTP/1.1" 404 5']
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert to_requests(lines_df(spark, values)).count() == 3
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


# The line grammar translated for Python's re, with Java's rule that '.'
# stops at any line terminator.
_DOT = "[^\n\r\u0085\u2028\u2029]"
_GRAMMAR = re.compile(
    r"^(\S+)" + _DOT + r"*\[(" + _DOT + r"*?)\]" + _DOT + r'*"(\w+)\s+([^\s]+)[^"]*"\s+(\d+)\s+(\S+)',
    re.ASCII,
)


def test_grammar_matches_brute_force_on_odd_table(spark, odd_dir):
    path = f"{odd_dir}/log_lines.parquet"
    got = parse_access_log(read_log_lines(spark, path)).collect()
    expected: dict = {}
    for r in pq.read_table(path).to_pylist():
        m = _GRAMMAR.match(r["value"])
        fields = (*m.groups(), True) if m else ("",) * 6 + (False,)
        expected.setdefault((r["log_file"], r["line_no"]), []).append(fields)
    actual: dict = {}
    for r in got:
        actual.setdefault((r.log_file, r.line_no), []).append(
            (r.ip, r.timestamp, r.method, r.path, r.status, r.size, r.is_parsed)
        )
    assert len(got) == sum(len(v) for v in expected.values())
    bad = [k for k in expected if sorted(expected[k]) != sorted(actual.get(k, []))]
    assert bad == []


def test_plan_has_no_python_and_reads_only_the_line(spark, odd_dir):
    df = to_requests(read_log_lines(spark, f"{odd_dir}/log_lines.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def _fuzz_lines(n: int, seed: int) -> list[str]:
    # Made-up lines for the test: random mixes of the characters the grammar
    # cares about, and mutations of well-formed lines.
    import random

    rng = random.Random(seed)
    pieces = ["a", "1", "200", " ", "\t", "-", "[", "]", '"', "GET", "/p", "x[y", '"q', "HTTP/1.1",
              "\r", " ", "é", T, '"GET /a HTTP/1.1"', "404", "?", "_"]
    base = [f'h - - {T} "GET /a HTTP/1.1" 200 5', f'h [x] - - {T} "GET /a" 200 5 "-" "ag"']
    out = []
    for i in range(n):
        if i % 2:
            out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))))
        else:
            s = rng.choice(base)
            for _ in range(rng.randint(1, 4)):
                j = rng.randint(0, len(s))
                s = s[:j] + rng.choice(pieces) + s[j + rng.randint(0, 2):]
            out.append(s)
    return out


def test_grammar_matches_brute_force_on_fuzzed_lines(spark):
    values = _fuzz_lines(4000, seed=11)
    got = parse_access_log(lines_df(spark, values)).orderBy("line_no").collect()
    for v, r in zip(values, got):
        m = _GRAMMAR.match(v)
        expected = (*m.groups(), True) if m else ("",) * 6 + (False,)
        assert (r.ip, r.timestamp, r.method, r.path, r.status, r.size, r.is_parsed) == expected, repr(v)


def test_long_line_without_closing_quote_parses_fast(spark):
    import time

    # A made-up truncated request with a very long target and no closing quote.
    line = f'10.0.0.1 - - {T} "GET /api?token=' + "Ab3" * 20000 + " more words here"
    df = parse_access_log(lines_df(spark, [line] * 8))
    start = time.perf_counter()
    rows = df.collect()
    assert time.perf_counter() - start < 20
    assert all(not r.is_parsed for r in rows)
