"""Storing the request table: round trips, overwrite rules, month reloads,
incremental runs and the one-call ingest and report."""

from __future__ import annotations

import hmac
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import as_sorted, lines_df
from loglens.operators import metrics
from loglens.operators.parse import to_requests
from loglens.operators.validate import EmptyLogError, require_non_empty
from loglens.plans import ingest
from loglens.schema import LOG_LINES_SCHEMA, STORED_COLUMNS
from loglens.sources.logs import read_log_lines, read_stored_requests, read_text_log


def _fresh(scratch: str, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


LINES = [
    'a - - [31/Jan/2024:23:30:00 -0800] "GET /x HTTP/1.1" 200 5',
    'b - - [15/Feb/2024:10:00:00 +0000] "GET /y HTTP/1.1" 404 -',
    'b - - [15/Feb/2024:10:00:00 +0000] "GET /y HTTP/1.1" 404 -',
    'c - - [04/Mar/2024:10:00:00] "GET /z HTTP/1.1" 200 7',
    "junk",
    "",
]


def test_round_trip_keeps_every_row_and_the_null_month(spark, scratch):
    target = os.path.join(_fresh(scratch, "rt"), "t")
    lines = lines_df(spark, LINES)
    stored = ingest.ingest_access_log(lines, target)
    assert as_sorted(stored) == as_sorted(to_requests(lines))
    folders = sorted(n for n in os.listdir(target) if n.startswith("load_month="))
    assert folders == ["load_month=2024-02", "load_month=__HIVE_DEFAULT_PARTITION__"]
    months = {r.load_month for r in stored.collect()}
    assert months == {"2024-02", None}


def test_overwrite_drops_absent_months_and_rerun_is_stable(spark, scratch):
    target = os.path.join(_fresh(scratch, "ow"), "t")
    ingest.ingest_access_log(lines_df(spark, LINES), target)
    only_march = lines_df(spark, ['d - - [04/Mar/2024:10:00:00 +0000] "GET /w HTTP/1.1" 200 1'])
    first = as_sorted(ingest.ingest_access_log(only_march, target))
    second = as_sorted(ingest.ingest_access_log(only_march, target))
    assert first == second and len(first) == 1 and first[0][STORED_COLUMNS.index("load_month")] == "2024-03"


def test_empty_log_is_rejected(spark, scratch):
    empty = spark.createDataFrame([], LOG_LINES_SCHEMA)
    with pytest.raises(EmptyLogError):
        require_non_empty(empty)
    target = os.path.join(_fresh(scratch, "empty"), "t")
    with pytest.raises(EmptyLogError):
        ingest.ingest_access_log(empty, target)
    assert not os.path.exists(target)
    assert require_non_empty(lines_df(spark, [""])).count() == 1


def test_missing_input_names_the_path(spark, scratch):
    missing = os.path.join(scratch, "no-such-log")
    with pytest.raises(AnalysisException, match="no-such-log"):
        ingest.ingest_uri(spark, "file://" + missing, "file://" + os.path.join(scratch, "never"))
    assert not os.path.exists(os.path.join(scratch, "never"))


def test_uri_round_trip(spark, scratch):
    src = os.path.join(_fresh(scratch, "uri"), "lines")
    lines_df(spark, LINES).write.parquet(src)
    out = "file://" + os.path.join(_fresh(scratch, "uri-out"), "t")
    assert as_sorted(ingest.ingest_uri(spark, "file://" + src, out)) == as_sorted(to_requests(lines_df(spark, LINES)))


def test_unpartitioned_table_replaces_everything(spark, scratch):
    target = os.path.join(_fresh(scratch, "flat"), "t")
    ingest.ingest_access_log_unpartitioned(lines_df(spark, LINES), target)
    again = ingest.ingest_access_log_unpartitioned(lines_df(spark, LINES[:2]), target)
    assert again.count() == 2
    assert not any(name.startswith("load_month=") for name in os.listdir(target))


def test_readback_with_month_filter_prunes_partitions(spark, scratch):
    target = os.path.join(_fresh(scratch, "prune"), "t")
    ingest.ingest_access_log(lines_df(spark, LINES), target)
    df = read_stored_requests(spark, target, months=["2024-02"])
    assert df.count() == 3
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_month" in plan


def _file_bytes(folder: str) -> dict[str, bytes]:
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(root, f), "rb") as fh:
                    out[os.path.relpath(os.path.join(root, f), folder)] = fh.read()
    return out


def test_reload_replaces_only_the_month(spark, scratch):
    target = os.path.join(_fresh(scratch, "reload"), "t")
    base = [
        'a - - [10/Feb/2024:10:00:00 +0000] "GET /f HTTP/1.1" 200 1',
        'a - - [10/Mar/2024:10:00:00 +0000] "GET /old HTTP/1.1" 200 1',
        "junk",
    ]
    ingest.ingest_access_log(lines_df(spark, base), target)
    before = {k: v for k, v in _file_bytes(target).items() if "2024-03" not in k}
    redelivery = [
        'a - - [10/Mar/2024:10:00:00 +0000] "GET /new HTTP/1.1" 200 1',
        'a - - [11/Mar/2024:10:00:00 +0000] "GET /added HTTP/1.1" 200 1',
        'a - - [29/Feb/2024:23:59:00 +0000] "GET /feb HTTP/1.1" 200 1',
        "junk",
    ]
    for _ in range(2):
        table = ingest.reload_log_month(target, lines_df(spark, redelivery), "2024-03")
        paths = sorted(((r.load_month or ""), r.path) for r in table.collect())
        assert paths == [("", ""), ("2024-02", "/f"), ("2024-03", "/added"), ("2024-03", "/new")]
    after = {k: v for k, v in _file_bytes(target).items() if "2024-03" not in k}
    assert after == before


def test_reload_with_nothing_for_the_month_empties_it(spark, scratch):
    target = os.path.join(_fresh(scratch, "reload-empty"), "t")
    ingest.ingest_access_log(lines_df(spark, ['a - - [10/Mar/2024:10:00:00 +0000] "GET /old HTTP/1.1" 200 1']), target)
    table = ingest.reload_log_month(target, lines_df(spark, ["junk"]), "2024-03")
    assert table.count() == 0


def _timed_lines(spark, n=30):
    rows = []
    for i in range(n):
        received = datetime(2024, 3, 1 + i // 3, 12, 0, 0)
        rows.append(("f", i, received, f'h{i % 4} - - [0{1 + (i % 9)}/Mar/2024:10:00:00 +0000] "GET /p{i} HTTP/1.1" 200 {i}'))
    rows.append(rows[5])
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def test_incremental_runs_load_each_line_once(spark, scratch):
    target = os.path.join(_fresh(scratch, "incr"), "t")
    lines = _timed_lines(spark)
    for day in (3, 5, 5, 9, 20):
        table = ingest.incremental_ingest(lines, target, datetime(2024, 3, day, 23, 0, 0))
    assert as_sorted(table) == as_sorted(to_requests(lines))


def test_incremental_cut_offs_with_and_without_a_zone(spark, scratch):
    lines, target = _timed_lines(spark), os.path.join(scratch, "zones")
    ahead = timezone(timedelta(hours=5))
    for cutoff in (datetime(2024, 3, 3, 23, tzinfo=ahead), datetime(2024, 3, 8, 23), datetime(2024, 3, 30, 23, tzinfo=ahead)):
        table = ingest.incremental_ingest(lines, target, cutoff)
    assert table.count() == lines.count()
    with pytest.raises(ValueError):
        ingest.incremental_ingest(lines, target, datetime(2024, 3, 1, tzinfo=ahead))


def test_incremental_restart_after_a_failed_run(spark, scratch):
    target = os.path.join(_fresh(scratch, "incr-fail"), "t")
    lines = _timed_lines(spark)
    ingest.incremental_ingest(lines, target, datetime(2024, 3, 3, 23, 0, 0))
    # A run that wrote its rows but died before recording progress.
    rows = to_requests(lines.filter(
        (F.col("received_at") > F.lit(datetime(2024, 3, 3, 23))) & (F.col("received_at") <= F.lit(datetime(2024, 3, 6, 23)))
    )).withColumn(ingest.BATCH_COLUMN, F.lit(ingest._batch_id(datetime(2024, 3, 3, 23))))
    rows.select(*STORED_COLUMNS, ingest.BATCH_COLUMN).write.mode("append").partitionBy(
        "load_month", ingest.BATCH_COLUMN
    ).parquet(target)
    table = ingest.incremental_ingest(lines, target, datetime(2024, 3, 8, 23, 0, 0))
    table = ingest.incremental_ingest(lines, target, datetime(2024, 3, 30, 23, 0, 0))
    assert as_sorted(table) == as_sorted(to_requests(lines))
    with pytest.raises(ValueError):
        ingest.incremental_ingest(lines, target, datetime(2024, 3, 1))


def test_ingest_and_report_describes_the_stored_rows(spark, scratch):
    run = _fresh(scratch, "report")
    lines = lines_df(spark, LINES)
    report = ingest.ingest_and_report(lines, os.path.join(run, "t"), os.path.join(run, "r"))
    stored = read_stored_requests(spark, os.path.join(run, "t"))
    assert as_sorted(report) == as_sorted(metrics.access_log_report(stored))
    assert os.path.exists(os.path.join(run, "r", "_SUCCESS"))


def test_text_log_reader(spark, scratch):
    folder = _fresh(scratch, "text")
    with open(os.path.join(folder, "access.log"), "w") as fh:
        fh.write("\n".join(LINES[:3]))
    df = read_text_log(spark, folder)
    assert [r.value for r in df.collect()] == LINES[:3]
    assert df.first().log_file.endswith("access.log")


def test_stored_table_reads_back_from_data_folder(spark, small_dir, scratch):
    lines = read_log_lines(spark, f"{small_dir}/log_lines.parquet")
    target = os.path.join(_fresh(scratch, "sf"), "t")
    stored = ingest.ingest_access_log(lines, target)
    assert stored.count() == lines.count()
    assert as_sorted(stored) == as_sorted(to_requests(lines))


def test_zero_byte_text_log_is_rejected(spark, scratch):
    folder = _fresh(scratch, "zero")
    open(os.path.join(folder, "access.log"), "w").close()
    with pytest.raises(EmptyLogError):
        require_non_empty(read_text_log(spark, folder))


def test_text_log_to_table_and_report(spark, scratch):
    """A made-up log over two files, with a blank line and one that is no request."""
    run = _fresh(scratch, "text-log")
    text, table, report = (os.path.join(run, p) for p in ("text", "table", "report"))
    os.makedirs(text)
    line = '{} - - [{}/Apr/2024:10:00:00 +0000] "GET {} HTTP/1.1" {} {}\n'
    with open(os.path.join(text, "a.log"), "w") as f:
        f.write(line.format("b", "08", "/x", 404, 10) + "\n" + line.format("a", "09", "/x", 200, 31))
    with open(os.path.join(text, "b.log"), "w") as f:
        f.write("started\r\n" + line.format("a", "09", "/y.png", 200, "-"))
    saved = ingest.text_log_to_report(spark, text, table, report)
    stored = read_stored_requests(spark, table).collect()
    assert sorted((r.ip, r.path, r.load_month) for r in stored if r.is_parsed) == [("a", "/x", "2024-04"), ("a", "/y.png", "2024-04"), ("b", "/x", "2024-04")]
    assert len(stored) == 5
    answers = {(r.metric, r.rank): (r.key, r.value) for r in saved.collect()}
    assert answers["top_endpoints", 2] == ("/x", 2) and answers["total_bytes", None][1] == 41
    assert answers["top_client_error_weekday", 1] == ("Monday", 1)


def test_missing_or_empty_text_log_writes_nothing(spark, scratch):
    run = _fresh(scratch, "no-log")
    empty, table, report = (os.path.join(run, p) for p in ("empty.log", "table", "report"))
    os.makedirs(run, exist_ok=True)
    open(empty, "w").close()
    for text in (empty, os.path.join(run, "missing")):
        with pytest.raises(Exception):
            ingest.text_log_to_report(spark, text, table, report)
    assert not os.path.exists(table) and not os.path.exists(report)


def test_pseudonyms_are_keyed_digests(spark, scratch):
    rows = to_requests(lines_df(spark, LINES))
    copy = ingest.export_pseudonymised(rows, os.path.join(_fresh(scratch, "pseudonyms"), "t"), "k")
    digest = lambda ip: hmac.new(b"k", ip.encode(), "sha256").hexdigest() if ip else ""
    assert sorted(r.client for r in copy.collect()) == sorted(digest(r.ip) for r in rows.collect())
    with pytest.raises(ValueError, match="secret key"):
        ingest.export_pseudonymised(rows, "unused", "")


def test_rebalanced_write_keeps_every_row(spark, scratch):
    from loglens.operators.parse import stored_columns
    from loglens.sources.tables import write_partitioned

    target = os.path.join(_fresh(scratch, "rebalance"), "t")
    rows = stored_columns(to_requests(lines_df(spark, LINES)))
    write_partitioned(rows, target, rebalance=True)
    assert as_sorted(read_stored_requests(spark, target)) == as_sorted(rows)


def test_missing_table_format_fails_loudly(spark, scratch):
    target = os.path.join(_fresh(scratch, "delta"), "t")
    with pytest.raises(Exception, match="(?i)delta"):
        ingest.ingest_access_log_unpartitioned(lines_df(spark, LINES), target, fmt="delta")


def test_reload_of_an_unaddressable_empty_month_is_refused(spark, scratch):
    target = os.path.join(_fresh(scratch, "reload-bad"), "t")
    ingest.ingest_access_log(lines_df(spark, LINES), target)
    with pytest.raises(ValueError):
        ingest.reload_log_month(target, lines_df(spark, ["junk"]), "03/2024")
