"""Merging redelivered lines, migrating an earlier load, and compacting months."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import as_sorted, bronze_df, lines_df
from loglens.operators.validate import MissingColumnsError
from loglens.plans import ingest, upkeep
from loglens.schema import LOG_LINES_SCHEMA
from loglens.sources import rewrites
from loglens.sources.logs import read_stored_requests
from loglens.sources.tables import write_partitioned


@pytest.fixture
def target(scratch):
    return os.path.join(tempfile.mkdtemp(prefix="upkeep-", dir=scratch), "requests")


def request(client: str, day: str) -> str:
    return f'{client} - - [{day}:10:00:00 +0000] "GET /x HTTP/1.1" 200 5'


def delivered(spark, day: int, lines: dict[int, str]):
    rows = [("edge", number, datetime(2024, 7, day), value) for number, value in lines.items()]
    return spark.createDataFrame(rows + rows[:1], LOG_LINES_SCHEMA)  # the first line comes twice


def clients(table) -> dict[int, tuple]:
    rows = table.collect()
    assert len({r.line_no for r in rows}) == len(rows)
    return {r.line_no: (r.ip, r.load_month) for r in rows}


def test_merge_keeps_the_newest_version_of_each_line(spark, target):
    first = {1: request("a", "01/Mar/2024"), 2: request("b", "01/Apr/2024"), 3: request("c", "01/May/2024"), 4: "junk"}
    upkeep.store_deliveries(delivered(spark, 5, first), target)
    again = delivered(spark, 6, {2: request("B", "02/Mar/2024"), 4: request("d", "01/May/2024"), 5: "more junk"})
    expected = {1: ("a", "2024-03"), 2: ("B", "2024-03"), 3: ("c", "2024-05"), 4: ("d", "2024-05"), 5: ("", None)}
    for _ in range(2):
        assert clients(upkeep.merge_deliveries(again, target)) == expected
    late = delivered(spark, 5, {2: request("old", "02/Mar/2024"), 3: request("tie", "01/May/2024")})
    assert clients(upkeep.merge_deliveries(late, target)) == expected | {3: ("tie", "2024-05")}


def test_merge_leaves_other_months_files_alone(spark, target):
    upkeep.store_deliveries(delivered(spark, 5, {1: request("a", "01/Mar/2024"), 2: request("b", "01/Apr/2024")}), target)
    april = os.path.join(target, "load_month=2024-04")
    before = sorted(os.listdir(april))
    upkeep.merge_deliveries(delivered(spark, 6, {1: request("A", "01/Mar/2024")}), target)
    assert sorted(os.listdir(april)) == before


def test_migration_adds_each_row_once(spark, scratch, target):
    load = tempfile.mkdtemp(prefix="load-", dir=scratch) + "/load"
    same = ("a", "01/Mar/2024:10:00:00 +0000", "GET", "/x", "200", 5)
    bronze_df(spark, [same, same, ("", "", "", "", "", None)]).write.parquet(load)
    ingest.ingest_access_log(lines_df(spark, [request("a", "01/Mar/2024")]), target)
    once = as_sorted(upkeep.migrate_earlier_load(spark, load, target))
    assert len(once) == 4 and len(set(once)) == 2
    assert as_sorted(upkeep.migrate_earlier_load(spark, load, target)) == once


def test_migration_names_missing_columns(spark, scratch, target):
    load = tempfile.mkdtemp(prefix="load-", dir=scratch) + "/load"
    bronze_df(spark, []).drop("status").write.parquet(load)
    with pytest.raises(MissingColumnsError, match="status"):
        upkeep.migrate_earlier_load(spark, load, target)


def small_files(spark, target, appends: int = 3):
    lines = lines_df(spark, [request("a", "01/Mar/2024"), request("b", "01/Apr/2024"), "junk", "junk"])
    for _ in range(appends):
        write_partitioned(upkeep.newest_deliveries(lines).repartition(2), target, mode="append")
    return as_sorted(upkeep.read_delivered_lines(spark, target))


def test_compaction_keeps_rows_and_leaves_one_file(spark, target):
    rows = small_files(spark, target)
    counts = {r.load_month: r for r in upkeep.compact_months(spark, target).collect()}
    assert {m: r.requests for m, r in counts.items()} == {"2024-03": 3, "2024-04": 3, None: 6}
    assert all(r.files_before >= 3 and r.files_after == 1 for r in counts.values())
    assert as_sorted(upkeep.read_delivered_lines(spark, target)) == rows
    files = sorted(os.listdir(os.path.join(target, "load_month=2024-03")))
    assert all(r.files_before == r.files_after == 1 for r in upkeep.compact_months(spark, target).collect())
    assert sorted(os.listdir(os.path.join(target, "load_month=2024-03"))) == files


def test_large_months_keep_several_files(spark, target):
    rows = small_files(spark, target, 6)
    size = rewrites.month_files(spark, target)["2024-03"].size
    done = upkeep.compact_months(spark, target, target_bytes=size // 2).collect()
    assert all(1 <= r.files_after < r.files_before for r in done)
    assert as_sorted(upkeep.read_delivered_lines(spark, target)) == rows


def test_a_stopped_merge_is_finished(spark, target, monkeypatch):
    """A line moves to another month, and its old month is left without any."""
    upkeep.store_deliveries(delivered(spark, 5, {1: request("a", "01/Mar/2024"), 2: request("b", "01/Apr/2024")}), target)
    again = delivered(spark, 6, {1: request("A", "01/Apr/2024")})
    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "_place", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.merge_deliveries(again, target)
    rewrites.finish_rewrite(spark, target)
    assert clients(upkeep.read_delivered_lines(spark, target)) == {1: ("A", "2024-04"), 2: ("b", "2024-04")}
    assert clients(upkeep.merge_deliveries(again, target)) == {1: ("A", "2024-04"), 2: ("b", "2024-04")}


@pytest.mark.parametrize("lost", ["nothing", "a month"])
def test_a_stopped_compaction_is_finished(spark, target, monkeypatch, lost):
    rows = small_files(spark, target)

    def stop(spark, table_path, target_bytes):
        if lost == "a month":  # stopped between removing the old files and placing the new ones
            write_partitioned(rewrites.read_months(spark, os.path.join(table_path, rewrites.COPY_FOLDER)).where("load_month = '2024-03'").drop(rewrites.EMPTIED).limit(1), table_path, overwrite_mode="dynamic")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "_place", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upkeep.compact_months(spark, target)
    assert all(r.files_after == 1 for r in upkeep.compact_months(spark, target).collect())
    assert as_sorted(upkeep.read_delivered_lines(spark, target)) == rows
    assert read_stored_requests(spark, target).count() == len(rows)


def test_compaction_reads_the_stored_rows_once(spark, target):
    rows = small_files(spark, target)
    known = last_execution(spark)
    upkeep.compact_months(spark, target).collect()
    scans = re.findall(r"Scan parquet[^\n]*\nOutput[^\n]*\btimestamp#.*?\nLocation: ([^\n]*)", plans_since(spark, known), re.DOTALL)
    assert len([s for s in scans if rewrites.COPY_FOLDER not in s]) == 1
    assert as_sorted(upkeep.read_delivered_lines(spark, target)) == rows


@pytest.mark.parametrize("fault", ["a lost row", "a changed row", "a moved row", "an append"])
def test_a_wrong_copy_leaves_the_table_unchanged(spark, target, monkeypatch, fault):
    """The faults are made up for this test."""
    rows = small_files(spark, target)
    extra = rewrites.read_months(spark, target).limit(1).localCheckpoint() if fault == "an append" else None

    def write(df, path, **options):
        first = F.col("line_no") == 1
        if fault == "a lost row":
            df = df.where(~F.coalesce(first, F.lit(False)))
        elif fault == "a changed row":
            df = df.withColumn("ip", F.when(first, "other").otherwise(F.col("ip")))
        elif fault == "a moved row":
            df = df.withColumn("load_month", F.when(first, "2023-01").otherwise(F.col("load_month")))
        write_partitioned(df, path, **options)
        if extra is not None:
            write_partitioned(extra, target, mode="append")

    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "write_partitioned", write)
        with pytest.raises(RuntimeError, match="the table is unchanged"):
            upkeep.compact_months(spark, target)
    left = as_sorted(upkeep.read_delivered_lines(spark, target))
    assert len(left) == len(rows) + (extra is not None) and set(left) == set(rows)


def test_erasing_clients(spark, target):
    """Requests up to the last time a client asked go; no data file holds them any more."""
    lines = [request("A.example", "01/Mar/2024"), request("a.example", "20/Mar/2024"), request("b", "01/Apr/2024"), "junk", "junk", request("c", "01/May/2024")]
    lines += ['b - - [no time] "GET /a.example HTTP/1.1" 200 5', request("c", "01/May/2024")]
    ingest.ingest_access_log(lines_df(spark, lines), target)
    may = sorted(os.listdir(os.path.join(target, "load_month=2024-05")))
    asked = [(" a.EXAMPLE\t", datetime(2024, 3, 10)), ("a.example", datetime(2024, 3, 2)), ("b", datetime(2024, 5, 1)), ("", datetime(2025, 1, 1)), (" ", datetime(2025, 1, 1))]
    erasures = spark.createDataFrame(asked, "client string, requested_at timestamp")
    for _ in range(2):
        left = upkeep.erase_clients(erasures, target)
        assert sorted((r.ip, r.load_month or "") for r in left.collect()) == [("", ""), ("", ""), ("a.example", "2024-03"), ("c", "2024-05"), ("c", "2024-05")]
    assert sorted(os.listdir(os.path.join(target, "load_month=2024-05"))) == may
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(target)
    assert sorted(r.ip for r in files.select("ip").collect()) == ["", "", "a.example", "c", "c"]


def test_a_stopped_erasure_is_finished(spark, target, monkeypatch):
    ingest.ingest_access_log(lines_df(spark, [request("a", "01/Mar/2024"), request("b", "01/Mar/2024")]), target)
    erasures = spark.createDataFrame([("a", datetime(2024, 4, 1))], "client string, requested_at timestamp")
    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "_place", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_clients(erasures, target)
    assert [r.ip for r in upkeep.erase_clients(erasures, target).collect()] == ["b"]


def executions(spark) -> list:
    """The latest executions; Spark forgets the oldest ones."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [runs.apply(i) for i in range(runs.size())]


def last_execution(spark) -> int:
    return max((run.executionId() for run in executions(spark)), default=-1)


def plans_since(spark, known: int) -> str:
    return "\n".join(run.physicalPlanDescription() for run in executions(spark) if run.executionId() > known)


def test_rewritten_months_are_not_sorted(spark, target):
    """A task that writes a large file would have to hold all its rows to sort them."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    lines = lines_df(spark, [request(c, f"01/{m}/2024") for c in "abc" for m in ("Mar", "Apr")])
    known = last_execution(spark)
    ingest.ingest_access_log(lines, target)
    asked = spark.createDataFrame([("a", datetime(2024, 5, 1))], "client string, requested_at timestamp")
    assert upkeep.erase_clients(asked, target).count() == 4
    upkeep.compact_months(spark, target).collect()
    plans = plans_since(spark, known)
    assert "WriteFiles" in plans and not re.search(r"Arguments: \[load_month#\d+ ASC", plans)
    assert spark.conf.get(setting) == before


def test_many_deliveries_are_merged_in_small_parts(spark, target, monkeypatch):
    monkeypatch.setattr(upkeep, "TASK_LINES", 2)
    monkeypatch.setattr(upkeep, "FEW_LINES", 1)
    first = delivered(spark, 5, {i: request(f"a{i}", "01/Mar/2024") for i in range(9)})
    assert upkeep.newest_deliveries(first).rdd.getNumPartitions() == 5
    upkeep.store_deliveries(first, target)
    merged = clients(upkeep.merge_deliveries(delivered(spark, 6, {3: request("b", "01/Apr/2024"), 20: "junk"}), target))
    assert merged == {i: (f"a{i}", "2024-03") for i in range(9)} | {3: ("b", "2024-04"), 20: ("", None)}
