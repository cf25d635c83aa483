"""The six standard answers, their parts and the long report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import as_set, bronze_df
from loglens.operators import filters, metrics
from loglens.operators.validate import MissingColumnsError, require_columns

# Made-up requests: tied clients and paths, a size of 0, an offset that puts the
# request on another UTC day, a file name in capitals and an error without a date.
MIXED = [
    ("10.0.0.9", "04/Mar/2024:23:30:00 -0500", "GET", "/cart", "200", 0),
    ("10.0.0.9", "05/Mar/2024:00:10:00 +0000", "POST", "/cart", "403", 300),
    ("10.0.0.10", "05/Mar/2024:08:00:00 +0200", "GET", "/style.CSS?v=2", "200", 700),
    ("10.0.0.10", "05/Mar/2024:08:00:01 +0200", "GET", "/cart/", "499", 5),
    ("zeta", "no date", "GET", "/a", "404", 2),
]


def _row(ip="h", ts="04/Mar/2024:10:00:00 +0000", method="GET", path="/a", status="200", size=1):
    return (ip, ts, method, path, status, size)


@pytest.fixture(scope="module")
def mixed(spark):
    return bronze_df(spark, MIXED)


def test_ties_go_by_key(mixed):
    assert [tuple(r) for r in metrics.top_ips(mixed).collect()] == [("10.0.0.10", 2), ("10.0.0.9", 2), ("zeta", 1)]
    assert [tuple(r) for r in metrics.top_endpoints(mixed).collect()] == [("/cart", 2), ("/a", 1), ("/cart/", 1)]


def test_written_days_count_and_zero_is_not_the_least_size(mixed):
    assert tuple(metrics.unique_stats(mixed).first()) == (3, 2)
    assert tuple(metrics.byte_stats(mixed).first()) == (1007, 700, 2, 201)


def test_errors_fall_on_the_written_weekday(mixed):
    assert tuple(metrics.top_client_error_weekday(mixed).first()) == ("Tuesday", 2)


def test_rank_top_k(mixed):
    rows = [tuple(r) for r in metrics.rank_top_k(mixed).collect()]
    assert rows[0] == ("ips", 1, "10.0.0.10", 2)
    assert [r[1] for r in rows if r[0] == "endpoints"] == [1, 2, 3]
    assert len(rows) == 6


@pytest.mark.parametrize("sizes,expected", [((2, 3), 2), ((3, 4), 4), ((1, 2, 2), 2), ((-3, -2), -2), ((5,), 5)])
def test_mean_rounds_half_to_even(spark, sizes, expected):
    df = bronze_df(spark, [_row(size=s) for s in sizes])
    assert metrics.avg_bytes(df).first()[0] == expected


def test_mean_is_exact_beyond_double_precision(spark):
    big = 2**53 + 1
    df = bronze_df(spark, [_row(size=1)]).select(
        "ip", "timestamp", "method", "path", "status", F.lit(big).cast("bigint").alias("size")
    )
    two = df.unionByName(df.withColumn("size", F.lit(big + 2).cast("bigint")))
    assert metrics.avg_bytes(two).first()[0] == big + 1


def test_zeros_count_in_mean_not_in_minimum(spark):
    df = bronze_df(spark, [_row(size=0), _row(size=4), _row(size=None)])
    assert tuple(metrics.byte_stats(df).first()) == (4, 4, 4, 2)


def test_no_sizes_gives_a_row_of_nulls(spark):
    df = bronze_df(spark, [_row(size=None)])
    assert tuple(metrics.byte_stats(df).first()) == (None, None, None, None)
    zeros = bronze_df(spark, [_row(size=0)])
    assert metrics.min_positive_bytes(zeros).first()[0] is None


def test_no_client_errors_gives_no_row(spark):
    df = bronze_df(spark, [_row(status="200"), _row(status="500")])
    assert metrics.top_client_error_weekday(df).count() == 0


def test_status_bounds(spark):
    df = bronze_df(spark, [_row(status=s) for s in ("399", "400", "499", "500", "", "4x4", "+404")])
    assert sorted(r.status for r in filters.filter_client_errors(df).collect()) == ["+404", "400", "499"]


def test_undated_client_errors_form_a_null_weekday_that_can_win(spark):
    rows = [_row(ts="31/Feb/2024:10:00:00 +0000", status="404")] * 3 + [_row(status="404")]
    df = bronze_df(spark, rows)
    assert as_set(metrics.client_errors_by_weekday(df)) == {(None, 3), ("Monday", 1)}
    assert tuple(metrics.top_client_error_weekday(df).first()) == (None, 3)


def test_ties_break_by_key_bytes_nulls_last(spark):
    rows = [_row(ip=ip) for ip in ("b", "a", "B", "é", "a", "b")] + [_row(ip=None)] * 2
    df = bronze_df(spark, rows)
    assert [tuple(r) for r in metrics.top_ips(df, 4).collect()] == [("a", 2), ("b", 2), (None, 2), ("B", 1)]


def test_distinct_counts_empty_and_null_clients(spark):
    df = bronze_df(spark, [_row(ip=""), _row(ip=None), _row(ip="x"), _row(ip="x")])
    assert metrics.distinct_ip_count(df).first()[0] == 3


def test_days_compare_as_text(spark):
    stamps = ["01/Jan/2024:00:00:00 +0000", "01/JAN/2024:00:00:00 +0000", "31/Feb/2024:00:00:00 +0000", "", "junk"]
    df = bronze_df(spark, [_row(ts=t) for t in stamps])
    assert metrics.distinct_day_count(df).first()[0] == 3
    assert filters.filter_dated_rows(df).count() == 3


@pytest.mark.parametrize(
    "path,kept",
    [
        ("/a.css", False), ("/A.PNG", False), ("/a.js?v=1", False), ("/dl?f=a.png", False), ("/i.JPEG?w=2", False),
        ("/i.html", False), ("/i.php", False), ("/a.json", True), ("/a.svg", True), ("/a.htm", True),
        ("/a.woff2", True), ("/index.php/cart", True), ("/a.css#x", True), ("", True), (None, False),
    ],
)
def test_static_file_rule(spark, path, kept):
    df = bronze_df(spark, [_row(path=path)])
    assert filters.exclude_static_files(df).count() == (1 if kept else 0)


def test_report_layout(mixed):
    rows = metrics.access_log_report(mixed).collect()
    assert len(rows) == 3 + 3 + 6 + 1
    by_metric = {(r.metric, r.rank): (r.key, r.value) for r in rows}
    assert by_metric[("top_ips", 1)] == ("10.0.0.10", 2)
    assert by_metric[("distinct_days", None)] == (None, 2)
    assert by_metric[("avg_bytes", None)] == (None, 201)
    assert by_metric[("top_client_error_weekday", 1)] == ("Tuesday", 2)


def test_report_keeps_null_scalars_and_drops_missing_weekday(spark):
    rows = metrics.access_log_report(bronze_df(spark, [_row(size=None)])).collect()
    metrics_present = {r.metric for r in rows}
    assert "top_client_error_weekday" not in metrics_present
    assert {r.metric: r.value for r in rows if r.rank is None}["min_bytes"] is None


def test_required_columns(spark):
    with pytest.raises(MissingColumnsError):
        require_columns(None)
    only_ip = spark.createDataFrame([("1.1.1.1",)], "ip string")
    with pytest.raises(MissingColumnsError) as err:
        metrics.access_log_report(only_ip)
    assert err.value.missing == ["path", "size", "status", "timestamp"]
    wrong_case = spark.createDataFrame([("a", "b", "c", 1, "200")], "IP string, path string, timestamp string, size int, status string")
    with pytest.raises(MissingColumnsError, match="ip"):
        require_columns(wrong_case)


def test_answers_do_not_depend_on_partitioning(mixed):
    spread = mixed.repartition(5)
    assert as_set(metrics.access_log_report(spread)) == as_set(metrics.access_log_report(mixed.coalesce(1)))


def test_top_k_plan_avoids_a_full_sort(mixed):
    plan = metrics.top_ips(mixed)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
