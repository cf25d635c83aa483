"""Per-client sequences: visits and consecutive page requests.

Both need each client's rows in time order, and one client (an uptime
monitor, a crawler) can hold a large share of all rows. A window partitioned
by client alone would send all of that client's rows through one task. So
every client's rows are cut into time slices of a fixed length. Windows run per
(client, slice), and a small summary with one row per slice carries the state
across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"

SLICE_SECONDS = 3600


def with_slice(df: DataFrame, time_col: str, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``_slice``, the number of the row's time slice, counted from 1970.

    Ordering by (slice, time) is ordering by time. ``time_col`` must not be NULL.
    """
    return df.withColumn(SLICE, F.floor(F.unix_micros(F.col(time_col)) / (seconds * 1_000_000)))


def _previous_slice(key: str) -> Window:
    return Window.partitionBy(key).orderBy(SLICE)


def previous_in_sequence(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the previous row
    of the same key in ``order`` (NULL on the key's first row).

    Needs the ``_slice`` column of :func:`with_slice`. The first row of a
    slice takes the last row of the key's previous non-empty slice.
    """
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    local = df.withColumn("_pos", F.row_number().over(within))
    for v in values:
        local = local.withColumn(f"_lag_{v}", F.lag(v).over(within))
    last = local.groupBy(key, SLICE).agg(F.max(F.struct(*order, *values)).alias("_last"))
    carry = last.select(
        key, SLICE, F.lag("_last").over(_previous_slice(key)).alias("_carry")
    )
    joined = local.join(carry, [key, SLICE], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}",
            F.when(F.col("_pos") == 1, F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}")),
        ).drop(f"_lag_{v}")
    return joined.drop("_pos", "_carry")


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def session_rows(
    df: DataFrame,
    key: str = "ip",
    time_col: str = "event_time",
    tiebreak: Sequence[str] = ("log_file", "line_no"),
    gap_seconds: int = 1800,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Every row with ``session_start``: the first time of its visit.

    A visit starts at a key's first row and at every row more than
    ``gap_seconds`` after the previous row of that key (exactly the gap is
    not more). Rows must have non-NULL key and time.
    """
    gap = gap_seconds * 1_000_000
    order = [time_col, *tiebreak]
    rows = with_slice(df, time_col, slice_seconds)
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = F.col(time_col)
    prev_t = F.lag(time_col).over(within)
    rows = rows.withColumn(
        "_local_start", F.when(prev_t.isNotNull() & (_micros(t) - _micros(prev_t) > gap), t)
    )
    rows = rows.withColumn("_running_start", F.max("_local_start").over(running))
    slices = rows.groupBy(key, SLICE).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.max("_local_start").alias("_last_local_start"),
    )
    before = _previous_slice(key)
    prev_last = F.lag("_last").over(before)
    slices = slices.withColumn(
        "_first_starts", prev_last.isNull() | (_micros("_first") - _micros(prev_last) > gap)
    ).withColumn(
        "_slice_last_start",
        F.coalesce("_last_local_start", F.when(F.col("_first_starts"), F.col("_first"))),
    ).withColumn(
        "_carry_start",
        F.max("_slice_last_start").over(before.rowsBetween(Window.unboundedPreceding, -1)),
    )
    joined = rows.join(
        slices.select(key, SLICE, "_first", "_first_starts", "_carry_start"), [key, SLICE], "left"
    )
    start = F.coalesce(
        F.col("_running_start"),
        F.when(F.col("_first_starts"), F.col("_first")),
        F.col("_carry_start"),
    )
    return joined.withColumn("session_start", start).drop(
        "_local_start", "_running_start", "_first", "_first_starts", "_carry_start", SLICE
    )


def sessionize_requests(
    df: DataFrame, gap_seconds: int = 1800, **kwargs
) -> DataFrame:
    """One row per visit: ip, session_start, session_end, requests,
    distinct_paths, bytes.

    Uses rows with is_parsed true, ip not '' and a known event_time. The
    final group-by is partially aggregated, so a long visit of a busy client
    is combined on the map side.
    """
    rows = df.filter(
        F.col("is_parsed") & (F.col("ip") != "") & F.col("event_time").isNotNull()
    )
    visits = session_rows(rows, gap_seconds=gap_seconds, **kwargs)
    return visits.groupBy("ip", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
        F.sum("size").alias("bytes"),
    )


def session_summary_by_ip(df: DataFrame, gap_seconds: int = 1800, **kwargs) -> DataFrame:
    """Per client: number of visits, mean visit length in seconds and the
    most requests in one visit."""
    visits = sessionize_requests(df, gap_seconds=gap_seconds, **kwargs)
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return visits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length).alias("mean_session_seconds"),
        F.max("requests").alias("max_session_requests"),
    )


def transition_edges(
    df: DataFrame,
    key: str = "ip",
    time_col: str = "event_time",
    tiebreak: Sequence[str] = ("log_file", "line_no"),
    node: str = "path",
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Weighted edges between consecutive ``node`` values of each key in
    time order: src, dst, weight. Self-edges are kept."""
    rows = with_slice(df, time_col, slice_seconds)
    rows = previous_in_sequence(rows, key, [time_col, *tiebreak], [node])
    return (
        rows.filter(F.col(f"prev_{node}").isNotNull())
        .groupBy(F.col(f"prev_{node}").alias("src"), F.col(node).alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
