"""Structured Streaming jobs over raw lines as they arrive.

Every job reads Parquet files of raw lines (log_file, line_no, received_at,
value) from a landing folder as a stream and keeps its progress in a
checkpoint folder, so it can be stopped and restarted at any point without
losing or repeating rows:

* Ingest and quarantine append to file sinks, whose commit log makes every
  micro-batch land exactly once.
* Running answers keep their counts in the checkpointed state store. Client
  errors per weekday and byte statistics have a handful of keys, so each
  trigger writes their whole answer. Top clients run in update mode: each
  trigger merges only the clients it changed into the saved top k. Answers are
  written in versions that take turns, so there is always a whole one to read,
  and a replayed trigger writes the same rows.
* Event-time jobs (requests per minute, visits) use a watermark: state older
  than the allowed lateness is closed, emitted once and dropped, and rows
  arriving later than that are ignored.

``run_available`` processes what has arrived and stops, which suits
scheduled runs; ``start`` keeps a query running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import parsing as P
from loglens.functions import predicates as Q
from loglens.operators.metrics import round_half_even_ratio
from loglens.operators.parse import stored_columns, to_requests
from loglens.operators.quality import RAW_COLUMNS, problem_of
from loglens.schema import LOG_LINES_SCHEMA, PARTITION_COLUMN

#: Versions of a running answer that stay readable.
KEPT_VERSIONS = 3
#: Columns of running answers.
WEEKDAY_ERRORS = "weekday string, error_count bigint"
BYTE_STATS = "total_bytes bigint, max_bytes bigint, min_bytes bigint, avg_bytes bigint"


def read_line_stream(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw lines arriving as Parquet files in ``landing_path``, as a stream."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def _writer(df: DataFrame, checkpoint_path: str, mode: str, trigger: dict):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish its data."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _write_version(answer: DataFrame, path: str, batch_id: int) -> None:
    """Write the answer of one trigger in the place of the oldest version."""
    version = answer.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    version.write.mode("overwrite").parquet(f"{path}/turn={batch_id % KEPT_VERSIONS}")


def _version_each_trigger(path: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: _write_version(batch, path, batch_id)


def stream_ingest(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every arriving line as a typed row to the month-partitioned
    table; each row lands exactly once, whatever the stops and restarts."""
    rows = stored_columns(to_requests(lines))
    return (
        _writer(rows, checkpoint_path, "append", trigger or {"availableNow": True})
        .format("parquet")
        .partitionBy(PARTITION_COLUMN)
        .start(table_path)
    )


def stream_quarantine(
    lines: DataFrame,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Divert unusable lines, with their reason, to a quarantine table."""
    rows = to_requests(lines, carry=RAW_COLUMNS)
    bad = rows.withColumn(
        "problem", problem_of(F.col("is_parsed"), F.col("event_time"), F.col("size"))
    ).filter(F.col("problem").isNotNull())
    return (
        _writer(bad.select(*RAW_COLUMNS, "problem"), checkpoint_path, "append", trigger or {"availableNow": True})
        .format("parquet")
        .start(quarantine_path)
    )


def _merge_top_k(answer_path: str, key: str, count: str, k: int) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function keeping the top k of a running count.

    Counts only grow, so the new top k lies within the previous top k plus
    the keys updated in this trigger: each trigger merges its updated rows
    into the last answer (k rows) and writes the result as version batch_id.
    A replayed trigger rewrites the same version with the same rows. Versions
    take turns in a few folders, so there is always a whole one to read.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        turn = batch_id % KEPT_VERSIONS
        previous = read_latest_answer(spark, answer_path, f"{key} string, {count} bigint", but_turn=turn)
        updated = batch.select(key, count)
        if previous is not None:
            updated = previous.unionByName(updated)
        merged = updated.groupBy(key).agg(F.max(count).alias(count))
        top = merged.orderBy(F.desc(count), F.asc_nulls_last(key)).limit(k)
        _write_version(top, answer_path, batch_id)

    return merge


def read_latest_answer(
    spark: SparkSession, answer_path: str, schema: str, but_turn: int | None = None
) -> DataFrame | None:
    """The newest version of a versioned answer table, or None before the
    first trigger has written one. The folder ``but_turn`` is left out."""
    try:
        versions = spark.read.schema(f"{schema}, batch_id bigint, turn int").parquet(answer_path)
        if but_turn is not None:
            versions = versions.filter(F.col("turn") != but_turn)
        latest = versions.select(F.max("batch_id")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if latest is None:
        return None
    return versions.filter(F.col("batch_id") == latest).drop("batch_id", "turn")


def stream_top_ips(
    lines: DataFrame,
    answer_path: str,
    checkpoint_path: str,
    k: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the k busiest clients (ties by ip ascending).

    Per-ip counts live in the state store; in update mode each trigger sees
    only the clients whose counts changed and merges them into the saved
    top k, so the work per trigger follows the new data, not all clients.
    Read the answer with ``read_latest_answer``.
    """
    counts = to_requests(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return (
        _writer(counts, checkpoint_path, "update", trigger or {"availableNow": True})
        .foreachBatch(_merge_top_k(answer_path, "ip", "requests", k))
        .start()
    )


def stream_client_errors_by_weekday(
    lines: DataFrame,
    answer_path: str,
    checkpoint_path: str,
    bounds: tuple[int, int] = Q.CLIENT_ERROR_RANGE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep client-error counts per weekday of the written day.

    Read the answer with ``read_latest_answer`` and WEEKDAY_ERRORS.
    """
    rows = to_requests(lines).filter(Q.in_range(F.col("status"), bounds))
    counts = rows.groupBy(
        P.weekday_name(P.log_date(F.col("timestamp"))).alias("weekday")
    ).agg(F.count(F.lit(1)).alias("error_count"))
    return (
        _writer(counts, checkpoint_path, "complete", trigger or {"availableNow": True})
        .foreachBatch(_version_each_trigger(answer_path))
        .start()
    )


def stream_byte_stats(
    lines: DataFrame,
    answer_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep total, largest, smallest non-zero and mean (half to even) size.

    Read the answer with ``read_latest_answer`` and BYTE_STATS.
    """
    size = F.col("size")
    stats = to_requests(lines).agg(
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
        F.min(F.when(size > 0, size)).alias("min_bytes"),
        F.count(size).alias("_sized"),
    )
    answer = stats.select(
        "total_bytes",
        "max_bytes",
        "min_bytes",
        round_half_even_ratio(F.col("total_bytes"), F.col("_sized")).alias("avg_bytes"),
    )
    return (
        _writer(answer, checkpoint_path, "complete", trigger or {"availableNow": True})
        .foreachBatch(_version_each_trigger(answer_path))
        .start()
    )


def stream_requests_per_minute(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    lateness: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Requests per event-time minute; a minute is written once the watermark
    (latest event time seen less ``lateness``) passes its end, and rows
    arriving after that are dropped."""
    rows = to_requests(lines).filter(F.col("event_time").isNotNull())
    counts = (
        rows.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            F.col("minute.start").alias("minute_start"),
            F.col("minute.end").alias("minute_end"),
            "requests",
        )
    )
    return (
        _writer(counts, checkpoint_path, "append", trigger or {"availableNow": True})
        .format("parquet")
        .start(sink_path)
    )


def stream_sessions(
    lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    lateness: str,
    gap: str = "30 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Visits per client, split by ``gap`` of inactivity: a visit is written
    once the watermark passes its end plus the gap. Distinct paths are
    estimated, as exact distinct counts are not kept in streaming state."""
    rows = to_requests(lines).filter(
        F.col("is_parsed") & (F.col("ip") != "") & F.col("event_time").isNotNull()
    )
    visits = (
        rows.withWatermark("event_time", lateness)
        .groupBy("ip", F.session_window("event_time", gap).alias("visit"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("path").alias("approx_distinct_paths"),
            F.sum("size").alias("bytes"),
        )
        .drop("visit")
    )
    return (
        _writer(visits, checkpoint_path, "append", trigger or {"availableNow": True})
        .format("parquet")
        .start(sink_path)
    )


def stream_retries_after_errors(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    lateness: str,
    within_seconds: int = 60,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pair server errors with the same client's next tries of the same request, as lines arrive.

    A retry has the error's ip, method and path and comes 1 to within_seconds seconds
    later, on any server. The stream is joined with itself, so either line may arrive
    first. Rows meet by request and time slot, so a client that repeats one request all
    day has its errors compared with the tries around them only. Rows are forgotten once they are older than ``lateness`` and can't have a
    partner any more. Columns: ip, method, path, error_time, error_status, retry_time,
    retry_status.
    """
    request = ["ip", "method", "path"]
    within = int(within_seconds)
    slot = lambda time, later=0: F.floor((F.unix_seconds(time) + later) / max(1, within))
    timed = F.col("event_time").isNotNull()
    rows = to_requests(lines).filter(timed)
    # A stream joined with itself is read and parsed on both sides; errors are few, so other lines go first.
    failed = Q.in_range(F.col("status"), Q.SERVER_ERROR_RANGE)
    errors = to_requests(lines.filter(Q.may_be_server_error(F.col("value")))).filter(timed & failed)
    errors = errors.select(*request, F.col("event_time").alias("error_time"), F.col("status").alias("error_status")).withWatermark("error_time", lateness)
    # The time in which a retry may come is as long as a slot, so it touches two at most.
    errors = errors.withColumn("slot", F.explode(F.array_distinct(F.array(slot("error_time", 1), slot("error_time", within)))))
    tries = rows.select(*[F.col(c).alias(f"try_{c}") for c in request], F.col("event_time").alias("retry_time"), F.col("status").alias("retry_status")).withWatermark("retry_time", lateness)
    tries = tries.withColumn("try_slot", slot("retry_time"))
    again = F.expr(f"retry_time >= error_time + INTERVAL 1 SECOND AND retry_time <= error_time + INTERVAL {within} SECONDS")
    same = [F.col(c) == F.col(f"try_{c}") for c in [*request, "slot"]]
    pairs = errors.join(tries, [*same, again]).drop("slot", *[f"try_{c}" for c in [*request, "slot"]])
    return _writer(pairs, checkpoint_path, "append", trigger or {"availableNow": True}).format("parquet").start(output_path)
