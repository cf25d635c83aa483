"""Named queries over a data folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``log_lines.parquet``, ``reload_lines.parquet``, ``july_lines.parquet``,
``august_lines.parquet``, ``bronze_requests.parquet``, ``client_labels.parquet``,
``erasure_requests.parquet``) and returns a lazy DataFrame. Queries that write
tables put them in a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.operators import (
    anomalies,
    caching,
    clients,
    coordination,
    filters,
    graph,
    incidents,
    metrics,
    parse,
    quality,
    routes,
    sequences,
    sketches,
    traffic,
    validate,
    visits,
)
from loglens.plans import ingest, running_report, upkeep
from loglens.schema import ERASURES_SCHEMA, QUARANTINE_SCHEMA
from loglens.sources import logs
from loglens.sources.storage import join_path, new_run_folder


def table_path(data_dir: str, name: str) -> str:
    """Location of one table in a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log_lines(spark, table_path(data_dir, "log_lines"))


def reload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log_lines(spark, table_path(data_dir, "reload_lines"))


def july_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log_lines(spark, table_path(data_dir, "july_lines"))


def august_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log_lines(spark, table_path(data_dir, "august_lines"))


def rows_to_july(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of log_lines and july_lines together."""
    return parse.to_requests(log_lines(spark, data_dir).unionByName(july_lines(spark, data_dir)), carry=carry)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_bronze_requests(spark, table_path(data_dir, "bronze_requests"))


def client_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_client_labels(spark, table_path(data_dir, "client_labels"))


def stored_rows(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows ingest stores from log_lines, computed without writing them."""
    return parse.to_requests(log_lines(spark, data_dir), carry=carry)


# The six standard questions and their parts, over the earlier load.


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest client addresses."""
    return metrics.top_ips(bronze(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most requested endpoints, static files excluded."""
    return metrics.top_endpoints(bronze(spark, data_dir))


def rank_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both top lists numbered from 1."""
    return metrics.rank_top_k(bronze(spark, data_dir))


def unique_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients and distinct written days."""
    return metrics.unique_stats(bronze(spark, data_dir))


def byte_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, largest, smallest non-zero and mean response sizes."""
    return metrics.byte_stats(bronze(spark, data_dir))


def max_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.max_bytes(bronze(spark, data_dir))


def min_positive_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.min_positive_bytes(bronze(spark, data_dir))


def avg_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_bytes(bronze(spark, data_dir))


def total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_bytes(bronze(spark, data_dir))


def top_client_error_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_client_error_weekday(bronze(spark, data_dir))


def requests_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.requests_by_ip(bronze(spark, data_dir))


def requests_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.requests_by_endpoint(bronze(spark, data_dir))


def client_errors_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.client_errors_by_weekday(bronze(spark, data_dir))


def distinct_ip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.distinct_ip_count(bronze(spark, data_dir))


def distinct_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.distinct_day_count(bronze(spark, data_dir))


def exclude_static_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.exclude_static_files(bronze(spark, data_dir))


def filter_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_dated_rows(bronze(spark, data_dir))


def filter_positive_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_positive_size(bronze(spark, data_dir))


def filter_client_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_client_errors(bronze(spark, data_dir))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six answers as one long table."""
    return metrics.access_log_report(bronze(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.require_columns(bronze(spark, data_dir))


# Per-row derivations over the earlier load.


def extract_log_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir).select("timestamp", P.log_day(F.col("timestamp")).alias("log_day"))


def parse_log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir).select("timestamp", P.log_date(F.col("timestamp")).alias("log_date"))


def derive_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir).select(
        "timestamp", P.weekday_name(P.log_date(F.col("timestamp"))).alias("weekday")
    )


def cast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir).select("status", P.status_code(F.col("status")).alias("status_code"))


# Raw lines: scan, checks and the parse steps.


def log_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines exactly as delivered."""
    return logs.log_text_scan(spark, table_path(data_dir, "log_lines"))


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.require_non_empty(log_lines(spark, data_dir)).select("value")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split into the six text fields."""
    return parse.parse_access_log(log_lines(spark, data_dir)).select(
        "log_file", "line_no", "ip", "timestamp", "method", "path", "status", "size", "is_parsed"
    )


def normalize_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_access_log(log_lines(spark, data_dir)).select(
        "log_file", "line_no", "size", P.size_bytes(F.col("size")).alias("size_bytes")
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_access_log(log_lines(spark, data_dir)).select(
        "log_file", "line_no", "timestamp", P.event_time(F.col("timestamp")).alias("event_time")
    )


def derive_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_rows(spark, data_dir, carry=("log_file", "line_no")).select(
        "log_file", "line_no", "event_time", "load_month"
    )


def cache_parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed rows, kept in executor memory and disk for repeated use.

    The caller releases them with ``unpersist()``. A lost executor's cached
    blocks are recomputed from the lines.
    """
    return stored_rows(spark, data_dir).persist()


# Writing and reading the stored table.


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all lines into the month-partitioned table."""
    target = join_path(new_run_folder(spark, "ingest_access_log"), "requests")
    return ingest.ingest_access_log(log_lines(spark, data_dir), target)


def ingest_access_log_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    target = join_path(new_run_folder(spark, "ingest_unpartitioned"), "requests")
    return ingest.ingest_access_log_unpartitioned(log_lines(spark, data_dir), target)


def stored_log_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table, then read it back with the declared schema."""
    target = join_path(new_run_folder(spark, "stored_log_readback"), "requests")
    ingest.ingest_access_log(log_lines(spark, data_dir), target)
    return logs.read_stored_requests(spark, target)


def object_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from a URI and store the table at another URI."""
    source = table_path(data_dir, "log_lines")
    if "://" not in source and not source.startswith("file:"):
        source = "file://" + source
    target = join_path(new_run_folder(spark, "object_store_round_trip"), "requests")
    return ingest.ingest_uri(spark, source, target)


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines to stored table and saved report in one call."""
    run = new_run_folder(spark, "ingest_and_report")
    return ingest.ingest_and_report(
        log_lines(spark, data_dir), join_path(run, "requests"), join_path(run, "report")
    )


def reload_log_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store log_lines, then replace March 2024 with its redelivery."""
    target = join_path(new_run_folder(spark, "reload_log_month"), "requests")
    ingest.ingest_access_log(log_lines(spark, data_dir), target)
    return ingest.reload_log_month(target, reload_lines(spark, data_dir), "2024-03")


def incremental_ingest_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log_lines in runs with rising cut-offs taken from its arrival
    times, repeating one run, and return the table after the last run."""
    lines = log_lines(spark, data_dir)
    bounds = lines.agg(
        F.percentile_approx("received_at", [0.25, 0.6], 1000).alias("q"),
        F.max("received_at").alias("last"),
    ).first()
    target = join_path(new_run_folder(spark, "incremental_ingest"), "requests")
    cutoffs = [*bounds["q"], bounds["q"][1], bounds["last"]]
    result = None
    for cutoff in cutoffs:
        result = ingest.incremental_ingest(lines, target, cutoff)
    return result


def merge_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store log_lines line by line, then merge the lines delivered again."""
    target = join_path(new_run_folder(spark, "merge_log_deliveries"), "requests")
    upkeep.store_deliveries(log_lines(spark, data_dir), target)
    return upkeep.merge_deliveries(reload_lines(spark, data_dir), target)


def migrate_earlier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store log_lines, then add the rows of the earlier load."""
    target = join_path(new_run_folder(spark, "migrate_earlier_load"), "requests")
    ingest.ingest_access_log(log_lines(spark, data_dir), target)
    return upkeep.migrate_earlier_load(spark, table_path(data_dir, "bronze_requests"), target)


def erase_client_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store log_lines, then erase the requests of clients who asked for it."""
    target = join_path(new_run_folder(spark, "erase_client_requests"), "requests")
    ingest.ingest_access_log(log_lines(spark, data_dir), target)
    erasures = spark.read.schema(ERASURES_SCHEMA).parquet(table_path(data_dir, "erasure_requests"))
    return upkeep.erase_clients(erasures, target)


def refresh_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six answers after each of three loads, the second handed in twice."""
    state = new_run_folder(spark, "refresh_log_report")
    loads = {"log_lines": log_lines, "july_lines": july_lines, "august_lines": august_lines}
    for load in ("log_lines", "july_lines", "july_lines", "august_lines"):
        reports = running_report.refresh_report(loads[load](spark, data_dir), load, state)
    return reports


# Reports over the stored rows of log_lines.


def requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.requests_per_day(stored_rows(spark, data_dir))


def requests_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.requests_per_month(stored_rows(spark, data_dir))


def daily_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_distinct_ips(stored_rows(spark, data_dir))


def new_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.new_ips_per_day(stored_rows(spark, data_dir))


def rolling_7day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.rolling_7day_requests(stored_rows(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.month_over_month_growth(stored_rows(spark, data_dir))


def top_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_subnets(stored_rows(spark, data_dir))


def weekday_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.weekday_traffic_profile(stored_rows(spark, data_dir))


def status_class_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.status_class_by_day(stored_rows(spark, data_dir))


def top_client_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_client_error_endpoints(stored_rows(spark, data_dir))


def server_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.server_errors_by_hour(stored_rows(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic_profile(stored_rows(spark, data_dir))


def top_ips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_ips_per_month(stored_rows(spark, data_dir))


def top_endpoints_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_endpoints_per_day(stored_rows(spark, data_dir))


def bytes_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bytes_by_ip(stored_rows(spark, data_dir))


def method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.method_mix(stored_rows(spark, data_dir))


def request_bursts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.request_bursts_per_hour(stored_rows(spark, data_dir))


def endpoint_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.endpoint_error_rate(stored_rows(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.size_histogram(stored_rows(spark, data_dir))


def size_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.size_percentiles_exact(stored_rows(spark, data_dir))


def month_boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_rows(spark, data_dir, carry=("log_file", "line_no"))
    return traffic.month_boundary_rows(rows).select(
        "log_file", "line_no", "timestamp", "log_date", "load_month"
    )


def static_file_share_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.static_file_share_by_extension(stored_rows(spark, data_dir))


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and errors per user-agent family."""
    return traffic.user_agent_families(stored_rows(spark, data_dir, carry=("value",)))


def referer_hosts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest referring hosts of each stored month."""
    return traffic.referer_hosts_per_month(stored_rows(spark, data_dir, carry=("value",)))


def error_burst_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which an edge server's errors leap above its trailing hour."""
    return traffic.error_burst_minutes(rows_to_july(spark, data_dir, carry=("log_file",)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.late_arrival_report(stored_rows(spark, data_dir, carry=("received_at",)))


def traffic_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.traffic_anomaly_days(stored_rows(spark, data_dir))


# Data quality of the raw lines.


def unparsed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unusable lines to their own table and return it."""
    target = join_path(new_run_folder(spark, "quarantine"), "quarantine")
    quality.quarantine_rows(log_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(target)


def parse_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_quality_by_file(log_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_report(log_lines(spark, data_dir))


# Estimates from sketches.


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_ips(stored_rows(spark, data_dir))


def approx_daily_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_ips(stored_rows(spark, data_dir))


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_size_percentiles(stored_rows(spark, data_dir))


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_ips(stored_rows(spark, data_dir))


# Client sequences, graphs and models.


def sequence_rows(
    spark: SparkSession,
    data_dir: str,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    lines: Callable[[SparkSession, str], DataFrame] = log_lines,
) -> DataFrame:
    """Parsed rows with a client, a time and the line position, and those
    that ``keep`` leaves. Written once as Parquet, so that the several passes
    of the sequence jobs read only their columns and parse no line again."""
    rows = parse.to_requests(lines(spark, data_dir), carry=("log_file", "line_no")).filter(
        F.col("is_parsed") & (F.col("ip") != "") & F.col("event_time").isNotNull()
    )
    rows = keep(rows) if keep else rows
    rows = rows.select("ip", "event_time", "log_file", "line_no", "path", "size", "is_parsed")
    folder = new_run_folder(spark, "sequence-rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def sessionize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.sessionize_requests(sequence_rows(spark, data_dir))


def session_summary_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.session_summary_by_ip(sequence_rows(spark, data_dir))


def endpoint_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of kept paths over clients' consecutive page requests."""
    rows = sequence_rows(spark, data_dir, filters.exclude_static_files)
    nodes = rows.select(F.col("path").alias("node")).distinct()
    edges = sequences.transition_edges(rows)
    return graph.pagerank(nodes, edges).select(F.col("node").alias("path"), "rank")


def features_of(lines: DataFrame) -> DataFrame:
    """Client features of parsed lines. The lines are parsed once, into a table of
    the needed columns; the features are kept for the passes of the models."""
    spark = lines.sparkSession
    rows = clients.client_rows(lines)
    folder = new_run_folder(spark, "client-rows")
    rows.write.parquet(folder)
    return clients.client_features(spark.read.schema(rows.schema).parquet(folder)).checkpoint()


def client_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(stored_rows(spark, data_dir, carry=("value",)))


def ip_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.ip_behavior_clusters(client_feature_table(spark, data_dir))


def bot_client_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.bot_client_classifier(
        client_feature_table(spark, data_dir), client_labels(spark, data_dir)
    )


def client_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that no longer fit what their clients did since, up to the end of July."""
    lines = rows_to_july(spark, data_dir, carry=("value",))
    labels = client_labels(spark, data_dir)
    return clients.client_label_drift(features_of(clients.rows_since_label(lines, labels)), labels)


# Incidents, visits and routes.


def error_burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clients and paths that each burst of server errors hit."""
    return incidents.error_burst_impact(rows_to_july(spark, data_dir, carry=("log_file",)))


def time_since_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each server error, how long its path had gone without a good response."""
    return incidents.time_since_last_success(rows_to_july(spark, data_dir, carry=("log_file", "line_no")))


def shared_cache_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes that a cache shared by all servers would have spared them."""
    return caching.shared_cache_trial(rows_to_july(spark, data_dir, carry=("log_file", "line_no")))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits get from a product page through the cart to the checkout."""
    return visits.visit_funnel(sequence_rows(spark, data_dir, lines=august_lines))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of pages that at least one visit in a hundred shares."""
    return visits.frequent_page_sequences(sequence_rows(spark, data_dir, lines=august_lines))


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per route, with identifiers in paths as '{}'."""
    return routes.url_templates(stored_rows(spark, data_dir))


def returning_clients_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who came back, are new or stayed away, per path and month."""
    return routes.returning_clients_by_path(rows_to_july(spark, data_dir))


def path_hour_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a path's requests depart from that hour of the weeks before."""
    return routes.path_hour_departures(rows_to_july(spark, data_dir))


def coordinated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clients that request nearly the same set of paths."""
    return coordination.coordinated_clients(parse.to_requests(august_lines(spark, data_dir)))


def redelivery_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging reload_lines would change, line by line."""
    return quality.redelivery_difference(log_lines(spark, data_dir), reload_lines(spark, data_dir))


def missing_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and daily files that never reached the collectors."""
    lines = log_lines(spark, data_dir).unionByName(july_lines(spark, data_dir)).unionByName(august_lines(spark, data_dir))
    return quality.missing_log_lines(lines)
