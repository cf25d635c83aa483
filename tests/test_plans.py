"""Physical plans of every named query: no row-at-a-time Python, and scans
that read only the columns they need."""

from __future__ import annotations

import inspect
import re

import pytest

from loglens.plans import queries as Q

# Queries that write tables or train models run jobs while they are built;
# their plans are covered by the tests of those jobs.
WRITERS = {
    "ingest_access_log", "ingest_access_log_unpartitioned", "stored_log_readback", "object_store_round_trip",
    "ingest_and_report", "reload_log_month", "incremental_ingest_new_lines", "unparsed_line_quarantine",
    "ip_behavior_clusters", "bot_client_classifier", "endpoint_transition_rank", "client_feature_table",
    "cache_parsed_log", "client_label_drift", "merge_log_deliveries", "migrate_earlier_load",
    "frequent_page_sequences", "url_templates", "coordinated_clients",
    "erase_client_requests", "refresh_log_report",
}
HELPERS = {"table_path", "log_lines", "reload_lines", "july_lines", "august_lines", "rows_to_july", "bronze", "client_labels", "stored_rows", "sequence_rows", "features_of"}
NAMES = sorted(
    n for n, f in inspect.getmembers(Q, inspect.isfunction)
    if f.__module__ == Q.__name__ and n not in WRITERS | HELPERS
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, small_dir, name):
    plan = getattr(Q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("BatchEvalPython", "MapInPandas", "ArrowEvalPython"))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        if "value:string" in schema:
            assert "line_no" not in schema or name in {
                "log_text_scan", "parse_access_log", "normalize_size", "parse_event_time", "derive_load_month",
                "month_boundary_rows", "parse_quality_by_file", "duplicate_line_report", "redelivery_difference",
                "shared_cache_trial", "time_since_last_success",
            }
