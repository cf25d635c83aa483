"""Readers, writers and storage locations."""

from loglens.sources.logs import (
    log_text_scan,
    read_bronze_requests,
    read_client_labels,
    read_log_lines,
    read_stored_requests,
    read_text_log,
)
from loglens.sources.storage import join_path, new_run_folder, shared_root
from loglens.sources.tables import append_table, overwrite_table, write_partitioned

__all__ = [
    "append_table",
    "join_path",
    "log_text_scan",
    "new_run_folder",
    "overwrite_table",
    "read_bronze_requests",
    "read_client_labels",
    "read_log_lines",
    "read_stored_requests",
    "read_text_log",
    "shared_root",
    "write_partitioned",
]
