"""Queries without exact SQL still run on the odd table (nulls, repeated
rows, repeated keys) and keep their keys unique."""

from __future__ import annotations

import pytest

from loglens.plans import queries as Q

KEYS = {
    "traffic_anomaly_days": ("scope", "path", "log_date"),
    "ip_behavior_clusters": ("ip",),
    "bot_client_classifier": ("ip",),
    "endpoint_transition_rank": ("path",),
    "approx_heavy_hitter_ips": ("ip",),
    "approx_daily_distinct_ips": ("log_date",),
    "session_summary_by_ip": ("ip",),
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_runs_on_odd_table_with_unique_keys(spark, odd_dir, name):
    rows = getattr(Q, name)(spark, odd_dir).collect()
    keys = [tuple(r[k] for k in KEYS[name]) for r in rows]
    assert len(keys) == len(set(keys))
    if name == "bot_client_classifier":
        assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    if name == "endpoint_transition_rank":
        assert sum(r.rank for r in rows) == pytest.approx(1.0, abs=1e-9)
