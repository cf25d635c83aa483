"""Client models, anomaly days and the PageRank query on real tables."""

from __future__ import annotations

import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import bronze_df
from loglens.operators import anomalies, clients, parse
from loglens.plans import queries as Q
from loglens.sources.logs import read_log_lines


def _auc(y, s):
    order = np.argsort(s, kind="stable")
    ranks = np.empty(len(s))
    ranks[order] = np.arange(1, len(s) + 1)
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def _balanced_accuracy(y, p):
    return 0.5 * ((p[y == 1] == 1).mean() + (p[y == 0] == 0).mean())


@pytest.fixture(scope="module")
def features(spark, data_root):
    return Q.client_feature_table(spark, os.path.join(data_root, "sf0.1"))


@pytest.fixture(scope="module")
def labels(spark, data_root):
    return Q.client_labels(spark, os.path.join(data_root, "sf0.1"))


def test_bot_classifier_on_labelled_clients(features, labels):
    scored = clients.bot_client_classifier(features, labels)
    assert scored.count() == features.count()
    res = scored.join(labels.select("ip", "is_bot"), "ip").toPandas()
    y = res.is_bot.astype(int).to_numpy()
    assert _balanced_accuracy(y, res.is_bot_pred.astype(int).to_numpy()) >= 0.80
    assert _auc(y, res.score.to_numpy()) >= 0.85
    assert res.score.between(0, 1).all()


def test_bot_classifier_held_out(features, labels):
    folds = labels.withColumn("fold", F.pmod(F.xxhash64("ip"), F.lit(3)))
    ys, ss, ps = [], [], []
    for k in range(3):
        train = folds.filter(F.col("fold") != k)
        test = folds.filter(F.col("fold") == k).select("ip", "is_bot")
        res = clients.bot_client_classifier(features, train).join(test, "ip").toPandas()
        ys += list(res.is_bot.astype(int))
        ss += list(res.score)
        ps += list(res.is_bot_pred.astype(int))
    y, s, p = map(np.array, (ys, ss, ps))
    assert _balanced_accuracy(y, p) >= 0.80
    assert _auc(y, s) >= 0.85


def test_behaviour_clusters(features):
    out = clients.ip_behavior_clusters(features, k=4)
    rows = out.collect()
    assert len(rows) == features.count()
    assert len({r.ip for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(4))
    again = {r.ip: r.cluster for r in clients.ip_behavior_clusters(features, k=4).collect()}
    assert again == {r.ip: r.cluster for r in rows}


def test_anomaly_days_flag_a_spike_and_a_drop(spark):
    start = date(2024, 3, 1)
    rows = []
    for i in range(40):
        d = start + timedelta(days=i)
        n = 10 + (i % 3)
        if i == 20:
            n = 200
        if i == 30:
            n = 0
        ts = d.strftime("%d/%b/%Y") + ":10:00:00 +0000"
        rows += [("h", ts, "GET", "/api/cart", "200", 1)] * n
        rows += [("h", ts, "GET", "/steady", "200", 1)] * 10
        rows += [("h", ts, "GET", "/new", "200", 1)] * (99 if i == 35 else 0)
    df = bronze_df(spark, rows)
    flagged = {(r.scope, r.path, r.log_date, r.direction) for r in anomalies.traffic_anomaly_days(df).collect()}
    spike_day = start + timedelta(days=20)
    assert ("site", None, spike_day, "spike") in flagged
    assert ("endpoint", "/api/cart", spike_day, "spike") in flagged
    assert ("site", None, start + timedelta(days=30), "drop") in flagged
    assert ("endpoint", "/api/cart", start + timedelta(days=30), "drop") in flagged
    assert [d for _, p, d, _ in flagged if p == "/new"] == [start + timedelta(days=35)]
    assert not any(p == "/steady" for _, p, _, _ in flagged)


def test_a_misdated_line_is_reported_alone(spark):
    """Sixty ordinary days, and one line each dated 1970 and 2031."""
    days = [date(2024, 3, 1) + timedelta(days=i) for i in range(60)] * 10
    odd = [date(1970, 1, 1), date(2031, 5, 5)]
    df = bronze_df(spark, [("h", d.strftime("%d/%b/%Y") + ":10:00:00 +0000", "GET", "/x", "200", 1) for d in days + odd])
    flagged = {(r.scope, r.log_date, r.direction, r.requests, r.score) for r in anomalies.traffic_anomaly_days(df).collect()}
    assert flagged == {(scope, d, "isolated", 1, None) for scope in ("site", "endpoint") for d in odd}
    assert anomalies.traffic_anomaly_days(df.limit(0)).collect() == []


def test_clusters_separate_made_up_behaviours(spark):
    rows = [(f"{kind}{i}", *[kind * 50.0 + (i + j) % 3 * 0.1 for j in range(len(clients.FEATURES))], 10) for kind in range(3) for i in range(30)]
    found = clients.ip_behavior_clusters(spark.createDataFrame(rows, ["ip", *clients.FEATURES, "requests"]), k=3).collect()
    clusters = {(r.ip[0], r.cluster) for r in found}
    assert len(clusters) == 3 and len({c for _, c in clusters}) == 3


def test_endpoint_transition_rank_sums_to_one(spark, small_dir):
    ranks = Q.endpoint_transition_rank(spark, small_dir).collect()
    assert ranks
    assert sum(r.rank for r in ranks) == pytest.approx(1.0, abs=1e-9)
    assert len({r.path for r in ranks}) == len(ranks)


def test_label_drift_finds_inverted_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = Q.client_labels(spark, folder)
    wrong = F.pmod(F.xxhash64(F.lit("wrong"), "ip"), F.lit(10)) == 0
    noisy = labels.withColumn("is_bot", F.col("is_bot") != wrong)
    lines = Q.stored_rows(spark, folder, carry=("value",))
    july = parse.to_requests(read_log_lines(spark, Q.table_path(folder, "july_lines")), carry=("value",))
    features = Q.features_of(clients.rows_since_label(lines.union(july), labels))
    found = clients.client_label_drift(features, noisy)
    assert found.count() == features.count()
    busy = found.where("requests >= 10").withColumn("wrong", wrong).toPandas()
    assert busy.wrong.sum() > 20 and busy.score.between(0, 1).all()
    assert busy.drifted[busy.wrong].mean() >= 0.8
    assert busy.drifted[~busy.wrong].mean() <= 0.2


def test_label_drift_with_one_label_only(spark):
    features = spark.createDataFrame([("a", *[1.0] * len(clients.FEATURES), 3)], ["ip", *clients.FEATURES, "requests"])
    labels = spark.createDataFrame([("a", True)], "ip string, is_bot boolean")
    assert [tuple(r) for r in clients.client_label_drift(features, labels).collect()] == [("a", True, 3, False, 0.0)]
