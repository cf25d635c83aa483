"""Traffic and data-quality reports against brute force in plain Python, on
the odd table (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.operators import quality, traffic
from loglens.operators.parse import to_requests
from loglens.sources.logs import read_log_lines

STATIC = re.compile(r"\.(css|js|html|png|jpg|jpeg|gif|ico|php|txt)($|\?)", re.IGNORECASE | re.ASCII)
DAY = re.compile(r"(\d{2}/\w{3}/\d{4})", re.ASCII)
MONTHS = {m: i for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], 1)}


def written_date(ts: str):
    m = DAY.search(ts or "")
    if not m:
        return None
    d, mon, y = m.group(1).split("/")
    if mon.lower() not in MONTHS:
        return None
    try:
        return date(int(y), MONTHS[mon.lower()], int(d))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return read_log_lines(spark, f"{odd_dir}/log_lines.parquet").cache()


@pytest.fixture(scope="module")
def stored(lines):
    return to_requests(lines, carry=("log_file", "line_no", "received_at")).cache()


@pytest.fixture(scope="module")
def rows(stored):
    out = [r.asDict() for r in stored.collect()]
    for r in out:
        r["log_date"] = written_date(r["timestamp"])
    return out


def test_log_date_agrees_with_python(spark, stored, rows):
    got = Counter(r.d for r in stored.select(P.log_date(F.col("timestamp")).alias("d")).collect())
    assert got == Counter(r["log_date"] for r in rows)


def test_requests_per_day(stored, rows):
    exp = defaultdict(lambda: [0, None])
    for r in rows:
        e = exp[r["log_date"]]
        e[0] += 1
        if r["size"] is not None:
            e[1] = (e[1] or 0) + r["size"]
    got = {r.log_date: [r.requests, r.bytes] for r in traffic.requests_per_day(stored).collect()}
    assert got == dict(exp)
    assert sum(v[0] for v in got.values()) == len(rows)


def test_requests_per_month(stored, rows):
    exp = defaultdict(lambda: [0, set(), None])
    for r in rows:
        e = exp[r["load_month"]]
        e[0] += 1
        e[1].add(r["ip"])
        if r["size"] is not None:
            e[2] = (e[2] or 0) + r["size"]
    got = {r.load_month: (r.requests, r.distinct_ips, r.bytes) for r in traffic.requests_per_month(stored).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in exp.items()}


def test_daily_and_new_clients(stored, rows):
    per_day = defaultdict(set)
    counts = Counter()
    for r in rows:
        if r["log_date"] is not None:
            per_day[r["log_date"]].add(r["ip"])
            counts[r["log_date"]] += 1
    got = {r.log_date: (r.distinct_ips, r.requests) for r in traffic.daily_distinct_ips(stored).collect()}
    assert got == {d: (len(ips), counts[d]) for d, ips in per_day.items()}

    parsed = [r for r in rows if r["is_parsed"] and r["log_date"] is not None]
    first = {}
    active = defaultdict(set)
    for r in parsed:
        first[r["ip"]] = min(first.get(r["ip"], r["log_date"]), r["log_date"])
        active[r["log_date"]].add(r["ip"])
    new = Counter(first.values())
    got = {r.log_date: (r.new_ips, r.active_ips) for r in traffic.new_ips_per_day(stored).collect()}
    assert got == {d: (new.get(d, 0), len(ips)) for d, ips in active.items()}


def test_rolling_seven_days(stored, rows):
    daily = Counter(r["log_date"] for r in rows if r["log_date"] is not None)
    lo, hi = min(daily), max(daily)
    exp = {}
    d = lo
    while d <= hi:
        exp[d] = (daily.get(d, 0), sum(daily.get(d - timedelta(days=i), 0) for i in range(7)))
        d += timedelta(days=1)
    got = {r.day: (r.requests, r.requests_7d) for r in traffic.rolling_7day_requests(stored).collect()}
    assert got == exp


def test_month_over_month(stored, rows):
    monthly = Counter(r["load_month"] for r in rows if r["load_month"] is not None)
    got = {r.load_month: (r.requests, r.prev_requests, r.growth) for r in traffic.month_over_month_growth(stored).collect()}
    for m, n in monthly.items():
        y, mo = map(int, m.split("-"))
        prev = f"{y - (mo == 1)}-{12 if mo == 1 else mo - 1:02d}"
        p = monthly.get(prev)
        assert got[m][:2] == (n, p)
        assert (got[m][2] is None) if p is None else got[m][2] == pytest.approx(n / p - 1)


def test_top_subnets(stored, rows):
    octet = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
    v4 = re.compile(rf"^{octet}\.{octet}\.{octet}\.{octet}$")
    req, ips = Counter(), defaultdict(set)
    for r in rows:
        if v4.match(r["ip"]):
            s = ".".join(r["ip"].split(".")[:3]) + ".0/24"
            req[s] += 1
            ips[s].add(r["ip"])
    top = sorted(req, key=lambda s: (-req[s], s.encode()))[:10]
    got = [tuple(r) for r in traffic.top_subnets(stored).collect()]
    assert got == [(i + 1, s, req[s], len(ips[s])) for i, s in enumerate(top)]


def _status_in(code, lo, hi):
    return code is not None and lo <= code <= hi


def test_weekday_profile_and_status_classes(stored, rows):
    exp = defaultdict(lambda: [0, 0, 0, set()])
    for r in rows:
        wd = r["log_date"].strftime("%A") if r["log_date"] else None
        e = exp[wd]
        e[0] += 1
        e[1] += _status_in(r["status"], 400, 499)
        e[2] += _status_in(r["status"], 500, 599)
        if r["log_date"]:
            e[3].add(r["log_date"])
    got = {r.weekday: (r.requests, r.client_errors, r.server_errors, r.days) for r in traffic.weekday_traffic_profile(stored).collect()}
    assert got == {k: (v[0], v[1], v[2], len(v[3])) for k, v in exp.items()}

    classes = Counter()
    for r in rows:
        if r["status"] is None:
            continue
        c = f"{r['status'] // 100}xx" if 100 <= r["status"] <= 599 else "other"
        classes[(r["log_date"], c)] += 1
    got = {(r.log_date, r.status_class): r.requests for r in traffic.status_class_by_day(stored).collect()}
    assert got == dict(classes)


def test_hourly_reports(stored, rows):
    timed = [r for r in rows if r["event_time"] is not None]
    per_hour = defaultdict(lambda: [0, 0])
    per_hod = defaultdict(lambda: [0, 0, 0])
    for r in timed:
        h = r["event_time"].replace(minute=0, second=0, microsecond=0)
        per_hour[h][0] += 1
        per_hour[h][1] += _status_in(r["status"], 500, 599)
        e = per_hod[r["event_time"].hour]
        e[0] += 1
        e[1] += _status_in(r["status"], 400, 499)
        e[2] += _status_in(r["status"], 500, 599)
    got = {r.hour: (r.requests, r.errors, r.error_rate) for r in traffic.server_errors_by_hour(stored).collect()}
    assert got == {h: (v[0], v[1], v[1] / v[0]) for h, v in per_hour.items()}
    got = {r.hour_of_day: (r.requests, r.client_errors, r.server_errors) for r in traffic.hourly_traffic_profile(stored).collect()}
    assert got == {h: tuple(v) for h, v in per_hod.items()}


def _top(counter, k):
    return sorted(counter, key=lambda x: (-counter[x], x.encode()))[:k]


def test_top_per_group(stored, rows):
    per_month = defaultdict(Counter)
    for r in rows:
        if r["load_month"] is not None:
            per_month[r["load_month"]][r["ip"]] += 1
    exp = {(m, i + 1): (ip, c[ip]) for m, c in per_month.items() for i, ip in enumerate(_top(c, 3))}
    got = {(r.load_month, r.rank): (r.ip, r.requests) for r in traffic.top_ips_per_month(stored).collect()}
    assert got == exp

    per_day = defaultdict(Counter)
    for r in rows:
        if r["log_date"] is not None and not STATIC.search(r["path"]):
            per_day[r["log_date"]][r["path"]] += 1
    exp = {(d, i + 1): (p, c[p]) for d, c in per_day.items() for i, p in enumerate(_top(c, 3))}
    got = {(r.log_date, r.rank): (r.path, r.requests) for r in traffic.top_endpoints_per_day(stored).collect()}
    assert got == exp

    errors = Counter(r["path"] for r in rows if _status_in(r["status"], 400, 499))
    got = [tuple(r) for r in traffic.top_client_error_endpoints(stored).collect()]
    assert got == [(i + 1, p, errors[p]) for i, p in enumerate(_top(errors, 10))]


def test_client_and_method_volume(stored, rows):
    exp = defaultdict(lambda: [0, None, None])
    for r in rows:
        e = exp[r["ip"]]
        e[0] += 1
        if r["size"] is not None:
            e[1] = (e[1] or 0) + r["size"]
            e[2] = r["size"] if e[2] is None else max(e[2], r["size"])
    got = {r.ip: [r.requests, r.total_bytes, r.max_bytes] for r in traffic.bytes_by_ip(stored).collect()}
    assert got == dict(exp)
    methods = Counter(r["method"] for r in rows)
    got = {r.method: (r.requests, r.share) for r in traffic.method_mix(stored).collect()}
    assert {m: v[0] for m, v in got.items()} == dict(methods)
    assert sum(v[1] for v in got.values()) == pytest.approx(1.0)


def test_bursts_error_rates_and_histogram(stored, rows):
    per = Counter()
    for r in rows:
        if r["event_time"] is not None and r["ip"] != "":
            per[(r["ip"], r["event_time"].replace(minute=0, second=0, microsecond=0))] += 1
    got = {(r.ip, r.hour): r.requests for r in traffic.request_bursts_per_hour(stored, threshold=5).collect()}
    assert got == {k: v for k, v in per.items() if v >= 5}

    by_path = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if STATIC.search(r["path"]):
            continue
        e = by_path[r["path"]]
        e[0] += 1
        e[1] += _status_in(r["status"], 400, 499)
        e[2] += _status_in(r["status"], 500, 599)
    got = {r.path: (r.requests, r.client_errors, r.server_errors) for r in traffic.endpoint_error_rate(stored, min_requests=20).collect()}
    assert got == {p: tuple(v) for p, v in by_path.items() if v[0] >= 20}

    hist = defaultdict(lambda: [0, 0])
    for r in rows:
        s = r["size"]
        if s is None or s < 0:
            continue
        b = 0 if s == 0 else 1 << (s.bit_length() - 1)
        hist[b][0] += 1
        hist[b][1] += s
    got = {r.bucket_low: [r.requests, r.bytes] for r in traffic.size_histogram(stored).collect()}
    assert got == dict(hist)


def test_exact_percentiles(stored, rows):
    sizes = sorted(r["size"] for r in rows if r["size"] is not None)
    got = traffic.size_percentiles_exact(stored).first()
    assert tuple(got) == tuple(sizes[math.ceil(q * len(sizes)) - 1] for q in (0.5, 0.95, 0.99))


def test_month_boundary_static_share_and_lateness(stored, rows):
    exp = Counter(
        (r["log_file"], r["line_no"]) for r in rows
        if r["log_date"] is not None and r["event_time"] is not None and r["log_date"].strftime("%Y-%m") != r["load_month"]
    )
    got = Counter((r.log_file, r.line_no) for r in traffic.month_boundary_rows(stored).collect())
    assert got == exp

    shares = defaultdict(lambda: [0, None])
    for r in rows:
        m = STATIC.search(r["path"])
        if m:
            e = shares[m.group(1).lower()]
            e[0] += 1
            if r["size"] is not None:
                e[1] = (e[1] or 0) + r["size"]
    got = {r.extension: (r.requests, r.bytes, r.share) for r in traffic.static_file_share_by_extension(stored).collect()}
    assert got == {e: (v[0], v[1], pytest.approx(v[0] / len(rows))) for e, v in shares.items()}

    late = defaultdict(lambda: [0, 0, None])
    for r in rows:
        if r["event_time"] is None:
            continue
        hours = (r["received_at"] - r["event_time"]).total_seconds() / 3600
        e = late[r["load_month"]]
        e[0] += 1
        e[1] += hours > 24
        e[2] = hours if e[2] is None else max(e[2], hours)
    got = {r.load_month: (r.rows, r.late_rows, r.max_delay_hours) for r in traffic.late_arrival_report(stored).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: tuple(v[:2]) for k, v in late.items()}
    for k, v in late.items():
        assert got[k][2] == pytest.approx(v[2])


def test_quarantine_and_file_quality(lines, rows):
    def problem(r):
        if not r["is_parsed"]:
            return "unmatched"
        if r["event_time"] is None:
            return "bad_time"
        if r["size"] is None:
            return "bad_size"
        return None

    exp = Counter((r["log_file"], r["line_no"], problem(r)) for r in rows if problem(r))
    got = Counter((r.log_file, r.line_no, r.problem) for r in quality.quarantine_rows(lines).collect())
    assert got == exp

    per_file = defaultdict(lambda: Counter())
    positions = defaultdict(Counter)
    for r in rows:
        per_file[r["log_file"]]["lines"] += 1
        p = problem(r)
        if p:
            per_file[r["log_file"]][p] += 1
        positions[r["log_file"]][r["line_no"]] += 1
    got = {r.log_file: r for r in quality.parse_quality_by_file(lines).collect()}
    assert set(got) == set(per_file)
    for f, c in per_file.items():
        g = got[f]
        assert (g.lines, g.unmatched, g.bad_time, g.bad_size) == (c["lines"], c["unmatched"], c["bad_time"], c["bad_size"])
        assert g.repeated == sum(n - 1 for n in positions[f].values())


def test_duplicate_positions(lines):
    raw = [r.asDict() for r in lines.collect()]
    groups = defaultdict(list)
    for r in raw:
        groups[(r["log_file"], r["line_no"])].append(r["value"])
    exp = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {(r.log_file, r.line_no): (r.copies, r.distinct_values) for r in quality.duplicate_line_report(lines).collect()}
    assert got == exp


def test_top_k_per_group_limits_before_the_shuffle(stored):
    plan = traffic.top_ips_per_month(stored)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_user_agent_families(spark, lines):
    from loglens.functions.predicates import AGENT_FAMILIES, AGENT_PATTERN

    agent_re = re.compile(AGENT_PATTERN, re.ASCII)
    families = [(name, re.compile(p.replace("(?i)", ""), re.ASCII | (re.IGNORECASE if "(?i)" in p else 0))) for name, p in AGENT_FAMILIES]
    typed = to_requests(lines, carry=("value",)).collect()
    exp = defaultdict(lambda: [0, set(), 0, 0])
    for r in typed:
        m = agent_re.search(r.value)
        agent = m.group(1) if m else ""
        fam = "none" if agent in ("", "-") else next((n for n, p in families if p.search(agent)), "other")
        e = exp[fam]
        e[0] += 1
        e[1].add(r.ip)
        e[2] += _status_in(r.status, 400, 499)
        e[3] += _status_in(r.status, 500, 599)
    got = {r.family: (r.requests, r.distinct_ips, r.client_errors, r.server_errors, r.share)
           for r in traffic.user_agent_families(to_requests(lines, carry=("value",))).collect()}
    assert {k: v[:4] for k, v in got.items()} == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in exp.items()}
    assert sum(v[4] for v in got.values()) == pytest.approx(1.0)
    assert {"crawler", "monitor", "browser"} <= set(got)


def test_referer_hosts_per_month(spark, lines):
    from loglens.functions.predicates import REFERER_PATTERN, URL_HOST_PATTERN

    ref_re, host_re = re.compile(REFERER_PATTERN, re.ASCII), re.compile(URL_HOST_PATTERN, re.ASCII)
    per_month = defaultdict(Counter)
    for r in to_requests(lines, carry=("value",)).collect():
        if r.load_month is None:
            continue
        m = ref_re.search(r.value)
        h = host_re.match(m.group(1)) if m else None
        if h:
            per_month[r.load_month][h.group(1).lower()] += 1
    exp = {(mo, i + 1): (h, c[h]) for mo, c in per_month.items() for i, h in enumerate(_top(c, 10))}
    got = {(r.load_month, r.rank): (r.referer_host, r.requests)
           for r in traffic.referer_hosts_per_month(to_requests(lines, carry=("value",))).collect()}
    assert got == exp and got


def test_error_burst_minutes_match_brute_force(spark, mid_dir):
    from statistics import fmean, pstdev

    lines = read_log_lines(spark, f"{mid_dir}/july_lines.parquet")
    rows = to_requests(lines, carry=("log_file",))
    counts = {}
    for r in rows.where("status between 500 and 599 and event_time is not null").selectExpr("log_file", "unix_seconds(event_time) div 60 m").collect():
        at = (r.log_file.split("/")[0], r.m)
        counts[at] = counts.get(at, 0) + 1
    want = set()
    for (server, minute), errors in counts.items():
        hour = [counts.get((server, minute - k), 0) for k in range(1, 61)]
        if errors > fmean(hour) + 1.5 * max(pstdev(hour), 0.1):
            want.add((server, minute, errors))
    found = traffic.error_burst_minutes(rows, deviations=1.5, least_spread=0.1).selectExpr("server", "unix_seconds(minute) div 60 m", "errors")
    assert want and {tuple(r) for r in found.collect()} == want
