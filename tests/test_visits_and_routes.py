"""Visits, page sequences, templates and coordinated clients against plain versions of their rules."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from loglens.functions.predicates import static_file_pattern
from loglens.operators import coordination, graph, routes, visits
from loglens.plans import queries as Q

FOLDERS = ["odd", "sf0.01"]
STATIC = re.compile(static_file_pattern().replace(r"\z", r"\Z"))
ROWS = "ip string, event_time timestamp, log_file string, line_no long, path string, is_parsed boolean"


def visits_of(rows) -> list[list]:
    """Each visit's rows in order: a pause of over 30 minutes starts a new one."""
    clients = defaultdict(list)
    for r in rows:
        clients[r.ip].append(r)
    found = []
    for own in clients.values():
        own.sort(key=lambda r: (r.event_time, r.log_file, r.line_no, r.path))
        for before, r in zip([None, *own], own):
            if before is None or r.event_time - before.event_time > timedelta(minutes=30):
                found.append([])
            found[-1].append(r)
    return found


def steps_reached(visit: list, steps: tuple[str, ...]) -> int:
    """The most steps taken in order within 30 minutes, trying every first row."""
    place = lambda r: (r.event_time, r.log_file, r.line_no)
    best = 0
    for first in (r for r in visit if r.path.startswith(steps[0])):
        at, done = first, 1
        for step in steps[1:]:
            later = [r for r in visit if r.path.startswith(step) and place(r) > place(at) and r.event_time - first.event_time <= timedelta(minutes=30)]
            if not later:
                break
            at, done = min(later, key=place), done + 1
        best = max(best, done)
    return best


def made_up_rows(spark):
    """One client whose visits hold chains that are too slow, overlap, or tie in time."""
    start = datetime(2024, 8, 5, 0, 0, 0)
    plan = [(0, "/a1"), (1500, "/b"), (1700, "/a2"), (2000, "/c"), (3600, "/b"), (3600, "/c"), (9000, "/a"), (9000, "/b"), (10790, "/b"), (10800, "/c"), (20000, "/a"), (21801, "/b")]
    rows = [("x", start + timedelta(seconds=s), "f", i, p, True) for i, (s, p) in enumerate(plan)]
    rows += rows[3:5] + [("y", start, "f", 99, "/b", True), ("y", start, "g", 1, "/a", True), ("y", start, "g", 2, "/b", True)]
    return spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("source", [*FOLDERS, "made up"])
def test_visit_funnel(spark, data_root, source):
    if source == "made up":
        rows, steps = made_up_rows(spark), ("/a", "/b", "/c")
    else:
        rows, steps = Q.sequence_rows(spark, os.path.join(data_root, source), lines=Q.august_lines), visits.SHOP_STEPS
    reached = Counter(steps_reached(v, steps) for v in visits_of(rows.collect()))
    want = [sum(n for r, n in reached.items() if r >= k) for k in (1, 2, 3)]
    got = visits.visit_funnel(rows, steps).orderBy("step").collect()
    assert [tuple(r) for r in got] == [(k, s, n, n - m if k < 3 else 0) for k, s, n, m in zip((1, 2, 3), steps, want, [*want[1:], 0])]
    assert want[1] > 0


def test_funnel_without_visits(spark):
    assert [tuple(r)[2:] for r in visits.visit_funnel(spark.createDataFrame([], ROWS)).collect()] == [(0, 0)] * 3


def plain_sequences(rows, share: float) -> dict[tuple[str, ...], int]:
    pages = []
    for visit in visits_of(rows):
        own = [r.path for r in visit if not STATIC.search(r.path)]
        if own:
            pages.append([p for before, p in zip([None, *own], own) if p != before])
    holds = lambda own, wanted: (lambda it: all(p in it for p in wanted))(iter(own))
    count = lambda wanted: sum(holds(own, wanted) for own in pages)
    known = {(p,): count((p,)) for p in {p for own in pages for p in own}}
    known = {p: n for p, n in known.items() if n >= share * len(pages)}
    single, found = [p[0] for p in known], {}
    while known:
        known = {(*p, q): count((*p, q)) for p in known for q in single}
        known = {p: n for p, n in known.items() if n >= share * len(pages)}
        found |= known
    return found


@pytest.mark.parametrize(("folder", "share"), [("odd", 0.02), ("sf0.01", 0.03)])
def test_frequent_page_sequences(spark, data_root, folder, share):
    rows = Q.sequence_rows(spark, os.path.join(data_root, folder), lines=Q.august_lines)
    got = {tuple(r.pages): r.visits for r in visits.frequent_page_sequences(rows, share).collect()}
    assert got and got == plain_sequences(rows.collect(), share)


def plain_templates(paths: list[str], most: int) -> dict[str, tuple[int, int]]:
    cut = Counter(re.split("[?#]", p)[0] for p in paths)
    made = {p: () for p in cut}
    for level in range(max(p.count("/") for p in cut) + 1):
        kinds = defaultdict(set)
        for p in cut:
            if p.count("/") >= level:
                kinds[made[p]].add(p.split("/")[level])
        made = {p: (*t, "{}" if len(kinds[t]) > most else p.split("/")[level]) if p.count("/") >= level else t for p, t in made.items()}
    out = defaultdict(lambda: [0, 0])
    for p, t in made.items():
        out["/".join(t)][0] += cut[p]
        out["/".join(t)][1] += 1
    return {t: tuple(n) for t, n in out.items()}


@pytest.mark.parametrize("most", [3, 50])
@pytest.mark.parametrize("folder", FOLDERS)
def test_url_templates(spark, data_root, folder, most):
    rows = Q.stored_rows(spark, os.path.join(data_root, folder)).filter("is_parsed").select("path", "is_parsed")
    got = {r.template: (r.requests, r.paths) for r in routes.url_templates(rows, most).collect()}
    assert got == plain_templates([r.path for r in rows.collect()], most)


def test_template_of_no_paths(spark):
    assert routes.url_templates(spark.createDataFrame([], ROWS)).collect() == []


def test_coordinated_clients(spark, mid_dir):
    """Real lines, and made-up groups: copies, near copies in a chain, and two just too different."""
    rows = Q.parse.to_requests(Q.august_lines(spark, mid_dir)).select("ip", "path", "is_parsed")
    sets = {f"copy{i}": range(20) for i in range(30)} | {f"chain{i}": range(1000 + i, 1020 + i) for i in range(12)}
    sets |= {"far1": range(2000, 2018), "far2": range(2004, 2022), "few1": range(9), "few2": range(9)}
    extra = [(ip, f"/made/{p}", True) for ip, own in sets.items() for p in own]
    rows = rows.unionByName(spark.createDataFrame(extra, "ip string, path string, is_parsed boolean"))
    paths = defaultdict(set)
    for r in rows.filter("is_parsed").distinct().collect():
        if not STATIC.search(r.path):
            paths[r.ip].add(r.path)
    paths = {ip: own for ip, own in paths.items() if len(own) >= 10}
    alike = [(a, b) for a, b in combinations(sorted(paths), 2) if len(paths[a] & paths[b]) >= 0.8 * len(paths[a] | paths[b])]
    got = {r.ip: r for r in coordination.coordinated_clients(rows).collect()}
    assert sum(a in got and b in got and got[a].group_id == got[b].group_id for a, b in alike) >= 0.95 * len(alike) > 0
    assert all(got[ip].paths == len(paths[ip]) for ip in got)
    groups, root = defaultdict(set), {ip: ip for ip in paths}
    for _ in range(40):
        for a, b in alike:
            root[a] = root[b] = min(root[a], root[b])
    for ip, r in got.items():
        groups[r.group_id].add(root[ip])
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({got[f"chain{i}"].group_id for i in range(12)}) == 1 and not got.keys() & {"far1", "far2", "few1", "few2"}


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in graph.connected_components(links).collect()} == {i: 0 for i in range(51)} | {i: 90 for i in (90, 95, 100)}


@pytest.mark.parametrize("settings", [{}, {"weeks": 2, "deviations": 1.5}, {"weeks": 3, "deviations": 1.0, "least_spread": 0.0}])
def test_hours_depart_from_the_same_hour_of_other_weeks(spark, settings):
    """Busy, rare, new and ended paths, one without text, around 1970 and with repeated rows."""
    weeks, deviations, least = (settings.get(k, v) for k, v in (("weeks", 8), ("deviations", 3.0), ("least_spread", 1.0)))
    counts = Counter()
    for week in range(-9, 22):
        h = week * 168 + 5
        counts["/steady", h] = 6 + week % 2 + 20 * (week == 15)
        counts["/rare", h] = 1 + week % 3
        counts["/new", h] = 9 * (week > 12)
        counts["/ended", h] = 12 * (week < 9)
        counts[None, h + 1] = 5 * (week != 14)
        counts["/moved", h + week % 2] = 8
    counts = +counts
    times = {h: datetime(1970, 1, 1) + timedelta(hours=h, minutes=7) for _, h in counts}
    rows = [(path, times[h], True) for (path, h), n in counts.items() for _ in range(n)]
    df = spark.createDataFrame([*rows, ("/steady", None, True), ("/steady", times[5], False)], "path string, event_time timestamp, is_parsed boolean")
    want = {}
    for path, h in {(p, h + 168 * k) for p, h in counts for k in range(weeks + 1)}:
        past = [counts[path, h - 168 * k] for k in range(1, weeks + 1)]
        usual = sum(past) / weeks
        spread = (weeks * sum(n * n for n in past) - sum(past) ** 2) ** 0.5 / weeks
        long_ago = any(p == path and h - 336 * weeks <= g <= h - 168 * weeks for p, g in list(counts) if counts[p, g])
        if h in times and long_ago and abs(counts[path, h] - usual) > deviations * max(spread, least):
            want[path, times[h].replace(minute=0)] = (counts[path, h], usual)
    found = routes.path_hour_departures(df, **settings)
    got = found.collect()
    assert want and len(got) == len(want) and {(r.path, r.hour): (r.requests, r.usual) for r in got} == want
    # Hours without requests are made only after rare paths are gone.
    assert re.search(r"Generate explode.*Filter [^\n]*most", found._jdf.queryExecution().optimizedPlan().toString(), re.DOTALL)
