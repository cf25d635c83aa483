"""Every query that has SQL gives the SQL's rows, on the odd table and on
the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from loglens.plans import queries as Q
from loglens.plans import sql
from sql_compare import compare

NAMES = [n for n in sql.names() if hasattr(Q, n)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problems = compare(getattr(Q, name)(spark, data_dir), data_dir, sql.query_sql(name))
    assert problems == []
