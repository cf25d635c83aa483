"""Property tests of the scalar rules against plain Python statements."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import parsing as P

TOKENS = st.lists(
    st.text(alphabet="0123456789+-.exX abc٣", min_size=0, max_size=22), min_size=1, max_size=60
)


def _size_rule(text: str):
    if text == "-":
        return 0
    body = text[1:] if text[:1] in "+-" else text
    if body and all("0" <= c <= "9" for c in body):
        value = int(text)
        return value if -(2**63) <= value < 2**63 else None
    return None


def _status_rule(text: str):
    body = text[1:] if text[:1] in "+-" else text
    if body and all("0" <= c <= "9" for c in body):
        value = int(text)
        return value if -(2**31) <= value < 2**31 else None
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TOKENS)
def test_size_and_status_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", P.size_bytes(F.col("t")).alias("s"), P.status_code(F.col("t")).alias("c")).orderBy("i").collect()
    assert [r.s for r in rows] == [_size_rule(t) for t in texts]
    assert [r.c for r in rows] == [_status_rule(t) for t in texts]
