"""What happens within clients' visits: how far they get, and which orders of pages they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.filters import exclude_static_files
from loglens.operators.sequences import previous_in_sequence, session_rows, with_slice

ORDER = ("event_time", "log_file", "line_no")
SHOP_STEPS = ("/products/", "/index.php/cart", "/checkout")


def visit_funnel(df: DataFrame, steps: Sequence[str] = SHOP_STEPS, limit_seconds: int = 1800, **session: int) -> DataFrame:
    """How many visits take the steps in order within the time limit.

    A step is a request whose path starts with its text. Each must come later than the
    one before (by time, then place in the log), the last at most limit_seconds after
    the first. Columns: step (from 1), path_start, visits, and stopped, those that
    don't reach the next step. Needs rows with a client and a time.

    A row takes over the latest start of the step before, so the shortest chain wins.
    Only rows that are steps are looked at, and only within two neighbouring stretches
    of limit_seconds, which hold every chain. So one endless visit doesn't fill a task.
    """
    matches = [F.col("path").startswith(s) for s in steps]
    rows = session_rows(df, **session).select("ip", "session_start", *ORDER, "path")
    rows = rows.filter(F.exists(F.array(*matches), lambda m: m)).dropDuplicates()
    second = F.unix_micros("event_time") / 1_000_000
    stretch = F.floor(second / limit_seconds)
    paired = rows.withColumn("second", second).withColumn("pair", F.explode(F.array(stretch - 1, stretch)))
    pair = ("ip", "session_start", "pair")
    placed = paired.withColumn("place", F.dense_rank().over(Window.partitionBy(*pair).orderBy(*ORDER)))
    before = Window.partitionBy(*pair).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start_1", F.when(matches[0], F.col("second")))
    for i, match in enumerate(matches[1:], 2):
        placed = placed.withColumn("from_start", F.max(f"start_{i - 1}").over(before))
        in_time = match & (F.col("second") - F.col("from_start") <= limit_seconds)
        placed = placed.withColumn(f"start_{i}", F.when(in_time, F.col("from_start")))
    reached = F.greatest(*[F.when(F.col(f"start_{i}").isNotNull(), i).otherwise(0) for i in range(1, len(steps) + 1)])
    visits = placed.groupBy("ip", "session_start").agg(F.max(reached).alias("reached"))
    counts = visits.agg(F.array(*[F.count_if(F.col("reached") >= i) for i in range(1, len(steps) + 1)]).alias("visits"))
    each = counts.select("visits", F.posexplode(F.array(*[F.lit(s) for s in steps])).alias("at", "path_start"))
    own, following = F.get("visits", F.col("at")), F.get("visits", F.col("at") + 1)
    stopped = F.when(F.col("at") == len(steps) - 1, F.lit(0)).otherwise(own - following)
    return each.select((F.col("at") + 1).alias("step"), "path_start", own.alias("visits"), stopped.cast("bigint").alias("stopped"))


def frequent_page_sequences(df: DataFrame, share: float = 0.01, **session: int) -> DataFrame:
    """Sequences of two or more pages that at least ``share`` of the visits contain in that order.

    Columns: pages, and visits that contain them, other pages in between or not.
    Static files aren't pages, and a page right after itself counts once. Pages too
    rare to be in any answer are left out before visits are gathered, which keeps the
    long visits of crawlers short.
    """
    pages = exclude_static_files(session_rows(df, **session)).withColumn("page", F.col("path")).withColumn("visit", F.struct("ip", "session_start"))
    order = [*ORDER, "path"]
    steps = previous_in_sequence(with_slice(pages, "event_time"), "visit", order, ["page"])
    steps = steps.filter("prev_page is null or prev_page <> page").select("visit", *ORDER, "page").checkpoint()
    least = max(1, -int(-(steps.select("visit").distinct().count() * share - 1e-9) // 1))
    frequent = steps.select("visit", "page").distinct().groupBy("page").count().filter(F.col("count") >= least).select("page")
    ordered = F.array_sort(F.collect_list(F.struct(*ORDER, "page")))
    visits = steps.join(frequent, "page").groupBy("visit").agg(F.transform(ordered, lambda r: F.array(r["page"])).alias("sequence")).select("sequence").checkpoint()
    # A support half a visit below the limit, so that rounding can't raise it.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(1, visits.count()), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(visits)
    return found.filter(F.size("sequence") > 1).select(F.flatten("sequence").alias("pages"), F.col("freq").alias("visits"))
