"""Days whose traffic departs sharply from the usual level.

For the whole site and for each non-file endpoint, every written day in
the log's range gets a robust score: (requests - median) / (1.4826 * MAD),
where median and MAD (median absolute deviation) run over all days of the
range, days without requests counting as zero. The zero days enter the exact
percentiles as one weighted value. They become rows only for endpoints where a
day without requests would itself be flagged, so few are added. Both scopes go
through the same steps, keyed by (scope, path).

Misdated lines can lie years away from all others. Days apart from the stretch that
holds most requests are therefore not judged but reported as isolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.functions import predicates as Q
from loglens.operators.filters import exclude_static_files

MAD_SCALE = 1.4826
SCORE_THRESHOLD = 3.5
#: Longer spans without any request end a stretch of days.
MOST_QUIET_DAYS = 31


def traffic_anomaly_days(
    df: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    extensions: Sequence[str] = Q.STATIC_EXTENSIONS,
) -> DataFrame:
    """Flagged days: scope ('site' or 'endpoint'), path (NULL for the site),
    log_date, requests, baseline (the median), spread (scaled MAD, at least
    1), score and direction ('spike' or 'drop').

    Every endpoint is judged on every day of the site's main stretch, days without
    any request included. The least spread of 1 keeps rarely used ones quiet. The days
    of other stretches have the direction 'isolated' and no baseline, spread and score.
    """
    day = P.log_date(F.col("timestamp"))
    dated = df.filter(day.isNotNull()).withColumn("log_date", day)
    site = dated.groupBy("log_date").agg(F.count(F.lit(1)).alias("requests")).select(
        F.lit("site").alias("scope"), F.lit("").alias("key"), "log_date", "requests"
    )
    endpoint = (
        exclude_static_files(dated, extensions)
        .groupBy("path", "log_date")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.lit("endpoint").alias("scope"), F.col("path").alias("key"), "log_date", "requests")
    )
    # The per-day counts are small and feed every later step; writing them
    # once as a checkpoint keeps the raw rows from being read again per step.
    daily = site.unionByName(endpoint).checkpoint()
    in_order = Window.orderBy("log_date")  # one row a day
    apart = F.datediff("log_date", F.lag("log_date").over(in_order)) > MOST_QUIET_DAYS + 1
    site = daily.filter(F.col("scope") == "site").select("log_date", "requests", F.coalesce(apart, F.lit(False)).cast("int").alias("apart"))
    stretches = site.withColumn("stretch", F.sum("apart").over(in_order)).groupBy("stretch").agg(
        F.min("log_date").alias("lo"), F.max("log_date").alias("hi"), F.sum("requests").alias("requests")
    )
    span = stretches.orderBy(F.desc("requests"), "lo").limit(1).select("lo", "hi")
    within = F.col("log_date").between(span.select("lo").scalar(), span.select("hi").scalar())
    isolated = daily.filter(~within).select("*", *[F.lit(None).cast("double").alias(c) for c in ("baseline", "spread", "score")])
    daily = daily.filter(within)
    total_days = span.select(F.datediff("hi", "lo") + 1).scalar()

    presence = daily.groupBy("scope", "key").agg(F.count(F.lit(1)).alias("present_days"))
    values = daily.select("scope", "key", F.col("requests").cast("double").alias("v"), F.lit(1).cast("bigint").alias("w"))
    zeros = presence.select(
        "scope", "key", F.lit(0.0).alias("v"), (total_days - F.col("present_days")).cast("bigint").alias("w")
    ).filter(F.col("w") > 0)
    weighted = values.unionByName(zeros)

    median = weighted.groupBy("scope", "key").agg(F.percentile("v", 0.5, F.col("w")).alias("baseline"))
    spread = (
        weighted.join(median, ["scope", "key"])
        .groupBy("scope", "key")
        .agg(F.percentile(F.abs(F.col("v") - F.col("baseline")), 0.5, F.col("w")).alias("_mad"))
    )
    stats = median.join(spread, ["scope", "key"]).withColumn(
        "spread", F.greatest(F.col("_mad") * MAD_SCALE, F.lit(1.0))
    )

    calendar = F.sequence(span.select("lo").scalar(), span.select("hi").scalar())
    steady = stats.filter(F.col("baseline") / F.col("spread") >= threshold)
    quiet = (
        steady.select("scope", "key", F.explode(calendar).alias("log_date"))
        .join(daily, ["scope", "key", "log_date"], "left_anti")
        .withColumn("requests", F.lit(0).cast("bigint"))
    )
    candidates = daily.unionByName(quiet)
    scored = candidates.join(stats, ["scope", "key"]).withColumn(
        "score", (F.col("requests") - F.col("baseline")) / F.col("spread")
    )
    flagged = scored.filter(F.abs("score") >= threshold).unionByName(isolated, allowMissingColumns=True)
    return flagged.select(
        "scope",
        F.when(F.col("scope") == "endpoint", F.col("key")).alias("path"),
        "log_date",
        "requests",
        "baseline",
        "spread",
        "score",
        F.when(F.col("score") > 0, "spike").when(F.col("score") < 0, "drop").otherwise("isolated").alias("direction"),
    )

