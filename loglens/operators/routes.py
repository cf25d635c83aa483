"""Traffic by path: templates of similar paths, clients who come back, and unusual hours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.filters import exclude_static_files

MOST_SEGMENTS = 50
WEEK_HOURS = 168


def url_templates(df: DataFrame, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Paths that differ in identifiers only, as one template each: template, requests, paths.

    Paths end at their first '?' or '#'. From the left, a segment becomes '{}' if more
    than most_segments different ones follow the same template. The paths are counted
    first, so each level works on different paths only. A template with so few paths
    that no later segment can vary enough is finished at once.
    """
    cut = df.filter("is_parsed").groupBy(F.regexp_extract("path", "^[^?#]*", 0).alias("path")).agg(F.count(F.lit(1)).alias("requests"))
    open_ = cut.select(F.lit("").alias("start"), F.split("path", "/").alias("rest"), "requests").checkpoint()
    finished = []
    while not open_.isEmpty():
        following = open_.groupBy("start").agg(F.count_distinct(F.get("rest", F.lit(0))).alias("kinds"), F.count(F.lit(1)).alias("paths"))
        known = open_.join(following, "start")
        settled = (F.col("paths") <= most_segments) | (F.size("rest") == 0)
        finished.append(known.filter(settled).select(F.concat("start", F.array_join(F.transform("rest", lambda s: F.concat(s, F.lit("/"))), "")).alias("template"), "requests"))
        segment = F.when(F.col("kinds") > most_segments, F.lit("{}")).otherwise(F.get("rest", F.lit(0)))
        open_ = known.filter(~settled).select(F.concat("start", segment, F.lit("/")).alias("start"), F.expr("slice(rest, 2, size(rest))").alias("rest"), "requests").checkpoint()
    if not finished:
        return cut.select(F.col("path").alias("template"), "requests", F.lit(1).cast("bigint").alias("paths"))
    return reduce(DataFrame.unionByName, finished).groupBy(F.expr("left(template, length(template) - 1)").alias("template")).agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("paths")
    )


def returning_clients_by_path(df: DataFrame) -> DataFrame:
    """Clients of each path and month, and how many of them returned, are new or were lost.

    Columns: path (NULL for all paths together), load_month, clients, returned (also
    there the month before), new_clients (in no earlier month) and lost (there the month
    before only). Months without any request in the log are not listed. Each client's
    months per path are compared among themselves, so no set of clients is gathered.
    """
    rows = exclude_static_files(df.filter("is_parsed and load_month is not null"))
    month = F.substring("load_month", 1, 4).cast("int") * 12 + F.substring("load_month", 6, 2).cast("int")
    seen = rows.select("path", "ip", month.alias("month")).distinct()
    seen = seen.unionByName(seen.select(F.lit(None).cast("string").alias("path"), "ip", "month").distinct())
    own = Window.partitionBy("path", "ip").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    marked = seen.select("path", "month", before.alias("before"), after.alias("after"))
    one, none = F.lit(1), F.lit(0)
    here = marked.select(
        "path", "month", one.alias("client"), F.when(F.col("before") == F.col("month") - 1, one).otherwise(none).alias("back"), F.when(F.col("before").isNull(), one).otherwise(none).alias("new"), none.alias("gone")
    )
    gone = marked.filter("after is null or after > month + 1").select("path", (F.col("month") + 1).alias("month"), none.alias("client"), none.alias("back"), none.alias("new"), one.alias("gone"))
    # A month in which clients are lost is listed only if the log has it.
    gone = gone.join(seen.filter("path is null").select("month").distinct(), "month", "left_semi").select(here.columns)
    counts = here.unionByName(gone).groupBy("path", "month").agg(*[F.sum(c).alias(n) for c, n in (("client", "clients"), ("back", "returned"), ("new", "new_clients"), ("gone", "lost"))])
    named = F.format_string("%04d-%02d", F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1)
    return counts.select("path", named.alias("load_month"), "clients", "returned", "new_clients", "lost")


def path_hour_departures(df: DataFrame, weeks: int = 8, deviations: float = 3.0, least_spread: float = 1.0) -> DataFrame:
    """Hours in which a path gets far more or fewer requests than at that hour of the weeks before.

    Columns: path, hour (UTC), requests, usual (the mean of the same hour in the last
    ``weeks`` weeks, hours without requests counting as 0). An hour is judged if the log
    has any request in it, and the path one in the ``weeks`` weeks before those. Only
    counts of a path at the same hour of the week are compared, and none of them can
    depart unless one has more requests than the least difference that counts. The others
    go first, so rows for hours without requests are made for busy paths only.
    """
    timed = df.filter(F.col("is_parsed") & F.col("event_time").isNotNull())
    counts = timed.groupBy("path", F.floor(F.unix_seconds("event_time") / 3600).alias("h")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    least_difference, span = deviations * max(least_spread, 0.0), weeks * WEEK_HOURS
    compared = Window.partitionBy("path", "hour_of_week").orderBy("h")
    most = F.max("n").over(compared.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))  # in order too, so that one sort serves both
    busy = counts.withColumn("hour_of_week", F.pmod("h", F.lit(WEEK_HOURS))).withColumns({"most": most, "next": F.lead("h").over(compared)})
    busy = busy.filter(F.col("most") > least_difference)
    # Each count is followed by a 0 for every week until the next one, as long as it is compared with them.
    until = F.least(F.col("next") - WEEK_HOURS, F.col("h") + span)
    hours = busy.withColumn("hour", F.explode(F.sequence("h", until, F.lit(WEEK_HOURS).cast("bigint"))))
    hours = hours.select("path", "hour_of_week", F.col("hour").alias("h"), F.when(F.col("hour") == F.col("h"), F.col("n")).otherwise(0).alias("n"))
    before = compared.rangeBetween(-span, -WEEK_HOURS)
    hours = hours.withColumns({"total": F.coalesce(F.sum("n").over(before), F.lit(0)), "squares": F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0))})
    usual = F.col("total") / weeks
    spread = F.sqrt(weeks * F.col("squares") - F.col("total") * F.col("total")) / weeks
    unusual = hours.filter(F.abs(F.col("n") - usual) > deviations * F.greatest(spread, F.lit(float(least_spread))))
    # A path's first and last hour in each span of that many weeks tell whether it had requests long ago.
    active = counts.groupBy(F.col("path").alias("known"), F.floor(F.col("h") / span)).agg(F.min("h").alias("first"), F.max("h").alias("last"))
    long_ago = (F.col("first") <= F.col("h") - span) & (F.col("last") >= F.col("h") - 2 * span)
    judged = unusual.join(counts.select("h").distinct(), "h", "left_semi").join(active, F.col("path").eqNullSafe(F.col("known")) & long_ago, "left_semi")
    return judged.select("path", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), F.col("n").alias("requests"), usual.alias("usual"))
