"""Data-quality reports over raw lines and their parsed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parse import to_requests

RAW_COLUMNS = ("log_file", "line_no", "received_at", "value")


def problem_of(parsed: Column, when: Column, size: Column) -> Column:
    """Why a row cannot be used in full: 'unmatched', 'bad_time' or
    'bad_size', checked in that order; NULL for a complete row."""
    return (
        F.when(~parsed, F.lit("unmatched"))
        .when(when.isNull(), F.lit("bad_time"))
        .when(size.isNull(), F.lit("bad_size"))
    )


def with_problem(lines: DataFrame) -> DataFrame:
    """Raw lines with their parsed row and a ``problem`` column."""
    rows = to_requests(lines, carry=RAW_COLUMNS)
    return rows.withColumn(
        "problem", problem_of(F.col("is_parsed"), F.col("event_time"), F.col("size"))
    )


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot be used in full, exactly as delivered, with the
    reason: log_file, line_no, received_at, value, problem."""
    return with_problem(lines).filter(F.col("problem").isNotNull()).select(*RAW_COLUMNS, "problem")


def parse_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, failures by problem, repeated positions and
    the first and last delivery time.

    Positions are counted first per (file, line), then per file, so a large
    file is spread over many tasks before its small per-position rows meet.
    """
    problem = F.col("problem")
    per_position = (
        with_problem(lines)
        .groupBy("log_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count(F.when(problem == "unmatched", F.lit(1))).alias("unmatched"),
            F.count(F.when(problem == "bad_time", F.lit(1))).alias("bad_time"),
            F.count(F.when(problem == "bad_size", F.lit(1))).alias("bad_size"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return per_position.groupBy("log_file").agg(
        F.sum("copies").alias("lines"),
        F.sum("unmatched").alias("unmatched"),
        F.sum("bad_time").alias("bad_time"),
        F.sum("bad_size").alias("bad_size"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Line positions delivered more than once, with the number of copies and
    of distinct texts among them.

    Texts are compared by their 128-bit MD5 digest, so 16 bytes per line
    cross the shuffle instead of the whole line; two different lines share a
    digest with probability around 2^-128.
    """
    digest = F.unhex(F.md5(F.col("value")))
    return (
        lines.groupBy("log_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(digest).alias("distinct_values"))
        .filter(F.col("copies") > 1)
    )


def redelivery_difference(lines: DataFrame, again: DataFrame) -> DataFrame:
    """What a redelivery changes in its files: log_file, line_no, value, change, old_copies, new_copies.

    One row per text of a line whose number of copies differs. change is 'added' or
    'removed' for lines that only one side has, 'changed' for a text that only one side
    has, and 'repeats' if both have it. Delivery times don't matter.
    """
    key = ["log_file", "line_no", "value"]
    old = lines.join(again.select("log_file").distinct(), "log_file", "left_semi")
    sides = old.select(*key, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(again.select(*key, F.lit(0).alias("old"), F.lit(1).alias("new")))
    copies = sides.groupBy(*key).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
    line = Window.partitionBy("log_file", "line_no")
    change = (
        F.when(F.sum("old_copies").over(line) == 0, "added")
        .when(F.sum("new_copies").over(line) == 0, "removed")
        .when((F.col("old_copies") > 0) & (F.col("new_copies") > 0), "repeats")
        .otherwise("changed")
    )
    return copies.withColumn("change", change).filter("old_copies <> new_copies").select(*key, "change", "old_copies", "new_copies")


def missing_log_lines(lines: DataFrame) -> DataFrame:
    """Stretches of lines and of daily files that never arrived.

    Columns: server, log_file, first_day, last_day, first_line, last_line. For missing
    lines, the days are the file's. For days without any file of a server, between
    others that it has, log_file and the lines are NULL. What is missing after the last
    line or file can't be seen.
    """
    numbers = lines.select("log_file", "line_no").distinct()
    server = F.substring_index("log_file", "/", 1)
    digits = F.right("log_file", F.lit(8))
    day = F.when(digits.rlike("^[0-9]{8}$"), F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))
    before = F.coalesce(F.lag("line_no").over(Window.partitionBy("log_file").orderBy("line_no")), F.lit(0))
    gaps = numbers.filter("line_no > 0").withColumn("before", before).filter("line_no > before + 1")
    missing = gaps.select(
        server.alias("server"), "log_file", day.alias("first_day"), day.alias("last_day"), (F.col("before") + 1).alias("first_line"), (F.col("line_no") - 1).alias("last_line")
    )
    days = lines.select("log_file").distinct().select(server.alias("server"), day.alias("day")).filter("day is not null").distinct()
    days = days.withColumn("before", F.lag("day").over(Window.partitionBy("server").orderBy("day"))).filter(F.datediff("day", "before") > 1)
    none = F.lit(None)
    files = days.select(
        "server", none.cast("string").alias("log_file"), F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"), none.cast("bigint").alias("first_line"), none.cast("bigint").alias("last_line")
    )
    return missing.unionByName(files)
