"""From raw lines to typed request rows, and the derived day columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions import parsing as P
from loglens.schema import PARSED_FIELDS, STORED_COLUMNS


def _generate(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """Add ``fields`` as the output of a one-row generator.

    Filters on generated columns cannot move below a generator, so a later
    filter on, say, event_time reads the computed column instead of having
    the line match copied into its predicate once per reference. Filters on
    the kept input columns still reach the scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def _with_parts(lines: DataFrame, value_col: str) -> tuple[DataFrame, list[str]]:
    keep = [c for c in lines.columns if c not in PARSED_FIELDS and c not in ("is_parsed", "_parts")]
    return lines.withColumn("_parts", P.line_parts(F.col(value_col))), keep


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split every line into the six text fields of the line grammar.

    One row out per row in, repeats included. Adds ip, timestamp, method,
    path, status, size (all text, '' when the line does not match) and
    is_parsed to the input columns. The line is matched once.
    """
    with_parts, keep = _with_parts(lines, value_col)
    return _generate(with_parts, keep, P.line_fields(F.col("_parts"), F.col(value_col)))


def to_requests(
    lines: DataFrame,
    *,
    month_format: str = "yyyy-MM",
    carry: Sequence[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Typed request rows, the stored table's columns, one per input line.

    status is the status digits as int (NULL beyond 32 bits), size the byte
    count ('-' is 0), event_time the written instant with its offset applied,
    load_month its UTC month. Lines that do not match keep '' text fields and
    NULL typed ones. ``carry`` names input columns to keep alongside (such as
    log_file and line_no). The line is matched once and its time parsed once.
    """
    with_parts, _ = _with_parts(lines, value_col)
    parts, value = F.col("_parts"), F.col(value_col)
    typed = [
        *(P.group(parts, value, name).alias(name) for name in ("ip", "timestamp", "method", "path")),
        P.status_code(P.group(parts, value, "status")).alias("status"),
        P.size_bytes(P.group(parts, value, "size")).alias("size"),
        P.event_time(P.group(parts, value, "timestamp")).alias("event_time"),
        P.parts_matched(parts, value).alias("is_parsed"),
    ]
    rows = _generate(with_parts, list(carry), typed)
    return rows.select(
        *carry,
        "ip",
        "timestamp",
        "method",
        "path",
        "status",
        "size",
        "event_time",
        P.month_label(F.col("event_time"), month_format).alias("load_month"),
        "is_parsed",
    )


def status_int(df: DataFrame) -> Column:
    """The status column as an integer, whether it is stored as text or int."""
    if isinstance(df.schema["status"].dataType, T.StringType):
        return P.status_code(F.col("status"))
    return F.col("status").cast("int")


def size_long(df: DataFrame) -> Column:
    """The size column as a 64-bit integer."""
    return F.col("size").cast("bigint")


def with_written_day(df: DataFrame) -> DataFrame:
    """Add log_date (the written day as a date) and weekday to request rows."""
    return df.withColumn("log_date", P.log_date(F.col("timestamp"))).withColumn(
        "weekday", P.weekday_name(F.col("log_date"))
    )


def stored_columns(df: DataFrame) -> DataFrame:
    """Keep only the stored table's columns, in order."""
    return df.select(*STORED_COLUMNS)
