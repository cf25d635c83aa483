"""Column builders that turn access-log text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM. Regular expressions use Java semantics: the
character classes are ASCII and ``.`` does not cross a line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line grammar: a loose Common Log Format. Groups, in order: client, the
# text inside the last bracket pair that still allows a match, method, request
# target, status digits and the size token. Anything after the size is ignored,
# so combined-format tails (referer and agent) parse too.
LINE_PATTERN = r'^(\S+).*\[(.*?)\].*"(\w+)\s+([^\s]+)[^"]*"\s+(\d+)\s+(\S+)'

# The same grammar written so the matcher never retries work that cannot
# succeed; it accepts exactly the lines LINE_PATTERN accepts, with the same
# groups. A shorter client token only matters if it stops at a '[' inside the
# token, and a shorter target only if it stops at a '"'; runs followed by a
# different character class never give back characters (possessive). Whatever a
# later ']' would allow after a '[', the first one allows too, so only that one is
# tried. Without this, long lines with no closing quote, or with many brackets in
# the URL, cost seconds each. Time still grows with the number of '[' times the
# length of the line.
_MATCH_PATTERN = (
    r'^(\S+)(?=[\s\[]).*\[(?>(.*?)\]).*"(\w++)\s++([^\s]+)(?=[\s"])[^"]*+"\s++(\d++)\s++(\S++)'
)

# The grammar with the rest of the line consumed, so one regexp_replace can
# rewrite a whole matching line into its six groups.
_WHOLE_LINE_PATTERN = _MATCH_PATTERN + r"(?s:.*)"

# No group can hold a newline (\S excludes it, and "." stops at it), so a
# newline separates the groups safely. The leading newline marks a rewrite.
_SEP = "\n"
_GROUPS_TEMPLATE = _SEP + _SEP.join(f"${i}" for i in range(1, 7))

# Time text of exactly the shape dd/MMM/yyyy:HH:mm:ss +hhmm.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"

# The written day token: two digits, three word characters, four digits.
DAY_TOKEN_PATTERN = r"(\d{2}/\w{3}/\d{4})"
DAY_FORMAT = "dd/MMM/yyyy"

# An optionally signed run of ASCII digits and nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

SECONDS_PER_DAY = 86400


def line_parts(value: Column) -> Column:
    """The line's six grammar groups as an array, matched once per line.

    A matching line is rewritten to a newline followed by its groups joined
    by newlines and split, so the result has seven elements, the first ''.
    A line that does not match comes back split at its own newlines. Keep the
    array in a column of its own, so the match runs once however many fields
    are read from it.
    """
    return F.split(F.regexp_replace(value, _WHOLE_LINE_PATTERN, _GROUPS_TEMPLATE), _SEP, -1)


def line_fields(parts: Column, value: Column) -> list[Column]:
    """ip, timestamp, method, path, status, size and is_parsed from
    :func:`line_parts`; '' in every group and is_parsed false for a line
    that does not match.

    A rewritten line has exactly seven parts with an empty first one; a line
    left as it was can only look like that if it starts with a newline, which
    no matching line does (the grammar starts with a non-space).
    """
    parsed = parts_matched(parts, value)
    fields = [group(parts, value, name).alias(name) for name in GROUP_NAMES]
    return [*fields, parsed.alias("is_parsed")]


GROUP_NAMES = ("ip", "timestamp", "method", "path", "status", "size")


def parts_matched(parts: Column, value: Column) -> Column:
    """Whether :func:`line_parts` found a match (never NULL)."""
    return F.coalesce((F.size(parts) == 7) & (F.get(parts, 0) == "") & ~value.startswith(_SEP), F.lit(False))


def group(parts: Column, value: Column, name: str) -> Column:
    """One named grammar group from :func:`line_parts`, '' without a match."""
    return F.when(parts_matched(parts, value), F.get(parts, GROUP_NAMES.index(name) + 1)).otherwise(F.lit(""))


def split_line(value: Column) -> Column:
    """Struct of the six grammar groups plus ``is_parsed`` for one line, for
    use in a single expression; tables should use :func:`line_parts` and
    :func:`line_fields` in two steps so the match runs once."""
    return F.struct(*line_fields(line_parts(value), value))


def size_bytes(size_text: Column) -> Column:
    """Response size as a 64-bit count: '-' is 0, signed digits are read,
    anything else (fractions, hex, exponents, '', overflow) is NULL."""
    return (
        F.when(size_text == "-", F.lit(0).cast("bigint"))
        .when(size_text.rlike(_SIGNED_DIGITS), size_text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def status_code(status: Column) -> Column:
    """Status text as an integer: signed ASCII digits that fit in 32 bits,
    NULL otherwise."""
    return F.when(status.rlike(_SIGNED_DIGITS), status.try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def event_time(time_text: Column) -> Column:
    """The instant written by ``dd/MMM/yyyy:HH:mm:ss Z`` text, offset applied.

    Text of any other shape (no offset, one-digit day, other separators) and
    impossible dates such as 31/Feb give NULL. The result does not depend on
    the session time zone because the text carries its own offset.
    """
    return F.when(
        time_text.rlike(_TIME_SHAPE), F.try_to_timestamp(time_text, F.lit(TIME_FORMAT))
    )


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(instant)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_hour_of_day(instant: Column) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    return (F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def month_label(instant: Column, month_format: str = "yyyy-MM") -> Column:
    """Month of an instant in UTC as text, ``yyyy-MM`` by default.

    This is the partition value of the stored table. ``MM/yyyy`` gives the
    older label form.
    """
    return F.date_format(utc_date(instant), month_format)


def log_day(time_text: Column) -> Column:
    """The first day token as written in the time text, '' when there is none.

    Case is kept, so 01/JAN/2024 and 01/Jan/2024 stay different days.
    """
    return F.regexp_extract(time_text, DAY_TOKEN_PATTERN, 1)


def log_date(time_text: Column) -> Column:
    """The written day as a date, ignoring the offset; NULL when the token is
    missing or names no real date."""
    token = log_day(time_text)
    return F.when(token != "", F.try_to_date(token, DAY_FORMAT))


def weekday_name(day: Column) -> Column:
    """Full English weekday name (Monday ... Sunday) of a date."""
    return F.date_format(day, "EEEE")
