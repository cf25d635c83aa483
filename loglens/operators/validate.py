"""Checks that stop a job early with a clear error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from loglens.schema import REQUIRED_REPORT_COLUMNS


class EmptyLogError(ValueError):
    """The raw log has no lines at all."""


class MissingColumnsError(ValueError):
    """A request table lacks columns that the report needs."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing columns in request table: " + ", ".join(missing))


def require_non_empty(lines: DataFrame) -> DataFrame:
    """Pass the lines through, or raise when the log has no lines.

    Blank lines count as lines. The check reads at most one row, not the whole
    log.
    """
    if lines.isEmpty():
        raise EmptyLogError("the access log is empty: it has no lines")
    return lines


def require_columns(
    df: DataFrame | None, required: Iterable[str] = REQUIRED_REPORT_COLUMNS
) -> DataFrame:
    """Pass a request table through, or raise naming every missing column.

    Names are compared case-sensitively; extra columns are allowed and types
    are not checked. No Spark job runs.
    """
    if df is None:
        raise MissingColumnsError(sorted(required))
    present = set(df.columns)
    missing = sorted(c for c in required if c not in present)
    if missing:
        raise MissingColumnsError(missing)
    return df
