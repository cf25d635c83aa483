"""Column builders: parsing, time and request classification."""

from loglens.functions.parsing import (
    DAY_FORMAT,
    LINE_PATTERN,
    TIME_FORMAT,
    event_time,
    log_date,
    log_day,
    month_label,
    size_bytes,
    split_line,
    status_code,
    utc_date,
    utc_hour,
    utc_hour_of_day,
    weekday_name,
)
from loglens.functions.predicates import (
    CLIENT_ERROR_RANGE,
    SERVER_ERROR_RANGE,
    STATIC_EXTENSIONS,
    in_range,
    ipv4_subnet24,
    is_static_file,
    static_extension,
    static_file_pattern,
    status_class,
)

__all__ = [
    "CLIENT_ERROR_RANGE",
    "DAY_FORMAT",
    "LINE_PATTERN",
    "SERVER_ERROR_RANGE",
    "STATIC_EXTENSIONS",
    "TIME_FORMAT",
    "event_time",
    "in_range",
    "ipv4_subnet24",
    "is_static_file",
    "log_date",
    "log_day",
    "month_label",
    "size_bytes",
    "split_line",
    "static_extension",
    "static_file_pattern",
    "status_class",
    "status_code",
    "utc_date",
    "utc_hour",
    "utc_hour_of_day",
    "weekday_name",
]
