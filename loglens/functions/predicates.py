"""Predicates and classifiers over request fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions whose requests count as static files rather than pages or
# API calls; matched after a dot and before the end of the path or a '?'.
STATIC_EXTENSIONS = ("css", "js", "html", "png", "jpg", "jpeg", "gif", "ico", "php", "txt")

CLIENT_ERROR_RANGE = (400, 499)
SERVER_ERROR_RANGE = (500, 599)

# One IPv4 number 0-255 without leading zeros (other than '0' itself).
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = r"^" + r"\.".join([_OCTET] * 4) + r"\z"


def static_file_pattern(extensions: Sequence[str] = STATIC_EXTENSIONS) -> str:
    """Case-insensitive pattern for a static-file extension in a path.

    Only ASCII letters fold, so the match stays byte-exact otherwise.
    """
    if not extensions:
        raise ValueError("at least one extension is required")
    alternatives = "|".join(e.lower() for e in extensions)
    return r"(?i)\.(" + alternatives + r")(\z|\?)"


def is_static_file(path: Column, extensions: Sequence[str] = STATIC_EXTENSIONS) -> Column:
    """True when the path names a static file; NULL for a NULL path."""
    return path.rlike(static_file_pattern(extensions))


def static_extension(path: Column, extensions: Sequence[str] = STATIC_EXTENSIONS) -> Column:
    """Lower-cased extension of the leftmost static-file match, else ''."""
    return F.lower(F.regexp_extract(path, static_file_pattern(extensions), 1))


def in_range(code: Column, bounds: tuple[int, int]) -> Column:
    """True when an integer code lies within the inclusive bounds."""
    lo, hi = bounds
    return code.between(lo, hi)


# What every line of a server error holds: the end of the quoted request, then the status.
SERVER_ERROR_PATTERN = r'"\s+0*5[0-9]{2}\s'


def may_be_server_error(value: Column) -> Column:
    """False for raw lines that can't be server errors, found without parsing them.

    Some other lines pass too, so the parsed status still decides.
    """
    return value.rlike(SERVER_ERROR_PATTERN)


def status_class(code: Column) -> Column:
    """'1xx' to '5xx' by the hundreds digit for 100-599, else 'other'."""
    return F.when(
        code.between(100, 599), F.concat((code / 100).cast("int").cast("string"), F.lit("xx"))
    ).otherwise(F.lit("other"))


def ipv4_subnet24(ip: Column) -> Column:
    """The /24 network of a dotted-quad IPv4 address, NULL for anything else."""
    return F.when(
        ip.rlike(IPV4_PATTERN),
        F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24")),
    )


# The user agent: the last quoted field of a combined-format line.
AGENT_PATTERN = r'"[^"]*"\s+"([^"]*)"\s*$'

# User-agent families, checked in this order; each is a case-insensitive
# pattern of words such clients commonly put in their agent string.
AGENT_FAMILIES = (
    ("crawler", r"(?i)(bot|crawl|spider|slurp)"),
    ("monitor", r"(?i)(uptime|monitor|probe|pingdom|healthcheck)"),
    ("scanner", r"(?i)(scan|nikto|sqlmap|nmap|zgrab)"),
    ("library", r"(?i)(python|curl|wget|okhttp|java/|go-http|libwww|fetch|http-?client|axios)"),
    ("browser", r"^Mozilla/"),
)


# The referer: the next-to-last quoted field of a combined-format line.
REFERER_PATTERN = r'"([^"]*)"\s+"[^"]*"\s*$'
# The host of an absolute URL: after the scheme's "://", up to a '/', ':',
# '?' or '#'.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def referer_host(value: Column) -> Column:
    """Lower-cased host of a raw line's referer URL; '' when the line has no
    referer, '-' or a referer that is not an absolute URL."""
    referer = F.regexp_extract(value, REFERER_PATTERN, 1)
    return F.lower(F.regexp_extract(referer, URL_HOST_PATTERN, 1))


def user_agent(value: Column) -> Column:
    """The user agent of a raw combined-format line, '' when there is none."""
    return F.regexp_extract(value, AGENT_PATTERN, 1)


def agent_family(agent: Column) -> Column:
    """'none' for an empty or '-' agent, else the first matching family of
    AGENT_FAMILIES, else 'other'."""
    family = F.when((agent == "") | (agent == "-") | agent.isNull(), F.lit("none"))
    for name, pattern in AGENT_FAMILIES:
        family = family.when(agent.rlike(pattern), F.lit(name))
    return family.otherwise(F.lit("other"))
