"""Parse raw feed values into typed columns. Malformed values become null regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 patterns. Spark's cast is too lenient: it also accepts a bare year, or a bare time (using today's date).
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def text(value: Column) -> Column:
    """Cast to string without any normalization."""
    return value.cast("string")


def trimmed(value: Column) -> Column:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are kept, and empty strings stay non-null."""
    return F.trim(text(value))


def code(value: Column) -> Column:
    """Normalize a code by trimming spaces and converting to uppercase."""
    return F.upper(trimmed(value))


def float64(value: Column) -> Column:
    """Cast to double."""
    return value.try_cast("double")


def int32(value: Column) -> Column:
    """Cast to a 32-bit integer, truncating toward zero. NaN and out-of-range values become null."""
    return float64(value).try_cast("int")


def int64(value: Column) -> Column:
    """Cast to a 64-bit integer."""
    return value.try_cast("bigint")


def iso_date(value: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    date_str = trimmed(value)
    return F.when(date_str.rlike(rf"^{_DATE}\z"), date_str.try_cast("date"))


def iso_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset.

    Date-only values are parsed as midnight. Requires the session time zone to be UTC.
    """
    ts_str = text(value)
    # Fast path: most values look like 2024-03-01T17:24:10Z. They need no regex and cast much faster without the "Z".
    is_simple = (
        (F.octet_length(ts_str) == 20)
        & ts_str.endswith("Z")
        & (F.substring(ts_str, 11, 1) == "T")
    )
    return F.when(
        is_simple, F.substring(ts_str, 1, 19).try_cast("timestamp")
    ).otherwise(_parse_iso_timestamp(value))


def path_part(uri: Column, from_end: int = 1) -> Column:
    """Extract a URL-decoded path segment from a file URI: 1 is the file name, 2 its parent directory."""
    segment = F.try_element_at(F.split(uri, "/"), F.lit(-from_end))
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _parse_iso_timestamp(value: Column) -> Column:
    ts_str = trimmed(value)
    # Spark's cast only accepts an offset after seconds, so retry minute-precision values with ":00" inserted.
    with_seconds = F.regexp_replace(ts_str, r"^(.{16})(?=[Z+-])", "$1:00")
    return F.when(
        ts_str.rlike(rf"^{_DATE}(?:{_TIME}{_OFFSET}?)?\z"),
        F.coalesce(ts_str.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )
