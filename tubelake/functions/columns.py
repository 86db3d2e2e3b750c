"""Column expressions shared by the extractors and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 duration as the video API reports it: weeks, days, then an optional
# time part with hours, minutes and seconds.  Text must also contain a digit.
DURATION_PATTERN = (r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?"
                    r"(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\z")
DURATION_UNITS = [604800, 86400, 3600, 60, 1]

# Leading or trailing Unicode white space (what Python's str.strip removes).
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

DIGITS = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Collation for names equal ignoring case and accents (ICU root, primary strength).
FOLDED = "UNICODE_CI_AI"


def duration_seconds(col: Column) -> Column:
    """Seconds of an ISO 8601 duration such as ``PT4M13S``; null if unreadable."""
    readable = col.rlike(DURATION_PATTERN) & col.rlike("[0-9]")
    total = F.lit(0).cast("bigint")
    for group, unit in enumerate(DURATION_UNITS, start=1):
        part = F.regexp_extract(col, DURATION_PATTERN, group)
        value = F.when(part == "", F.lit(0).cast("bigint")).otherwise(part.try_cast("bigint"))
        total = F.try_add(total, F.try_multiply(value, F.lit(unit).cast("bigint")))
    return F.when(readable, total)


def digits_to_bigint(col: Column) -> Column:
    """A counter sent as decimal digits, as bigint; null for any other text."""
    return F.when(col.rlike(DIGITS), col.try_cast("bigint"))


def date_before_t(col: Column) -> Column:
    """The ``yyyy-MM-dd`` date before the first ``T`` of an API timestamp, else null."""
    day = F.substring_index(col, "T", 1)
    return F.when(day.rlike(ISO_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, new lines)."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def folded(col: Column) -> Column:
    """The name under the case- and accent-insensitive collation, for grouping."""
    return F.collate(col, FOLDED)


def utc_instant(col: Column) -> Column:
    """An ISO 8601 UTC instant (``2023-01-02T08:00:00Z``) as a timestamp, else null.

    The ``Z`` is parsed as the offset, so the result does not depend on the
    session time zone.
    """
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
    )


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
