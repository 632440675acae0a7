"""Multi-format date parsing and calendar arithmetic.

``try_to_timestamp`` parses in the session time zone and shifts timestamps that fall in a daylight
saving gap. To avoid this, values are matched by regex, rewritten in ISO order and cast without a time zone.
"""

import re
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerlake.schema import DATE, TIMESTAMP

# Formats used by the source systems, keyed by name.
DATETIME_FORMATS = {
    "ymd_time": "yyyy-M-d H:m:s",
    "ymd": "yyyy-M-d",
    "mdy_slash": "M/d/yyyy",
    "dmy_dash": "d-M-yyyy",
    "dmy_slash": "d/M/yyyy",
}
# Formats in priority order: ambiguous slash-separated dates are parsed month first.
TIMESTAMP_FORMATS = ("yyyy-M-d H:m:s", "M/d/yyyy", "d-M-yyyy", "yyyy-M-d", "d/M/yyyy")
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d-M-yyyy", "d/M/yyyy")

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "1[0-2]|0?[1-9]",
    "d": "[0-9]{1,2}",
    "H": "[0-9]{1,2}",
    "m": "[0-9]{1,2}",
    "s": "[0-9]{1,2}",
}
_FIELD_RE = re.compile("|".join(_FIELD_PATTERNS))


def parse_datetime(text: Column, fmt: str, result_type: DataType = TIMESTAMP) -> Column:
    """Parse ``text`` as a date or timestamp, returning null unless it fully matches ``fmt`` and is valid.

    A format consists of ``yyyy``, ``M`` and ``d``, optionally ``H``, ``m`` and ``s``, and separators.
    """
    fields = sorted(_FIELD_RE.findall(fmt))
    iso_fmt = next(
        (
            iso
            for iso in ("yyyy-M-d", "yyyy-M-d H:m:s")
            if sorted(_FIELD_RE.findall(iso)) == fields
        ),
        None,
    )
    if iso_fmt is None:
        raise ValueError(
            f"layout {fmt!r} needs yyyy, M and d once each, and all or none of H, m and s"
        )
    groups = _FIELD_RE.sub(
        lambda field: f"(?<{field[0]}>{_FIELD_PATTERNS[field[0]]})", re.escape(fmt)
    )
    pattern = rf"\A{groups}\z"
    iso_text = (
        text
        if fmt == iso_fmt
        else F.regexp_replace(text, pattern, _FIELD_RE.sub(r"${\g<0>}", iso_fmt))
    )
    return F.when(text.rlike(pattern), iso_text).try_cast(result_type)


def clean_timestamp(raw: Column, formats: Iterable[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse a timestamp using the first matching format. Date-only values default to midnight."""
    text = F.trim(raw)
    return F.coalesce(*[parse_datetime(text, fmt, TIMESTAMP) for fmt in formats])


def clean_date(raw: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format."""
    text = F.trim(raw)
    return F.coalesce(*[parse_datetime(text, fmt, DATE) for fmt in formats])


def truncate_to_day(column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(column).cast(DATE)


def is_midnight(column: str) -> Column:
    """Return true for timestamps at exactly midnight, including those parsed from date-only values."""
    return F.col(column) == truncate_to_day(column).cast(TIMESTAMP)


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(column), "month")


def month_index(month: Column) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(month) * 12 + F.month(month)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, the warehouse convention. Naive inputs are returned unchanged."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal. Passing ``dt`` directly to ``F.lit`` would interpret it in the system time zone."""
    return F.lit(dt and to_naive_utc(dt).isoformat()).cast(TIMESTAMP)
