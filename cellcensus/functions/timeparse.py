"""Time parsing that does not depend on the session time zone.

Delivered event times are text in mixed forms. Only ISO-8601 is accepted:
``YYYY-MM-DD``, or a date with ``T`` or a blank and ``HH:MM[:SS[.fff]]``,
optionally followed by ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset. Text without
a zone is UTC; an offset is applied; a date alone is midnight UTC. Everything
else (epoch digits, ``dd.mm.yyyy``, ``N/A``, impossible dates) becomes null.

Results are zone-less UTC timestamps (``timestamp_ntz``). Spark reads zone-less
text in the session time zone, so the text is first given an explicit zone and
the resulting instant is then turned into UTC wall-clock time through epoch
microseconds. All steps are built-in expressions and stay in generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATE_TIME_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"
ISO_DATE_TIME_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
# A plan date: an ISO date, optionally followed by a time part that is ignored.
PLAN_DATE = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}.*)?\z"

def epoch_ntz() -> Column:
    """The Unix epoch as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def instant_to_utc_ntz(instant: Column) -> Column:
    """Zone-less UTC wall-clock time of a zoned instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text into a zone-less UTC timestamp, or null.

    A column that already holds timestamps is passed through: zone-less values
    are taken as UTC and zoned instants are converted to UTC.
    """
    # Spark's cast takes "HH:MM" alone but not "HH:MM" before a zone, so
    # seconds are added where the validated text has none (character 17 is
    # the seconds' colon when they are present; validated text is short).
    full = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 64))
    )
    # The most common form first, so most rows are matched by one expression.
    with_zone = (
        F.when(text.rlike(ISO_DATE_TIME_LOCAL), F.concat(full, F.lit("Z")))
        .when(text.rlike(ISO_DATE_TIME_ZONED), full)
        .when(text.rlike(ISO_DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return instant_to_utc_ntz(F.try_to_timestamp(with_zone))


def to_utc_timestamp_column(c: Column, data_type: str) -> Column:
    """Normalize an event time column of any delivered type to UTC ``timestamp_ntz``."""
    if data_type == "string":
        return parse_iso_timestamp(c)
    if data_type == "timestamp_ntz":
        return c
    if data_type == "timestamp":
        return instant_to_utc_ntz(c)
    if data_type == "date":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0))
    return parse_iso_timestamp(c.cast("string"))


def parse_plan_date(text: Column) -> Column:
    """Parse a plan date: an ISO date, a trailing time part ignored; other text gives null."""
    return F.try_to_date(F.regexp_extract(text, PLAN_DATE, 1), "yyyy-MM-dd")


def to_plan_date_column(c: Column, data_type: str) -> Column:
    """Normalize a plan date column of any delivered type to ``date``."""
    if data_type == "date":
        return c
    if data_type in ("timestamp", "timestamp_ntz"):
        return F.to_date(to_utc_timestamp_column(c, data_type))
    return parse_plan_date(c.cast("string"))


def hour_of(ts: Column) -> Column:
    """Start of the calendar hour of a zone-less timestamp, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def date_param(value: dt.date | dt.datetime | str) -> dt.date:
    """Validate a date parameter given as a ``date`` or ISO text; other text raises ``ValueError``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            pass
        try:
            return dt.datetime.fromisoformat(text).date()
        except ValueError as exc:
            raise ValueError(f"not an ISO date: {value!r}") from exc
    raise ValueError(f"not a date: {value!r}")
