"""Moving between wall-clock timestamps (no zone) and instants, independent of the session zone.

Event times in the tables are wall-clock values (``timestamp_ntz``). Streaming
watermarks and event-time windows need instants (``timestamp``). Casting
would read the wall clock in the session time zone, which shifts hour windows
in zones with half-hour offsets and around daylight-saving changes. These
helpers instead map a wall-clock value to the instant with the same reading
in UTC and back, with plain microsecond arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_instant(wall_clock: str | Column) -> Column:
    """The instant whose UTC reading equals ``wall_clock``, built from its fields."""
    t = _col(wall_clock)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.date_part(F.lit("SECOND"), t), F.lit("UTC"))


def wall_clock_micros(wall_clock: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``wall_clock``, read without any zone."""
    return F.unix_micros(as_instant(wall_clock))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from wall-clock ``start`` to wall-clock ``end``, whatever the session zone."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def as_wall_clock(instant: str | Column) -> Column:
    """The UTC reading of ``instant`` as a wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH))
