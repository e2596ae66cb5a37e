"""Clock expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_hours(c: Column | str, hours: int) -> Column:
    """Add a whole number of hours to a timestamp, with no time-zone rules; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("HOUR", F.lit(hours), c)


def load_timestamp(now: dt.datetime | None = None, offset_hours: int = -3) -> Column:
    """The load instant stamped on every row: the run clock shifted by ``offset_hours``.

    ``now`` fixes the clock so a rerun writes the same rows; without a zone of its
    own it is in the session's. Without ``now`` the query's current timestamp is used.
    """
    clock = F.current_timestamp() if now is None else F.lit(now.isoformat(sep=" ")).cast("timestamp")
    return shift_hours(clock, offset_hours)
