"""Split a log by time into on-time and late rows, or into consecutive incremental loads."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.clock import add_duration

# A detection that takes longer than this to arrive is late.
MAX_DELAY = timedelta(seconds=60)

_EPOCH = datetime.fromtimestamp(0, UTC)


class Period(NamedTuple):
    """The half-open time interval [``since``, ``until``). ``None`` leaves that end unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    def of(self, log: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
        """Filter ``log`` to the rows whose ``time_col`` falls within the period."""
        if self.since is not None:
            log = log.where(F.col(time_col) >= self.since)
        return log if self.until is None else log.where(F.col(time_col) < self.until)


def is_late(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a detection arrived more than ``max_delay`` after its event time."""
    return F.col("arrival_ts") > add_duration("ts", max_delay)


def split_into_periods(
    log: DataFrame, n: int, time_col: str = "arrival_ts"
) -> list[Period]:
    """Split the full time range into at most ``n`` periods containing roughly equal numbers of ``log`` rows."""
    quantiles = [i / n for i in range(n)]
    starts_us = (
        log.agg(
            F.percentile_approx(F.unix_micros(time_col), quantiles, accuracy=10 * n)
        ).first()[0]
        or []
    )
    boundaries = [
        _EPOCH + timedelta(microseconds=start_us)
        for start_us in sorted(set(starts_us[1:]))
    ]
    return [Period(*bounds) for bounds in pairwise([None, *boundaries, None])]
