"""Parse chart time ranges such as 1h or 30d into a duration and a bucket width."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    DatetimeLike,
    epoch_micros,
)
from tallyfleet.functions.maps import literal_map

UNIT_SECONDS = {"s": 1, "m": MINUTE, "h": HOUR, "d": DAY, "w": 7 * DAY}

# Keyed by the range string rather than its duration, so 24h falls back to the default while 1d does not.
BUCKET_SECONDS = {
    "1h": MINUTE,
    "1d": MINUTE,
    "7d": 5 * MINUTE,
    "30d": 10 * MINUTE,
    "90d": 30 * MINUTE,
}
DEFAULT_BUCKET_SECONDS = 5 * MINUTE

_RANGE_PATTERN = "([0-9]{1,4})([smhdw])"


@dataclass(frozen=True)
class TimeRange:
    """A chart's lookback window and bucket width."""

    seconds: int
    bucket_seconds: int

    @classmethod
    def parse(cls, text: str) -> "TimeRange":
        """Parse a range string. Raise ValueError if it is empty or malformed."""
        match = re.fullmatch(_RANGE_PATTERN, text or "")
        if not match:
            raise ValueError(
                f"a range is one to four digits followed by s, m, h, d or w, not {text!r}"
            )
        return cls(
            int(match[1]) * UNIT_SECONDS[match[2]],
            BUCKET_SECONDS.get(text, DEFAULT_BUCKET_SECONDS),
        )

    def bucket_starts(self, now: DatetimeLike) -> range:
        """Return the start, in epoch microseconds, of every bucket from the range's start through `now`, inclusive."""
        end = epoch_micros(now)
        step = self.bucket_seconds * MICROS_PER_SECOND
        return range(
            (end - self.seconds * MICROS_PER_SECOND) // step * step, end + 1, step
        )


def range_seconds(range_col: Column) -> Column:
    """Return the duration in seconds of a range string, or null if it is malformed."""
    anchored_pattern = rf"\A{_RANGE_PATTERN}\z"
    amount = F.regexp_extract(range_col, anchored_pattern, 1).try_cast("bigint")
    return amount * _lookup(
        UNIT_SECONDS, F.regexp_extract(range_col, anchored_pattern, 2)
    )


def bucket_seconds(range_col: Column) -> Column:
    """Return the bucket width in seconds for a range string."""
    return F.coalesce(_lookup(BUCKET_SECONDS, range_col), F.lit(DEFAULT_BUCKET_SECONDS))


def _lookup(mapping: Mapping[str, int], key: Column) -> Column:
    return F.try_element_at(literal_map(mapping), key)
