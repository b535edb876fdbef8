"""UTC dates, time slots and sliding windows, computed from epoch time to be independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SLOT_MS = 5 * MINUTE_MS
# The last millisecond of the year 9999.
MAX_TIMESTAMP_MS = 253_402_300_799_999


@dataclass(frozen=True)
class Windows:
    """Specification of sliding windows with an inclusive start and an exclusive end.

    A window starts every ``slide_seconds``, offset from the epoch by ``offset_seconds``.
    """

    length_seconds: int = 600
    slide_seconds: int = 300
    offset_seconds: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if not 0 <= self.offset_seconds < self.slide_seconds:
            raise ValueError(
                "the offset must be at least zero and shorter than the slide"
            )

    @property
    def length_ms(self) -> int:
        return self.length_seconds * SECOND_MS

    @property
    def slide_ms(self) -> int:
        return self.slide_seconds * SECOND_MS

    @property
    def offset_ms(self) -> int:
        return self.offset_seconds * SECOND_MS


TEN_MINUTE_WINDOWS = Windows()


def sliding_window(
    time_col: Column | str, windows: Windows = TEN_MINUTE_WINDOWS
) -> Column:
    """Return a ``window`` struct column, producing one row for each window that contains ``time_col``."""
    durations = (windows.length_seconds, windows.slide_seconds, windows.offset_seconds)
    return F.window(time_col, *(f"{seconds} seconds" for seconds in durations))


def output_id(window_col: str = "window") -> Column:
    """Return a deterministic ID for a window's output: the window end in epoch milliseconds."""
    return F.unix_millis(f"{window_col}.end").alias("window_end_ms")


def first_window_end_ms(
    time_col: Column | str, windows: Windows = TEN_MINUTE_WINDOWS
) -> Column:
    """Return the end of the earliest window that contains ``time_col``."""
    return (
        floor_ms(
            F.unix_millis(time_col),
            windows.slide_ms,
            windows.offset_ms + windows.length_ms,
        )
        + windows.slide_ms
    )


def last_window_end_ms(
    time_col: Column | str, windows: Windows = TEN_MINUTE_WINDOWS
) -> Column:
    """Return the end of the latest window that contains ``time_col``."""
    return (
        floor_ms(F.unix_millis(time_col), windows.slide_ms, windows.offset_ms)
        + windows.length_ms
    )


def floor_ms(epoch_ms: Column, step_ms: int, offset_ms: int = 0) -> Column:
    """Round ``epoch_ms`` down to a ``step_ms`` boundary, with boundaries aligned to ``offset_ms``."""
    return epoch_ms - F.pmod(epoch_ms - offset_ms, F.lit(step_ms))


def period_start_ms(time_col: Column | str, period_ms: int) -> Column:
    return floor_ms(F.unix_millis(time_col), period_ms)


def slot_end_ms(time_col: Column | str = "ts") -> Column:
    """Return the end of the slot (five-minute tumbling window) that contains ``time_col``."""
    return (period_start_ms(time_col, SLOT_MS) + SLOT_MS).alias("slot_end_ms")


def date_from_ms(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def utc_date(time_col: Column | str) -> Column:
    return date_from_ms(F.unix_millis(time_col))


def utc_hour(time_col: Column | str) -> Column:
    return (F.pmod(F.unix_millis(time_col), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def window_date(windows: Windows = TEN_MINUTE_WINDOWS) -> Column:
    """Return the UTC start date of the window ending at ``window_end_ms``."""
    return date_from_ms(F.col("window_end_ms") - windows.length_ms)


def slot_date() -> Column:
    """Return the UTC start date of the slot ending at ``slot_end_ms``."""
    return date_from_ms(F.col("slot_end_ms") - SLOT_MS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
