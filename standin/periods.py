"""Reporting calendar utilities. A period is a calendar month, represented by its first day."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

PeriodLike = date | str
Span = tuple[date, date]

# A specific calendar day. All other dates in this library represent whole months.
Day = date

MONTHS_PER_STEP = {"M": 1, "Q": 3}


def as_period(value: PeriodLike) -> date:
    """Convert a date, or a string such as ``2017-06`` or ``2017-06-01``, to a period."""
    if isinstance(value, str):
        value = date.fromisoformat(value if value.count("-") == 2 else f"{value}-01")
    return date(value.year, value.month, 1)


def normalize_periods(values: Iterable[PeriodLike]) -> tuple[date, ...]:
    """Return the distinct periods in ascending order."""
    return tuple(sorted({as_period(value) for value in values}))


def months_from(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


def shift_period(period: date, months: int) -> date:
    """Shift ``period`` forward by ``months``, or backward if negative."""
    year, month = divmod(period.year * 12 + period.month - 1 + months, 12)
    return date(year, month + 1, 1)


def period_range(start: PeriodLike, end: PeriodLike, step: int = 1) -> tuple[date, ...]:
    """Return every ``step``-th month from ``start`` to ``end``, inclusive."""
    start, end = as_period(start), as_period(end)
    return tuple(
        shift_period(start, offset)
        for offset in range(0, months_from(start, end) + 1, step)
    )


def period_label(period: date) -> str:
    """Format a period for logs and directory names, e.g. ``2017M6``."""
    return f"{period.year}M{period.month}"


@dataclass(frozen=True)
class Lookback:
    """A lookback window relative to an anchor period.

    Periodicity ``M`` steps by one month and ``Q`` by three. ``Q`` samples every third month;
    it does not aggregate by quarter.
    """

    periodicity: str = "Q"
    steps: int = 3

    def __post_init__(self) -> None:
        if self.periodicity not in MONTHS_PER_STEP:
            raise ValueError(
                f"periodicity must be 'M' or 'Q', not {self.periodicity!r}"
            )
        if self.steps < 1:
            raise ValueError(f"a lookback needs at least one step, not {self.steps}")

    @property
    def stride(self) -> int:
        """Number of months per step."""
        return MONTHS_PER_STEP[self.periodicity]

    @property
    def months(self) -> int:
        """Number of months between the start of the window and the anchor."""
        return self.stride * self.steps

    @property
    def offsets(self) -> range:
        """Offset of each step in months before the anchor, starting with 0 for the anchor itself."""
        return range(0, self.months + 1, self.stride)

    @property
    def lags(self) -> list[str]:
        """Lag column names, most recent first."""
        return [f"lag{step}" for step in range(1, self.steps + 1)]

    def before(self, anchor: date) -> tuple[date, ...]:
        """Return the lag periods before ``anchor`` in ascending order."""
        return tuple(
            shift_period(anchor, -offset) for offset in reversed(self.offsets[1:])
        )

    def months_read(self, anchors: Iterable[date]) -> set[date]:
        """Return all months in the anchors' lookback windows, excluding gaps between windows."""
        return {
            month for anchor in anchors for month in period_range(*self.span([anchor]))
        }

    def span(self, anchors: Iterable[date]) -> Span:
        """Return the first and last month across the anchors' windows, or an empty span if there are no anchors."""
        anchors = sorted(anchors)
        if not anchors:
            return date.max, date.min
        return (
            shift_period(
                anchors[0], -min(self.months, months_from(date.min, anchors[0]))
            ),
            anchors[-1],
        )
