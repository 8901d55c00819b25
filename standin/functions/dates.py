"""Column expressions for period parsing and arithmetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from standin.periods import Span


def is_valid_period(year: Column, month: Column) -> Column:
    return year.between(1, 9999) & month.between(1, 12)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return F.when(
        is_valid_period(year, month),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )


def parse_period(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by ``00:00:00``, into its period. Return null if invalid."""
    parsed_date = F.regexp_extract(
        text, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})( 00:00:00)?\z", 1
    ).try_cast("date")
    return F.when(F.year(parsed_date) >= 1, F.trunc(parsed_date, "month"))


def month_diff(end: Column | str, start: Column | str) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def period_label(period: Column | str) -> Column:
    """Format a period as a report label, such as ``2017M6``."""
    return F.concat_ws("M", F.year(period), F.month(period))


def parse_file_period(file_name: Column, prefix: str) -> Column:
    """Parse the period from a file name of the exact form ``<prefix>2017_M06.txt``. Return null for other names."""
    matches_pattern = file_name.rlike(
        rf"\A{re.escape(prefix)}(?!0000)[0-9]{{4}}_M(0[1-9]|1[0-2])\.txt\z"
    )
    year = F.substring(file_name, -len("2017_M06.txt"), 4)
    month = F.substring(file_name, -len("06.txt"), 2)
    return F.when(
        matches_pattern,
        F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1)),
    )


def period_literal(period: date) -> Column:
    """Return a period as a date literal. Unlike ``lit``, this supports years before 1000."""
    return F.expr(_to_sql_date_literal(period))


def period_array(periods: Iterable[date]) -> Column:
    """Return ``periods`` as an array of date literals."""
    literals = ", ".join(map(_to_sql_date_literal, periods))
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def is_in_periods(column: str, periods: Iterable[date]) -> Column:
    """Check whether a date column is in ``periods``, using a predicate that allows partition pruning."""
    literals = ", ".join(map(_to_sql_date_literal, periods))
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def is_in_span(column: str, span: Span) -> Column:
    """Check whether a date column is within ``span``, inclusive of both bounds."""
    start, end = span
    return F.expr(
        f"{column} >= {_to_sql_date_literal(start)} AND {column} <= {_to_sql_date_literal(end)}"
    )


def offset_periods(column: str, offsets: Iterable[int]) -> Column:
    """Return an array of periods, adding each month offset in ``offsets`` to a date column."""
    return F.array(*(F.add_months(column, months) for months in offsets))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC on ``day``, regardless of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def first_open_period(timestamp: Column, closing_day: int) -> Column:
    """Return the earliest period open at ``timestamp``. Each closes at 00:00 UTC on ``closing_day`` of the next month."""
    if not 1 <= closing_day <= 28:
        raise ValueError(
            f"the closing day must be one that every month has, not {closing_day}"
        )
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
    return F.trunc(F.date_sub(utc_date, closing_day - 1), "month")


def _to_sql_date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"
