"""File months, the unit of loading and recomputation. A month is represented by its first day."""

import re
from datetime import date

TRIP_FILE_PREFIX = "yellow_tripdata_"
MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"


class InvalidMonthError(ValueError):
    """Raised when a string is not a valid YYYY-MM month."""


def as_month(month: str | date) -> date:
    """Normalise a `YYYY-MM` string or a date to the first day of its month."""
    if isinstance(month, date):
        return date(month.year, month.month, 1)
    if not re.fullmatch(MONTH_PATTERN, month):
        raise InvalidMonthError(f"expected a month as YYYY-MM, got {month!r}")
    try:
        return date.fromisoformat(f"{month}-01")
    except ValueError as error:
        raise InvalidMonthError(f"{month!r} is not a calendar month") from error


def month_range(first: str | date, last: str | date) -> list[date]:
    """Return the months from `first` to `last` inclusive; empty if `last` is before `first`."""
    start, end = (
        month.year * 12 + month.month - 1 for month in (as_month(first), as_month(last))
    )
    return [date(index // 12, index % 12 + 1, 1) for index in range(start, end + 1)]


def format_month(month: str | date) -> str:
    """Format the month as `YYYY-MM`."""
    return as_month(month).isoformat()[:7]


def trip_file_name(month: str | date) -> str:
    """Return the name of the month's main trip file."""
    return f"{TRIP_FILE_PREFIX}{format_month(month)}.parquet"
