"""The default reporting period."""

from datetime import UTC, date, datetime, time, timedelta

FIRST_DAY = date(2025, 1, 6)
TODAY = date(2025, 3, 31)
LAST_DAY = TODAY - timedelta(days=1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


NOW = start_of_day(TODAY)
