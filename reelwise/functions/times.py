"""Date and time arithmetic in UTC, independent of the session time zone."""

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def add_hours(timestamp: str, hours: int) -> str:
    """Add an exact number of hours to a timestamp, regardless of daylight saving time transitions."""
    return f"timestamp_micros(unix_micros({timestamp}) + {hours * _MICROS_PER_HOUR})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of the given date in UTC."""
    return f"timestamp_micros(unix_date({date}) * {_MICROS_PER_DAY})"


def reporting_period_conditions(timestamp: str, now: str) -> dict[str, str]:
    """Map each reporting period to a predicate that checks whether the timestamp is in it. Weeks start on Monday."""
    today = utc_date(now)
    start_dates = {
        "today": today,
        "week": f"trunc({today}, 'week')",
        "month": f"trunc({today}, 'month')",
    }
    conditions = {
        name: f"({timestamp} >= {utc_midnight(day)} AND {timestamp} <= {now})"
        for name, day in start_dates.items()
    }
    return {**conditions, "all": "true"}
