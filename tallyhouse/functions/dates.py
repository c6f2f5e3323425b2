"""Date arithmetic that does not depend on the session time zone."""

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    epoch_days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def utc_midnight(date: str) -> str:
    """Return the timestamp literal for midnight UTC at the start of a ``yyyy-mm-dd`` date."""
    return f"TIMESTAMP '{date} 00:00:00Z'"


def fixed_day_interval(days: int) -> str:
    """Return an interval of 24-hour days, unaffected by daylight saving transitions."""
    return f"make_interval(0, 0, 0, 0, {24 * days})"
