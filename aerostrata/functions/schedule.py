"""Parse the date and time strings of a flight record. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Month/day/year with optional zero padding, followed by a space or the end of the string.
_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}(?: |\z)"
# HHMM with optional leading zeros.
_HHMM_PATTERN = r"^[0-9]{1,4}\z"
# A 24-hour time with optional seconds.
_TIME_OF_DAY_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def leading_date(text: str) -> Column:
    """Parse the date at the start of a string column, ignoring everything after the first space."""
    year = f"right(substring_index({text}, ' ', 1), 4)"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    return expr(
        f"IF({text} RLIKE r'{_DATE_PATTERN}', try_cast(concat({year}, '-', {month_and_day}) AS DATE), NULL)"
    )


def clock_minutes(text: str) -> Column:
    """Parse an ``HHMM`` time into minutes since midnight. ``930`` is 09:30 and ``2400`` is the next midnight."""
    hhmm = f"try_cast({text} AS INT)"
    is_valid = (
        f"{text} RLIKE r'{_HHMM_PATTERN}' AND {hhmm} <= 2400 AND {hhmm} % 100 < 60"
    )
    return expr(
        f"IF({is_valid}, CAST({hhmm} DIV 100 AS INT) * 60 + {hhmm} % 100, NULL)"
    )


def trailing_seconds(text: str) -> Column:
    """Parse the 24-hour time after the date into seconds since midnight, or 0 if it is missing or invalid."""
    time = f"split_part({text}, ' ', 2)"
    hours, minutes, seconds = (
        f"coalesce(try_cast(split_part({time}, ':', {n}) AS INT), 0)" for n in (1, 2, 3)
    )
    return expr(
        f"IF({time} RLIKE r'{_TIME_OF_DAY_PATTERN}', {hours} * 3600 + {minutes} * 60 + {seconds}, 0)"
    )
