"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

TIME_GRAINS = ("day", "week", "month", "quarter", "year")

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = f"[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9]([.][0-9]+)?"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN


def period_start(time: str, grain: str) -> Column:
    """Truncate a date or timestamp to the first day of its period. Weeks start on Monday."""
    if grain not in TIME_GRAINS:
        raise ValueError(
            f"Unknown time grain {grain!r}; choose from {', '.join(TIME_GRAINS)}"
        )
    return expr(
        f"date({time})" if grain == "day" else f"trunc(date({time}), '{grain}')"
    )


def parse_utc_date(text: str) -> Column:
    """Parse ``MM/dd/yyyy``, or an ISO date with optional time and offset, into a UTC date.

    Returns null for other formats and invalid dates.
    """
    local_date = f"try_cast(left({text}, 10) AS date)"
    minute_of_day = f"int(substr({text}, 12, 2)) * 60 + int(substr({text}, 15, 2))"
    offset_minutes = f"int(substr({text}, -5, 2)) * 60 + int(right({text}, 2))"
    offset_sign = f"if(substr({text}, -6, 1) = '+', 1, -1)"
    return expr(rf"""CASE
            WHEN {text} RLIKE r'\A{_ISO_DATE_PATTERN}({_TIME_PATTERN}Z?)?\z' THEN {local_date}
            WHEN {text} RLIKE r'\A{_ISO_DATE_PATTERN}{_TIME_PATTERN}[+-]{_HOUR_MINUTE_PATTERN}\z'
                THEN date_add({local_date}, int(floor(({minute_of_day} - {offset_sign} * ({offset_minutes})) / 1440)))
            WHEN {text} RLIKE r'\A{_US_DATE_PATTERN}\z' THEN try_cast(
                concat_ws('-', right({text}, 4), left({text}, 2), substr({text}, 4, 2)) AS date)
        END""")


def whole_days_until(end_date: str, start_time: str) -> Column:
    """Return the number of days from ``start_time`` to the start of ``end_date``, rounded down."""
    is_past_midnight = f"{start_time} > CAST(date({start_time}) AS timestamp_ntz)"
    return expr(f"datediff({end_date}, date({start_time})) - int({is_past_midnight})")
