"""Event time text to timestamps without zone, and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.labels import strip_blanks

# Month abbreviations used by the archive's day-month-year style, in order.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# dd-MON-yy HH:MM:SS and dd-MON-yyyy HH:MM:SS
_DAY_MON_YEAR = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
# yyyy-mm-dd HH:MM:SS
_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"
# m/d/yyyy H:MM (month first)
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"

# Two-digit years from this value upward belong to the 1900s, below to the 2000s.
TWO_DIGIT_PIVOT = 69


def _clock_ok(hour: Column, minute: Column, second: Column) -> Column:
    return hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)


def _build(year, month, day, hour, minute, second) -> Column:
    ok = _clock_ok(hour, minute, second) & month.between(1, 12) & day.between(1, 31)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(ok, stamp)


def parse_event_time(col: Column) -> Column:
    """Timestamp (no zone) of event time text in the archive's mixed styles.

    Accepts ``dd-MON-yy HH:MM:SS``, ``dd-MON-yyyy HH:MM:SS``,
    ``yyyy-mm-dd HH:MM:SS`` and ``m/d/yyyy H:MM``; month names in any case;
    two-digit years 69-99 are 1969-1999, 00-68 are 2000-2068. Other styles and
    impossible dates or clock times give null.
    """
    return time_of(time_parts(col))


def time_parts(col: Column) -> Column:
    """The style of a time text (null if it has none of the accepted ones) and the parts between its separators."""
    text = strip_blanks(col)
    style = F.when(text.rlike(_DAY_MON_YEAR), "dmy").when(text.rlike(_ISO), "iso").when(text.rlike(_US), "us")
    return F.struct(style.alias("style"), F.split(text, r"\W").alias("part"))


def time_of(parts: Column) -> Column:
    """``parse_event_time`` of a column that holds ``time_parts``, so that a text is taken apart once for each row."""
    part = [F.get(parts["part"], F.lit(i)) for i in range(6)]
    number = [p.try_cast("int") for p in part]
    dmy, iso, us = (parts["style"] == style for style in ("dmy", "iso", "us"))
    year_dmy = F.when(F.length(part[2]) == 2,
                      F.when(number[2] >= TWO_DIGIT_PIVOT, number[2] + 1900).otherwise(number[2] + 2000)).otherwise(number[2])
    month_names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month_dmy = F.array_position(month_names, F.upper(part[1])).cast("int")
    return _build(F.when(dmy, year_dmy).when(iso, number[0]).when(us, number[2]),
                  F.when(dmy, month_dmy).when(iso, number[1]).when(us, number[0]),
                  F.when(dmy, number[0]).when(iso, number[2]).when(us, number[1]),
                  number[3], number[4], F.when(us, 0).otherwise(number[5]))


# Longest duration kept, in minutes (ten days).
MAX_DURATION_MIN = 14400.0


def duration_minutes(begin: Column, end: Column) -> Column:
    """(end - begin) in minutes clipped to [0, 14400]; null if either is null."""
    minutes = F.timestamp_diff("SECOND", begin, end).cast("double") / 60.0
    return F.when(begin.isNotNull() & end.isNotNull(),
                  F.least(F.greatest(minutes, F.lit(0.0)), F.lit(MAX_DURATION_MIN)))


def season_of(month: Column) -> Column:
    """Meteorological season; every other case, null included, is Fall."""
    return (F.when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def calendar_columns(begin: Column) -> dict[str, Column]:
    """YEAR, MONTH, HOUR, DAY_OF_WEEK (Monday 0), DECADE and SEASON of a time."""
    year = F.year(begin)
    return {
        "YEAR": year.cast("int"),
        "MONTH": F.month(begin).cast("int"),
        "HOUR": F.hour(begin).cast("int"),
        "DAY_OF_WEEK": F.weekday(begin).cast("int"),
        "DECADE": (F.floor(year / 10) * 10).cast("int"),
        "SEASON": season_of(F.month(begin)),
    }
