"""Column expressions that read the feeds' date and clock texts.

Every layout is checked by one anchored regular expression that also bounds
the field ranges, and the text is then read with Spark's own datetime
formatter (``try_to_date``, ``to_timestamp_ntz``). Dates never depend on the
session time zone: pickups are ``timestamp_ntz`` values, so a wall-clock time
inside a daylight-saving gap is kept as written. Impossible days (2/30) give
null instead of rolling over, and so does a line break after the text. All functions return native ``Column``
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trimmed

# Date layouts: (anchored check, formatter pattern).
MDY = (r"^\d{1,2}/\d{1,2}/\d{4}\z", "M/d/yyyy")        # month and day with one or two digits
MDY_PADDED = (r"^\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy")   # month and day with exactly two digits
ISO_DATE = (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd")

# 24-hour clocks with seconds: hour 0-23 with one or two digits, or exactly two.
CLOCK24 = (r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z", "H:mm:ss")
CLOCK24_PADDED = (r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z", "HH:mm:ss")

# 12-hour clocks: hour 1-12 with one or two digits, one space, an upper-case marker.
_H12 = r"(0?[1-9]|1[0-2]):[0-5][0-9]"
CLOCK12_ANY = r"^" + _H12 + r"(:[0-5][0-9])? (AM|PM)\z"   # seconds optional
CLOCK12_HMS = r"^" + _H12 + r":[0-5][0-9] (AM|PM)\z"      # seconds required
CLOCK12_HM = r"^" + _H12 + r" (AM|PM)\z"                  # no seconds


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_part(col: Column | str) -> Column:
    """Text before the first space, or the whole text when there is none."""
    return F.substring_index(_c(col), " ", 1)


def time_part(col: Column | str) -> Column:
    """Text after the first space; null when the text has no space."""
    return F.get(F.split(_c(col), " ", 2), 1)


def parse_date(col: Column | str, layout: tuple[str, str] = MDY) -> Column:
    """Read date text in one of the layouts above; null when it does not fit."""
    c = _c(col)
    check, pattern = layout
    return F.when(c.rlike(check), F.try_to_date(c, pattern))


def parse_timestamp(date_text: Column, time_text: Column, date_layout: tuple[str, str],
                    clock: tuple[str, str]) -> Column:
    """Timestamp without time zone from separate date and 24-hour clock texts."""
    d = parse_date(date_text, date_layout)
    joined = F.concat(date_text, F.lit(" "), time_text)
    pattern = F.lit(f"{date_layout[1]} {clock[1]}")
    return F.when(d.isNotNull() & F.coalesce(time_text.rlike(clock[0]), F.lit(False)),
                  F.to_timestamp_ntz(joined, pattern))


def _two_digits(hour: Column) -> Column:
    return F.lpad(hour.cast("string"), 2, "0")


def clock24_hhmm(col: Column | str, clock: tuple[str, str] = CLOCK24) -> Column:
    """A valid 24-hour clock text as zero-padded HH:mm, seconds dropped; else null.

    The pattern check fixes the layout, so the result is assembled from the
    text's own parts without a datetime formatter.
    """
    c = _c(col)
    parts = F.split(c, ":")
    return F.when(c.rlike(clock[0]), F.concat(
        F.lpad(F.get(parts, 0), 2, "0"), F.lit(":"), F.get(parts, 1)))


def clock12_hhmm(col: Column | str, check: str = CLOCK12_ANY, trim: bool = True) -> Column:
    """A 12-hour clock text with an AM/PM marker as 24-hour HH:mm.

    12 AM gives 00, 12 PM stays 12, other PM hours add 12; seconds are
    dropped, not rounded. Text that does not fit ``check`` gives null.
    """
    c = trimmed(col) if trim else _c(col)
    clock = F.substring_index(c, " ", 1)
    parts = F.split(clock, ":")
    h12 = F.get(parts, 0).cast("int")
    hour = h12 % 12 + F.when(F.substring_index(c, " ", -1) == "PM", 12).otherwise(0)
    return F.when(c.rlike(check), F.concat(_two_digits(hour), F.lit(":"), F.get(parts, 1)))


def coord_pickup(col: Column | str) -> dict[str, Column]:
    """Parse the coordinate feed's ``M/d/yyyy H:mm:ss`` text.

    ``date`` is null when the date part does not parse; ``ts`` is null
    without a valid time part; ``has_time`` tells whether a time part exists.
    """
    c = _c(col)
    d_text, t_text = date_part(c), time_part(c)
    return {"date": parse_date(d_text, MDY),
            "ts": parse_timestamp(d_text, t_text, MDY, CLOCK24),
            "time_text": t_text,
            "has_time": t_text.isNotNull()}


def zone_pickup(col: Column | str) -> dict[str, Column]:
    """Parse the zone feed's ``yyyy-MM-dd HH:mm:ss`` text."""
    c = _c(col)
    d_text, t_text = date_part(c), time_part(c)
    return {"date": parse_date(d_text, ISO_DATE),
            "ts": parse_timestamp(d_text, t_text, ISO_DATE, CLOCK24_PADDED),
            "time_text": t_text}


def timestamp_from(date: Column, hhmm_text: Column) -> Column:
    """A timestamp without time zone from a date and a valid ``HH:mm`` text."""
    ok = date.isNotNull() & hhmm_text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z")
    return F.when(ok, F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.substring(hhmm_text, 1, 2).cast("int"), F.substring(hhmm_text, 4, 2).cast("int"),
        F.lit(0)))


def weekday_name(date: Column) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    return F.date_format(date, "EEEE")


def unpadded_mdy(col: Column | str, layout: tuple[str, str] = MDY_PADDED) -> Column:
    """Rewrite a date text as M/d/yyyy without leading zeros on month and day.

    The year keeps every digit it was written with; text that is not a real
    date in the layout gives null.
    """
    c = _c(col)
    d = parse_date(c, layout)
    return F.when(d.isNotNull(), F.concat_ws(
        "/", F.month(d).cast("string"), F.dayofmonth(d).cast("string"),
        F.regexp_extract(c, r"(\d{4})", 1)))
