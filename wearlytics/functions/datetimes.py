"""Date and time parsing for tracker exports.

Exports mix several text forms for the same instant. Each parser accepts a
fixed set of forms, checks that the fields name a real calendar day and time,
and yields NULL otherwise. Everything is a built-in Spark expression, and
nothing depends on the session time zone: values are wall-clock times
(``timestamp_ntz``), so 02:00 on a daylight-saving day stays 02:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of date and time text: space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"

# Accepted forms. Year has four digits; the other fields one or two.
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Time forms allow white space around them, so that hour text need not be stripped
# first; a 12-hour clock reads 1 to 12.
YMD_TIME = rf"^[{WHITESPACE}]*[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}[{WHITESPACE}]*$"
MDY_TIME = (
    rf"^[{WHITESPACE}]*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}) "
    rf"(0?[1-9]|1[0-2]):([0-9]{{1,2}}):([0-9]{{1,2}}) [AaPp][Mm][{WHITESPACE}]*$"
)

# Full English weekday names, Monday first (Spark's weekday() is 0 for Monday).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


# Rearrangements of M/d/y text into y-M-d order, for Spark's own parser.
MDY_DATE_TO_YMD = "$3-$1-$2"
MDY_TIME_TO_YMD = "$3-$1-$2 $4:$5:$6"
_MDY_DATE_GROUPS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_date_text(c: Column | str) -> Column:
    """Date from 'y-M-d' or 'M/d/y' text; NULL for any other text or a day that does not exist.

    The form is checked with a regular expression; the fields are then read by
    Spark's date cast, which rejects days that do not exist.
    """
    t = strip_text(c)
    mdy = F.regexp_replace(t, _MDY_DATE_GROUPS, MDY_DATE_TO_YMD)
    return (
        F.when(t.rlike(YMD_DATE), t.try_cast("date"))
        .when(t.rlike(MDY_DATE), mdy.try_cast("date"))
        .cast("date")
    )


def date_text_form(c: Column | str, parsed: Column | str) -> Column:
    """'ymd', 'mdy', 'invalid' or 'missing' for date text and its parsed value."""
    raw, value = _col(c), _col(parsed)
    t = strip_text(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(value.isNull(), F.lit("invalid"))
        .when(t.rlike(YMD_DATE), F.lit("ymd"))
        .otherwise(F.lit("mdy"))
    )


def parse_hour_text(c: Column | str) -> Column:
    """Wall-clock timestamp from 'y-M-d H:m:s' (24-hour) or 'M/d/y h:m:s AM|PM' text.

    Any other text, a field out of range, blank or NULL gives NULL. The form is
    checked with a regular expression and the fields are read by Spark's
    zone-free cast to ``timestamp_ntz``, which skips surrounding white space as
    the expressions do. A 12-hour clock reading is read as that hour and then
    shifted: 12 AM is midnight, 1 PM is 13:00.
    """
    t = _col(c)
    clock = F.regexp_replace(t, MDY_TIME, MDY_TIME_TO_YMD).try_cast("timestamp_ntz")
    twelve, pm = t.contains(" 12:"), F.upper(t).contains("PM")
    shift = F.when(pm & ~twelve, 12).when(twelve & ~pm, -12).otherwise(0)
    return (
        F.when(t.rlike(YMD_TIME), t.try_cast("timestamp_ntz"))
        .when(t.rlike(MDY_TIME), clock + F.make_dt_interval(hours=shift))
        .cast("timestamp_ntz")
    )


def hour_text_form(c: Column | str, parsed: Column | str) -> Column:
    """'ymd', 'mdy', 'invalid' or 'missing' for hour text and its parsed value."""
    raw, value = _col(c), _col(parsed)
    t = strip_text(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(value.isNull(), F.lit("invalid"))
        .when(t.rlike(YMD_TIME), F.lit("ymd"))
        .otherwise(F.lit("mdy"))
    )


def weekday_index(c: Column | str) -> Column:
    """Day of the week, Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(c))


def weekday_name(c: Column | str, missing: str | None = None) -> Column:
    """Full English weekday name of a date or wall-clock timestamp.

    Computed from the weekday index rather than from a formatted string, so
    no session time zone is involved. NULL input gives ``missing``.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    d = F.to_date(_col(c))
    # Guarded: looking up a NULL index does not reliably give NULL.
    name = F.when(d.isNotNull(), F.element_at(names, weekday_index(d) + 1))
    return name if missing is None else F.coalesce(name, F.lit(missing))


def day_text(c: Column | str) -> Column:
    """'yyyy-MM-dd' text of a wall-clock timestamp."""
    return F.substring(_col(c).cast("string"), 1, 10)


def time_of_day_text(c: Column | str) -> Column:
    """'HH:mm:ss' text of a wall-clock timestamp."""
    return F.substring(_col(c).cast("string"), 12, 8)
