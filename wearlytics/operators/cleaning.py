"""Cleaning and data-quality operators for the three raw tracker exports.

Only sleep is deduplicated, on all five raw columns with NULLs equal, and
before its timestamp is cut to a date. Activity dates and hour text are parsed
from the few forms exports use; text that fits none of them becomes NULL and
the row is kept (or, for hours, can be quarantined or made to fail the job).

Each operator has a DuckDB statement beside it (``*_SQL``) that states the
same result over the raw tables; the tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearlytics.functions.datetimes import (
    date_text_form,
    hour_text_form,
    parse_date_text,
    parse_hour_text,
    strip_text,
)
from wearlytics.operators.relational import _require, expand_rows, filter_in
from wearlytics.schemas import SLEEP_KEY

# ---------------------------------------------------------------- SQL pieces
# DuckDB expressions equal to the Spark parsers, used by the check statements below.
_SQL_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _sql_parts(t: str) -> list[str]:
    p = f"string_split_regex({t}, '[^0-9]+')"
    return [f"TRY_CAST({p}[{i}] AS INTEGER)" for i in range(1, 7)]


def _sql_date(c: str) -> str:
    t = f"trim({c}, {_SQL_WS})"
    p = _sql_parts(t)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {p[0]}, {p[1]}, {p[2]}) AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {p[2]}, {p[0]}, {p[1]}) AS DATE) END"
    )


def _sql_hour(c: str) -> str:
    t = f"trim({c}, {_SQL_WS})"
    p = _sql_parts(t)
    pm = f"(CASE WHEN upper(right({t}, 2)) = 'PM' THEN 12 ELSE 0 END)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"AND {p[3]} <= 23 AND {p[4]} <= 59 AND {p[5]} <= 59 "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {p[0]}, {p[1]}, {p[2]}, {p[3]}, {p[4]}, {p[5]}) AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} [AaPp][Mm]') "
        f"AND {p[3]} BETWEEN 1 AND 12 AND {p[4]} <= 59 AND {p[5]} <= 59 "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {p[2]}, {p[0]}, {p[1]}, {p[3]} % 12 + {pm}, {p[4]}, {p[5]}) AS TIMESTAMP) END"
    )


SQL_ACTIVITY_DATE = _sql_date("ActivityDate")
SQL_HOUR = _sql_hour("ActivityHour")

# Clean tables as common table expressions over the raw exports.
CLEAN_ACTIVITY_CTE = f"""daily_activity AS (
  SELECT Id, {SQL_ACTIVITY_DATE} AS Date, TotalSteps, TotalDistance, TrackerDistance,
         LoggedActivitiesDistance, VeryActiveDistance, ModeratelyActiveDistance,
         LightActiveDistance, SedentaryActiveDistance, VeryActiveMinutes,
         FairlyActiveMinutes, LightlyActiveMinutes, SedentaryMinutes, Calories
  FROM dailyactivity_merged)"""

CLEAN_HOURLY_CTE = f"""hourly_steps AS (
  SELECT Id, {SQL_HOUR} AS Date_time, StepTotal FROM hourlysteps_merged)"""

CLEAN_SLEEP_CTE = """dailysleep_records AS (
  SELECT Id, CAST(SleepDay AS DATE) AS Date, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed
  FROM (SELECT DISTINCT Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed
        FROM sleepday_merged))"""

CLEAN_DAILY_ACTIVITY_SQL = f"WITH {CLEAN_ACTIVITY_CTE} SELECT * FROM daily_activity"
CLEAN_HOURLY_STEPS_SQL = f"WITH {CLEAN_HOURLY_CTE} SELECT * FROM hourly_steps"
CLEAN_SLEEP_RECORDS_SQL = f"WITH {CLEAN_SLEEP_CTE} SELECT * FROM dailysleep_records"

# ---------------------------------------------------------------- cleaning


def clean_daily_activity(raw: DataFrame) -> DataFrame:
    """Typed daily activity: ActivityDate text becomes a real ``Date`` in place.

    One row per input row; repeats stay and unreadable dates become NULL.
    Every other column, extra ones included, passes through unchanged.
    """
    actual = _require(raw, "ActivityDate")
    return raw.select(
        *[parse_date_text(c).alias("Date") if c == actual else F.col(f"`{c}`") for c in raw.columns]
    )


def clean_hourly_steps(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed hourly steps: ActivityHour text becomes the wall-clock ``Date_time``.

    Unreadable text gives NULL and the row stays; with ``strict`` the job fails
    on the first non-null text that cannot be read instead.
    """
    actual = _require(raw, "ActivityHour")
    parsed = parse_hour_text(actual)
    if strict:
        bad = F.col(actual).isNotNull() & parsed.isNull()
        parsed = F.when(
            bad, F.raise_error(F.concat(F.lit("unreadable hour text: "), F.col(actual)))
        ).otherwise(parsed).cast("timestamp_ntz")
    return raw.select(
        *[parsed.alias("Date_time") if c == actual else F.col(f"`{c}`") for c in raw.columns]
    )


UNREAD = "unread_hour"


def clean_hourly_with_text(raw: DataFrame) -> DataFrame:
    """``clean_hourly_steps`` with one more column: the hour text where it could not be read, else NULL.

    One parse serves both the clean table and its quarantine.
    """
    actual = _require(raw, "ActivityHour")
    clean = clean_hourly_steps(raw.withColumn(UNREAD, F.col(actual)))
    return clean.withColumn(UNREAD, F.when(F.col("Date_time").isNull(), F.col(UNREAD)))


def quarantine_of(clean: DataFrame) -> DataFrame:
    """The raw rows whose hour text could not be read, from the rows of ``clean_hourly_with_text``."""
    unread = clean.where(F.col(UNREAD).isNotNull())
    return unread.select(
        *[F.col(UNREAD).alias("ActivityHour") if c == "Date_time" else F.col(f"`{c}`") for c in clean.columns if c != UNREAD]
    )


def hourly_quarantine(raw: DataFrame) -> DataFrame:
    """Raw hourly rows whose non-null ActivityHour text cannot be read."""
    actual = _require(raw, "ActivityHour")
    return raw.where(F.col(actual).isNotNull() & parse_hour_text(actual).isNull())


# Characters replaced when reducing text to its shape: every ASCII digit by 9
# and every ASCII letter by a; all other characters stay as they are.
_DIGITS = "0123456789"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def text_shape(c: Column | str) -> Column:
    """The text with digits written as 9 and letters as a, e.g. '3/4/2025 7 PM' -> '9/9/9999 9 aa'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, _DIGITS + _LETTERS, "9" * len(_DIGITS) + "a" * len(_LETTERS))


def hourly_quarantine_report(raw: DataFrame) -> DataFrame:
    """Unreadable hour text grouped by its shape: rows, users, distinct texts and one example.

    A shape shared by many users points at an export that writes times in a
    form the parser does not accept; a shape seen for one user a few times is
    more likely one-off junk. The whole text is shaped, whatever its length.
    """
    actual = _require(raw, "ActivityHour")
    bad = hourly_quarantine(raw)
    return bad.groupBy(text_shape(actual).alias("shape")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Id").alias("n_users"),
        F.count_distinct(actual).alias("n_texts"),
        F.min(actual).alias("example"),
    )


HOURLY_QUARANTINE_REPORT_SQL = f"""
SELECT translate(ActivityHour, '{_DIGITS}{_LETTERS}', '{"9" * len(_DIGITS)}{"a" * len(_LETTERS)}') AS shape,
  COUNT(*)::BIGINT AS n_rows, COUNT(DISTINCT Id)::BIGINT AS n_users,
  COUNT(DISTINCT ActivityHour)::BIGINT AS n_texts, MIN(ActivityHour) AS example
FROM hourlysteps_merged
WHERE ActivityHour IS NOT NULL AND {SQL_HOUR} IS NULL
GROUP BY 1
"""


def deduplicate(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One copy of each row, comparing ``cols`` (all columns by default) with NULLs equal."""
    return df.dropDuplicates(list(cols) if cols is not None else None)


def clean_sleep_records(raw: DataFrame) -> DataFrame:
    """Deduplicated sleep with the night cut to a ``Date``.

    Exact copies over the five raw columns are removed first; rows that differ
    only in the time of day are both kept and may repeat after the cut.
    """
    five = raw.select(*[F.col(_require(raw, c)).alias(c) for c in SLEEP_KEY])
    return deduplicate(five).select(
        "Id",
        F.to_date("SleepDay").alias("Date"),
        "TotalSleepRecords",
        "TotalMinutesAsleep",
        "TotalTimeInBed",
    )


# ---------------------------------------------------------------- audits


def count_distinct_users(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact number of distinct non-null ``Id`` values per table."""
    parts = [
        df.agg(F.count_distinct("Id").alias("users")).select(
            F.lit(name).alias("table_name"), F.col("users").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_DISTINCT_USERS_SQL = """
SELECT 'dailyactivity_merged' AS table_name, COUNT(DISTINCT Id)::BIGINT AS users FROM dailyactivity_merged
UNION ALL SELECT 'hourlysteps_merged', COUNT(DISTINCT Id)::BIGINT FROM hourlysteps_merged
UNION ALL SELECT 'sleepday_merged', COUNT(DISTINCT Id)::BIGINT FROM sleepday_merged
"""


def find_duplicates(df: DataFrame, cols: Iterable[str] = SLEEP_KEY) -> DataFrame:
    """One row per value combination occurring more than once; the count is not output."""
    keys = list(cols)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(*keys)
    )


FIND_DUPLICATES_SQL = """
SELECT Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed
FROM sleepday_merged
GROUP BY ALL HAVING COUNT(*) > 1
"""


def number_duplicates(df: DataFrame, cols: Iterable[str] = SLEEP_KEY) -> DataFrame:
    """Each row with ``row_num`` 1..k among its k identical copies.

    Copies are counted first (a partial aggregate, so a group of copies of any
    size costs one row per task), then expanded back and numbered.
    """
    keys = list(cols)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__k"))
    return expand_rows(counted, "__k", index_col="row_num", start=1)


NUMBER_DUPLICATE_ROWS_SQL = """
SELECT Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed,
       CAST(row_number() OVER (PARTITION BY Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed) AS INTEGER) AS row_num
FROM sleepday_merged
"""


def surplus_duplicates(df: DataFrame, cols: Iterable[str] = SLEEP_KEY) -> DataFrame:
    """The k - 1 extra copies of each repeated row, numbered 2..k, which deduplication removes."""
    keys = list(cols)
    counted = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__k"))
        .where(F.col("__k") > 1)
        .withColumn("__k", F.col("__k") - 1)
    )
    return expand_rows(counted, "__k", index_col="row_num", start=2)


SURPLUS_DUPLICATES_SQL = f"""
SELECT * FROM ({NUMBER_DUPLICATE_ROWS_SQL}) WHERE row_num > 1
"""


def verify_no_duplicates(raw_sleep: DataFrame) -> DataFrame:
    """Re-check deduplicated sleep: rows, distinct groups and groups still repeated (0 when right)."""
    five = raw_sleep.select(*SLEEP_KEY)
    groups = deduplicate(five).groupBy(*SLEEP_KEY).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("__n") > 1).alias("repeated_groups"),
    )


VERIFY_NO_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed FROM sleepday_merged),
g AS (SELECT COUNT(*) AS n FROM d GROUP BY Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed)
SELECT COALESCE(SUM(n), 0)::BIGINT AS rows, COUNT(*)::BIGINT AS groups,
       COUNT(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups FROM g
"""


def inspect_users(raw_sleep: DataFrame, ids: Iterable | DataFrame) -> DataFrame:
    """All raw sleep rows of the chosen users, ordered by time in bed (NULLs first).

    The other columns break ties, which also lets the sort spread equal times over
    several tasks.
    """
    five = raw_sleep.select(*SLEEP_KEY)
    return filter_in(five, "Id", ids).orderBy(F.asc_nulls_first("TotalTimeInBed"), *SLEEP_KEY[:-1])


def users_with_duplicates(raw_sleep: DataFrame) -> DataFrame:
    """Distinct ``Id`` values that have at least one exact repeated sleep row."""
    return find_duplicates(raw_sleep.select(*SLEEP_KEY)).select("Id").distinct()


INSPECT_USERS_SQL = """
SELECT Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed
FROM sleepday_merged
WHERE Id IN (SELECT Id FROM sleepday_merged
             GROUP BY Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed HAVING COUNT(*) > 1)
ORDER BY TotalTimeInBed ASC NULLS FIRST
"""


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.StringType):
        return F.col(f"`{c}`").isNull() | (strip_text(F.col(f"`{c}`")) == F.lit(""))
    return F.col(f"`{c}`").isNull()


def profile_missing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULL or blank values, and their unrounded percentage.

    One aggregate pass per table; the per-column counts are then unpivoted.
    """
    out = None
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(_is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)],
        )
        pairs = [F.struct(F.lit(c).alias("c"), F.col(f"__m{i}").alias("m")) for i, c in enumerate(df.columns)]
        part = counts.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("rows"),
            F.explode(F.array(*pairs)).alias("x"),
        ).select(
            "table_name",
            F.col("x.c").alias("column_name"),
            F.col("rows").cast("long"),
            F.col("x.m").cast("long").alias("missing"),
            F.try_divide(F.col("x.m") * 100.0, F.col("rows")).cast("double").alias("missing_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _profile_sql(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_text in cols:
        cond = f"{c} IS NULL" + (f" OR trim({c}, {_SQL_WS}) = ''" if is_text else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS rows, "
            f"COUNT(*) FILTER (WHERE {cond})::BIGINT AS missing, "
            f"CAST(COUNT(*) FILTER (WHERE {cond}) * 100 AS DOUBLE) / NULLIF(COUNT(*), 0) AS missing_pct FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _profile_all_sql() -> str:
    from wearlytics.schemas import RAW_COLUMNS

    blocks = []
    for table, cols in RAW_COLUMNS.items():
        blocks.append(_profile_sql(table, [(c, isinstance(t, T.StringType)) for c, t in cols]))
    return "\nUNION ALL ".join(blocks)


PROFILE_MISSING_SQL = _profile_all_sql()


def standardize_activity_dates(raw_activity: DataFrame) -> DataFrame:
    """Each raw activity row's date text, its parsed ``Date`` and which form it took."""
    return raw_activity.select(
        "Id", "ActivityDate", parse_date_text("ActivityDate").alias("Date")
    ).withColumn("form", date_text_form("ActivityDate", "Date"))


STANDARDIZE_ACTIVITY_DATES_SQL = f"""
SELECT Id, ActivityDate, d AS Date,
  CASE WHEN ActivityDate IS NULL THEN 'missing' WHEN d IS NULL THEN 'invalid'
       WHEN regexp_full_match(trim(ActivityDate, {_SQL_WS}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN 'ymd'
       ELSE 'mdy' END AS form
FROM (SELECT *, {SQL_ACTIVITY_DATE} AS d FROM dailyactivity_merged)
"""


def standardize_datetimes(raw_hourly: DataFrame) -> DataFrame:
    """Each raw hourly row's hour text, its parsed ``Date_time`` and which form it took."""
    return raw_hourly.select(
        "Id", "ActivityHour", parse_hour_text("ActivityHour").alias("Date_time")
    ).withColumn("form", hour_text_form("ActivityHour", "Date_time"))


STANDARDIZE_DATETIMES_SQL = f"""
SELECT Id, ActivityHour, d AS Date_time,
  CASE WHEN ActivityHour IS NULL THEN 'missing' WHEN d IS NULL THEN 'invalid'
       WHEN regexp_full_match(trim(ActivityHour, {_SQL_WS}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') THEN 'ymd'
       ELSE 'mdy' END AS form
FROM (SELECT *, {SQL_HOUR} AS d FROM hourlysteps_merged)
"""


def duplicate_activity_keys(activity: DataFrame) -> DataFrame:
    """User-days with more than one clean activity row, and how many rows they have."""
    return (
        activity.where(F.col("Date").isNotNull())
        .groupBy("Id", "Date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


DUPLICATE_ACTIVITY_KEYS_SQL = f"""
WITH {CLEAN_ACTIVITY_CTE}
SELECT Id, Date, COUNT(*)::BIGINT AS n_rows FROM daily_activity
WHERE Date IS NOT NULL GROUP BY Id, Date HAVING COUNT(*) > 1
"""


def join_coverage_report(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """How many activity and sleep rows find a partner on (Id, Date), and how many do not.

    Each side is first counted per key, so the join is between two tables with
    one row per user-day, whatever the number of repeats behind a key.
    """
    a = activity.groupBy("Id", "Date").agg(F.count(F.lit(1)).alias("a_n"))
    s = sleep.groupBy("Id", "Date").agg(F.count(F.lit(1)).alias("s_n"))
    joined = a.join(s, ["Id", "Date"], "full_outer")
    totals = joined.agg(
        F.coalesce(F.sum("a_n"), F.lit(0)).alias("a_rows"),
        F.coalesce(F.sum(F.when(F.col("s_n").isNotNull(), F.col("a_n"))), F.lit(0)).alias("a_matched"),
        F.coalesce(F.sum("s_n"), F.lit(0)).alias("s_rows"),
        F.coalesce(F.sum(F.when(F.col("a_n").isNotNull(), F.col("s_n"))), F.lit(0)).alias("s_matched"),
    )
    return totals.select(
        F.expr(
            "stack(2, 'activity', a_rows, a_matched, 'sleep', s_rows, s_matched) AS (side, rows, matched)"
        )
    ).select(
        "side",
        F.col("rows").cast("long"),
        F.col("matched").cast("long"),
        (F.col("rows") - F.col("matched")).cast("long").alias("unmatched"),
    )


JOIN_COVERAGE_REPORT_SQL = f"""
WITH {CLEAN_ACTIVITY_CTE}, {CLEAN_SLEEP_CTE}
SELECT 'activity' AS side, COUNT(*)::BIGINT AS rows,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM dailysleep_records s WHERE s.Id = a.Id AND s.Date = a.Date))::BIGINT AS matched,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dailysleep_records s WHERE s.Id = a.Id AND s.Date = a.Date))::BIGINT AS unmatched
FROM daily_activity a
UNION ALL
SELECT 'sleep', COUNT(*)::BIGINT,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM daily_activity a WHERE s.Id = a.Id AND s.Date = a.Date))::BIGINT,
  COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM daily_activity a WHERE s.Id = a.Id AND s.Date = a.Date))::BIGINT
FROM dailysleep_records s
"""
