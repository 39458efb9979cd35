"""Names and types of the raw tracker exports and of the clean tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export names, as a tracker platform hands them over.
RAW_ACTIVITY = "dailyactivity_merged"
RAW_HOURLY = "hourlysteps_merged"
RAW_SLEEP = "sleepday_merged"
RAW_TABLES = (RAW_ACTIVITY, RAW_HOURLY, RAW_SLEEP)

# Clean table names, in the order the cleaning job publishes them.
DAILY_ACTIVITY = "daily_activity"
HOURLY_STEPS = "hourly_steps"
DAILY_SLEEP = "dailysleep_records"
HOURLY_QUARANTINE = "hourly_steps_quarantine"

ACTIVITY_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("Id", T.LongType()),
    ("ActivityDate", T.StringType()),
    ("TotalSteps", T.IntegerType()),
    ("TotalDistance", T.DoubleType()),
    ("TrackerDistance", T.DoubleType()),
    ("LoggedActivitiesDistance", T.DoubleType()),
    ("VeryActiveDistance", T.DoubleType()),
    ("ModeratelyActiveDistance", T.DoubleType()),
    ("LightActiveDistance", T.DoubleType()),
    ("SedentaryActiveDistance", T.DoubleType()),
    ("VeryActiveMinutes", T.IntegerType()),
    ("FairlyActiveMinutes", T.IntegerType()),
    ("LightlyActiveMinutes", T.IntegerType()),
    ("SedentaryMinutes", T.IntegerType()),
    ("Calories", T.IntegerType()),
)

HOURLY_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("Id", T.LongType()),
    ("ActivityHour", T.StringType()),
    ("StepTotal", T.IntegerType()),
)

SLEEP_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("Id", T.LongType()),
    ("SleepDay", T.TimestampNTZType()),
    ("TotalSleepRecords", T.IntegerType()),
    ("TotalMinutesAsleep", T.IntegerType()),
    ("TotalTimeInBed", T.IntegerType()),
)

RAW_COLUMNS = {
    RAW_ACTIVITY: ACTIVITY_COLUMNS,
    RAW_HOURLY: HOURLY_COLUMNS,
    RAW_SLEEP: SLEEP_COLUMNS,
}

# The five raw sleep columns that define an exact copy.
SLEEP_KEY = tuple(name for name, _ in SLEEP_COLUMNS)

# The four intensity columns whose sum is the time the device was worn.
MINUTE_COLUMNS = (
    "VeryActiveMinutes",
    "FairlyActiveMinutes",
    "LightlyActiveMinutes",
    "SedentaryMinutes",
)


def struct_of(columns: tuple[tuple[str, T.DataType], ...]) -> T.StructType:
    """A nullable StructType for a column list."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])
