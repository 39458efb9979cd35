"""Fitness-tracker analytics on Apache Spark.

The library cleans three raw tracker exports (daily activity, hourly steps and
nightly sleep) and answers questions about how people use their devices:
activity levels, weekday and time-of-day patterns, how steps relate to sleep
and calories, and how often and how long the device is worn.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
