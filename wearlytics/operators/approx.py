"""Cheap estimates for very large exports: distinct users and step quantiles.

Both are mergeable sketches computed inside each task and combined after the
shuffle, so their cost grows with the data but their state does not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog size: 2^14 buckets, about 0.8 % relative standard error. At small
# cardinalities the sketch still holds exact coupons, so small counts are exact.
HLL_LG_K = 14

# Quantiles reported by default: deciles 1 and 9, and the quartiles.
DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(tables: Mapping[str, DataFrame], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``Id`` values per table from a HyperLogLog sketch."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("Id", lg_k)).alias("users_estimate")).select(
            F.lit(name).alias("table_name"), F.col("users_estimate").cast("long")
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_daily_steps_quantiles(
    activity: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of daily steps over all clean activity rows; values come from the data."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = activity.agg(F.percentile_approx("TotalSteps", qs, accuracy).alias("__v"))
    return est.select(F.arrays_zip(qs.alias("q"), F.col("__v").alias("steps")).alias("__z")).select(
        F.inline("__z")
    ).select(F.col("q").cast("double"), F.col("steps").cast("int"))
