"""Labels assigned by ordered numeric ranges.

Each labelling rule is a list of bands checked in order; the first band whose
bounds hold wins and everything else, NULL included, gets the default. The
bands are data, so callers can pass their own without new code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A label for values with ``low <= v <= high`` (or ``<`` when the bound is open)."""

    label: str
    low: float | None = None
    high: float | None = None
    low_open: bool = False
    high_open: bool = False

    def test(self, v: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & ((v > self.low) if self.low_open else (v >= self.low))
        if self.high is not None:
            cond = cond & ((v < self.high) if self.high_open else (v <= self.high))
        return cond


def label_ranges(value: Column | str, bands: Sequence[Band], default: str | None) -> Column:
    """First matching band's label; ``default`` for no match and for NULL."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for b in bands:
        expr = F.when(b.test(v), F.lit(b.label)) if expr is None else expr.when(b.test(v), F.lit(b.label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


# Activity levels by mean daily steps. The upper bounds are inclusive whole
# numbers, so a mean strictly between 7499 and 7500, or above 9999, matches no
# middle band and falls to the default, as does NULL.
ACTIVITY_LEVELS = (
    Band("sedentary", high=5000, high_open=True),
    Band("lightly active", low=5000, high=7499),
    Band("fairly active", low=7500, high=9999),
)
ACTIVITY_DEFAULT = "very active"

# Gap-free activity levels: half-open bands that cover every number. NULL gets no label.
ACTIVITY_LEVELS_GAPFREE = (
    Band("sedentary", high=5000, high_open=True),
    Band("lightly active", low=5000, high=7500, high_open=True),
    Band("fairly active", low=7500, high=10000, high_open=True),
    Band("very active", low=10000),
)

# Usage tiers by the number of sleep rows. 10 fits two bands and the first wins;
# above 31, zero and NULL get a single space.
USAGE_TIERS = (
    Band("Low Use", low=1, high=10),
    Band("Moderate Use", low=10, high=20),
    Band("High Use", low=21, high=31),
)
USAGE_DEFAULT = " "
USAGE_TIER_NAMES = ("Low Use", "Moderate Use", "High Use")

# Wear bands by minutes worn in a day (1440 minutes = 100 %). Zero, negative
# and NULL totals get a single space.
WEAR_BANDS = (
    Band("Less than half day", low=0, high=720, low_open=True, high_open=True),
    Band("More than half day", low=720, high=1440, high_open=True),
    Band("Whole day", low=1440),
)
WEAR_DEFAULT = " "

MINUTES_PER_DAY = 1440
STEP_GOAL = 8000  # daily steps


def activity_level(mean_steps: Column | str) -> Column:
    return label_ranges(mean_steps, ACTIVITY_LEVELS, ACTIVITY_DEFAULT)


def activity_level_gapfree(mean_steps: Column | str) -> Column:
    return label_ranges(mean_steps, ACTIVITY_LEVELS_GAPFREE, None)


def usage_tier(no_of_days: Column | str) -> Column:
    return label_ranges(no_of_days, USAGE_TIERS, USAGE_DEFAULT)


def wear_band(total_minutes: Column | str) -> Column:
    return label_ranges(total_minutes, WEAR_BANDS, WEAR_DEFAULT)
