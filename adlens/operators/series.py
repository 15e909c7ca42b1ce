"""Folds along the days of each channel: lasting shifts in revenue, and advertising that works on for days.

Each step depends on the one before, which no window function expresses.  The input holds one row per channel
and day, so the group of a channel is as long as the calendar, however many orders there are.
"""

from __future__ import annotations

import statistics

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFTS = "channel string, alarm_date date, direction string, start_date date, baseline_mean double, shifted_mean double"
CARRYOVER = "channel string, decay double, coefficient double, steady_coefficient double, days bigint, r2 double"
DECAYS = np.arange(96) / 100


def level_shifts(revenue: list[float], baseline: int = 28, slack: float = 0.5, limit: float = 5.0) -> list[tuple]:
    """Shifts in one series as (day of the alarm, direction, first day of the shift, mean before, mean since).

    Two running sums collect what days lie above and below the baseline by more than ``slack`` deviations, and the
    first above ``limit`` raises the alarm.  Then the series starts afresh.  A baseline of equal days is extended
    until a day differs.
    """
    found, first, n = [], 0, len(revenue)
    while first + baseline < n:
        day = first + baseline
        if len(set(revenue[first:day])) == 1:
            day = next((i for i in range(day, n) if revenue[i] != revenue[first]), n) + 1
        if day >= n:
            break
        mean, deviation = statistics.fmean(revenue[first:day]), statistics.stdev(revenue[first:day])
        sums, since = {"rise": 0.0, "drop": 0.0}, {}
        first = n
        for i in range(day, n):
            z = (revenue[i] - mean) / deviation
            for direction, moved in (("rise", z), ("drop", -z)):
                sums[direction] = max(0.0, sums[direction] + moved - slack)
                if sums[direction] > 0:
                    since.setdefault(direction, i)
                else:
                    since.pop(direction, None)
            alarm = next((d for d in sums if sums[d] > limit), None)
            if alarm:
                start = since[alarm]
                found.append((i, alarm, start, mean, statistics.fmean(revenue[start : i + 1])))
                first = i + 1
                break
    return found


def _channel_shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    dates = list(days["date"])
    rows = [
        (days["channel"].iloc[0], dates[alarm], direction, dates[start], before, since)
        for alarm, direction, start, before, since in level_shifts([float(v) for v in days["revenue"]])
    ]
    return pd.DataFrame(rows, columns=["channel", "alarm_date", "direction", "start_date", "baseline_mean", "shifted_mean"])


def revenue_level_shifts(filled: DataFrame) -> DataFrame:
    """Lasting changes in daily order revenue, per channel and, with a null channel, in their sum.

    A lasting drop of a tenth never looks unusual on a single day, but adds up.  ``filled`` has a row for every
    channel and day.  Later days never change earlier shifts.
    """
    channels = filled.select("channel", "date", "revenue")
    total = channels.groupBy("date").agg(F.sum("revenue").alias("revenue")).select(F.lit(None).cast("string").alias("channel"), "date", "revenue")
    series = channels.union(total).select("channel", "date", F.col("revenue").cast("double").alias("revenue"))
    return series.groupBy("channel").applyInPandas(_channel_shifts, SHIFTS)


def carryover_fit(spend: np.ndarray, revenue: np.ndarray) -> tuple[float, float, float, int, float | None]:
    """Decay, coefficient, coefficient for constant spend, days and r2 of the best curve ``revenue = c * sqrt(pressure)``."""
    pressure = np.zeros((len(spend), len(DECAYS)))
    last = np.zeros(len(DECAYS))
    for i, paid in enumerate(spend):
        last = pressure[i] = paid + DECAYS * last
    root = np.sqrt(pressure)
    coefficient = revenue @ root / pressure.sum(axis=0)
    errors = ((revenue[:, None] - coefficient * root) ** 2).sum(axis=0)
    best = int(errors.argmin())
    spread = 0.0 if (revenue == revenue[0]).all() else float(((revenue - revenue.mean()) ** 2).sum())
    c, decay = float(coefficient[best]), float(DECAYS[best])
    return decay, c, c / (1 - decay) ** 0.5, len(spend), 1 - float(errors[best]) / spread if spread else None


def _channel_carryover(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    spend = days["spend"].to_numpy(dtype=float)
    fits = [(days["channel"].iloc[0], *carryover_fit(spend, days["revenue"].to_numpy(dtype=float)))] if spend.any() else []
    return pd.DataFrame(fits, columns=["channel", "decay", "coefficient", "steady_coefficient", "days", "r2"])


def carryover_response_curves(filled: DataFrame) -> DataFrame:
    """How daily revenue responds to spend when part of each day's advertising works on the next day.

    A day's pressure is its spend and ``decay`` times the pressure of the day before.  Decays of 0 to 0.95 are
    tried, and the one with the smallest squared errors is kept.  Channels without spend have no row.
    """
    spend = F.greatest(F.coalesce(F.col("spend").cast("double"), F.lit(0.0)), F.lit(0.0))
    days = filled.select("channel", "date", F.col("revenue").cast("double").alias("revenue"), spend.alias("spend"))
    return days.groupBy("channel").applyInPandas(_channel_carryover, CARRYOVER)
