"""Crediting orders to all the ad contacts that led to them.

Contacts are ordered within a journey or within the path to an order.  One journey may be a crawler's
and hold a large share of all contacts, so no window spans a whole journey: contacts are ordered within
each hour, and the hours, one row each, are ordered after that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import conform, month_start

PATHS = (
    "order_id string, month date, revenue decimal(10,2), touch_id bigint, touched_at timestamp_ntz, "
    "channel string, position bigint, touches bigint"
)
CREDITS = "month date, model string, channel string, credited_orders double, credited_revenue double"
TRANSITIONS = "source string, target string, steps bigint"
DATA_DRIVEN = "channel string, removal_effect double, share_pct double, credited_conversions double"

# States of the chain beside the channels; no channel can have these names, as theirs are trimmed.
START, CONVERTED, LOST = " start", " converted", " lost"


def order_paths(touches: DataFrame, orders: DataFrame, days: int = 28) -> DataFrame:
    """The ordered contacts of each order from ``days`` days before it to its own day.

    ``position`` counts from 1 in the order of time, ties by touch_id; ``touches`` is the length of the path.
    """
    own = orders.select("order_id", "order_date", "revenue")
    day = F.to_date("touched_at")
    path = touches.filter(F.col("order_id").isNotNull()).join(own, "order_id").filter((day <= F.col("order_date")) & (day >= F.date_sub("order_date", days)))
    path = path.withColumns({"hour": F.date_trunc("hour", "touched_at"), "month": month_start("order_date")})
    hours = path.groupBy("order_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("order_id")
    earlier = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("order_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("touches"))
    within = Window.partitionBy("order_id", "hour").orderBy("touched_at", "touch_id")
    placed = path.withColumn("place", F.row_number().over(within)).join(hours, ["order_id", "hour"])
    return conform(placed.withColumn("position", F.col("before") + F.col("place")), PATHS)


def path_credits(paths: DataFrame) -> DataFrame:
    """Orders and revenue that each channel earns per month under four ways to share an order among its contacts.

    ``first_touch`` and ``last_touch`` credit one contact, ``linear`` all alike; ``position_based`` gives 40% to the first,
    40% to the last and the rest to those between, or half each to two.  Every model shares out the same total.
    """
    n, first, last = F.col("touches"), F.col("position") == 1, F.col("position") == F.col("touches")
    ends = F.when(n == 1, 1.0).when(n == 2, 0.5).when(first | last, 0.4).otherwise(F.lit(0.2) / (n - 2))
    weights = {"first_touch": first.cast("double"), "last_touch": last.cast("double"), "linear": F.lit(1.0) / n, "position_based": ends}
    revenue = F.col("revenue").cast("double")
    sums = [F.struct(F.lit(m).alias("model"), F.sum(w).alias("credited_orders"), F.sum(w * revenue).alias("credited_revenue")) for m, w in weights.items()]
    return conform(paths.groupBy("month", "channel").agg(F.array(*sums).alias("models")).select("month", "channel", F.inline("models")), CREDITS)


def channel_transitions(touches: DataFrame) -> DataFrame:
    """How often journeys step from one state to the next: the start, channels, and conversion or loss."""
    rows = touches.withColumn("hour", F.date_trunc("hour", "touched_at"))
    order = F.struct("touched_at", "touch_id")
    within = Window.partitionBy("journey_id", "hour").orderBy("touched_at", "touch_id")
    inner = rows.select(F.col("channel").alias("source"), F.lead("channel").over(within).alias("target")).filter(F.col("target").isNotNull())

    hours = rows.groupBy("journey_id", "hour").agg(
        F.min_by("channel", order).alias("first"), F.max_by("channel", order).alias("last"), F.max(F.col("order_id").isNotNull()).alias("converts")
    )
    journey = Window.partitionBy("journey_id")
    later = journey.orderBy("hour")
    end = F.when(F.max("converts").over(journey), CONVERTED).otherwise(LOST)
    hours = hours.select(
        "first", F.col("last").alias("source"), F.coalesce(F.lead("first").over(later), end).alias("target"), F.lag("first").over(later).isNull().alias("begins")
    )
    begins = hours.filter("begins").select(F.lit(START).alias("source"), F.col("first").alias("target"))
    steps = inner.union(hours.select("source", "target")).union(begins)
    return conform(steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps")), TRANSITIONS)


def removal_effects(steps: dict[tuple[str, str], int]) -> dict[str, float | None]:
    """The share of conversions that would be lost if every step into a channel ended its journey."""
    states = [START, *sorted({s for s, _ in steps} - {START})]
    at = {s: i for i, s in enumerate(states)}
    counts, converts = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = np.zeros(len(states))
    for (source, target), n in steps.items():
        total[at[source]] += n
        if target in at:
            counts[at[source], at[target]] += n
        elif target == CONVERTED:
            converts[at[source]] += n
    chance, converts = counts / total[:, None], converts / total

    def reached(chance):
        return np.linalg.solve(np.eye(len(states)) - chance, converts)[0]

    whole, found = reached(chance), {}
    for channel in states[1:]:
        without = chance.copy()
        without[:, at[channel]] = 0
        found[channel] = 1 - reached(without) / whole if converts.any() else None
    return found


def data_driven_attribution(transitions: DataFrame) -> DataFrame:
    """Each channel's credit by how far conversions would fall without it, from a Markov chain of channels.

    The chain has one row for each pair of channels that follow each other, so it is solved in one small task.
    Without a conversion all credits are null.
    """

    def solve(chain: pa.Table) -> pa.Table:
        rows = chain.to_pylist()
        effects = removal_effects({(r["source"], r["target"]): r["steps"] for r in rows})
        conversions = sum(r["steps"] for r in rows if r["target"] == CONVERTED)
        whole = sum(e or 0.0 for e in effects.values())
        shares = [None if e is None else 100 * e / whole for e in effects.values()]
        credits = [None if s is None else s / 100 * conversions for s in shares]
        return pa.table([pa.array(effects, pa.string()), *(pa.array(c, pa.float64()) for c in (list(effects.values()), shares, credits))], ["channel", "removal_effect", "share_pct", "credited_conversions"])

    return transitions.groupBy().applyInArrow(solve, DATA_DRIVEN)
