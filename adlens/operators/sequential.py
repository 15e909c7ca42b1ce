"""Experiment results that stay valid however often one looks at them.

The usual p-value holds for one look at a planned end.  Looked at every day, a test without any effect will sooner
or later seem significant.  The mixture likelihood ratio used here keeps false alarms below the level over all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import conform

UNITS = "experiment_id string, arm string, unit_id bigint, entered_at timestamp_ntz, last_seen_at timestamp_ntz, converted_at timestamp_ntz"
RESULTS = (
    "experiment_id string, date date, control_n bigint, control_conv bigint, variant_n bigint, variant_conv bigint, "
    "p_value double, significant boolean"
)


def dated_units(exposures: DataFrame, conversions: DataFrame) -> DataFrame:
    """When each visitor entered an arm, was last seen there, and first purchased at or after entering.

    The log shrinks to one row per visitor and arm before purchases are joined.
    """
    units = exposures.groupBy("experiment_id", "arm", "unit_id").agg(F.min("exposed_at").alias("entered_at"), F.max("exposed_at").alias("last_seen_at"))
    bought = conversions.select(F.col("unit_id").alias("buyer"), F.col("converted_at").alias("bought_at")).distinct()
    joined = units.join(bought, (F.col("unit_id") == F.col("buyer")) & (F.col("bought_at") >= F.col("entered_at")), "left")
    return conform(joined.groupBy(*units.columns).agg(F.min("bought_at").alias("converted_at")), UNITS)


def sequential_results(units: DataFrame, alpha: float = 0.05, prior_variance: float = 0.0001) -> DataFrame:
    """Counts of both arms at the end of each day of an experiment, with a p-value that never rises.

    ``prior_variance`` is that of the differences in conversion rate one expects.  Days without events are listed too.
    """
    event = lambda day, entries, conversions: F.struct(F.to_date(day).alias("date"), F.lit(entries).alias("n"), F.lit(conversions).alias("conv"))
    events = units.select("experiment_id", "arm", F.inline(F.array(event("entered_at", 1, 0), event("converted_at", 0, 1)))).filter("date is not null")
    counts = {f"{arm}_{kind}": F.sum(F.when(F.col("arm") == arm, F.col(kind))) for arm in ("control", "variant") for kind in ("n", "conv")}
    daily = events.groupBy("experiment_id", "date").agg(*[c.alias(name) for name, c in counts.items()])
    span = units.groupBy("experiment_id").agg(F.to_date(F.min("entered_at")).alias("first"), F.to_date(F.max("last_seen_at")).alias("last"))
    days = span.select("experiment_id", F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.partitionBy("experiment_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    r = days.join(daily, ["experiment_id", "date"], "left")
    r = r.withColumns({name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in counts})
    rate = lambda conv, n: F.try_divide(conv.cast("double"), n.cast("double"))
    c, v, t = F.col("control_n"), F.col("variant_n"), F.lit(prior_variance)
    r = r.withColumns({"p": rate(F.col("control_conv") + F.col("variant_conv"), c + v), "d": rate(F.col("variant_conv"), v) - rate(F.col("control_conv"), c)})
    r = r.withColumn("var", F.col("p") * (1 - F.col("p")) * (F.try_divide(F.lit(1.0), c) + F.try_divide(F.lit(1.0), v)))
    var, d = F.col("var"), F.col("d")
    r = r.withColumn("inverse", F.when(var > 0, F.sqrt((var + t) / var) * F.exp(-d * d * t / (2 * var * (var + t)))).otherwise(1.0))
    out = r.withColumn("p_value", F.least(F.lit(1.0), F.min("inverse").over(so_far))).withColumn("significant", F.col("p_value") < alpha)
    return conform(out, RESULTS)
