"""What geo holdout tests prove: lift corrected for earlier differences between geos, and how certain iROAS is.

A test may cover any number of geos.  Sums and moments are combined before they are shuffled, and resampling
works on parts of about a thousand geos.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import conform
from adlens.operators.attribution import holdout_incrementality, pre_period_geos, with_returns

ADJUSTED_LIFT = (
    "test_id string, channel string, slope double, plain_lift double, plain_error double, "
    "adjusted_lift double, adjusted_error double, ci_low double, ci_high double"
)
INTERVALS = "test_id string, channel string, iroas double, ci_low double, ci_high double, pays_off double"
RESAMPLED = "test_id string, is_holdout boolean, draw int, users double, revenue double, spend double"
Z95 = 1.959964
BLOCK = 1000  # draws made at once


def adjusted_holdout_lift(holdout: DataFrame, geo_days: DataFrame) -> DataFrame:
    """Lift in revenue per user of each test, plain and corrected by what the same geos brought in before it.

    Geos that brought in more before a test do so during it as well.  ``slope`` says how much of an earlier
    difference persists, and taking that part out narrows the interval.  Every geo weighs the same; those without
    users or revenue in the test, or without users before it, are left out.  With fewer than two geos on a side
    all numbers are null.
    """
    geos = pre_period_geos(holdout.filter((F.col("users") > 0) & F.col("revenue").isNotNull()), geo_days).filter("users > 0")
    geos = geos.select("test_id", "channel", "is_holdout", (F.col("revenue") / F.col("users")).alias("x"), (F.col("test_revenue") / F.col("test_users")).alias("y"))
    moments = []
    for side, inside in (("exposed", ~F.col("is_holdout")), ("holdout", F.col("is_holdout"))):
        x, y = F.when(inside, F.col("x")), F.when(inside, F.col("y"))
        n = F.count(x)
        moments += [
            n.alias(f"{side}_n"), F.avg(x).alias(f"{side}_x"), F.avg(y).alias(f"{side}_y"),
            (n * F.var_pop(x)).alias(f"{side}_xx"), (n * F.var_pop(y)).alias(f"{side}_yy"), (n * F.covar_pop(x, y)).alias(f"{side}_xy"),
        ]
    tests = geos.groupBy("test_id", "channel").agg(*moments)
    both = (F.col("exposed_n") > 1) & (F.col("holdout_n") > 1)
    slope = F.coalesce(F.try_divide(F.col("exposed_xy") + F.col("holdout_xy"), F.col("exposed_xx") + F.col("holdout_xx")), F.lit(0.0))
    tests = tests.withColumn("slope", F.when(both, slope))

    def error(of_side):
        return F.sqrt(sum(F.greatest(of_side(s), F.lit(0.0)) / (F.col(f"{s}_n") - 1) / F.col(f"{s}_n") for s in ("exposed", "holdout")))

    left = lambda s: F.col(f"{s}_yy") - 2 * F.col("slope") * F.col(f"{s}_xy") + F.col("slope") * F.col("slope") * F.col(f"{s}_xx")
    plain = F.col("exposed_y") - F.col("holdout_y")
    tests = tests.withColumns(
        {
            "plain_lift": F.when(both, plain),
            "plain_error": F.when(both, error(lambda s: F.col(f"{s}_yy"))),
            "adjusted_lift": plain - F.col("slope") * (F.col("exposed_x") - F.col("holdout_x")),
            "adjusted_error": F.when(both, error(left)),
        }
    )
    ends = {"ci_low": F.col("adjusted_lift") - Z95 * F.col("adjusted_error"), "ci_high": F.col("adjusted_lift") + Z95 * F.col("adjusted_error")}
    return conform(tests.withColumns(ends), ADJUSTED_LIFT)


def resampled_sums(draws: int):
    """For ``mapInPandas``: sums over the geos of a part that each of ``draws`` resamplings of its side picks.

    All parts of a side agree on how many picks fall to each part, since they draw that from the same seed.
    """
    def resample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (row for frame in frames for row in frame.itertuples()):
            values = np.array([[g["users"], g["revenue"], g["spend"]] for g in part.geos], dtype=float)
            sizes = np.array([p["size"] for p in part.parts], dtype=float)
            own = [p["part"] for p in part.parts].index(part.part)
            side_seed = [crc32(part.test_id.encode()), int(part.is_holdout)]
            side, inside = np.random.default_rng(side_seed), np.random.default_rng([*side_seed, part.part + 1])
            for first in range(0, draws, BLOCK):
                n = min(BLOCK, draws - first)
                picks = side.multinomial(int(sizes.sum()), sizes / sizes.sum(), size=n)[:, own]
                sums = inside.multinomial(picks, np.full(len(values), 1 / len(values))) @ values
                yield pd.DataFrame(
                    {"test_id": part.test_id, "is_holdout": part.is_holdout, "draw": np.arange(first, first + n, dtype=np.int32),
                     "users": sums[:, 0], "revenue": sums[:, 1], "spend": sums[:, 2]}
                )
    return resample


def iroas_intervals(holdout: DataFrame, draws: int = 10_000, part_size: int = 1000) -> DataFrame:
    """iROAS of each test with a 95% interval, and the chance that it is above 1, by resampling the geos of both sides.

    Each of ``draws`` resamplings picks as many geos of a side as there are, with replacement.  Draws without an iROAS
    don't count.  About ``part_size`` geos are resampled in one piece.  A test with fewer than two geos on a side, or without an iROAS, gets neither interval nor chance.
    """
    geos = holdout.filter(F.col("revenue").isNotNull())
    measured = holdout_incrementality(holdout).select("test_id", "channel", "iroas")
    side = ["test_id", "is_holdout"]
    sizes = geos.groupBy(*side).agg(F.count(F.lit(1)).alias("n"))
    wide = sizes.groupBy("test_id").agg(F.count(F.lit(1)).alias("sides"), F.min("n").alias("least")).filter("sides = 2 and least > 1")
    parts = F.pmod(F.xxhash64("geo_id"), F.ceil(F.col("n") / part_size)).cast("int")
    dealt = geos.join(sizes.join(wide.select("test_id"), "test_id"), side).withColumn("part", parts)
    dealt = dealt.groupBy(*side, "part").agg(
        F.collect_list(F.struct(*[F.col(c).cast("double").alias(c) for c in ("users", "revenue", "spend")])).alias("geos")
    )
    layout = dealt.groupBy(*side).agg(F.array_sort(F.collect_list(F.struct("part", F.size("geos").alias("size")))).alias("parts"))
    drawn = dealt.join(layout, side).mapInPandas(resampled_sums(draws), RESAMPLED)
    total = lambda c, held: F.sum(F.when(F.col("is_holdout") == held, F.col(c)))
    sums = drawn.groupBy("test_id", "draw").agg(
        total("users", False).alias("exposed_users"), total("revenue", False).alias("exposed_revenue"), total("spend", False).alias("spend"),
        total("users", True).alias("holdout_users"), total("revenue", True).alias("holdout_revenue"),
    )
    ends = with_returns(sums).groupBy("test_id").agg(
        F.percentile("iroas", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"), F.avg((F.col("iroas") > 1).cast("double")).alias("chance")
    )
    known = F.col("iroas").isNotNull()
    out = measured.join(ends, "test_id", "left").withColumns(
        {"ci_low": F.when(known, F.col("ends")[0]), "ci_high": F.when(known, F.col("ends")[1]), "pays_off": F.when(known, F.col("chance"))}
    )
    return conform(out, INTERVALS)
