"""A/B-test auditing over an exposure log, every experiment in one plan.

:func:`experiment_arms` does all the shuffling: the log collapses to one row per
(experiment, arm, unit), then to one row per experiment with a partially combined
aggregation, so an experiment holding most of the traffic is spread over its units
and never lands whole in one task.  Everything after that (z-test, sample-ratio
check, power, revenue per visitor, verdict) is a projection over experiment rows.

Statistics are plain column expressions: the normal tail uses :func:`adlens.functions.erfc`
and quantiles are folded in as literals, so no Python UDF is involved.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from adlens.functions import conform, erfc, normal_quantile

ARMS = (
    "experiment_id string, control_n bigint, control_conv bigint, variant_n bigint, "
    "variant_conv bigint, control_aov double, variant_aov double, duration_days int"
)
ARM_TOTALS = (
    "experiment_id string, control_n bigint, control_conv bigint, control_rev decimal(30,2), "
    "variant_n bigint, variant_conv bigint, variant_rev decimal(30,2), first_day date, last_day date"
)
ZTEST = (
    "experiment_id string, control_cvr double, variant_cvr double, lift_pp double, "
    "lift_pct double, z_score double, p_value double, significant boolean"
)
SRM = (
    "experiment_id string, chi2 double, p_value double, srm_detected boolean, "
    "control_share_pct double, expected_share_pct double"
)
SAMPLE_PLAN = "experiment_id string, effect double, baseline double, required_per_arm bigint"
POWER = (
    "experiment_id string, baseline double, effect double, required_per_arm bigint, "
    "actual_per_arm bigint, shortfall double, underpowered boolean"
)
RPV = (
    "experiment_id string, control_rpv double, variant_rpv double, aov_change_pct double, "
    "rpv_change_pct double, monthly_impact double"
)
PLANNED_POWER = (
    "experiment_id string, effect double, baseline double, required_per_arm bigint, actual_per_arm bigint, "
    "shortfall double, underpowered boolean, detectable_effect double"
)
REVENUE_TEST = (
    "experiment_id string, control_rpv double, variant_rpv double, difference double, standard_error double, "
    "ci_low double, ci_high double, z_score double, p_value double, significant boolean"
)
AUDIT = "experiment_id string, verdict string, reasons string"
CONTAMINATION = "experiment_id string, units bigint, crossed_units bigint, crossed_pct double"
CUMULATIVE_LIFT = (
    "experiment_id string, day date, day_index int, control_n bigint, control_conv bigint, "
    "variant_n bigint, variant_conv bigint, lift_pp double, z_score double, p_value double, significant boolean"
)


def experiment_units(exposures: DataFrame) -> DataFrame:
    """One row per (experiment, arm, unit): converted if any row converted, summed revenue."""
    return exposures.groupBy("experiment_id", "arm", "unit_id").agg(
        F.max(F.coalesce(F.col("converted"), F.lit(False))).alias("converted"),
        F.sum("revenue").alias("revenue"),
        F.min(F.to_date("exposed_at")).alias("first_day"),
        F.max(F.to_date("exposed_at")).alias("last_day"),
    )


def arm_totals(units: DataFrame) -> DataFrame:
    """Per-experiment unit counts, revenue of converting units and first and last day, from unit rows.

    Counts and revenue of disjoint sets of units add up.
    """
    def arm(name: str):
        is_arm = F.col("arm") == name
        conv = is_arm & F.col("converted")
        return [
            F.count_if(is_arm).alias(f"{name}_n"),
            F.count_if(conv).alias(f"{name}_conv"),
            F.sum(F.when(conv, F.col("revenue"))).alias(f"{name}_rev"),
        ]

    totals = units.groupBy("experiment_id").agg(
        *arm("control"), *arm("variant"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    return conform(totals, ARM_TOTALS)


def arms_from_totals(totals: DataFrame) -> DataFrame:
    """Arm counts, AOV and duration from one row of totals per experiment."""
    out = totals.withColumns(
        {
            "control_aov": F.try_divide(F.col("control_rev").cast("double"), F.col("control_conv").cast("double")),
            "variant_aov": F.try_divide(F.col("variant_rev").cast("double"), F.col("variant_conv").cast("double")),
            "duration_days": F.datediff("last_day", "first_day") + 1,
        }
    )
    return conform(out, ARMS)


def arms_from_units(units: DataFrame) -> DataFrame:
    """Per-experiment arm counts, AOV and duration from unit rows."""
    return arms_from_totals(arm_totals(units))


def experiment_arms(exposures: DataFrame) -> DataFrame:
    """Visitors, converting visitors, AOV and inclusive day span per arm of each experiment."""
    return arms_from_units(experiment_units(exposures))


def _rates(arms: DataFrame) -> DataFrame:
    return arms.withColumns(
        {
            "p_c": F.try_divide(F.col("control_conv").cast("double"), F.col("control_n").cast("double")),
            "p_v": F.try_divide(F.col("variant_conv").cast("double"), F.col("variant_n").cast("double")),
        }
    )


def _with_pooled_z(rates: DataFrame) -> DataFrame:
    """Add the pooled z statistic ``z`` and its two-sided p-value ``pv`` to rows holding arm counts."""
    n_c, n_v = F.col("control_n").cast("double"), F.col("variant_n").cast("double")
    pooled = F.try_divide((F.col("control_conv") + F.col("variant_conv")).cast("double"), n_c + n_v)
    r = rates.withColumn("p", pooled).withColumn(
        "se",
        F.when(
            (F.col("control_n") > 0) & (F.col("variant_n") > 0),
            F.sqrt(F.col("p") * (F.lit(1.0) - F.col("p")) * (F.lit(1.0) / n_c + F.lit(1.0) / n_v)),
        ),
    )
    z = F.when(F.col("se") > 0, (F.col("p_v") - F.col("p_c")) / F.col("se"))
    return r.withColumn("z", z).withColumn("pv", erfc(F.abs(F.col("z")) / F.lit(math.sqrt(2.0))))


def conversion_ztest(arms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled two-sided z-test of conversion rates, without continuity correction."""
    r = _with_pooled_z(_rates(arms))
    out = r.withColumns(
        {
            "control_cvr": F.round(F.col("p_c") * 100, 3),
            "variant_cvr": F.round(F.col("p_v") * 100, 3),
            "lift_pp": F.round((F.col("p_v") - F.col("p_c")) * 100, 3),
            "lift_pct": F.round(F.try_divide((F.col("p_v") - F.col("p_c")) * 100, F.col("p_c")), 1),
            "z_score": F.round("z", 3),
            "p_value": F.round("pv", 4),
            "significant": F.col("pv") < alpha,
        }
    )
    return conform(out, ZTEST)


def cumulative_lift(exposures: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The conversion test as it stood at the end of each day of every experiment.

    A unit enters its arm on its first exposure day and counts as converted from the
    first day on which one of its rows converted, so the last day of an experiment
    holds exactly the counts and z-score of the whole-test audit.  A verdict that
    flips between days shows how much an early stop would have changed the call.
    Only days on which a unit entered or converted are listed.

    The unit-level aggregate is the only shuffle of raw rows and is keyed by unit, so
    a dominant experiment is spread over its units; the running sums then work on
    one row per experiment-day.
    """
    arms = exposures.filter(F.col("arm").isin("control", "variant"))
    units = arms.groupBy("experiment_id", "arm", "unit_id").agg(
        F.min(F.to_date("exposed_at")).alias("entered"),
        F.min(F.when(F.coalesce(F.col("converted"), F.lit(False)), F.to_date("exposed_at"))).alias("converted_on"),
    )
    events = units.select(
        "experiment_id",
        "arm",
        F.inline(
            F.array(
                F.struct(F.col("entered").alias("day"), F.lit(1).alias("entries"), F.lit(0).alias("conversions")),
                F.struct(F.col("converted_on").alias("day"), F.lit(0).alias("entries"), F.lit(1).alias("conversions")),
            )
        ),
    ).filter(F.col("day").isNotNull())

    def arm_sum(name: str, kind: str):
        return F.sum(F.when(F.col("arm") == name, F.col(kind)).otherwise(0)).cast("bigint")

    daily = events.groupBy("experiment_id", "day").agg(
        arm_sum("control", "entries").alias("new_control_n"),
        arm_sum("control", "conversions").alias("new_control_conv"),
        arm_sum("variant", "entries").alias("new_variant_n"),
        arm_sum("variant", "conversions").alias("new_variant_conv"),
    )
    so_far = Window.partitionBy("experiment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("experiment_id")
    running = daily.withColumns(
        {
            "control_n": F.sum("new_control_n").over(so_far),
            "control_conv": F.sum("new_control_conv").over(so_far),
            "variant_n": F.sum("new_variant_n").over(so_far),
            "variant_conv": F.sum("new_variant_conv").over(so_far),
            "day_index": F.datediff("day", F.min("day").over(whole)) + 1,
        }
    )
    r = _with_pooled_z(_rates(running))
    out = r.withColumns(
        {
            "lift_pp": F.round((F.col("p_v") - F.col("p_c")) * 100, 3),
            "z_score": F.round("z", 3),
            "p_value": F.round("pv", 4),
            "significant": F.col("pv") < alpha,
        }
    )
    return conform(out, CUMULATIVE_LIFT)


def sample_ratio_check(arms: DataFrame, split: float = 0.5, alpha: float = 0.05) -> DataFrame:
    """Pearson chi-square of arm sizes against the planned split (one degree of freedom)."""
    n = (F.col("control_n") + F.col("variant_n")).cast("double")
    exp_c, exp_v = n * F.lit(split), n * F.lit(1.0 - split)
    chi2 = F.when(
        n > 0,
        F.pow(F.col("control_n") - exp_c, 2) / exp_c + F.pow(F.col("variant_n") - exp_v, 2) / exp_v,
    )
    r = arms.withColumn("chi2_raw", chi2).withColumn("pv", erfc(F.sqrt(F.col("chi2_raw") / 2.0)))
    out = r.withColumns(
        {
            "chi2": F.round("chi2_raw", 4),
            "p_value": F.round("pv", 4),
            "srm_detected": F.col("pv") < alpha,
            "control_share_pct": F.round(F.try_divide(F.col("control_n") * 100.0, n), 1),
            "expected_share_pct": F.when(n > 0, F.round(F.lit(100.0 * split), 1)),
        }
    )
    return conform(out, SRM)


def required_per_arm(baseline, effect, confidence: float = 0.95, power: float = 0.8):
    """``ceil(2 (z_a + z_b)^2 p (1 - p) / effect^2)`` with exact quantiles as literals."""
    z_total = normal_quantile(1 - (1 - confidence) / 2) + normal_quantile(power)
    need = F.lit(2.0 * z_total**2) * baseline * (F.lit(1.0) - baseline) / (effect * effect)
    return F.when((effect != 0) & baseline.isNotNull(), F.ceil(need))


def sample_size_plan(
    arms: DataFrame, effects: Iterable[float] = (0.005, 0.01), confidence: float = 0.95, power: float = 0.8
) -> DataFrame:
    """Visitors per arm to detect each absolute effect at each experiment's baseline."""
    grid = _rates(arms).select(
        "experiment_id", F.col("p_c").alias("baseline"),
        F.explode(F.array(*[F.lit(float(e)) for e in effects])).alias("effect"),
    )
    out = grid.withColumn("required_per_arm", required_per_arm(F.col("baseline"), F.col("effect"), confidence, power))
    return conform(out, SAMPLE_PLAN)


def power_audit(ztest: DataFrame, arms: DataFrame, confidence: float = 0.95, power: float = 0.8) -> DataFrame:
    """Sample needed at the observed (rounded) effect against the sample the test had."""
    j = ztest.select("experiment_id", "control_cvr", "lift_pp").join(
        arms.select("experiment_id", "control_n"), "experiment_id"
    )
    j = j.withColumns(
        {
            "baseline": F.col("control_cvr") / 100.0,
            "effect": F.abs(F.col("lift_pp")) / 100.0,
            "actual_per_arm": F.col("control_n"),
        }
    )
    usable = (F.col("effect") != 0) & (F.col("control_n") > 0)
    j = j.withColumn(
        "required_per_arm", F.when(usable, required_per_arm(F.col("baseline"), F.col("effect"), confidence, power))
    ).withColumn("shortfall", F.when(usable, F.col("required_per_arm") / F.col("actual_per_arm")))
    return conform(j.withColumn("underpowered", F.col("shortfall") > 1), POWER)


def planned_power_audit(
    arms: DataFrame, effects: Iterable[float] = (0.005, 0.01), confidence: float = 0.95, power: float = 0.8
) -> DataFrame:
    """Whether each test had the visitors for the effects it was planned to detect, and what it could detect.

    ``effects`` are absolute differences in conversion rate, fixed before the test; the observed lift plays no part.
    """
    z_total = normal_quantile(1 - (1 - confidence) / 2) + normal_quantile(power)
    p, n = F.col("baseline"), F.col("control_n")
    plan = sample_size_plan(arms, effects, confidence, power).join(arms.select("experiment_id", "control_n"), "experiment_id")
    usable = (p > 0) & (p < 1)
    out = plan.withColumn("actual_per_arm", n).withColumns(
        {
            "shortfall": F.when(usable, F.col("required_per_arm") / n),
            "detectable_effect": F.when(usable, F.lit(z_total) * F.sqrt(F.lit(2.0) * p * (F.lit(1.0) - p) / n)),
        }
    )
    return conform(out.withColumn("underpowered", F.col("shortfall") > 1), PLANNED_POWER)


def revenue_significance(exposures: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Whether revenue per visitor differs between the arms, with a 95% confidence interval.

    A visitor who didn't convert counts as 0.  Variances are taken over visitors, of which most bring nothing and a few
    much, so the interval is far wider than one from order values alone.  An arm of fewer than two
    visitors gives no interval and no verdict.
    """
    value = F.when(F.col("converted"), F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).otherwise(0.0)
    of = lambda arm: F.when(F.col("arm") == arm, F.col("value"))
    stats = [f(of(arm)).alias(f"{arm}_{name}") for arm in ("control", "variant") for name, f in (("rpv", F.avg), ("var", F.var_samp), ("n", F.count))]
    per = experiment_units(exposures).withColumn("value", value).groupBy("experiment_id").agg(*stats)
    error = F.sqrt(F.col("control_var") / F.col("control_n") + F.col("variant_var") / F.col("variant_n"))
    both = (F.col("control_n") > 1) & (F.col("variant_n") > 1)
    r = per.withColumn("difference", F.col("variant_rpv") - F.col("control_rpv")).withColumn("standard_error", F.when(both, error))
    r = r.withColumn("z_score", F.try_divide("difference", "standard_error"))
    r = r.withColumn("pv", erfc(F.abs("z_score") / F.lit(math.sqrt(2.0))))
    margin = F.lit(1.959964) * F.col("standard_error")
    out = r.withColumns(
        {
            "ci_low": F.col("difference") - margin, "ci_high": F.col("difference") + margin,
            "p_value": F.round("pv", 4), "significant": F.col("pv") < alpha,
        }
    )
    return conform(out, REVENUE_TEST)


def revenue_per_visitor(arms: DataFrame, monthly_visitors: int = 50_000) -> DataFrame:
    """RPV per arm, AOV and RPV change and projected monthly impact (no significance test)."""
    r = _rates(arms).withColumns(
        {"rpv_c": F.col("p_c") * F.col("control_aov"), "rpv_v": F.col("p_v") * F.col("variant_aov")}
    )
    out = r.withColumns(
        {
            "control_rpv": F.round("rpv_c", 3),
            "variant_rpv": F.round("rpv_v", 3),
            "aov_change_pct": F.round(
                F.try_divide((F.col("variant_aov") - F.col("control_aov")) * 100, F.col("control_aov")), 1
            ),
            "rpv_change_pct": F.round(F.try_divide((F.col("rpv_v") - F.col("rpv_c")) * 100, F.col("rpv_c")), 1),
            "monthly_impact": F.round((F.col("rpv_v") - F.col("rpv_c")) * F.lit(float(monthly_visitors)), 2),
        }
    )
    return conform(out, RPV)


AUDIT_CHECKS = ("srm", "short", "underpowered", "not_significant", "no_gain")


def experiment_audit(
    arms: DataFrame, ztest: DataFrame, srm: DataFrame, power: DataFrame, rpv: DataFrame, min_days: int = 14
) -> DataFrame:
    """One ship verdict per experiment and every failed check, in a fixed order."""
    j = (
        arms.select("experiment_id", "duration_days", "control_aov", "variant_aov")
        .join(ztest.select("experiment_id", "significant", "control_cvr", "variant_cvr"), "experiment_id", "left")
        .join(srm.select("experiment_id", "srm_detected"), "experiment_id", "left")
        .join(power.select("experiment_id", "underpowered"), "experiment_id", "left")
        .join(rpv.select("experiment_id", "control_rpv", "variant_rpv"), "experiment_id", "left")
    )
    aov_known = F.col("control_aov").isNotNull() & F.col("variant_aov").isNotNull()
    checks = {
        "srm": F.col("srm_detected"),
        "short": F.col("duration_days") < min_days,
        "underpowered": F.col("underpowered"),
        "not_significant": F.coalesce(~F.col("significant"), F.lit(True)),
        "no_gain": F.when(aov_known, F.col("variant_rpv") <= F.col("control_rpv")).otherwise(
            F.col("variant_cvr") <= F.col("control_cvr")
        ),
    }
    failed = {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    reasons = F.concat_ws(", ", *[F.when(failed[k], F.lit(k)) for k in AUDIT_CHECKS])
    others = [failed[k] for k in AUDIT_CHECKS if k != "srm"]
    any_other = others[0]
    for c in others[1:]:
        any_other = any_other | c
    verdict = F.when(failed["srm"], "INVALID").when(any_other, "DO_NOT_SHIP").otherwise("SHIP")
    return conform(j.withColumns({"verdict": verdict, "reasons": reasons}), AUDIT)


def experiment_contamination(exposures: DataFrame) -> DataFrame:
    """Units exposed to both arms of an experiment, which undermines the comparison."""
    per_unit = exposures.groupBy("experiment_id", "unit_id").agg(
        (F.min("arm") != F.max("arm")).alias("crossed")
    )
    out = per_unit.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("units"), F.count_if("crossed").alias("crossed_units")
    )
    out = out.withColumn("crossed_pct", F.round(F.try_divide(F.col("crossed_units") * 100.0, F.col("units")), 2))
    return conform(out, CONTAMINATION)
