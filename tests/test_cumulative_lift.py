import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from adlens.operators import experiments as E
from adlens.plans import batch
from adlens.sources import loaders as L
from adlens.sources.warehouse import Warehouse


def brute_force(rows):
    """Running arm counts per experiment and event day, straight from the exposure rows."""
    units = {}
    for _, exp, unit, arm, at, converted, _ in rows:
        arm = arm.strip().lower()
        if arm not in ("control", "variant"):
            continue
        day = at.date()
        entered, conv_on = units.get((exp, arm, unit), (None, None))
        entered = day if entered is None else min(entered, day)
        if converted:
            conv_on = day if conv_on is None else min(conv_on, day)
        units[(exp, arm, unit)] = (entered, conv_on)
    out = {}
    for exp in {k[0] for k in units}:
        mine = {k: v for k, v in units.items() if k[0] == exp}
        days = sorted({d for v in mine.values() for d in v if d is not None})
        for day in days:
            counts = []
            for arm in ("control", "variant"):
                arm_units = [v for k, v in mine.items() if k[1] == arm]
                counts.append(sum(1 for e, _ in arm_units if e <= day))
                counts.append(sum(1 for _, c in arm_units if c is not None and c <= day))
            out[(exp, day)] = tuple(counts)
    return out


def test_running_counts_match_brute_force(feed):
    rng = random.Random(7)
    start = dt.datetime(2024, 9, 1, 8)
    rows, next_id = [], 1
    for exp in ("A", "B"):
        for unit in range(1, 41):
            arm = rng.choice(["control", "variant", "Variant ", "holdout"])
            for _ in range(rng.randint(1, 3)):
                at = start + dt.timedelta(days=rng.randint(0, 9), hours=rng.randint(0, 12))
                converted = rng.choice([True, False, None])
                rows.append((next_id, exp, unit, arm, at, converted, D("12.50") if converted else None))
                next_id += 1
    rows.append(rows[0])  # a repeated exposure row
    rows.append((next_id, "A", 1, "variant", start, False, None))  # unit 1 also seen in the other arm
    exposures = L.load_exposures(feed("exposures", rows)).table
    got = {
        (r.experiment_id, r.day): (r.control_n, r.control_conv, r.variant_n, r.variant_conv)
        for r in E.cumulative_lift(exposures).collect()
    }
    assert got == brute_force(rows)


def test_last_day_equals_whole_test(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        folder = str(data_dir / sf)
        daily = batch.experiment_cumulative_lift(spark, folder)
        last = daily.groupBy("experiment_id").agg(F.max_by(F.struct(*daily.columns[1:]), "day").alias("r")).select(
            "experiment_id", "r.*"
        )
        arms = E.experiment_arms(Warehouse(spark, folder).exposures)
        whole = arms.join(E.conversion_ztest(arms), "experiment_id")
        cols = ["control_n", "control_conv", "variant_n", "variant_conv", "lift_pp", "z_score", "p_value", "significant"]
        got = {r.experiment_id: tuple(r[c] for c in cols) for r in last.collect()}
        want = {
            r.experiment_id: tuple(r[c] for c in cols)
            for r in whole.collect()
            if r.control_n + r.variant_n > 0
        }
        assert got == want, sf


def test_day_index_starts_at_one(spark, data_dir):
    daily = batch.experiment_cumulative_lift(spark, str(data_dir / "sf0.01"))
    firsts = daily.groupBy("experiment_id").agg(F.min("day_index").alias("m")).collect()
    assert firsts and all(r.m == 1 for r in firsts)
