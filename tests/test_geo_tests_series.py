"""Adjusted lift, iROAS intervals, level shifts and carry-over, each against plain Python or every possible draw."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from adlens.operators import geo_tests, series
from adlens.sources.warehouse import Warehouse

START, END = dt.date(2024, 9, 10), dt.date(2024, 9, 20)


def test_adjusted_lift_equals_the_formula(spark, data_dir):
    w = Warehouse(spark, str(data_dir / "sf0.01"))
    before = defaultdict(list)
    for r in w.geo_days.collect():
        if r.revenue is not None:
            before[r.geo_id].append(r)
    points = defaultdict(lambda: {True: [], False: []})
    for r in w.holdout.collect():
        days = [d for d in before[r.geo_id] if d.date < r.start_date]
        users = sum(d.users for d in days)
        if r.users > 0 and r.revenue is not None and users > 0:
            points[r.test_id, r.channel][r.is_holdout].append((float(sum(d.revenue for d in days)) / users, float(r.revenue) / r.users))
    found = {(r.test_id, r.channel): r for r in geo_tests.adjusted_holdout_lift(w.holdout, w.geo_days).collect()}
    assert found.keys() == points.keys() and len(found) > 1
    for key, sides in points.items():
        middle = {s: [statistics.mean(v) for v in zip(*own)] for s, own in sides.items()}
        apart = [(x - middle[s][0], y - middle[s][1]) for s, own in sides.items() for x, y in own]
        slope = sum(x * y for x, y in apart) / sum(x * x for x, _ in apart)
        want = [slope]
        for b in (0, slope):
            rest = {s: [y - b * x for x, y in own] for s, own in sides.items()}
            want += [statistics.mean(rest[False]) - statistics.mean(rest[True]), sum(statistics.variance(v) / len(v) for v in rest.values()) ** 0.5]
        want += [want[3] - 1.959964 * want[4], want[3] + 1.959964 * want[4]]
        assert list(found[key])[2:] == pytest.approx(want)


def test_adjustment_finds_a_planted_lift_and_small_tests_have_none(feed):
    rng, tests, days = random.Random(3), [], []
    for i in range(80):
        level = rng.uniform(2, 10)
        tests.append(("T1", "meta", f"g{i}", i % 2 == 0, 1000, Decimal(round(1000 * (level + 0.5 * (i % 2) + rng.gauss(0, 0.2)), 2)), Decimal(5), START, END))
        days.append((f"g{i}", START - dt.timedelta(days=1), 1000, Decimal(round(1000 * level, 2))))
    tests += [("T2", "snap", "g0", True, 10, Decimal(5), Decimal(0), START, END), ("T2", "snap", "g1", False, 10, Decimal(5), Decimal(1), START, END)]
    tests += [("T3", "snap", "unknown", True, 10, Decimal(5), Decimal(0), START, END)]
    found = {r.test_id: r for r in geo_tests.adjusted_holdout_lift(feed("geo_holdout", tests), feed("geo_daily_revenue", days)).collect()}
    r = found["T1"]
    assert r.ci_low < 0.5 < r.ci_high and r.adjusted_error < r.plain_error / 5
    assert set(tuple(found["T2"])[2:]) == {None} and "T3" not in found


def every_draw(exposed, held):
    """iROAS of all equally likely draws of both sides."""
    out = []
    for e in itertools.product(exposed, repeat=len(exposed)):
        for h in itertools.product(held, repeat=len(held)):
            (users, revenue, spend), (others, theirs, _) = (map(sum, zip(*side)) for side in (e, h))
            if users and others and spend:
                out.append((revenue / users - theirs / others) * users / spend)
    return np.array(out)


def test_intervals_equal_all_possible_draws(feed):
    exposed = [(100, 900, 150), (80, 500, 90), (120, 1300, 160), (90, 700, 0)]
    held = [(100, 600, 0), (110, 800, 0), (0, 0, 0), (70, 350, 0)]
    rows = [("T1", "meta", f"g{i}", i > 3, n, Decimal(r), Decimal(s), START, END) for i, (n, r, s) in enumerate(exposed + held)]
    rows += [("T2", "snap", "g1", False, 10, Decimal(9), Decimal(1), START, END), ("T2", "snap", "g2", True, 10, Decimal(5), Decimal(0), START, END)]
    rows += [(f"T3", "tiktok", f"g{i}", i > 1, 10, Decimal(9), Decimal(0), START, END) for i in range(4)]  # no spend, no iROAS
    draws = every_draw(exposed, held)
    for part_size in (1000, 2):  # resampling in parts changes nothing
        found = {r.test_id: r for r in geo_tests.iroas_intervals(feed("geo_holdout", rows), part_size=part_size).collect()}
        r = found["T1"]
        assert np.quantile(draws, 0.015) <= r.ci_low <= np.quantile(draws, 0.035)
        assert np.quantile(draws, 0.965) <= r.ci_high <= np.quantile(draws, 0.985)
        assert r.pays_off == pytest.approx((draws > 1).mean(), abs=0.03)
        assert found["T2"].iroas == pytest.approx(4) and set(tuple(found["T2"])[3:]) == {None}
        assert found["T3"].channel == "tiktok" and set(tuple(found["T3"])[2:]) == {None}


def test_level_shifts_equal_the_largest_sum_of_recent_days():
    rng = random.Random(4)
    for _ in range(30):
        values = [rng.gauss(100, 10) - 12 * (i > 90) for i in range(200)]
        first, want = 0, []
        while first + 28 < len(values):
            base = values[first : first + 28]
            z = [(v - statistics.fmean(base)) / statistics.stdev(base) for v in values]
            # A running sum that never falls below 0 is the largest sum over any stretch that ends on the day.
            best = lambda i, sign: max((sum(sign * v - 0.5 for v in z[s : i + 1]), -s) for s in range(first + 28, i + 1))
            alarms = ((i, d, -best(i, sign)[1]) for i in range(first + 28, len(values)) for d, sign in (("rise", 1), ("drop", -1)) if best(i, sign)[0] > 5)
            alarm = next(alarms, None)
            if not alarm:
                break
            want.append(alarm)
            first = alarm[0] + 1
        found = series.level_shifts(values)
        assert [f[:3] for f in found] == want
        assert series.level_shifts(values[:120]) == [f for f in found if f[0] < 120]


def test_shifts_of_channels_and_their_sum(spark):
    day = lambda i: dt.date(2024, 7, 1) + dt.timedelta(days=i)
    rows = [(c, day(i), Decimal(1000 + i * 37 % 101 - 150 * (i >= 60 and c == "meta"))) for c in ("meta", "snap") for i in range(80)]
    rows += [("flat", day(i), Decimal(0)) for i in range(80)]
    found = {r.channel: r for r in series.revenue_level_shifts(spark.createDataFrame(rows, "channel string, date date, revenue decimal(20,2)")).collect()}
    assert found.keys() == {"meta", None}
    r = found["meta"]
    assert (r.direction, r.start_date) == ("drop", day(60)) and r.baseline_mean > 1000 > 950 > r.shifted_mean and r.alarm_date < day(65)
    assert series.level_shifts([5.0] * 40 + [6.0]) == [] and series.level_shifts([]) == []
    assert series.level_shifts([5.0] * 40 + [6.0] + [9.0])[0][:3] == (41, "rise", 41)


def test_carryover_is_recovered(spark):
    rng, rows, scaled = random.Random(5), [], []
    for channel, decay, c in (("meta", 0.6, 12.5), ("snap", 0.0, 3.0)):
        pressure = 0.0
        for i in range(60):
            spend = rng.choice([None, Decimal(-3), Decimal(rng.randint(1, 500))])
            pressure = max(0.0, float(spend or 0)) + decay * pressure
            rows.append((channel, dt.date(2024, 7, 1) + dt.timedelta(days=i), c * pressure**0.5, spend))
    rows += [("none", dt.date(2024, 7, 1), 5.0, None)]
    for times in (1, 2):
        days = spark.createDataFrame([(c, d, times * r, s) for c, d, r, s in rows], "channel string, date date, revenue double, spend decimal(20,2)")
        found = {r.channel: r for r in series.carryover_response_curves(days).collect()}
        assert found.keys() == {"meta", "snap"} and (found["meta"].decay, found["snap"].decay, found["meta"].days) == (0.6, 0.0, 60)
        assert [found["meta"].coefficient, found["snap"].coefficient, found["meta"].r2] == pytest.approx([12.5 * times, 3 * times, 1])
        assert found["meta"].steady_coefficient == pytest.approx(12.5 * times / 0.4**0.5)
