"""Sequential experiment results and restated figures, each against a plain loop over the raw rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.operators import sequential
from adlens.plans import jobs
from adlens.sources.warehouse import Warehouse


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sequential_report_equals_a_loop(spark, data_dir, scratch, sf):
    w = Warehouse(spark, str(data_dir / sf))
    seen, bought = defaultdict(list), defaultdict(list)
    for r in w.exposures.collect():
        seen[r.experiment_id, r.arm, r.unit_id].append(r.exposed_at)
    for r in w.conversions.collect():
        bought[r.unit_id].append(r.converted_at)
    entered, converted, days = defaultdict(list), defaultdict(list), defaultdict(set)
    for (experiment, arm, unit), times in seen.items():
        entered[experiment, arm].append(min(times).date())
        converted[experiment, arm] += [min(t.date() for t in bought[unit] if t >= min(times))] if any(t >= min(times) for t in bought[unit]) else []
        days[experiment] |= {t.date() for t in times}
    found = defaultdict(dict)
    for _ in range(2):  # a rerun adds no row twice
        rows = jobs.experiment_sequential_report(spark, str(data_dir / sf), scratch).collect()
    for r in rows:
        found[r.experiment_id][r.date] = r
    assert found.keys() == days.keys() and len(rows) == sum(len(d) for d in found.values())
    for experiment, own in found.items():
        first, last, p = min(days[experiment]), max(days[experiment]), 1.0
        assert len(own) == (last - first).days + 1
        for day in sorted(own):
            until = lambda events, arm: sum(d <= day for d in events[experiment, arm])
            r, counts = own[day], [until(e, a) for a in ("control", "variant") for e in (entered, converted)]
            assert list(r)[2:6] == counts
            nc, cc, nv, cv = counts
            rate = (cc + cv) / (nc + nv)
            if nc and nv and 0 < rate < 1:
                v, d, t = rate * (1 - rate) * (1 / nc + 1 / nv), cv / nv - cc / nc, 0.0001
                p = min(p, 1 / (math.sqrt(v / (v + t)) * math.exp(d * d * t / (2 * v * (v + t)))))
            assert r.p_value == pytest.approx(p, rel=1e-9) and r.significant == (p < 0.05)


def test_daily_looks_raise_few_false_alarms(spark):
    rng, rows = random.Random(6), []
    for experiment in range(150):
        for unit in range(400):
            at = dt.datetime(2024, 9, 1 + unit // 20, 12)
            rows.append((f"E{experiment}", ("control", "variant")[unit % 2], unit, at, at, at if rng.random() < 0.3 else None))
    results = sequential.sequential_results(spark.createDataFrame(rows, sequential.UNITS), prior_variance=0.01)
    assert results.filter("significant").select("experiment_id").distinct().count() <= 0.08 * 150
