import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest

from adlens.functions import erfc
from adlens.operators import attribution as T
from adlens.operators import experiments as E
from adlens.sources import loaders as L

GOLDEN_ARMS = [
    ("button", 24380, 976, 24412, 1044, None, None, 7),
    ("shipping", 8921, 285, 8876, 345, 84.20, 81.60, 3),
    ("recommendations", 31240, 1202, 28930, 1191, None, None, 14),
    ("empty", 0, 0, 10, 0, None, None, 20),
    ("no_conversions", 100, 0, 100, 0, None, None, 20),
]


@pytest.fixture
def arms(spark):
    return spark.createDataFrame(GOLDEN_ARMS, E.ARMS)


def by_id(df):
    return {r.experiment_id: r for r in df.collect()}


def test_erfc_matches_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 1.5, 1.999, 2.0, 2.5, 3.0, 5.0, 8.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", erfc("x").alias("e"))
    for r in df.collect():
        assert r.e == pytest.approx(math.erfc(r.x), rel=1e-12, abs=1e-300)


def test_ztest_golden_values(arms):
    z = by_id(E.conversion_ztest(arms))
    assert (z["button"].control_cvr, z["button"].variant_cvr, z["button"].lift_pp, z["button"].lift_pct) == (
        4.003, 4.277, 0.273, 6.8)
    assert (z["button"].z_score, z["button"].p_value, z["button"].significant) == (1.515, 0.1297, False)
    assert (z["shipping"].z_score, z["shipping"].p_value, z["shipping"].significant) == (2.499, 0.0125, True)
    assert (z["recommendations"].z_score, z["recommendations"].p_value) == (1.688, 0.0914)
    assert z["empty"].z_score is None and z["empty"].significant is None
    assert z["no_conversions"].p_value is None and z["no_conversions"].lift_pct is None


def test_swapping_arms_negates_z(spark):
    a = spark.createDataFrame([("x", 24380, 976, 24412, 1044, None, None, 7)], E.ARMS)
    b = spark.createDataFrame([("x", 24412, 1044, 24380, 976, None, None, 7)], E.ARMS)
    za = E.conversion_ztest(a).collect()[0]
    zb = E.conversion_ztest(b).collect()[0]
    assert za.z_score == -zb.z_score and za.p_value == zb.p_value


def test_srm_golden_values(arms):
    s = by_id(E.sample_ratio_check(arms))
    assert (s["button"].chi2, s["button"].p_value, s["button"].srm_detected) == (0.021, 0.8848, False)
    assert (s["shipping"].chi2, s["shipping"].control_share_pct) == (0.1138, 50.1)
    assert (s["recommendations"].chi2, s["recommendations"].srm_detected) == (88.6837, True)
    assert s["recommendations"].control_share_pct == 51.9


def test_sample_size_and_power(spark, arms):
    base = spark.createDataFrame([("b", 100, 4, 100, 4, None, None, 1)], E.ARMS)
    plan = E.sample_size_plan(base, [0.005]).collect()[0]
    assert plan.required_per_arm == 24112
    p = by_id(E.power_audit(E.conversion_ztest(arms), arms))
    assert [p[k].required_per_arm for k in ("button", "shipping", "recommendations")] == [80939, 10139, 80266]
    assert p["button"].underpowered and p["no_conversions"].required_per_arm is None


def test_revenue_per_visitor_golden(arms):
    r = by_id(E.revenue_per_visitor(arms))["shipping"]
    assert (r.control_rpv, r.variant_rpv, r.rpv_change_pct, r.monthly_impact) == (2.69, 3.172, 17.9, 24087.69)


def test_audit_verdicts(arms):
    z = E.conversion_ztest(arms)
    a = by_id(E.experiment_audit(arms, z, E.sample_ratio_check(arms), E.power_audit(z, arms), E.revenue_per_visitor(arms)))
    assert (a["button"].verdict, a["shipping"].verdict, a["recommendations"].verdict) == (
        "DO_NOT_SHIP", "DO_NOT_SHIP", "INVALID")
    assert a["shipping"].reasons == "short, underpowered"
    assert a["recommendations"].reasons.startswith("srm")


def test_arms_from_exposure_log(feed):
    t = dt.datetime(2024, 9, 2, 10)
    log = feed("exposures", [
        (1, "E", 1, "control", t, False, None),
        (2, "E", 1, "control", t + dt.timedelta(days=2), True, D("30.00")),
        (3, "E", 1, "control", t + dt.timedelta(days=2), True, D("10.00")),
        (3, "E", 1, "control", t + dt.timedelta(days=2), True, D("10.00")),
        (4, "E", 2, "Variant ", t, None, None),
        (5, "E", 3, "variant", t + dt.timedelta(days=4), True, None),
        (6, "E", 2, "control", t, False, None),
    ])
    exposures = L.load_exposures(log).table
    r = E.experiment_arms(exposures).collect()[0]
    assert (r.control_n, r.control_conv, r.variant_n, r.variant_conv) == (2, 1, 2, 1)
    assert r.control_aov == 40.0 and r.variant_aov is None and r.duration_days == 5
    c = E.experiment_contamination(exposures).collect()[0]
    assert (c.units, c.crossed_units, c.crossed_pct) == (3, 1, 33.33)


REFERENCE_PORTFOLIO = [
    ("tiktok", 2.12, 180.0, 150_000.0, 700_000.0, 261_000.0),
    ("google", 0.93, 120.0, 200_000.0, 500_000.0, 395_000.0),
    ("meta", 0.61, 110.0, 200_000.0, 600_000.0, 799_000.0),
    ("snap", 0.45, 80.0, 50_000.0, 150_000.0, 274_000.0),
]
PORTFOLIO = (
    "portfolio_id string, channel string, iroas double, scale double, min_spend double, "
    "max_spend double, current_spend double, budget double"
)


def portfolio(spark, budgets):
    rows = [(pid, *c, b) for pid, b in budgets.items() for c in REFERENCE_PORTFOLIO]
    return spark.createDataFrame(rows, PORTFOLIO)


def bisect_level(channels, budget):
    lo, hi = 0.0, 1.0
    spend = lambda t: sum(min(max(a * a * t, l), h) for a, l, h in channels)
    top = sum(h for _, _, h in channels)
    while spend(hi) < min(budget, top) * (1 - 1e-12):
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if spend(mid) < budget else (lo, mid)
    return [min(max(a * a * hi, l), h) for a, l, h in channels]


def random_portfolios(seed=7, count=200):
    rng = random.Random(seed)
    rows, specs = [], {}
    for i in range(count):
        chans = [(rng.uniform(0.1, 5.0), rng.uniform(10.0, 500.0), rng.choice([0.0, rng.uniform(0.0, 5e4)]),
                  rng.uniform(1.0, 4e5)) for _ in range(rng.randint(1, 8))]
        spec = [(ir * sc, lo, lo + width) for ir, sc, lo, width in chans]
        share = rng.choice([0.0, 1.0, rng.random(), rng.random()])
        budget = sum(lo for _, lo, _ in spec) + share * sum(h - lo for _, lo, h in spec)
        specs[f"P{i}"] = (spec, budget)
        for j, (ir, sc, lo, width) in enumerate(chans):
            rows.append((f"P{i}", f"c{j}", ir, sc, lo, lo + width, None, budget))
    return rows, specs


def test_holdout_incrementality_and_comparison(feed, spark):
    d = dt.date(2024, 10, 1)
    raw = feed("geo_holdout", [
        ("T1", "Meta", "G1", False, 100, D("500.00"), D("100.00"), d, d),
        ("T1", "meta", "G2", True, 50, D("200.00"), D("0.00"), d, d),
        ("T1", "meta", "G3", False, 10, None, D("5.00"), d, d),
        ("T2", "snap", "G1", False, 10, D("10.00"), D("0.00"), d, d),
        ("T2", "snap", "G2", True, 0, D("0.00"), D("0.00"), d, d),
    ])
    inc = {r.test_id: r for r in T.holdout_incrementality(L.load_geo_holdout(raw).table).collect()}
    assert inc["T1"].channel == "meta" and inc["T1"].lift_per_user == pytest.approx(1.0)
    assert inc["T1"].incremental_revenue == pytest.approx(100.0) and inc["T1"].iroas == pytest.approx(1.0)
    assert inc["T2"].holdout_rpu is None and inc["T2"].iroas is None
    shares = spark.createDataFrame([("meta", D("10.00"), 1, D("40.0")), ("google", D("15.00"), 1, D("60.0"))],
                                   T.LAST_CLICK)
    cmp = {r.channel: r for r in T.attribution_comparison(shares, T.holdout_incrementality(L.load_geo_holdout(raw).table)).collect()}
    assert cmp["meta"].incremental_share_pct == 100.0 and cmp["meta"].gap_pp == 60.0 and cmp["meta"].under_credited
    assert cmp["google"].incremental_share_pct is None and cmp["google"].under_credited is None
