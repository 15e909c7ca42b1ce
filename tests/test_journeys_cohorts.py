"""Multi-touch credits, the channel chain, customer payback and the tests on revenue and geos, each against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from adlens.operators import anomalies, attribution, cohorts, experiments, journeys
from adlens.plans import jobs
from adlens.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.001"))


def test_example_chain():
    steps = {(journeys.START, "meta"): 2, (journeys.START, "google"): 1, ("meta", journeys.CONVERTED): 1, ("meta", "google"): 1, ("google", journeys.CONVERTED): 1, ("google", journeys.LOST): 1}
    assert journeys.removal_effects(steps) == pytest.approx({"meta": 0.75, "google": 0.5})


def test_data_driven_credits_of_given_journeys(feed):
    at = lambda minute: dt.datetime(2024, 9, 1, 10, minute)
    rows = [
        (1, 1, at(0), "meta", "o1"), (2, 1, at(5), "meta", "o1"),  # twice in a row changes nothing
        (4, 2, dt.datetime(2024, 9, 3), "google", "o2"), (3, 2, at(0), "meta", None), (5, 3, at(1), "google", None),
    ]
    found = {r.channel: r for r in journeys.data_driven_attribution(journeys.channel_transitions(feed("touchpoints", rows))).collect()}
    assert [found["meta"].share_pct, found["google"].share_pct] == pytest.approx([60, 40])
    assert [found["meta"].credited_conversions, found["google"].credited_conversions] == pytest.approx([1.2, 0.8])
    lost = journeys.data_driven_attribution(journeys.channel_transitions(feed("touchpoints", rows[4:]))).collect()
    assert [tuple(r) for r in lost] == [("google", None, None, None)]
    assert journeys.data_driven_attribution(journeys.channel_transitions(feed("touchpoints", []))).count() == 0


def test_transitions_equal_ordered_journeys(warehouse):
    paths = defaultdict(list)
    for r in warehouse.touches.collect():
        paths[r.journey_id].append((r.touched_at, r.touch_id, r.channel, r.order_id))
    steps = Counter()
    for path in paths.values():
        end = journeys.CONVERTED if any(order for *_, order in path) else journeys.LOST
        states = [journeys.START, *(channel for _, _, channel, _ in sorted(path)), end]
        steps.update(zip(states, states[1:]))
    found = {(r.source, r.target): r.steps for r in journeys.channel_transitions(warehouse.touches).collect()}
    assert found == steps

    rng, after = random.Random(1), defaultdict(list)  # walks through the chain convert as often as it says
    for (source, target), n in steps.items():
        after[source].append((target, n))

    def converts(without):
        state = journeys.START
        while state not in (journeys.CONVERTED, journeys.LOST):
            state = rng.choices(*zip(*after[state]))[0]
            if state == without:
                return False
        return state == journeys.CONVERTED

    whole = sum(converts(None) for _ in range(20_000))
    channel, effect = max(journeys.removal_effects(steps).items(), key=lambda x: x[1])
    assert 1 - sum(converts(channel) for _ in range(20_000)) / whole == pytest.approx(effect, abs=0.05)


def test_path_credits_equal_a_loop_over_orders(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    w = Warehouse(spark, folder)
    orders = {r.order_id: r for r in w.orders.collect()}
    paths = defaultdict(list)
    for r in w.touches.collect():
        order = orders.get(r.order_id)
        if order and 0 <= (order.order_date - r.touched_at.date()).days <= 28:
            paths[r.order_id].append((r.touched_at, r.touch_id, r.channel))
    want = defaultdict(lambda: [0.0, 0.0])
    for order_id, path in paths.items():
        order, channels = orders[order_id], [c for *_, c in sorted(path)]
        n = len(channels)
        ends = [1.0] if n == 1 else [0.5, 0.5] if n == 2 else [0.4, *[0.2 / (n - 2)] * (n - 2), 0.4]
        models = {"first_touch": [1.0] + [0.0] * (n - 1), "last_touch": [0.0] * (n - 1) + [1.0], "linear": [1 / n] * n, "position_based": ends}
        for model, weights in models.items():
            for channel, weight in zip(channels, weights):
                credit = want[order.order_date.replace(day=1), model, channel]
                credit[0] += weight
                credit[1] += weight * float(order.revenue)
    for _ in range(2):  # a rerun changes nothing
        found = jobs.multi_touch_attribution(spark, folder, scratch).collect()
        assert len(found) == len(want) > 20
        for r in found:
            assert [r.credited_orders, r.credited_revenue] == pytest.approx(want[r.month, r.model, r.channel], abs=1e-6)


def test_payback_equals_a_loop_over_customers(warehouse):
    month = lambda d: d.replace(day=1)
    bought, customers = defaultdict(list), {r.customer_id: r for r in warehouse.customers.collect()}
    for r in warehouse.orders.collect():
        if r.customer_id != "GUEST":
            bought[r.customer_id].append((r.order_date, r.revenue))
    start = month(min(d for own in bought.values() for d, _ in own))
    size, active, revenue = Counter(), defaultdict(set), Counter()
    for customer, own in bought.items():
        known = customers.get(customer)
        first = min([d for d, _ in own] + ([known.first_order_date] if known and known.first_order_date else []))
        cohort = (month(first), known.acquisition_channel if known else None)
        if cohort[0] < start:
            continue
        size[cohort] += 1
        for day, paid in own:
            key = (*cohort, (day.year - first.year) * 12 + day.month - first.month)
            active[key].add(customer)
            revenue[key] += paid
    spend = Counter()
    for r in warehouse.ads.collect():
        spend[month(r.date), r.channel] += r.spend
    found = cohorts.customer_payback(warehouse.orders, warehouse.customers, warehouse.ads).collect()
    assert len(found) == len(active) > 10
    for r in found:
        cohort = (r.cohort_month, r.channel)
        so_far = sum(v for k, v in revenue.items() if k[:2] == cohort and k[2] <= r.months_since)
        assert (r.customers, r.active_customers, r.revenue, r.cumulative_revenue) == (size[cohort], len(active[*cohort, r.months_since]), revenue[*cohort, r.months_since], so_far)
        assert r.acquisition_spend == spend.get(cohort)
        if r.acquisition_spend:
            assert abs(r.payback_ratio - so_far / r.acquisition_spend) <= Decimal("0.005")


def test_revenue_test_equals_the_formula(feed):
    rng, rows, values = random.Random(2), [], {"control": [], "variant": []}
    for unit in range(300):
        arm = ("control", "variant")[unit % 2]
        paid = rng.choice([None, None, None, 20.0, 55.5])
        values[arm].append(paid or 0.0)
        rows.append((unit, "E1", unit, arm, dt.datetime(2024, 9, 1), paid is not None, paid and Decimal(paid)))
    rows += [(900, "E2", 1, "control", dt.datetime(2024, 9, 1), True, Decimal(9)), (901, "E3", 1, "variant", dt.datetime(2024, 9, 1), None, None)]
    found = {r.experiment_id: r for r in experiments.revenue_significance(feed("exposures", rows)).collect()}
    means = {a: statistics.mean(v) for a, v in values.items()}
    error = math.sqrt(sum(statistics.variance(v) / len(v) for v in values.values()))
    difference, r = means["variant"] - means["control"], found["E1"]
    assert [r.difference, r.standard_error, r.ci_low, r.ci_high] == pytest.approx([difference, error, difference - 1.959964 * error, difference + 1.959964 * error])
    p = math.erfc(abs(difference / error) / math.sqrt(2))
    assert r.p_value == pytest.approx(p, abs=5.1e-5) and r.significant == (p < 0.05)
    assert found["E2"].control_rpv == 9 and found["E3"].variant_rpv == 0
    assert found["E2"].standard_error is None and found["E2"].significant is None and found["E2"].variant_rpv is None


def test_planned_power_of_a_worked_example(spark):
    arms = spark.createDataFrame([("E1", 10_000, 400, 10_000, 400, None, None, 20), ("E2", 0, 0, 5, 1, None, None, 1), ("E3", 9, 0, 5, 1, None, None, 1)], experiments.ARMS)
    found = {(r.experiment_id, r.effect): r for r in experiments.planned_power_audit(arms).collect()}
    r = found["E1", 0.005]
    assert (r.required_per_arm, r.underpowered) == (24_112, True) and [r.shortfall, r.detectable_effect] == pytest.approx([2.4112, 0.007764], abs=1e-6)
    assert found["E2", 0.01].shortfall is None and found["E3", 0.01].detectable_effect is None and len(found) == 6


def test_balance_before_the_test(feed):
    start, end = dt.date(2024, 9, 10), dt.date(2024, 9, 20)
    holdout = feed("geo_holdout", [("T1", "meta", f"g{i}", i > 2, 10, Decimal(1), Decimal(0), start, end) for i in range(1, 6)] + [("T2", "tiktok", "none", True, 1, None, Decimal(0), start, end)])
    before = [("g1", 100, 300), ("g2", 100, 500), ("g3", 50, 100), ("g4", 50, 150), ("g5", 0, 10)]
    days = [(g, start - dt.timedelta(days=1), n, Decimal(r)) for g, n, r in before] + [("g1", start - dt.timedelta(days=2), 7, None), ("g1", start - dt.timedelta(days=3), -1, Decimal(5))]
    later = [("g1", start, 10**6, Decimal(10**6)), ("g3", end, 9, Decimal(9))]
    for some in (days, days + later):  # days of the test itself change nothing
        found = {r.test_id: r for r in attribution.holdout_pre_period_balance(holdout, feed("geo_daily_revenue", some)).collect()}
        r = found["T1"]
        assert (r.exposed_geos, r.holdout_geos, r.exposed_users, r.holdout_users) == (2, 2, 200, 100)
        assert [r.exposed_rpu, r.holdout_rpu, r.gap_pct] == pytest.approx([4.0, 2.5, 60.0])
        assert r.standardised_gap == pytest.approx(1.5 / math.sqrt((2 + 0.5) / 2))
        assert tuple(found["T2"])[2:] == (0, 0, 0, 0, None, None, None, None)


def test_a_planted_drop_is_traced_to_its_campaign(feed):
    rows, number = [], 0
    for day in range(1, 13):
        for channel, campaign, revenue in (("meta", "C1", 500), ("meta", "C2", 300), ("google", "C3", 400)):
            conversions = 20
            if day == 10 and campaign == "C1":
                revenue, conversions = 20, 1
            if day == 10 and campaign == "C2":
                continue
            number += 1
            rows.append((number, dt.date(2024, 9, day), campaign, channel, 1000, 100, Decimal(10), 500, Decimal(2), conversions, Decimal(revenue + day % 3), dt.datetime(2024, 9, 28)))
    ads = feed("fact_ad_performance", rows)
    panel = anomalies.channel_day_metrics(ads)
    scored = anomalies.channel_rolling_anomalies(panel)
    flagged = {(r.channel, r.date.day) for r in scored.filter("is_anomaly").collect()}
    assert flagged == {("meta", 10), (None, 10)}
    total = {r.date: tuple(r)[1:] for r in anomalies.rolling_anomalies(anomalies.daily_totals(panel)).collect()}
    assert {r.date: tuple(r)[2:] for r in scored.filter("channel is null").collect()} == total
    trace = {r.campaign_id: r for r in anomalies.anomaly_campaign_trace(anomalies.campaign_day_metrics(ads), scored).collect()}
    assert [(trace[c].change_rank, trace[c].revenue_change, trace[c].is_suspect) for c in ("C1", "C2", "C3")] == [(1, -479, True), (2, -300, False), (1, 1, False)]
    assert trace["C2"].after_spend == 0 and trace["C2"].cvr_change_pct is None and trace["C1"].cvr_change_pct == pytest.approx(-95)
