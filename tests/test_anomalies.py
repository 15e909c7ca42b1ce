import datetime as dt
from decimal import Decimal as D

import pandas as pd
import pytest

from adlens.operators import anomalies as A
from adlens.sources import loaders as L

START = dt.date(2024, 7, 1)
T0 = dt.datetime(2024, 12, 31)


def daily(spark, values, channel="meta"):
    rows = [(START + dt.timedelta(days=i), channel, D(str(v)), 1, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, A.DAILY_REVENUE)


def test_trailing_scores_use_rounded_previous_rows(spark):
    scores = A.trailing_revenue_scores(daily(spark, [100, 102, 98, 101, 99, 100, 100, 60])).orderBy("date").collect()
    assert len(scores) == 7
    last = scores[-1]
    assert (last.trailing_mean, last.trailing_sd, last.z_score, last.pct_vs_mean) == (
        D("100.00"), D("1.29"), D("-31.01"), D("-40.0"),
    )
    assert scores[1].z_score == D("-2.13")
    alerts = A.revenue_alerts(A.trailing_revenue_scores(daily(spark, [100, 102, 98, 101, 99, 100, 100, 60])))
    assert [(r.date.day, r.alert_level) for r in alerts.collect()] == [(8, "ANOMALY"), (3, "ANOMALY")]


def test_warning_level(spark):
    alerts = A.revenue_alerts(A.trailing_revenue_scores(daily(spark, [100, 102, 98, 101, 99, 100, 100, 98])))
    out = [(r.date.day, r.z_score, r.alert_level) for r in alerts.collect()]
    assert (8, D("-1.55"), "WARNING") in out


@pytest.mark.parametrize("second,level", [(60, "FLAG"), (72, "NORMAL"), (75, None)])
def test_two_row_series_grades_on_pct_only(spark, second, level):
    alerts = A.revenue_alerts(A.trailing_revenue_scores(daily(spark, [100, second]))).collect()
    assert [r.alert_level for r in alerts] == ([level] if level else [])
    assert all(r.z_score is None for r in alerts)


def test_null_channel_is_its_own_series(spark):
    rows = [(START + dt.timedelta(days=i), ch, D("10"), 1, None) for i in range(3) for ch in ("meta", None)]
    scores = A.trailing_revenue_scores(spark.createDataFrame(rows, A.DAILY_REVENUE)).collect()
    assert sorted((r.channel or "", r.date.day) for r in scores) == [("", 2), ("", 3), ("meta", 2), ("meta", 3)]


def totals(spark, values):
    rows = [(START + dt.timedelta(days=i), D(str(v)), D("1")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, A.DAILY_TOTALS)


def test_rolling_anomalies_match_pandas(spark):
    values = [100, 102, 98, 101, 99, 100, 100, 60, 103, 97, 100, 250, 99]
    got = A.rolling_anomalies(totals(spark, values)).orderBy("date").toPandas()
    s = pd.Series([float(v) for v in values])
    mean, sd = s.rolling(7).mean(), s.rolling(7).std()
    z = (s - mean) / sd
    pd.testing.assert_series_equal(got["rolling_mean"], mean, check_names=False)
    pd.testing.assert_series_equal(got["rolling_sd"], sd, check_names=False)
    pd.testing.assert_series_equal(got["z_score"], z, check_names=False)
    assert got["is_anomaly"].tolist() == (z < -2.0).tolist()
    assert round(got["z_score"][7], 4) == -2.2596


def test_unreachable_threshold_is_rejected(spark):
    with pytest.raises(ValueError):
        A.rolling_anomalies(totals(spark, [1, 2, 3]), window=5)


def test_constant_series_has_no_anomaly(spark):
    scored = A.rolling_anomalies(totals(spark, [100] * 10))
    assert scored.filter("is_anomaly").count() == 0
    assert all(r.z_score is None for r in scored.collect())
    assert A.first_anomaly(scored).count() == 0


def ad(pid, day, channel, clicks, conversions, revenue, spend=D("100.00"), frequency=D("2.00")):
    return (pid, day, "C1", channel, 10_000, clicks, spend, 5000, frequency, conversions, D(str(revenue)), T0)


def test_planted_conversion_drop_is_traced_to_its_channel(feed, spark):
    rows, pid = [], 0
    for i in range(14):
        day = START + dt.timedelta(days=i)
        meta_conv = 10 if i == 10 else 40
        for channel, conv in (("meta", meta_conv), ("google", 30), ("snap", 20)):
            pid += 1
            rows.append(ad(pid, day, channel, 1000, conv, conv * 90 + (i % 3)))
    ads = L.load_ad_performance(feed("fact_ad_performance", rows)).table
    panel = A.channel_day_metrics(ads)
    scored = A.rolling_anomalies(A.daily_totals(panel))
    first = A.first_anomaly(scored).collect()
    assert [r.date for r in first] == [START + dt.timedelta(days=10)]
    iso = {r.channel: r for r in A.isolate_channels(panel, A.first_anomaly(scored)).collect()}
    assert iso["meta"].is_suspect and not iso["google"].is_suspect and not iso["snap"].is_suspect
    assert iso["meta"].cvr_change_pct == pytest.approx(-75.0)
    evidence = A.suspect_evidence(panel, A.first_anomaly(scored), A.hypotheses_frame(spark)).collect()
    by = {r.hypothesis: r for r in evidence}
    assert by["tracking"].before == pytest.approx(0.04) and by["tracking"].after == pytest.approx(0.01)
    assert by["fatigue"].before is None and by["fatigue"].change_pct is None


def test_no_anomaly_gives_empty_drilldown(feed, spark):
    rows = [ad(i, START + dt.timedelta(days=i), "meta", 1000, 40, 3600) for i in range(10)]
    panel = A.channel_day_metrics(L.load_ad_performance(feed("fact_ad_performance", rows)).table)
    anomaly = A.first_anomaly(A.rolling_anomalies(A.daily_totals(panel)))
    assert A.isolate_channels(panel, anomaly).count() == 0
    assert A.suspect_evidence(panel, anomaly, A.hypotheses_frame(spark)).count() == 0


def test_daily_revenue_counts_spend_once(feed):
    day = START
    ads = L.load_ad_performance(feed("fact_ad_performance", [ad(1, day, "meta", 10, 1, 1)])).table
    orders = L.load_orders(feed("fact_orders", [
        (f"O{i}", day, "U", D("10.00"), "meta", None, True, None, 7, T0) for i in range(3)
    ] + [("O9", day, "U", D("5.00"), None, None, True, None, 7, T0)])).table
    out = {r.channel: (r.revenue, r.orders, r.spend) for r in A.daily_channel_revenue(orders, ads).collect()}
    assert out == {"meta": (D("30.00"), 3, D("100.00")), None: (D("5.00"), 1, None)}


def test_filled_calendar_includes_days_without_orders(feed):
    orders = L.load_orders(feed("fact_orders", [
        ("O1", START, "U", D("10.00"), "meta", None, True, None, 7, T0),
        ("O2", START + dt.timedelta(days=3), "U", D("4.00"), "snap", None, True, None, 7, T0),
        ("O3", START + dt.timedelta(days=4), "U", D("4.00"), None, None, True, None, 7, T0),
    ])).table
    ads = L.load_ad_performance(feed("fact_ad_performance", [ad(1, START, "meta", 1, 1, 1)])).table
    out = A.daily_channel_revenue_filled(A.channel_sales(orders), ads).collect()
    assert len(out) == 10
    meta = sorted((r.date.day, r.revenue, r.orders) for r in out if r.channel == "meta")
    assert meta[0] == (1, D("10.00"), 1) and meta[1] == (2, D("0.00"), 0)


def test_metric_bands(spark):
    rows = [(START + dt.timedelta(days=i), "meta", D("1"), 1, 1, D("0.1"), D(v), 1, D("1"), D("1"), D("1"))
            for i, v in enumerate(["0.0100", "0.0300"])]
    band = A.metric_bands(spark.createDataFrame(rows, A.PANEL)).collect()[0]
    assert band.mean == pytest.approx(0.02) and band.lower == pytest.approx(0.02 - 0.0141421356)
