"""Scheduled jobs: load the feeds, publish result tables, return the headline report.

Every job takes a session, the folder of raw feeds and an optional ``warehouse``
folder for its tables (by default a fresh folder under the cluster's shared
checkpoint directory).  Loaded facts are written once, partitioned by business
date, and the reports read them back, so each report prunes to its months at the
scan and no job recomputes a load.  A rerun merges what is new into the facts and replaces the results.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import conform
from adlens.operators import anomalies as A
from adlens.operators import attribution as T
from adlens.operators import budget as B
from adlens.operators import cohorts as C
from adlens.operators import experiments as E
from adlens.operators import forecasts as V
from adlens.operators import journeys as J
from adlens.operators import reporting as R
from adlens.operators import restatements as H
from adlens.operators import sequential as Q
from adlens.plans.tables import (
    add_new, merge_orders, noted_days, note_days, publish, publish_loaded, quarantine, read_orders, read_typed, replace_partitions, strike_days, upsert_campaigns,
)
from adlens.sources import loaders as L
from adlens.sources.schemas import FEEDS
from adlens.sources.storage import default_warehouse, table_exists
from adlens.sources.warehouse import Warehouse


def _folder(spark: SparkSession, warehouse: str | None, job: str) -> str:
    return warehouse or default_warehouse(spark, job)


def _journal(out: str) -> str:
    """Where every job that shares the tables under ``out`` notes the days it changed, for ``daily_revenue_monitor``."""
    return os.path.join(out, "_days_to_refresh")


def load_ads(spark: SparkSession, feeds: str, out: str) -> DataFrame:
    """Add new delivery rows to the table under ``out`` and return it."""
    loaded = L.load_ad_performance(Warehouse(spark, feeds).raw("fact_ad_performance"))
    return read_typed(spark, add_new(loaded, out, "ad_performance", "perf_id", "date", _journal(out)), FEEDS["fact_ad_performance"])


def load_order_table(spark: SparkSession, feeds: str, out: str) -> DataFrame:
    """Merge the order feed into the table under ``out`` and return it."""
    path = os.path.join(out, "orders")
    bad, _ = merge_orders(spark, path, Warehouse(spark, feeds).raw("fact_orders"), _journal(out))
    quarantine(bad, out, "orders")
    return read_orders(spark, path)


def load_facts(spark: SparkSession, feeds: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Bring both fact tables up to date and return them."""
    return load_ads(spark, feeds, out), load_order_table(spark, feeds, out)


def load_campaign_table(spark: SparkSession, feeds: str, out: str) -> DataFrame:
    loaded = L.load_campaigns(Warehouse(spark, feeds).raw("dim_campaigns"))
    return read_typed(spark, upsert_campaigns(loaded, out, "campaigns"), FEEDS["dim_campaigns"])


def monthly_channel_report(
    spark: SparkSession, feeds: str, warehouse: str | None = None, base=R.BASE_MONTH, current=R.CURRENT_MONTH
) -> DataFrame:
    """Month-over-month channel report; publishes channel KPIs for every month and the comparison."""
    out = _folder(spark, warehouse, "monthly_channel_report")
    ads, orders = load_facts(spark, feeds, out)
    publish(R.channel_monthly_kpis(ads, orders, None), os.path.join(out, "channel_kpis"), "month")
    kpis = read_typed(spark, os.path.join(out, "channel_kpis"), R.CHANNEL_KPIS)
    path = os.path.join(out, "channel_comparison")
    publish(R.channel_period_comparison(kpis, base, current), path)
    return read_typed(spark, path, R.CHANNEL_COMPARISON).orderBy(F.asc_nulls_last("revenue_delta"), "channel")


def campaign_health_report(spark: SparkSession, feeds: str, warehouse: str | None = None, period=R.CURRENT_MONTH) -> DataFrame:
    """Monthly campaign audit: quartiles, over-claims and off-objective spend from one load."""
    out = _folder(spark, warehouse, "campaign_health_report")
    ads, orders = load_facts(spark, feeds, out)
    campaigns = load_campaign_table(spark, feeds, out)
    publish(R.campaign_monthly_kpis(ads, campaigns, orders), os.path.join(out, "campaign_kpis"), "month")
    kpis = read_typed(spark, os.path.join(out, "campaign_kpis"), R.CAMPAIGN_KPIS)
    publish(R.campaign_cpa_quartiles(kpis, period), os.path.join(out, "cpa_quartiles"))
    publish(R.objective_mismatch(kpis, campaigns, period), os.path.join(out, "objective_mismatch"))
    path = os.path.join(out, "platform_reconciliation")
    publish(R.platform_reconciliation(ads, campaigns, orders, period), path)
    return read_typed(spark, path, R.RECONCILIATION).orderBy(F.desc_nulls_last("conversion_ratio"), "campaign_id")


def cohort_report(
    spark: SparkSession, feeds: str, warehouse: str | None = None, base=R.BASE_MONTH, current=R.CURRENT_MONTH
) -> DataFrame:
    """New-versus-returning mix for every month, and the share-drop alert between two months."""
    out = _folder(spark, warehouse, "cohort_report")
    ads, orders = load_facts(spark, feeds, out)
    publish(R.cohort_monthly_mix(ads, orders, None), os.path.join(out, "cohort_mix"), "month")
    mix = read_typed(spark, os.path.join(out, "cohort_mix"), R.COHORT_MIX)
    path = os.path.join(out, "cohort_comparison")
    publish(R.cohort_period_comparison(mix, base, current), path)
    return read_typed(spark, path, R.COHORT_COMPARISON).orderBy(F.asc_nulls_last("share_change_pp"), "channel")


def daily_revenue_monitor(
    spark: SparkSession, feeds: str, warehouse: str | None = None, changed_since: dt.datetime | None = None
) -> DataFrame:
    """Refresh channel-day revenue and republish the graded alerts.

    Only days whose orders or delivery rows changed are computed again, among them the day that a re-sent
    order left; ``changed_since`` adds the days of all rows that arrived after it.  The alert
    table is then rebuilt from the small channel-day table, so an alert invalidated
    by a late order disappears and none is ever written twice.
    """
    out = _folder(spark, warehouse, "daily_revenue_monitor")
    journal, daily_path = _journal(out), os.path.join(out, "daily_channel_revenue")
    ads, orders = load_facts(spark, feeds, out)
    if changed_since is not None:
        for rows, day in ((orders, "order_date"), (ads, "date")):
            note_days(rows.filter(F.col("loaded_at") > F.lit(changed_since)).select(day).distinct(), journal)
    if table_exists(spark, daily_path):
        noted = noted_days(spark, journal)
        days = [row.day for row in noted.collect()]  # at most one for each day of the tables
        if days:
            fresh = A.daily_channel_revenue(orders.filter(F.col("order_date").isin(days)), ads.filter(F.col("date").isin(days)))
            replace_partitions(fresh.checkpoint(), daily_path, "date", noted.toDF("date"))
    else:
        publish(A.daily_channel_revenue(orders, ads), daily_path, "date")
    strike_days(spark, journal)
    alerts_path = os.path.join(out, "revenue_alerts")
    publish(A.revenue_alerts(A.trailing_revenue_scores(read_typed(spark, daily_path, A.DAILY_REVENUE))), alerts_path)
    return read_typed(spark, alerts_path, A.ALERTS).orderBy(F.asc_nulls_last("z_score"), "date", "channel")


def anomaly_drilldown(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """First day whose total platform revenue dropped, traced to the channels whose CVR moved."""
    out = _folder(spark, warehouse, "anomaly_drilldown")
    ads = load_ads(spark, feeds, out)
    publish(A.channel_day_metrics(ads), os.path.join(out, "channel_day_panel"), "date")
    panel = read_typed(spark, os.path.join(out, "channel_day_panel"), A.PANEL)
    publish(A.rolling_anomalies(A.daily_totals(panel)), os.path.join(out, "scored_daily_totals"))
    scored = read_typed(spark, os.path.join(out, "scored_daily_totals"), A.ROLLING)
    path = os.path.join(out, "channel_isolation")
    publish(A.isolate_channels(panel, A.first_anomaly(scored)), path)
    return read_typed(spark, path, A.ISOLATION)


EXPERIMENT_REPORT = (
    "experiment_id string, control_n bigint, control_conv bigint, variant_n bigint, variant_conv bigint, "
    "p_value double, significant boolean, srm_detected boolean, underpowered boolean, "
    "rpv_change_pct double, verdict string, reasons string"
)


def experiment_audit_report(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Audit every experiment of the exposure log and publish arms and verdicts."""
    out = _folder(spark, warehouse, "experiment_audit_report")
    w = Warehouse(spark, feeds)
    path = add_new(L.load_exposures(w.raw("exposures")), out, "exposures", "exposure_id", "experiment_id")
    exposures = read_typed(spark, path, FEEDS["exposures"])
    publish(E.experiment_arms(exposures), os.path.join(out, "experiment_arms"))
    arms = read_typed(spark, os.path.join(out, "experiment_arms"), E.ARMS)
    z = E.conversion_ztest(arms)
    srm = E.sample_ratio_check(arms)
    power = E.power_audit(z, arms)
    rpv = E.revenue_per_visitor(arms)
    report = (
        arms.select("experiment_id", "control_n", "control_conv", "variant_n", "variant_conv")
        .join(z.select("experiment_id", "p_value", "significant"), "experiment_id", "left")
        .join(srm.select("experiment_id", "srm_detected"), "experiment_id", "left")
        .join(power.select("experiment_id", "underpowered"), "experiment_id", "left")
        .join(rpv.select("experiment_id", "rpv_change_pct"), "experiment_id", "left")
        .join(E.experiment_audit(arms, z, srm, power, rpv), "experiment_id", "left")
    )
    path = os.path.join(out, "experiment_audit")
    publish(conform(report, EXPERIMENT_REPORT), path)
    return read_typed(spark, path, EXPERIMENT_REPORT)


REALLOCATION = (
    "portfolio_id string, channel string, status string, current_spend double, optimal_spend double, "
    "uplift double, marginal_roas double"
)


def budget_reallocation(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Solve every portfolio; publish the allocation with status and the reallocation summary."""
    out = _folder(spark, warehouse, "budget_reallocation")
    w = Warehouse(spark, feeds)
    path = publish_loaded(
        L.load_portfolios(w.raw("portfolio_channels"), w.raw("portfolio_budgets")), out, "portfolios"
    )
    portfolios = read_typed(spark, path, FEEDS["portfolio_channels"] + ", budget double")
    publish(B.allocate_budget(portfolios), os.path.join(out, "allocation"))
    allocation = read_typed(spark, os.path.join(out, "allocation"), B.ALLOCATION)
    summary = B.reallocation_summary(allocation, portfolios)
    publish(summary, os.path.join(out, "reallocation_summary"))
    summary = read_typed(spark, os.path.join(out, "reallocation_summary"), B.SUMMARY)
    marginal = B.marginal_roas(allocation, portfolios)
    report = (
        allocation.select("portfolio_id", "channel", "status")
        .join(summary.select("portfolio_id", "channel", "current_spend", "optimal_spend", "uplift"),
              ["portfolio_id", "channel"], "left")
        .join(marginal.select("portfolio_id", "channel", "marginal_roas"), ["portfolio_id", "channel"], "left")
    )
    return conform(report, REALLOCATION)


def attribution_report(spark: SparkSession, feeds: str, warehouse: str | None = None, period="2024-10-01") -> DataFrame:
    """Last-click against holdout incrementality per channel; publishes per-test results."""
    out = _folder(spark, warehouse, "attribution_report")
    w = Warehouse(spark, feeds)
    orders = load_order_table(spark, feeds, out)
    holdout_path = publish_loaded(L.load_geo_holdout(w.raw("geo_holdout")), out, "geo_holdout")
    holdout = read_typed(spark, holdout_path, FEEDS["geo_holdout"])
    publish(T.holdout_incrementality(holdout), os.path.join(out, "incrementality"))
    inc = read_typed(spark, os.path.join(out, "incrementality"), T.INCREMENTALITY)
    path = os.path.join(out, "attribution_comparison")
    publish(T.attribution_comparison(T.last_click_share(orders, period), inc), path)
    return read_typed(spark, path, T.COMPARISON)


HOLDOUT_ALLOCATION = (
    "portfolio_id string, channel string, iroas double, scale double, calibrated boolean, "
    "current_spend double, optimal_spend double, optimal_revenue double, status string"
)


def holdout_to_allocation(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Holdout-measured iROAS calibrates each channel's curve; every portfolio is then re-solved.

    One job: the geo tests give each channel's incremental return per euro, the
    portfolio curves are rescaled to pass through it at current spend, and the
    calibrated portfolios go through the same allocator as the planned ones.
    """
    out = _folder(spark, warehouse, "holdout_to_allocation")
    w = Warehouse(spark, feeds)
    measured = T.channel_incrementality(T.holdout_incrementality(w.holdout))
    calibrated = B.calibrate_response(w.portfolios, measured)
    publish(calibrated, os.path.join(out, "calibrated_portfolios"))
    portfolios = read_typed(spark, os.path.join(out, "calibrated_portfolios"), B.CALIBRATED)
    allocation = B.allocate_budget(portfolios)
    report = portfolios.join(allocation, ["portfolio_id", "channel"])
    path = os.path.join(out, "calibrated_allocation")
    publish(conform(report, HOLDOUT_ALLOCATION), path)
    return read_typed(spark, path, HOLDOUT_ALLOCATION)


def merge_late_orders(
    spark: SparkSession, feeds: str, warehouse: str | None = None, cutoff=dt.datetime(2024, 11, 1)
) -> DataFrame:
    """Build the order table from rows that arrived by ``cutoff``, then merge the later ones.

    The result equals loading the whole feed at once, for any cutoff, and merging
    the same late batch again changes nothing.
    """
    out = _folder(spark, warehouse, "merge_late_orders")
    raw = Warehouse(spark, feeds).raw("fact_orders")
    table = os.path.join(out, "orders")
    early = L.load_orders(raw.filter(F.col("loaded_at") <= F.lit(cutoff)))
    publish_loaded(early, out, "orders", "order_date")
    bad, _ = merge_orders(spark, table, raw.filter(F.col("loaded_at") > F.lit(cutoff)))
    publish(bad, os.path.join(out, "late_orders_quarantine"))
    return read_orders(spark, table)


def multi_touch_attribution(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Credit every order's revenue to the channels on its path; publishes the paths and the credits."""
    out = _folder(spark, warehouse, "multi_touch_attribution")
    w = Warehouse(spark, feeds)
    orders = load_order_table(spark, feeds, out)
    publish(J.order_paths(w.touches, orders), os.path.join(out, "order_paths"))
    path = os.path.join(out, "channel_credits")
    publish(J.path_credits(read_typed(spark, os.path.join(out, "order_paths"), J.PATHS)), path)
    return read_typed(spark, path, J.CREDITS)


def customer_payback_report(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Follow each month's new customers until they have repaid their ads; publishes the cohort table."""
    out = _folder(spark, warehouse, "customer_payback_report")
    ads, orders = load_facts(spark, feeds, out)
    loaded = L.load_customers(Warehouse(spark, feeds).raw("dim_customers"))
    customers = read_typed(spark, publish_loaded(loaded, out, "customers"), FEEDS["dim_customers"])
    path = os.path.join(out, "customer_payback")
    publish(C.customer_payback(orders, customers, ads), path)
    return read_typed(spark, path, C.PAYBACK)


def anomaly_campaign_trace(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Trace every flagged revenue drop to its campaigns; publishes the campaign panel, the scores and the trace."""
    out = _folder(spark, warehouse, "anomaly_campaign_trace")
    ads = load_ads(spark, feeds, out)
    publish(A.campaign_day_metrics(ads), os.path.join(out, "campaign_day_panel"))
    publish(A.channel_rolling_anomalies(A.channel_day_metrics(ads)), os.path.join(out, "scored_channel_days"))
    panel = read_typed(spark, os.path.join(out, "campaign_day_panel"), A.CAMPAIGN_PANEL)
    path = os.path.join(out, "campaign_trace")
    publish(A.anomaly_campaign_trace(panel, read_typed(spark, os.path.join(out, "scored_channel_days"), A.CHANNEL_ROLLING)), path)
    return read_typed(spark, path, A.TRACE)


def experiment_sequential_report(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Daily test results that may be looked at every day; publishes each visitor's entry and conversion, and the days."""
    out = _folder(spark, warehouse, "experiment_sequential_report")
    w = Warehouse(spark, feeds)
    path = add_new(L.load_exposures(w.raw("exposures")), out, "exposures", "exposure_id", "experiment_id")
    publish(Q.dated_units(read_typed(spark, path, FEEDS["exposures"]), w.conversions), os.path.join(out, "experiment_units"))
    path = os.path.join(out, "sequential_results")
    publish(Q.sequential_results(read_typed(spark, os.path.join(out, "experiment_units"), Q.UNITS)), path)
    return read_typed(spark, path, Q.RESULTS)


def kpi_restatements(spark: SparkSession, feeds: str, warehouse: str | None = None) -> DataFrame:
    """Every month's channel KPIs as later reporting dates saw them; publishes them with the refused rows of both feeds."""
    out = _folder(spark, warehouse, "kpi_restatements")
    w = Warehouse(spark, feeds)
    raw_orders, raw_ads = w.raw("fact_orders"), w.raw("fact_ad_performance")
    versions, bad = L.split_invalid(raw_orders, L.order_checks())
    quarantine(bad, out, "orders")
    ads = L.load_ad_performance(raw_ads)
    quarantine(ads.quarantine, out, "ad_performance")
    path = os.path.join(out, "kpi_restatements")
    arrivals = raw_orders.select("loaded_at").union(raw_ads.select("loaded_at"))
    publish(H.kpi_restatements(versions, ads.table, arrivals), path)
    return read_typed(spark, path, H.RESTATEMENTS)


def customer_value_forecast(spark: SparkSession, feeds: str, warehouse: str | None = None, cutoff="2024-11-01", days: int = 60) -> DataFrame:
    """Forecast every customer's revenue after ``cutoff`` from the orders before it; publishes histories and forecasts."""
    out = _folder(spark, warehouse, "customer_value_forecast")
    publish(V.order_histories(load_order_table(spark, feeds, out), cutoff), os.path.join(out, "customer_histories"))
    path = os.path.join(out, "customer_forecast")
    publish(V.customer_value_forecast(read_typed(spark, os.path.join(out, "customer_histories"), V.HISTORIES), cutoff, days), path)
    return read_typed(spark, path, V.FORECAST)
