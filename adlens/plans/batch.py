"""Ready-to-run reports over a folder of raw feeds.

Each function takes a session and the folder holding the feeds (``<folder>/<feed>.parquet``),
loads what it needs through the validating loaders, and returns the report as a
lazy DataFrame.  Parameters default to the shop's standard report months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import anomalies as A
from adlens.operators import approximate as X
from adlens.operators import attribution as T
from adlens.operators import audits as Q
from adlens.operators import budget as B
from adlens.operators import experiments as E
from adlens.operators import geo_tests as G
from adlens.operators import journeys as J
from adlens.operators import reporting as R
from adlens.operators import series as S
from adlens.plans.jobs import load_order_table
from adlens.plans.tables import add_new, publish_loaded, upsert_campaigns
from adlens.sources import loaders as L
from adlens.sources.storage import default_warehouse, read_table
from adlens.sources.warehouse import Warehouse


def _shared(df: DataFrame) -> DataFrame:
    """Materialise a reduced result that several branches of one plan read.

    The rows go to the session's checkpoint folder, so the raw facts behind them are
    read once rather than once per branch, and a lost executor does not send the
    branches back to the scan.  Only small reductions (a channel-day panel, one row
    per experiment, the portfolio inputs) are passed through here.
    """
    return df.checkpoint()


def _portfolios(spark: SparkSession, folder: str) -> DataFrame:
    return _shared(Warehouse(spark, folder).portfolios)


# Loading: each writes its clean table and the rows it refused.

def _loaded(spark: SparkSession, name: str, loaded: L.Loaded, warehouse: str | None, write, *options) -> DataFrame:
    """Bring a table up to date by ``write``, keep refused rows in ``<name>_quarantine``, and return the table as written."""
    schema = loaded.table.schema
    path = write(loaded, warehouse or default_warehouse(spark, f"load_{name}"), name, *options)
    return read_table(spark, path, schema).select(schema.names)


def load_campaigns(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Campaigns by their latest version; a feed may hold only those that changed."""
    return _loaded(spark, "campaigns", L.load_campaigns(Warehouse(spark, folder).raw("dim_campaigns")), warehouse, upsert_campaigns)


def load_ad_performance(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Delivery rows by date; a feed may hold only new ones."""
    return _loaded(spark, "ad_performance", L.load_ad_performance(Warehouse(spark, folder).raw("fact_ad_performance")), warehouse, add_new, "perf_id", "date")


def load_orders(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Orders by date and their latest version; a feed may hold only new and re-sent ones."""
    return load_order_table(spark, folder, warehouse or default_warehouse(spark, "load_orders"))


def load_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _loaded(spark, "customers", L.load_customers(Warehouse(spark, folder).raw("dim_customers")), warehouse, publish_loaded)


def load_sessions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _loaded(spark, "sessions", L.load_sessions(Warehouse(spark, folder).raw("fact_sessions")), warehouse, publish_loaded, "session_date")


def load_exposures(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Exposures by experiment; a feed may hold only new ones."""
    return _loaded(spark, "exposures", L.load_exposures(Warehouse(spark, folder).raw("exposures")), warehouse, add_new, "exposure_id", "experiment_id")


def load_geo_holdout(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _loaded(spark, "geo_holdout", L.load_geo_holdout(Warehouse(spark, folder).raw("geo_holdout")), warehouse, publish_loaded)


def load_portfolios(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the channel curves and the agreed budgets as two tables, and return them joined."""
    w, out = Warehouse(spark, folder), warehouse or default_warehouse(spark, "load_portfolios")
    budgets = L.agreed_budgets(w.raw("portfolio_budgets"))
    channels = _loaded(spark, "portfolio_channels", L.Loaded(L.portfolio_channels(w.raw("portfolio_channels")), budgets.quarantine.limit(0)), out, publish_loaded)
    return channels.join(_loaded(spark, "portfolio_budgets", budgets, out, publish_loaded), "portfolio_id", "left").select(*channels.columns, "budget")


def quarantine(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Rows of one feed that its loader rejects, with the broken rule."""
    w = Warehouse(spark, folder)
    loader = {
        "dim_campaigns": L.load_campaigns, "fact_ad_performance": L.load_ad_performance,
        "fact_orders": L.load_orders, "dim_customers": L.load_customers, "fact_sessions": L.load_sessions,
        "exposures": L.load_exposures, "geo_holdout": L.load_geo_holdout,
    }[feed]
    return loader(w.raw(feed)).quarantine


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.constraint_violations(Q.core_raw_tables(Warehouse(spark, folder).raw))


# Channel, campaign and cohort reports.

def channel_monthly_kpis(spark: SparkSession, folder: str, periods=R.DEFAULT_PERIODS) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.channel_monthly_kpis(w.ads, w.orders, periods)


def channel_period_comparison(spark, folder, base=R.BASE_MONTH, current=R.CURRENT_MONTH) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.channel_period_comparison(R.channel_monthly_kpis(w.ads, w.orders, [base, current]), base, current)


def campaign_monthly_kpis(spark: SparkSession, folder: str, periods=None) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.campaign_monthly_kpis(w.ads, w.campaigns, w.orders, periods)


def campaign_cpa_quartiles(spark: SparkSession, folder: str, period=R.CURRENT_MONTH) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.campaign_cpa_quartiles(R.campaign_monthly_kpis(w.ads, w.campaigns, w.orders, [period]), period)


def platform_reconciliation(spark: SparkSession, folder: str, period=R.CURRENT_MONTH) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.platform_reconciliation(w.ads, w.campaigns, w.orders, period)


def cohort_monthly_mix(spark: SparkSession, folder: str, periods=R.DEFAULT_PERIODS) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.cohort_monthly_mix(w.ads, w.orders, periods)


def cohort_period_comparison(spark, folder, base=R.BASE_MONTH, current=R.CURRENT_MONTH) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.cohort_period_comparison(R.cohort_monthly_mix(w.ads, w.orders, [base, current]), base, current)


def business_kpi_change(spark, folder, base=R.BASE_MONTH, current=R.CURRENT_MONTH) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.business_kpi_change(w.ads, w.orders, base, current)


def campaign_quartile_moves(spark, folder, base=R.BASE_MONTH, current=R.CURRENT_MONTH) -> DataFrame:
    w = Warehouse(spark, folder)
    kpis = R.campaign_monthly_kpis(w.ads, w.campaigns, w.orders, [base, current])
    return R.campaign_quartile_moves(kpis, base, current)


def silent_pauses(spark, folder, start="2024-07-01", end="2024-12-31", min_days: int = 1) -> DataFrame:
    w = Warehouse(spark, folder)
    return R.silent_pauses(w.ads, w.campaigns, start, end, min_days)


def objective_mismatch(spark, folder, period=R.CURRENT_MONTH, objectives=("awareness",)) -> DataFrame:
    w = Warehouse(spark, folder)
    kpis = R.campaign_monthly_kpis(w.ads, w.campaigns, w.orders, [period])
    return R.objective_mismatch(kpis, w.campaigns, period, objectives)


# Revenue monitoring and anomaly drill-down.

def daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return A.daily_channel_revenue(w.orders, w.ads)


def daily_channel_revenue_filled(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return A.daily_channel_revenue_filled(_shared(A.channel_sales(w.orders)), w.ads)


def revenue_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return S.revenue_level_shifts(A.fill_calendar(_shared(A.channel_sales(Warehouse(spark, folder).orders))))


def trailing_revenue_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.trailing_revenue_scores(daily_channel_revenue(spark, folder))


def revenue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_alerts(trailing_revenue_scores(spark, folder))


def channel_day_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_day_metrics(Warehouse(spark, folder).ads)


def campaign_day_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return A.campaign_day_metrics(Warehouse(spark, folder).ads)


def channel_rolling_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return A.channel_rolling_anomalies(_shared(channel_day_metrics(spark, folder)))


def panel_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.panel_profile(channel_day_metrics(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_totals(channel_day_metrics(spark, folder))


def rolling_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return A.rolling_anomalies(daily_totals(spark, folder))


def first_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return A.first_anomaly(rolling_anomalies(spark, folder))


def isolate_channels(spark: SparkSession, folder: str) -> DataFrame:
    panel = _shared(channel_day_metrics(spark, folder))
    return A.isolate_channels(panel, A.first_anomaly(A.rolling_anomalies(A.daily_totals(panel))))


def metric_bands(spark: SparkSession, folder: str, metric: str = "cvr") -> DataFrame:
    return A.metric_bands(channel_day_metrics(spark, folder), metric)


def suspect_evidence(spark: SparkSession, folder: str, hypotheses=A.DEFAULT_HYPOTHESES) -> DataFrame:
    panel = _shared(channel_day_metrics(spark, folder))
    anomaly = A.first_anomaly(A.rolling_anomalies(A.daily_totals(panel)))
    return A.suspect_evidence(panel, anomaly, A.hypotheses_frame(spark, hypotheses))


# Experiments.

def experiment_arms(spark: SparkSession, folder: str) -> DataFrame:
    return E.experiment_arms(Warehouse(spark, folder).exposures)


def conversion_ztest(spark: SparkSession, folder: str) -> DataFrame:
    return E.conversion_ztest(experiment_arms(spark, folder))


def sample_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    return E.sample_ratio_check(experiment_arms(spark, folder))


def sample_size_plan(spark: SparkSession, folder: str, effects=(0.005, 0.01)) -> DataFrame:
    return E.sample_size_plan(experiment_arms(spark, folder), effects)


def power_audit(spark: SparkSession, folder: str) -> DataFrame:
    arms = _shared(experiment_arms(spark, folder))
    return E.power_audit(E.conversion_ztest(arms), arms)


def planned_power_audit(spark: SparkSession, folder: str, effects=(0.005, 0.01)) -> DataFrame:
    return E.planned_power_audit(_shared(experiment_arms(spark, folder)), effects)


def revenue_significance(spark: SparkSession, folder: str) -> DataFrame:
    return E.revenue_significance(Warehouse(spark, folder).exposures)


def revenue_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    return E.revenue_per_visitor(experiment_arms(spark, folder))


def experiment_checks(arms: DataFrame) -> dict[str, DataFrame]:
    ztest = E.conversion_ztest(arms)
    return {
        "ztest": ztest, "srm": E.sample_ratio_check(arms), "power": E.power_audit(ztest, arms),
        "rpv": E.revenue_per_visitor(arms),
    }


def experiment_audit(spark: SparkSession, folder: str) -> DataFrame:
    arms = _shared(experiment_arms(spark, folder))
    c = experiment_checks(arms)
    return E.experiment_audit(arms, c["ztest"], c["srm"], c["power"], c["rpv"])


def experiment_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return E.experiment_contamination(Warehouse(spark, folder).exposures)


def experiment_cumulative_lift(spark: SparkSession, folder: str) -> DataFrame:
    return E.cumulative_lift(Warehouse(spark, folder).exposures)


# Attribution.

def last_click_share(spark: SparkSession, folder: str, period="2024-10-01") -> DataFrame:
    return T.last_click_share(Warehouse(spark, folder).orders, period)


def holdout_incrementality(spark: SparkSession, folder: str) -> DataFrame:
    return T.holdout_incrementality(Warehouse(spark, folder).holdout)


def holdout_pre_period_balance(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return T.holdout_pre_period_balance(w.holdout, w.geo_days)


def adjusted_holdout_lift(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return G.adjusted_holdout_lift(w.holdout, w.geo_days)


def iroas_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return G.iroas_intervals(_shared(Warehouse(spark, folder).holdout))


def data_driven_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return J.data_driven_attribution(J.channel_transitions(Warehouse(spark, folder).touches))


def attribution_comparison(spark: SparkSession, folder: str, period="2024-10-01") -> DataFrame:
    w = Warehouse(spark, folder)
    return T.attribution_comparison(T.last_click_share(w.orders, period), T.holdout_incrementality(w.holdout))


# Budget allocation.

def allocate_budget(spark: SparkSession, folder: str) -> DataFrame:
    return B.allocate_budget(_portfolios(spark, folder))


def reallocation_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = _portfolios(spark, folder)
    return B.reallocation_summary(B.allocate_budget(p), p)


def marginal_roas(spark: SparkSession, folder: str, step: float = 10_000.0) -> DataFrame:
    p = _portfolios(spark, folder)
    return B.marginal_roas(B.allocate_budget(p), p, step)


def response_curves(spark: SparkSession, folder: str) -> DataFrame:
    p = _portfolios(spark, folder)
    return B.response_curves(p, B.allocate_budget(p))


def modelled_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return B.modelled_revenue(Warehouse(spark, folder).raw("portfolio_channels"))


def calibrate_response(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    measured = T.channel_incrementality(T.holdout_incrementality(w.holdout))
    return B.calibrate_response(w.portfolios, measured)


def fit_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    return B.fit_response_curves(_shared(daily_channel_revenue(spark, folder)))


def carryover_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    return S.carryover_response_curves(daily_channel_revenue_filled(spark, folder))


# Data-quality audits and profiles.

def channel_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return Q.channel_consistency_audit(w.ads, w.campaigns, w.orders)


def new_customer_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return Q.new_customer_flag_audit(w.orders, w.raw("dim_customers"))


def session_funnel_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.session_funnel_rates(Warehouse(spark, folder).sessions)


def session_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return Q.session_order_reconciliation(w.sessions, w.orders)


def customer_acquisition_mix(spark: SparkSession, folder: str) -> DataFrame:
    return Q.customer_acquisition_mix(Warehouse(spark, folder).raw("dim_customers"))


def attribution_window_mix(spark: SparkSession, folder: str, period="2024-10-01") -> DataFrame:
    return Q.attribution_window_mix(Warehouse(spark, folder).orders, period)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return Q.late_arrival_profile(w.raw("fact_ad_performance"), w.raw("fact_orders"))


# Approximate dashboards.

def approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_channel_reach(Warehouse(spark, folder).orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_order_value_quantiles(Warehouse(spark, folder).orders)


def approx_experiment_units(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_experiment_units(Warehouse(spark, folder).exposures)
