import datetime as dt
from decimal import Decimal as D

from adlens.sources import loaders as L

T0 = dt.datetime(2024, 10, 1, 8, 0)
T1 = dt.datetime(2024, 10, 3, 8, 0)
DAY = dt.date(2024, 10, 1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_campaigns_latest_valid_version_wins(feed):
    raw = feed("dim_campaigns", [
        ("C1", "Spring", " Meta ", "conversion", "prospecting", DAY, "Active", T0),
        ("C1", "Spring", "meta", "conversion", "prospecting", DAY, "PAUSED ", T1),
        ("C1", "Spring", "meta", "conversion", "prospecting", DAY, "PAUSED ", T1),
        ("C2", "x" * 101, "google", "conversion", "brand", DAY, "active", T0),
        ("C3", "Brand", "tiktok", None, "brand", DAY, "active", T0),
        ("C4", "Late", "snap", "awareness", "brand", DAY, "ended", T0),
        ("C4", "y" * 101, "snap", "awareness", "brand", DAY, "active", T1),
    ])
    loaded = L.load_campaigns(raw)
    assert rows(loaded.table, "campaign_id", "channel", "status") == [
        ("C1", "meta", "paused"), ("C4", "snap", "ended"),
    ]
    assert rows(loaded.quarantine, "campaign_id", "rule", "column") == [
        ("C2", "max_length", "campaign_name"), ("C3", "not_null", "objective"), ("C4", "max_length", "campaign_name"),
    ]


def ad(perf_id, campaign="C1", channel="meta", spend=D("10.00"), day=DAY, loaded=T0):
    return (perf_id, day, campaign, channel, 100, 5, spend, 50, D("2.00"), 1, D("80.00"), loaded)


def test_ad_rows_repeats_count_once_placements_kept(feed):
    raw = feed("fact_ad_performance", [
        ad(1), ad(1), ad(2, channel=" META"), ad(3, spend=None), ad(4, campaign=None), ad(5, spend=D("0.00")),
    ])
    loaded = L.load_ad_performance(raw)
    assert rows(loaded.table, "perf_id", "channel") == [(1, "meta"), (2, "meta"), (5, "meta")]
    assert rows(loaded.quarantine, "perf_id", "rule") == [(3, "not_null"), (4, "not_null")]


def order(oid, revenue=D("50.00"), channel="meta", loaded=T0, window=7, customer="U1", campaign="C1"):
    return (oid, DAY, customer, revenue, channel, campaign, True, "shoes", window, loaded)


def test_orders_resent_version_replaces_and_invalid_is_quarantined(feed):
    raw = feed("fact_orders", [
        order("O1", D("100.00")),
        order("O1", D("80.00"), channel=" Meta", loaded=T1),
        order("O1", D("80.00"), channel=" Meta", loaded=T1),
        order("O2", window=14),
        order("O3", revenue=None),
        order("O4", revenue=D("-5.00"), customer="GUEST", channel=None),
        order("O5", D("70.00"), loaded=T0),
        order("O5", None, loaded=T1),
    ])
    loaded = L.load_orders(raw)
    assert rows(loaded.table, "order_id", "revenue", "attributed_channel") == [
        ("O1", D("80.00"), "meta"), ("O4", D("-5.00"), None), ("O5", D("70.00"), "meta"),
    ]
    assert rows(loaded.quarantine, "order_id", "rule") == [
        ("O2", "allowed_values"), ("O3", "not_null"), ("O5", "not_null"),
    ]


def test_customers_conflicting_duplicates_are_quarantined(feed):
    raw = feed("dim_customers", [
        ("U1", DAY, " Meta", "Berlin", "High_Value "),
        ("U1", DAY, "meta", "Berlin", "high_value"),
        ("U2", DAY, "google", "Paris", "low_value"),
        ("U2", DAY, "google", "Lyon", "low_value"),
        ("U3", None, None, "c" * 31, None),
        ("U4", None, None, None, None),
    ])
    loaded = L.load_customers(raw)
    assert rows(loaded.table, "customer_id", "acquisition_channel", "customer_segment") == [
        ("U1", "meta", "high_value"), ("U4", None, None),
    ]
    assert rows(loaded.quarantine, "customer_id", "rule") == [
        ("U2", "duplicate_key"), ("U2", "duplicate_key"), ("U3", "max_length"),
    ]


def test_sessions_distinct_sources_are_summed(feed):
    raw = feed("fact_sessions", [
        (DAY, "meta", "C1", 10, 8, None, 2, 1, D("10.00")),
        (DAY, " META", "C1", 10, 8, None, 2, 1, D("10.00")),
        (DAY, "meta", "C1", 5, None, None, 1, 0, None),
    ])
    table = L.load_sessions(raw).table.collect()
    assert len(table) == 1
    r = table[0]
    assert (r.sessions, r.product_views, r.add_to_cart, r.checkout_started, r.session_revenue) == (
        15, 8, None, 3, D("10.00"),
    )


def test_exposures_arm_labels(feed):
    raw = feed("exposures", [
        (1, "E1", 10, " Control", T0, True, D("5.00")),
        (1, "E1", 10, " Control", T0, True, D("5.00")),
        (2, "E1", 11, "VARIANT", T0, None, None),
        (3, "E1", 12, None, T0, False, None),
        (4, "E1", 13, "holdout", T0, False, None),
    ])
    loaded = L.load_exposures(raw)
    assert rows(loaded.table, "exposure_id", "arm") == [(1, "control"), (2, "variant")]
    assert rows(loaded.quarantine, "exposure_id", "rule") == [(3, "not_null"), (4, "allowed_values")]


def test_portfolios_conflicting_budgets(feed):
    channels = feed("portfolio_channels", [
        ("P1", "meta", 1.0, 10.0, 0.0, 5.0, 1.0), ("P1", "meta", 1.0, 10.0, 0.0, 5.0, 1.0),
        ("P2", "meta", 1.0, 10.0, 0.0, 5.0, 1.0), ("P3", "meta", 1.0, 10.0, 0.0, 5.0, None),
        ("P4", "snap", 0.0, 10.0, 6.0, 5.0, 1.0),
    ])
    budgets = feed("portfolio_budgets", [("P1", 3.0), ("P1", 3.0), ("P1", None), ("P2", 3.0), ("P2", 4.0), ("P9", 1.0)])
    loaded = L.load_portfolios(channels, budgets)
    assert rows(loaded.table, "portfolio_id", "channel", "budget") == [
        ("P1", "meta", 3.0), ("P2", "meta", None), ("P3", "meta", None), ("P4", "snap", None),
    ]
    assert rows(loaded.quarantine, "portfolio_id", "rule") == [("P2", "duplicate_key"), ("P2", "duplicate_key")]


def test_whole_orders_equal_those_taken_by_column(feed):
    raw = feed("fact_orders", [
        order("O1"), order("O1", D("70.00"), None, T1), order("O1", D("60.00"), "google", None), order("O2", loaded=None),
        order("O3", campaign=None), order("O3", campaign=None), order(None, channel=" Meta "), order(None, D("1.00"), loaded=T1),
    ])
    whole = L.latest_orders(raw, whole=True)
    assert whole.schema == L.latest_orders(raw).schema
    assert sorted(map(str, whole.collect())) == sorted(map(str, L.latest_orders(raw).collect()))
    assert whole.filter("order_id = 'O1'").first().revenue == D("70.00")
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 1  # so that loaded_at is shuffled once, not with every column
