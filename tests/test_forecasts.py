"""Customer forecasts: what may change them, and how well they foretell held-out weeks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlens.operators import forecasts
from adlens.sources.warehouse import Warehouse


def forecast(orders, cutoff="2024-11-01"):
    return forecasts.customer_value_forecast(forecasts.order_histories(orders, cutoff).checkpoint(), cutoff)


@pytest.mark.parametrize("cutoff", ["2024-10-01", "2024-11-01"])
def test_forecasts_foretell_the_next_weeks(spark, data_dir, cutoff):
    orders = Warehouse(spark, str(data_dir / "sf0.1")).orders.select("order_id", "customer_id", "order_date", "revenue").checkpoint()
    start = dt.date.fromisoformat(cutoff)
    later = orders.filter(F.col("order_date").between(start, start + dt.timedelta(days=59))).groupBy("customer_id").agg(F.sum("revenue").cast("double").alias("spent"))
    rows = forecast(orders, cutoff).join(later, "customer_id", "left").fillna(0.0, ["spent"]).toPandas()
    assert len(rows) > 10_000 and rows.expected_revenue.min() >= 0 and rows.customer_id.is_unique
    assert rows.expected_revenue.sum() == pytest.approx(rows.spent.sum(), rel=0.2)
    best = lambda column: rows.sort_values(column, ascending=False).spent.head(len(rows) // 10).sum()
    rows["revenue_so_far"] = rows.revenue_so_far.astype(float)
    assert best("expected_revenue") > best("revenue_so_far")


def test_later_orders_change_nothing_and_few_orders_suffice(feed):
    order = lambda i, customer, day, paid: (f"o{i}", day, customer, Decimal(paid), None, None, False, None, None, dt.datetime(2024, 12, 1))
    rows = [order(1, "a", dt.date(2024, 10, 30), 50), order(2, "a", dt.date(2024, 10, 31), 70), order(3, "GUEST", dt.date(2024, 10, 1), 9)]
    later = [order(4, "a", dt.date(2024, 11, 1), 500), order(5, "b", dt.date(2024, 12, 1), 500)]
    found = [[tuple(r) for r in forecast(feed("fact_orders", some)).collect()] for some in (rows, rows + later)]
    assert found[0] == found[1] and found[0][0][:3] == ("a", 2, Decimal(120)) and found[0][0][3] > 0
    assert forecast(feed("fact_orders", rows[2:])).count() == 0
