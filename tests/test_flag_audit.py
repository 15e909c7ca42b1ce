import collections
import datetime as dt

from adlens.operators import audits as Q
from adlens.sources.warehouse import Warehouse


def brute_force(orders, customers):
    """Month counts of the new-customer flag, by checking every order against its customer's first."""
    recorded = {}
    for c in customers:
        if c["first_order_date"] is not None:
            prev = recorded.get(c["customer_id"])
            recorded[c["customer_id"]] = min(prev, c["first_order_date"]) if prev else c["first_order_date"]
    known = [o for o in orders if o["customer_id"] != "GUEST"]
    first = {}
    for o in known:
        k = (o["order_date"], o["order_id"])
        if o["customer_id"] not in first or k < first[o["customer_id"]]:
            first[o["customer_id"]] = k
    out = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for o in known:
        rec = recorded.get(o["customer_id"])
        is_first = first[o["customer_id"]][1] == o["order_id"] and (rec is None or rec >= o["order_date"])
        row = out[o["order_date"].replace(day=1)]
        row[0] += 1
        row[1] += bool(o["is_new_customer"])
        row[2] += is_first
        row[3] += bool(o["is_new_customer"]) and not is_first
        row[4] += is_first and not o["is_new_customer"]
    return {m: tuple(v) for m, v in out.items()}


def run(df):
    return {
        r.month: (r.orders, r.flagged_new, r.first_orders, r.flagged_not_first, r.first_not_flagged)
        for r in df.collect()
    }


def test_matches_order_by_order_check(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        w = Warehouse(spark, str(data_dir / sf))
        orders = [r.asDict() for r in w.orders.select("order_id", "customer_id", "order_date", "is_new_customer").collect()]
        customers = [r.asDict() for r in w.raw("dim_customers").collect()]
        got = run(Q.new_customer_flag_audit(w.orders, w.raw("dim_customers")))
        assert got == brute_force(orders, customers), sf


def test_hot_customer_and_recorded_first(spark):
    d = dt.date
    orders = spark.createDataFrame(
        [(f"o{i}", "C1", d(2024, 9, 1 + i % 20), i == 3) for i in range(40)]
        + [("p1", "C2", d(2024, 10, 5), True), ("p2", "C2", d(2024, 10, 5), False), ("g1", "GUEST", d(2024, 9, 2), True),
           ("q1", "C3", d(2024, 10, 9), True)],
        "order_id string, customer_id string, order_date date, is_new_customer boolean",
    )
    customers = spark.createDataFrame(
        [("C3", d(2024, 8, 1)), ("C3", d(2024, 8, 1)), ("C2", None)], "customer_id string, first_order_date date"
    )
    got = run(Q.new_customer_flag_audit(orders, customers))
    want = brute_force(
        [r.asDict() for r in orders.collect()], [r.asDict() for r in customers.collect()]
    )
    assert got == want
    assert got[d(2024, 9, 1)] == (40, 1, 1, 1, 1)
    assert got[d(2024, 10, 1)] == (3, 2, 1, 1, 0)
