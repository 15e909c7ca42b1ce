import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from adlens.operators.reference_sql import statements
from adlens.plans import batch

FEEDS = [
    "dim_campaigns", "fact_ad_performance", "fact_orders", "dim_customers", "fact_sessions", "exposures",
    "geo_holdout", "portfolio_channels", "portfolio_budgets",
]


@pytest.fixture(scope="module")
def duck(data_dir):
    def connect(folder):
        con = duckdb.connect()
        for name in FEEDS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        return con
    return connect


def normalise(value):
    if value is None:
        return None
    if isinstance(value, (Decimal, float)):
        return None if isinstance(value, float) and math.isnan(value) else float(value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_reference_sql(spark, duck, data_dir, name, sf):
    folder = str(data_dir / sf)
    got_df = getattr(batch, name)(spark, folder)
    columns = got_df.columns
    got = sorted((tuple(normalise(r[c]) for c in columns) for r in got_df.collect()), key=sort_key)
    cur = duck(folder).execute(statements()[name])
    names = [d[0] for d in cur.description]
    assert names == columns
    want = sorted((tuple(normalise(v) for v in row) for row in cur.fetchall()), key=sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)
