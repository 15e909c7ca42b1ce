"""One place that reads every raw feed of a folder and loads it on demand."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlens.sources import loaders
from adlens.sources.storage import feed_path, read_feed


class Warehouse:
    """Lazy loaded tables over a folder of raw feeds (``<folder>/<feed>.parquet``).

    Nothing is read until a property is used, and each property is a lazy plan, so
    Catalyst prunes columns and pushes filters of the report that uses it.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, name, feed_path(self.folder, name), self.fmt)

    @cached_property
    def campaigns(self) -> DataFrame:
        return loaders.load_campaigns(self.raw("dim_campaigns")).table

    @cached_property
    def ads(self) -> DataFrame:
        return loaders.load_ad_performance(self.raw("fact_ad_performance")).table

    @cached_property
    def orders(self) -> DataFrame:
        return loaders.load_orders(self.raw("fact_orders")).table

    @cached_property
    def customers(self) -> DataFrame:
        return loaders.load_customers(self.raw("dim_customers")).table

    @cached_property
    def sessions(self) -> DataFrame:
        return loaders.load_sessions(self.raw("fact_sessions")).table

    @cached_property
    def exposures(self) -> DataFrame:
        return loaders.load_exposures(self.raw("exposures")).table

    @cached_property
    def holdout(self) -> DataFrame:
        return loaders.load_geo_holdout(self.raw("geo_holdout")).table

    @cached_property
    def portfolios(self) -> DataFrame:
        return loaders.load_portfolios(self.raw("portfolio_channels"), self.raw("portfolio_budgets")).table

    @cached_property
    def touches(self) -> DataFrame:
        return loaders.load_touchpoints(self.raw("touchpoints"))

    @cached_property
    def geo_days(self) -> DataFrame:
        return loaders.load_geo_days(self.raw("geo_daily_revenue"))

    @cached_property
    def conversions(self) -> DataFrame:
        return loaders.load_conversions(self.raw("conversions"))
