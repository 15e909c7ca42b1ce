"""Revenue anomaly detection and drill-down.

Two detectors are kept on purpose:

- :func:`trailing_revenue_scores` scores each channel-day against the *previous*
  seven rows of its channel, with the mean and deviation rounded before use, and
  :func:`revenue_alerts` grades the drops.
- :func:`rolling_anomalies` scores each day's total platform revenue against a
  seven-row window that *includes* the day, unrounded, and flags ``z < -2``.

Every window here runs on channel-day or day rows produced by an aggregation, never
on raw facts, so a window partition holds at most one row per day of history.  The
anomaly day is never collected to the driver: it stays a one-row DataFrame that the
later steps read as a scalar subquery, evaluated once inside the same job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import as_count_decimal, conform, dec_ratio, pct_change

DAILY_REVENUE = "date date, channel string, revenue decimal(20,2), orders bigint, spend decimal(20,2)"
TRAILING_SCORES = (
    "date date, channel string, revenue decimal(20,2), trailing_mean decimal(38,2), "
    "trailing_sd decimal(38,2), z_score decimal(38,2), pct_vs_mean decimal(38,1)"
)
ALERTS = (
    "date date, channel string, revenue decimal(20,2), trailing_mean decimal(38,2), "
    "z_score decimal(38,2), pct_vs_mean decimal(38,1), alert_level string"
)
PANEL = (
    "date date, channel string, spend decimal(20,2), impressions bigint, clicks bigint, "
    "ctr decimal(38,4), cvr decimal(38,4), conversions bigint, revenue decimal(22,2), "
    "cpa decimal(38,2), frequency decimal(8,2)"
)
CAMPAIGN_PANEL = PANEL.replace("channel string, ", "channel string, campaign_id string, ")
PANEL_PROFILE = "rows bigint, channels bigint, days bigint"
DAILY_TOTALS = "date date, total_revenue decimal(22,2), total_spend decimal(20,2)"
ROLLING = (
    "date date, total_revenue double, rolling_mean double, rolling_sd double, "
    "z_score double, is_anomaly boolean"
)
CHANNEL_ROLLING = "channel string, " + ROLLING.replace("total_revenue", "revenue")
TRACE = (
    "channel string, date date, campaign_id string, before_spend decimal(20,2), after_spend decimal(20,2), "
    "before_clicks bigint, after_clicks bigint, before_conversions bigint, after_conversions bigint, "
    "before_revenue decimal(22,2), after_revenue decimal(22,2), revenue_change decimal(23,2), change_rank int, "
    "cvr_change_pct double, is_suspect boolean"
)
FIRST_ANOMALY = "date date, total_revenue double, z_score double"
PANEL_METRICS = ("spend", "clicks", "cvr", "conversions", "revenue", "cpa", "frequency")
ISOLATION = (
    "channel string, anomaly_date date, before_spend decimal(20,2), after_spend decimal(20,2), "
    "before_clicks bigint, after_clicks bigint, before_cvr decimal(38,4), after_cvr decimal(38,4), "
    "before_conversions bigint, after_conversions bigint, before_revenue decimal(22,2), "
    "after_revenue decimal(22,2), before_cpa decimal(38,2), after_cpa decimal(38,2), "
    "before_frequency decimal(8,2), after_frequency decimal(8,2), revenue_change_pct double, "
    "cvr_change_pct double, is_suspect boolean"
)
BANDS = "channel string, mean double, sd double, lower double, upper double"
EVIDENCE = "hypothesis string, channel string, metric string, before double, after double, change_pct double"
DEFAULT_HYPOTHESES = (("tracking", "meta", "cvr"), ("fatigue", "tiktok", "frequency"), ("bidding", "google", "cpa"))


def daily_spend(ads: DataFrame) -> DataFrame:
    return ads.groupBy("date", "channel").agg(F.sum("spend").alias("spend"))


def channel_sales(orders: DataFrame) -> DataFrame:
    """Order revenue and count per (order date, attributed channel); unattributed orders have a NULL channel."""
    return orders.groupBy(F.col("order_date").alias("date"), F.col("attributed_channel").alias("channel")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def daily_channel_revenue(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Order revenue and count per (order date, attributed channel), with that day's spend.

    Orders drive: a day without orders has no row, and unattributed orders form a
    NULL-channel series without spend.  Spend is aggregated to channel-day before the
    join, so it is counted once per day however many orders there are.
    """
    return conform(channel_sales(orders).join(daily_spend(ads), ["date", "channel"], "left"), DAILY_REVENUE)


def fill_calendar(sales: DataFrame) -> DataFrame:
    """Every date between the first and last order for every channel; days without orders have revenue and orders 0.

    ``sales`` holds the rows of :func:`channel_sales`.  It is read several times, so pass a checkpointed one.  The
    calendar is generated per channel with ``sequence`` between two scalar subqueries, so no cross join is built.
    """
    first_day, last_day = (sales.select(end("date")).scalar() for end in (F.min, F.max))
    attributed = sales.filter(F.col("channel").isNotNull())
    grid = attributed.select("channel").distinct().select("channel", F.explode(F.sequence(first_day, last_day)).alias("date"))
    return grid.join(attributed, ["date", "channel"], "left").withColumns(
        {
            "revenue": F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")),
            "orders": F.coalesce("orders", F.lit(0).cast("bigint")),
        }
    )


def daily_channel_revenue_filled(sales: DataFrame, ads: DataFrame) -> DataFrame:
    """Dense channel-day revenue with spend, from the rows of :func:`channel_sales`.

    Fed to :func:`trailing_revenue_scores`, its frame is seven calendar days.
    """
    return conform(fill_calendar(sales).join(daily_spend(ads), ["date", "channel"], "left"), DAILY_REVENUE)


def trailing_revenue_scores(daily: DataFrame, window: int = 7) -> DataFrame:
    """Revenue against the rounded mean and deviation of the previous ``window`` rows.

    The frame is rows, not calendar days.  Each channel, NULL included, is a series;
    its first row has an empty frame and is left out.
    """
    w = Window.partitionBy("channel").orderBy("date").rowsBetween(-window, -1)
    framed = daily.withColumns(
        {
            "frame_rows": F.count(F.lit(1)).over(w),
            "trailing_mean": F.round(F.avg("revenue").over(w), 2).cast("decimal(20,2)"),
            "trailing_sd": F.round(F.stddev_samp("revenue").over(w), 2).cast("decimal(20,2)"),
        }
    ).filter(F.col("frame_rows") > 0)
    gap = F.col("revenue") - F.col("trailing_mean")
    out = framed.withColumns(
        {
            "z_score": F.round(F.try_divide(gap, F.col("trailing_sd")), 2),
            "pct_vs_mean": F.round(F.try_divide(gap * F.lit(100), F.col("trailing_mean")), 1),
        }
    )
    return conform(out, TRAILING_SCORES)


def revenue_alerts(
    scores: DataFrame, keep_z: float = -1.5, keep_pct: float = -25.0,
    anomaly_z: float = -2.0, warning_z: float = -1.5, flag_pct: float = -30.0,
) -> DataFrame:
    """Keep drops (``z < -1.5`` or ``pct < -25``) and grade them; the first match wins."""
    z, pct = F.col("z_score"), F.col("pct_vs_mean")
    kept = scores.filter((z < keep_z) | (pct < keep_pct))
    level = (
        F.when(z < anomaly_z, "ANOMALY").when(z < warning_z, "WARNING").when(pct < flag_pct, "FLAG").otherwise("NORMAL")
    )
    return conform(kept.withColumn("alert_level", level), ALERTS).orderBy(F.asc_nulls_last("z_score"), "date", "channel")


def day_metrics(ads: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Delivery per day and ``keys``: sums, CTR, CVR, CPA and mean frequency."""
    sums = ads.groupBy("date", *keys).agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("platform_conversions").alias("conversions"),
        F.sum("platform_revenue").alias("revenue"),
        F.round(F.avg("frequency"), 2).alias("frequency"),
    )
    return sums.withColumns(
        {
            "ctr": dec_ratio(as_count_decimal("clicks"), as_count_decimal("impressions"), 4),
            "cvr": dec_ratio(as_count_decimal("conversions"), as_count_decimal("clicks"), 4),
            "cpa": dec_ratio("spend", as_count_decimal("conversions"), 2),
        }
    )


def channel_day_metrics(ads: DataFrame) -> DataFrame:
    """The delivery panel per day and channel."""
    return conform(day_metrics(ads, ["channel"]), PANEL)


def campaign_day_metrics(ads: DataFrame) -> DataFrame:
    """The delivery panel per day, channel and campaign; its sums add up to those of the channel's day."""
    return conform(day_metrics(ads, ["channel", "campaign_id"]), CAMPAIGN_PANEL)


def panel_profile(panel: DataFrame) -> DataFrame:
    """Rows, distinct non-null channels and distinct days of the panel."""
    return conform(
        panel.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("channel").alias("channels"),
            F.count_distinct("date").alias("days"),
        ),
        PANEL_PROFILE,
    )


def daily_totals(panel: DataFrame) -> DataFrame:
    """Platform revenue and spend per day over all channels."""
    return conform(
        panel.groupBy("date").agg(F.sum("revenue").alias("total_revenue"), F.sum("spend").alias("total_spend")),
        DAILY_TOTALS,
    )


def rolling_scores(series: DataFrame, value: str, keys: Iterable[str] = (), window: int = 7, threshold: float = -2.0) -> DataFrame:
    """Score each day of each series against a full window of ``window`` rows that includes the day.

    ``keys`` name the columns that tell series apart.  A series has one row per day, so each window is a small
    sort.  With the day inside its own window z can never fall below
    ``-(n - 1) / sqrt(n)``, so unreachable thresholds are rejected.
    """
    if window < 2 or threshold <= -(window - 1) / window**0.5:
        raise ValueError(f"a {window}-row window that includes the day cannot reach z = {threshold}")
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(window - 1), 0)
    full = F.count(value).over(w) == window
    scored = series.withColumn(value, F.col(value).cast("double")).withColumns(
        {"rolling_mean": F.when(full, F.avg(value).over(w)), "rolling_sd": F.when(full, F.stddev_samp(value).over(w))}
    )
    return scored.withColumn(
        "z_score",
        F.when(F.col("rolling_sd") != 0, (F.col(value) - F.col("rolling_mean")) / F.col("rolling_sd")),
    ).withColumn("is_anomaly", F.coalesce(F.col("z_score") < threshold, F.lit(False)))


def rolling_anomalies(totals: DataFrame, window: int = 7, threshold: float = -2.0) -> DataFrame:
    """Days on which the revenue of all channels together dropped."""
    return conform(rolling_scores(totals, "total_revenue", (), window, threshold), ROLLING)


def channel_rolling_anomalies(panel: DataFrame, window: int = 7, threshold: float = -2.0) -> DataFrame:
    """Days on which the revenue of a channel, or of all together (a null channel), dropped.

    Each channel is scored on its own, so a drop that others make up for is seen too.
    """
    total = daily_totals(panel).select(F.lit(None).cast("string").alias("channel"), "date", F.col("total_revenue").alias("revenue"))
    series = panel.select("channel", "date", "revenue").unionByName(total)
    return conform(rolling_scores(series, "revenue", ["channel"], window, threshold), CHANNEL_ROLLING)


def anomaly_campaign_trace(campaign_panel: DataFrame, scored: DataFrame, suspect_pct: float = 40.0) -> DataFrame:
    """Campaigns behind every flagged drop, by how much revenue each lost since the day before.

    A channel is traced on the days flagged for it or for all channels together.  A campaign that ran on only one
    of the two days counts as 0 on the other, so the changes add up to the channel's change.
    """
    flagged = scored.filter("is_anomaly").groupBy(F.col("date").alias("day")).agg(
        F.collect_set("channel").alias("flagged"), F.max(F.col("channel").isNull()).alias("all_flagged")
    )
    # each row is the day itself for its own date and the day before for the next one
    roles = F.array(F.struct(F.col("date").alias("day"), F.lit(True).alias("after")), F.struct(F.date_add("date", 1).alias("day"), F.lit(False).alias("after")))
    rows = campaign_panel.select("*", F.inline(roles)).join(flagged, "day").filter(F.col("all_flagged") | F.array_contains("flagged", F.col("channel")))
    sums = []
    for metric in ("spend", "clicks", "conversions", "revenue"):
        for side, inside in (("before", ~F.col("after")), ("after", F.col("after"))):
            sums.append(F.coalesce(F.max(F.when(inside, F.col(metric))), F.lit(0)).alias(f"{side}_{metric}"))
    rates = [F.max(F.when(F.col("after") == after, F.col("cvr"))).alias(name) for name, after in (("before_cvr", False), ("after_cvr", True))]
    per = rows.groupBy("channel", F.col("day").alias("date"), "campaign_id").agg(*sums, *rates)
    per = per.withColumns({"revenue_change": F.col("after_revenue") - F.col("before_revenue"), "cvr_change_pct": pct_change("after_cvr", "before_cvr")})
    rank = F.rank().over(Window.partitionBy("channel", "date").orderBy("revenue_change"))
    return conform(per.withColumns({"change_rank": rank, "is_suspect": F.coalesce(F.abs("cvr_change_pct") > suspect_pct, F.lit(False))}), TRACE)


def first_anomaly(scored: DataFrame) -> DataFrame:
    """The earliest flagged day, or no row.  A top-1 by date is the feature here."""
    return conform(scored.filter("is_anomaly").orderBy("date").limit(1), FIRST_ANOMALY)


def isolate_channels(panel: DataFrame, anomaly: DataFrame, suspect_pct: float = 40.0) -> DataFrame:
    """Each channel on the anomaly day against the previous calendar day.

    ``anomaly`` is the one-row output of :func:`first_anomaly`, read as a scalar
    subquery; an empty one gives no rows.  The previous day is the calendar day
    before, not the previous row.
    """
    day = anomaly.select("date").scalar()
    after = panel.filter(F.col("date") == day).select(
        "channel", F.col("date").alias("anomaly_date"), *[F.col(m).alias(f"after_{m}") for m in PANEL_METRICS]
    )
    before = panel.filter(F.col("date") == F.date_sub(day, 1)).select(
        "channel", *[F.col(m).alias(f"before_{m}") for m in PANEL_METRICS]
    )
    both = after.join(before, "channel")
    cvr_change = pct_change("after_cvr", "before_cvr")
    out = both.withColumns(
        {
            "revenue_change_pct": pct_change("after_revenue", "before_revenue"),
            "cvr_change_pct": cvr_change,
            "is_suspect": F.coalesce(F.abs(cvr_change) > suspect_pct, F.lit(False)),
        }
    )
    return conform(out, ISOLATION)


def metric_bands(panel: DataFrame, metric: str = "cvr") -> DataFrame:
    """Per channel, the mean of a panel metric and a band of one sample deviation."""
    value = F.col(metric).cast("double")
    stats = panel.groupBy("channel").agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
    out = stats.withColumns({"lower": F.col("mean") - F.col("sd"), "upper": F.col("mean") + F.col("sd")})
    return conform(out, BANDS)


def hypotheses_frame(spark: SparkSession, rows: Iterable[tuple[str, str, str]] = DEFAULT_HYPOTHESES) -> DataFrame:
    """Parameter table of (hypothesis, channel, metric) rows to check on the anomaly day."""
    return spark.createDataFrame(list(rows), "hypothesis string, channel string, metric string")


def suspect_evidence(panel: DataFrame, anomaly: DataFrame, hypotheses: DataFrame) -> DataFrame:
    """Before and after values of each hypothesised (channel, metric) around the anomaly day.

    The panel is unpivoted to (date, channel, metric, value) for just the two days,
    then joined to the hypotheses, so one plan checks any number of them.
    """
    day = anomaly.select("date").scalar()
    two_days = panel.filter((F.col("date") == day) | (F.col("date") == F.date_sub(day, 1)))
    long = two_days.select(
        "date", "channel",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in PANEL_METRICS
        ])),
    )
    values = long.groupBy("channel", "metric").agg(
        F.max(F.when(F.col("date") == day, F.col("value"))).alias("after"),
        F.max(F.when(F.col("date") == F.date_sub(day, 1), F.col("value"))).alias("before"),
    )
    has_day = hypotheses.filter(anomaly.exists())
    out = has_day.join(values, ["channel", "metric"], "left").withColumn("change_pct", pct_change("after", "before"))
    return conform(out, EVIDENCE)
