"""Month-over-month trends in technology demand.

Posts are scanned once and aggregated by month and technology. All later steps use that aggregate,
whose size is bounded by the number of months and dictionary entries rather than by post volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from hiringlake.analytics.demand import explode_techs_with_total
from hiringlake.functions.expressions import nested_literal
from hiringlake.functions.times import month_label
from hiringlake.operators.ranking import top_per_group
from hiringlake.operators.silver import with_month
from hiringlake.session import materialize

_EPSILON = 1e-12


def monthly_trend(posts: DataFrame) -> DataFrame:
    """Compute post count, share, rank and share change per technology for each month with posts."""
    tech_window = Window.partitionBy("tech").orderBy("month")
    is_consecutive = lag("month").over(tech_window) == col("month") - 1
    share_change = when(is_consecutive, col("share") - lag("share").over(tech_window))
    rank = F.rank().over(Window.partitionBy("month").orderBy(desc("posts")))
    return _monthly_shares(posts).select(
        month_label(col("month")).alias("month"),
        "tech",
        "posts",
        "share",
        rank.alias("month_rank"),
        share_change.alias("share_change"),
    )


def biggest_movers(posts: DataFrame, months: int = 3, count: int = 10) -> DataFrame:
    """Return the technologies whose share rose or fell most between the last two periods."""
    counts, totals = _monthly_counts(posts)
    latest = max(totals, default=0)

    def sum_period(end: int) -> tuple[Column, int]:
        start = end - months + 1
        mentions = F.sum(
            when(col("month").between(start, end), col("posts")).otherwise(0)
        )
        return mentions, sum(totals.get(month, 0) for month in range(start, end + 1))

    (recent, recent_total), (prior, prior_total) = sum_period(latest), sum_period(
        latest - months
    )
    # Cross-multiply using exact integer arithmetic so that equal share changes compare as equal.
    decimal_type = "decimal(18, 0)"
    gain = (
        recent.cast(decimal_type) * prior_total
        - prior.cast(decimal_type) * recent_total
    )
    share_changes = counts.groupBy("tech").agg(
        gain.alias("gain"),
        try_divide(prior, lit(prior_total)).alias("earlier_share"),
        try_divide(recent, lit(recent_total)).alias("recent_share"),
    )
    direction = when(col("gain") > 0, "rising").otherwise("falling")
    movers = share_changes.filter(col("gain") != 0).withColumn("direction", direction)
    ranked = top_per_group(
        movers, ["direction"], [F.abs("gain").desc(), asc("tech")], count
    )
    return ranked.select(
        "direction", "position", "tech", "earlier_share", "recent_share"
    )


def forecast_demand(posts: DataFrame, months: int = 3) -> DataFrame:
    """Forecast each technology's monthly share using least-squares linear regression."""
    trend_lines = (
        _monthly_shares(posts)
        .groupBy("tech")
        .agg(
            regr_slope("share", "month").alias("slope"),
            avg("share").alias("mean_share"),
            avg("month").alias("mean_month"),
            F.max("month").alias("latest"),
        )
        .dropna(subset="slope")
    )
    forecast_months = explode(sequence(col("latest") + 1, col("latest") + months))
    share = col("mean_share") + col("slope") * (col("month") - col("mean_month"))
    return trend_lines.withColumn("month", forecast_months).select(
        "tech",
        month_label(col("month")).alias("month"),
        _zero_if_negligible(col("slope")).alias("slope"),
        _zero_if_negligible(least(greatest(share, lit(0.0)), lit(1.0))).alias(
            "forecast_share"
        ),
    )


def _monthly_counts(posts: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return post counts by ``month`` and ``tech``, and a dict of total posts per month."""
    counts = materialize(
        with_month(posts)
        .select("month", explode_techs_with_total())
        .groupBy("month", "tech")
        .agg(F.count("*").alias("posts"))
    )
    is_total = col("tech").isNull()
    return counts.filter(~is_total), dict(
        counts.filter(is_total).drop("tech").collect()
    )


def _monthly_shares(posts: DataFrame) -> DataFrame:
    """Return ``posts`` and ``share`` per technology and month, zero-filling missing pairs."""
    counts, totals = _monthly_counts(posts)
    monthly_totals = nested_literal(
        [{"month": month, "total": total} for month, total in totals.items()],
        "array<struct<month int, total bigint>>",
    )
    posts_by_month = map_from_entries(collect_list(struct("month", "posts")))
    mentions = coalesce(try_element_at("series", "month"), lit(0))
    return (
        counts.groupBy("tech")
        .agg(posts_by_month.alias("series"))
        .select("tech", "series", inline(monthly_totals))
        .withColumn("posts", mentions)
        .select("month", "tech", "posts", (col("posts") / col("total")).alias("share"))
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
