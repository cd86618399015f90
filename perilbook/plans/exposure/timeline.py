"""Exposure over time. Contents are not versioned, so current values are used for every date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilbook.functions.amounts import null_to_zero, sum_whole_amounts
from perilbook.functions.dates import (
    previous_daily_cutoff,
    truncate_to_month,
    month_range,
    list_month_starts,
    next_monthly_cutoff,
)
from perilbook.operators.filters import filter_in_force, is_active, is_in_term
from perilbook.operators.joins import union_all
from perilbook.operators.locations import get_policy_locations, with_geography
from perilbook.operators.policies import policy_terms, with_product
from perilbook.operators.properties import with_amounts
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, load_sources


def in_force_by_month(
    spark: SparkSession,
    book: Book,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Aggregate in-force policies, locations and contents per product at each month start of a period.

    Rows are pre-aggregated by first and last month before being exploded into individual months,
    so the cost does not grow with the length of the period.
    """
    src = load_sources(spark, book)
    months = list_month_starts(first_month, last_month)
    policies_df = with_product(
        filter_in_force(policy_terms(src), months[0], months[-1]), src
    )

    def aggregate_by_span(
        df: DataFrame, last_day: Column, *measures: Column
    ) -> DataFrame:
        span_start = F.greatest(next_monthly_cutoff("effective_date"), F.lit(months[0]))
        span_end = F.least(truncate_to_month(last_day), F.lit(months[-1]))
        return df.groupBy(
            "product", span_start.alias("first"), span_end.alias("last")
        ).agg(*measures)

    span_dfs = [
        aggregate_by_span(
            policies_df, F.col("expiration_date"), F.count("*").alias("policies")
        ),
        aggregate_by_span(
            with_amounts(get_policy_locations(policies_df, src), src, "contents"),
            _last_active_day(),
            F.count("*").alias("locations"),
            F.sum("contents").alias("contents"),
        ),
    ]
    return (
        union_all(span_dfs)
        .withColumn("as_of_date", F.explode(month_range("first", "last")))
        .groupBy("as_of_date", "product")
        .agg(
            F.sum("policies").alias("policies"),
            null_to_zero(F.sum("locations")).alias("locations"),
            sum_whole_amounts("contents").alias("contents"),
        )
    )


@dated
def exposure_movement(
    spark: SparkSession, book: Book, asof: AsOf = None, since: date | None = None
) -> DataFrame:
    """Break down the change between two report dates into kept, added, expired and removed locations.

    ``since`` defaults to the last month start before ``asof``.
    """
    since = since or (asof - timedelta(days=1)).replace(day=1)
    if since >= asof:
        raise ValueError(f"since, {since}, must be before asof, {asof}")
    src = load_sources(spark, book)
    policies_df = with_product(filter_in_force(policy_terms(src), since, asof), src)
    was_live, is_live = (is_in_term(day) & is_active(day) for day in (since, asof))
    movement = (
        F.when(was_live & is_live, "kept")
        .when(is_live, "added")
        .when(F.col("expiration_date") < asof, "expired")
        .otherwise("removed")
    )
    movements_df = (
        get_policy_locations(policies_df, src)
        .where(was_live | is_live)
        .withColumn("movement", movement)
    )
    return (
        with_amounts(movements_df, src, "contents")
        .groupBy("product", "movement")
        .agg(
            F.count("*").alias("locations"),
            sum_whole_amounts("contents").alias("contents"),
        )
    )


def peak_exposure_by_state(spark: SparkSession, book: Book) -> DataFrame:
    """Find the earliest day on which each state's insured contents peaked.

    Monthly snapshots can miss the peak, so this uses a sweep line: a location adds its contents on
    its first live day and subtracts them the day after its last. The running sum is over daily net
    changes, so each window partition has at most one row per day.
    """
    src = load_sources(spark, book)
    start_date = F.col("effective_date")
    contents = F.col("contents")
    policies_df = policy_terms(src).where(F.col("expiration_date").isNotNull())
    intervals_df = get_policy_locations(policies_df, src).where(
        start_date <= _last_active_day()
    )
    events = F.array(
        F.struct(start_date.alias("day"), F.lit(1).alias("sign")),
        F.struct(
            F.date_add(_last_active_day(), 1).alias("day"), F.lit(-1).alias("sign")
        ),
    )
    cumulative_window = Window.partitionBy("country", "state").orderBy("day")
    rank_window = Window.partitionBy("country", "state").orderBy(
        F.desc("peak_contents"), "day"
    )
    return (
        with_geography(
            with_amounts(intervals_df, src, "contents").where(contents > 0), src
        )
        .select("country", "state", contents, F.inline(events))
        .groupBy("country", "state", "day")
        .agg(
            F.sum(contents * F.col("sign")).alias("change"),
            F.sum("sign").alias("arrivals"),
        )
        .withColumn("peak_contents", F.sum("change").over(cumulative_window))
        .withColumn("locations", F.sum("arrivals").over(cumulative_window))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") == 1)
        .select(
            "country",
            "state",
            F.col("day").alias("peak_day"),
            "peak_contents",
            "locations",
        )
    )


def _last_active_day() -> Column:
    """Return the earlier of the expiration date and the last daily cutoff before the location's removal."""
    return F.least("expiration_date", previous_daily_cutoff("removed_from_policy_date"))
