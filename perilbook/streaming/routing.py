"""Streaming jobs that route incoming ledger entries to append-only tables."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from perilbook.functions.amounts import sum_money
from perilbook.functions.dates import truncate_to_day, truncate_to_month
from perilbook.functions.text import normalize_text
from perilbook.operators.filters import filter_booked_entries
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.policies import numbered_policies
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.workspace import join_path, materialize, resolve_output_folder
from perilbook.streaming.feed import DEFAULT_FEED, FeedConfig


def stream_ledger_ingest(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Ingest entries into a table partitioned by booking month, quarantining invalid ones.

    Valid entries are written unchanged to ``ledger``; invalid ones go to ``ledger_quarantine``
    with the rejection reason. Returns counts and totals per outcome and month from both tables.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    outcome = (
        F.when(F.col("pol_num").isNull() | (F.rtrim("pol_num") == ""), "no_number")
        .when(F.col("d_book").isNull(), "no_date")
        .when(F.col("amt").isNull(), "no_amount")
        .otherwise("accepted")
    )
    entries_df = feed.read(spark, book, "fact_prem").withColumns(
        {"outcome": outcome, "booking_month": truncate_to_month("d_book")}
    )
    accepted_df = entries_df.where(F.col("outcome") == "accepted").drop("outcome")
    rejected_df = entries_df.where(F.col("outcome") != "accepted")
    ledger_path = join_path(output_folder, "ledger")
    quarantine_path = join_path(output_folder, "ledger_quarantine")
    feed.run(
        spark,
        output_folder,
        ledger=_build_append_writer(accepted_df, ledger_path).partitionBy(
            "booking_month"
        ),
        ledger_quarantine=_build_append_writer(rejected_df, quarantine_path),
    )
    stored_dfs = [
        spark.read.schema(accepted_df.schema)
        .parquet(ledger_path)
        .withColumn("outcome", F.lit("accepted")),
        spark.read.schema(rejected_df.schema).parquet(quarantine_path),
    ]
    return (
        union_all(stored_dfs)
        .groupBy("outcome", "booking_month")
        .agg(F.count("*").alias("entries"), sum_money("amt").alias("amount"))
    )


def stream_suspense_bookings(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Append bookings with an unknown policy or an out-of-term date to ``suspense_bookings``.

    Policies are read once, at job startup. Returns the stored table.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    periods_df = materialize(_merge_coverage_periods(load_sources(spark, book)))
    entries_df = filter_booked_entries(feed.read(spark, book, "fact_prem"), types=None)
    booking_day = truncate_to_day("d_book")
    is_in_term = F.exists(
        "periods", lambda period: booking_day.between(period["start"], period["end"])
    )
    reason = F.when(F.col("periods").isNull(), "unknown_policy").otherwise(
        "outside_term"
    )
    suspense_df = (
        skew_join(
            entries_df.withColumn("policy_key", normalize_text("pol_num")),
            periods_df,
            "policy_key",
            "left",
        )
        .where(~is_in_term.eqNullSafe(True))
        .select("pol_num", "amt", "d_book", "amt_type", reason.alias("reason"))
    )
    table_path = join_path(output_folder, "suspense_bookings")
    feed.run(
        spark,
        output_folder,
        suspense_bookings=_build_append_writer(suspense_df, table_path),
    )
    return spark.read.schema(suspense_df.schema).parquet(table_path)


def _build_append_writer(df: DataFrame, table_path: str) -> DataStreamWriter:
    """Build a Parquet stream writer. The file sink's commit log makes batch replays idempotent."""
    return df.writeStream.format("parquet").option("path", table_path)


def _merge_coverage_periods(sources: Sources) -> DataFrame:
    """Return one row per policy number, with its terms merged into disjoint ``periods``.

    The array holds at most one period per two days, regardless of how many policies share a number.
    """
    start, end = F.col("effective_date"), F.col("end")
    policy_window = Window.partitionBy("policy_key").orderBy(start)
    previous_max_end = F.max(end).over(
        policy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        numbered_policies(sources)
        .groupBy("policy_key", start)
        .agg(F.max("expiration_date").alias("end"))
        .withColumn("end", F.when(start <= end, end))
        .withColumn(
            "opens",
            previous_max_end.isNull() | (F.datediff(start, previous_max_end) > 1),
        )
        .withColumn("period", F.count_if("opens").over(policy_window))
        .groupBy("policy_key", "period")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .groupBy("policy_key")
        .agg(
            F.collect_list(F.when(end.isNotNull(), F.struct("start", "end"))).alias(
                "periods"
            )
        )
    )
