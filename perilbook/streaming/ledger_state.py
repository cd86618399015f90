"""Stateful streaming aggregations over the ledger that upsert the changed keys.

Entries are partially aggregated within each task before they reach the state store, so a skewed
policy number that dominates a batch is not a bottleneck.
"""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import MONEY_TOTAL_TYPE, subtract_money, sum_money
from perilbook.functions.text import normalize_text, matches_label
from perilbook.operators.filters import filter_booked_entries
from perilbook.operators.ledger import (
    amount_for_type,
    filter_complete_entries,
    get_keyed_entries,
)
from perilbook.rules import DEDUCTION, PREMIUM
from perilbook.sources import Book
from perilbook.sources.workspace import join_path, resolve_output_folder
from perilbook.streaming.feed import DEFAULT_FEED, FeedConfig
from perilbook.streaming.keyed_table import KeyedTable


def stream_premium_totals(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Maintain ``premium_totals``, the gross and net premium per policy number."""
    totals_df = (
        get_keyed_entries(filter_booked_entries(feed.read(spark, book, "fact_prem")))
        .where(F.col("d_book").isNotNull())
        .groupBy("policy_key")
        .agg(
            F.count("*").alias("entries"),
            F.max("d_book").alias("last_booked"),
            sum_money(amount_for_type(PREMIUM)).alias("gross_premium"),
            sum_money(amount_for_type(DEDUCTION)).alias("add_ded"),
        )
        .withColumn("net_premium", subtract_money("gross_premium", "add_ded"))
    )
    return _upsert_stream(totals_df, ["policy_key"], "premium_totals", output_dir, feed)


def stream_repeated_bookings(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Maintain ``repeated_bookings``, the ledger entries that were loaded more than once.

    The report sums all duplicates, however far apart they arrive; ``excess_amount`` is the amount
    that the extra copies add.
    """
    entry_keys = ["policy_key", "amt_type", "d_book", "amt"]
    copy_count = F.count("*")
    duplicates_df = (
        filter_complete_entries(
            filter_booked_entries(feed.read(spark, book, "fact_prem"), types=None)
        )
        .where(F.col("amt_type").isNotNull())
        .withColumn("amt_type", normalize_text("amt_type"))
        .groupBy(*entry_keys)
        .agg(
            copy_count.alias("copies"),
            (F.col("amt") * (copy_count - 1))
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess_amount"),
            F.min("d_load").alias("first_loaded"),
            F.max("d_load").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )
    return _upsert_stream(
        duplicates_df, entry_keys, "repeated_bookings", output_dir, feed
    )


def stream_missing_deductions(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Maintain ``open_postings``, the premium postings that have no deduction yet.

    A posting is all entries with the same policy number and booking time. A matching deduction
    clears it, whether it arrives before, with or long after the premium.
    """
    posting_keys = ["policy_key", "d_book"]
    postings_df = (
        filter_complete_entries(
            filter_booked_entries(feed.read(spark, book, "fact_prem"))
        )
        .groupBy(*posting_keys)
        .agg(
            F.count(amount_for_type(PREMIUM)).alias("entries"),
            sum_money(amount_for_type(PREMIUM)).alias("premium"),
            F.bool_or(matches_label("amt_type", DEDUCTION)).alias("cleared"),
        )
        .where(F.col("entries") > 0)
    )
    return _upsert_stream(
        postings_df,
        posting_keys,
        "open_postings",
        output_dir,
        feed,
        delete_if="cleared",
    )


def _upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    name: str,
    output_dir: str | PathLike | None,
    feed: FeedConfig,
    delete_if: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``name``, and return that table."""
    spark = updates_df.sparkSession
    folder = resolve_output_folder(spark, output_dir)
    output_df = updates_df if delete_if is None else updates_df.drop(delete_if)
    table = KeyedTable(
        join_path(folder, name), keys, output_df.schema, feed.table_buckets
    )
    keep_condition = None if delete_if is None else ~F.col(delete_if)
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, keep_condition)
    )
    feed.run(spark, folder, **{name: writer})
    return table.read(spark)
