"""Streaming jobs that maintain running totals by applying each micro-batch's net delta.

Each job aggregates a batch, joins it to static tables and aggregates again, which a single
streaming aggregation cannot do. A batch reads the table version that preceded it, so replaying it
after a restart is idempotent. The static tables are read once, at job startup.
"""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilbook.functions.amounts import null_to_zero, parse_whole_amount
from perilbook.functions.dates import truncate_to_day
from perilbook.functions.text import normalize_text
from perilbook.operators.filters import filter_booked_entries
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.locations import live_locations, with_geography
from perilbook.operators.policies import (
    get_latest_per_policy_key,
    numbered_policies,
    with_product,
)
from perilbook.operators.properties import select_properties_by_label
from perilbook.report_date import AsOf, dated
from perilbook.rules import PREMIUM, VALUE_AT_RISK
from perilbook.session import cached
from perilbook.sources import Book, load_sources
from perilbook.sources.workspace import join_path, materialize, resolve_output_folder
from perilbook.streaming.feed import DEFAULT_FEED, FeedConfig
from perilbook.streaming.keyed_table import KeyedTable

_DAILY_PREMIUM_SCHEMA = (
    "booking_day date, product string, "
    "entries bigint, written decimal(38,4), returned decimal(38,4)"
)
_LOCATION_CONTENTS_SCHEMA = "location_id bigint, text string, replaced_text string"
_STATE_CONTENTS_SCHEMA = (
    "country string, state string, locations bigint, contents decimal(38,0)"
)


def stream_daily_product_premium(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Maintain ``daily_product_premium``: written and returned premium per product and day.

    A late-arriving entry updates the totals for its original booking day. Each policy number maps
    to the product of its latest policy.
    """
    sources = load_sources(spark, book)
    output_folder = resolve_output_folder(spark, output_dir)
    latest_policies_df = get_latest_per_policy_key(
        numbered_policies(sources), "division_id"
    )
    products_df = materialize(
        with_product(latest_policies_df, sources).select("policy_key", "product")
    )
    daily_table = _table(
        output_folder,
        "daily_product_premium",
        ["booking_day", "product"],
        _DAILY_PREMIUM_SCHEMA,
        feed,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        policy_totals_df = batch_df.groupBy(
            normalize_text("pol_num").alias("policy_key"),
            truncate_to_day("d_book").alias("booking_day"),
        ).agg(
            F.count("*").alias("entries"),
            F.sum(F.greatest("amt", F.lit(0))).alias("written"),
            F.sum(F.least("amt", F.lit(0))).alias("returned"),
        )
        _increment_totals(
            daily_table,
            policy_totals_df.join(products_df, "policy_key", "left"),
            batch_id,
        )

    premiums_df = filter_booked_entries(
        feed.read(spark, book, "fact_prem"), types=[PREMIUM]
    )
    writer = premiums_df.where(F.col("d_book").isNotNull()).writeStream.foreachBatch(
        process_batch
    )
    feed.run(spark, output_folder, daily_product_premium=writer)
    return daily_table.read(spark)


@dated
def stream_state_contents(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    output_dir: str | PathLike | None = None,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Maintain ``state_contents``, the live insured contents per state, from streamed valuations.

    ``location_contents`` stores each location's lexicographically greatest valuation text. When a
    greater one arrives, the old amount is subtracted and the new one is added if it can be parsed.

    The set of live locations and their geography can change between runs. A resumed job therefore
    first recomputes the totals from ``location_contents``, so its result matches a fresh run.
    """
    sources = load_sources(spark, book)
    output_folder = resolve_output_folder(spark, output_dir)
    geography_df = materialize(
        with_geography(live_locations(sources, asof).select("location_id"), sources)
    )
    location_table = _table(
        output_folder,
        "location_contents",
        ["location_id"],
        _LOCATION_CONTENTS_SCHEMA,
        feed,
    )
    state_table = _table(
        output_folder,
        "state_contents",
        ["country", "state"],
        _STATE_CONTENTS_SCHEMA,
        feed,
    )

    def compute_deltas(locations_df: DataFrame, **sign_by_column: int) -> DataFrame:
        signed_amounts = [
            F.struct(
                F.lit(sign).alias("locations"),
                (parse_whole_amount(column) * sign).alias("contents"),
            )
            for column, sign in sign_by_column.items()
        ]
        deltas_df = locations_df.select(
            "location_id", F.inline(F.array(*signed_amounts))
        ).dropna()
        return skew_join(deltas_df, geography_df, "location_id")

    def recompute_totals(batch_id: int) -> None:
        state_table.restate(
            _sum_by_key(
                state_table, compute_deltas(location_table.read(spark), text=1)
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy("location_id").agg(F.max("text").alias("text"))
        ) as incoming_df:
            existing_df = location_table.lookup(incoming_df, batch_id)
            existing_df = existing_df.selectExpr("location_id", "text AS replaced_text")
            updates_df = incoming_df.join(existing_df, "location_id", "left").where(
                F.col("replaced_text").isNull()
                | (F.col("text") > F.col("replaced_text"))
            )
            changed_df = location_table.upsert(updates_df, batch_id)
        if batch_id == resume_batch_id:
            # A replayed batch would otherwise apply its deltas to the previous run's totals.
            recompute_totals(batch_id)
        else:
            deltas_df = compute_deltas(changed_df, text=1, replaced_text=-1)
            _increment_totals(
                state_table, deltas_df, batch_id, keep=F.col("locations") > 0
            )

    resume_batch_id = location_table.last_batch(spark)
    if resume_batch_id >= 0:
        recompute_totals(resume_batch_id)
    properties_df = select_properties_by_label(
        feed.read(spark, book, "custom_property"), sources, [VALUE_AT_RISK]
    )
    valuations_df = properties_df.selectExpr(
        "instance_id AS location_id", "property_value AS text"
    ).dropna()
    feed.run(
        spark,
        output_folder,
        state_contents=valuations_df.writeStream.foreachBatch(process_batch),
    )
    return state_table.read(spark)


def _table(
    folder: str, name: str, keys: list[str], schema: str, feed: FeedConfig
) -> KeyedTable:
    path = join_path(folder, name)
    return KeyedTable(path, keys, StructType.fromDDL(schema), feed.table_buckets)


def _sum_by_key(table: KeyedTable, df: DataFrame) -> DataFrame:
    measures = [name for name in table.schema.names if name not in table.keys]
    return df.groupBy(*table.keys).agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in measures]
    )


def _increment_totals(
    table: KeyedTable, deltas_df: DataFrame, batch_id: int, keep: Column | None = None
) -> None:
    """Add ``deltas_df`` to the stored totals and upsert the affected keys."""
    with cached(_sum_by_key(table, deltas_df)) as net_deltas_df:
        existing_df = table.lookup(net_deltas_df, batch_id)
        table.upsert(
            _sum_by_key(table, union_all([net_deltas_df, existing_df])), batch_id, keep
        )
