"""Resumable backfill of the exposure report history table, partitioned by month."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import (
    MONEY_TYPE,
    sum_money,
    null_to_zero,
    sum_whole_amounts,
)
from perilbook.functions.dates import list_month_starts, next_monthly_cutoff
from perilbook.functions.text import normalize_text
from perilbook.operators.calendar import build_date_spine
from perilbook.operators.columns import net_premium
from perilbook.operators.filters import (
    active_locations,
    filter_booked_entries,
    filter_in_force,
)
from perilbook.operators.joins import union_all
from perilbook.operators.ledger import amount_for_type, get_keyed_entries
from perilbook.operators.report import build_exposure_rows, apply_report_layout
from perilbook.report_date import get_default_date
from perilbook.rules import DEDUCTION, DEFAULT_RULES, PREMIUM, Rules
from perilbook.session import map_concurrently
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.sinks import store_table
from perilbook.sources.workspace import (
    join_path,
    list_committed_subfolders,
    materialize,
    resolve_output_folder,
    scratch_scope,
)

HISTORY_TABLE = "exposure_report_history"
MONTHS_PER_PASS = 12

_ENTRY_TYPE_BY_COLUMN = {"gross_policy_premium": PREMIUM, "add_ded": DEDUCTION}


def exposure_report_history(
    spark: SparkSession,
    book: Book,
    first_month: date | None = None,
    last_month: date | None = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Write the report for each month start in a date range and return monthly control totals.

    The table is partitioned by ``as_of_date`` and each partition is committed independently.
    Restarting with the same ``output_dir`` skips committed partitions. ``rerun`` overwrites the
    partitions in the range and leaves all others untouched. An omitted bound defaults to the start
    or end of the other bound's calendar year; if both are omitted, the current year is used.
    """
    year = (first_month or last_month or get_default_date(spark)).year
    months = list_month_starts(
        first_month or date(year, 1, 1), last_month or date(year, 12, 1)
    )
    table = join_path(resolve_output_folder(spark, output_dir), HISTORY_TABLE)
    committed_partitions = [] if rerun else list_committed_subfolders(spark, table)
    pending_months = [
        month
        for month in months
        if _format_partition_name(month) not in committed_partitions
    ]
    for start in range(0, len(pending_months), MONTHS_PER_PASS):
        src = load_sources(spark, book).open()
        with scratch_scope():
            _write_monthly_partitions(
                src, pending_months[start : start + MONTHS_PER_PASS], rules, table
            )
    return _compute_control_totals(read_history(spark, table, months), months)


def read_history(spark: SparkSession, table: str, months: Sequence[date]) -> DataFrame:
    """Read the history partitions for the given months, including the ``as_of_date`` column."""
    partition_paths = [
        join_path(table, _format_partition_name(month)) for month in months
    ]
    history_df = spark.read.option("basePath", table).parquet(*partition_paths)
    return history_df.withColumn("as_of_date", F.col("as_of_date").cast("date"))


def _format_partition_name(month: date) -> str:
    return f"as_of_date={month}"


def _write_monthly_partitions(
    src: Sources, months: Sequence[date], rules: Rules, table: str
) -> None:
    """Join the sources once for all months, then filter and write each month without a shuffle."""
    build_premiums = partial(_pivot_monthly_premiums, months=months, rules=rules)
    exposure_df = materialize(
        build_exposure_rows(src, months[0], months[-1], build_premiums, rules)
    )

    def write_partition(month: date) -> None:
        active_df = active_locations(filter_in_force(exposure_df, month), month)
        month_df = active_df.withColumnsRenamed(
            {f"{name}_{month:%Y%m}": name for name in _ENTRY_TYPE_BY_COLUMN}
        )
        store_table(
            apply_report_layout(net_premium(month_df), rules.currency),
            table,
            _format_partition_name(month),
        )

    map_concurrently(exposure_df.sparkSession, write_partition, months)


def _pivot_monthly_premiums(
    src: Sources, months: Sequence[date], rules: Rules
) -> DataFrame:
    """Pivot cumulative premiums and deductions by month per policy number, in one ledger scan."""
    ledger_df = get_keyed_entries(
        filter_booked_entries(src.ledger, months[-1], rules.ledger_source)
    )
    cutoff = F.greatest(next_monthly_cutoff("d_book"), F.lit(months[0]))
    monthly_totals_df = ledger_df.groupBy("policy_key", cutoff.alias("cutoff")).agg(
        *[
            F.sum(amount_for_type(entry_type)).alias(name)
            for name, entry_type in _ENTRY_TYPE_BY_COLUMN.items()
        ]
    )
    return monthly_totals_df.groupBy("policy_key").agg(
        *[
            F.expr(f"sum({name}) FILTER (WHERE cutoff <= DATE '{month}')")
            .cast(MONEY_TYPE)
            .alias(f"{name}_{month:%Y%m}")
            for month in months
            for name in _ENTRY_TYPE_BY_COLUMN
        ]
    )


def _compute_control_totals(history_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute monthly control totals, counting each policy number and its premium once.

    Distinct location counts can be summed because a location belongs to only one policy number.
    """
    policy_totals_df = history_df.groupBy(
        "as_of_date", normalize_text("Policy_Number").alias("policy_key")
    ).agg(
        F.count("*").alias("report_rows"),
        F.count_distinct("location_ID").alias("locations"),
        F.sum("Contents").alias("contents"),
        F.max("Gross_Policy_Premium").alias("gross"),
    )
    date_spine_df = build_date_spine(history_df.sparkSession, months, "as_of_date")
    return (
        union_all([policy_totals_df, date_spine_df])
        .groupBy("as_of_date")
        .agg(
            null_to_zero(F.sum("report_rows")).alias("report_rows"),
            F.count("policy_key").alias("policies"),
            null_to_zero(F.sum("locations")).alias("locations"),
            sum_whole_amounts("contents").alias("contents_total"),
            sum_money("gross").alias("gross_premium"),
        )
        .orderBy("as_of_date")
    )
