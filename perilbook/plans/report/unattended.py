"""Scheduled monthly job that derives its report date from the current date."""

from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import MONEY_TYPE, sum_money, null_to_zero
from perilbook.functions.text import normalize_text
from perilbook.operators.joins import union_all
from perilbook.operators.report import report_rows
from perilbook.plans.report import blocks
from perilbook.report_date import get_current_month_start
from perilbook.rules import DEFAULT_RULES, Rules
from perilbook.session import map_concurrently
from perilbook.sources import Book, load_sources
from perilbook.sources.sinks import store_table
from perilbook.sources.workspace import resolve_output_folder, scratch_scope


def current_month_run(
    spark: SparkSession,
    book: Book,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
) -> DataFrame:
    """Write the report, location schedule, premiums and policy register as of this month's start.

    The date is resolved once, so all four outputs stay consistent even if the run crosses a month
    boundary. A rerun overwrites them. Returns control totals computed from the stored tables,
    counting each policy number and its premium once.
    """
    asof = get_current_month_start(spark)
    src = load_sources(spark, book).open()
    folder = resolve_output_folder(spark, output_dir)
    output_builders = {
        "location_schedule": partial(blocks.location_schedule, spark),
        "net_premium": partial(blocks.net_premium, spark),
        "policies_in_force": partial(blocks.policies_in_force, spark),
        "exposure_report": report_rows,
    }

    def write_output(name: str) -> DataFrame:
        with scratch_scope():
            totals_df = _compute_control_totals(
                store_table(output_builders[name](src, asof, rules), folder, name)
            )
        return totals_df.select(
            F.lit(name).alias("output_name"), F.lit(asof).alias("as_of_date"), "*"
        )

    return union_all(map_concurrently(spark, write_output, output_builders))


def _compute_control_totals(df: DataFrame) -> DataFrame:
    columns = {name.lower() for name in df.columns}
    policy_key = normalize_text(
        "policy_number" if "policy_number" in columns else "policy_key"
    )
    has_premium = "gross_policy_premium" in columns
    premium = (
        F.col("gross_policy_premium") if has_premium else F.lit(None).cast(MONEY_TYPE)
    )
    return (
        df.groupBy(policy_key.alias("number"))
        .agg(F.count("*").alias("rows"), F.max(premium).alias("premium"))
        .agg(
            null_to_zero(F.sum("rows")).alias("row_count"),
            F.count("number").alias("policies"),
            sum_money("premium").alias("gross_premium"),
        )
    )
