"""Reconcile the report against the ledger, and compare report snapshots."""

from datetime import date, timedelta
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import sum_money, null_to_zero
from perilbook.functions.dates import start_of_day
from perilbook.functions.text import normalize_text, matches_label
from perilbook.operators.filters import filter_booked_entries, filter_by_labels
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.ledger import amount_for_type, get_keyed_entries
from perilbook.operators.policies import numbered_policies
from perilbook.operators.report import (
    REPORT_COLUMNS,
    premium_block,
    build_report_snapshots,
    report_rows,
)
from perilbook.plans.quality.report_audits import report_exclusion_reasons
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEDUCTION, DEFAULT_RULES, PREMIUM, Rules
from perilbook.sources import Book, load_sources
from perilbook.sources.book import read_stored_table
from perilbook.sources.workspace import materialize

_SNAPSHOTS = ("before", "after")
# Sentinel `gap` values for policy numbers of unequal length: a character was inserted or deleted.
_INSERTED, _DELETED = -1, -2


@dated
def report_premium_tie_out(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify every premium and deduction entry as reported or by its exclusion reason.

    Each entry gets the first matching outcome, and the result has a row for every outcome.
    ``report_gross`` and ``report_net`` count each reported policy number's premium once, and must
    reconcile with the ledger totals in the same row.
    """
    sources = load_sources(spark, book)
    exclusion_reasons = report_exclusion_reasons(spark, sources, asof, rules)
    policy_status = (
        numbered_policies(sources)
        .join(exclusion_reasons, "policy_id")
        .groupBy("policy_key")
        .agg(F.bool_or("on_report").alias("on_report"))
        .join(premium_block(sources, asof, rules).drop("add_ded"), "policy_key", "left")
    )
    entry_conditions = {
        "other_source": ~matches_label("data_source", rules.ledger_source).eqNullSafe(
            True
        ),
        "no_date": F.col("d_book").isNull(),
        "after_cutoff": F.col("d_book") > start_of_day(asof),
    }
    policy_conditions = {
        "unknown_policy": F.col("on_report").isNull(),
        "off_report": ~F.col("on_report"),
        "without_net": F.col("net_policy_premium").isNull(),
        "reported": F.lit(True),
    }
    entry_totals = (
        filter_by_labels(sources.fact_prem, "amt_type", [PREMIUM, DEDUCTION])
        .groupBy(
            normalize_text("pol_num").alias("policy_key"),
            _first_matching_outcome(entry_conditions).alias("set_aside"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.sum(amount_for_type(PREMIUM)).alias("premium"),
            F.sum(amount_for_type(DEDUCTION)).alias("add_ded"),
        )
    )
    is_reported = F.col("set_aside").isNull() & F.col("on_report")
    classified_df = entry_totals.join(policy_status, "policy_key", "left").withColumns(
        {
            "outcome": F.coalesce(
                "set_aside", _first_matching_outcome(policy_conditions)
            ),
            "report_gross": F.when(is_reported, F.col("gross_policy_premium")),
            "report_net": F.when(is_reported, F.col("net_policy_premium")),
        }
    )
    all_outcomes = F.explode(F.lit([*entry_conditions, *policy_conditions])).alias(
        "outcome"
    )
    amount_columns = ("premium", "add_ded", "report_gross", "report_net")
    return (
        union_all([classified_df, spark.range(1, numPartitions=1).select(all_outcomes)])
        .groupBy("outcome")
        .agg(
            null_to_zero(F.sum("entries")).alias("entries"),
            F.count("policy_key").alias("policies"),
            *[null_to_zero(sum_money(name)).alias(name) for name in amount_columns],
        )
    )


@dated
def report_differences(
    spark: SparkSession,
    book: Book | None,
    asof: AsOf = None,
    rules: Rules = DEFAULT_RULES,
    before: str | PathLike | None = None,
    after: str | PathLike | None = None,
) -> DataFrame:
    """Compare two report snapshots and return the locations and columns that differ.

    ``before`` and ``after`` are paths to stored reports, e.g. from a legacy system and its
    replacement. By default, the book's report at ``asof`` is compared with its report at the
    preceding month start.
    """

    def load_snapshot(path: str | PathLike | None, snapshot_date: date) -> DataFrame:
        if path is None:
            return materialize(
                report_rows(load_sources(spark, book), snapshot_date, rules)
            )
        return read_stored_table(spark, path, REPORT_COLUMNS)

    prior_month_start = (asof - timedelta(days=1)).replace(day=1)
    # A join covering both dates also reads amounts in neither snapshot, which must not fail a strict run.
    if before is None and after is None and not rules.strict:
        snapshots = build_report_snapshots(
            load_sources(spark, book), prior_month_start, asof, rules
        )
        return compare_reports(*snapshots)
    return compare_reports(
        load_snapshot(before, prior_month_start), load_snapshot(after, asof)
    )


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per policy number and location whose rows were added, dropped or changed.

    Rows are compared using exact, null-safe equality. For a changed location, ``changed_columns``
    lists the columns whose sets of values differ. Only changed locations are unpivoted by column.
    """
    row_counts = materialize(
        union_all(
            snapshot.select(
                F.struct(*REPORT_COLUMNS).alias("row"), F.lit(True).alias(name)
            )
            for name, snapshot in zip(_SNAPSHOTS, (before, after))
        )
        .groupBy("row")
        .agg(*[F.count(name).alias(name) for name in _SNAPSHOTS])
        .withColumn("group", _group_key("row"))
    )
    differing_groups = (
        row_counts.groupBy("group")
        .agg(
            (F.least(*map(F.max, _SNAPSHOTS)) > 0).alias("in_both"),
            F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        )
        .where("differs")
    )
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "dropped")
        .otherwise("changed")
    )
    changed_columns = F.transform(
        F.sort_array("places"), lambda index: F.lit(list(REPORT_COLUMNS))[index]
    )
    return _find_changed_column_indices(
        skew_join(row_counts, differing_groups, "group")
    ).select(
        "group.*",
        change_type.alias("difference"),
        "rows_before",
        "rows_after",
        F.when(change_type == "changed", F.concat_ws(",", changed_columns)).alias(
            "changed_columns"
        ),
    )


def miskeyed_number_matching(spark: SparkSession, book: Book) -> DataFrame:
    """Fuzzy match each unmatched ledger policy number to known numbers at edit distance 1.

    An edit inserts, deletes or substitutes one character. ``suggested_key`` is set only when there
    is exactly one candidate. Numbers are joined on their single-character deletion variants, and
    candidates are aggregated before the join, so individual pairs are never generated.
    """
    sources = load_sources(spark, book)
    has_number = F.col("policy_key") != ""
    known_keys = materialize(
        numbered_policies(sources).where(has_number).select("policy_key").distinct()
    )
    unmatched_df = materialize(
        get_keyed_entries(filter_booked_entries(sources.fact_prem, types=None))
        .where(has_number)
        .groupBy("policy_key")
        .agg(
            F.count("*").alias("entries"),
            sum_money(amount_for_type(PREMIUM)).alias("premium"),
        )
        .join(known_keys, "policy_key", "left_anti")
    )

    candidates = (
        _generate_deletion_variants(
            known_keys, unmatched_df, whole=_INSERTED, shortened=_DELETED
        )
        .groupBy("gap", "rest")
        .agg(F.count("*").alias("candidates"), F.min("policy_key").alias("candidate"))
    )
    unmatched_variants = _generate_deletion_variants(
        unmatched_df, known_keys, whole=_DELETED, shortened=_INSERTED
    )
    matches = (
        unmatched_variants.join(candidates, ["gap", "rest"])
        .groupBy("policy_key")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("candidate").alias("candidate"),
        )
    )
    return unmatched_df.join(matches, "policy_key", "left").select(
        F.col("policy_key").alias("ledger_key"),
        "entries",
        "premium",
        null_to_zero("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("suggested_key"),
    )


def _first_matching_outcome(conditions: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(condition, outcome) for outcome, condition in conditions.items()]
    )


def _group_key(row_column: str) -> Column:
    """Return a report row's policy key and location, as a struct so that joins are null-safe."""
    policy_key = normalize_text(f"{row_column}.Policy_Number")
    location_id = F.col(f"{row_column}.location_ID")
    return F.struct(policy_key.alias("policy_key"), location_id.alias("location_id"))


def _find_changed_column_indices(df: DataFrame) -> DataFrame:
    """Return each group's row count per snapshot and its changed column indices (``places``).

    A column has changed if one of its values appears in only one snapshot. Rows are counted by
    their first cell. Groups that are not ``in_both`` emit only one placeholder cell per row.
    """
    cells = F.array(*[F.col("row")[name].cast("string") for name in REPORT_COLUMNS])
    cells = F.when(F.col("in_both"), cells).otherwise(F.array(F.lit(None)))
    is_first_column = F.col("place") == 0
    in_one_snapshot = F.least(*_SNAPSHOTS) == 0
    return (
        df.select("group", *_SNAPSHOTS, F.posexplode(cells).alias("place", "value"))
        .groupBy("group", "place", "value")
        .agg(*[F.sum(name).alias(name) for name in _SNAPSHOTS])
        .where(is_first_column | in_one_snapshot)
        .groupBy("group")
        .agg(
            *[
                F.sum(F.when(is_first_column, F.col(name))).alias(f"rows_{name}")
                for name in _SNAPSHOTS
            ],
            F.collect_set(F.when(in_one_snapshot, F.col("place"))).alias("places"),
        )
    )


def _generate_deletion_variants(
    keys_df: DataFrame, other_keys_df: DataFrame, whole: int, shortened: int
) -> DataFrame:
    """Generate the (``gap``, ``rest``) join keys for matching policy numbers at edit distance 1.

    Each policy key yields itself with ``gap`` set to the ``whole`` sentinel, each distinct
    single-character deletion with the ``shortened`` sentinel, and each deletion with its position.
    Keys are skipped unless ``other_keys_df`` has one within one character of the same length, so
    long free text in the column is never exploded.
    """
    length = F.length("policy_key")
    candidate_lengths = other_keys_df.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    shortened_key = F.overlay("policy_key", F.lit(""), "gap", 1)
    # Deleting any character in a run of repeats gives the same string, so only the first gets the sentinel.
    is_run_start = F.expr(
        "gap = 1 OR substr(policy_key, gap, 1) != substr(policy_key, gap - 1, 1)"
    )
    position = F.col("gap")
    sentinel_pairs = [
        (F.when(position == 1, whole), F.col("policy_key")),
        (F.when(is_run_start, shortened), shortened_key),
    ]
    variants = F.array(
        *[
            F.struct(tag.alias("gap"), key.alias("rest"))
            for tag, key in [*sentinel_pairs, (position, shortened_key)]
        ]
    )
    return (
        skew_join(
            keys_df.withColumn("length", length), candidate_lengths.distinct(), "length"
        )
        .withColumn("gap", F.explode(F.sequence(F.lit(1), "length")))
        .select("policy_key", F.inline(variants))
        .dropna()
    )
