"""Tests that the report minimizes scans and shuffles and cleans up its intermediate files."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perilbook import exposure_report, load_sources, scratch_scope
from perilbook.functions.text import (
    normalize_text,
    matches_label,
    label_prefix_variants,
)
from perilbook.operators import report as report_steps
from perilbook.operators.bloom import (
    WORDS_CONFIG_KEY,
    BloomFilter,
    split_possible_duplicates,
    materialize_filters,
)
from perilbook.operators.filters import filter_by_labels
from perilbook.operators.ordering import sort_pages, with_pages
from perilbook.operators.sieve import Sieve
from perilbook.plans.report.blocks import net_premium
from perilbook.plans.report.history import exposure_report_history
from perilbook.plans.report.monthly import (
    deliver_report,
    exposure_staging_table,
    publish_report,
)
from perilbook.session import run_concurrently
from perilbook.sources.workspace import materialize, path_exists
from perilbook.specifications import STATEMENT_DATE, specification
from perilbook.streaming.routing import stream_ledger_ingest
from tests.books import write_book, write_table
from tests.compare import assert_matches_sql, assert_same_rows, query, rows
from tests.plans import get_executed_steps

REPORT_SQL = specification("exposure_report")
LOCATION_TABLES = {
    "postal_address": "parent_id",
    "policy_risk_location_building": "policy_risk_location_id",
    "custom_property": "instance_id",
}
COVERAGE_TABLES = (
    "policy_limit",
    "policy_deductible_sir",
    "policy_insured",
    "policy_coverage_part",
)


def test_shuffles_only_reported_locations_and_range_partitions_only_narrow_rows(
    spark, sample_book, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report = exposure_report(spark, sample_book)
    assert_matches_sql(report, sample_book, REPORT_SQL)
    steps = get_executed_steps(report)

    needed_rows = Counter()
    for table, key in LOCATION_TABLES.items():
        in_report = f"{key} IN (SELECT location_ID FROM ({REPORT_SQL}))"
        ((matched, total),) = query(
            sample_book, f"SELECT count_if({in_report}), count(*) FROM {table}"
        )
        scans = [step for step in steps if f"{table}.parquet" in step.text]
        assert scans and matched < total / 3
        for scan in scans:
            needed_rows[
                next(step for step in scan.consumers if step.name == "Exchange")
            ] += matched
    assert all(
        step.metric("shuffleRecordsWritten") < 1.15 * count
        for step, count in needed_rows.items()
    )

    (ledger_scan,) = [step for step in steps if "fact_prem.parquet" in step.text]
    downstream_ops = [step.name for step in ledger_scan.consumers]
    assert downstream_ops.index("BroadcastHashJoin") < downstream_ops.index(
        "HashAggregate"
    )

    shuffles = [step.node for step in steps if step.name == "Exchange"]
    (range_shuffle,) = [
        node for node in shuffles if "range" in node.outputPartitioning().toString()
    ]
    assert range_shuffle.output().size() <= 6


def test_coverage_tables_are_filtered_before_shuffle(
    spark, sample_book, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dfs = []
    monkeypatch.setattr(
        report_steps, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    dfs.append(exposure_report(spark, sample_book))
    assert all(df.collect() for df in dfs)
    steps = [step for df in dfs for step in get_executed_steps(df)]
    for table in COVERAGE_TABLES:
        ((total,),) = query(sample_book, f"SELECT count(*) FROM {table}")
        (scan,) = [step for step in steps if f"{table}.parquet" in step.text]
        shuffle = next(step for step in scan.consumers if step.name == "Exchange")
        assert 0 < shuffle.metric("shuffleRecordsWritten") < 0.45 * total, table


def test_prefilter_keeps_expired_terms_and_removed_locations_for_policy_number(
    spark, tmp_path
):
    terms = [
        (1, "A-1", "2024-01-01"),
        (2, "a-1 ", "2020-01-01"),
        (3, "B-2", None),
        (4, None, None),
    ]
    tables = {
        "insurance_policy": [(*term, None, 0, 1, 1) for term in terms],
        "policy_risk_location": [
            (10, 1, 1, None),
            (20, 2, 1, "2021-01-01"),
            (30, 3, 1, None),
        ],
        "policy_coverage_part": [(100, 1), (200, 2), (300, 3), (400, None)],
        "policy_deductible_sir": [
            (part, "Flood", 1) for part in (100, 200, 200, 300, 400, None)
        ],
        "v_bus": [("A-1  ",), ("B-2",), (None,)],
    }
    src = load_sources(spark, write_book(tmp_path, tables))
    prefilter = Sieve.of(src, spark.sql("SELECT 'a-1' AS policy_key"), STATEMENT_DATE)
    coverage_src = prefilter.cover(src)
    schedule_src = prefilter.schedule(src)

    def get_sorted_keys(df) -> list:
        return sorted(row[0] for row in rows(df))

    assert get_sorted_keys(coverage_src.policy) == [1, 2]
    assert get_sorted_keys(coverage_src.policy_deductible_sir) == [100, 200, 200]
    assert get_sorted_keys(coverage_src.v_bus) == ["A-1  "]
    assert get_sorted_keys(coverage_src.policy_risk_location) == [10, 20]
    assert get_sorted_keys(schedule_src.policy_risk_location) == [10]


@pytest.mark.parametrize("words, threshold", [(2, "10m"), (2, "-1"), (1 << 22, "-1")])
def test_bloom_filter_size_does_not_affect_report(
    spark, messy_book, settings, words, threshold
):
    settings(
        {
            WORDS_CONFIG_KEY: str(words),
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
    )
    assert_matches_sql(exposure_report(spark, messy_book), messy_book, REPORT_SQL)


@pytest.mark.parametrize(
    "words, let_through", [(1 << 22, 0.001), (1000, 0.06), (10, 1)]
)
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, settings, words, let_through
):
    settings({WORDS_CONFIG_KEY: str(words)})
    (bloom,) = materialize_filters(BloomFilter.of(spark.range(0, 80_000, 10), "id"))
    filtered_df = bloom.sift(spark.range(80_000), "id")
    true_positives, total = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count("*")
    ).first()
    assert bloom.table.count() <= min(words, 8000)
    assert true_positives == 8000 and total - true_positives <= let_through * 72_000


@pytest.mark.parametrize("words, least_single", [(1 << 22, 895), (16, 800), (1, 0)])
def test_split_separates_all_duplicate_keys_without_losing_rows(
    spark, settings, words, least_single
):
    settings({WORDS_CONFIG_KEY: str(words)})
    df = spark.range(1100).selectExpr("id", "nullif(id % 1000, 0) AS count")
    unique_rows, possible_duplicates = (
        rows(part) for part in split_possible_duplicates(df, "count")
    )
    assert_same_rows([*unique_rows, *possible_duplicates], rows(df))
    assert len(unique_rows) >= least_single and all(
        100 <= key < 1000 for _, key in unique_rows
    )


def test_sort_pages_gives_total_order_after_repartition_and_explode(spark):
    keys = ["a", "b"]
    narrow_df = spark.range(3000).selectExpr(
        "nullif(least(id * 7 % 9, 5), 0) a", "id * 13 % 1000 b"
    )
    wide_df = (
        with_pages(narrow_df, keys)
        .repartition(3)
        .withColumn("c", F.explode(F.lit([1, 2])))
    )
    sorted_df = sort_pages(wide_df, keys)
    assert rows(sorted_df.select(keys)) == rows(
        narrow_df.union(narrow_df).orderBy(keys)
    )
    assert (
        sorted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1200
    )


def test_ledger_partitions_after_report_date_are_pruned(spark, tmp_path):
    booking_dates = [
        "2024-04-30",
        "2024-05-15",
        "2024-06-01",
        "2024-06-02",
        "2024-07-01",
        "2025-01-01",
    ]
    entries = [
        ("A-1", 10**n, day, "bus", "premium", None)
        for n, day in enumerate(booking_dates)
    ]
    book = write_book(tmp_path / "book", {"fact_prem": entries})
    stream_ledger_ingest(spark, book, tmp_path)

    premiums = net_premium(spark, load_sources(spark, book, ledger=tmp_path / "ledger"))
    assert rows(premiums) == [("a-1", 111, None, None)]
    (scan,) = [step for step in get_executed_steps(premiums) if step.text]
    assert re.search(r"PartitionFilters: .*booking_month\S* <= 2024-06-01", scan.text)
    assert scan.metric("numPartitions") == scan.metric("numFiles") == 3


def test_pushdown_skips_row_groups_of_other_sources_and_amount_types(spark, tmp_path):
    labels = [
        ("legacy", "premium"),
        ("bus", "tax"),
        ("BuS  ", "PREMIUM "),
        ("treaty", "fee"),
    ]
    entries = [
        ("A-1", 1, "2020-01-01", *pair, None) for pair in labels for _ in range(100)
    ]
    path = tmp_path / "fact_prem.parquet"
    write_table(path, "fact_prem", entries)
    pq.write_table(pq.read_table(path), path, row_group_size=100)

    premiums = net_premium(spark, tmp_path)
    assert rows(premiums) == [("a-1", 100, None, None)]
    (scan,) = [step for step in get_executed_steps(premiums) if step.text]
    assert re.search("PushedFilters: .*With.amt_type.*With.data_source", scan.text)
    assert scan.metric("numOutputRows") == 100


def test_prefix_variants_cover_every_character_that_normalizes_to_alphanumeric(spark):
    code_points = spark.range(0x110000).where("id NOT BETWEEN 55296 AND 57343")
    texts = code_points.selectExpr(
        "decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32') AS text"
    )
    normalized_df = texts.select("text", normalize_text("text").alias("folded")).where(
        "folded RLIKE '^[a-z0-9]'"
    )
    assert all(
        text in label_prefix_variants(label[0]) for text, label in rows(normalized_df)
    )


def test_prefix_filter_keeps_every_matching_label_variant(spark):
    labels = ["", "k", "a_b", "o'k", "50%", "Éa", "kİ", "ab cd ", " x"]
    texts = [
        None,
        "K",
        *(variant for x in labels for variant in (x, x.upper() + " ", x + "z")),
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for selected_labels in [[], *([label] for label in labels)]:
        expected = rows(df.where(matches_label("text", *selected_labels)))
        assert_same_rows(rows(filter_by_labels(df, "text", selected_labels)), expected)


@pytest.mark.parametrize(
    "job, dates",
    [
        (publish_report, []),
        (deliver_report, []),
        (exposure_staging_table, []),
        (exposure_report_history, [STATEMENT_DATE, date(2024, 7, 1)]),
    ],
)
def test_report_jobs_clean_up_scratch_files(
    spark, messy_book, tmp_path, monkeypatch, job, dates
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "perilbook.sources.workspace.shared_folder", lambda _: scratch_dir
    )
    assert job(spark, messy_book, *dates, output_dir=tmp_path).count() > 0
    assert list(scratch_dir.iterdir()) == []


def test_scratch_scope_cleans_up_only_its_own_files_across_threads_and_on_failure(
    spark,
):
    def write_scratch_file() -> str:
        return materialize(spark.range(3)).inputFiles()[0]

    unscoped_file = write_scratch_file()
    with pytest.raises(InterruptedError), scratch_scope():
        outer_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
        with scratch_scope():
            inner_file = write_scratch_file()
        assert [path_exists(spark, file) for file in (*outer_files, inner_file)] == [
            True,
            True,
            False,
        ]
        raise InterruptedError
    assert [path_exists(spark, file) for file in (*outer_files, unscoped_file)] == [
        False,
        False,
        True,
    ]
