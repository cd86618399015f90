"""Tests for loading extracts, exporting files, and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from perilbook import SourceError, exposure_report, load_sources, sources_from_relations
from perilbook.operators.joins import broadcast_if_small
from perilbook.plans.quality.extracts import (
    property_value_quarantine,
    source_control_counts,
)
from perilbook.plans.report.blocks import net_premium
from perilbook.session import default_settings
from perilbook.sources import RELATIONS, TABLES
from perilbook.sources.schemas import FINANCE_TABLES
from perilbook.sources.sinks import export_report, read_export, store_table
from perilbook.sources.workspace import (
    IterationCheckpoint,
    materialize_with_count,
    path_exists,
    shared_folder,
)
from perilbook.specifications import specification
from tests.books import CODES, generate_messy_tables, write_book, write_table
from tests.compare import assert_matches_sql, assert_same_rows, rows


def test_loads_policy_and_finance_tables_from_separate_directories(
    spark, messy_book, tmp_path
):
    for table, table_rows in generate_messy_tables(seed=1).items():
        subdir = "finance" if table in FINANCE_TABLES else "policy"
        write_table(tmp_path / subdir / f"{table}.parquet", table, table_rows)
    counts = source_control_counts(
        spark, tmp_path / "policy", finance_dir=tmp_path / "finance"
    )
    assert_matches_sql(counts, messy_book, specification("source_control_counts"))


def test_job_loads_only_required_tables_and_reports_missing_table(spark, tmp_path):
    write_table(tmp_path / "fact_prem.parquet", "fact_prem", [])
    assert rows(net_premium(spark, tmp_path)) == []
    with pytest.raises(SourceError, match="table insurance_policy is missing"):
        source_control_counts(spark, tmp_path)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    write_book(tmp_path, {})
    pq.write_table(
        pa.table({"policy_id": ["7"]}), tmp_path / "policy_coverage_part.parquet"
    )
    with pytest.raises(SourceError) as exc_info:
        source_control_counts(spark, tmp_path)
    assert str(exc_info.value) == (
        "table policy_coverage_part: column policy_coverage_part_id is missing; "
        "column policy_id is string, not bigint"
    )


def test_narrower_types_are_widened_and_extra_columns_dropped(spark, tmp_path):
    coverage_parts = pa.table(
        {
            "note": ["x"],
            "Policy_Id": pa.array([7], pa.int32()),
            "policy_coverage_part_id": [1],
        }
    )
    pq.write_table(coverage_parts, tmp_path / "policy_coverage_part.parquet")
    loaded_df = load_sources(spark, tmp_path).policy_coverage_part
    assert loaded_df.dtypes == [
        ("policy_coverage_part_id", "bigint"),
        ("policy_id", "bigint"),
    ]
    assert rows(loaded_df) == [(1, 7)]


def test_sources_can_be_built_from_dataframes(spark, data_root):
    book = str(data_root / "sf0.001")
    extracts = load_sources(spark, book)
    src = sources_from_relations({name: extracts[name] for name in RELATIONS})
    assert src.ledger_arrivals.columns == list(TABLES["fact_prem"])
    assert_matches_sql(
        exposure_report(spark, src), book, specification("exposure_report")
    )


def test_relations_can_be_queried_as_views(spark, messy_book):
    load_sources(spark, messy_book).create_views()
    assert rows(spark.sql("SELECT label FROM division WHERE code_id = 1")) == [
        ("Fine Art",)
    ]


def test_rows_are_split_into_quarantine_and_clean_tables_and_replaced_on_rerun(
    spark, tmp_path
):
    for bad_value in ("TBD", "1e6"):
        values = [
            (1, 0, bad_value),
            (1, 0, bad_value),
            (1, 3, " 2.5"),
            (1, 0, None),
            (1, 6, "not an amount"),
        ]
        book = write_book(
            tmp_path / bad_value, {"custom_property": values, "code_list": CODES}
        )
        failures = property_value_quarantine(spark, book, output_dir=tmp_path / "out")
        assert rows(failures) == [(1, "value at risk", bad_value, 2, False)]
    quarantined_rows, clean_rows = (
        rows(spark.read.parquet(str(tmp_path / "out" / name)))
        for name in ("property_quarantine", "property_clean")
    )
    assert quarantined_rows == [(1, 0, "1e6", "value at risk")] * 2
    assert clean_rows == [(1, 3, " 2.5", "flood limit (per location)", 3)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_round_trips_special_characters(spark, tmp_path, file_format):
    # Synthetic strings that incorrect CSV quoting, escaping or trimming would corrupt.
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'say "hi"',
        "a,b",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
    ]
    texts += ["#1", "null", "\t", "画廊 🔒"]
    timestamp = datetime(2024, 6, 1, 0, 0, 0, 1)
    expected = [(text, timestamp, text) for text in texts]
    df = spark.createDataFrame(
        expected, "text string, `a time` timestamp_ntz, last string"
    )
    export_report(df, tmp_path / "out", file_format)
    assert_same_rows(
        rows(read_export(spark, tmp_path / "out", df.schema, file_format)), expected
    )


def test_export_overwrites_only_with_replace_and_keeps_backup(spark, tmp_path):
    export_report(spark.range(3), tmp_path / "out")
    with pytest.raises(AnalysisException, match="already exists"):
        export_report(spark.range(1), tmp_path / "out")

    export_report(spark.range(1), tmp_path / "out", replace=True)
    (backup_dir,) = (tmp_path / "_replaced").glob("out.*")
    assert [
        spark.read.parquet(str(path)).count() for path in (backup_dir, tmp_path / "out")
    ] == [3, 1]


@pytest.mark.parametrize("name", ["", ".", "..", "../other"])
def test_store_table_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        store_table(spark.range(1), tmp_path, name)


def test_intermediate_results_are_written_to_configured_directory(spark):
    materialized_df, count = materialize_with_count(spark.range(5))
    assert count == materialized_df.count() == 5
    assert all(shared_folder(spark) in path for path in materialized_df.inputFiles())


def test_iteration_checkpoint_keeps_only_latest_version(spark):
    unrelated_df, _ = materialize_with_count(spark.range(3))
    checkpoint = IterationCheckpoint(spark)
    first_df, _ = checkpoint.replace(spark.range(10))
    old_files = first_df.inputFiles()
    second_df, count = checkpoint.replace(first_df.where("id < 4"))
    assert old_files and not any(path_exists(spark, file) for file in old_files)
    assert (count, second_df.count(), unrelated_df.count()) == (4, 4, 3)


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///tmp"})
        )
        == "hdfs:///tmp"
    )
    assert Path(shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, messy_book, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    src = load_sources(spark, messy_book)
    divisions = src.division.withColumnRenamed("code_id", "division_id")
    for max_bytes, expected in ((1 << 20, True), (10, False)):
        src.policy.join(
            broadcast_if_small(divisions, max_bytes), "division_id"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) is expected


def test_default_settings_do_not_override_session_config_and_are_unset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "7"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]
