"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

import os
import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilbook import SourceError
from perilbook.catalog import JOBS
from perilbook.sources import workspace
from perilbook.specifications import specification
from perilbook.streaming.feed import FeedConfig
from perilbook.streaming.keyed_table import KeyedTable
from perilbook.streaming.ledger_state import stream_missing_deductions
from perilbook.streaming.routing import stream_ledger_ingest
from perilbook.streaming.running_totals import stream_state_contents
from tests.books import CODES, generate_messy_tables, write_book, write_table
from tests.compare import assert_matches_sql, assert_same_rows, query, rows

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]

# A modification time from 2001, as a file restored from a backup might have.
OLD_TIMESTAMP = 10**9


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after writing the last batch."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_specification_across_batches_restarts_and_replays(
    spark, messy_book, tmp_path, name
):
    table = "custom_property" if name == "stream_state_contents" else "fact_prem"
    input_rows = list(generate_messy_tables(seed=1)[table])
    random.Random(name).shuffle(input_rows)
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    feed = FeedConfig(landing_dir, files_per_batch=1)

    for part in (0, 1):
        write_table(landing_dir / f"part-{part}.parquet", table, input_rows[part::3])
    JOBS[name](spark, messy_book, output_dir=output_dir, feed=feed)
    delete_last_commit(output_dir)
    write_table(landing_dir / "part-2.parquet", table, input_rows[2::3])
    os.utime(landing_dir / "part-2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))

    result = JOBS[name](spark, messy_book, output_dir=output_dir, feed=feed)
    assert_matches_sql(result, messy_book, specification(name))
    assert not spark.streams.active


def test_ingest_preserves_rows_and_partitions_by_month(spark, messy_book, tmp_path):
    stream_ledger_ingest(spark, messy_book, tmp_path)
    assert (tmp_path / "ledger" / "booking_month=2024-06-01").is_dir()
    stored_rows = [
        row[:6]
        for name in ("ledger", "ledger_quarantine")
        for row in rows(spark.read.parquet(str(tmp_path / name)))
    ]
    assert_same_rows(stored_rows, query(messy_book, "FROM fact_prem"))


def test_late_arriving_deduction_closes_open_posting(spark, empty_book, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def count_open_postings() -> int:
        return stream_missing_deductions(
            spark, empty_book, tmp_path / "out", FeedConfig(landing_dir)
        ).count()

    assert count_open_postings() == 0
    for amount_type, amount, expected_count in (("premium", 100, 1), ("add_ded", 0, 0)):
        entry = ("A-1", amount, "2020-01-01", "bus", amount_type, None)
        write_table(landing_dir / f"{amount_type}.parquet", "fact_prem", [entry])
        assert count_open_postings() == expected_count


def test_state_contents_uses_lexicographic_rather_than_numeric_max(spark, tmp_path):
    tables = {
        "code_list": CODES,
        "insurance_policy": [(1, "A-1", "2024-01-01", "2025-01-01", 0, 1, 1)],
        "policy_risk_location": [(10, 1, 1, None)],
    }
    book = write_book(tmp_path / "book", tables)
    landing_dir = tmp_path / "landing"
    for text, expected in (("1000", [1000]), ("90", [90]), ("800", [90]), ("TBD", [])):
        write_table(landing_dir / f"{text}.parquet", "custom_property", [(10, 0, text)])
        totals = stream_state_contents(
            spark, book, output_dir=tmp_path / "out", feed=FeedConfig(landing_dir)
        )
        assert rows(totals) == [(None, None, 1, contents) for contents in expected]


def test_polling_feed_processes_new_files_until_stopped(spark, empty_book, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    feed = FeedConfig(landing_dir, poll_interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_missing_deductions, spark, empty_book, tmp_path / "out", feed
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for stream in spark.streams.active:
            try:
                entry = ("A-1", 100, "2020-01-01", "bus", "premium", None)
                write_table(tmp_path / "upload", "fact_prem", [entry])
                (landing_dir / "new.parquet").hardlink_to(tmp_path / "upload")
                stream.processAllAvailable()
                # A poll that began before the file arrived can end the first wait early.
                stream.processAllAvailable()
            finally:
                stream.stop()
        assert future.result().count() == 1


def test_rejects_input_files_with_invalid_schema(spark, empty_book, tmp_path):
    pq.write_table(pa.table({"pol_num": ["A-1"]}), tmp_path / "short.parquet")
    with pytest.raises(SourceError, match="column amt is missing"):
        stream_ledger_ingest(spark, empty_book, feed=FeedConfig(tmp_path))


@pytest.mark.parametrize(
    "replay", [False, True], ids=["after a clean stop", "with a replay"]
)
def test_state_contents_resumed_in_later_month_matches_fresh_run(
    spark, tmp_path, replay
):
    tables = {
        "code_list": CODES,
        "insurance_policy": [
            (1, "A-1", "2023-06-15", "2024-06-15", 0, 1, 1),
            (2, "A-2", "2024-06-15", "2025-06-15", 0, 1, 1),
        ],
        "policy_risk_location": [(10, 1, 1, None), (20, 2, 1, None)],
    }
    book = write_book(tmp_path / "book", tables)
    landing_dir = tmp_path / "landing"

    def compute_totals(month: int) -> list[tuple]:
        asof = date(2024, month, 1)
        return rows(
            stream_state_contents(
                spark, book, asof, tmp_path / "out", FeedConfig(landing_dir)
            )
        )

    write_table(landing_dir / "1.parquet", "custom_property", [(10, 0, "100")])
    assert compute_totals(6) == [(None, None, 1, 100)]
    write_table(landing_dir / "2.parquet", "custom_property", [(20, 0, "5000")])
    assert compute_totals(6) == [(None, None, 1, 100)]
    if replay:
        delete_last_commit(tmp_path / "out")
    assert compute_totals(7) == [(None, None, 1, 5000)]
    write_table(landing_dir / "3.parquet", "custom_property", [(20, 0, "60")])
    assert compute_totals(7) == [(None, None, 1, 60)]


def make_keyed_table(table_dir: Path, buckets: int) -> KeyedTable:
    return KeyedTable(
        str(table_dir), ["key"], StructType.fromDDL("key int, value int"), buckets
    )


def test_keyed_table_upserts_match_dict_semantics(spark, tmp_path):
    table = make_keyed_table(tmp_path, buckets=2)
    rng, expected = random.Random(0), {}
    for batch_id, size in enumerate([20, 4, 1, 0, 4]):
        previous_state = dict(expected)
        updates = {
            key: rng.randrange(3) for key in rng.sample([None, *range(19)], size)
        }
        updates_df = spark.createDataFrame(updates.items(), table.schema)
        table.upsert(updates_df, batch_id, keep=F.col("value") > 0)
        expected = {
            key: value for key, value in (expected | updates).items() if value > 0
        }
        assert_same_rows(rows(table.read(spark)), expected.items())

    # Simulate partial output from a batch that was interrupted mid-write.
    uncommitted_dir = tmp_path / f"{5:012}" / "bucket=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000.parquet").write_text("half a file")
    assert_same_rows(rows(table.read(spark)), expected.items())
    lookup_df = table.lookup(updates_df.select("key"), batch_id)
    assert_same_rows(
        rows(lookup_df), [item for item in previous_state.items() if item[0] in updates]
    )

    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        table.upsert(updates_df, 0)
    with pytest.raises(RuntimeError, match="behind its checkpoint"):
        table.upsert(updates_df, 9)


def test_upsert_cost_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    table = make_keyed_table(tmp_path, buckets=4)
    table.upsert(spark.range(1000).selectExpr("id AS key", "0 AS value"), 0)
    path_calls = []
    original_hadoop_path = workspace._hadoop_path
    monkeypatch.setattr(
        workspace,
        "_hadoop_path",
        lambda *args: path_calls.append(batch_id) or original_hadoop_path(*args),
    )
    for batch_id in range(1, 10):
        updates_df = spark.sql(f"SELECT 7 AS key, {batch_id} AS value")
        table.upsert(updates_df, batch_id)
    assert len(set(Counter(path_calls).values())) == 1

    assert len(list((tmp_path / f"{batch_id:012}").glob("bucket=*"))) == 1
    lookup_df = table.lookup(updates_df, batch_id + 1)
    assert rows(lookup_df) == [(7, batch_id)]
    assert len({Path(path).parent for path in lookup_df.inputFiles()}) == 1


def test_keyed_table_is_unaffected_by_removing_expired_versions(spark, tmp_path):
    table = make_keyed_table(tmp_path / "table", buckets=2)
    for batch_id in range(4):
        table.upsert(
            spark.range(10).selectExpr("id AS key", f"{batch_id} AS value"), batch_id
        )
    ignore_expired = shutil.ignore_patterns("_replaced", f"{0:012}", f"{1:012}")
    shutil.copytree(tmp_path / "table", tmp_path / "retained", ignore=ignore_expired)

    table_copy = make_keyed_table(tmp_path / "retained", buckets=2)
    assert_same_rows(rows(table_copy.read(spark)), [(key, 3) for key in range(10)])
    table_copy.upsert(spark.sql("SELECT 0 AS key, 9 AS value"), 3)
    assert_same_rows(
        rows(table_copy.read(spark)), [(0, 9), *((key, 2) for key in range(1, 10))]
    )
