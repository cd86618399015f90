"""Test that queries are independent of partitioning and batch size, and tolerate invalid UTF-8."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perilbook.llm import queries
from perilbook.llm.batches import iter_text_batches
from tests.compare import assert_same_rows, rows

# Synthetic corruption: an invalid byte and a truncated multi-byte character.
INVALID_UTF8 = pa.array([b"ok \xff caf\xc3"]).view(pa.string())


def test_batches_are_size_bounded_without_splitting_texts():
    texts = ["abc", None, "x" * 50, "", "de", "fgh", "i"]
    batches = [
        batch.to_pylist()
        for batch in iter_text_batches([pa.array(texts), INVALID_UTF8], max_bytes=5)
    ]
    assert sum(batches, []) == [*(text or "" for text in texts), "ok \ufffd caf\ufffd"]
    assert all(len("".join(batch[:-1])) < 5 for batch in batches)


@pytest.fixture(scope="module")
def damaged_corpus(corpus, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("damaged")
    docs = pq.read_table(
        f"{corpus}/documents.parquet", columns=["doc_id", "text", "lang"]
    )[:400]
    docs = pa.concat_tables(
        [docs, pa.table([[-1], INVALID_UTF8, ["en"]], docs.schema.names)]
    )
    pq.write_table(docs, folder / "documents.parquet", row_group_size=50)
    shutil.copy(f"{corpus}/labels.parquet", folder)
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.document_languages,
        queries.sentencepiece_digests,
        queries.token_counts,
        queries.simhash_groups,
        queries.document_licenses,
    ],
)
def test_results_are_independent_of_partition_and_batch_size(
    spark, damaged_corpus, settings, query
):
    expected = rows(query(spark, damaged_corpus))
    assert len(expected) == 401
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(rows(query(spark, damaged_corpus)), expected)
