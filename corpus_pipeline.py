"""Training data pipeline: language filter, toxicity filter, near-deduplication, sequence packing.

Each stage takes a session, the previous stage's output, and the corpus directory used to train
the two classifiers. Every stage but the last only filters rows and does not modify them.
"""

from pyspark.sql import DataFrame, SparkSession

from perilbook.llm import queries
from perilbook.llm.language import filter_by_language_fit
from perilbook.llm.packing import pack_documents
from perilbook.llm.simhash import drop_near_duplicates
from perilbook.llm.toxicity import drop_toxic
from perilbook.sources.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language or contain no text or letters.

    Long texts are not truncated, and duplicate rows are all kept or all dropped. A tie between two
    languages does not drop a document, since the filter uses only the fit score.
    """
    return filter_by_language_fit(
        docs, queries.train_corpus_language_model(spark, sf_dir)
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null or empty text is treated as non-toxic. Long texts are not truncated, and duplicate rows are
    all kept or all dropped.
    """
    model = queries.train_corpus_toxicity_model(spark, sf_dir)
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each group.

    Null and empty texts share a fingerprint, so only one of them is kept. Long texts are
    fingerprinted without truncation.
    """
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences. Null or empty text becomes a single end-of-document token.

    Long texts are split into full sequences, and duplicate rows are packed once per occurrence.
    Segments of equal length are interchangeable and are placed in a deterministic order.
    """
    return pack_documents(
        docs,
        queries.PACKING_TOKENIZER,
        queries.END_OF_DOCUMENT_ID,
        queries.SEQUENCE_TOKENS,
        with_ids=False,
    )


STAGES = [
    ("language_id", language_id),
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Results go to the shared checkpoint directory, so executor loss never reruns a finished stage.
    Extra columns pass through the filters unchanged, and empty input produces empty output.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
