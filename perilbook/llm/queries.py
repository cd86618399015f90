"""Queries that run each operator on a full corpus table with production settings.

A corpus is a directory of Parquet tables: ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.llm.conversations import repair_conversations
from perilbook.llm.embedding_dedup import find_embedding_duplicates
from perilbook.llm.infilling import apply_fill_in_middle, restore_text
from perilbook.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from perilbook.llm.licenses import scan_licenses
from perilbook.llm.main_text import extract_main_text
from perilbook.llm.neighbours import find_nearest_neighbours
from perilbook.llm.packing import pack_documents
from perilbook.llm.personal_data import find_personal_data, is_checked
from perilbook.llm.sentence_pieces import encode_texts
from perilbook.llm.simhash import find_near_duplicate_groups
from perilbook.llm.span_candidates import HIGH_CONFIDENCE_FINDERS
from perilbook.llm.token_counts import count_tokens
from perilbook.llm.toxicity import (
    ToxicityModel,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity_model,
)
from perilbook.sources.workspace import join_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.7
DUPLICATE_COSINE_THRESHOLD = 0.93
QUERY_SPACING = 100


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(join_path(corpus, f"{table}.parquet"))


def train_corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train the toxicity model on ``labels``, holding out one third."""
    labels = read_table(spark, corpus, "labels").where(~_is_toxicity_holdout())
    return train_toxicity_model(
        sample_labelled_texts(read_table(spark, corpus, "documents"), labels)
    )


def train_corpus_language_model(spark: SparkSession, corpus: str) -> LanguageModel:
    """Train the language identifier on the documents' ``lang`` column, holding out one quarter."""
    docs = read_table(spark, corpus, "documents")
    return train_language_model(docs.where(~_is_language_holdout()))


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic sentences."""
    docs = read_table(spark, corpus, "documents")
    return score_toxicity(docs, train_corpus_toxicity_model(spark, corpus)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("toxic_sentences").alias("toxic_sentences"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, corpus, "documents")
    return identify_languages(docs, train_corpus_language_model(spark, corpus)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    docs = read_table(spark, corpus, "documents")
    return pack_documents(
        docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, with_ids=False
    )


def sentencepiece_digests(spark: SparkSession, corpus: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    docs = read_table(spark, corpus, "documents")
    joined_ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encode_texts(docs, SENTENCEPIECE_MODEL, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, corpus, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(F.col("vec_id") % QUERY_SPACING == 0), embeddings
    )


def token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_tokens(read_table(spark, corpus, "documents"), COUNTING_TOKENIZER)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each page's main text, its length and the number of host template blocks."""
    texts_df = extract_main_text(read_table(spark, corpus, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "template_blocks")


def embedding_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each embedding's links to same-label near duplicates, and its duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, corpus, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses each document mentions or grants, as a comma-separated string."""
    return scan_licenses(read_table(spark, corpus, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.concat_ws(",", "licenses").alias("licenses"),
        "containment",
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's personal data as ``kind:start:end``, with high-confidence counts."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_personal_data(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_FINDERS],
        F.sha2(format_spans(F.filter("spans", is_checked)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repaired_conversations(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each conversation after minimum-cost repair, with its errors and the edits applied."""
    return repair_conversations(read_table(spark, corpus, "conversations"))


def infilling_digests(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's infilling split points and digests of its output and restored text."""
    examples_df = apply_fill_in_middle(read_table(spark, corpus, "documents"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restore_text("output", "form"), 256),
    }
    return examples_df.withColumns(digests).drop("output")


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, folds=3)


def _is_language_holdout() -> Column:
    return _in_fold(2, folds=4)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
