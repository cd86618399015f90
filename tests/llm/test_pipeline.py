"""Tests that each pipeline stage removes only the documents it targets."""

import pyarrow.parquet as pq

import corpus_pipeline
from perilbook.llm import queries
from perilbook.sources.workspace import materialize
from tests.llm.samples import FOREIGN_TEXTS, documents, read_column_mapping


def test_each_stage_removes_only_targeted_documents(spark, corpus):
    texts = read_column_mapping(corpus, "documents", "doc_id", "text")
    labels = read_column_mapping(corpus, "labels", "doc_id", "toxic")
    languages = read_column_mapping(corpus, "documents", "doc_id", "lang")
    clean_texts = [
        texts[i] for i in sorted(labels) if not labels[i] and languages[i] == "en"
    ][:3]
    # The insults are synthetic test data.
    toxic_text = f"{clean_texts[1]} You stupid idiot, you moron."
    bad_texts = [None, "12345 !!!", toxic_text, clean_texts[0].replace(" ", "  ")]
    ids = [0, 1, 2, 3, 4, 5, 6, 2]
    docs = documents(
        spark,
        [*clean_texts, *bad_texts, clean_texts[2]],
        ids,
        toxicity=ids,
        fingerprint=ids,
    )
    retained_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "toxicity", "fingerprint"]
        docs = materialize(stage(spark, docs, corpus))
        retained_ids.append(sorted(row.doc_id for row in docs.collect()))
    assert retained_ids[:3] == [[0, 1, 2, 2, 5, 6], [0, 1, 2, 2, 6], [0, 1, 2]]
    assert set(retained_ids[3]) == {0, 1, 2}


def test_every_stage_handles_empty_foreign_and_very_long_texts(spark, corpus):
    texts = read_column_mapping(corpus, "documents", "doc_id", "text")
    labels = read_column_mapping(corpus, "labels", "doc_id", "toxic")
    clean_text = texts[min(i for i in labels if not labels[i])] + "\n"
    docs = documents(
        spark, [None, "", clean_text * (10**6 // len(clean_text)), *FOREIGN_TEXTS[:2]]
    )
    retained_ids = [
        {row.doc_id for row in stage(spark, docs, corpus).select("doc_id").collect()}
        for _, stage in corpus_pipeline.STAGES
    ]
    assert retained_ids == [{2}, {0, 1, 2, 3, 4}, {0, 2, 3, 4}, {0, 1, 2, 3, 4}]


def test_pipeline_retains_clean_corpus_documents(spark, corpus):
    retained_ids = {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()}
    labels = read_column_mapping(corpus, "labels", "doc_id", "toxic")
    canonical_ids = {
        row.component_id for row in queries.simhash_groups(spark, corpus).collect()
    }
    clean_ids, toxic_ids = (
        {i for i in canonical_ids if labels.get(i) == label} for label in (0, 1)
    )
    assert len(clean_ids & retained_ids) >= 0.98 * len(clean_ids)
    assert len(toxic_ids & retained_ids) <= 0.15 * len(toxic_ids)
    texts = read_column_mapping(corpus, "documents", "doc_id", "text")
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)


def test_handles_empty_corpus(spark, corpus, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{table}").empty_table(), tmp_path / table
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
