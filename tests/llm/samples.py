"""Sample data and DataFrame builders for the tests. All texts are synthetic."""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka lo mi tu ven ri sa jo kki nen".split(),
    "south": "zé ço ra del gua pe ña bi or ez".split(),
    "east": "да ми ко ре ст но ва ли же пу".split(),
}

AWKWARD_TEXTS = [
    None,
    "",
    " ",
    "  \n\t \r\n ",
    "word",
    "word",
    " leading and trailing  ",
    "two  spaces,   three\n\nbreaks \n and\ttabs\r\n\r\n",
    "It's DON'T we'll I'M 'sample 3.14159 12345678 $%&!!",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk>",
    "café café İstanbul STRAẞE ΟΔΟΣ Å ́",
    "no  break　 \n wide \n\u0085 x \x1c \x00 \x0b y",
    "a ▁ literal▁▁ marker▁",
    "日本語の文章 \U0001f600\U0001f469‍\U0001f52c � ﻿",
    "x" + " " * 70 + "y" + "=" * 300,
    "ab" * 20_000,
    "A long text of many words. " * 8000,
]

# Dutch, Finnish, Italian, Russian, Thai and gibberish.
FOREIGN_TEXTS = [
    "De kinderen spelen in de tuin en het weer is vandaag erg mooi, dus we gaan naar het strand.",
    "Tänään on kaunis päivä ja lapset leikkivät puutarhassa, joten me menemme rannalle uimaan.",
    "Oggi è una bella giornata e i bambini giocano in giardino, quindi andiamo alla spiaggia.",
    "Сегодня хорошая погода, и дети играют в саду.",
    "วันนี้อากาศดีและเด็กๆ เล่นอยู่ในสวน",
    "qwrtp zxcvb mnbvc lkjhg",
]


def generate_prose(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate sentences of random pseudo-words."""
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words) + "."


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None, **extra_columns
) -> DataFrame:
    """Build a DataFrame with one row per text. IDs start at 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    texts = pa.array(texts, pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )


def embeddings(
    spark: SparkSession, vectors: Sequence, ids: Sequence | None = None, **extra_columns
) -> DataFrame:
    """Build a DataFrame with one row per vector. IDs start at 0 unless ``ids`` is given."""
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embedding_array = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embedding_array, **extra_columns})
    )


def read_column_mapping(corpus: str, table: str, key: str, value_column: str) -> dict:
    """Read a Parquet table into a dict that maps the ``key`` column to ``value_column``."""
    columns = pq.read_table(f"{corpus}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[value_column]))


def connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
