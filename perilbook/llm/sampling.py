"""Deterministic, size-bounded sampling for training classifiers and indexes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 10_000
_OVERSAMPLING_FACTOR = 2


def _hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, pre-filtering to about twice that many before the shuffle."""
    sample_key = _hash_to_uniform(*df.columns)
    return (
        df.where(sample_key < _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sample_by_stratum(
    df: DataFrame, stratum_col: str, stratum_sizes: Mapping[object, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, split about equally across strata."""
    sample_key = _hash_to_uniform(*df.columns)
    fraction = F.lit(0.0)
    for stratum, size in stratum_sizes.items():
        fraction = F.when(
            F.col(stratum_col) == stratum, max_rows / len(stratum_sizes) / size
        ).otherwise(fraction)
    return (
        df.where(sample_key < fraction)
        .distinct()
        .orderBy(sample_key / fraction)
        .limit(max_rows)
    )


def sample_by_class(labelled_df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct ``(text, label)`` rows, splitting ``max_bytes`` equally across labels.

    Each label's texts are taken untruncated in hash order, up to and including the one that reaches
    its byte budget. Rows with a missing label or text are skipped. Duplicates and all but about
    twice the budget are dropped before the shuffle, so a frequent label costs no more than a rare
    one.
    """
    valid_df = labelled_df.select("text", "label").dropna().where(F.col("text") != "")
    sample_key = _hash_to_uniform("text")
    text_bytes = F.octet_length("text").cast("long")
    class_stats = (
        valid_df.groupBy("label")
        .agg(F.sum(text_bytes), F.min(sample_key))
        .take(MAX_CLASSES + 1)
    )
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"the texts have more than {MAX_CLASSES} different labels")
    if not class_stats:
        return valid_df.limit(0)

    bytes_per_class = max_bytes / len(class_stats)
    cutoffs = F.map_from_arrays(
        F.lit([label for label, _, _ in class_stats]),
        F.lit(
            [
                max(_OVERSAMPLING_FACTOR * bytes_per_class / total_bytes, min_key)
                for _, total_bytes, min_key in class_stats
            ]
        ),
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    return (
        valid_df.where(sample_key <= cutoffs[F.col("label")])
        .distinct()
        .withColumn("draw", sample_key)
        .withColumn("bytes_before", F.sum(text_bytes).over(label_window) - text_bytes)
        .where(F.col("bytes_before") < bytes_per_class)
        .select("text", "label")
    )
