"""Bloom filters that avoid shuffling rows with no join match or no duplicate to merge."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.operators.joins import union_all
from perilbook.sources.workspace import materialize

WORDS_CONFIG_KEY = "spark.perilbook.bloomFilter.words"
DEFAULT_WORDS = 1 << 22
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a table of 64-bit words.

    Each key sets three bits of one word. Only non-zero words are stored, so the table is small for
    few keys and never exceeds ``words`` rows, which bounds the broadcast size. The false positive
    rate is about 4% at eight keys per word and 50% at 32. There are no false negatives.
    """

    table: DataFrame
    words: int

    @classmethod
    def of(cls, df: DataFrame, key: str, *group_cols: str) -> "BloomFilter":
        """Build a filter on the ``key`` column, using the word count from the session config.

        Pass ``group_cols`` to build one filter per group in one shuffle; select one with ``where``.
        """
        num_words = _get_max_words(df.sparkSession)
        by_word = df.groupBy(*group_cols, _word(key, num_words).alias("_word"))
        return cls(by_word.agg(F.bit_or(_bits(key)).alias("_bits")), num_words)

    def where(self, condition: str) -> "BloomFilter":
        """Select one of several filters stored in the same table."""
        return replace(self, table=self.table.where(condition))

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` may be in the filter, without shuffling them.

        ``key`` must have the same data type as the column the filter was built on.
        """
        return self._probe(df, key, "left_semi")

    def others(self, df: DataFrame, key: str) -> DataFrame:
        """Return the complement of ``sift``: rows whose ``key`` is definitely not in the filter."""
        return self._probe(df, key, "left_anti")

    def mark(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether ``key`` may be in the filter."""
        probed = self._probe(df, key, "left")
        return probed.select(*df.columns, F.col("_word").isNotNull().alias(flag_col))

    def _probe(self, df: DataFrame, key: str, how: str) -> DataFrame:
        missing_bits = F.bitwise_not("_bits").bitwiseAND(_bits(key))
        might_contain = (_word(key, self.words) == F.col("_word")) & (missing_bits == 0)
        return df.join(F.broadcast(self.table), might_contain, how)


def get_filter_capacity(spark: SparkSession) -> int:
    """Return the key count at which this session's filters reach a 50% false positive rate."""
    return _get_max_words(spark) * _MAX_KEYS_PER_WORD


def materialize_filters(*filters: BloomFilter) -> list[BloomFilter]:
    """Materialize the filters in a single step so they can be reused without recomputation."""
    tagged_tables = (
        bloom.table.withColumn("_filter", F.lit(n)) for n, bloom in enumerate(filters)
    )
    materialized = materialize(union_all(tagged_tables))
    return [
        replace(bloom, table=materialized.where(f"_filter = {n}"))
        for n, bloom in enumerate(filters)
    ]


def split_possible_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into those with a definitely unique ``key`` and possible duplicates.

    Only the keys are shuffled. For wide rows with few duplicates, merging just the possible
    duplicates shuffles far less data than grouping all rows. Null keys are treated as equal.
    """
    duplicate_keys = df.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    (duplicate_filter,) = materialize_filters(BloomFilter.of(duplicate_keys, key))
    return duplicate_filter.others(df, key), duplicate_filter.sift(df, key)


def _get_max_words(spark: SparkSession) -> int:
    return int(spark.conf.get(WORDS_CONFIG_KEY, str(DEFAULT_WORDS)))


def _word(key: str, num_words: int) -> Column:
    """Return the word index for ``key``.

    It is non-nullable, so joins add no null check to the filter's plan and its shuffle is reused.
    """
    return F.expr(f"coalesce((xxhash64({key}) >>> 18) % {num_words}, 0)")


def _bits(key: str) -> Column:
    """Return a mask of three bits, each chosen by six of the low 18 hash bits ``_word`` ignores."""
    return F.expr(
        " | ".join(
            f"1L << int(xxhash64({key}) >>> {shift} & 63)" for shift in (0, 6, 12)
        )
    )
