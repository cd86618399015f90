"""Exact similarity self-join of texts using trigram Jaccard similarity.

Each text's trigrams are sorted by ascending frequency. Two similar texts can skip only a few
trigrams before reaching their first shared one, then their second, and so on. Each text is
therefore indexed under every short *path* (sequence of trigrams) within its skip budget, and only
texts that share a path are compared (the prefix filter of Xiao, Wang, Lin and Yu, 2008).

Paths start with one trigram. When too many texts share a path, it is extended, which splits the
skewed bucket without losing any pair. Only highly similar texts remain in the same bucket, and
their comparisons are spread across tasks by salting (the ``lane`` column).
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.operators.joins import skew_join, union_all
from perilbook.sources.workspace import materialize, materialize_with_count

MAX_PATH_LENGTH = 8

# Trigrams are counted per hash bucket to bound the size of the frequency table sent to each task.
_NUM_HASH_BUCKETS = 1 << 15

# Bitmap size in longs; enough to distinguish texts of up to about 500 trigrams without reading them.
_BITMAP_WORDS = 4


def extract_trigrams(text_col: str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a text column."""
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...)).")))


def find_similar_texts(
    texts: DataFrame,
    threshold: float,
    row_cost: float = 64,
    max_pairs_per_task: int = 1 << 22,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``(text_a, text_b, similarity)`` for all distinct text pairs that meet the threshold.

    Args:
        texts: DataFrame with a ``text`` column. Texts without a trigram never match.
        threshold: Minimum Jaccard similarity, greater than 0 and at most 1.
        row_cost: Cost of shuffling one extra row, measured in comparisons.
        max_pairs_per_task: Maximum number of comparisons from one bucket for a single task.
        within: Blocking columns that must be equal for both texts. They come first in the result.

    ``row_cost`` and ``max_pairs_per_task`` only affect performance and never change the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(int(threshold * 1000), 1000)
    distinct_texts = (
        texts.select(*within, "text").where(F.length("text") >= 3).distinct()
    )
    initial_paths = materialize(_init_paths(distinct_texts, min_similarity, within))
    paths = _split_skewed_buckets(
        _extend_paths(initial_paths.drop("text", *within)), row_cost, max_pairs_per_task
    )
    pairs = _generate_candidate_pairs(paths, min_similarity)
    for side in ("small", "large"):
        rename_map = {"id": f"{side}_id", "text": side, "size": f"{side}_size"}
        text_lookup = initial_paths.select(*within, *rename_map).withColumnsRenamed(
            rename_map
        )
        pairs = skew_join(pairs.drop(*within), text_lookup, f"{side}_id")
    overlap = F.size(
        F.array_intersect(extract_trigrams("small"), extract_trigrams("large"))
    )
    scored_pairs = pairs.select(
        *within,
        F.least("small", "large").alias("text_a"),
        F.greatest("small", "large").alias("text_b"),
        (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
            "similarity"
        ),
    )
    return scored_pairs.where(F.col("similarity") >= threshold)


def _floor_fraction(size: Column, ratio: Fraction) -> Column:
    return F.floor(size.cast("long") * ratio.numerator / ratio.denominator).cast("int")


def _count_trigram_frequencies(hashed_df: DataFrame) -> Column:
    """Return a constant array with the trigram document frequency of each hash bucket."""
    trigrams = hashed_df.select(F.explode("grams").alias("gram"))
    counts = dict(
        trigrams.groupBy(F.pmod("gram", F.lit(_NUM_HASH_BUCKETS))).count().collect()
    )
    counts_csv = ",".join(
        str(min(counts.get(bucket, 0), 2**31 - 1))
        for bucket in range(_NUM_HASH_BUCKETS)
    )
    return F.split(F.lit(counts_csv), ",").cast("array<bigint>")


def _init_paths(
    texts: DataFrame, min_similarity: Fraction, within: Sequence[str]
) -> DataFrame:
    """Create an initial, empty path for each text. Each row includes:

    - ``ahead``: the remaining trigrams that can extend the path, rarest first;
    - ``skips``: how many of them can still be skipped;
    - ``reserve``: the skips unavailable to the smaller text of a pair, which must match more;
    - ``matches_due``: the minimum number of additional trigrams that any match must share;
    - ``bitmap_*``: parity bits whose Hamming distance is a lower bound on the number of trigrams
      in which two texts differ.

    Trigrams are represented by hashes. Collisions can add candidates but never remove any.
    """
    hashed_df = texts.withColumn(
        "grams", F.transform(extract_trigrams("text"), lambda g: F.hash(g))
    )
    frequencies = _count_trigram_frequencies(hashed_df)

    def frequency_sort_key(gram: Column) -> Column:
        return (
            F.shiftleft(F.get(frequencies, F.pmod(gram, F.lit(_NUM_HASH_BUCKETS))), 32)
            + gram
        )

    size = F.size("grams")
    max_skips = _floor_fraction(size, 1 - min_similarity)
    sorted_grams = F.sort_array(F.transform("grams", frequency_sort_key))
    return hashed_df.select(
        *within,
        "text",
        F.xxhash64(*within, "text").alias("id"),
        *[
            _bitmap_word(word_index).alias(f"bitmap_{word_index}")
            for word_index in range(_BITMAP_WORDS)
        ],
        size.alias("size"),
        max_skips.alias("skips"),
        (
            max_skips
            - _floor_fraction(size, (1 - min_similarity) / (1 + min_similarity))
        ).alias("reserve"),
        (size - max_skips).alias("matches_due"),
        F.slice(sorted_grams, 1, max_skips + MAX_PATH_LENGTH).alias("ahead"),
        F.xxhash64(F.lit(0), *within).alias("path"),
    )


def _bitmap_word(word_index: int) -> Column:
    """Compute one 64-bit bitmap word. A hash's high bits select the word, its low six the bit."""
    bit_mask = f"if(pmod(gram >> 6, {_BITMAP_WORDS}) = {word_index}, 1L << gram, 0L)"
    return F.expr(f"aggregate(grams, 0L, (bits, gram) -> bits ^ {bit_mask})")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with every trigram reachable within its remaining skip budget."""
    exploded_df = paths.select(
        "*", F.posexplode(F.slice("ahead", 1, F.col("skips") + 1))
    )
    return exploded_df.withColumns(
        {
            "parent": F.col("path"),
            "path": F.xxhash64("path", "col"),
            "skips": F.col("skips") - F.col("pos"),
            "matches_due": F.col("matches_due") - 1,
            "ahead": F.slice("ahead", F.col("pos") + 2, F.size("ahead")),
        }
    ).drop("pos", "col")


def _can_be_smaller() -> Column:
    return F.col("skips") >= F.col("reserve")


def _count_comparisons() -> Column:
    return F.count_if(_can_be_smaller()).cast("double") * (F.count("*") - 1)


def _split_skewed_buckets(
    paths: DataFrame, row_cost: float, max_pairs_per_task: int
) -> DataFrame:
    """Extend the paths of skewed buckets while each step more than halves their comparisons."""
    final_paths = []
    for path_length in range(1, MAX_PATH_LENGTH + 1):
        bucket_stats = paths.groupBy("path").agg(
            _count_comparisons().alias("pairs"),
            F.sum(F.col("skips") + 1).alias("longer_rows"),
        )
        skewed_buckets, skewed_count = materialize_with_count(
            bucket_stats.where(F.col("pairs") > F.col("longer_rows") * row_cost)
        )
        if not skewed_count:
            final_paths.append(paths.withColumn("lanes", F.lit(1)))
            break

        extended_paths = materialize(
            _extend_paths(skew_join(paths, skewed_buckets, "path", "left_semi"))
        )
        post_split_stats = (
            extended_paths.groupBy("parent", "path")
            .agg(_count_comparisons().alias("pairs"))
            .groupBy(F.col("parent").alias("path"))
            .agg(F.sum("pairs").alias("pairs_after"))
        )
        should_split = (F.zeroifnull("pairs_after") * 2 < F.col("pairs")) & F.lit(
            path_length < MAX_PATH_LENGTH
        )
        split_decisions = materialize(
            skewed_buckets.join(post_split_stats, "path", "left").select(
                "path",
                should_split.alias("split"),
                F.ceil(F.col("pairs") / max_pairs_per_task).alias("lanes"),
            )
        )
        # Very short texts may share no trigrams beyond this path, so compare them at this level too.
        flagged_paths = skew_join(paths, split_decisions, "path", "left").fillna(
            {"split": False, "lanes": 1}
        )
        final_paths.append(
            flagged_paths.where(~F.col("split") | (F.col("matches_due") <= 0))
        )
        split_parents = split_decisions.where("split").select(
            F.col("path").alias("parent")
        )
        paths = skew_join(extended_paths, split_parents, "parent", "left_semi")
    return union_all(final_paths)


def _generate_candidate_pairs(paths: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the ID pairs that share a path and pass the size and bitmap filters."""
    small = paths.where(_can_be_smaller()).withColumn("lane", F.pmod("id", "lanes"))
    large = paths.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    small_size = F.col("small.size")
    large_size = F.col("large.size")
    small_id = F.col("small.id")
    large_id = F.col("large.id")
    hamming_distance = sum(
        F.expr(f"bit_count(small.bitmap_{word_index} ^ large.bitmap_{word_index})")
        for word_index in range(_BITMAP_WORDS)
    )
    return (
        small.alias("small")
        .join(large.alias("large"), ["path", "lane"])
        .where(
            hamming_distance
            <= _floor_fraction(
                small_size + large_size, (1 - min_similarity) / (1 + min_similarity)
            )
        )
        .where(
            small_size >= large_size - _floor_fraction(large_size, 1 - min_similarity)
        )
        .where(
            (small_size < large_size)
            | ((small_size == large_size) & (small_id < large_id))
        )
        .select(small_id.alias("small_id"), large_id.alias("large_id"))
        .distinct()
    )
