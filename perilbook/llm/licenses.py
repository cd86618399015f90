"""License notice detection with MinHash LSH over text windows, using only Spark built-in functions.

Documents are split into shingle windows with 50% overlap, and templates into chunks of half a
window. A window and a chunk that collide in any band of their MinHash signatures form a candidate.
Each candidate is verified by computing the exact containment of the template's shingles in the
passage around the window, and by checking the phrases that identify the license and its version.

A window of w shingles that contains a complete chunk has a Jaccard similarity of at least 1/w with
it. ``LshConfig`` uses enough bands for such a pair to collide with the configured probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilbook.llm.license_templates import TEMPLATES, LicenseTemplate
from perilbook.operators.joins import broadcast_if_small, skew_join, union_all
from perilbook.sources.workspace import materialize, materialize_with_count

MIN_CONTAINMENT = 0.8
KEYS_PER_SCAN = 1 << 20

# An SPDX tag contains identifiers joined by operators. Suffixes say whether later versions apply.
_SPDX_ID_PATTERN = "[a-z0-9][a-z0-9.+-]*+"
_SPDX_OPERATOR_PATTERN = r"[ \t)]++(?i:AND|OR|WITH)[ \t(]++"
_SPDX_TAG_PATTERN = rf"(?i)SPDX-License-Identifier:[ \t(]*+({_SPDX_ID_PATTERN}(?:{_SPDX_OPERATOR_PATTERN}{_SPDX_ID_PATTERN})*+)"
_SPDX_EXCEPTION_PATTERN = rf"(?i)[ \t)]++WITH[ \t(]++{_SPDX_ID_PATTERN}"
_SPDX_SUFFIX_PATTERN = "(?i)(?:-only|-or-later)?[.+-]*$"


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters. Shingles default to three words, the shortest notices' length."""

    shingle_words: int = 3
    window_shingles: int = 8
    rows_per_band: int = 1
    collision_probability: float = 0.999

    @property
    def stride(self) -> int:
        return self.window_shingles // 2

    @property
    def count(self) -> int:
        """The smallest band count b where 1 - (1 - (1/w)^r)^b reaches the collision probability."""
        band_probability = self.window_shingles**-self.rows_per_band
        return math.ceil(
            math.log1p(-self.collision_probability) / math.log1p(-band_probability)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    bands: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the id, sorted ``licenses`` and highest ``containment`` for each ``(doc_id, text)``.

    Combines the results of ``find_license_notices`` and ``extract_spdx_licenses``. A document with
    no match from either, or with null or empty text, gets no licenses and containment 0. Each input
    row produces one output row, so empty input gives empty output. Rows with the same id, including
    null, share their matches. Texts are never truncated, and other columns are ignored.
    """
    doc_key = F.struct("doc_id").alias("document")
    spdx_license = F.explode(extract_spdx_licenses("text", templates)).alias("license")
    tags_df = docs.where(F.col("text").contains("SPDX-")).select("doc_id", spdx_license)
    licenses_df = (
        find_license_notices(docs, templates, min_containment, bands)
        .unionByName(
            tags_df.withColumn("containment", F.lit(1.0)), allowMissingColumns=True
        )
        .groupBy(doc_key)
        .agg(
            F.collect_set("license").alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    return skew_join(docs.select(doc_key), licenses_df, "document", "left").select(
        "document.doc_id",
        F.sort_array(F.coalesce("licenses", F.array())).alias("licenses"),
        F.zeroifnull("containment").alias("containment"),
    )


def extract_spdx_licenses(
    text_col: str, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> Column:
    """Extract license ids from SPDX tags, dropping exceptions and suffixes such as ``-or-later``.

    Tags are parsed rather than fuzzy-matched because punctuation matters: ``MIT-0`` is not ``MIT``.
    Ids that have a template are normalized to its casing; all others are returned as written.
    """
    canonical_ids = {
        template.license.lower(): template.license for template in templates
    }
    id_lookup = F.map_from_arrays(
        F.lit(list(canonical_ids)), F.lit(list(canonical_ids.values()))
    )
    tags = F.regexp_extract_all(text_col, F.lit(_SPDX_TAG_PATTERN))
    terms = F.transform(
        tags,
        lambda tag: F.split(
            F.regexp_replace(tag, _SPDX_EXCEPTION_PATTERN, ""), _SPDX_OPERATOR_PATTERN
        ),
    )
    base_ids = F.transform(
        F.flatten(terms), lambda term: F.regexp_replace(term, _SPDX_SUFFIX_PATTERN, "")
    )
    return F.transform(
        base_ids,
        lambda spdx_id: F.coalesce(
            F.try_element_at(id_lookup, F.lower(spdx_id)), spdx_id
        ),
    )


def find_license_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    bands: LshConfig = LshConfig(),
) -> DataFrame:
    """Find license notices in the documents, returning one row per notice.

    The columns are ``doc_id``, ``license``, ``containment``, ``first_word`` and ``last_word``.
    Words are lowercased runs of letters and digits, indexed from 1. A match is either the shortest
    span that covers its shingles or a span starting at the template's first words. When matches
    from one family overlap, the one that accounts for the most shingles is kept, with ties broken
    by license name.

    Only candidates are shuffled, never texts or windows. The templates' band keys are broadcast in
    batches of up to about ``KEYS_PER_SCAN``, and each batch requires one scan of the documents.
    """
    templates_df = _build_templates_df(docs.sparkSession, templates, bands)
    index_df, num_keys = materialize_with_count(
        _explode_band_keys(templates_df, bands.stride, bands)
        .groupBy("key")
        .agg(
            F.collect_set("template").alias("templates"),
            F.max(F.size("words")).alias("reach"),
        )
    )
    num_scans = 1 + num_keys // KEYS_PER_SCAN
    candidates_df = union_all(
        materialize(
            _find_candidates(
                docs, index_df.where(F.pmod("key", F.lit(num_scans)) == scan), bands
            )
        )
        for scan in range(num_scans)
    )
    return _resolve_overlapping_matches(
        _verify_candidates(candidates_df, templates_df, min_containment, bands)
    )


def _find_candidates(
    docs: DataFrame, index_df: DataFrame, bands: LshConfig
) -> DataFrame:
    """Pair templates with their colliding windows, extended by a template's length on each side."""
    passage_start = F.greatest(F.col("window") - F.col("reach"), F.lit(0))
    passage_length = 2 * F.col("reach") + bands.window_shingles + bands.shingle_words
    return (
        _explode_band_keys(
            _with_words(docs.select("doc_id", "text")), bands.window_shingles, bands
        )
        .join(F.broadcast(index_df), "key")
        .select(
            "doc_id",
            passage_start.alias("first"),
            F.slice("words", passage_start + 1, passage_length).alias("passage"),
            F.explode("templates").alias("template"),
        )
        .distinct()
    )


def _with_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``. The explode stops later filters from re-tokenizing it."""
    return df.withColumn("words", F.explode_outer(F.array(_words(F.col("text"))))).drop(
        "text"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _join_words_padded(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _build_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate], bands: LshConfig
) -> DataFrame:
    if not templates:
        raise ValueError("there is no template to look for")
    fields = zip(LicenseTemplate._fields, map(list, zip(*templates)))
    template_rows = F.posexplode(
        F.arrays_zip(*[F.lit(values).alias(name) for name, values in fields])
    )
    indexed_df = spark.range(1, numPartitions=1).select(
        template_rows.alias("template", "fields")
    )
    error_message = F.concat(
        F.lit("a template has fewer words than a shingle: "), "license"
    )
    min_length_check = F.assert_true(
        F.size("words") >= bands.shingle_words, error_message
    ).isNull()
    raw_phrases = F.regexp_extract_all("text", F.lit(r"\{(.*?)\}"))
    required_phrases = F.transform(
        raw_phrases, lambda phrase: _join_words_padded(_words(phrase))
    )
    templates_df = indexed_df.select("template", "fields.*").withColumn(
        "names", required_phrases
    )
    return materialize(_with_words(templates_df).where(min_length_check))


def _explode_band_keys(df: DataFrame, width: int, bands: LshConfig) -> DataFrame:
    """Explode ``words`` into one row per ``window`` of ``width`` shingles and LSH band ``key``.

    The generators are pipelined by whole-stage codegen, so these rows are never materialized.
    """
    last_start = F.size("words") - bands.shingle_words
    windows_df = df.where(last_start >= 0).withColumn(
        "window", F.explode(F.sequence(F.lit(0), last_start, F.lit(bands.stride)))
    )
    # A window that runs past the end repeats the last shingle, which does not change its MinHashes.
    shingle_starts = {
        f"shingle_{n}": F.least(F.col("window") + n, last_start) for n in range(width)
    }
    hashed_df = windows_df.withColumns(
        {
            name: F.xxhash64(
                *[F.get("words", start + n) for n in range(bands.shingle_words)]
            )
            for name, start in shingle_starts.items()
        }
    )
    seeds = F.array(*[F.xxhash64(F.lit(band)) for band in range(bands.count)])
    minhashes = [
        F.least(
            *[
                F.xxhash64(F.expr(f"{shingle} ^ seed ^ {row}"))
                for shingle in shingle_starts
            ]
        )
        for row in range(bands.rows_per_band)
    ]
    banded_df = hashed_df.withColumn("seed", F.explode(seeds))
    return banded_df.select(*df.columns, "window", F.xxhash64(*minhashes).alias("key"))


def _shingles(words_col: str, bands: LshConfig) -> Column:
    size = bands.shingle_words
    starts = F.sequence(F.lit(1), F.size(words_col) - size + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words_col, start, size))
    )


def _verify_candidates(
    candidates_df: DataFrame,
    templates_df: DataFrame,
    min_containment: float,
    bands: LshConfig,
) -> DataFrame:
    template_shingles_df = templates_df.withColumn(
        "wanted", F.array_distinct(_shingles("words", bands))
    )
    shingled_df = (
        skew_join(candidates_df, broadcast_if_small(template_shingles_df), "template")
        .where(
            F.forall(
                "names",
                lambda phrase: _join_words_padded(F.col("passage")).contains(phrase),
            )
        )
        .withColumn("seen", F.explode_outer(F.array(_shingles("passage", bands))))
    )
    matched_count = F.size(F.array_intersect("wanted", "seen"))
    containment = matched_count / F.size("wanted")
    spans_df = (
        shingled_df.where(containment >= min_containment)
        .withColumn("found", F.explode_outer(F.array(matched_count)))
        .withColumn(
            "spans",
            F.explode_outer(F.array(_covering_span_lengths("seen", "wanted", "found"))),
        )
        .select("*", F.posexplode("spans").alias("start", "span"))
        # If a template repeats a phrase, its shortest span can straddle two adjacent notices.
        .withColumn("from_opening", F.get("seen", F.col("start")) == F.get("wanted", 0))
        .where(F.col("from_opening") | (F.col("span") == F.array_min("spans")))
        .dropna(subset="span")
    )
    match_length = F.col("span") + bands.shingle_words - 1
    word_offset = F.col("first") + F.col("start")
    # Penalize extra words so a match assembled from two notices does not outrank those notices.
    length_penalty = F.greatest(match_length - F.size("words"), F.lit(0))
    return spans_df.select(
        "doc_id",
        "license",
        "family",
        "from_opening",
        containment.alias("containment"),
        (2 * F.col("found") - F.size("wanted") - length_penalty).alias("evidence"),
        (word_offset + 1).cast("long").alias("first_word"),
        (word_offset + match_length).alias("last_word"),
    )


def _covering_span_lengths(
    passage_col: str, template_col: str, matched_count_col: str
) -> Column:
    """For each passage shingle, return the span length from it that covers all matched shingles.

    The length is in shingles. It is null if the starting shingle is not in the template, or if the
    rest of the passage does not contain all the matched shingles.
    """

    def span_length(shingle: Column, start: Column) -> Column:
        remaining = F.slice(passage_col, start + 1, F.size(passage_col))
        last_matched = F.get(
            F.array_intersect(remaining, template_col), F.col(matched_count_col) - 1
        )
        return F.when(
            F.array_contains(template_col, shingle),
            F.array_position(remaining, last_matched),
        )

    return F.transform(passage_col, span_length)


def _resolve_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Greedily select non-overlapping matches per document and license family, best score first.

    The score is matched shingles minus missing shingles, minus any words beyond the template's
    length.
    """
    position_window = Window.partitionBy("doc_id", "family").orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("first_word") > F.zeroifnull("reached"), F.col("first_word")
    )
    sort_key = F.struct(
        -F.col("evidence"),
        -F.col("containment"),
        ~F.col("from_opening"),
        "license",
        -F.col("first_word"),
        "last_word",
        "first_word",
        "containment",
    )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other.first_word <= match.last_word) & (
                match.first_word <= other.last_word
            )

        return F.when(F.exists(acc, overlaps), acc).otherwise(
            F.array_append(acc, match)
        )

    selected_matches = F.aggregate(
        "rivals", F.array(F.get("rivals", 0)), append_if_disjoint
    )
    return (
        matches_df.withColumn("reached", prev_max_end)
        .withColumn("place", F.max(group_start).over(position_window))
        .groupBy("doc_id", "family", "place")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("rivals"))
        .select("doc_id", F.inline(selected_matches))
        .select("doc_id", "license", "containment", "first_word", "last_word")
    )
