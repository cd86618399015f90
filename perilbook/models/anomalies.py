"""Anomaly scoring to detect data entry errors in the ledger.

A policy typically has a few large entries (a deposit, or equal instalments) and many small
adjustments, so a mean or median baseline would flag every instalment. Instead, each entry is
compared with the *baseline* amounts for its policy number and entry type: amounts that recur on
different days, plus any opening booking consistent with the other entries and similar policies.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilbook.functions.dates import truncate_to_day
from perilbook.functions.text import normalize_text
from perilbook.operators.joins import skew_join
from perilbook.operators.policies import numbered_policies
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.workspace import materialize

_PEER_GROUP_KEYS = ["policy_key", "entry_type"]
_DIVISION_GROUP_KEYS = ["division_id", "entry_type"]

# Log-scale histogram resolution. Amounts in the same band are treated as equal.
_BANDS_PER_DOUBLING = 6

# Minimum share of entries for a band to count as recurring, since errors repeat in large accounts.
_MIN_SHARE = 0.005

# Minimum entries for a band to count as instalments, and the relative tolerance for detecting a
# dropped decimal point against a recurring amount.
_MIN_INSTALMENTS = 3
_TYPO_TOLERANCE = 0.03

# Down-weight unusually small amounts, since small adjustments are routine and low impact.
_SMALL_AMOUNT_WEIGHT = 0.1

# A booking within this many days of the term start counts as an opening booking. A booking this
# many days outside the term gets a timing score of 1.
_GRACE_DAYS = 60


def booking_anomaly_scores(spark: SparkSession, book: Book) -> DataFrame:
    """Rank every ledger entry by how unusual its amount and timing are for its policy number.

    ``amount_score`` is the log2 ratio by which the entry exceeds ``usual_maximum``, the largest
    baseline amount for its policy number: a dropped decimal point scores 6.6. ``timing_score``
    grows by about one as ``days_outside_term`` doubles. Either is null if it cannot be computed.
    ``score`` is their Euclidean norm, and ``rank`` 1 is the most unusual entry; ties share a rank.
    """
    src = load_sources(spark, book)
    entries = src.fact_prem.withColumns(
        {
            "policy_key": normalize_text("pol_num"),
            "entry_type": F.coalesce(normalize_text("amt_type"), F.lit("")),
            "size": F.nullifzero(F.abs(F.col("amt").cast("double"))),
        }
    )
    high_score = F.log2(F.col("size") / F.col("usual_maximum"))
    low_score = F.log2(F.col("usual_minimum") / F.col("size")) * _SMALL_AMOUNT_WEIGHT
    booking_date = truncate_to_day("d_book")
    days_outside = _max_excess(
        F.datediff("term_start", booking_date), F.datediff(booking_date, "term_end")
    )
    combined_score = F.hypot(F.zeroifnull("amount_score"), F.zeroifnull("timing_score"))
    scored = materialize(
        skew_join(entries, _compute_baselines(entries, src), _PEER_GROUP_KEYS, "left")
        .select(
            *src.fact_prem.columns,
            "usual_maximum",
            days_outside.alias("days_outside_term"),
            _round_to_hundredths(_max_excess(high_score, low_score)).alias(
                "amount_score"
            ),
            _round_to_hundredths(F.log2(days_outside / _GRACE_DAYS + 1)).alias(
                "timing_score"
            ),
        )
        .withColumn("score", _round_to_hundredths(combined_score))
    )
    return scored.join(F.broadcast(_ranks(scored)), "score").select(
        *scored.columns, "rank"
    )


def _max_excess(*excesses: Column) -> Column:
    """Return the largest excess, floored at 0, or null if all inputs are null."""
    greatest = F.greatest(*excesses)
    return F.when(greatest < 0, 0).otherwise(greatest)


def _round_to_hundredths(value: Column) -> Column:
    return F.rint(value * 100) / 100


def _build_amount_histogram(entries: DataFrame, src: Sources) -> DataFrame:
    """Build an amount histogram per policy number and entry type, joined to the term dates.

    Each histogram has at most a few hundred bands.
    """
    grouped_policies = numbered_policies(src).groupBy("policy_key")
    terms = grouped_policies.agg(
        F.min("effective_date").alias("term_start"),
        F.max("expiration_date").alias("term_end"),
        F.max_by("division_id", "policy_id").alias("division_id"),
    )
    bands = entries.groupBy(
        *_PEER_GROUP_KEYS, F.floor(F.log2("size") * _BANDS_PER_DOUBLING).alias("band")
    ).agg(
        F.count("*").alias("entries"),
        F.max("size").alias("size"),
        F.min(truncate_to_day("d_book")).alias("first_day"),
        F.max(truncate_to_day("d_book")).alias("last_day"),
    )
    return bands.join(terms, "policy_key", "left")


def _classify_bands(bands: DataFrame) -> DataFrame:
    """Flag recurring bands (``recurs``) and one-off opening bookings (``deposit``).

    An early booking is not a deposit if instalments had already begun, or if it is 100 times
    another amount: within a tolerance if that amount recurs, and exactly otherwise.
    """
    peer_window = Window.partitionBy(*_PEER_GROUP_KEYS)
    first_day = F.col("first_day")
    size = F.col("size")
    recurs = F.col("recurs")
    is_frequent = F.col("entries") >= F.sum("entries").over(peer_window) * _MIN_SHARE
    is_instalment = recurs & (F.col("entries") >= _MIN_INSTALMENTS)
    tolerance = F.when(recurs, _TYPO_TOLERANCE).otherwise(1e-9).alias("tolerance")
    enriched = bands.withColumn(
        "recurs", is_frequent & (first_day < F.col("last_day"))
    ).withColumns(
        {
            "opened": F.min(first_day).over(peer_window),
            "instalments_from": F.min(F.when(is_instalment, first_day)).over(
                peer_window
            ),
            "sizes": F.collect_list(F.struct(size, tolerance)).over(peer_window),
        }
    )
    is_near_start = F.abs(F.datediff(first_day, "term_start")) <= _GRACE_DAYS
    is_early = is_near_start | (first_day == F.col("opened"))
    follows_instalments = F.col("instalments_from") < first_day
    is_decimal_error = F.exists(
        "sizes", lambda other: F.abs(size / other.size / 100 - 1) < other.tolerance
    )
    is_deposit = (
        is_early & ~recurs & ~(follows_instalments | is_decimal_error).eqNullSafe(True)
    )
    return enriched.select(*bands.columns, recurs, is_deposit.alias("deposit"))


def _compute_baselines(entries: DataFrame, src: Sources) -> DataFrame:
    """Compute the baseline amount range and overall term per policy number and entry type.

    A deposit cannot be validated against other entries for its policy number, so it is capped at
    the upper Tukey fence of the largest baseline amounts for the same product and entry type.
    """
    baseline_amount = F.when(F.col("recurs") | F.col("deposit"), F.col("size"))
    ranges = materialize(
        _classify_bands(_build_amount_histogram(entries, src))
        .groupBy(*_PEER_GROUP_KEYS, "term_start", "term_end", "division_id")
        .agg(
            F.min(baseline_amount).alias("usual_minimum"),
            F.max(baseline_amount).alias("largest"),
            F.max(F.when(F.col("recurs"), F.col("size"))).alias("largest_recurring"),
        )
    )
    q1, q3 = (
        F.percentile(F.ceil(F.log2("largest") * _BANDS_PER_DOUBLING), p)
        for p in (0.25, 0.75)
    )
    fence = F.pow(2, (q3 + 1.5 * (q3 - q1)) / _BANDS_PER_DOUBLING).alias("fence")
    fences = ranges.groupBy(*_DIVISION_GROUP_KEYS).agg(fence)
    capped_max = F.when(
        F.col("largest") > F.col("fence"), F.greatest("fence", "largest_recurring")
    )
    return skew_join(ranges, fences, _DIVISION_GROUP_KEYS, "left").select(
        *_PEER_GROUP_KEYS,
        "term_start",
        "term_end",
        "usual_minimum",
        capped_max.otherwise(F.col("largest")).alias("usual_maximum"),
    )


def _ranks(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores: at most 10,000 rows, as scores are below 100 with two decimals."""
    higher_count = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    return (
        scored.groupBy("score")
        .count()
        .select("score", (higher_count + 1).alias("rank"))
    )
