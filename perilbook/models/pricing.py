"""Benchmark premium and renewal propensity models."""

from os import PathLike

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.models import training
from perilbook.models.profiles import (
    LIMIT_COLUMNS,
    build_limit_features,
    build_policy_profiles,
)
from perilbook.models.training import FeatureSpec, SavedModel, build_log_features
from perilbook.operators.filters import has_duration
from perilbook.operators.joins import skew_join
from perilbook.operators.ledger import gross_premiums
from perilbook.operators.policies import numbered_policies
from perilbook.operators.renewals import (
    get_name_keys,
    find_predecessors,
    with_renewed_flag,
)
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, load_sources

_PROFILE_COLUMNS = ("product", "term_days", "locations", *LIMIT_COLUMNS)


@dated
def premium_model(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    output_dir: str | PathLike | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Train a benchmark premium model on expired terms and score every policy.

    A policy is labelled only if it expired before ``asof``, has a positive premium and has a
    unique policy number. The ledger supplies only the label; the features are product, limits,
    attachment point, term length and location count.
    """
    src = load_sources(spark, book)
    policy_counts = (
        numbered_policies(src).groupBy("policy_key").agg(F.count("*").alias("holders"))
    )
    premiums = gross_premiums(src.fact_prem).withColumnRenamed(
        "gross_premium", "premium"
    )
    labels = policy_counts.join(premiums, "policy_key")
    is_expired = has_duration() & (F.col("expiration_date") < asof)
    is_labelled = is_expired & (F.col("holders") == 1) & (F.col("premium") > 0)
    df = skew_join(build_policy_profiles(src), labels, "policy_key", "left").select(
        "policy_id",
        training.role(is_labelled, "policy_id").alias("role"),
        "premium",
        *_PROFILE_COLUMNS,
    )
    policy_counts = [
        *build_limit_features(),
        *build_log_features("term_days"),
        *build_log_features("locations"),
    ]
    features = FeatureSpec(policy_counts, categories=["product"])
    saved_model = SavedModel("premium_model", output_dir, score_only)
    return training.predict_amounts(df, "premium", features, saved_model).drop(
        *_PROFILE_COLUMNS
    )


@dated
def renewal_propensity(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    output_dir: str | PathLike | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Train a renewal model on expired policies and predict each term's renewal probability.

    Uses logistic regression on features known at the start of the term: product, limit, term
    length, location count, whether it has a named insured, and whether it is itself a renewal.
    """
    src = load_sources(spark, book)
    saved_model = SavedModel("renewal_propensity", output_dir, score_only)
    is_expired = F.col("expiration_date") < asof
    name_counts = (
        get_name_keys(src).groupBy("policy_id").agg(F.count("*").alias("names"))
    )
    df, has_model = saved_model.stage(
        with_renewed_flag(build_policy_profiles(src).where(has_duration()), src)
        .join(find_predecessors(src), "policy_id", "left")
        .join(name_counts, "policy_id", "left")
        .select(
            "policy_id",
            training.role(is_expired, "policy_id").alias("role"),
            F.when(is_expired, F.col("renewed")).alias("renewed"),
            F.col("predecessor_id").isNotNull().alias("is_renewal"),
            F.col("names").isNotNull().alias("is_named"),
            *_PROFILE_COLUMNS,
        )
    )
    output_cols = ["policy_id", "role", "renewed"]
    if not has_model:
        return df.select(*output_cols, F.lit(0.5).alias("probability"))

    numeric_features = [
        F.col("is_renewal"),
        F.col("is_named"),
        *build_log_features("greatest_limit"),
        *build_log_features("locations"),
    ]
    features = FeatureSpec(
        numeric_features, categories=["product", F.round(F.col("term_days") / 30.44)]
    )
    regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    label = F.col("renewed").cast("double")
    scored = training.fit_and_score(df, label, features, regression, saved_model)
    return scored.select(
        *output_cols, vector_to_array("probability")[1].alias("probability")
    )
