"""Imputation of missing location attributes required by catastrophe models."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.text import normalize_text
from perilbook.models import profiles, training
from perilbook.models.naive_bayes import predict_codes
from perilbook.models.training import (
    FeatureSpec,
    SavedModel,
    category,
    build_log_features,
    role,
)
from perilbook.operators.locations import buildings, get_policy_locations
from perilbook.operators.properties import with_amounts
from perilbook.report_date import AsOf, dated
from perilbook.rules import CONSTRUCTION_CLASSES, CUSTOM_CLASS, OCCUPANCY_CLASSES
from perilbook.sources import Book, load_sources


@dated
def contents_imputation(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    output_dir: str | PathLike | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Impute contents for locations whose value at risk is missing, zero or unparseable.

    The model trains on locations with a known value, using building attributes and the policy's
    product, limits and location count as features.
    """
    src = load_sources(spark, book)
    locations = with_amounts(
        get_policy_locations(profiles.build_policy_profiles(src), src), src, "contents"
    )
    feature_cols = [
        "product",
        "locations",
        "stories",
        "occupancy_code",
        *profiles.LIMIT_COLUMNS,
    ]
    df = profiles.with_building_features(locations, src, asof).select(
        "location_id",
        role(F.col("contents") > 0, "location_id").alias("role"),
        "contents",
        *feature_cols
    )
    log_locations = F.log("locations")
    numeric_features = [
        *profiles.build_limit_features(),
        *build_log_features("stories"),
        log_locations,
        log_locations * log_locations,
    ]
    features = FeatureSpec(numeric_features, categories=["product", "occupancy_code"])
    saved_model = SavedModel("contents_imputation", output_dir, score_only)
    return training.predict_amounts(df, "contents", features, saved_model).drop(
        *feature_cols
    )


@dated
def construction_class_imputation(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    output_dir: str | PathLike | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Predict a standard construction class where it is missing, custom, unknown or conflicting.

    Occupancy, age and height form one crossed feature, since age and height mean different things
    for a house and an office. Description tokens are used as a fallback when occupancy is unknown.
    """
    known_code = F.col("construction_code")
    df = (
        buildings(load_sources(spark, book))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            *profiles.building_feature_aggregates(asof),
            F.max(normalize_text("description")).alias("description")
        )
        .withColumn("role", role(known_code.isNotNull(), "location_id"))
    )
    year_bucket = F.floor(F.col("year_built") / 30)
    height_bucket = F.floor(F.log2("stories") * 2)
    crossed_feature = F.array(category("occupancy_code", year_bucket, height_bucket))
    fallback_text = F.when(F.col("occupancy_code").isNull(), F.col("description"))
    predictions = predict_codes(
        df,
        "construction_code",
        F.concat(crossed_feature, _words(F.coalesce(fallback_text, F.lit("")))),
        list(CONSTRUCTION_CLASSES),
        SavedModel("construction_class_imputation", output_dir, score_only),
    )
    return predictions.select(
        "location_id", "role", known_code.alias("known_code"), "predicted_code"
    )


def custom_occupancy_coding(
    spark: SparkSession,
    book: Book,
    output_dir: str | PathLike | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Assign a standard occupancy class to each free-text occupancy.

    The model trains on unigrams and bigrams from descriptions of buildings with a standard class.
    """
    code = F.col("occupancy_code")
    text = F.when(code == CUSTOM_CLASS, F.col("occupancy_text")).otherwise(
        F.col("description")
    )
    df = (
        buildings(load_sources(spark, book))
        .where(
            F.col("location_id").isNotNull()
            & code.isin(*OCCUPANCY_CLASSES, CUSTOM_CLASS)
        )
        .select("location_id", code, normalize_text(text).alias("wording"))
        .where(F.col("wording") != "")
        .distinct()
        .withColumn("role", role(code != CUSTOM_CLASS, "location_id"))
    )
    bigrams = F.regexp_extract_all("wording", F.lit(r"(?U)\b(?=(\w+ \w+))"))
    return predict_codes(
        df,
        "occupancy_code",
        F.concat(_words(F.col("wording")), bigrams),
        list(OCCUPANCY_CLASSES),
        SavedModel("custom_occupancy_coding", output_dir, score_only),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)(\w+)"))
