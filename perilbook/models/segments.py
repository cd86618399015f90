"""Risk segmentation: k-means clustering of locations by value, coverage and building features."""

from os import PathLike

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.models.profiles import with_building_features
from perilbook.models.training import SavedModel
from perilbook.operators.locations import live_locations
from perilbook.operators.properties import AMOUNT_COLUMNS, with_amounts
from perilbook.report_date import AsOf, dated
from perilbook.rules import OCCUPANCY_CLASSES
from perilbook.sources import Book, load_sources
from perilbook.sources.workspace import materialize_with_count

_FEATURE_COLUMNS = (
    *AMOUNT_COLUMNS,
    "year_built",
    "stories",
    "construction_code",
    "occupancy_code",
)


@dated
def location_segments(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    output_dir: str | PathLike | None = None,
    segments: int = 8,
) -> DataFrame:
    """Cluster live locations by contents, peril limits, building age, height and classes.

    Returns each location with those features, its ``segment`` (from 1, by ascending contents) and
    its ``distance`` from the centroid in standard deviations; a large distance indicates an
    outlier. Missing features are mean-imputed, and a missing peril limit counts as no coverage.
    """
    src = load_sources(spark, book)
    locations = with_amounts(live_locations(src, asof), src, *AMOUNT_COLUMNS)
    df, row_count = materialize_with_count(
        with_building_features(locations, src, asof).select(
            "location_id", *_FEATURE_COLUMNS
        )
    )
    if not row_count:
        return df.withColumns({"segment": F.lit(1), "distance": F.lit(0.0)})

    z_scores = _compute_z_scores(df)
    occupancy_one_hot = [
        F.col("occupancy_code").eqNullSafe(code).cast("int")
        for code in OCCUPANCY_CLASSES
    ]
    points = df.withColumn("point", F.array(*z_scores.values(), *occupancy_one_hot))
    points = points.withColumn("features", array_to_vector("point"))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=segments, seed=1, tol=0.01, solver="row")
    model = SavedModel("location_segments", output_dir).obtain(
        k_means, KMeansModel, points
    )

    centroids = np.array(model.clusterCenters())
    segment_ids = centroids[:, 0].argsort(kind="stable").argsort() + 1
    centroid = F.get(F.lit(centroids.tolist()), "prediction")
    squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) ** 2)
    return model.transform(points).select(
        *df.columns,
        F.get(F.lit(segment_ids.tolist()), "prediction").alias("segment"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _compute_z_scores(df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each numeric feature, with contents first."""
    contents = F.when(F.col("contents") > 0, F.col("contents").cast("double"))

    def coverage_ratio(limit_col: str) -> Column:
        ratio = F.least(F.col(limit_col) / contents, F.lit(1.0))
        return F.when(F.col(limit_col) > 0, ratio).otherwise(0.0)

    features = {
        "size": F.log(contents),
        "eq_cover": coverage_ratio("eq_limit"),
        "ws_cover": coverage_ratio("ws_limit"),
        "flood_cover": coverage_ratio("flood_limit"),
        "modernity": F.col("year_built"),
        "height": F.log("stories"),
        "fire_resistance": F.col("construction_code"),
    }
    summary = df.select(
        [
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        ]
    )
    z_scores = {}
    for (name, value), stats in zip(features.items(), summary.first()):
        mean, stddev = (round(stat or 0.0, 6) for stat in stats)
        z_scores[name] = F.zeroifnull((value - mean) / (stddev or 1.0))
    return z_scores
