"""Shared model utilities: train/test splits, feature encoding, training, persistence and scoring.

A row's ``role`` is 'train', 'test' (labelled but held out) or 'score' (unlabelled). All fitted
state is saved, so a job called with ``score_only`` can load its model from ``output_dir``
instead of training one.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions import ColumnOrName, as_column
from perilbook.sources import SourceError
from perilbook.sources.workspace import (
    join_path,
    materialize_with_count,
    resolve_output_folder,
    path_exists,
    replacing,
)

# Labelled rows whose id is divisible by this are held out for evaluation.
HOLDOUT_MODULUS = 5

# Upper bound on the log of any amount; clamping keeps every prediction positive and finite.
_MAX_LOG_AMOUNT = 42.0

log = logging.getLogger(__name__)


def role(is_labelled: Column, id_col: str) -> Column:
    """Assign each row to the 'train', 'test' or 'score' split."""
    is_holdout = F.col(id_col) % HOLDOUT_MODULUS == 0
    return (
        F.when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("score")
    )


def is_training_row() -> Column:
    """Return a predicate matching rows in the training split."""
    return F.col("role") == "train"


def category(*values: ColumnOrName) -> Column:
    """Combine the values into one categorical key, treating null as a distinct value."""
    fields = [as_column(value).alias(str(i)) for i, value in enumerate(values)]
    return F.to_json(F.struct(*fields))


def build_log_features(amount: ColumnOrName) -> list[Column]:
    """Return the log of an amount (0 if null or not positive) and a missing-value indicator."""
    log_amount = F.log(as_column(amount).cast("double"))
    return [F.zeroifnull(log_amount), log_amount.isNull()]


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: ``numbers`` are passed through and ``categories`` are one-hot encoded."""

    numbers: Sequence[Column]
    categories: Sequence[ColumnOrName]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the input columns required by ``pipeline``."""
        numeric_features = [feature.cast("double") for feature in self.numbers]
        values = [*numeric_features, *map(category, self.categories)]
        return df.withColumns(
            dict(zip([*self._number_names, *self._named("category")], values))
        )

    def pipeline(self, estimator: Estimator) -> Pipeline:
        """Build a pipeline that saves the encoding with the model. Unseen categories are zeros."""
        category_cols, index_cols, one_hot_cols = map(
            self._named, ("category", "index", "indicators")
        )
        stages = [
            StringIndexer(
                inputCols=category_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*self._number_names, *one_hot_cols], outputCol="features"
            ),
        ]
        return Pipeline(stages=[*stages, estimator])

    @property
    def _number_names(self) -> list[str]:
        return [f"_number_{i}" for i in range(len(self.numbers))]

    def _named(self, prefix: str) -> list[str]:
        return [f"_{prefix}_{i}" for i in range(len(self.categories))]


@dataclass(frozen=True)
class SavedModel:
    """A model persisted in a job's output folder. With ``score_only`` it must already exist."""

    name: str
    output_dir: str | PathLike | None
    score_only: bool = False

    def stage(self, df: DataFrame) -> tuple[DataFrame, bool]:
        """Materialize ``df`` for training and scoring, and return whether a model is available."""
        materialized, num_examples = materialize_with_count(df, is_training_row())
        has_model = self.score_only or num_examples > 0
        if not has_model:
            log.warning(
                "%s has no training rows, so its predictions are placeholders",
                self.name,
            )
        return materialized, has_model

    def obtain(
        self, estimator: Estimator, model_class: type[Model], train_df: DataFrame
    ) -> Model:
        """Fit and save the model unless ``score_only`` is set, then load the saved copy."""
        path = self._path(train_df.sparkSession)
        if not self.score_only:
            with replacing(train_df.sparkSession, path) as staging_path:
                estimator.fit(train_df).save(staging_path)
        return model_class.load(path)

    def obtain_table(self, model_df: DataFrame) -> DataFrame:
        """Write a model table to Parquet unless ``score_only`` is set, then read the saved copy."""
        path = self._path(model_df.sparkSession)
        if not self.score_only:
            with replacing(model_df.sparkSession, path) as staging_path:
                model_df.write.parquet(staging_path)
        return model_df.sparkSession.read.schema(model_df.schema).parquet(path)

    def _path(self, spark: SparkSession) -> str:
        path = join_path(resolve_output_folder(spark, self.output_dir), self.name)
        if self.score_only and not path_exists(spark, path):
            raise SourceError(
                f"model {self.name} is missing from output_dir {self.output_dir}"
            )
        return path


def fit_and_score(
    df: DataFrame,
    label: Column,
    features: FeatureSpec,
    estimator: Estimator,
    saved_model: SavedModel,
) -> DataFrame:
    """Fit ``label`` on the training rows, then score all rows with the saved model."""
    features_df = features.add_to(df)
    train_df = features_df.where(is_training_row()).withColumn("label", label)
    return saved_model.obtain(
        features.pipeline(estimator), PipelineModel, train_df
    ).transform(features_df)


def predict_amounts(
    df: DataFrame, amount_col: str, features: FeatureSpec, saved_model: SavedModel
) -> DataFrame:
    """Add ``predicted_<amount_col>`` using a single-pass ridge regression on the log amount."""
    df, has_model = saved_model.stage(df)
    if not has_model:
        return df.withColumn(f"predicted_{amount_col}", F.lit(1.0))
    regression = LinearRegression(solver="normal", regParam=1e-3)
    scored = fit_and_score(df, F.log(amount_col), features, regression, saved_model)
    clamped = F.least(
        F.greatest("prediction", F.lit(-_MAX_LOG_AMOUNT)), F.lit(_MAX_LOG_AMOUNT)
    )
    return scored.select(*df.columns, F.exp(clamped).alias(f"predicted_{amount_col}"))
