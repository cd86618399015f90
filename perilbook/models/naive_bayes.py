"""Multinomial naive Bayes with the model stored as a table, so vocabulary size is unbounded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.models.training import SavedModel, is_training_row
from perilbook.operators.joins import skew_join
from perilbook.sources.workspace import materialize

SMOOTHING = 0.1


def predict_codes(
    df: DataFrame,
    label_col: str,
    tokens: Column,
    codes: Sequence[int],
    saved_model: SavedModel,
) -> DataFrame:
    """Add ``predicted_code`` using a classifier fitted on the ``tokens`` of the training rows.

    The saved table has one row per ``token`` with its count in each class; the null token holds the
    example counts. Each distinct token array is scored once by joining to that table.
    Out-of-vocabulary tokens are ignored, since smoothing would make them favour the rarest class.
    Ties are broken by the lowest code.
    """
    tokenized = materialize(df.withColumn("tokens", tokens))
    class_cols = {code: f"class_{code}" for code in codes}
    token = F.explode(F.array_append("tokens", F.lit(None))).alias("token")
    token_counts = saved_model.obtain_table(
        tokenized.where(is_training_row())
        .select(label_col, token)
        .groupBy("token")
        .agg(
            *[
                F.count_if(F.col(label_col) == code).alias(name)
                for code, name in class_cols.items()
            ]
        )
    )

    log_priors, log_likelihoods = _compute_log_probabilities(token_counts, class_cols)
    exploded_tokens = (
        tokenized.select("tokens")
        .distinct()
        .withColumn("token", F.explode_outer("tokens"))
    )
    scores = [
        F.struct(
            (F.zeroifnull(F.sum(log_likelihoods[code])) + log_priors[code]).alias(
                "score"
            ),
            F.lit(-code).alias("precedence"),
        )
        for code in codes
    ]
    predictions = (
        skew_join(exploded_tokens, token_counts, "token", "left")
        .groupBy("tokens")
        .agg((-F.greatest(*scores)["precedence"]).alias("predicted_code"))
    )
    return skew_join(tokenized, predictions, "tokens").select(
        *df.columns, "predicted_code"
    )


def _compute_log_probabilities(
    token_counts: DataFrame, class_cols: dict[int, str]
) -> tuple[dict[int, float], dict[int, Column]]:
    """Return the unnormalized log prior and token log-likelihood expression for each class.

    Log-likelihoods are cast to decimal so that their sum does not depend on row order.
    """
    is_token = F.col("token").isNotNull()
    totals = [
        F.array(
            *[
                F.zeroifnull(F.sum(F.when(condition, F.col(name))))
                for condition in (~is_token, is_token)
            ]
        )
        for name in class_cols.values()
    ]
    vocab_size, *class_totals = token_counts.agg(F.count("token"), *totals).first()
    log_priors, log_likelihoods = {}, {}
    for (code, name), (num_examples, num_tokens) in zip(
        class_cols.items(), class_totals
    ):
        likelihood = (F.col(name) + SMOOTHING) / (
            num_tokens + SMOOTHING * max(vocab_size, 1)
        )
        log_priors[code] = math.log(num_examples) if num_examples else -math.inf
        log_likelihoods[code] = F.log(likelihood).cast("decimal(8,6)")
    return log_priors, log_likelihoods
