"""A multiplicative tariff, fitted by the method of marginal totals (Bailey, 1963).

Given the product and year factors, each underwriter factor has a closed-form solution, so only the
few shared factors need to be solved for. Matching their marginal totals maximises a Poisson
likelihood, and Newton's method converges in a few iterations. Each iteration runs one aggregation
over the cells and collects only sums by product and year.
"""

from os import PathLike

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilbook.functions.amounts import sum_money
from perilbook.operators.coverage import get_max_policy_limit
from perilbook.operators.joins import union_all
from perilbook.operators.ledger import gross_premiums
from perilbook.operators.policies import numbered_policies, with_product
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.sinks import store_table
from perilbook.sources.workspace import materialize, resolve_output_folder

DIMENSIONS = ("product", "underwriter_id", "effective_year")
_SHARED_LEVEL_COLUMNS = {"product": "product_level", "effective_year": "year_level"}

# The fit has converged when every marginal total is within this relative error.
TOLERANCE = 1e-12
MOST_PASSES = 300
# A ridge penalty proportional to the remaining error stabilises underdetermined factors.
_RIDGE_PENALTY = 0.001
_MAX_STEP_SIZE = 2.0


def rating_relativities(
    spark: SparkSession, book: Book, output_dir: str | PathLike | None = None
) -> DataFrame:
    """Fit product, underwriter and year rating factors that match the marginal premium totals.

    Writes the factors to the ``rating_factors`` table and returns one row per tariff cell. A null
    product or underwriter is treated as its own level.
    """
    cells = materialize(_build_tariff_cells(load_sources(spark, book)))
    indexed_cells, num_levels = _index_levels(cells)
    fitted_cells = _with_fitted_premium(
        indexed_cells, _fit_shared_factors(indexed_cells, num_levels)
    )
    factors = union_all(
        fitted_cells.select(
            F.lit(name).alias("dimension"),
            F.col(name).cast("string").alias("value"),
            F.col(f"{name}_factor").alias("factor"),
        )
        for name in DIMENSIONS
    )
    store_table(
        factors.distinct(), resolve_output_folder(spark, output_dir), "rating_factors"
    )
    return fitted_cells.select(*cells.columns, "fitted_premium")


def _build_tariff_cells(src: Sources) -> DataFrame:
    """Sum limit and premium per cell, for policies with both positive and a unique number."""
    policy_cols = ("policy_id", "division_id", "underwriter_id", "effective_date")
    unique_policies = (
        numbered_policies(src)
        .groupBy("policy_key")
        .agg(
            F.count("*").alias("holders"),
            *[F.max(name).alias(name) for name in policy_cols],
        )
        .where((F.col("holders") == 1) & F.col("effective_date").isNotNull())
    )
    return (
        with_product(unique_policies, src)
        .join(gross_premiums(src.fact_prem), "policy_key")
        .join(get_max_policy_limit(src), "policy_id")
        .where((F.col("gross_premium") > 0) & (F.col("limit_amount") > 0))
        .withColumn("effective_year", F.year("effective_date"))
        .groupBy(*DIMENSIONS)
        .agg(
            sum_money("limit_amount").alias("total_limit"),
            sum_money("gross_premium").alias("premium"),
        )
    )


def _index_levels(cells: DataFrame) -> tuple[DataFrame, int]:
    """Index products and then years from 0, and return the indexed cells and the level count."""
    level_indexes, num_levels = {}, 0
    for name, level_col in _SHARED_LEVEL_COLUMNS.items():
        values = [
            value for (value,) in cells.select(name).distinct().sort(name).collect()
        ]
        # array_position returns null for a null value; nulls sort first, so map it to offset 0.
        values_array = F.lit(values).cast(f"array<{dict(cells.dtypes)[name]}>")
        level_indexes[level_col] = num_levels + F.zeroifnull(
            F.array_position(values_array, F.col(name)) - 1
        )
        num_levels += len(values)
    return cells.withColumns(level_indexes), num_levels


def _with_fitted_premium(
    indexed_cells: DataFrame, shared_factors: np.ndarray
) -> DataFrame:
    """Add the three factors and ``fitted_premium``, which matches every underwriter's total."""
    factors = F.lit(shared_factors)
    cells_with_factors = indexed_cells.withColumns(
        {
            f"{name}_factor": factors[F.col(level_col)]
            for name, level_col in _SHARED_LEVEL_COLUMNS.items()
        }
    )
    base_premium = F.expr(
        "double(total_limit) * product_factor * effective_year_factor"
    )
    underwriter_window = Window.partitionBy("underwriter_id")
    underwriter_factor = F.sum("premium").over(underwriter_window) / F.sum(
        base_premium
    ).over(underwriter_window)
    return cells_with_factors.withColumn(
        "underwriter_id_factor", underwriter_factor
    ).withColumn("fitted_premium", base_premium * F.col("underwriter_id_factor"))


def _fit_shared_factors(indexed_cells: DataFrame, num_levels: int) -> np.ndarray:
    """Solve for the product and year factors that match their marginal totals."""
    factors = np.ones(num_levels)
    for _ in range(MOST_PASSES):
        actual, fitted, jacobian = _compute_newton_terms(
            _with_fitted_premium(indexed_cells, factors), num_levels
        )
        error = np.abs(np.log(actual / fitted)).max(initial=0)
        if error < TOLERANCE:
            return factors
        scale = np.sqrt(fitted)
        system = jacobian / np.outer(scale, scale) + np.eye(
            num_levels
        ) * _RIDGE_PENALTY * min(error, 1)
        step = np.linalg.solve(system, (actual - fitted) / scale) / scale
        factors *= np.exp(step / max(1, np.abs(step).max() / _MAX_STEP_SIZE))
    raise ArithmeticError(f"the tariff did not balance in {MOST_PASSES} passes")


def _compute_newton_terms(
    fitted_cells: DataFrame, num_levels: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the actual and fitted totals per level, and the Jacobian of the fitted totals.

    The derivative of total i with respect to log factor j is the fitted premium in both levels,
    less a correction for refitting each underwriter factor: the product of that underwriter's
    totals in i and j, divided by its overall total.
    """

    def explode_levels(name: str) -> Column:
        return F.explode(F.array(*_SHARED_LEVEL_COLUMNS.values())).alias(name)

    by_level = fitted_cells.select("*", explode_levels("i"))
    level_pairs = by_level.select("i", explode_levels("j"), "premium", "fitted_premium")
    underwriter_corrections = (
        by_level.groupBy("underwriter_id", "i")
        .agg(F.sum("fitted_premium").alias("total"))
        .groupBy("underwriter_id")
        .agg(
            F.collect_list(F.struct("i", "total")).alias("totals"),
            F.sum("total").alias("twice"),
        )
        .select("*", F.inline("totals"))
        .select("*", F.inline("totals").alias("j", "other_total"))
        .selectExpr("i", "j", "2 * total * other_total / twice AS taken_back")
    )
    sums = [
        F.sum(name).cast("double")
        for name in ("premium", "fitted_premium", "taken_back")
    ]
    terms = np.zeros((len(sums), num_levels, num_levels))
    for i, j, *values in (
        union_all([level_pairs, underwriter_corrections])
        .groupBy("i", "j")
        .agg(*sums)
        .collect()
    ):
        terms[:, i, j] = [value or 0 for value in values]
    actual, fitted, correction = terms
    return np.diag(actual), np.diag(fitted), fitted - correction
