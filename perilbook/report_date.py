"""Resolve a job's report date, which defaults to the first day of the current month."""

import inspect
from collections.abc import Callable
from datetime import date
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

Parameters = ParamSpec("Parameters")

# A report date, or None to use ``get_default_date``.
AsOf = date | None

_chosen_date: AsOf = None


def get_current_month_start(spark: SparkSession) -> date:
    """Return the first day of the current month in the session time zone."""
    return spark.sql("SELECT trunc(current_date(), 'month')").first()[0]


def set_default_date(report_date: AsOf) -> None:
    """Override the default report date for all jobs in this process, e.g. for a period close.

    Pass ``None`` to reset the default to the start of the current month.
    """
    global _chosen_date
    _chosen_date = report_date


def get_default_date(spark: SparkSession) -> date:
    """Return the date set by ``set_default_date``, or else the start of the current month."""
    return _chosen_date or get_current_month_start(spark)


def dated(job: Callable[Parameters, DataFrame]) -> Callable[Parameters, DataFrame]:
    """Decorate a job so that ``asof=None`` is resolved to the default date once, before it runs."""
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        bound_args = signature.bind(*args, **kwargs)
        bound_args.apply_defaults()
        if bound_args.arguments["asof"] is None:
            bound_args.arguments["asof"] = get_default_date(
                bound_args.arguments["spark"]
            )
        return job(*bound_args.args, **bound_args.kwargs)

    return wrapper
