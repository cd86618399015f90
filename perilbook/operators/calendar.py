"""Date spines for reporting calendars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_date_spine(
    spark: SparkSession, dates: Sequence[date], date_col: str
) -> DataFrame:
    """Return one row per date. Union it with a job's rows to retain dates that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dates))).alias(date_col)
    )
