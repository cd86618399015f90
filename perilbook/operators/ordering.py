"""Global sorting with range partitions computed early, while rows are still narrow.

``orderBy`` evaluates the preceding stage twice, once just to sample range boundaries. If the sort
keys are available before the joins that widen the rows, sampling at that point is much cheaper. Each
row then keeps its range partition id (its page) until the final sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE_COLUMN = "_page"


def with_pages(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``sort_keys`` and add each row's shuffle partition id as its page."""
    return df.repartitionByRange(_get_page_count(df), *sort_keys).withColumn(
        _PAGE_COLUMN, F.spark_partition_id()
    )


def sort_pages(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort a DataFrame derived from ``with_pages`` by the same ``sort_keys``, nulls first."""
    return (
        df.repartitionById(_get_page_count(df), _PAGE_COLUMN)
        .drop(_PAGE_COLUMN)
        .sortWithinPartitions(*sort_keys)
    )


def _get_page_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
