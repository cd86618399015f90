"""Column expressions for text, amounts and dates, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column
