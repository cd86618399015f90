"""Compute subtotals at multiple grouping levels in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilbook.operators.joins import union_all


def expand_grouping_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], level_col: str = "level"
) -> DataFrame:
    """Emit each row once per grouping level, with that level's rolled-up dimensions set to null.

    Unlike ``rollup`` and ``cube``, this leaves aggregation to the caller, who can deduplicate the
    expanded rows first and so count each entity once regardless of how many detail rows it has.
    """
    dimensions = list(
        dict.fromkeys(name for group_cols in levels.values() for name in group_cols)
    )
    data_types = {field.name: field.dataType for field in df.schema}
    null_cols = {
        name: F.lit(None).cast(data_types[name]).alias(name) for name in dimensions
    }
    level_structs = [
        F.struct(
            F.lit(level).alias(level_col),
            *[name if name in group_cols else null_cols[name] for name in dimensions],
        )
        for level, group_cols in levels.items()
    ]
    other_cols = [name for name in df.columns if name not in dimensions]
    return df.select(F.inline(F.array(*level_structs)), *other_cols)


def with_placeholder_row(df: DataFrame, **values: str) -> DataFrame:
    """Append a row that is null except for ``values``, so its group exists even without data."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in values.items()]
    )
    return union_all([df, placeholder_df])
