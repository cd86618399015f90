"""Write intermediate tables and export results to files."""

from contextlib import nullcontext
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perilbook.sources.workspace import join_path, resolve_output_folder, replacing

# These options preserve leading and trailing whitespace, line breaks, quotes and backslashes, and
# distinguish null (an empty field) from the empty string ("").
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}


def store_table(df: DataFrame, folder: str | PathLike, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` under ``folder`` and return the reloaded table.

    Any existing table of that name is archived and replaced only after the write completes.
    """
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a table name")
    path = join_path(folder, name)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    with replacing(df.sparkSession, path) as staging_path:
        writer.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(
    df: DataFrame, name: str, output_dir: str | PathLike | None = None
) -> DataFrame:
    """Write ``df`` to storage and register the result as the temporary view ``name``."""
    spark = df.sparkSession
    store_table(
        df, resolve_output_folder(spark, output_dir), name
    ).createOrReplaceTempView(name)
    return spark.table(name)


def export_report(
    df: DataFrame,
    path: str | PathLike,
    file_format: str = "parquet",
    replace: bool = False,
) -> None:
    """Export a result as a folder of Parquet or CSV files, whose names sort in row order.

    An existing ``path`` is an error unless ``replace`` is set, in which case it is archived.
    """
    writer = df.write.options(**_get_format_options(file_format)).format(file_format)
    path = fspath(path)
    with (
        replacing(df.sparkSession, path) if replace else nullcontext(path)
    ) as destination:
        writer.save(destination)


def read_export(
    spark: SparkSession,
    path: str | PathLike,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files written by ``export_report``."""
    reader = spark.read.schema(schema).options(**_get_format_options(file_format))
    if file_format == "csv":
        # An unquoted empty field is always null; the default nullValue would also read "" as null.
        reader = reader.option("nullValue", "\uffff").option("mode", "FAILFAST")
    return reader.format(file_format).load(fspath(path))


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]
