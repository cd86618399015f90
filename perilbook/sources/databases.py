"""Read and publish sources and results as tables in the Spark catalog."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from perilbook.session import map_concurrently
from perilbook.sources.book import Sources, sources_from_relations
from perilbook.sources.schemas import (
    FINANCE_TABLES,
    LOCATION_DETAILS,
    LOCATION_KEYS,
    RELATIONS,
    SourceError,
)
from perilbook.sources.workspace import join_path, generate_version_id

_READY_SUFFIX = "__ready"


def sources_from_catalog(
    spark: SparkSession, policy_database: str, finance_database: str | None = None
) -> Sources:
    """Refresh and load the sixteen relations from catalog tables or views of the same names.

    ``fact_prem`` and ``v_bus`` are read from ``finance_database``, if given. A missing database,
    table or column raises a ``SourceError`` that names it. If the address, building and property
    tables are all bucketed by location, the report joins them without shuffling them.
    """
    tables = _qualify_table_names(policy_database, finance_database)
    for database in filter(None, [policy_database, finance_database]):
        if not spark.catalog.databaseExists(quote_identifier(database)):
            raise SourceError(f"database {database} is missing")
    dfs = map_concurrently(
        spark, lambda table: read_catalog_table(spark, table), tables.values()
    )
    bucket_counts = [
        _get_bucket_count(spark, tables[name], LOCATION_KEYS[name])
        for name in LOCATION_DETAILS
    ]
    return sources_from_relations(dict(zip(tables, dfs)), min(bucket_counts)).open()


def publish_sources(
    src: Sources,
    policy_database: str,
    finance_database: str | None = None,
    location_buckets: int = 0,
) -> None:
    """Write a book's sixteen relations to existing databases, for ``sources_from_catalog``.

    With ``location_buckets``, the address, building and property tables are bucketed on write, so
    reports do not have to shuffle them again. Each bucket is processed by one task, so use
    thousands of buckets for a large book.
    """
    tables = _qualify_table_names(policy_database, finance_database)

    def publish_relation(name: str) -> None:
        is_bucketed = location_buckets and name in LOCATION_DETAILS
        bucket_spec = (location_buckets, LOCATION_KEYS[name]) if is_bucketed else None
        publish_table(src[name], tables[name], bucket_spec)

    map_concurrently(src.open().policy.sparkSession, publish_relation, RELATIONS)


def read_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table or view, refreshing the session's cached file metadata first."""
    if not spark.catalog.tableExists(quote_identifier(table)):
        raise SourceError(f"table {table} is missing")
    spark.catalog.refreshTable(quote_identifier(table))
    return spark.table(quote_identifier(table))


def publish_table(
    df: DataFrame, table: str, buckets: tuple[int, str] | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet table in the catalog and return the published table.

    ``buckets`` is a (bucket count, column) pair. Rows are written to a staging table in a new
    folder under the database location, which is renamed only once the write completes. An existing
    table or view of that name is archived as ``<name>__replaced_<time>``, so nothing is deleted.
    """
    spark = df.sparkSession
    table = finish_publishing(spark, table)
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(quote_identifier(database)).locationUri
    writer = df.write if buckets is None else _create_bucketed_writer(df, *buckets)
    folder = join_path(unquote(database_uri), f"{name}.{generate_version_id()}")
    writer.saveAsTable(quote_identifier(table + _READY_SUFFIX), "parquet", path=folder)
    return read_catalog_table(spark, finish_publishing(spark, table))


def finish_publishing(spark: SparkSession, table: str) -> str:
    """Promote a completed staging table, if any, and return the qualified table name."""
    database, _, name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a table name")
    if not spark.catalog.databaseExists(quote_identifier(database)):
        raise SourceError(f"database {database} is missing")
    table = f"{database}.{name}"
    if spark.catalog.tableExists(quote_identifier(table + _READY_SUFFIX)):
        if spark.catalog.tableExists(quote_identifier(table)):
            _rename(spark, table, f"{name}__replaced_{generate_version_id()}")
        _rename(spark, table + _READY_SUFFIX, name)
    return table


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dotted SQL identifier, escaping embedded backticks."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _qualify_table_names(
    policy_database: str, finance_database: str | None
) -> dict[str, str]:
    databases = dict.fromkeys(RELATIONS, policy_database)
    databases |= dict.fromkeys(FINANCE_TABLES, finance_database or policy_database)
    return {name: f"{database}.{name}" for name, database in databases.items()}


def _get_bucket_count(spark: SparkSession, table: str, key: str) -> int:
    """Return the table's bucket count if it is bucketed by ``key`` alone, or 0 otherwise."""
    describe_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_identifier(table)}"
    ).collect()
    metadata = {row.col_name: row.data_type.lower() for row in describe_rows}
    return (
        int(metadata["Num Buckets"])
        if metadata.get("Bucket Columns") == f"[`{key}`]"
        else 0
    )


def _create_bucketed_writer(df: DataFrame, buckets: int, key: str) -> DataFrameWriter:
    """Rebalance by bucket to limit file counts while letting several tasks write a large bucket."""
    with_bucket_df = df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))
    writer = with_bucket_df.hint("rebalance", "_bucket").drop("_bucket").write
    return writer.bucketBy(buckets, key).sortBy(key)


def _rename(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_identifier(table)} RENAME TO {quote_identifier(name)}"
    )
