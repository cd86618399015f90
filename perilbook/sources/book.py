"""Load the book of business: the sixteen source relations that jobs read."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial, wraps
from os import PathLike, fspath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from perilbook.sources.schemas import (
    BOOKING_MONTH,
    FINANCE_TABLES,
    LOCATION_KEYS,
    RELATIONS,
    TABLES,
    TIME,
    Schema,
    SourceError,
    conform_to_schema,
    get_relation_schema,
)
from perilbook.sources.workspace import join_path

# These views save jobs from rejoining columns that the extracts already deliver in one table.
_VIEWS = {
    "insured_names": ("policy_insured", ("policy_id", "name")),
    "ledger": ("fact_prem", (*RELATIONS["fact_prem"][1], BOOKING_MONTH)),
    "ledger_arrivals": ("fact_prem", tuple(TABLES["fact_prem"])),
}


class Sources:
    """The source relations of a book, accessible as ``src.policy`` or ``src["policy"]``.

    Besides the sixteen ``RELATIONS``, it exposes ``insured_names``, each name with its policy id;
    ``ledger``, which includes ``booking_month`` if the ledger is partitioned by it; and
    ``ledger_arrivals``, the ledger with each row's warehouse load timestamp.
    Relations are loaded and validated lazily, so a job needs only the tables that it reads.

    ``paths`` maps each table to its path, if the book is a folder of extracts. ``location_buckets``
    is the bucket count of the address, building and property tables if they are bucketed by
    location, or 0 otherwise.
    """

    def __init__(
        self,
        load_relation: Callable[[str], DataFrame],
        paths: Mapping[str, str] | None = None,
        location_buckets: int = 0,
    ):
        self._open_relation = cache(load_relation)
        self._shared_views: dict[Callable, DataFrame] = {}
        self.paths = paths or {}
        self.location_buckets = location_buckets

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RELATIONS and name not in _VIEWS:
            raise KeyError(f"no relation is named {name!r}")
        return self._open_relation(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RELATIONS and name not in _VIEWS:
            raise AttributeError(f"no relation is named {name!r}")
        return self._open_relation(name)

    def open(self, names: Iterable[str] = RELATIONS) -> "Sources":
        """Load and validate the given relations concurrently, instead of lazily on first use."""
        by_table = defaultdict(list)
        for name in names:
            by_table[(RELATIONS.get(name) or _VIEWS[name])[0]].append(name)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda group: [self[name] for name in group], by_table.values()
                )
            )
        return self

    def changed(self, **transforms: Callable[[DataFrame], DataFrame]) -> "Sources":
        """Return a copy that lazily applies the given transforms to the named relations."""

        def load_relation(name: str) -> DataFrame:
            return transforms[name](self[name]) if name in transforms else self[name]

        return Sources(load_relation, self.paths, self.location_buckets)

    def with_locations(
        self, transform: Callable[[DataFrame, str], DataFrame]
    ) -> "Sources":
        """Return a copy with ``transform(df, key)`` applied to each relation with a location key."""
        transforms = {
            name: partial(transform, key=key) for name, key in LOCATION_KEYS.items()
        }
        return self.changed(**transforms)

    def create_views(self) -> None:
        """Register the sixteen relations as temporary views for Spark SQL."""
        for name in RELATIONS:
            self[name].createOrReplaceTempView(name)


def shared_view(
    build: Callable[[Sources], DataFrame],
) -> Callable[[Sources], DataFrame]:
    """Memoize a view's DataFrame per ``Sources`` so operators can share it. No data is cached."""

    @wraps(build)
    def wrapper(src: Sources) -> DataFrame:
        if build not in src._shared_views:
            src._shared_views[build] = build(src)
        return src._shared_views[build]

    return wrapper


# Job input: the path to a folder of extracts, or an existing Sources instance.
Book = str | PathLike | Sources


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an extract table and validate it against its declared schema."""
    df = _try_read_parquet(spark, path, table)
    if df is None:
        raise SourceError(f"table {table} is missing: {path} holds no Parquet file")
    return conform_to_schema(df, table, _with_booking_month(TABLES[table], df))


def read_stored_table(
    spark: SparkSession, path: str | PathLike, columns: Iterable[str]
) -> DataFrame:
    """Read a table written by a previous run and check that it has the required columns."""
    df = _try_read_parquet(spark, fspath(path), fspath(path))
    if df is None:
        raise SourceError(f"{path} holds no Parquet file")
    return require_columns(df, fspath(path), columns)


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SourceError`` listing the missing ``columns``."""
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in columns if column.lower() not in actual_columns
    ]:
        raise SourceError(f"{name} lacks the columns {', '.join(missing)}")
    return df


def validate_landing_schema(spark: SparkSession, path: str, table: str) -> None:
    """Validate the schema of a stream's landing folder, which must exist but may be empty."""
    landing_df = _try_read_parquet(spark, path, table)
    if landing_df is not None:
        conform_to_schema(landing_df, table, TABLES[table])


def load_sources(
    spark: SparkSession,
    book: Book,
    finance_dir: str | PathLike | None = None,
    ledger: str | PathLike | None = None,
) -> Sources:
    """Load sources from a folder where each table is a ``<table>.parquet`` file or directory.

    The finance tables are read from ``finance_dir``, if given. ``ledger`` overrides the path of
    ``fact_prem``, for example with the table that ``stream_ledger_ingest`` maintains.
    """
    if isinstance(book, Sources):
        if finance_dir or ledger:
            raise ValueError(
                "finance_dir and ledger apply to a folder, not to open Sources"
            )
        return book

    folders = dict.fromkeys(TABLES, book) | dict.fromkeys(
        FINANCE_TABLES, finance_dir or book
    )
    paths = {
        table: join_path(folder, f"{table}.parquet")
        for table, folder in folders.items()
    }
    paths["fact_prem"] = fspath(ledger or paths["fact_prem"])

    @cache
    def load_table(table: str) -> DataFrame:
        return read_table(spark, paths[table], table)

    def load_relation(name: str) -> DataFrame:
        table, columns = RELATIONS.get(name) or _VIEWS[name]
        df = load_table(table)
        if table == "code_list":
            df = df.where(F.col("list_name") == name)
        if name == "ledger":
            columns = [column for column in columns if column in df.columns]
        df = df.selectExpr(*columns)
        return df.distinct() if name == "policy_insured" else df

    return Sources(load_relation, paths)


def sources_from_relations(
    relations: Mapping[str, DataFrame], location_buckets: int = 0
) -> Sources:
    """Build ``Sources`` from existing DataFrames, such as JDBC reads."""

    def get_raw(name: str) -> DataFrame:
        if name not in relations:
            raise SourceError(f"table {name} is missing")
        return relations[name]

    def get_validated(name: str) -> DataFrame:
        return conform_to_schema(get_raw(name), name, get_relation_schema(name))

    def load_relation(name: str) -> DataFrame:
        if name == "insured_names":
            insured_df = get_validated("policy_insured").distinct()
            names_df = get_validated("policy_named_insured").join(
                insured_df, "policy_insured_id"
            )
            return names_df.select("policy_id", "name")
        if name == "ledger":
            schema = _with_booking_month(
                get_relation_schema("fact_prem"), get_raw("fact_prem")
            )
            return conform_to_schema(get_raw("fact_prem"), "fact_prem", schema)
        if name == "ledger_arrivals":
            ledger_df = get_validated("fact_prem")
            if "d_load" in relations["fact_prem"].columns:
                return conform_to_schema(
                    relations["fact_prem"], "fact_prem", TABLES["fact_prem"]
                )
            return ledger_df.withColumn("d_load", F.lit(None).cast(TIME))
        return get_validated(name)

    return Sources(load_relation, location_buckets=location_buckets)


def row_position(df: DataFrame) -> Column:
    """Return a tiebreaker for duplicate rows: file name and row index, or else read order."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.struct(metadata["file_name"], metadata["row_index"])


def _with_booking_month(schema: Schema, df: DataFrame) -> Schema:
    is_partitioned = (BOOKING_MONTH, "date") in df.dtypes
    return {**schema, BOOKING_MONTH: DateType()} if is_partitioned else schema


def _try_read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceError(
                f"table {table} is missing: there is no {path}"
            ) from error
        raise
