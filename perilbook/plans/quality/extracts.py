"""Data quality checks on the raw source extracts."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import null_to_zero, parse_whole_amount
from perilbook.operators.bloom import BloomFilter, materialize_filters
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.properties import select_properties_by_label
from perilbook.rules import AMOUNT_PROPERTIES
from perilbook.session import map_concurrently
from perilbook.sources import RELATIONS, Book, Sources, load_sources
from perilbook.sources.sinks import store_table
from perilbook.sources.workspace import resolve_output_folder

# Maps each foreign key ('table.column') to its (child relation, parent relation).
FOREIGN_KEYS = {
    "policy_risk_location.policy_id": ("policy_risk_location", "policy"),
    "policy_coverage_part.policy_id": ("policy_coverage_part", "policy"),
    "policy_insured.policy_id": ("insured_names", "policy"),
    "postal_address.parent_id": ("address", "policy_risk_location"),
    "policy_risk_location_building.policy_risk_location_id": (
        "policy_risk_location_building",
        "policy_risk_location",
    ),
    "custom_property.instance_id": ("custom_property", "policy_risk_location"),
    "policy_limit.policy_coverage_part_id": ("policy_limit", "policy_coverage_part"),
    "policy_deductible_sir.policy_coverage_part_id": (
        "policy_deductible_sir",
        "policy_coverage_part",
    ),
    "insurance_policy.division_id": ("policy", "division"),
    "insurance_policy.underwriter_id": ("policy", "underwriting_employee"),
    "policy_limit.limit_definition_id": ("policy_limit", "limit_definition"),
    "custom_property.custom_property_definition_id": (
        "custom_property",
        "custom_property_definition",
    ),
}

# Large relations whose string columns make each row much wider than its hash.
_WIDE_RELATIONS = (
    "policy",
    "address",
    "policy_risk_location_building",
    "custom_property",
    "policy_limit",
    "policy_deductible_sir",
    "policy_named_insured",
    "fact_prem",
)


def source_control_counts(
    spark: SparkSession, book: Book, finance_dir: str | PathLike | None = None
) -> DataFrame:
    """Load the sixteen relations, validate their schemas, and count rows, distinct rows and nulls.

    If a table or column is missing or has the wrong type, raises an error that names it. Each
    relation is registered as a view for later SQL statements in the session.

    For wide relations, only the row hashes are shuffled at first, then the rows with duplicate
    hashes for an exact comparison. A Bloom filter of those hashes is materialized and kept until
    the caller's ``scratch_scope`` exits or, if there is none, until the application ends.
    """
    sources = load_sources(spark, book, finance_dir).open()
    sources.create_views()
    hashed_dfs = {name: _with_row_hash(name, sources[name]) for name in _WIDE_RELATIONS}
    duplicate_hashes = union_all(
        df.groupBy("_hash").count().where(F.col("count") > 1)
        for df in hashed_dfs.values()
    )
    (bloom_filter,) = materialize_filters(BloomFilter.of(duplicate_hashes, "_hash"))

    def flag_possible_duplicates(name: str) -> DataFrame:
        if name not in hashed_dfs:
            return sources[name].withColumn("may_repeat", F.lit(True))
        return bloom_filter.mark(hashed_dfs[name], "_hash", "may_repeat").drop("_hash")

    return union_all(
        _compute_control_counts(name, flag_possible_duplicates(name))
        for name in RELATIONS
    )


def orphan_rows(spark: SparkSession, book: Book) -> DataFrame:
    """Count the orphan rows for each foreign key. These rows never reach the report."""
    sources = load_sources(spark, book).open(
        {name for pair in FOREIGN_KEYS.values() for name in pair}
    )
    return union_all(
        _count_orphans(sources, foreign_key) for foreign_key in FOREIGN_KEYS
    )


def property_value_quarantine(
    spark: SparkSession, book: Book, output_dir: str | PathLike | None = None
) -> DataFrame:
    """Quarantine amount strings that are not plain numbers so they can be corrected upstream.

    Invalid rows are written unchanged to the ``property_quarantine`` table, and valid rows to
    ``property_clean`` with their parsed whole-number ``amount``. A rerun overwrites both tables.
    Returns the distinct failures.
    """
    sources = load_sources(spark, book)
    parsed_df = (
        select_properties_by_label(sources.custom_property, sources, AMOUNT_PROPERTIES)
        .where(F.col("property_value").isNotNull())
        .withColumn("amount", parse_whole_amount("property_value"))
    )
    tables = {
        "property_quarantine": parsed_df.where(F.col("amount").isNull()).drop("amount"),
        "property_clean": parsed_df.where(F.col("amount").isNotNull()),
    }
    output_folder = resolve_output_folder(spark, output_dir)
    quarantine_df, _ = map_concurrently(
        spark, lambda name: store_table(tables[name], output_folder, name), tables
    )

    keys = ["instance_id", "property", "property_value"]
    failures = quarantine_df.groupBy(*keys).agg(F.count("*").alias("copies"))
    locations = sources.policy_risk_location.select(
        F.col("policy_risk_location_id").alias("instance_id"),
        F.lit(True).alias("is_location"),
    )
    flagged_df = skew_join(failures, locations, "instance_id", "left").fillna(
        {"is_location": False}
    )
    return flagged_df.select(*keys, "copies", "is_location")


def _with_row_hash(name: str, df: DataFrame) -> DataFrame:
    """Add a 48-bit row hash as ``_hash``.

    48 bits keep collisions rare even at a trillion rows, and compress better than the full 64.
    """
    row_hash = F.xxhash64(F.lit(name), *df.columns)
    return df.withColumn("_hash", F.shiftrightunsigned(row_hash, 16))


def _compute_control_counts(name: str, df: DataFrame) -> DataFrame:
    """Count the rows, distinct rows and null cells of one relation.

    Rows flagged ``may_repeat`` are grouped by value. The rest are known to be unique, so they are
    grouped only by their null count.
    """
    columns = df.drop("may_repeat").columns
    may_repeat = F.col("may_repeat")
    null_count = F.expr(" + ".join(f"int({column} IS NULL)" for column in columns))
    masked_columns = [
        F.when(may_repeat, F.col(column)).alias(column) for column in columns
    ]
    group_counts = df.groupBy(
        may_repeat, null_count.alias("nulls"), *masked_columns
    ).count()
    row_count = F.col("count")
    return group_counts.select(
        F.lit(name).alias("relation"),
        null_to_zero(F.sum(row_count)).alias("row_count"),
        null_to_zero(F.sum(F.when(may_repeat, 1).otherwise(row_count))).alias(
            "distinct_rows"
        ),
        null_to_zero(F.sum(row_count * F.col("nulls"))).alias("null_cells"),
    )


def _count_orphans(sources: Sources, foreign_key: str) -> DataFrame:
    """Count the child rows, null keys, orphans and missing parent ids for one foreign key.

    Child rows are pre-aggregated by id, so a hot key contributes only one row to the join.
    """
    child, parent = (sources[name] for name in FOREIGN_KEYS[foreign_key])
    child_counts = child.groupBy(F.col(foreign_key.split(".")[1]).alias("id")).agg(
        F.count("*").alias("rows")
    )
    parent_ids = parent.select(
        F.col(parent.columns[0]).alias("id"), F.lit(True).alias("found")
    )
    row_count = F.col("rows")
    is_null = F.col("id").isNull()
    is_orphan = ~is_null & F.col("found").isNull()
    return child_counts.join(parent_ids, "id", "left").select(
        F.lit(foreign_key).alias("reference"),
        null_to_zero(F.sum(row_count)).alias("child_rows"),
        null_to_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
        null_to_zero(F.sum(F.when(is_orphan, row_count))).alias("orphans"),
        F.count_if(is_orphan).alias("missing_ids"),
    )
