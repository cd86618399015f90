"""Transforms that add or replace the derived columns of the report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.amounts import (
    MONEY_TYPE,
    WHOLE_AMOUNT_TYPE,
    null_to_zero,
    parse_whole_amount,
)
from perilbook.functions.dates import truncate_to_day, truncate_to_month
from perilbook.functions.text import decode, matches_label, to_yn_flag
from perilbook.rules import (
    CONSTRUCTION_CLASSES,
    CUSTOM_CLASS,
    DEFAULT_RULES,
    OCCUPANCY_CLASSES,
)


def month_start(
    df: DataFrame, column: str | None = None, name: str = "month_start"
) -> DataFrame:
    """Add the first day of the month of ``column``, defaulting to the current date."""
    return df.withColumn(
        name, truncate_to_month(F.current_date() if column is None else column)
    )


def truncate_term_dates(df: DataFrame) -> DataFrame:
    """Drop the time of day from the effective and expiration dates."""
    return df.withColumns(
        {name: truncate_to_day(name) for name in ("effective_date", "expiration_date")}
    )


def merge_street_and_suite(df: DataFrame) -> DataFrame:
    """Append suite to street. A null suite leaves a trailing space; a null street gives null."""
    address_line = F.concat("street", F.lit(" "), _null_to_empty("suite"))
    return df.withColumn("street", address_line).drop("suite")


def merge_underwriter_name(df: DataFrame) -> DataFrame:
    """Concatenate first and last name. Nulls become empty, so two nulls give a single space."""
    full_name = F.concat(
        _null_to_empty("first_name"), F.lit(" "), _null_to_empty("last_name")
    )
    return df.withColumn("underwriter", full_name).drop("first_name", "last_name")


def occupancy_type(
    df: DataFrame, codes: Mapping[int, str] = OCCUPANCY_CLASSES
) -> DataFrame:
    """Map a building's occupancy code to its class name; an unknown code gives null."""
    return df.withColumn(
        "occupancy_type", _decode_class_name("occupancy_code", "occupancy_text", codes)
    )


def construction_type(
    df: DataFrame, codes: Mapping[int, str] = CONSTRUCTION_CLASSES
) -> DataFrame:
    """Map a building's construction code to its class name; an unknown code gives null."""
    class_name = _decode_class_name("construction_code", "construction_text", codes)
    return df.withColumn("construction_type", class_name)


def personal_terror(
    df: DataFrame, prefixes: Sequence[str] = DEFAULT_RULES.personal_terror_prefixes
) -> DataFrame:
    """Flag personal terrorism coverage by a case-insensitive match on the policy number prefix."""
    policy_number = F.lower("policy_number")
    is_covered = F.lit(False)
    for prefix in prefixes:
        is_covered |= policy_number.startswith(prefix.lower())
    return df.withColumn("personal_terror", to_yn_flag(is_covered))


def fill_missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null flags with 'N', since coverage with no matching limit is not included."""
    return df.withColumns({name: F.coalesce(name, F.lit("N")) for name in columns})


def net_premium(df: DataFrame) -> DataFrame:
    """Add net premium as gross less deductions. A null deduction gives null, not the gross."""
    net = F.col("gross_policy_premium") - F.col("add_ded")
    return df.withColumn("net_policy_premium", net.cast(MONEY_TYPE))


def round_amounts(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Round numeric or numeric-string columns to whole units, half away from zero."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_whole_amount(name, strict)
                if dtypes[name] == "string"
                else F.col(name).cast(WHOLE_AMOUNT_TYPE)
            )
            for name in columns
        }
    )


def truncate_text(
    df: DataFrame, column: str, width: int = DEFAULT_RULES.occupancy_width
) -> DataFrame:
    """Truncate a string column to its width in the report."""
    return df.withColumn(column, F.substring(column, 1, width))


def apply_contents_fallback(
    df: DataFrame, product: str = DEFAULT_RULES.fallback_product
) -> DataFrame:
    """For ``product``, fall back to the policy limit where rounded contents are zero or null."""
    needs_fallback = matches_label("product", product) & (null_to_zero("contents") == 0)
    contents = F.when(needs_fallback, F.col("policy_limit")).otherwise(
        F.col("contents")
    )
    return df.withColumn("contents", contents)


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def _decode_class_name(
    code_col: str, custom_text_col: str, codes: Mapping[int, str]
) -> Column:
    return F.when(F.col(code_col) == CUSTOM_CLASS, F.col(custom_text_col)).otherwise(
        decode(code_col, codes)
    )
