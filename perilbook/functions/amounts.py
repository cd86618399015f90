"""Exact decimal arithmetic for monetary values, and parsing of amounts stored as strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilbook.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
WHOLE_AMOUNT_TYPE = "decimal(18,0)"
WHOLE_AMOUNT_TOTAL_TYPE = "decimal(38,0)"
PERCENT_TYPE = "decimal(19,6)"

# Maximum precision for exact addition and subtraction: at 38, Spark reduces the scale by one.
MONEY_OPERAND_TYPE = "decimal(37,4)"

# The smallest representable monetary increment.
MONEY_QUANTUM = Decimal("0.0001")

# An optional sign and ASCII digits with at most one decimal point; surrounding spaces are allowed.
PLAIN_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def parse_whole_amount(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a plain decimal string and round it to whole units, half away from zero.

    Invalid input ('TBD', '1e6', '1,000', more than 18 digits) returns null, or fails the job when
    ``strict`` is set. Neither behavior depends on the session's ANSI mode.
    """
    text = as_column(text)
    amount = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(WHOLE_AMOUNT_TYPE))
    if not strict:
        return amount
    parse_error = F.raise_error(
        F.concat(F.lit("not a plain number: '"), text, F.lit("'"))
    )
    return F.when(text.isNotNull(), F.coalesce(amount, parse_error))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_whole_amounts(amount: ColumnOrName) -> Column:
    """Sum whole-unit amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(WHOLE_AMOUNT_TOTAL_TYPE)


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def subtract_money(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` without loss of scale, or null if either operand is null."""
    return as_column(left).cast(MONEY_OPERAND_TYPE) - as_column(right).cast(
        MONEY_OPERAND_TYPE
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total * 100``, rounded once to six decimal places, or null on overflow."""
    return _divide_rounded(as_column(part) * 100, as_column(total)).try_cast(
        PERCENT_TYPE
    )


def prorate(amount: ColumnOrName, part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``amount * part / total`` for integer parts, rounded once to four decimal places."""
    scaled_quotient = _divide_rounded(
        as_column(amount) * as_column(part),
        as_column(total).cast(WHOLE_AMOUNT_TOTAL_TYPE) * 100,
    )
    return (scaled_quotient * 100).cast(MONEY_TOTAL_TYPE)


def _divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide, rounding the exact quotient half away from zero to six decimal places.

    With a maximum-precision dividend, Spark returns a scale of exactly six. Lower precision would
    give a larger scale and require double rounding, which is incorrect just below the midpoint.
    """
    return dividend.cast(MONEY_TOTAL_TYPE) / divisor
