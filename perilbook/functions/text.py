"""String normalization and comparison matching the policy system's collation."""

import re
from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilbook.functions import ColumnOrName, as_column

_LABEL_PREFIX_PATTERN = re.compile("[a-z0-9]{0,3}")
# The two non-ASCII capitals that lowercase to an ASCII letter: dotted I and the Kelvin sign.
_NON_ASCII_UPPERCASE = {"i": "\u0130", "k": "\u212a"}


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim trailing spaces. Leading spaces, tabs and accents are preserved."""
    return F.lower(F.rtrim(text))


def matches_label(text: ColumnOrName, *labels: str) -> Column:
    """Check whether the text equals any label after normalizing both. Null text returns null."""
    return normalize_text(text).isin([label.rstrip(" ").lower() for label in labels])


def label_prefix_variants(label: str) -> list[str]:
    """Return all case variants of the label's alphanumeric prefix, up to three characters long."""
    prefix = _LABEL_PREFIX_PATTERN.match(label.lower())[0]
    cases = [
        sorted({char, char.upper(), *_NON_ASCII_UPPERCASE.get(char, "")})
        for char in prefix
    ]
    return ["".join(chars) for chars in product(*cases)]


def label_pushdown_filter(column: str, *labels: str) -> Column:
    """Build a pushdown predicate on the raw column that accepts every variant of the labels.

    Trailing spaces allow infinitely many variants, but they share only a few prefixes. Parquet
    skips row groups and pages whose statistics or dictionaries rule out all of those prefixes.
    """
    patterns = sorted(
        {f"'{prefix}%'" for label in labels for prefix in label_prefix_variants(label)}
    )
    return (
        F.expr(f"`{column}` LIKE ANY ({', '.join(patterns)})")
        if patterns
        else F.lit(False)
    )


def normalize_without_spaces(text: ColumnOrName) -> Column:
    """Lowercase and remove all spaces, so that differently spaced addresses compare equal."""
    return F.lower(F.replace(text, F.lit(" "), F.lit("")))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(as_column(text) != "", as_column(text))


def to_yn_flag(condition: Column) -> Column:
    """Return 'Y' if the condition is true, or 'N' if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def decode(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, returning null for null or unknown codes."""
    label_map = F.create_map(*[F.lit(item) for pair in labels.items() for item in pair])
    return F.try_element_at(label_map, code)
