"""The fill-in-the-middle transformation (Bavarian and others, 2022), and its inverse.

A text is cut at two ranks among its units, and the middle part is moved to the end, so that a model
which reads from left to right learns to write it from what surrounds it. A skip list turns the two
ranks into code point offsets. Only those leave Python; built-in functions rearrange the text.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.llm.batches import (
    lengths_to_offsets,
    iter_text_batches,
    get_utf8_buffers,
)
from perilbook.llm.skip_list import SkipList

CODE_POINT, WORD, LINE = UNITS = ("code point", "word", "line")
PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_WHITESPACE_BYTES = np.frombuffer(b" \t\n\v\f\r", np.uint8)


@dataclass(frozen=True)
class SentinelTokens:
    """What announces each part. None may overlap another or itself, or restoring could go wrong."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        nested = any(one in other for one, other in permutations(markers, 2))
        if nested or any(
            one.endswith(other[:size])
            for one, other in product(markers, repeat=2)
            for size in range(1, len(other))
        ):
            raise ValueError(f"the markers {markers} overlap")


def apply_fill_in_middle(
    docs: DataFrame,
    unit: str = CODE_POINT,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Rearrange every ``(doc_id, text)``, without a shuffle.

    Returns the id, the number of units ``n``, the ``form``, ``prefix_chars``, ``middle_chars`` and
    the ``output``. A word takes the white space after it and a line its line feed. About
    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of those as ``spm`` and the
    others as ``psm``. The cuts and the form are drawn from the SHA-256 of ``seed:doc_id``, so a
    retried task repeats them and another seed gives another epoch.

    A text stays ``plain``, with null lengths, if it is not drawn, is empty or holds a marker. A
    null text is empty, and a null id is drawn like an empty one. Texts of any length are cut whole,
    and bytes that are not UTF-8 become replacement characters. Equal cuts give an empty middle.
    Every row gives one row, so repeated rows stay repeated and an empty table gives an empty
    result. Other columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {', '.join(UNITS)}, not {unit!r}")

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def cut(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for all_texts, *all_draws in batches:
            draws = np.column_stack(all_draws)
            for texts in iter_text_batches([all_texts]):
                yield _compute_split_points(texts, draws[: len(texts)], unit)
                draws = draws[len(texts) :]

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    first, second, chosen, order = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    text = F.col("text")
    stays = (text == "") | (chosen % 100 >= percent)
    for marker in astuple(markers):
        stays |= text.contains(marker)
    form = F.when(stays, PLAIN).when(order % 100 < suffix_first_percent, SUFFIX_FIRST)
    whole_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    is_cut = F.col("form") != PLAIN
    return (
        docs.select("doc_id", whole_text.alias("text"), digest.alias("digest"))
        .withColumns(
            {"cuts": cut(text, first, second), "form": form.otherwise(PREFIX_FIRST)}
        )
        .select("doc_id", "text", "form", "cuts.*")
        .select(
            "doc_id",
            "n",
            "form",
            *[
                F.when(is_cut, F.col(name)).alias(name)
                for name in ("prefix_chars", "middle_chars")
            ],
            _format_fim_output(markers).alias("output"),
        )
    )


def restore_text(
    output: str, form: str, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """The text from which ``fill_in_middle`` made an ``output`` of that ``form``."""

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(markers)
    moved = F.substring_index(output, middle, -1)
    prefix_first = F.concat(between(prefix, suffix), moved, between(suffix, middle))
    suffix_first = F.concat(between(prefix, middle), moved, between(suffix, prefix))
    return (
        F.when(F.col(form) == PREFIX_FIRST, prefix_first)
        .when(F.col(form) == SUFFIX_FIRST, suffix_first)
        .otherwise(F.col(output))
    )


def _format_fim_output(markers: SentinelTokens) -> Column:
    before = F.col("prefix_chars").cast("int")
    within = F.col("middle_chars").cast("int")
    prefix = F.lit(markers.prefix), F.substr("text", F.lit(1), before)
    middle = F.lit(markers.middle), F.substr("text", before + 1, within)
    suffix = F.lit(markers.suffix), F.substr("text", before + within + 1)
    return (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(F.col("text"))
    )


def _compute_split_points(
    texts: pa.Array, draws: np.ndarray, unit: str
) -> pa.StructArray:
    """Place two ``draws`` in each text, by one skip list over the units of them all."""
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    widths, first_units = _compute_unit_widths(texts, text_starts, unit)
    counts = np.diff(first_units)
    ranks = first_units[:-1, None] + np.sort(draws % (counts[:, None] + 1))
    index = SkipList.build(widths, np.random.default_rng(0))
    middle_start, middle_end = index.points_before(ranks.ravel()).reshape(-1, 2).T
    columns = [counts, middle_start - text_starts[:-1], middle_end - middle_start]
    return pa.StructArray.from_arrays(columns, ["n", "prefix_chars", "middle_chars"])


def _compute_unit_widths(
    texts: pa.Array, text_starts: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray]:
    """The width of every unit in code points, and the number of units before each text."""
    data, _ = get_utf8_buffers(texts)
    leading_bytes = data[data & 0xC0 != 0x80]
    opens = np.ones(len(leading_bytes) + 1, bool)
    if unit == LINE:
        opens[1:] = leading_bytes == ord("\n")
    elif unit == WORD:
        space = np.isin(leading_bytes, _WHITESPACE_BYTES)
        opens[1:-1] = space[:-1] & ~space[1:]
    opens[text_starts] = True
    bounds = np.flatnonzero(opens)
    return np.diff(bounds), np.searchsorted(bounds, text_starts)
