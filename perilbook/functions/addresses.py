"""Normalization of address fields. Null values become empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common postal abbreviations of street types and directions.
STREET_TYPES = {
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "square": "sq",
    "street": "st",
    "terrace": "ter",
}
ABBREVIATIONS = {**STREET_TYPES, "north": "n", "east": "e", "south": "s", "west": "w"}

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"

# Matches separators between the street and delivery notes, plus floor and unit designators.
_DELIVERY_NOTE_DELIMITER = "|".join(
    [
        r'[,;"()\r\n]|\s[-–—]\s',
        r"\b\d+(st|nd|rd|th)\s+(floor|flr|fl|level|storey|story)\b",
        r"\b(suite|ste|unit|apt|flat|room|floor|level)\b[\s.#]*(\p{L}?-?\d[\w-]*|\p{L}\b)",
        r"#\s*[\w-]+\s*$|#",
    ]
)
_NUMBERED_STREET_PATTERN = r"^\d.* \p{L}"
_STREET_TYPE_PATTERN = rf" ({'|'.join([*STREET_TYPES, *STREET_TYPES.values()])})( |$)"


def standard_words(text: str | Column) -> Column:
    """Normalize text to lowercase, single-spaced words without accents or punctuation."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    is_ascii = F.octet_length(lowercased) == F.length(lowercased)
    unaccented = F.when(is_ascii, lowercased).otherwise(
        F.translate(lowercased, _ACCENTED, _PLAIN)
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def normalize_street(street: str) -> Column:
    """Extract the house number and street name, applying standard abbreviations.

    Delivery notes, floors and units are removed. If several parts start with a number, the first
    with a street type is preferred. If no part matches a numbered street, the whole line is used.
    """
    parts = F.transform(
        F.split(F.lower(street), _DELIVERY_NOTE_DELIMITER), standard_words
    )
    candidates = F.filter(parts, lambda part: part.rlike(_NUMBERED_STREET_PATTERN))

    def prefer_street_type(best: Column, part: Column) -> Column:
        adds_street_type = part.rlike(_STREET_TYPE_PATTERN) & ~best.rlike(
            _STREET_TYPE_PATTERN
        )
        return F.when(best.isNull() | adds_street_type, part).otherwise(best)

    best_match = F.reduce(candidates, F.lit(None).cast("string"), prefer_street_type)
    abbrev_map = F.create_map(
        *[F.lit(word) for pair in ABBREVIATIONS.items() for word in pair]
    )
    words = F.split(F.coalesce(best_match, standard_words(street)), " ")
    return F.array_join(
        F.transform(
            words, lambda word: F.coalesce(F.try_element_at(abbrev_map, word), word)
        ),
        " ",
    )


def normalize_postal_code(postal_code: str) -> Column:
    """Normalize a postal code, removing spaces and truncating ZIP+4 codes to five digits."""
    compact = F.replace(standard_words(postal_code), F.lit(" "), F.lit(""))
    return F.regexp_replace(compact, r"^(\d{5})\d{4}$", "$1")
