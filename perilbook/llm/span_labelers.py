"""Labeling functions: noisy heuristics that vote on whether a candidate span is PII.

Each one checks the span's format, looks up its words in a gazetteer, or matches a context keyword.
"""

import re
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from perilbook.llm.span_candidates import (
    HIGH_CONFIDENCE_FINDERS,
    HONORIFICS,
    SPAN_KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

PERSONAL, HARMLESS = 1, -1

SpanPredicate = Callable[[Span], bool]


class Labeler(NamedTuple):
    """Emits ``vote`` for spans of the given ``kinds`` that satisfy ``applies``; else abstains."""

    name: str
    kinds: Collection[str]
    vote: int
    applies: SpanPredicate


def matches_pattern(pattern: str) -> SpanPredicate:
    """Return a predicate that checks whether the entire span matches the regex ``pattern``."""
    compiled = re.compile(pattern)
    return lambda span: compiled.fullmatch(span.text) is not None


def in_gazetteer(
    entries: Iterable[str], word_slice: slice = slice(None)
) -> SpanPredicate:
    """Return a predicate that checks if any word in ``word_slice`` is an entry, ignoring case."""
    gazetteer = frozenset(map(str.lower, entries))
    return lambda span: not gazetteer.isdisjoint(span.text.lower().split()[word_slice])


def preceded_by(cue_pattern: str, max_gap_words: int = 2) -> SpanPredicate:
    """Return a predicate that looks for ``cue_pattern``, a regex alternation, before the span."""
    compiled = re.compile(
        rf"(?<![^\W_])(?:{cue_pattern})\W+(?:\w+\W+){{0,{max_gap_words}}}\Z", re.I
    )
    return lambda span: compiled.search(span.before) is not None


def followed_by(pattern: str) -> SpanPredicate:
    """Return a predicate that matches ``pattern`` on the lowercased text right after the span."""
    compiled = re.compile(pattern)
    return lambda span: compiled.match(span.after) is not None


def _has_valid_checksum(span: Span) -> bool:
    """Validate the Luhn checksum of a number, or the ISO 13616 checksum of an IBAN."""
    if span.text[0].isdigit():
        return passes_luhn(extract_digits(span.text))
    iban = span.text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    Alexander Alice Ana Andreas Andrew Anna Antonio Barbara Carlos Carmen Catherine Charles Claire
    Daniel David Elena Elizabeth Emily Emma Francisco François George Hans Isabel Jacques James Jane
    Javier Jean Jennifer John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis
    Manuel Margaret Maria María Marie Mary Michael Michel Monika Nathalie Nicolas Patricia Paul
    Pedro Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García
    González Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy López Martin Martínez Meyer
    Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor
    Thompson Wagner Weber Williams Wilson
""".split()
# Keywords that identify a capitalised phrase as a street, or as an organisation, place or title.
STREET_WORDS = """
    Alley Ave Avenue Blvd Boulevard Close Court Crescent Drive Lane Place Plaza Rd Road Rue Square
    St Straße Street Terrace Way
""".split()
NON_PERSON_WORDS = """
    Agency Association Bank City College Commons Company Corporation Council County Department
    Foundation Group Hospital Inc Institute Island Kingdom Lake License Ltd Ministry Museum New
    North Public Republic River School Society South States The United University Version
""".split()

_NUMERIC_KINDS = ("card", "phone", "national_id", "local_phone", "account")
_PHONES = ("phone", "local_phone")
_EMAILS = ("email", "masked_email")

LABELING_FUNCTIONS = (
    Labeler(
        "checked form", tuple(HIGH_CONFIDENCE_FINDERS), PERSONAL, matches_pattern(".+")
    ),
    Labeler("middle initial", ["name"], PERSONAL, matches_pattern(r"\w+ [A-Z]\. \w+")),
    Labeler(
        "issued id",
        ["national_id"],
        PERSONAL,
        matches_pattern(r"(?!000|666|9)...-(?!00)..-.+"),
    ),
    Labeler(
        "area code",
        ["local_phone"],
        PERSONAL,
        matches_pattern(r"(\(...\) ?|...[.-])...[.-].{4}"),
    ),
    Labeler(
        "card length",
        ["account"],
        PERSONAL,
        matches_pattern(r"\d{15,16}|(\d{4}[ -]){3}\d{4}"),
    ),
    Labeler("check digits", ["account"], PERSONAL, _has_valid_checksum),
    Labeler(
        "key prefix",
        ["secret"],
        PERSONAL,
        matches_pattern("(AKIA|AIza|gh[pos]_|sk[-_]|xox.-).+"),
    ),
    Labeler(
        "bracketed sign",
        ["masked_email"],
        PERSONAL,
        matches_pattern(r".+[\[(](at|dot)[\])].+"),
    ),
    Labeler(
        "filler digits",
        _NUMERIC_KINDS,
        HARMLESS,
        matches_pattern(r".*(\d)(\W?\1){5}.*"),
    ),
    Labeler(
        "date or decimal",
        ["local_phone"],
        HARMLESS,
        matches_pattern(r"\d+\.\d+|(19|20)..-[\d-]+"),
    ),
    Labeler(
        "shared mailbox",
        _EMAILS,
        HARMLESS,
        matches_pattern(r"(?i)(info|no-?reply|support)\b.+"),
    ),
    Labeler("given name", ["name"], PERSONAL, in_gazetteer(GIVEN_NAMES, slice(-1))),
    Labeler("surname", ["name"], PERSONAL, in_gazetteer(SURNAMES, slice(-1, None))),
    Labeler("street word", ["address"], PERSONAL, in_gazetteer(STREET_WORDS)),
    Labeler("street, not a person", ["name"], HARMLESS, in_gazetteer(STREET_WORDS)),
    Labeler(
        "body or place", ["name", "address"], HARMLESS, in_gazetteer(NON_PERSON_WORDS)
    ),
    Labeler("honorific", ["name"], PERSONAL, preceded_by(HONORIFICS, 0)),
    Labeler(
        "naming cue",
        ["name"],
        PERSONAL,
        preceded_by("name is|name|dear|regards|signed", 0),
    ),
    Labeler(
        "speaks",
        ["name"],
        PERSONAL,
        followed_by(r",? (said|says|wrote|was born|lives)\b"),
    ),
    Labeler(
        "home cue",
        ["address"],
        PERSONAL,
        preceded_by("lives|living|address|resides|ship"),
    ),
    Labeler(
        "postal code", ["address"], PERSONAL, followed_by(r",[^.\n]{0,30}\b\d{5}\b")
    ),
    Labeler(
        "birth cue",
        ["birth_date"],
        PERSONAL,
        preceded_by("born|birth|birthday|dob|geboren|née?"),
    ),
    Labeler(
        "id cue", ["national_id"], PERSONAL, preceded_by("ssn|social security|taxpayer")
    ),
    Labeler(
        "phone cue",
        _PHONES,
        PERSONAL,
        preceded_by("call|phone|tel|mobile|fax|telefon|teléfono"),
    ),
    Labeler(
        "payment cue",
        ["card", "account"],
        PERSONAL,
        preceded_by("card|account|iban|konto"),
    ),
    Labeler("mail cue", _EMAILS, PERSONAL, preceded_by("e?mail|contact|write|reach")),
    Labeler(
        "secret cue",
        ["secret"],
        PERSONAL,
        preceded_by("token|key|secret|password|bearer", 1),
    ),
    Labeler(
        "hash cue",
        ["secret"],
        HARMLESS,
        preceded_by(r"commit|sha\d*|md5|checksum|hash|uuid"),
    ),
    Labeler(
        "event cue",
        ["birth_date"],
        HARMLESS,
        preceded_by("published|updated|posted|released"),
    ),
    Labeler(
        "goods cue",
        ["ip", *_NUMERIC_KINDS],
        HARMLESS,
        preceded_by("order|invoice|isbn|sku|version"),
    ),
    Labeler(
        "example cue",
        SPAN_KINDS,
        HARMLESS,
        preceded_by("for example|such as|placeholder|dummy", 0),
    ),
)
