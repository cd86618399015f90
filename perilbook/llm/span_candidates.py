"""Extract candidate personal data spans from text.

Four high-confidence kinds have a format that can be validated, and valid matches are always
accepted. The other kinds are matched for high recall, then filtered by the labelers and the
classifier. Every search runs in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 40

Bounds = Iterator[tuple[int, int]]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CAPITALISED_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
HONORIFICS = "Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Mlle|Sra|Srta|Sr"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"


class Span(NamedTuple):
    """A candidate span, with code point offsets (end exclusive) and lowercased context."""

    kind: str
    start: int
    end: int
    text: str
    before: str
    after: str


class SpanFinder(NamedTuple):
    """A ``search`` function with a ``hint`` regex, which Arrow evaluates as a fast pre-filter."""

    hint: str
    search: Callable[[str], Bounds]


def extract_digits(text: str) -> str:
    """Return only the decimal digits of ``text``."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Bounds:
    """Yield the bounds of each email address by scanning backwards from its domain.

    Trying every start position in a long word would take quadratic time.
    """
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield start, (cursor := domain.end())


def _make_regex_search(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Callable[[str], Bounds]:
    """Build a search function that yields the bounds of the leftmost matches passing ``is_valid``.

    If a capture group matched, its bounds are used instead of those of the full match.
    """
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(match.lastindex or 0)
        for match in compiled.finditer(text)
        if is_valid(match[0])
    )


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return (
        len(text) >= 16
        and 16 <= len(digits := extract_digits(text)) <= 19
        and passes_luhn(digits)
    )


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(extract_digits(text)) <= max_digits


def _mixes_digits_and_letters(text: str) -> bool:
    return bool(extract_digits(text)) and any(map(str.isalpha, text))


HIGH_CONFIDENCE_FINDERS = {
    "email": SpanFinder("@", _find_emails),
    "ip": SpanFinder(
        r"\.[0-9]+\.[0-9]",
        _make_regex_search(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    ),
    "card": SpanFinder(
        "(?:[0-9][ -]?){16}", _make_regex_search("[0-9](?:[ -]?[0-9])+", _is_card)
    ),
    "phone": SpanFinder(
        r"\+[0-9]",
        _make_regex_search(r"\+[0-9][ ().0-9-]+[0-9]", _has_digit_count(8, 15)),
    ),
}
LOW_CONFIDENCE_FINDERS = {
    "name": SpanFinder(
        rf"[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ]|(?:{HONORIFICS})\. ",
        _make_regex_search(
            rf"\b(?:(?:{HONORIFICS})\.? ({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?)"
            rf"|(?:Dear |Contact |Call )?({_CAPITALISED_WORD_PATTERN}(?: [A-Z]\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}))\b"
        ),
    ),
    "address": SpanFinder(
        "[0-9] [A-ZÀ-Þ]",
        _make_regex_search(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}\b"),
    ),
    "birth_date": SpanFinder(
        "(?:19|20)[0-9]{2}-|[ ./](?:19|20)[0-9]{2}",
        _make_regex_search(
            r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][./][0-3]?[0-9][./]"
            rf"|[0-3]?[0-9] {_MONTH_PATTERN} |{_MONTH_PATTERN} [0-3]?[0-9], )(?:19|20)[0-9]{{2}})\b"
        ),
    ),
    "national_id": SpanFinder(
        "-[0-9]{2}-[0-9]{4}", _make_regex_search(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
    ),
    "local_phone": SpanFinder(
        "(?:[0-9][ ().-]{0,2}){7}",
        _make_regex_search(
            r"(?<![\w.+-])\(?[0-9](?:(?:\) ?|[ .-])?[0-9])+\b", _has_digit_count(7, 11)
        ),
    ),
    "account": SpanFinder(
        "(?:[0-9][ -]?){12}|[A-Z]{2}[0-9]{2}",
        _make_regex_search(
            r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?|[0-9](?:[ -]?[0-9])+)\b",
            _has_digit_count(12, 32),
        ),
    ),
    "secret": SpanFinder(
        "[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]",
        _make_regex_search(
            "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}", _mixes_digits_and_letters
        ),
    ),
    "masked_email": SpanFinder(
        r"[\[( ]dot[\]) ]",
        _make_regex_search(
            rf"\b[\w.]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}\w{{2,63}}){{1,4}}"
        ),
    ),
}
SPAN_KINDS = (*HIGH_CONFIDENCE_FINDERS, *LOW_CONFIDENCE_FINDERS)


def find_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's candidate spans, ordered by kind (as in ``SPAN_KINDS``) and then start."""
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, finder in (HIGH_CONFIDENCE_FINDERS | LOW_CONFIDENCE_FINDERS).items():
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, finder.hint)
        ).to_pylist():
            text = texts[text_index].as_py()
            for start, end in finder.search(text):
                before = text[max(start - CONTEXT_CHARS, 0) : start].lower()
                after = text[end : end + CONTEXT_CHARS].lower()
                spans_by_text[text_index].append(
                    Span(kind, start, end, text[start:end], before, after)
                )
    return spans_by_text
