"""Generate candidate PII spans and extract their features for classification."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban")

# The domain is optional only so that a long word without one is consumed once, not rescanned from each character.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"
)
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
LOOSE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,6}}))",
        re.IGNORECASE,
    ),
    "ip": re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4})"),
    "iban": re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)"),
}
# Matches every text that contains a candidate. The syntax is also compatible with Arrow's fast regex engine.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[(](at|dot)[\])]| dot | at [^ .]+\.[^ .\n]|[a-f]::?[a-f]"
)

DIGITS_PATTERN = re.compile("[0-9]+")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9]++(?:[\x20()./-]{1,2}[0-9]++)*+")
MAX_DIGIT_GROUPS = 6
DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 12),
}

# Keywords that indicate the kind of a nearby number or address.
CONTEXT_KEYWORDS = {
    "phone": "phone tel telephone call mobile cell fax whatsapp telefon handy teléfono móvil téléphone portable",
    "card": "card visa mastercard amex credit debit karte kreditkarte tarjeta carte",
    "national_id": "ssn social security passport taxpayer steuernummer dni insee",
    "email": "email mail contact write correo courriel",
    "ip": "ip ipv6 address host client",
    "iban": "iban account bank transfer konto cuenta compte",
    None: "order invoice isbn sku serial version build ref tracking total price part ticket item mac time",
}
KEYWORD_TO_KIND = {
    word: kind
    for kind, keywords in CONTEXT_KEYWORDS.items()
    for word in keywords.split()
}
CONTEXT_CHARS, NO_CUE = 48, 9
CONTEXT_WORD_PATTERN = re.compile(r"\w+")


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return "".join(DIGITS_PATTERN.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_valid_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


def find_base_spans(text: str) -> list[Span]:
    """Return the spans identifiable as PII by format alone, sorted by start offset."""
    rules = {
        "email": (EMAIL_PATTERN, lambda value: "@" in value),
        "ip": (IP_PATTERN, lambda value: all(map(_is_valid_octet, value.split(".")))),
        "card": (
            CARD_PATTERN,
            lambda value: 14 <= len(digits := _extract_digits(value)) <= 19
            and passes_luhn(digits),
        ),
        "phone": (PHONE_PATTERN, lambda value: 10 <= len(_extract_digits(value)) <= 15),
    }
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield spans of consecutive digit groups, once for each kind that allows that digit count."""
    for match in DIGIT_GROUPS_PATTERN.finditer(text):
        groups = [
            group.span() for group in DIGITS_PATTERN.finditer(text, *match.span())
        ]
        for first_group, (start, _) in enumerate(groups):
            start -= text.endswith(("+", "("), 0, start)
            digit_count = 0
            for group_start, end in groups[
                first_group : first_group + MAX_DIGIT_GROUPS
            ]:
                digit_count += end - group_start
                yield from (
                    Span(kind, start, end)
                    for kind, valid_counts in DIGIT_COUNTS.items()
                    if digit_count in valid_counts
                )


def find_loose_spans(text: str, base_spans: list[Span]) -> Iterator[Span]:
    """Yield high-recall, possibly overlapping candidates, excluding those contained in any of ``base_spans``."""
    starts = [span.start for span in base_spans]
    max_ends = [0, *accumulate((span.end for span in base_spans), max)]
    pattern_spans = (
        Span(kind, *match.span(1))
        for kind, pattern in LOOSE_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    for candidates in (pattern_spans, _find_number_spans(text)):
        yield from (
            span
            for span in candidates
            if span.end > max_ends[bisect_right(starts, span.start)]
        )


def _keyword_distances(context_words: list[str], kind: str) -> list[int]:
    """Return the distances in words to the nearest keyword for ``kind`` and the nearest other keyword.

    ``context_words`` must be ordered nearest first.
    """
    keyword_hits = [
        (KEYWORD_TO_KIND[word] == kind, distance)
        for distance, word in enumerate(context_words)
        if word in KEYWORD_TO_KIND
    ]
    return [
        next(
            (
                distance
                for is_same_kind, distance in keyword_hits
                if is_same_kind == expected
            ),
            NO_CUE,
        )
        for expected in (True, False)
    ]


def _boundary_features(context: str) -> list[bool]:
    """Return whether the adjacent character is alphanumeric and whether digits continue past the span.

    ``context`` must read outward from the span boundary.
    """
    return [
        context[:1].isalnum(),
        any(char.isdigit() for char in context[:3].lstrip(" ()./-:")[:1]),
    ]


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from the span's kind, format and surrounding context."""
    span_text = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + CONTEXT_CHARS].lower()
    group_sizes = [len(group) for group in DIGITS_PATTERN.findall(span_text)] or [0]
    passes_checksum = (
        passes_mod_97(span_text)
        if span.kind == "iban"
        else span.kind == "card" and passes_luhn(_extract_digits(span_text))
    )
    features = [
        *(span.kind == kind for kind in KINDS),
        *(
            len(span_text),
            sum(group_sizes),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *(
            span_text.lower().count(separator)
            for separator in (" ", "-", ".", "/", ":", "(", "[", "@", "dot")
        ),
        *(
            passes_checksum,
            span_text.startswith("+"),
            span_text.startswith("0"),
            span_text.count("(") != span_text.count(")"),
        ),
        *_boundary_features(left_context[::-1]),
        *_boundary_features(right_context),
        *_keyword_distances(
            CONTEXT_WORD_PATTERN.findall(left_context)[::-1], span.kind
        ),
        *_keyword_distances(CONTEXT_WORD_PATTERN.findall(right_context), span.kind),
    ]
    return list(map(float, features))
