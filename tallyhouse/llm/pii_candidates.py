"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 for a valid IBAN."""
    normalized = re.sub("[^0-9A-Z]", "", value)
    return (
        int(
            "0"
            + "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
        )
        % 97
    )


def _fits_byte(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int("0" + significant) <= 255


# Formats that are always redacted, as (kind, prefilter regex, pattern, validator).
# To avoid quadratic backtracking, the email pattern also consumes local parts with no domain, and the IP
# pattern only matches from the start of a digit run. They find the same spans as the naive patterns in linear time.
_BASE_PATTERNS = (
    (
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda value: "@" in value,
    ),
    (
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        lambda value: all(map(_fits_byte, value.split("."))),
    ),
    (
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 16 <= len(d := _extract_digits(value)) <= 19 and passes_luhn(d),
    ),
    (
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
)

_DOMAIN_LABEL_REGEX = r"[\w-]{1,63}"
_AT_REGEX = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?i:at) )"
_DOT_REGEX = r"(?:\.| ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"

# High-recall candidate patterns, as (kind, prefilter regex, pattern). The first capture group is
# the span. A group inside a lookahead consumes no input, so its candidates can overlap.
_CANDIDATE_PATTERNS = (
    (
        "email",
        r"[@\[({]| (?i:dot) ",
        rf"(?<![\w.%+-])([\w.%+-]{{1,64}}{_AT_REGEX}{_DOMAIN_LABEL_REGEX}(?:{_DOT_REGEX}{_DOMAIN_LABEL_REGEX}){{1,8}})",
    ),
    (
        "ip",
        "[0-9]",
        r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))",
    ),
    ("ip", ":", r"(?<![\w:])([0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])"),
    ("card", "[0-9]", r"(?<!\w)(?=([0-9](?:[ .-]?[0-9]){12,18})(?!\w))"),
    ("card", "[0-9]", r"(?<!\w)(?=([0-9]{4}(?:[ .-]?[0-9]{4}){3})(?!\w))"),
    ("phone", "[0-9]", r"(?<![\w+])(?=([+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?!\w))"),
    (
        "iban",
        "[0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    ),
    ("national_id", "[0-9]", r"\b([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})\b"),
    ("secret", "[=:]", r"""[=:] ?["']?([^\s"']{5,256}[^\s"'.,;])(?![^\s"'.,;])"""),
    ("secret", "", r"(?<![A-Za-z0-9_+/-])([A-Za-z0-9_+/-]{20,}+)"),
)

# Keywords that indicate the type of a nearby value: one group per entry in KINDS, then groups for non-PII values.
_CONTEXT_KEYWORDS = tuple(
    frozenset(words.split())
    for words in (
        "email mail mailto contact write reach",
        "ip address host server client login",
        "card visa mastercard amex credit debit paid",
        "phone tel telephone telefon mobile cell call fax",
        "iban account bank konto transfer",
        "ssn social security taxpayer",
        "password passwd pwd secret token key apikey bearer credential",
        "version release build section chapter",
        "order invoice ticket serial isbn sku tracking item ref",
        "commit sha checksum hash uuid digest",
        "date time timestamp total price eur usd",
    )
)
# Access key prefixes of widely used services.
_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk-", "sk_", "xox", "eyJ")
_CONTEXT_CHARS = 40
_DATE_REGEX = re.compile(
    r"(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
)


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each base pattern's leftmost, non-overlapping matches that pass validation."""
    for kind, prefilter, pattern, is_valid in _BASE_PATTERNS:
        if re.search(prefilter, text):
            yield from (
                Span(kind, *match.span())
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            )


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that match a candidate pattern. Most are not PII, and they may overlap."""
    matched_prefilters = {
        prefilter
        for prefilter in {prefilter for _, prefilter, _ in _CANDIDATE_PATTERNS}
        if re.search(prefilter, text)
    }
    patterns = (
        (kind, pattern)
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS
        if prefilter in matched_prefilters
    )
    return sorted(
        {
            Span(kind, *match.span(1))
            for kind, pattern in patterns
            for match in re.finditer(pattern, text)
        }
    )


def _is_ip_address(value: str) -> bool:
    try:
        return int(ipaddress.ip_address(value.replace("[.]", "."))) > 1
    except ValueError:
        return False


def _format_features(kind: str, value: str) -> list[float]:
    digits = _extract_digits(value)
    length = len(value)
    group_sizes = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    return [
        *(kind == name for name in KINDS),
        *(
            length,
            len(digits),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *(
            sum(map(predicate, value)) / length
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        *(value.count(char) for char in " .-/:@["),
        value.count("(") - value.count(")"),
        len(set(value) & set(" .-/")),
        *(value.startswith(prefix) for prefix in ("+", "(", _KEY_PREFIXES)),
        int(digits[:1] or -1),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        bool(_DATE_REGEX.match(value)),
        kind == "card" and passes_luhn(digits),
        kind == "iban" and iban_remainder(value) == 1,
        kind == "ip" and _is_ip_address(value),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    prev_words = re.findall("[a-z]+", before.lower())[:-4:-1]
    next_words = re.findall("[a-z]+", after.lower())[:2]
    distances = [
        next((i for i, word in enumerate(prev_words) if word in keywords), 3)
        for keywords in _CONTEXT_KEYWORDS
    ]
    return [
        *distances,
        distances[KINDS.index(kind)],
        min(distances[len(KINDS) :]),
        *(not keywords.isdisjoint(next_words) for keywords in _CONTEXT_KEYWORDS),
        *(
            bool(re.search(rf"{pattern}\Z", before))
            for pattern in ("[0-9][.:/-]", r"[0-9]\)? ", "[(+]", "[=:] ?[\"']?", "/")
        ),
        *(
            bool(re.match(pattern, after))
            for pattern in (r"[.:/-][0-9]", " [0-9]", "[\"']", r"\w")
        ),
    ]


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the span's format and its surrounding words and punctuation."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return _format_features(span.kind, text[span.start : span.end]) + _context_features(
        span.kind, before, after
    )
