"""High-recall generation of candidate PII spans, and feature extraction for the span classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from tallyloom.llm.pii_rules import Span, extract_digits, iban_remainder, luhn_remainder

# Keyword prefixes that indicate each candidate kind when they precede a value.
CONTEXT_KEYWORDS = {
    "account": "card visa mastercard amex iban account konto karte carte compte tarjeta cuenta",
    "telephone": "tel tél phone call mobile cell fax handy portable móvil",
    "identity": "ssn social passport taxpayer ausweis dni insee",
    "network": "ip host mac device client",
    "mailbox": "mail email contact write kontakt courriel correo",
    "secret": "token key secret password passwd passwort pwd bearer auth apikey contraseña clave",
}
# Keyword prefixes that indicate a non-personal number or code.
NON_PII_KEYWORDS = "order invoice ref isbn sku item serial tracking version build commit sha md5 checksum total price date"
CANDIDATE_KINDS = tuple(CONTEXT_KEYWORDS)

_CONTEXT_CHARS = 32
_MAX_DIGIT_GROUPS = 6
_DIGIT_COUNTS = {
    "account": range(12, 20),
    "telephone": range(7, 16),
    "identity": range(9, 10),
}
_PREFILTER_PATTERN = re.compile(r"[0-9@=:(\[{]|[dD](?:ot|OT) ")
_NUMBER_RUN = re.compile(r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_AT = r"(?: ?[(\[{](?:at|@)[)\]}] ?| at | @ ?|@ ?)"
_DOT = r"(?: ?[(\[{](?:dot|\.)[)\]}] ?| dot | \. |\.)"
_PATTERNS = (
    (
        "account",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    (
        "network",
        re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}[:-]){2,7}[0-9A-Fa-f]{1,4})\b"),
    ),
    ("network", re.compile(r"\b([0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3})\b")),
    (
        "mailbox",
        re.compile(
            rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}})",
            re.I,
        ),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{16,}+={0,2})"),
    ),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"']{5,}[^\s"'.,;])""")),
)
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords.split())})")
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_PATTERN = re.compile(rf"(?<![^\W_])(?:{'|'.join(NON_PII_KEYWORDS.split())})")
_ALPHANUMERIC_RUN = re.compile(r"[A-Za-z0-9]+")
_NUMBER_BEFORE = re.compile(r"[0-9][ ()./-]{1,2}$")
_NUMBER_AFTER = re.compile(r"[ ()./-]{1,2}[0-9]")


def prefilter_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that a rule or candidate pattern could match. Matches never span lines."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", start) + 1 or len(text)
        yield start, text[start:end]


def generate_candidate_spans(line: str) -> list[Span]:
    """Return the distinct candidate spans in a line, sorted. Spans may overlap."""
    candidates = {
        Span(*match.span(1), kind)
        for kind, pattern in _PATTERNS
        for match in pattern.finditer(line)
    }
    for run in _NUMBER_RUN.finditer(line):
        groups = list(_DIGIT_GROUP.finditer(line, *run.span()))
        for i, first_group in enumerate(groups):
            digit_count = 0
            for last_group in groups[i : i + _MAX_DIGIT_GROUPS]:
                digit_count += len(last_group[1])
                kinds = (
                    kind
                    for kind, valid_counts in _DIGIT_COUNTS.items()
                    if digit_count in valid_counts
                )
                candidates.update(
                    Span(first_group.start(), last_group.end(), kind) for kind in kinds
                )
    return sorted(candidates)


def features(line: str, span: Span) -> list[float]:
    """Return the span's feature vector: one-hot encoded kind, format features and context features."""
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = (span.kind == kind for kind in CANDIDATE_KINDS)
    return list(
        map(
            float,
            (
                *kind_one_hot,
                *_extract_format_features(line[span.start : span.end]),
                *_extract_context_features(before.lower(), after, span.kind),
            ),
        )
    )


def _extract_format_features(value: str) -> tuple:
    tokens = _ALPHANUMERIC_RUN.findall(value) or [""]
    digits = extract_digits(value)
    alphanumeric = "".join(tokens)
    if alphanumeric == digits:
        has_valid_checksum = 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    else:
        has_valid_checksum = (
            15 <= len(alphanumeric) <= 34
            and alphanumeric[:2].isupper()
            and iban_remainder(alphanumeric) == 1
        )
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return (
        len(value),
        len(digits),
        len(alphanumeric) - len(digits),
        value != value.lower() and value != value.upper(),
        entropy,
        has_valid_checksum,
        len(tokens),
        len(tokens[0]),
        len(tokens[-1]),
        min(map(len, tokens)),
        max(map(len, tokens)),
        value[0] in "+(",
        value[0] == "0",
        *map(value.count, " .-:"),
        sum(map(value.lower().count, ("@", "[", "(", "{", " dot "))),
    )


def _extract_context_features(before: str, after: str, kind: str) -> tuple:
    def score_proximity(pattern: re.Pattern) -> int:
        return max(
            (
                _CONTEXT_CHARS + 1 - len(before) + match.end()
                for match in pattern.finditer(before)
            ),
            default=0,
        )

    pii_proximity = score_proximity(_KEYWORD_PATTERNS[kind])
    non_pii_proximity = score_proximity(_NON_PII_PATTERN)
    number_before = _NUMBER_BEFORE.search(before)
    number_after = _NUMBER_AFTER.match(after)
    return (
        pii_proximity,
        non_pii_proximity,
        pii_proximity > non_pii_proximity,
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(number_before or number_after),
        bool(number_before and before[-1] != " " or number_after and after[0] != " "),
    )
