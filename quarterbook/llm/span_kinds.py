"""PII entity types, each with the matchers that generate candidate spans and the labeling functions that vote on them.

Candidate generation deliberately favours recall. Each labeler uses one noisy signal (the span's pattern, a gazetteer
or the preceding words), and ``personal_data`` learns its reliability. Every pattern runs in linear time.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from quarterbook.llm import gazetteers
from quarterbook.llm.label_model import ABSTAIN, NO, YES, LabelerPrior

CONTEXT_CHARS = 40

# Initial estimates for the label model. A genuine number passes its checksum, and 10% of other numbers pass by chance.
HEURISTIC_PRIOR = ((0.45, 0.5, 0.05), (0.05, 0.5, 0.45))
CHECKSUM_PRIOR = ((0.9, 0.001, 0.099), (0.001, 0.001, 0.998))


class Candidate(NamedTuple):
    """A candidate span's text and its lowercased surrounding context."""

    value: str
    before: str
    after: str


Labeler = Callable[[Candidate], int]


class PatternMatcher(NamedTuple):
    """Finds the leftmost non-overlapping matches of ``pattern``, or of its group, and keeps the ``valid`` ones.

    Any text with a match also matches ``hint``, a much cheaper pattern used to prefilter whole batches.
    """

    hint: str
    pattern: re.Pattern
    valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and exclusive end of each match, in code points."""
        group = self.pattern.groups
        return (
            match.span(group)
            for match in self.pattern.finditer(text)
            if self.valid(match[group])
        )


class SpanKind(NamedTuple):
    """The candidate matchers and named labelers for one PII type."""

    finders: tuple[PatternMatcher, ...]
    labelers: dict[str, Labeler]

    def beliefs(self) -> list[LabelerPrior]:
        """Return the prior vote distribution of each labeler."""
        return [
            CHECKSUM_PRIOR if name == "checksum" else HEURISTIC_PRIOR
            for name in self.labelers
        ]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a string."""
    return re.sub("[^0-9]", "", value)


def is_card_number(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def is_ip_address(value: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_phone_number(value: str) -> bool:
    """Return whether the value has 10 to 15 digits."""
    return 10 <= len(extract_digits(value)) <= 15


def is_iban(value: str) -> bool:
    """Return whether the value passes the IBAN mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _has_two_distinct_words(value: str) -> bool:
    return len(set(value.split())) == 2


def _vote(positive: object, negative: object = False) -> int:
    return NO if negative else YES if positive else ABSTAIN


def _predicate_labeler(
    predicate: Callable[[str], object], default: int = NO
) -> Labeler:
    return lambda span: YES if predicate(span.value) else default


def _pattern_labeler(pattern: str, default: int = NO) -> Labeler:
    return _predicate_labeler(regex.compile(pattern).fullmatch, default)


def _gazetteer_labeler(
    index: int, allowlist: frozenset[str], denylist: frozenset[str] | None = None
) -> Labeler:
    """Build a labeler that looks up one word of the span. Without a ``denylist``, unknown words get a NO vote."""

    def vote(span: Candidate) -> int:
        word = (re.findall(r"\w+", span.value.lower()) or [""])[index]
        return _vote(
            word in allowlist,
            word not in allowlist if denylist is None else word in denylist,
        )

    return vote


def _context_labeler(positive_cues: str, negative_cues: str) -> Labeler:
    """Build a labeler that searches the three words before the span for a cue."""
    template = r"\b(?:{})\b(?:\W+\w+){{0,2}}\W*$"
    find_positive = re.compile(template.format(positive_cues)).search
    find_negative = re.compile(template.format(negative_cues)).search
    return lambda span: _vote(find_positive(span.before), find_negative(span.before))


def _build_matcher(
    hint: str, pattern: str, validator: Callable[[str], bool] = bool
) -> PatternMatcher:
    return PatternMatcher(hint, re.compile(pattern), validator)


# These matches count as PII regardless of the labelers' votes. An address or number can only start at the boundary of
# a run of its characters or at the end of the previous match; anchoring there avoids rescanning from every offset.
HIGH_CONFIDENCE_MATCHERS = {
    "email": PatternMatcher(
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    "ip": _build_matcher(
        r"[0-9]\.[0-9]", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_ip_address
    ),
    "card": _build_matcher("[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    "phone": _build_matcher(r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
}

_REFERENCE_NUMBER_CUES = "order|invoice|isbn|issn|doi|serial|tracking|reference|ref|sku|item|version|build|timestamp|total"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?"
_SECRET_NAMES = "password|passwd|passwort|pwd|passphrase|secret|token|key"
_SECRET_CUES = r"\w*(?:pass\w+|pwd|secret|token|(?:api|access)\W?_?key)"
_BIRTH_CUES = r"\b(?:born|birth\w*|dob|geboren|née?|nacid[oa])\b"
_US_PHONE_PATTERN = r"\(?[0-9]{3}[ ).-]+[0-9]{3}[ .-][0-9]{4}"
_EUROPEAN_PHONE_PATTERN = r"\(?0[0-9]{1,4}\)?(?:[ .-][0-9]{2,8})+"
_TOKEN_PREFIX_PATTERN = "|".join(gazetteers.TOKEN_PREFIXES)
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,20}"

SPAN_KINDS = {
    "email": SpanKind(
        (
            HIGH_CONFIDENCE_MATCHERS["email"],
            _build_matcher(
                r"[\[(]at[\])]",
                rf"\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:(?:{_DOT}|\.)[\w-]{{1,63}}){{1,4}}",
            ),
        ),
        {
            "pattern": _pattern_labeler(r"\w.*\W[A-Za-z]{2,12}"),
            "gazetteer": _gazetteer_labeler(
                -1, gazetteers.TOP_LEVEL_DOMAINS, gazetteers.FILE_SUFFIXES
            ),
            "context": _context_labeler(
                "e-?mail|mail|mailto|contact|write|reach", "src|import|install|ssh"
            ),
        },
    ),
    "ip": SpanKind(
        (
            HIGH_CONFIDENCE_MATCHERS["ip"],
            _build_matcher(
                "(?i):[0-9a-f]{0,4}:",
                r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,6}:[0-9a-f]{1,4}\b",
            ),
        ),
        {
            "pattern": _pattern_labeler("[0-9.]+|.*::.*|[^:]+(?::[^:]+){7}"),
            "host range": _pattern_labeler(
                r"(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\..*|[23]\w{3}:.*"
            ),
            "context": _context_labeler(
                "ip|ipv[46]|address|host|client|server|login",
                "version|release|section|time",
            ),
        },
    ),
    "card": SpanKind(
        (
            _build_matcher(
                HIGH_CONFIDENCE_MATCHERS["card"].hint,
                r"(?<![\w.])(?<![0-9][ -])[0-9](?:[ .-]?[0-9]){12,18}(?![ .-]?[0-9]|\w)",
            ),
        ),
        {
            "pattern": _pattern_labeler(
                r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
                ABSTAIN,
            ),
            "checksum": _predicate_labeler(is_card_number),
            "gazetteer": _predicate_labeler(
                lambda value: value.startswith(gazetteers.CARD_PREFIXES)
            ),
            "context": _context_labeler(
                "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
                _REFERENCE_NUMBER_CUES,
            ),
        },
    ),
    "phone": SpanKind(
        (
            _build_matcher(
                "[0-9][ ().-]{0,2}[0-9]",
                r"(?<![\w.+-])(?<![0-9] )[+(]?[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?![ .-]?[0-9]|\w)",
                lambda value: value.count(".") != 3,
            ),
        ),
        {
            "pattern": _pattern_labeler(
                rf"\+.*|{_US_PHONE_PATTERN}|{_EUROPEAN_PHONE_PATTERN}"
            ),
            "gazetteer": _predicate_labeler(
                lambda value: value.startswith(gazetteers.DIALLING_CODES), ABSTAIN
            ),
            "context": _context_labeler(
                r"phone|t[eé]l\w*|call|mobile|cell|fax|dial|whatsapp",
                _REFERENCE_NUMBER_CUES,
            ),
        },
    ),
    "national_id": SpanKind(
        (
            _build_matcher(
                "[0-9]-[0-9]{2}-[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
            ),
        ),
        {
            "pattern": _pattern_labeler("(?!000|666|9)...-(?!00)..-(?!0000)...."),
            "context": _context_labeler(
                "ssn|security|taxpayer", _REFERENCE_NUMBER_CUES
            ),
        },
    ),
    "iban": SpanKind(
        (
            _build_matcher(
                "[A-Z]{2}[0-9]{2}",
                r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
            ),
        ),
        {
            "checksum": _predicate_labeler(is_iban),
            "gazetteer": _predicate_labeler(
                lambda value: gazetteers.IBAN_LENGTHS.get(value[:2].lower())
                == len(value.replace(" ", "")),
                ABSTAIN,
            ),
            "context": _context_labeler(
                "iban|account|konto|compte|cuenta|transfer", _REFERENCE_NUMBER_CUES
            ),
        },
    ),
    "birth_date": SpanKind(
        (
            _build_matcher(
                "[0-9][./-][0-9]{1,2}[./-][0-9]",
                r"\b(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
            ),
        ),
        {
            "pattern": lambda span: _vote(
                False, not re.search("19[0-9]{2}|20[0-2][0-9]", span.value)
            ),
            "context": lambda span: YES if re.search(_BIRTH_CUES, span.before) else NO,
        },
    ),
    "secret": SpanKind(
        (
            _build_matcher(
                "[=:]",
                rf"""(?i)(?:{_SECRET_NAMES})["']? ?[=:] ?["']?([^\s"',;]{{5,}}[^\s"',;.])""",
            ),
            _build_matcher(
                rf"(?i)(?:{_TOKEN_PREFIX_PATTERN})[\w-]{{12}}",
                rf"(?i)\b(?:{_TOKEN_PREFIX_PATTERN})[\w-]{{16,}}",
            ),
        ),
        {
            "pattern": _pattern_labeler(r"(?=.*[0-9])(?=.*\p{L}).{8,}"),
            "plain word": lambda span: _vote(
                False, re.fullmatch(r"[A-Za-z][a-z_.]*|[$<{*].*", span.value)
            ),
            "gazetteer": lambda span: _vote(
                span.value.lower().startswith(gazetteers.TOKEN_PREFIXES),
                span.value.lower() in gazetteers.PLACEHOLDERS,
            ),
            "context": _context_labeler(_SECRET_CUES, "public|primary|sort|cache"),
        },
    ),
    "person": SpanKind(
        (
            PatternMatcher(
                r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
                regex.compile(rf"\b(?=({_NAME_PATTERN} {_NAME_PATTERN})\b)"),
                _has_two_distinct_words,
            ),
        ),
        {
            "given name": _gazetteer_labeler(0, gazetteers.GIVEN_NAMES),
            "family name": _gazetteer_labeler(
                -1, gazetteers.FAMILY_NAMES, gazetteers.STREET_TYPES
            ),
            "context": _context_labeler(
                "mr|mrs|ms|dr|herr|frau|mme|señora?|name|dear|signed|patient",
                "saint|san|mount",
            ),
        },
    ),
    "address": SpanKind(
        (
            PatternMatcher(
                r"[0-9] \p{Lu}",
                regex.compile(rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}\b"),
            ),
        ),
        {
            "gazetteer": _gazetteer_labeler(-1, gazetteers.STREET_TYPES),
            "context": _context_labeler(
                "address|lives?|resides?|ship|deliver", "chapter|page|figure|table"
            ),
        },
    ),
}
