"""Detection and masking of personally identifiable information (PII), including obfuscated forms.

A chain of transducers normalizes the text, each recording the edits that changed its length. The detectors run on both
the original and the normalized text, and the recorded edits map normalized spans back to their original offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from tunetally.llm.batches import make_row_udf
from tunetally.llm.expressions import or_empty

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, value: string, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match with its code point offsets (end exclusive) and its deobfuscated value."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column with the email addresses, IPv4 addresses, card numbers and phone numbers in ``text``.

    Each match is a :class:`Span`, sorted by start and then by kind in ``PII_KINDS`` order. Spans may overlap, for
    example when only part of an address is obfuscated. Null or empty texts have no matches. Texts of any length are
    scanned in full in linear time. Each row, including duplicates, is processed independently without a shuffle.
    """
    return docs.withColumn(
        "pii", make_row_udf(find_spans, _SPANS_SCHEMA)(or_empty("text"))
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each :func:`find_pii` match in ``text`` with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    return docs.withColumn(
        "text", make_row_udf(lambda text: text and _mask(text), "string")("text")
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = {
        match: Span(*match, text[match[1] : match[2]], False)
        for match in _detect(text, _DETECTORS)
    }
    normalized, edit_history = text, []
    for transducer in _TRANSDUCERS:
        normalized, edits = transducer.apply(normalized)
        edit_history.append(edits)
    if normalized != text:
        for detector in (*_DETECTORS, _NATIONAL_PHONE_DETECTOR):
            for kind, norm_start, norm_end in _detect(normalized, [detector]):
                start, end = _map_span_to_source(edit_history, norm_start, norm_end)
                if detector is not _NATIONAL_PHONE_DETECTOR or any(
                    map(str.isalpha, text[start:end])
                ):
                    spans.setdefault(
                        (kind, start, end),
                        Span(kind, start, end, normalized[norm_start:norm_end], True),
                    )
    return sorted(
        spans.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _mask(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _make_prefilter(
    signs: Sequence[str] = (), words: Sequence[str] = ()
) -> Callable[[str], bool]:
    """Build a cheap check for any substring in ``signs`` or whole word in ``words``, to skip regexes that need one."""
    letters_only = bytes(
        byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
    ).lower()
    padded_words = [f" {word} ".encode() for word in words]

    def may_match(text: str) -> bool:
        letters = f" {text} ".encode().translate(letters_only) if words else b""
        return any(substring in text for substring in signs) or any(
            word in letters for word in padded_words
        )

    return may_match


class _Detector(NamedTuple):
    kind: str
    may_match: Callable[[str], bool]
    pattern: "re.Pattern | regex.Pattern"
    accepts: Callable[[str], bool]


def _detect(
    text: str, detectors: Sequence[_Detector]
) -> Iterator[tuple[str, int, int]]:
    for kind, may_match, pattern, accepts in detectors:
        if may_match(text):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if accepts(match[0])
            )


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


_DIGIT_PREFILTER = _make_prefilter("0123456789")
# The lookbehinds prevent the match from being retried at every position in a long run of letters or digits.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_DETECTORS = (
    _Detector("email", _make_prefilter("@"), _EMAIL_PATTERN, bool),
    _Detector(
        "ip",
        _DIGIT_PREFILTER,
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    _Detector("card", _DIGIT_PREFILTER, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    _Detector(
        "phone",
        _make_prefilter("+"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(10, 15),
    ),
)
# Ten digits without a country code are ambiguous, so they only count as a phone number when spelled out.
_NATIONAL_PHONE_DETECTOR = _Detector(
    "phone",
    _DIGIT_PREFILTER,
    re.compile(r"\+?[0-9](?:[ ()-]{0,2}[0-9])++"),
    _make_digit_count_validator(10, 11),
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class _Transducer(NamedTuple):
    pattern: re.Pattern
    rewrite: Callable[[str], str]
    may_match: Callable[[str], bool]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the rewritten text and an ordered list of the edits that changed its length."""
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text) if self.may_match(text) else text, edits


def _map_span_to_source(
    edit_history: Sequence[list[_Edit]], start: int, end: int
) -> tuple[int, int]:
    for edits in reversed(edit_history):
        start = _map_position_to_source(edits, start)[0]
        end = _map_position_to_source(edits, end - 1)[1]
    return start, end


def _map_position_to_source(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map the character at ``position`` in a transducer's output to the input span that produced it."""
    if num_preceding := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _build_homoglyph_table() -> dict[int, str]:
    """Build a table mapping Unicode digits, homoglyphs, and fullwidth, circled and mathematical forms to ASCII."""
    # Cyrillic letters, Greek letters and punctuation, each paired with the ASCII characters they resemble.
    confusables = (
        ("асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ", "acdehijopqswxyABCEHIJKMOPSTXY"),
        ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
        ("‐‑‒–−。", "-----."),
    )
    table = {
        ord(source): target
        for sources, targets in confusables
        for source, target in zip(sources, targets, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        normalized = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table


def _has_non_ascii(text: str) -> bool:
    return not text.isascii()


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?i:{word}) ?[\])}}>] {{0,2}}"


def _words_to_digits(run: str) -> str:
    return "".join(
        str(_DIGIT_WORDS.index(word)) if word != "oh" else "0"
        for word in re.findall("[a-z]+", run.lower())
    )


_HOMOGLYPHS = _build_homoglyph_table()
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_WORD_PATTERN = "|".join(_DIGIT_WORDS)
_DOT_PATTERN = _bracketed_pattern(r"dot|\.") + r"| (?i:dot) (?=[A-Za-z0-9])"
# "At" is a common word, so without brackets it only matches before a domain with an obfuscated dot.
_AT_PATTERN = (
    _bracketed_pattern("at|@") + rf"| @ | (?i:at) (?=[A-Za-z0-9.-]++(?:{_DOT_PATTERN}))"
)
_SPELLED_NUMBER_PATTERN = rf"\b(?ai:{_DIGIT_WORD_PATTERN})\b(?:[ ,-]{{1,2}}(?ai:{_DIGIT_WORD_PATTERN}|oh)\b)*+"
_INVISIBLE_PATTERN = r"[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}]"
_NON_LATIN_PATTERN = r"[^\x00-\x7F\xC0-\xFF]"
_TRANSDUCERS = (
    _Transducer(re.compile(_INVISIBLE_PATTERN), lambda invisible: "", _has_non_ascii),
    _Transducer(
        re.compile(f"{_NON_LATIN_PATTERN}{_NON_LATIN_PATTERN}*"),
        lambda run: run.translate(_HOMOGLYPHS),
        _has_non_ascii,
    ),
    _Transducer(
        re.compile(_SPELLED_NUMBER_PATTERN),
        _words_to_digits,
        _make_prefilter(words=_DIGIT_WORDS),
    ),
    _Transducer(
        re.compile(r"\b(?ai:plus) ?(?=[0-9])"),
        lambda word: "+",
        _make_prefilter(words=["plus"]),
    ),
    _Transducer(
        re.compile(_AT_PATTERN),
        lambda word: "@",
        _make_prefilter(signs=[*"[({<", " @ "], words=["dot"]),
    ),
    _Transducer(
        re.compile(_DOT_PATTERN),
        lambda word: ".",
        _make_prefilter(signs="[({<", words=["dot"]),
    ),
)
