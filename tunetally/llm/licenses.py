"""Detection of short license notices, with fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle every occurrence contains at least
one unchanged seed, so a single Aho-Corasick scan for all seeds finds every candidate. Bounded edit distance matching
then runs only on a small window around each seed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tunetally.llm.batches import make_row_udf
from tunetally.llm.expressions import or_empty

# Maps each notice phrase to its license label.
NOTICES = {
    "under the mit license": "mit",
    "spdx license identifier mit": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "spdx license identifier apache 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "gnu general public license": "gpl",
    "under the gpl license": "gpl",
    "gnu lesser general public license": "lgpl",
    "under the lgpl license": "lgpl",
    "gnu affero general public license": "agpl",
    "under the agpl license": "agpl",
    "mozilla public license": "mpl",
    "under the mpl license": "mpl",
    "spdx license identifier mpl": "mpl",
    "eclipse public license": "epl",
    "under the epl license": "epl",
    "under the bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Words consist of digits, letters and non-ASCII characters. The table lowercases A-Z and maps delimiters to spaces.
_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_NUMBER_PATTERN = regex.compile(r"[0-9]+")

_SCAN_SCHEMA = """n_words bigint, notices array<struct<label: string, phrase: string, edits: int, score: double,
    word: bigint, start: bigint, end: bigint>>"""


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = 10,
    max_edits: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, which lists every phrase match in ``text`` in order of position.

    Matching ignores ASCII case and differences in ASCII delimiters. A phrase allows one insertion, deletion or
    substitution per ``chars_per_edit`` characters, up to ``max_edits``. Its numbers must match exactly because they
    identify versions. All exact matches are reported; a fuzzy match is dropped if it overlaps a better one.

    Each notice has a ``label``, ``phrase``, ``edits``, ``score`` (1 minus edits per character), the index of its first
    ``word``, and ``start`` and exclusive ``end`` code point offsets. Null or empty text has no words and no notices.
    Text is never truncated. Each row, including duplicates, is processed independently, without a shuffle.
    """
    scan = make_row_udf(
        NoticeMatcher(notices, chars_per_edit, max_edits).scan, _SCAN_SCHEMA
    )(or_empty("text"))
    return docs.withColumns({"n_words": scan["n_words"], "notices": scan["notices"]})


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    edits: int
    phrase: str


class NoticeMatcher:
    """Finds candidate phrase matches with an exact seed scan, then verifies them with fuzzy regexes."""

    def __init__(self, notices: Mapping[str, str], chars_per_edit: int, max_edits: int):
        self._labels = {
            _normalize_words(phrase).strip(" "): label
            for phrase, label in notices.items()
        }
        if not self._labels or "" in self._labels or chars_per_edit < 2:
            raise ValueError(
                "A search needs phrases with words, and at least two characters for each edit"
            )
        self._patterns = {}
        seed_index = defaultdict(list)
        for phrase in self._labels:
            edit_limit = min(len(phrase) // chars_per_edit, max_edits)
            self._patterns[phrase] = [
                regex.compile(rf"(?<= )(?:{regex.escape(phrase)}){{e<={k}}}(?= )")
                for k in range(edit_limit + 1)
            ]
            for start, end in pairwise(
                len(phrase) * i // (edit_limit + 1) for i in range(edit_limit + 2)
            ):
                seed_index[phrase[start:end]].append((phrase, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count of a text and the notices found in it."""
        normalized = _normalize_words(text)
        candidates = {
            (phrase, end - offset)
            for end, hits in self._seeds.iter(normalized)
            for phrase, offset in hits
        }
        matches = _select_best_matches(
            {
                m
                for phrase, start in candidates
                for m in self._verify(normalized, phrase, start)
            }
        )
        return normalized.count(" ") - 1, (
            list(self._describe(text, normalized, matches)) if matches else []
        )

    def _verify(
        self, normalized: str, phrase: str, start: int
    ) -> Iterator[_NoticeMatch]:
        """Yield the match with the fewest edits, if any, that begins near ``start`` and aligns with word boundaries."""
        margin = len(self._patterns[phrase])
        window_start = max(start - margin, 0)
        window = normalized[window_start : start + len(phrase) + margin]
        for edits, pattern in enumerate(self._patterns[phrase]):
            match = pattern.search(window)
            if match and set(_NUMBER_PATTERN.findall(phrase)) <= set(
                _NUMBER_PATTERN.findall(match[0])
            ):
                yield _NoticeMatch(
                    window_start + match.start(),
                    window_start + match.end(),
                    edits,
                    phrase,
                )
                return

    def _describe(
        self, text: str, normalized: str, matches: list[_NoticeMatch]
    ) -> Iterator[tuple]:
        spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
        first_word, prev_start = -1, 0
        for start, end, edits, phrase in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            score = 1 - edits / len(phrase)
            yield self._labels[phrase], phrase, edits, score, first_word, spans[
                first_word
            ][0], spans[last_word][1]


def _normalize_words(text: str) -> str:
    """Lowercase ASCII letters and join the words with single spaces, adding a leading and a trailing space."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


def _select_best_matches(matches: Iterable[_NoticeMatch]) -> list[_NoticeMatch]:
    selected, covered_offsets = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        if match.edits == 0 or covered_offsets.isdisjoint(
            range(match.start, match.end)
        ):
            selected.append(match)
            covered_offsets.update(range(match.start, match.end))
    return sorted(selected)
