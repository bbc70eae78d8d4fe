"""Weighted lexicon matching with an Aho-Corasick automaton, on text normalized to undo obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

import ahocorasick

STEM_WILDCARD = "*"

# Cyrillic, Greek and other homoglyphs, each followed by the Latin letter it resembles.
_HOMOGLYPHS = dict(
    map(
        tuple,
        """
        аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj ԁd ԛq ԝw һh ӏl
        αa βb εe ζz ηn Ηh ιi κk μu Μm νv Νn οo ρp τt υu Υy χx ωw
        ıi łl øo đd ɑa ɡg ᴀa ʙb ᴄc ᴅd ᴇe ɢg ʜh ɪi ᴊj ᴋk ʟl ᴍm ɴn ᴏo ᴘp ʀr ꜱs ᴛt ᴜu ᴠv ᴡw ʏy ᴢz
        """.split(),
    )
)
# Leetspeak digits and symbols, and the letters they replace. The digit 1 is ambiguous: it can be either i or l.
_LEET_SYMBOLS = "@$!"
_LEET_TABLE = str.maketrans("0345789" + _LEET_SYMBOLS, "oeastbg" + "asi")
_ONE_LOOKALIKES = "il"
_LEET_CHAR_PATTERN = re.compile(rf"[0-9{_LEET_SYMBOLS}]")
# A symbol before or between words may be literal rather than leetspeak, as in "@name" or "Stop!now". Two alternative
# tokenizations cover this: one treats all symbols as spaces, the other only those likely to be punctuation.
_SYMBOL_BEFORE_WORD_PATTERN = re.compile(rf"[{_LEET_SYMBOLS}]\w")
_SEPARATOR_PATTERNS = (re.compile(f"[{_LEET_SYMBOLS}]"), re.compile(r"!|@(?<!\S@)"))
# Combining marks that remain after NFKC composition, as in strikethrough text.
_COMBINING_MARKS = range(0x300, 0x370)


class _LazyNormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        casefolded = character.casefold()
        if category == "Cf" or code_point in _COMBINING_MARKS:
            self[code_point] = ""
        elif category[0] in "LMN" or character in _LEET_SYMBOLS:
            self[code_point] = _HOMOGLYPHS.get(character) or _HOMOGLYPHS.get(
                casefolded, casefolded
            )
        else:
            self[code_point] = " "
        return self[code_point]


_NORMALIZATION_TABLE = _LazyNormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into normalized, lowercase words.

    Invisible characters are removed, and styled letters and homoglyphs are mapped to Latin letters. Accents are
    preserved because they distinguish words in most languages. Leetspeak is decoded only inside words that contain
    a letter, so numbers and trailing exclamation marks are not converted to letters.
    """
    return _words(_normalize_text(text))


def readings(text: str) -> list[list[str]]:
    """Return the ``normalize_words`` tokenization, then any alternatives that treat symbols as separators."""
    text = _normalize_text(text)
    variants = (
        (pattern.sub(" ", text) for pattern in _SEPARATOR_PATTERNS)
        if _SYMBOL_BEFORE_WORD_PATTERN.search(text)
        else ()
    )
    return list(map(_words, dict.fromkeys([text, *variants])))


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).translate(_NORMALIZATION_TABLE)


def _words(text: str) -> list[str]:
    if not _LEET_CHAR_PATTERN.search(text):
        return text.split()
    return [
        decoded
        for word in text.split()
        if (decoded := word if word.isalpha() else _decode_leetspeak(word))
    ]


def _decode_leetspeak(word: str) -> str:
    word = word.rstrip(_LEET_SYMBOLS).lstrip("!")
    return word.translate(_LEET_TABLE) if any(map(str.isalpha, word)) else word


class LexiconMatcher:
    """Finds all lexicon terms in a single pass over a text, regardless of lexicon size.

    A term is a word or phrase that matches on word boundaries; a trailing ``*`` matches any suffix. Matches inside
    an exception phrase are ignored. If several terms start at the same word, only the highest-weighted one counts.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        self._weights = weights
        self._terms = _build_automaton(sorted(weights, key=weights.get))
        self._exceptions = _build_automaton(exceptions)

    def occurrences(self, words: list[str]) -> list[tuple[int, str]]:
        """Return (start offset, term) for each match in the space-joined normalized words, including overlaps."""
        text = f" {' '.join(words)} "
        matches = _find_spans(self._terms, text)
        exception_stops: dict[int, int] = {}
        for start, stop, _ in _find_spans(self._exceptions, text) if matches else ():
            exception_stops.update(dict.fromkeys(range(start, stop), stop))
        return [
            (start, term)
            for start, stop, term in matches
            if stop > exception_stops.get(start, 0)
        ]

    def hits(self, words: list[str]) -> list[str]:
        """Return the highest-weighted matching term at each start offset."""
        sorted_matches = sorted(
            self.occurrences(words),
            key=lambda match: (self._weights[match[1]], match[1]),
        )
        return list(dict(sorted_matches).values())

    def hits_in_any(self, tokenizations: Iterable[list[str]]) -> list[str]:
        """Return the matched terms, each repeated by its maximum hit count across the tokenizations."""
        return list(
            reduce(
                or_, (Counter(self.hits(words)) for words in tokenizations)
            ).elements()
        )


def _build_automaton(terms: Iterable[str]) -> ahocorasick.Automaton:
    """Build an automaton with spaces as word boundaries. Patterns that differ only in i, l and 1 share an entry."""
    automaton = ahocorasick.Automaton()
    for term in terms:
        if words := normalize_words(term):
            pattern = (
                " " + " ".join(words) + ("" if term.endswith(STEM_WILDCARD) else " ")
            )
            key = _mask_one_lookalikes(pattern)
            automaton.add_word(key, [(pattern, term), *automaton.get(key, [])])
    automaton.make_automaton()
    return automaton


def _mask_one_lookalikes(text: str) -> str:
    """Replace i and l with 1, since normalization cannot tell which letter that digit represents."""
    for letter in _ONE_LOOKALIKES:
        text = text.replace(letter, "1")
    return text


def _find_spans(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, int, str]]:
    """Return (start, stop, term) for all matches, ordered by stop. For identical spans, the last term added wins."""
    spans = []
    for end_idx, entries in (
        automaton.iter(_mask_one_lookalikes(text)) if len(automaton) else ()
    ):
        for pattern, term in entries:
            start = end_idx + 1 - len(pattern)
            matched_text = text[start : end_idx + 1]
            if matched_text == pattern or all(
                actual in (expected, "1")
                for actual, expected in zip(matched_text, pattern)
            ):
                spans.append((start, end_idx + 1, term))
                break
    return spans
