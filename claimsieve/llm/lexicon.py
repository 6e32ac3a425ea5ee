"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo obfuscation."""

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Suffix that makes a lexicon entry a prefix match.
STEM_WILDCARD = "*"

# Maps Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPHS = {
    **dict(
        zip(
            "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјһԁԛԝӏ", "abekmhopctyxsijabekmhopctyxsijhdqwl"
        )
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβγεηικνορτυχω", "abezhikmnoptyxabyenikvoptuxw")),
}

# Maps leetspeak digits and symbols to the letters they represent.
_LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if category == "Cf":
            self[code_point] = ""
        elif category[0] in "LMN" or character in "@$!":
            self[code_point] = _HOMOGLYPHS.get(character, character.casefold())
        else:
            self[code_point] = " "
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Invisible characters are removed and accents are preserved. Standalone numbers are not decoded,
    and symbols at the end of a word are treated as punctuation.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_TRANSLATION_TABLE)
    return _LEET_PATTERN.sub(_decode_leetspeak, normalized).split()


class LexiconMatcher:
    """Matches weighted words, phrases and stems, ignoring matches inside `exceptions` phrases."""

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        entries = [*sorted(weights.items(), key=lambda entry: entry[1])]
        for entry, weight in entries + [(phrase, None) for phrase in exceptions]:
            normalized = " ".join(normalize_words(entry))
            pattern = (
                f" {normalized}" if entry.endswith(STEM_WILDCARD) else f" {normalized} "
            )
            # The digit 1 is decoded as "i" but can also mean "l", so index both variants.
            for variant in {pattern, pattern.replace("l", "i")} if normalized else ():
                self._automaton.add_word(variant, (len(variant), entry, weight))
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> list[tuple[float, str]]:
        """Return `(weight, entry)` of the highest-weight match starting at each normalized word."""
        if not len(self._automaton):
            return []
        matches = [
            (end - length, weight is not None, end, weight, entry)
            for end, (length, entry, weight) in self._automaton.iter(
                f" {' '.join(words)} "
            )
        ]
        best_hits, exception_end = {}, -1
        for start, is_weighted, end, weight, entry in sorted(
            matches, key=lambda match: match[:3]
        ):
            if not is_weighted:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                best_hits[start] = max(
                    best_hits.get(start, (weight, entry)), (weight, entry)
                )
        return list(best_hits.values())

    def density(self, words: list[str]) -> float:
        """Return the total weight of all hits divided by the square root of the word count.

        The square root tolerates more hits in a long text without letting length mask an insult.
        """
        return sum(weight for weight, _ in self.hits(words)) / math.sqrt(
            max(len(words), 1)
        )


def _decode_leetspeak(match: re.Match) -> str:
    text, (start, end) = match.string, match.span()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return re.sub(r"\D", " ", match[0])
    chars = match[0] if follows_letter else match[0].lstrip("@!")
    return (chars if precedes_letter else chars.rstrip("@$!")).translate(
        _LEET_SUBSTITUTIONS
    )
