"""Match a weighted lexicon with Aho-Corasick after normalizing common obfuscations."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Map Cyrillic and Greek homoglyphs to their Latin equivalents and strip invisible characters.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁһӏԛԝ" + "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ",
    "abekmhopctyxijsabekmhopctyxijsdhlqw" + "abezhikmnoptyxaeikvoptux",
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}\ufeff",
)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_OBFUSCATION_CANDIDATE_PATTERN = re.compile("[^\x00-\xac\xae-\xff]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
STEM_WILDCARD = "*"
_EXCEPTION_MARKER = None


def extract_normalized_words(text: str | None) -> list[str]:
    """Split `text` into lowercase words, converting homoglyphs and leetspeak to Latin letters.

    Accents are preserved because they distinguish real words.
    """
    text = text or ""
    if not text.isascii() and _OBFUSCATION_CANDIDATE_PATTERN.search(text):
        text = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS)
    return _WORD_PATTERN.findall(
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower())
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode only runs adjacent to a letter, preserving numbers. Symbols at word boundaries are usually punctuation."""
    symbols, (start, end) = run[0], run.span()
    follows_letter = run.string[start - 1 : start].isalpha()
    precedes_letter = run.string[end : end + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return symbols
    if not follows_letter or not precedes_letter:
        symbols = re.sub(r"[@!]|\${3,}", " ", symbols)
    return symbols.translate(_LEETSPEAK_TABLE)


class Lexicon:
    """Matcher for weighted words and phrases that ignores matches inside exception phrases.

    Terms match whole words. A term ending in ``*`` is a stem and matches any suffix.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        entries = [
            *sorted(weights.items(), key=lambda entry: entry[1]),
            *((term, _EXCEPTION_MARKER) for term in exceptions),
        ]
        self._automaton = ahocorasick.Automaton()
        for term, weight in entries:
            if normalized_term := " ".join(extract_normalized_words(term)):
                pattern = (
                    f" {normalized_term}"
                    if term.endswith(STEM_WILDCARD)
                    else f" {normalized_term} "
                )
                # The digit 1 is normalized to "i" but can also mean "l", so index both spellings.
                for spelling in (pattern, pattern.replace("l", "i")):
                    self._automaton.add_word(spelling, (len(spelling), weight))
        self._automaton.make_automaton()

    def match(self, text: str | None) -> tuple[int, list[tuple[str, float]]]:
        """Return the word count and the highest-weighted (term, weight) match starting at each word, in text order."""
        words = extract_normalized_words(text)
        normalized_text = f" {' '.join(words)} "
        matches, excluded_offsets = [], set()
        for end, (length, weight) in (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        ):
            start = end + 1 - length
            if weight is _EXCEPTION_MARKER:
                excluded_offsets.update(range(start, end))
            else:
                matches.append((start, weight, end))
        best_match_by_start = {
            start: (normalized_text[start : end + 1].strip(), weight)
            for start, weight, end in sorted(matches)
            if not excluded_offsets.issuperset((start, end - 1))
        }
        return len(words), list(best_match_by_start.values())
