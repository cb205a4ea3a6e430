"""Normalize obfuscated text while tracking character offsets into the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

# Cyrillic, Greek and punctuation homoglyphs, followed by their ASCII replacements in the same order.
_HOMOGLYPH_CHARS = "аеіјкмнорстухѕԁһАВЕІЈКМНОРСТУХЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−·•。"
_HOMOGLYPH_REPLACEMENTS = (
    "aeijkmhopctyxsdhABEIJKMHOPCTYXSaeikvoptuxABEZHIKMNOPTYX-----..."
)

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|punkt|punto"


@dataclass(frozen=True)
class OffsetMap:
    """The length-changing edits of a rewrite, as (new start, new end, old start, old end) tuples."""

    edits: list[tuple[int, int, int, int]]

    def origin(self, offset: int) -> tuple[int, int]:
        """Map the character at ``offset`` in the rewritten text to its span in the original."""
        _, new_end, old_start, old_end = self.edits[
            bisect_right(self.edits, offset, key=lambda edit: edit[0]) - 1
        ]
        if offset < new_end:
            return old_start, old_end
        return old_end + offset - new_end, old_end + offset - new_end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern``. ``sign`` is an RE2 prefilter that matches every text ``pattern`` matches."""

    pattern: str
    rewrite: Callable[[str], str]
    sign: str

    def apply(self, text: str) -> tuple[str, OffsetMap]:
        """Return the rewritten text and an offset map back to the input."""
        edits = [(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + edits[-1][1] - edits[-1][3]
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return re.sub(self.pattern, replace, text), OffsetMap(edits)


class NormalizedText:
    """The result of applying a chain of transducers to a text."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text, self._alignments = source, []
        for transducer in transducers:
            self.text, offset_map = transducer.apply(self.text)
            self._alignments.append(offset_map)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalized text back to the source text."""
        for offset_map in reversed(self._alignments):
            start = offset_map.origin(start)[0]
            end = offset_map.origin(end - 1)[1]
        return start, end


def _char_run_pattern(characters: Iterable[str]) -> str:
    return f"[{''.join(characters)}]+"


def _build_homoglyph_transducers() -> list[Transducer]:
    """Build transducers that drop invisible characters and map homoglyphs, wide or styled forms and digits to ASCII."""
    replacements = dict(zip(_HOMOGLYPH_CHARS, _HOMOGLYPH_REPLACEMENTS, strict=True))
    invisible = []
    for character in map(chr, range(128, 0x20000)):
        category = unicodedata.category(character)
        normalized = unicodedata.normalize("NFKC", character)
        if category == "Cf":
            invisible.append(character)
        elif category == "Nd":
            replacements[character] = str(unicodedata.digit(character))
        elif len(normalized) == 1 and normalized.isascii():
            replacements[character] = normalized
    table = str.maketrans(replacements)
    return [
        Transducer(
            _char_run_pattern(invisible), lambda _: "", _char_run_pattern(invisible)
        ),
        Transducer(
            _char_run_pattern(replacements),
            lambda text: text.translate(table),
            _char_run_pattern(replacements),
        ),
    ]


def _build_spelled_digit_transducers() -> list[Transducer]:
    """Build transducers that convert spelled-out digits to numerals.

    Isolated digit names are converted only in English, because in the other languages they are also common words.
    """
    digits = {
        name: str(digit)
        for names in _DIGIT_NAMES
        for digit, name in enumerate(names.split())
    }
    name_pattern = f"(?:{'|'.join(digits)})"
    english_pattern = _DIGIT_NAMES[0].replace(" ", "|")
    pattern = rf"(?i:\b(?:{name_pattern}\b(?:[ ,-]{{1,2}}{name_pattern}\b)+|(?:{english_pattern})\b))"
    return [
        Transducer(
            pattern,
            lambda text: "".join(
                digits.get(word, "") for word in re.split("[ ,-]+", text.lower())
            ),
            pattern,
        ),
        Transducer(r"(?i:\bplus) ?(?=[0-9])", lambda _: "+", r"(?i:\bplus) ?[0-9]"),
    ]


def _build_spelled_symbol_transducers() -> list[Transducer]:
    """Build transducers that restore ``@`` and ``.``. A bare "at" matches only before a domain with an obfuscated dot."""

    def build_bracketed_pattern(names: str) -> str:
        return rf" {{0,2}}[\[({{<] ?(?i:{names}) ?[\])}}>] {{0,2}}"

    at = rf"{build_bracketed_pattern(_AT_NAMES + '|@')}| @ "
    dot = rf"{build_bracketed_pattern(_DOT_NAMES + r'|point|\.')}| (?i:{_DOT_NAMES}) "
    bare_at = rf" (?i:{_AT_NAMES}) (?=[A-Za-z0-9.-]{{1,253}}(?:{dot}))"
    return [
        Transducer(f"{at}|{bare_at}", lambda _: "@", f"{at}|{dot}"),
        Transducer(dot, lambda _: ".", dot),
    ]


def build_deobfuscation_transducers() -> list[Transducer]:
    """Build the full chain. Homoglyphs are normalized first so that digit and symbol names containing them still match."""
    return [
        *_build_homoglyph_transducers(),
        *_build_spelled_digit_transducers(),
        *_build_spelled_symbol_transducers(),
    ]
