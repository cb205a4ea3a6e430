"""Pre-tokenize texts into words for a byte-level tokenizer, matching tiktoken exactly.

The ``regex`` package may support a newer Unicode version than tiktoken. Letters and digits that only ``regex``
recognizes are unassigned characters in tiktoken, so they are treated as unassigned here too.
"""

import sys
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_UNICODE_NONCHARACTER = chr(0xFFFF)


def _find_tiktoken_unknown_characters() -> str:
    """Return the characters that ``regex`` classifies as letters or digits but tiktoken does not."""
    alphanumerics = regex.findall(
        _LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(alphanumerics)
            - set(encoding.decode(encoding.encode_ordinary("".join(alphanumerics))))
        )
    )


@dataclass(frozen=True)
class WordSplitter:
    """A pre-tokenizer defined by a split pattern and the characters to treat as unassigned."""

    pattern: str
    unassigned: str

    @classmethod
    def of(cls, pattern: str) -> "WordSplitter":
        """Create a splitter that matches the installed tiktoken version."""
        return cls(
            pattern, _find_tiktoken_unknown_characters() or _UNICODE_NONCHARACTER
        )

    def split(self, texts: pa.Array) -> list[pa.Array]:
        """Split each text into a binary array of words."""
        pattern = regex.compile(self.pattern)
        placeholders = dict.fromkeys(map(ord, self.unassigned), _UNICODE_NONCHARACTER)

        def split_text(text: str, has_unassigned: bool) -> list[str]:
            if has_unassigned:
                return [
                    text[slice(*match.span())]
                    for match in pattern.finditer(text.translate(placeholders))
                ]
            return pattern.findall(text, concurrent=False)

        unassigned_mask = pc.match_substring_regex(
            texts, f"[{self.unassigned}]"
        ).to_pylist()
        return [
            pa.array(split_text(text.as_py(), has_unassigned), pa.binary())
            for text, has_unassigned in zip(texts, unassigned_mask)
        ]
