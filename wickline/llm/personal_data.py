"""PII detection for e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run twice: on the original text, and on a normalized form in which homoglyphs, spelled-out digits,
"at" and "dot" are decoded. Spans in the normalized text are mapped back to their offsets in the original.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import batch_udf, sanitized_text, with_struct_fields
from wickline.llm.spans import redact_spans
from wickline.llm.transducers import (
    NormalizedText,
    Transducer,
    build_deobfuscation_transducers,
)

PII_KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class PiiDetector:
    """Finds leftmost non-overlapping matches of a pattern. Matches that fail ``valid`` are dropped without a retry.

    ``lead`` matches a run of characters in which no match can start unless one starts at its beginning. Skipping
    these runs keeps the search time linear on very long words.
    """

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool
    lead: str = "(?!)"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each valid match."""
        for match in re.finditer(f"({self.pattern})|{self.lead}", text):
            if match.lastindex and self.valid(match[0]):
                yield match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


_NUMBER_PATTERN = r"[0-9](?:[ -]?[0-9])+"
_DETECTORS = (
    PiiDetector(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        lead=r"[A-Za-z0-9._%+-]+",
    ),
    PiiDetector(
        "ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", _is_ip_address, lead="[0-9]+"
    ),
    PiiDetector("card", _NUMBER_PATTERN, _is_card_number),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)
# A deliberately obfuscated number of this length is assumed to be a phone number, even without a country code.
_OBFUSCATED_ONLY_DETECTORS = (
    PiiDetector(
        "phone",
        _NUMBER_PATTERN,
        lambda number: _is_phone_number(number) and not _is_card_number(number),
    ),
)

# Treat a bare "at" as ordinary prose after a pronoun or a word that commonly precedes it, or before a determiner.
_PROSE_WORDS_BEFORE_AT = "me you us him her it them is are was were look looks looked work works worked available online here"
_PROSE_WORDS_AFTER_AT = "a an the this that these those my your our his her its their some any every another"
_PROSE_AT_PATTERN = rf"(?i)\A(?:{_PROSE_WORDS_BEFORE_AT.replace(' ', '|')}) at | at (?:{_PROSE_WORDS_AFTER_AT.replace(' ', '|')}) dot "


def _is_obfuscated(detector: PiiDetector, source: str, normalized: str) -> bool:
    """Return whether a span differs from its normalized form by more than ordinary typography or phrasing."""
    if detector in _OBFUSCATED_ONLY_DETECTORS:
        return len(re.findall("[0-9]", source)) < len(_extract_digits(normalized))
    return source != normalized and not re.search(_PROSE_AT_PATTERN, source)


def _find_pii_spans(
    text: str, transducers: Sequence[Transducer]
) -> list[tuple[str, int, int, bool]]:
    spans = [
        (detector.kind, *span, False)
        for detector in _DETECTORS
        for span in detector.find(text)
    ]
    normalized = NormalizedText(text, transducers)
    if normalized.text != text:
        covered = {kind: np.zeros(len(text), bool) for kind in PII_KINDS}
        for kind, start, end, _ in spans:
            covered[kind][start:end] = True
        for detector in _DETECTORS + _OBFUSCATED_ONLY_DETECTORS:
            for span in detector.find(normalized.text):
                start, end = normalized.source_span(*span)
                is_new = not covered[detector.kind][start:end].all()
                if is_new and _is_obfuscated(
                    detector, text[start:end], normalized.text[slice(*span)]
                ):
                    covered[detector.kind][start:end] = True
                    spans.append((detector.kind, start, end, True))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and obfuscation flag (``disguised``) of each PII span.

    Spans are ordered by start, then by kind as in ``PII_KINDS``, and may overlap. Deobfuscation only adds spans,
    and skips any already covered by an unobfuscated span of the same kind. Null and empty texts have no spans.
    """
    transducers = build_deobfuscation_transducers()
    # Every identifier contains a digit or an at sign, literal or obfuscated, so other texts can be skipped.
    prefilter_pattern = "|".join(
        ["[0-9@]", *(transducer.sign for transducer in transducers)]
    )

    def scan_batch(texts: pa.Array) -> dict:
        candidate_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        return {
            "personal_data": [
                _find_pii_spans(text.as_py(), transducers) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ]
        }

    schema = "personal_data array<struct<kind string, start int, end int, disguised boolean>>"
    return with_struct_fields(docs, batch_udf(scan_batch, schema)(sanitized_text()))


def redact_personal_data(scanned: DataFrame) -> DataFrame:
    """Replace each ``personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``."""
    return scanned.withColumn("text", redact_spans(F.col("personal_data")))
