"""Vectorized word tokenization and n-gram hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables that mark which bytes belong to a word. Only ASCII bytes act as delimiters.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, stored as byte ranges of ``data``. ``counts`` holds the word count per text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
    ) -> "Words":
        """Tokenize each text into maximal runs of the bytes marked in ``word_byte_table``."""
        data, offsets = to_utf8_buffer(texts)
        in_word = translate(data, word_byte_table).view(bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, offsets, starts, stops, np.diff(np.searchsorted(starts, offsets))
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.stops]).ravel()]
        )
        gaps_and_words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)).cast(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing its mixed 8-byte chunks. Hashes are stable across batches."""
        lengths = self.stops - self.starts
        n_chunks = (lengths + 7) // 8
        chunk_offsets = 8 * lengths_to_run_positions(n_chunks)
        remaining = np.repeat(lengths, n_chunks) - chunk_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        values = (
            uint64_view[np.repeat(self.starts, n_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(mix64(values) + remaining.view(np.uint64) * GOLDEN_RATIO),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's trailing n-gram hash (up to ``size`` words of the same text) and its position in the text."""
        hashes = self.hashes()
        positions = lengths_to_run_positions(self.counts)
        text_starts = np.flatnonzero(positions == 0)
        window_hashes = hashes
        for _ in range(size - 1):
            prefix_hashes = np.roll(window_hashes, 1) * GOLDEN_RATIO
            prefix_hashes[text_starts] = 0
            window_hashes = prefix_hashes + hashes
        return mix64(window_hashes), positions

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return sum_runs(values, self.counts)

    def span_offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word spans ``first`` to ``last`` into start and end code point offsets within their texts."""
        text_starts = self.text_bounds[
            np.searchsorted(self.text_bounds, self.starts[first], side="right") - 1
        ]
        offsets = np.stack([text_starts, self.starts[first], self.stops[last]])
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, starts, ends = offsets - np.searchsorted(
            continuation_bytes, offsets
        )
        return starts - text_starts, ends - text_starts


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of values as int64 or float64. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of equal hashes from the same text that are adjacent in sort order."""
    keys = hashes.astype(np.uint64) + mix64(text_ids.astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def duplicate_hash_mask(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in the same text."""
    mask = np.zeros(len(hashes), bool)
    mask[np.concatenate(_find_duplicate_pairs(hashes, text_ids))] = True
    return mask


def distinct_hash_mask(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask that selects one occurrence of each distinct hash per text."""
    mask = np.ones(len(hashes), bool)
    mask[_find_duplicate_pairs(hashes, text_ids)[1]] = False
    return mask


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the inclusive ranges ``starts`` to ``ends``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends + 1, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float = 0
) -> np.ndarray:
    """Look up the value of each query key, returning ``default`` for missing keys. ``keys`` must be unique."""
    indices = pc.index_in(query_keys, pa.array(keys)).fill_null(len(keys)).to_numpy()
    return np.concatenate(
        [values, np.full((1, *values.shape[1:]), default, values.dtype)]
    )[indices]
