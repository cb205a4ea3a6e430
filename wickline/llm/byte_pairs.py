"""Byte-level BPE encoding and decoding, implemented as SQL queries that each task runs in an embedded DuckDB.

Texts are pre-tokenized into words with a regex, and each distinct word in a batch is exploded to one row per byte.
A recursive CTE joins these rows with the merge table and merges each word's leftmost lowest-rank pair until none
remains. Decoding is an ordered aggregation of the token bytes. No shuffle is required.
"""

import heapq
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    sanitized_text,
    iter_text_slices,
    with_struct_fields,
)
from wickline.llm.word_splitter import SPLIT_PATTERN, WordSplitter
from wickline.llm.words import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_run_ids,
    lengths_to_run_positions,
    to_utf8_buffer,
)

# The recursive CTE rewrites the whole word per merge, which is quadratic. Longer words use an equivalent heap merge.
MAX_RECURSIVE_WORD_LENGTH = 1_024

_NO_TOKEN = -1
_BATCH_BYTES = 12 * 2**20
_QUERY_ROWS = 2**17
_DUCKDB_CONFIG = {"threads": 1, "temp_directory": ""}

# Each row holds a token, its byte range and the next token. A merge writes the merged token to the pair's right row,
# drops the left row, and updates next_token on the preceding row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, next_token, false AS settled FROM byte_rows
    UNION ALL
    SELECT
        word,
        CASE WHEN start = seam THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = seam THEN merged ELSE token END,
        CASE WHEN stop = pair_start THEN merged ELSE next_token END,
        merged IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INT AS merged, (best >> 16 & 65535)::INT AS pair_start, (best & 65535)::INT AS seam
        FROM (
            SELECT word, min(rank * 4294967296 + (start * 65536 + stop)) AS best
            FROM state JOIN merges ON token * 4294967296 + next_token = pair
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

JOIN_TOKENS_SQL = """
SELECT document, unhex(array_to_string(list(spelling ORDER BY place), '')) AS bytes
FROM token_rows JOIN tokens USING (token)
GROUP BY document
"""


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables: the tokens, and every token pair that merges into another token."""

    tokens: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray
    splitter: WordSplitter

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build the lookup tables from a mapping of token bytes to rank."""
        merges = {
            (ranks[token[:split_at]] << 32) + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(list(ranks), pa.binary()),
                }
            ),
            pa.table(
                {
                    "pair": pa.array(list(merges), pa.int64()),
                    "rank": pa.array(merges.values(), pa.int32()),
                }
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            WordSplitter.of(pattern),
        )


def _merge_pairs_with_heap(tokens: list[int], merges: dict[int, int]) -> list[int]:
    """Encode one very long word by merging its leftmost lowest-rank pair until none remains."""
    tokens = [_NO_TOKEN, *tokens, _NO_TOKEN]
    prev_index = list(range(-1, len(tokens)))
    next_index = list(range(1, len(tokens) + 1))

    def get_pair_rank(index: int) -> int | None:
        return merges.get((tokens[index] << 32) + tokens[next_index[index]])

    heap = sorted(
        (rank, index)
        for index in range(len(tokens) - 1)
        if (rank := get_pair_rank(index)) is not None
    )
    while heap:
        merged_token, left = heapq.heappop(heap)
        if get_pair_rank(left) == merged_token:
            right = next_index[left]
            tokens[left], tokens[right] = merged_token, _NO_TOKEN
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for index in (prev_index[left], left):
                if (rank := get_pair_rank(index)) is not None:
                    heapq.heappush(heap, (rank, index))
    return [token for token in tokens if token != _NO_TOKEN]


class _Codec:
    """Context manager that encodes and decodes with a vocabulary loaded into an in-memory database."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.database = duckdb.connect(config=_DUCKDB_CONFIG)
        self.database.execute(
            "SET disabled_optimizers = 'join_order, build_side_probe_side'"
        )
        self.database.from_arrow(vocabulary.merges).create("merges")
        self.database.from_arrow(vocabulary.tokens).project(
            "token, hex(bytes) AS spelling"
        ).create("tokens")

    def __enter__(self) -> "_Codec":
        return self

    def __exit__(self, *_: object) -> None:
        self.database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = self.vocabulary.splitter.split(texts)
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        word_offsets = lengths_to_offsets(
            [len(text_words) for text_words in words_per_text]
        )
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        token_table = self.vocabulary.tokens
        whole_word_ids = (
            token_table["token"]
            .take(pc.index_in(words, token_table["bytes"]))
            .combine_chunks()
        )
        is_token = whole_word_ids.is_valid().to_numpy(zero_copy_only=False)
        lengths = pc.binary_length(words).to_numpy()
        # Batch words of similar length into the same query, since they need a similar number of iterations.
        unmatched_indices = np.flatnonzero(~is_token)[
            np.argsort(lengths[~is_token], kind="stable")
        ]
        short_indices, long_indices = np.split(
            unmatched_indices,
            [
                np.searchsorted(
                    lengths[unmatched_indices], MAX_RECURSIVE_WORD_LENGTH, side="right"
                )
            ],
        )
        short_words = words.take(short_indices)
        chunks = [
            to_list_array(whole_word_ids.drop_null(), np.ones(is_token.sum(), int))
        ]
        chunks += [
            self._contract(short_words[row_slice])
            for row_slice in iter_text_slices(short_words, _QUERY_ROWS)
        ]
        if len(long_indices):
            merges = dict(zip(*self.vocabulary.merges.to_pydict().values()))
            initial_tokens = (
                self.vocabulary.byte_tokens[list(word)].tolist()
                for word in words.take(long_indices).to_pylist()
            )
            chunks.append(
                pa.array(
                    [
                        _merge_pairs_with_heap(tokens, merges)
                        for tokens in initial_tokens
                    ],
                    pa.list_(pa.int32()),
                )
            )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([np.flatnonzero(is_token), unmatched_indices]))
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(words)
        lengths = np.diff(offsets)
        tokens = self.vocabulary.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = _NO_TOKEN
        columns = {
            "word": lengths_to_run_ids(lengths),
            "start": lengths_to_run_positions(lengths),
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(MERGE_PAIRS_SQL, "byte_rows", columns)
        return to_list_array(
            merged["token"].combine_chunks(),
            np.bincount(merged["word"], minlength=len(words)),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if not pc.all(
            pc.is_in(pc.unique(ids.flatten()), self.vocabulary.tokens["token"]),
            min_count=0,
        ).as_py():
            raise ValueError("some token ids are not in the vocabulary")
        return pa.concat_arrays(
            [
                self._join(ids[row_slice])
                for row_slice in iter_text_slices(ids, 2 * _QUERY_ROWS)
            ]
        )

    def _join(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().to_numpy()
        columns = {
            "document": lengths_to_run_ids(lengths),
            "place": lengths_to_run_positions(lengths),
            "token": ids.flatten(),
        }
        joined = self._query(JOIN_TOKENS_SQL, "token_rows", columns)
        ordered_bytes = joined["bytes"].take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), joined["document"])
        )
        return ordered_bytes.combine_chunks().fill_null(b"")

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self.database.register(
            view_name,
            pa.table(
                {key: np.asarray(values, np.int32) for key, values in columns.items()}
            ),
        )
        return self.database.sql(sql).to_arrow_table()


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of each text without special tokens. Null or empty text yields an empty array.

    A word that is already in the vocabulary maps directly to its token, and rank ties merge the leftmost pair first.
    With ``round_trip``, the same task also decodes the ids and adds the bytes as ``decoded``.
    """

    def encode_batch(texts: pa.Array) -> dict:
        with _Codec(vocabulary) as codec:
            ids = codec.encode(texts)
            return {"ids": ids, "decoded": codec.decode(ids) if round_trip else None}

    schema_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_struct_fields(
        docs_df, batch_udf(encode_batch, schema_ddl, _BATCH_BYTES)(sanitized_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens in ``ids``, which may not be valid UTF-8.

    Null arrays and null ids produce no bytes. An out-of-vocabulary id raises an error.
    """

    def decode_batch(ids: pa.Array) -> dict:
        with _Codec(vocabulary) as codec:
            return {"decoded": codec.decode(ids)}

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return with_struct_fields(
        df, batch_udf(decode_batch, "decoded binary", _BATCH_BYTES)(ids)
    )
