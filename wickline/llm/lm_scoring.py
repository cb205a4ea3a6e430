"""Score texts with a causal self-attention language model trained on the corpus itself.

The model predicts the next subword with a hierarchical softmax, which gives a normalized distribution over the full
vocabulary. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task trains a replica on
its partition, and Spark averages the replicas after each of a few increasingly large shards of the corpus. Every
token is used for training exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.attention import WIDTH, Network, Trainer
from wickline.llm.columns import (
    batch_udf,
    sanitized_text,
    iter_text_slices,
    with_struct_fields,
)
from wickline.llm.subword_tree import SubwordTree
from wickline.llm.words import Words, lengths_to_offsets, to_utf8_buffer
from wickline.models.arrays import sum_over_batches
from wickline.schemas import columns_to_ddl

_SPLIT_PATTERN = r" [^ ]+"
# Replicas are averaged at these cumulative fractions of the training documents, in 64ths.
_AVERAGING_POINTS = (0, 2, 12, 64)
_SLICE_BYTES = 6 * 2**20
# Each task caches the ids of the first words it sees, up to this many bytes of words. This covers the common words.
_REMEMBERED_BYTES = 4 * 2**20


class SubwordTokenizer:
    """Encode texts as subword ids. Each word is ASCII-lowercased and space-prefixed, and an end token is appended."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.end = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end < 2**16 else "<u4")
        self.opens_word = np.ones(self.end + 1, bool)
        self.opens_word[list(ranks.values())] = [
            token.startswith(b" ") for token in ranks
        ]
        self._encoding = None
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the subword ids of each word, tokenizing only the words missing from this task's cache."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "subwords",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens={},
            )
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        uncached_bytes, _ = to_utf8_buffer(
            pc.binary_join_element_wise("", dict_encoded.dictionary[n_cached:], " ")
        )
        ids = self._encoding.encode_to_numpy(
            uncached_bytes.tobytes().decode(), disallowed_special=()
        )
        offsets = np.append(np.flatnonzero(self.opens_word[ids]), len(ids)).astype(
            np.int32
        )
        ids_by_word = pa.concat_arrays(
            [self._spellings, pa.ListArray.from_arrays(offsets, ids.astype(self.dtype))]
        )
        if dict_encoded.dictionary.nbytes <= _REMEMBERED_BYTES:
            self._words, self._spellings = dict_encoded.dictionary, ids_by_word
        return ids_by_word.take(dict_encoded.indices[n_cached:])

    def pack(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of packed subword ids."""
        words = Words.of(pc.ascii_lower(texts))
        ids_by_word = self._spell(words.strings())
        token_offsets = ids_by_word.offsets.to_numpy()[lengths_to_offsets(words.counts)]
        ids_with_eos = np.insert(
            ids_by_word.values.to_numpy(), token_offsets[1:], self.end
        )
        byte_offsets = (
            token_offsets + np.arange(len(token_offsets))
        ) * self.dtype.itemsize
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(texts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
        )


def unpack_ids(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated subword ids of a batch of packed texts, and the token count per text."""
    data, offsets = to_utf8_buffer(packed)
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the dtype of its packed subword ids."""

    dtype: np.dtype
    network: Network

    def log10_chances(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text."""
        return self.network.log_chances(ids, lengths) / np.log(10)


def tokenize(docs: DataFrame, subwords: SubwordTokenizer) -> DataFrame:
    """Add a ``subwords`` column with each text's packed ids. Null and empty texts contain only the end token."""
    pack_udf = batch_udf(
        lambda texts: {"subwords": subwords.pack(texts)},
        "subwords binary",
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, pack_udf(sanitized_text()))


def _count_subwords(tokenized: DataFrame, dtype: np.dtype, size: int) -> np.ndarray:
    """Return the corpus frequency of each subword in a vocabulary of ``size`` subwords."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        slices = (
            batch["subwords"][rows] for rows in iter_text_slices(batch["subwords"])
        )
        return sum(
            np.bincount(unpack_ids(packed, dtype)[0], minlength=size)
            for packed in slices
        )

    return sum_over_batches(tokenized.select("subwords"), count_batch, size)


def _train_and_average(shard: DataFrame, dtype: np.dtype, start: Trainer) -> Trainer:
    """Train one replica per partition, then average the weights and Adagrad accumulators, weighted by token count.

    Each task emits deltas only for the parameter rows it updated.
    """
    delta_cols = [f"change_{i}" for i in range(2 * WIDTH)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start.network, start.squares)
        n_tokens = 0
        for batch in batches:
            for rows in iter_text_slices(batch["subwords"]):
                ids, lengths = unpack_ids(batch["subwords"][rows], dtype)
                trainer.learn(ids, lengths)
                n_tokens += len(ids)
        deltas = np.hstack(
            [
                trainer.network.table - start.network.table,
                trainer.squares - start.squares,
            ]
        )
        rows = np.flatnonzero(deltas.any(axis=1))
        yield pa.record_batch(
            [rows, np.full(len(rows), float(n_tokens)), *deltas[rows].T.copy()],
            ["row", "n", *delta_cols],
        )

    updates = shard.select("subwords").mapInArrow(
        train_partition, f"row long, n double, {columns_to_ddl(delta_cols, 'float')}"
    )
    weighted_sums = updates.groupBy("row").agg(
        F.sum("n"), *(F.expr(f"float(sum({name} * n))") for name in delta_cols)
    )
    rows, token_counts, *deltas = (
        column.to_numpy() for column in weighted_sums.toArrow().columns
    )
    # Every replica updates the parameters shared by all tokens, so the maximum count is the total across replicas.
    weight_deltas, accumulator_deltas = np.hsplit(
        np.column_stack(deltas) / token_counts.max(initial=1), 2
    )
    averaged = Trainer(start.network, start.squares)
    averaged.network.table[rows] += weight_deltas
    averaged.squares[rows] += accumulator_deltas
    return averaged


def fit_language_model(
    tokenized: DataFrame, subwords: SubwordTokenizer
) -> LanguageModel:
    """Train on all rows of a tokenized DataFrame. The input is scanned several times, so materialize it first.

    Rows are not deduplicated. An empty input gives a roughly uniform distribution over subwords. The weights
    depend slightly on the input partitioning but are unaffected by task retries.
    """
    dtype = subwords.dtype
    network = Network.initial(
        SubwordTree.of(
            _count_subwords(tokenized, dtype, subwords.end + 1), subwords.opens_word
        )
    )
    trainer = Trainer(network, np.ones_like(network.table))
    bucket = F.pmod(F.xxhash64("subwords"), _AVERAGING_POINTS[-1])
    for start, stop in pairwise(_AVERAGING_POINTS):
        trainer = _train_and_average(
            tokenized.filter(bucket.between(start, stop - 1)), dtype, trainer
        )
    return LanguageModel(dtype, trainer.network)


def score_texts(tokenized: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the text's log10 probability, including the end token), ``n_subwords`` and ``perplexity``."""

    def score_batch(packed: pa.Array) -> dict:
        ids, lengths = unpack_ids(packed, model.dtype)
        scores = model.log10_chances(ids, lengths)
        return {
            "score": scores,
            "n_subwords": lengths,
            "perplexity": 10 ** (-scores / lengths),
        }

    return with_struct_fields(
        tokenized,
        batch_udf(score_batch, "score double, n_subwords long, perplexity double")(
            "subwords"
        ),
    )
