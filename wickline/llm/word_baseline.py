"""Word-unigram scoring, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it stays a distributed table. The most frequent words are broadcast, and only
occurrences of the remaining words go through a shuffle join; none of those is frequent enough to skew a partition.
Words are read from the packed subword IDs, which are smaller than the raw text and already tokenized.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    map_slices,
    temp_column_name,
    iter_text_slices,
)
from wickline.llm.groups import stored
from wickline.llm.lm_scoring import SubwordTokenizer
from wickline.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    lookup_values,
    sum_runs,
    to_utf8_buffer,
)

# Words are counted in large slices, but hashed in chunks that fit in the CPU cache.
_SLICE_BYTES = 12 * 2**20
_CACHE_BYTES = 2**16


def _hash_words(
    packed: pa.Array, dtype: np.dtype, opens_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word in the packed texts, including end-of-text tokens, and the count per text."""
    hashes, counts = [], []
    for rows in iter_text_slices(packed, _CACHE_BYTES):
        data, text_offsets = to_utf8_buffer(packed[rows])
        word_offsets = np.append(
            np.flatnonzero(opens_word.take(data.view(dtype))) * dtype.itemsize,
            len(data),
        )
        counts.append(np.diff(np.searchsorted(word_offsets, text_offsets)))
        hashes.append(
            Words(
                data, text_offsets, word_offsets[:-1], word_offsets[1:], counts[-1]
            ).hashes()
        )
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def _build_vocabulary(
    tokenized: DataFrame, tokenizer: SubwordTokenizer, train_filter: Column
) -> DataFrame:
    """Count the occurrences of each ``word`` in all texts (``uses``) and in the training texts (``count``)."""
    hash_args = tokenizer.dtype, tokenizer.opens_word

    def count_words(packed: pa.Array, is_train: pa.Array) -> dict:
        hashes, lengths = _hash_words(packed, *hash_args)
        encoded = pa.array(hashes).dictionary_encode()
        bins = 2 * encoded.indices.to_numpy() + np.repeat(
            is_train.to_numpy(zero_copy_only=False), lengths
        )
        holdout_counts, train_counts = (
            np.bincount(bins, minlength=2 * len(encoded.dictionary))
            .reshape(-1, 2)
            .T.copy()
        )
        return {
            "word": encoded.dictionary,
            "uses": holdout_counts + train_counts,
            "count": train_counts,
        }

    partial_counts = map_slices(
        tokenized.select("subwords", train_filter),
        count_words,
        "word long, uses long, count long",
        _SLICE_BYTES,
    )
    return stored(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("uses", "count"))
        ),
        "vocabulary",
    )


def _select_most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent words, in whole frequency buckets so no task has to rank them all."""
    bucket = F.floor(8 * F.log2("uses"))
    sizes = sorted(vocabulary.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= max_words
    ]
    return vocabulary.filter(bucket.isin(top_buckets)).toArrow()


def _score_common_words(
    vocabulary: DataFrame, tokenizer: SubwordTokenizer, max_words: int
) -> Column:
    """Return a struct column with each text's partial sums over common words and the hashes of its ``rare`` words."""
    common_words = _select_most_frequent_words(vocabulary, max_words)
    hash_args = (tokenizer.dtype, tokenizer.opens_word)
    keys = common_words["word"].to_numpy()
    values = np.log10(2.0 * common_words["count"].to_numpy() + 1)

    def score_batch(packed: pa.Array) -> dict:
        hashes, lengths = _hash_words(packed, *hash_args)
        log_counts = lookup_values(keys, values, hashes, default=-1)
        rare_indices = np.flatnonzero(log_counts < 0)
        log_counts[rare_indices] = 0
        return {
            "words": lengths,
            "known": sum_runs(log_counts > 0, lengths),
            "logs": sum_runs(log_counts, lengths),
            "rare": to_list_array(
                hashes[rare_indices],
                np.diff(np.searchsorted(rare_indices, lengths_to_offsets(lengths))),
            ),
        }

    return batch_udf(
        score_batch,
        "words long, known long, logs double, rare array<long>",
        _SLICE_BYTES,
    )("subwords")


def compute_unigram_scores(
    tokenized: DataFrame,
    tokenizer: SubwordTokenizer,
    train_filter: Column,
    max_broadcast_words: int = 2**17,
) -> DataFrame:
    """Replace the ``subwords`` column with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are ASCII-lowercased words plus one end-of-text token, which is the only token of a null or empty text.
    They are identified by 64-bit hashes and counted over the rows matching ``train_filter``, including duplicates.
    ``base_score`` is the sum of their log10 probabilities, with add-0.5 smoothing and one extra token for all
    out-of-vocabulary words. ``max_broadcast_words`` limits the broadcast size and does not affect the results.
    """
    vocabulary = _build_vocabulary(
        tokenized, tokenizer, F.nvl(train_filter, F.lit(False))
    )
    train_vocab = vocabulary.filter("count > 0")
    train_tokens, vocab_size = train_vocab.selectExpr(
        "nvl(sum(count), 0)", "count(*)"
    ).first()

    row_id_col = temp_column_name()
    common_col = temp_column_name()
    rare_col = temp_column_name()
    scored = tokenized.withColumn(
        common_col, _score_common_words(vocabulary, tokenizer, max_broadcast_words)
    ).drop("subwords")
    scored = stored(
        scored.withColumn(row_id_col, F.monotonically_increasing_id()), "rows"
    )
    rare_scores = scored.select(
        row_id_col, F.explode(f"{common_col}.rare").alias("word")
    ).join(train_vocab.hint("shuffle_hash"), "word")
    rare_scores = rare_scores.groupBy(row_id_col).agg(
        F.expr("struct(count(*) AS known, sum(log10(2 * count + 1)) AS logs)").alias(
            rare_col
        )
    )

    def sum_partials(field: str) -> Column:
        return F.col(common_col)[field] + F.nvl(F.col(rare_col)[field], F.lit(0))

    n_tokens = F.col(common_col)["words"]
    results = {
        "n_tokens": n_tokens,
        "n_known": sum_partials("known"),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": sum_partials("logs")
        - n_tokens * np.log10(2 * train_tokens + vocab_size + 1),
    }
    return (
        scored.join(rare_scores, row_id_col, "left")
        .withColumns(results)
        .drop(row_id_col, common_col, rare_col)
    )
