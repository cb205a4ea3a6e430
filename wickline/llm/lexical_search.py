"""Rank all documents for each query item with an integer variant of BM25, using dense matrix multiplication.

1. A single pass over the texts computes document lengths and the frequencies of terms that occur in any item.
2. Document frequencies are aggregated from these postings and used to build a row of term weights per item.
3. Items are grouped into tiles, each with its own compact vocabulary. Each task builds dense tiles of document
   impacts over that vocabulary and multiplies the two with BLAS. All sums stay below 2^53, so doubles are exact.
4. Each task keeps the top-k documents per item, breaking ties by id, and only those are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.columns import batch_udf, sanitized_text, with_struct_fields
from wickline.llm.groups import stored
from wickline.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    to_list_array,
    lengths_to_run_ids,
    lengths_to_run_positions,
)

TILE_ITEMS = 64
TILE_DOCUMENTS = 256
TILE_TERMS = 2**12

# Impacts are below 2^20. Splitting weights into digits of this many bits keeps the sum over a tile below 2^53.
_DIGIT_BITS = 53 - 20 - 12


@dataclass(frozen=True)
class RankingConfig:
    """The number of results per item, and the BM25 parameters ``k1`` (in tenths) and ``b`` (in percent)."""

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "an item needs at least one place, k1 may not be negative, and b is 0 to 100 percent"
            )

    def impacts(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency component for the given document length norms, in millionths."""
        return 10**9 * frequencies // (1_000 * frequencies + self.k1_tenths * norms)


class ItemTile(NamedTuple):
    """Sparse weights for up to ``TILE_ITEMS`` items starting at index ``first``, limited to the ``terms`` they use."""

    first: int
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def scores(
        self,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_docs: int,
    ) -> np.ndarray:
        """Return each item's exact score for ``n_docs`` documents, given as (document, term, impact) entries."""
        columns = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        scores = np.zeros((self.rows.max() + 1, n_docs), np.int64)
        for start in range(0, len(self.terms), TILE_TERMS):
            size = min(TILE_TERMS, len(self.terms) - start)
            item_mask, doc_mask = (
                (cols >= start) & (cols < start + size)
                for cols in (self.columns, columns)
            )
            impact_tile = np.zeros((n_docs, size))
            impact_tile[doc_indices[doc_mask], columns[doc_mask] - start] = impacts[
                doc_mask
            ]
            for shift in range(
                0, int(self.weights[item_mask].max()).bit_length(), _DIGIT_BITS
            ):
                digits = np.zeros((len(scores), size))
                digits[self.rows[item_mask], self.columns[item_mask] - start] = (
                    self.weights[item_mask] >> shift
                ) % 2**_DIGIT_BITS
                scores += (digits @ impact_tile.T).astype(np.int64) << shift
        return scores


class _TopKDocuments:
    """The running top-k documents for each item in a tile, by descending score. A score of 0 marks an empty slot."""

    def __init__(self, n_items: int, k: int) -> None:
        self.scores, self.doc_ids = np.zeros((2, n_items, k), np.int64)

    def admit(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge in a tile of scores. Scores equal to the current k-th best are included so ties are broken by id."""
        rows, columns = np.nonzero(scores >= np.maximum(self.scores[:, -1:], 1))
        n_items, k = self.scores.shape
        item_indices = np.append(np.repeat(np.arange(n_items), k), rows)
        scores = np.append(self.scores, scores[rows, columns])
        doc_ids = np.append(self.doc_ids, doc_ids[columns])
        top_indices = np.lexsort((doc_ids, -scores, item_indices))[
            lengths_to_run_positions(np.bincount(item_indices)) < k
        ]
        self.scores, self.doc_ids = scores[top_indices].reshape(n_items, k), doc_ids[
            top_indices
        ].reshape(n_items, k)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)


def _term_frequencies(
    words: Words, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, term id and frequency for the vocabulary terms in each text."""
    terms = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (lengths_to_run_ids(words.counts) << 32 | terms)[terms >= 0], return_counts=True
    )
    return packed_keys >> 32, packed_keys.astype(np.int32), counts


def _build_postings(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the length ``n_terms``, vocabulary ``terms`` and their ``counts`` for each document that has terms."""

    def count_terms(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        doc_indices, terms, counts = _term_frequencies(words, vocabulary.value)
        lengths = np.bincount(doc_indices, minlength=len(texts))
        return {
            "n_terms": words.counts,
            "terms": to_list_array(terms, lengths),
            "counts": to_list_array(counts, lengths),
        }

    count_udf = batch_udf(
        count_terms,
        "n_terms long, terms array<int>, counts array<int>",
        budget=4 * 2**20,
    )
    return stored(
        with_struct_fields(docs, count_udf("text")).filter("n_terms > 0").drop("text"),
        "postings",
    )


def _compute_idf_weights(
    postings: DataFrame, vocab_size: int, n_docs: int
) -> np.ndarray:
    """Return the inverse document frequency of each vocabulary term, in thousandths."""
    terms, doc_freqs = (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
        .columns
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[terms.to_numpy()] = [
        1_000 * math.log((2 * n_docs + 2) / (2 * df + 1))
        for df in doc_freqs.to_pylist()
    ]
    return weights


def build_item_tiles(
    items: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> list[ItemTile]:
    """Group (item, term, weight) entries into tiles, dropping zero-weight terms. Entries must be sorted by item."""
    items, terms, weights = (values[weights > 0] for values in (items, terms, weights))
    tile_ids, starts = np.unique(items // TILE_ITEMS, return_index=True)
    tiles = []
    for first_item, indices in zip(
        tile_ids * TILE_ITEMS, np.split(np.arange(len(items)), starts[1:])
    ):
        tile_terms, columns = np.unique(terms[indices], return_inverse=True)
        tiles.append(
            ItemTile(
                int(first_item),
                tile_terms,
                items[indices] - first_item,
                columns,
                weights[indices],
            )
        )
    return tiles


def _partition_top_k(
    index: Broadcast, ranking: RankingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score every item tile against every document tile in a partition, and yield the top-k documents per item."""
    item_ids = index.value[0]
    tiles = [*map(ItemTile._make, index.value[1])]
    top_k_by_tile = [_TopKDocuments(tile.rows.max() + 1, ranking.top) for tile in tiles]
    for batch in batches:
        for start in range(0, len(batch), TILE_DOCUMENTS):
            doc_ids, norms, terms, counts = batch.slice(start, TILE_DOCUMENTS).columns
            doc_indices = lengths_to_run_ids(pc.list_value_length(terms).to_numpy())
            impacts = ranking.impacts(
                counts.flatten().to_numpy().astype(np.int64),
                norms.to_numpy()[doc_indices],
            )
            entries = doc_indices, terms.flatten().to_numpy(), impacts
            for tile, top_k in zip(tiles, top_k_by_tile):
                top_k.admit(tile.scores(*entries, len(doc_ids)), doc_ids.to_numpy())
    for tile, top_k in zip(tiles, top_k_by_tile):
        is_match = top_k.scores > 0
        matched_item_ids = item_ids.take(tile.first + np.nonzero(is_match)[0])
        yield pa.record_batch(
            [matched_item_ids, top_k.doc_ids[is_match], top_k.scores[is_match]],
            ["item_id", "doc_id", "score"],
        )


def _find_candidates(
    docs: DataFrame, items: DataFrame, ranking: RankingConfig
) -> DataFrame:
    """Return each partition's top-k documents for one block of items."""
    item_table = items.toArrow()
    sc = docs.sparkSession.sparkContext
    words = _tokenize(item_table["text"].combine_chunks())
    vocabulary = words.strings().unique()
    postings = _build_postings(docs, sc.broadcast(vocabulary))
    n_docs, total_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()

    item_indices, terms, term_freqs = _term_frequencies(words, vocabulary)
    tiles = build_item_tiles(
        item_indices,
        terms,
        term_freqs * _compute_idf_weights(postings, len(vocabulary), n_docs)[terms],
    )
    # Broadcast plain tuples: broadcasts pickle classes by reference, and executors may not have this package installed.
    index = sc.broadcast((item_table["item_id"].combine_chunks(), [*map(tuple, tiles)]))
    relative_length = (
        f"n_terms::decimal(19,0) * {ranking.b_percent * n_docs} div {total_terms or 1}"
    )
    with_norms = postings.selectExpr(
        "doc_id",
        f"{100 - ranking.b_percent} + {relative_length} AS norm",
        "terms",
        "counts",
    )
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    return with_norms.mapInArrow(partial(_partition_top_k, index, ranking), schema)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each item's top documents with a positive score, as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Let N be the
    number of documents with terms, L their total length in terms, n a document's length, df a term's document
    frequency and tf its frequency in that document. Each occurrence of the term in an item adds
    ``w * (10^9 tf div (1000 tf + k1 m))`` to the document's score, where
    ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and ``m = 100 - b + (b n N div L)``. Ties are broken by id.

    Documents and items with null or empty text have no terms and never match. Every row of ``docs`` with an id
    counts as a document, including duplicates; rows with a null id are dropped. ``items`` must have ``item_id`` and
    ``text``. Distinct texts with the same ``item_id``, including null, are merged into one item. Other columns are
    ignored, and the result is empty if either input is empty.

    Items are broadcast in blocks of about ``block_bytes`` of text. The block size does not affect the result.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    items = stored(
        items.groupBy("item_id").agg(
            F.array_join(F.collect_set(sanitized_text()), " ").alias("text")
        ),
        "items",
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    blocks = (
        items.filter(F.pmod(F.xxhash64("item_id"), n_blocks) == block_id)
        for block_id in range(n_blocks)
    )
    candidates = reduce(
        DataFrame.union, (_find_candidates(docs, block, ranking) for block in blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return candidates.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= ranking.top
    )
