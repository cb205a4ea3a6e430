"""A k-nearest-neighbours (kNN) quality classifier based on latent semantic analysis (LSA).

Each text is a TF-IDF vector over three groups of hashed features: words, word shapes and repetition patterns. A
truncated SVD of the labelled vectors defines the latent space (Deerwester et al., 1990). The labelled vectors are
broadcast, and every document is compared with all of them using blocked matrix multiplication.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.columns import batch_udf, sanitized_text, with_struct_fields
from wickline.llm.examples import sample_labelled_examples
from wickline.llm.words import (
    Words,
    to_list_array,
    mix64,
    lengths_to_run_ids,
    duplicate_hash_mask,
)

_WORD_TERMS = 512
_SHAPE_TERMS = 503
_REPEAT_TERMS = 8
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS + 1

# Character classes for word shape features; lower-case and non-ASCII letters are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint64,
)

_BLOCK_ROWS = 128
_SIMILARITY_EXPONENT = 4
_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class NeighbourModel:
    """The projection from term frequencies to the latent space, with the training unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency in each text. The last term flags a blank text."""
    words = Words.of(texts)
    lower_words = Words.of(pc.ascii_lower(texts))
    text_ids = lengths_to_run_ids(words.counts)
    hashes = lower_words.hashes()
    lengths = words.stops - words.starts
    shapes = np.digitize(lengths, (2, 4, 16)).astype(np.uint64)
    for positions in (words.starts, words.starts + lengths // 2, words.stops - 1):
        shapes = shapes * 8 + _BYTE_TO_CHAR_CLASS[words.data[positions]]
    trigrams, positions = lower_words.windows(3)
    repeats_previous = hashes == np.roll(hashes, 1)
    starts_line = words.data[words.starts - 1] == ord("\n")
    repeats = 4 * duplicate_hash_mask(trigrams, text_ids) + (
        2 * repeats_previous + starts_line
    ) * (positions > 0)

    def count_terms(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = text_ids * num_buckets + (terms % num_buckets).astype(np.int64)
        return (
            np.bincount(flat_indices, minlength=len(texts) * num_buckets)
            .reshape(-1, num_buckets)
            .astype(np.float32)
        )

    blocks = [
        count_terms(hashes, _WORD_TERMS),
        count_terms(mix64(shapes), _SHAPE_TERMS),
        count_terms(repeats, _REPEAT_TERMS),
    ]
    totals = np.maximum(words.counts, 1).astype(np.float32)[:, None]
    return np.sqrt(np.hstack([*blocks, words.counts[:, None] == 0]) / totals)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def project_to_latent_space(
    frequencies: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return unit vectors in the latent space, or near-zero ones for texts that share no terms with the examples."""
    return _normalize_rows(frequencies @ projection)


def fit_neighbour_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_192, dimensions: int = 64
) -> NeighbourModel:
    """Fit the model on at most ``max_examples`` documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    The limit bounds training memory (4 kB per example) and broadcast size (8 bytes per example and dimension).
    """

    def featurize_batch(texts: pa.Array) -> dict:
        return {
            "frequencies": to_list_array(
                compute_term_frequencies(texts).ravel(), np.full(len(texts), NUM_TERMS)
            )
        }

    examples = sample_labelled_examples(docs, labels, "int", max_examples)
    table = (
        with_struct_fields(
            examples, batch_udf(featurize_batch, "frequencies array<float>")("text")
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    frequencies = (
        table["frequencies"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_TERMS)
    )
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0)),
        dtype=np.float32,
    )
    tfidf = _normalize_rows(frequencies * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (
        idf[:, None]
        * eigenvectors[:, -dimensions:]
        * (eigenvalues[-dimensions:] > 1e-4)
    )
    return NeighbourModel(
        projection,
        project_to_latent_space(frequencies, projection),
        np.asarray(table["label"], np.float64),
    )


def _weighted_knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each row's nearest neighbours, smoothed towards the prior."""
    cutoffs = (
        np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]]
        if neighbours < len(labels)
        else -1
    )
    rows, neighbour_indices = np.nonzero(similarities >= cutoffs - 1e-12)
    weights = (
        np.maximum(similarities[rows, neighbour_indices], 0) ** _SIMILARITY_EXPONENT
    )
    positive_votes = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)
    return (positive_votes + _PRIOR_WEIGHT * prior) / (
        np.bincount(rows, weights, len(similarities)) + _PRIOR_WEIGHT
    )


def score_by_neighbours(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score`` (0 to 1): the nearest neighbours' mean label, weighted by cosine similarity to the fourth power.

    All examples tied with the k-th neighbour are included. A text with no similar examples gets the prior for
    label 1, as do null and empty texts unless some examples are also blank. With no examples, the prior is 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_batch(texts: pa.Array) -> dict:
        projection, vectors, labels = broadcast_model.value
        scores = []
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = project_to_latent_space(
                compute_term_frequencies(texts[start : start + _BLOCK_ROWS]), projection
            )
            scores.append(_weighted_knn_vote(block @ vectors.T, labels, neighbours))
        return {"score": np.concatenate(scores)}

    return with_struct_fields(
        docs, batch_udf(score_batch, "score double")(sanitized_text())
    )
