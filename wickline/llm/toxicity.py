"""Detect toxic passages as maximal-scoring segments of token log-odds.

A token's score is the log-odds of its word or stem in toxic versus non-toxic documents, under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). Uninformative tokens get a small penalty, so a passage ends where toxic words
become sparse. Segments are tested against an extreme-value distribution fitted to non-toxic documents, and
logistic calibration converts their joint significance into the probability that the document is toxic.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    map_slices,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.examples import sample_labelled_examples
from wickline.llm.groups import stored
from wickline.llm.segments import (
    ExtremeValues,
    sum_statistic_significance,
    find_maximal_segments,
)
from wickline.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    lengths_to_offsets,
    to_list_array,
    lookup_values,
    distinct_hash_mask,
    lengths_to_run_ids,
    sum_runs,
)

STEM_BYTES = (6, 7)
PRIOR_DOCUMENTS = 2.0
NEUTRAL_SCORE = -0.02

# Weight each term by the confidence that it is more than twice as common in toxic documents. The weight rises
# from 0 at the lower z-score to 1 at the upper one.
_MIN_LIFT = 2.0
_CONFIDENCE_RANGE = (1.5, 3.5)
_SLICE_BYTES = 2**21
_PASSAGE_SCHEMA = "struct<start int, end int, log_odds double, p_value double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes and log-odds of informative terms, the null distribution of segment scores, and logistic coefficients."""

    terms: np.ndarray
    log_odds: np.ndarray
    chance: ExtremeValues
    slope: float
    intercept: float

    def probability(self, significance: np.ndarray) -> np.ndarray:
        """Return the probability that a document is toxic, given the joint significance of its segments."""
        return _sigmoid(self.slope * np.log1p(significance) + self.intercept)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokenized words, the hashes of the words and their stems, and the word index of each hash."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    terms = [words.hashes()]
    word_indices = [np.arange(len(words.starts))]
    for length in STEM_BYTES:
        long_words = np.flatnonzero(words.stops - words.starts > length)
        terms.append(
            ~replace(
                words,
                starts=words.starts[long_words],
                stops=words.starts[long_words] + length,
            ).hashes()
        )
        word_indices.append(long_words)
    return words, np.concatenate(terms).view(np.int64), np.concatenate(word_indices)


def term_log_odds(
    toxic: np.ndarray, total: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Score terms from their ``toxic`` and ``total`` document frequencies. Uninformative terms score 0.

    ``toxic_rate`` is the fraction of toxic documents across all terms, on which the Dirichlet prior is centred.
    """
    odds = (toxic / toxic_rate + PRIOR_DOCUMENTS) / (
        (total - toxic) / (1 - toxic_rate) + PRIOR_DOCUMENTS
    )
    threshold = _MIN_LIFT * toxic_rate / (_MIN_LIFT * toxic_rate + 1 - toxic_rate)
    z_scores = (toxic - threshold * total) / np.sqrt(
        (total + 1) * threshold * (1 - threshold)
    )
    return np.log(odds) * np.interp(z_scores, _CONFIDENCE_RANGE, (0, 1))


def _find_segments(
    words: Words, word_indices: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first word, last word and score of each maximal segment, and the segment count per text."""
    scores = np.full(len(words.starts), NEUTRAL_SCORE)
    np.maximum.at(scores, word_indices[log_odds > 0], log_odds[log_odds > 0])
    offsets = lengths_to_offsets(words.counts)
    all_segments = []
    counts = np.zeros(len(words.counts), np.int64)
    for text_id in np.flatnonzero(words.sums(scores > 0)):
        text_scores = scores[offsets[text_id] : offsets[text_id + 1]]
        positives = np.flatnonzero(text_scores > 0)
        prefix_sums = np.concatenate([[0], np.cumsum(text_scores)])
        steps = zip(
            (positives + offsets[text_id]).tolist(),
            prefix_sums[positives].tolist(),
            prefix_sums[positives + 1].tolist(),
        )
        segments = find_maximal_segments(steps)
        all_segments += segments
        counts[text_id] = len(segments)
    first_words, last_words, totals = np.reshape(all_segments, (-1, 3)).T
    return (
        first_words.astype(np.int64),
        last_words.astype(np.int64),
        totals.copy(),
        counts,
    )


def _compute_significance(
    null_dist: ExtremeValues,
    scores: np.ndarray,
    counts: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    normalized = null_dist.normalized(scores, np.repeat(n_words, counts)).tolist()
    return np.array(
        [
            sum_statistic_significance(normalized[start:stop])
            for start, stop in pairwise(lengths_to_offsets(counts))
        ]
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by MinHash and label so that a widely copied text does not skew the term counts."""

    def compute_minhash(texts: pa.Array) -> dict:
        words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes,
            lengths_to_run_ids(words.counts),
            words.windows(5)[0].view(np.int64),
        )
        return {"family": min_hashes}

    duplicate_groups = with_struct_fields(
        examples, batch_udf(compute_minhash, "family long")("text")
    ).groupBy("family", "label")
    representative_ids = stored(
        duplicate_groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id"),
        "families",
    )
    return examples.join(F.broadcast(representative_ids), "doc_id").select(
        "text", "label"
    )


def _count_terms(texts: pa.Array, labels: pa.Array) -> dict:
    words, terms, word_indices = _extract_terms(texts)
    text_ids = lengths_to_run_ids(words.counts)[word_indices]
    distinct_mask = distinct_hash_mask(terms, text_ids)
    unique_terms, term_ids, totals = np.unique(
        terms[distinct_mask], return_inverse=True, return_counts=True
    )
    return {
        "term": unique_terms,
        "toxic": np.bincount(term_ids, labels.to_numpy()[text_ids[distinct_mask]]),
        "total": totals,
    }


def _make_leave_one_out_udf(
    terms: np.ndarray, counts: np.ndarray, toxic_rate: float
) -> Callable:
    """Build a UDF that scores each example with its own contribution removed from the term counts."""

    def score_batch(texts: pa.Array, labels: pa.Array) -> dict:
        words, batch_terms, word_indices = _extract_terms(texts)
        toxic, total = lookup_values(terms, counts, batch_terms).T
        in_vocab = np.flatnonzero(total)
        term_labels = np.repeat(labels.to_numpy(), words.counts)[word_indices[in_vocab]]
        log_odds = term_log_odds(
            toxic[in_vocab] - term_labels, total[in_vocab] - 1, toxic_rate
        )
        *_, scores, segment_counts = _find_segments(
            words, word_indices[in_vocab], log_odds
        )
        return {
            "scores": to_list_array(scores, segment_counts),
            "n_words": words.counts,
        }

    return batch_udf(score_batch, "scores array<double>, n_words long", _SLICE_BYTES)


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept by Newton's method, with weak L2 regularization to keep them finite."""
    features = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(2)
    penalty = 0.1
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + penalty * (weights - (1, -2))
        )
    return weights


def _calibrate(scored: DataFrame) -> tuple[ExtremeValues, float, float]:
    """Fit the null distribution to non-toxic examples, then the logistic curve to all examples' joint significance."""
    agg_exprs = [
        "sum(size(scores))",
        "sum(aggregate(scores, 0D, (a, b) -> a + b))",
        "sum(n_words)",
    ]
    null_dist = ExtremeValues.fit(
        *(
            value or 0
            for value in scored.filter("label = 0").selectExpr(*agg_exprs).first()
        )
    )

    def compute_batch_significance(
        scores: pa.ListArray, n_words: pa.Array, labels: pa.Array
    ) -> dict:
        arrays = (
            array.to_numpy()
            for array in (scores.flatten(), scores.value_lengths(), n_words)
        )
        return {"surprise": _compute_significance(null_dist, *arrays), "label": labels}

    points = map_slices(
        scored.select("scores", "n_words", "label"),
        compute_batch_significance,
        "surprise double, label int",
    ).toArrow()
    return null_dist, *_fit_logistic(
        np.log1p(points["surprise"].to_numpy()), points["label"].to_numpy()
    )


def _select_informative_terms(term_counts: DataFrame, toxic_rate: float) -> pa.Table:
    """Collect the terms that can score above zero, even if only when one non-toxic example is held out."""

    def is_informative(toxic: pa.Array, total: pa.Array) -> pa.Array:
        toxic, total = toxic.to_numpy(), total.to_numpy()
        return pa.array(
            term_log_odds(toxic, np.maximum(total - 1, toxic), toxic_rate) > 0
        )

    return (
        term_counts.filter("toxic > 1")
        .filter(F.arrow_udf(is_informative, "boolean")("toxic", "total"))
        .toArrow()
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled 1 or 0 in ``labels`` (``doc_id``, ``label``).

    Keeps every informative term found in at least two toxic examples. With no toxic examples, the model flags nothing.
    """
    examples = _drop_near_duplicates(
        sample_labelled_examples(docs, labels, "int", max_examples)
    )
    term_counts = map_slices(
        examples, _count_terms, "term long, toxic double, total double", _SLICE_BYTES
    )
    term_counts = stored(
        term_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
        ),
        "terms",
    )
    toxic_rate = term_counts.selectExpr(
        "(nvl(sum(toxic), 0) + 1) / (nvl(sum(total), 0) + 2)"
    ).first()[0]
    table = _select_informative_terms(term_counts, toxic_rate)
    terms = table["term"].to_numpy()
    counts = np.column_stack([table["toxic"], table["total"]])

    scored = with_struct_fields(
        examples, _make_leave_one_out_udf(terms, counts, toxic_rate)("text", "label")
    )
    log_odds = term_log_odds(*counts.T, toxic_rate)
    calibration = _calibrate(stored(scored.drop("text"), "segments"))
    return ToxicityModel(terms[log_odds > 0], log_odds[log_odds > 0], *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, alpha: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``passages``, its segments with a p-value below ``alpha``.

    Texts without informative terms, including null and empty texts, get no passages and the model's minimum score.
    """

    def score_batch(texts: pa.Array) -> dict:
        words, terms, word_indices = _extract_terms(texts)
        first_words, last_words, scores, counts = _find_segments(
            words, word_indices, lookup_values(model.terms, model.log_odds, terms)
        )
        p_values = model.chance.p_values(scores, np.repeat(words.counts, counts))
        significant = p_values < alpha
        starts, ends = (
            offsets.astype(np.int32)
            for offsets in words.span_offsets(
                first_words[significant], last_words[significant]
            )
        )
        passages = pa.StructArray.from_arrays(
            [starts, ends, scores[significant], p_values[significant]],
            ["start", "end", "log_odds", "p_value"],
        )
        return {
            "score": model.probability(
                _compute_significance(model.chance, scores, counts, words.counts)
            ),
            "passages": to_list_array(passages, sum_runs(significant, counts)),
        }

    return with_struct_fields(
        docs,
        batch_udf(score_batch, f"score double, passages array<{_PASSAGE_SCHEMA}>")(
            sanitized_text()
        ),
    )
