"""Test maximal segments against their definition, and the toxicity scorer against held-out labels."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    random_text,
    read_sample_table,
    write_corpus,
)
from wickline.llm import queries
from wickline.llm.segments import (
    ExtremeValues,
    sum_statistic_significance,
    find_maximal_segments,
)
from wickline.llm.toxicity import fit_toxicity, score_toxicity

# Synthetic insults used as test data.
INSULTS = ["grumph", "snörk", "blarg", "fnord"]


def find_segments(scores: list[float]) -> list[tuple]:
    prefix_sums = list(accumulate(scores, initial=0))
    return find_maximal_segments(
        (pos, prefix_sums[pos], prefix_sums[pos + 1])
        for pos, score in enumerate(scores)
        if score > 0
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_maximal_segments_match_definition(scores):
    span_sums = {
        (a, b): sum(scores[a : b + 1]) for b in range(len(scores)) for a in range(b + 1)
    }

    def is_proper_subspan(inner: tuple, outer: tuple) -> bool:
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    candidates = [
        s
        for s in span_sums
        if span_sums[s] > 0
        and all(
            span_sums[sub] < span_sums[s]
            for sub in span_sums
            if is_proper_subspan(sub, s)
        )
    ]
    assert find_segments(scores) == sorted(
        (*s, span_sums[s])
        for s in candidates
        if not any(is_proper_subspan(s, o) for o in candidates)
    )


def test_p_values_are_calibrated_on_random_segments():
    word_scores = np.random.default_rng(0).exponential(1, (2_000, 200)) - 3
    segment_scores = [
        [score for *_, score in find_segments(row.tolist())] for row in word_scores
    ]
    distribution = ExtremeValues.fit(
        sum(map(len, segment_scores)), sum(map(sum, segment_scores)), word_scores.size
    )
    p_values = distribution.p_values(
        np.array([max(doc_scores, default=0) for doc_scores in segment_scores]), 200
    )
    assert 0.03 < (p_values < 0.05).mean() < 0.08


def test_multiple_high_scoring_segments_increase_significance():
    assert sum_statistic_significance([]) == sum_statistic_significance([-3]) == 0
    assert (
        sum_statistic_significance([4, -5])
        == sum_statistic_significance([4])
        < sum_statistic_significance([4, 4])
    )


def test_finds_all_toxic_passages_in_long_document(session):
    rng = random.Random(0)
    texts = [
        " ".join([random_text(seed, 60), *rng.choices(INSULTS, k=3 * (seed % 5 == 0))])
        for seed in range(300)
    ]
    labels_df = make_df(
        session,
        [(seed, int(seed % 5 == 0)) for seed in range(300)],
        "doc_id long, label int",
    )
    model = fit_toxicity(make_documents_df(session, texts), labels_df)

    first = "Grumph bakomi SNÖRK, blarg fnord"
    second = "fnord fnord blarg grumph"
    long_text = f"été {random_text(1_000, 3_000)} {first} {random_text(1_001, 20_000)} {second}."
    toxic, clean, empty = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(session, [long_text, random_text(1_002, 20_000), None]),
            model,
        )
    )
    assert [
        long_text[passage["start"] : passage["end"]] for passage in toxic["passages"]
    ] == [first, second]
    assert toxic["score"] > 0.5 > clean["score"] >= empty["score"] > 0
    assert clean["passages"] == empty["passages"] == []


def reference_segments(scores: list[float]) -> list[float]:
    """Return maximal segment scores by finding the best segment by brute force and recursing on both sides."""
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    if not positive_indices:
        return []
    best_score, first, last = max(
        (sum(scores[a : b + 1]), a, b)
        for a in positive_indices
        for b in positive_indices
        if a <= b
    )
    return [
        *reference_segments(scores[:first]),
        best_score,
        *reference_segments(scores[last + 1 :]),
    ]


def reference_scores(texts: list[str], labels: dict[int, int]) -> list[float]:
    """Fit the model and score each text word by word. Assumes ASCII texts with no near-duplicates."""
    word_terms = [
        [
            {word, *((word[:n],) for n in (6, 7) if len(word) > n)}
            for word in text.split()
        ]
        for text in texts
    ]
    doc_freqs = Counter(
        term for doc_id in labels for term in set().union(*word_terms[doc_id])
    )
    toxic_freqs = Counter(
        term
        for doc_id in labels
        if labels[doc_id]
        for term in set().union(*word_terms[doc_id])
    )
    prior = (toxic_freqs.total() + 1) / (doc_freqs.total() + 2)
    threshold = 2 * prior / (1 + prior)

    def score_term(n_toxic: int, n_docs: int) -> float:
        confidence = (
            (n_toxic - threshold * n_docs)
            / math.sqrt((n_docs + 1) * threshold * (1 - threshold))
            - 1.5
        ) / 2
        return math.log(
            (n_toxic / prior + 2) / ((n_docs - n_toxic) / (1 - prior) + 2)
        ) * min(max(confidence, 0), 1)

    def score_segments(doc_id: int, leave_one_out: bool) -> list[float]:
        excluded_toxic = leave_one_out and labels[doc_id]
        log_odds = [
            [
                score_term(
                    toxic_freqs[t] - excluded_toxic, doc_freqs[t] - leave_one_out
                )
                for t in terms
                if toxic_freqs[t] > 1
            ]
            for terms in word_terms[doc_id]
        ]
        return reference_segments(
            [
                max((value for value in values if value > 0), default=-0.02)
                for values in log_odds
            ]
        )

    non_toxic_scores = [
        score
        for doc_id in labels
        if not labels[doc_id]
        for score in score_segments(doc_id, True)
    ]
    decay = (len(non_toxic_scores) + 1) / (sum(non_toxic_scores) + 1)
    density = (len(non_toxic_scores) + 1) / (
        sum(len(word_terms[doc_id]) for doc_id in labels if not labels[doc_id]) + 1
    )

    def compute_features(doc_id: int, leave_one_out: bool) -> list[float]:
        normalized_scores = [
            decay * score - math.log(density * len(word_terms[doc_id]))
            for score in score_segments(doc_id, leave_one_out)
        ]
        return [math.log1p(sum_statistic_significance(normalized_scores)), 1]

    features, coefs = np.array(
        [compute_features(doc_id, True) for doc_id in labels]
    ), np.zeros(2)
    for _ in range(20_000):
        coefs -= 0.01 * (
            features.T @ (1 / (1 + np.exp(-features @ coefs)) - [*labels.values()])
            + (coefs - (1, -2)) / 10
        )
    return [
        1 / (1 + math.exp(-coefs @ compute_features(doc_id, False)))
        for doc_id in range(len(texts))
    ]


def test_query_matches_reference_training_and_scoring(session, tmp_path):
    rng = random.Random(0)
    insults = [*(f"grumphish{i}" for i in range(30)), "blarg", "fnord"]
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(240)}
    doc_words = [
        random_text(doc_id, 40).split()
        + rng.choices(insults, k=3 * labels[doc_id] + (doc_id % 9 == 0))
        for doc_id in labels
    ]
    texts = [" ".join(rng.sample(words, len(words))) for words in doc_words] + [""]
    corpus_dir = write_corpus(
        tmp_path,
        texts,
        labels=[{"doc_id": doc_id, "toxic": label} for doc_id, label in labels.items()],
    )
    expected = reference_scores(
        texts,
        {
            doc_id: label
            for doc_id, label in labels.items()
            if zlib.crc32(b"%d" % doc_id) % 5
        },
    )
    assert len(set(expected)) > 50
    scored = collect_sorted_by_id(queries.toxicity_scores(session, corpus_dir))
    assert [row["score"] for row in scored] == pytest.approx(expected, rel=1e-5)


def test_model_keeps_all_informative_terms_in_large_vocabulary(session):
    insults = [f"{i:x}" for i in range(2**18 + 1_000)]
    texts = [
        " ".join(random.Random(seed).sample(insults, len(insults))) for seed in range(3)
    ]
    texts += [
        " ".join(f"{letter}{word}" for word in insults) for letter in "ghijklmnopqrstuv"
    ]
    labels_df = make_df(
        session,
        [(doc_id, int(doc_id < 3)) for doc_id in range(len(texts))],
        "doc_id long, label int",
    )
    assert len(fit_toxicity(make_documents_df(session, texts), labels_df).terms) == len(
        insults
    )


def test_held_out_accuracy_on_sample_corpus(session, data_dir):
    scored = collect_sorted_by_id(queries.toxicity_scores(session, data_dir))
    labels = [
        label
        for label in read_sample_table(data_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scored[label["doc_id"]]["predicted"] == label["toxic"] for label in labels]
        )
        > 0.95
    )
    assert (
        np.mean(
            [scored[label["doc_id"]]["predicted"] for label in labels if label["toxic"]]
        )
        > 0.6
    )
