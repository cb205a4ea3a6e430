"""Test blockwise k-nearest-neighbour voting against a brute-force reference and held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    random_text,
    read_sample_table,
    write_corpus,
)
from wickline.llm import queries
from wickline.llm.neighbour_vote import (
    fit_neighbour_model,
    project_to_latent_space,
    compute_term_frequencies,
    score_by_neighbours,
)

LABELS_SCHEMA = "doc_id long, label int"
CHAR_CLASS_PATTERNS = [
    rb"[A-Z]",
    rb"[0-9]",
    rb"\.",
    rb"[,;:]",
    rb"[!?]",
    rb"['\"()\[\]-]",
    rb"[#$%&*+/<=>@\\^_`{|}~]",
]


def splitmix(value: int) -> int:
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_hash(word: bytes) -> int:
    chunks = (
        (int.from_bytes(word[offset : offset + 8], "little"), len(word) - offset)
        for offset in range(0, len(word), 8)
    )
    return (
        sum(
            splitmix(splitmix(chunk) + remaining * 0x9E3779B97F4A7C15)
            for chunk, remaining in chunks
        )
        % 2**64
    )


def reference_frequencies(text: str | None) -> np.ndarray:
    data = (text or "").encode()
    counts = np.zeros(1_024)
    matches = list(re.finditer(rb"[^ \t-\r]+", data))
    words = [match[0].lower() for match in matches]
    trigrams = [tuple(words[max(pos - 2, 0) : pos + 1]) for pos in range(len(words))]
    trigram_counts = Counter(trigrams)
    for pos, match in enumerate(matches):
        word = match[0]
        shape = sum(len(word) >= bound for bound in (2, 4, 16))
        for offset in (0, len(word) // 2, len(word) - 1):
            shape = 8 * shape + next(
                (
                    n
                    for n, pattern in enumerate(CHAR_CLASS_PATTERNS, 1)
                    if re.match(pattern, word[offset:])
                ),
                0,
            )
        context_flags = (
            2 * (words[pos] == words[pos - 1]) + (data[match.start() - 1] == ord("\n"))
            if pos
            else 0
        )
        repetition_flags = 4 * (trigram_counts[trigrams[pos]] > 1) + context_flags
        counts[
            [
                reference_hash(words[pos]) % 512,
                512 + splitmix(shape) % 503,
                1_015 + repetition_flags,
            ]
        ] += 1
    counts[-1] = not words
    return np.sqrt(counts / max(len(words), 1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)


def test_query_matches_reference_features_svd_and_knn(session, tmp_path):
    noisy_words = [
        f"{word.upper()}{suffix}"
        for word in WORDS[:40]
        for suffix in ("!", "", " 42,", "\n(#)")
    ]
    texts = [
        *(
            random_text(seed, 9 + seed % 50, WORDS + noisy_words * (seed % 2))
            for seed in range(300)
        ),
        *EDGE_CASE_TEXTS,
    ]
    labels = {doc_id: int(doc_id % 2 == 0 or doc_id % 7 == 0) for doc_id in range(240)}
    label_rows = [
        {"doc_id": doc_id, "quality": label, "toxic": 0}
        for doc_id, label in labels.items()
    ]
    rows = collect_sorted_by_id(
        queries.quality_scores(
            session, write_corpus(tmp_path, texts, labels=label_rows)
        )
    )

    train_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    frequencies = np.array([reference_frequencies(text) for text in texts])
    tfidf = frequencies * (
        1
        + np.log((1 + len(train_ids)) / (1 + (frequencies[train_ids] > 0).sum(axis=0)))
    )
    vectors = normalize_rows(
        tfidf
        @ np.linalg.svd(normalize_rows(tfidf[train_ids]), full_matrices=False).Vh[:64].T
    )
    prior = (sum(labels[doc_id] for doc_id in train_ids) + 1) / (len(train_ids) + 2)
    for row, vector in zip(rows, vectors, strict=True):
        nearest = sorted(
            (max(vector @ vectors[doc_id], 0) ** 4, labels[doc_id])
            for doc_id in train_ids
        )[-15:]
        weights, votes = zip(*nearest, (1e-3, prior))
        assert row["score"] == pytest.approx(
            np.average(votes, weights=weights), abs=1e-3
        )


def test_votes_match_brute_force_search(session):
    texts = [random_text(seed, 5 + seed % 40) for seed in range(300)]
    docs_df = make_documents_df(session, texts)
    model = fit_neighbour_model(
        docs_df,
        make_df(session, [(seed, seed % 2) for seed in range(300)], LABELS_SCHEMA),
        max_examples=120,
    )
    assert len(model.labels) == 120
    for row in collect_sorted_by_id(score_by_neighbours(docs_df, model, neighbours=5)):
        [vector] = project_to_latent_space(
            compute_term_frequencies(pa.array([row["text"]])), model.projection
        )
        similarities, labels = zip(
            *sorted(zip(model.vectors @ vector, model.labels))[-5:]
        )
        assert row["score"] == pytest.approx(
            np.average(labels, weights=np.array(similarities) ** 4), abs=2e-3
        )


def test_vote_includes_all_tied_neighbours(session):
    docs_df = make_documents_df(session, [random_text(0, 50)] * 4)
    model = fit_neighbour_model(
        docs_df, make_df(session, enumerate([1, 1, 1, 0]), LABELS_SCHEMA)
    )
    assert [
        row["score"]
        for row in collect_sorted_by_id(
            score_by_neighbours(docs_df, model, neighbours=1)
        )
    ] == pytest.approx([0.75] * 4, abs=1e-3)


def test_held_out_accuracy_on_sample_corpus(session, data_dir):
    scored = collect_sorted_by_id(queries.quality_scores(session, data_dir))
    labels = [
        label
        for label in read_sample_table(data_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scored[label["doc_id"]]["predicted"] == label["quality"]
                for label in labels
            ]
        )
        > 0.97
    )
