"""Test the attention layer against a per-token reference, and model and unigram scores on the sample corpus."""

import math
import re
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    load_sample_and_edge_case_texts,
    write_corpus,
)
from wickline.llm import attention, lm_scoring, queries
from wickline.llm.attention import STRIDE, ForwardPass, Network
from wickline.llm.subword_tree import TreePaths, SubwordTree
from wickline.llm.tokenizer_files import read_ranks
from wickline.llm.word_baseline import compute_unigram_scores

LENGTHS = np.array([1, STRIDE, 3 * STRIDE + 2, STRIDE + 1])


@pytest.fixture
def layer():
    rng = np.random.default_rng(0)
    tree = SubwordTree.of(
        rng.geometric(0.01, 700) ** 3, opens_word=np.arange(700) % 3 == 0
    )
    network = Network(tree, rng.normal(0, 0.4, Network.initial(tree).table.shape))
    return network, rng.choice(rng.integers(0, 700, 9), LENGTHS.sum())


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def reference_log_prob(network: Network, ids: list[int]) -> float:
    tree = network.tree
    params = attention.split_params(network.tree, network.table.astype(float))
    padded = [tree.subwords - 1] * (STRIDE + 1) + list(ids)
    total = 0.0
    for pos, node in enumerate(ids):
        context = params["embedding"][padded[pos - pos % STRIDE : pos + STRIDE + 1]]
        weights = softmax(
            context @ (context[-1] @ params["query"])
            + params["distance_bias"][: len(context)][::-1]
        )
        hidden = context[-1] + weights @ context @ params["value"]
        while node < len(tree.parents):
            parent = int(tree.parents[node])
            *matrix, bias = params["output"][parent]
            total += math.log(softmax(hidden @ matrix + bias)[tree.branches[node]])
            node = tree.subwords + parent
    return total


def reference_unigram_scores(texts: list, train_mask: list[bool]) -> list[dict]:
    tokenized = [
        [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]
        for text in texts
    ]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": int(smoothed_total - 0.5 * (len(counts) + 1)),
            "base_score": pytest.approx(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                rel=1e-10,
            ),
        }
        for tokens in tokenized
    ]


def test_windows_score_each_token_once_with_causal_context(layer):
    network, ids = layer
    expected = [
        reference_log_prob(network, doc_tokens)
        for doc_tokens in np.split(ids, np.cumsum(LENGTHS)[:-1])
    ]
    assert network.log_chances(ids, LENGTHS) == pytest.approx(expected)


@pytest.mark.parametrize("shift", [-1_000, 1_000])
def test_log_probs_are_numerically_stable_for_extreme_logits(layer, shift):
    network, ids = layer
    shifted = Network(network.tree, network.table.copy())
    params = attention.split_params(shifted.tree, shifted.table)
    params["output"][:, -1] += shift
    params["distance_bias"] += shift
    assert shifted.log_chances(ids, LENGTHS) == pytest.approx(
        network.log_chances(ids, LENGTHS)
    )


def test_gradients_match_finite_differences(layer):
    network, ids = layer
    tree, table = network.tree, network.table
    gradients = ForwardPass(
        tree, attention.split_params(tree, table), network.windows(ids, LENGTHS)
    ).gradients()
    for name in attention.split_params(tree, table):
        delta, (rows, gradient) = np.zeros_like(table), gradients[name]
        param_delta = attention.split_params(tree, delta)[name]
        param_delta += np.random.default_rng(1).normal(0, 1e-6, param_delta.shape)
        log_prob_minus, log_prob_plus = (
            Network(tree, table + sign * delta).log_chances(ids, LENGTHS).sum()
            for sign in (-1, 1)
        )
        assert (gradient * param_delta[rows]).sum() == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-4
        )


def test_subwords_decode_to_normalized_text():
    tokenizer = lm_scoring.SubwordTokenizer(read_ranks())
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    id_to_token = {rank: token for token, rank in tokenizer.ranks.items()} | {
        tokenizer.end: b"<end>"
    }
    ids, lengths = lm_scoring.unpack_ids(
        tokenizer.pack(pa.array(texts)), tokenizer.dtype
    )
    decoded = [
        b"".join(map(id_to_token.get, doc_tokens))
        for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert decoded == [
        b" ".join([b"", *text.encode().lower().split()]) + b"<end>" for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 1_000, 2**20])
def test_cached_token_ids_match_fresh_tokenizer(monkeypatch, remembered_bytes):
    monkeypatch.setattr(lm_scoring, "_REMEMBERED_BYTES", remembered_bytes)
    ranks = read_ranks()
    tokenizer = lm_scoring.SubwordTokenizer(ranks)
    for texts in [
        [random_text(0, 60)],
        [""],
        [random_text(0, 60)],
        [random_text(1, 300), "ÉTÉ 漢字"],
        [random_text(2, 300)],
    ]:
        assert tokenizer.pack(pa.array(texts)) == lm_scoring.SubwordTokenizer(
            ranks
        ).pack(pa.array(texts))


def test_frequent_subwords_have_short_paths_and_untrained_tree_matches_unigram_distribution():
    counts = 10**6 // np.arange(1, 5_001)
    network = Network.initial(
        SubwordTree.of(counts, opens_word=np.arange(5_000) % 2 == 1)
    )
    depths = 1 + np.bincount(TreePaths(network.tree, np.arange(5_000)).tokens)
    assert (depths[0], depths[20], depths[-1]) == (1, 2, 4)
    attention.split_params(network.tree, network.table)["output"][:, :-1] = 0
    probs = np.exp(network.log_chances(np.arange(5_000), np.ones(5_000, int)))
    assert probs == pytest.approx(counts / counts.sum(), rel=1e-3)


def test_model_learns_word_order_and_probabilities_sum_to_one(session):
    phrases = [
        "the red fox runs home",
        "a small bird sings loudly",
        "we like green tea",
    ]
    tokenizer = lm_scoring.SubwordTokenizer(read_ranks())
    corpus_df = make_documents_df(
        session, [random_text(seed, 200, phrases) for seed in range(400)]
    )
    model = lm_scoring.fit_language_model(
        lm_scoring.tokenize(corpus_df, tokenizer).coalesce(2), tokenizer
    )

    fluent_text = random_text(999, 50, phrases)
    eval_df = lm_scoring.tokenize(
        make_documents_df(
            session, [fluent_text, " ".join(reversed(fluent_text.split()))]
        ),
        tokenizer,
    )
    fluent_row, reversed_row = collect_sorted_by_id(
        lm_scoring.score_texts(eval_df, model)
    )
    assert 1 < fluent_row["perplexity"] < 3 and reversed_row["perplexity"] > 15

    vocab_ids = np.arange(tokenizer.end + 1)
    first_token_probs = 10 ** model.log10_chances(vocab_ids, np.ones_like(vocab_ids))
    assert first_token_probs.sum() == pytest.approx(1, rel=1e-4)
    first_id = tokenizer.ranks[b" red"]
    bigrams = np.column_stack([np.full_like(vocab_ids, first_id), vocab_ids]).ravel()
    assert (
        10 ** model.log10_chances(bigrams, np.full_like(vocab_ids, 2))
    ).sum() == pytest.approx(first_token_probs[first_id], rel=1e-4)


def test_scores_match_reference_on_sample_corpus(
    session, data_dir, tmp_path, monkeypatch
):
    models, score_texts = [], lm_scoring.score_texts
    monkeypatch.setattr(
        lm_scoring,
        "score_texts",
        lambda df, model: models.append(model) or score_texts(df, model),
    )
    texts = load_sample_and_edge_case_texts(data_dir)
    train_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 != 1 for doc_id in range(len(texts))
    ]
    rows = collect_sorted_by_id(
        queries.language_model_scores(session, write_corpus(tmp_path, texts))
    )
    expected = reference_unigram_scores(texts, train_mask)
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert [not row["held_out"] for row in rows] == train_mask
    assert all(-math.inf < row["score"] < 0 for row in rows)
    assert np.median([row["perplexity"] for row in rows if row["held_out"]]) < 90

    word_encoding = tiktoken.Encoding(
        "", pat_str="(?s).+", mergeable_ranks=read_ranks(), special_tokens={}
    )
    for row, text in list(zip(rows, texts))[-len(EDGE_CASE_TEXTS) - 10 :]:
        encoded_words = [
            word_encoding.encode_ordinary(f" {word.decode()}")
            for word in (text or "").encode().lower().split()
        ]
        expected_log_prob = reference_log_prob(
            models[0].network, [*chain(*encoded_words), word_encoding.n_vocab]
        )
        assert row["score"] == pytest.approx(expected_log_prob / math.log(10), rel=1e-4)


@pytest.mark.parametrize("learned_rows", [0, 10])
def test_unigram_scores_match_reference_for_rare_words(session, learned_rows):
    texts = [random_text(seed, 100) for seed in range(20)]
    docs_df = make_documents_df(session, texts)
    tokenizer = lm_scoring.SubwordTokenizer(read_ranks())
    scores_df = compute_unigram_scores(
        lm_scoring.tokenize(docs_df, tokenizer).drop("text"),
        tokenizer,
        docs_df.doc_id < learned_rows,
        5,
    )
    expected = reference_unigram_scores(
        texts, [doc_id < learned_rows for doc_id in range(20)]
    )
    assert collect_sorted_by_id(scores_df) == [
        {"doc_id": doc_id, **row} for doc_id, row in enumerate(expected)
    ]
