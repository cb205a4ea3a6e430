"""Test the suffix automaton against substring search, and contamination hits against brute-force n-gram matching."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    random_text,
    load_sample_and_edge_case_texts,
    read_sample_table,
    sha256,
    write_corpus,
)
from wickline.llm import queries
from wickline.llm.decontamination import MatchThresholds, find_contamination
from wickline.llm.suffix_automaton import SuffixAutomaton

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_hits(
    texts: list, items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id)
            )
    results, lengths = [], set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            (start, start + n) for n in lengths for start in range(len(words) - n + 1)
        ]
        spans = [span for span in spans if words[slice(*span)] in ngram_index]
        item_ids = {
            item_id for span in spans for item_id in ngram_index[words[slice(*span)]]
        }
        results.append(
            (
                len(words),
                len({position for span in spans for position in range(*span)}),
                sorted(item_ids),
            )
        )
    return results


@given(st.lists(st.text("abc", max_size=10), max_size=5), st.text("abcd", max_size=25))
def test_longest_matches_equal_substring_search(sequences, stream):
    sequences = [*sequences, *"abcd"]
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in sequence for sequence in ["", *sequences])
        )
        for end in range(1, len(stream) + 1)
    ]
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences).flat()
    tokens = np.array([*stream.encode()])
    steps = (
        automaton.longest_matches(tokens, np.array([0]), np.array([len(stream)]))
        if stream
        else []
    )
    assert [
        match_length for _, _, lengths in steps for match_length in lengths
    ] == expected


@pytest.mark.parametrize("automaton_bytes", [2**20, 400, 40])
def test_overlapping_items_match_reference_with_one_or_multiple_automata(
    session, automaton_bytes
):
    items = [
        (seed % 35, random_text(seed, seed % 12 + 3, "abc")) for seed in range(40)
    ] + [(50, "d"), (51, "?!"), (52, None)]
    texts = [
        random_text(seed, seed % 30, "aaabbbcccde") for seed in range(100, 400)
    ] + [random_text(7, 2_000, "abc")]
    result_df = find_contamination(
        make_documents_df(session, texts),
        make_df(session, items, ITEMS_SCHEMA),
        MatchThresholds(6),
        automaton_bytes,
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_id(result_df)
    ] == reference_hits(texts, items, 6)


def test_benchmark_overlap_matches_reference_on_sample_corpus(
    session, data_dir, tmp_path
):
    texts = load_sample_and_edge_case_texts(data_dir)
    items = read_sample_table(data_dir, "benchmark")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, item_ids) in enumerate(
            reference_hits(texts, [tuple(item.values()) for item in items])
        )
    ]
    rows = collect_sorted_by_id(
        queries.benchmark_overlap(
            session, write_corpus(tmp_path, texts, benchmark=items)
        )
    )
    assert [tuple(row.values()) for row in rows] == expected
    assert any(row["contaminated"] for row in rows)


def test_removes_spans_meeting_length_or_coverage_threshold(session):
    items_df = make_df(
        session, [(1, "a b c d e f g h i j"), (None, "où est là x")], ITEMS_SCHEMA
    )
    padding = "z " * 58
    texts = [
        "\U0001f600: B, c-d e F! z a b c d",
        "(Où est là) y",
        f"où est {padding}",
        f"où est là {padding}",
        None,
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(session, texts),
            items_df,
            MatchThresholds(words=5, item_percent=75),
        )
    )
    assert [row["clean_text"] for row in rows] == [
        "\U0001f600: ! z a b c d",
        "() y",
        texts[2],
        f" {padding}",
        None,
    ]
    assert [(row["item_ids"], row["contaminated"]) for row in rows] == [
        (["1"], True),
        ([], True),
        *[([], False)] * 3,
    ]


def test_searches_multiple_automata_in_one_pass_without_shuffle(session, capsys):
    items = [(seed, random_text(seed, 300)) for seed in range(12)]
    texts = [
        f"{random_text(99, 250)} {text} {random_text(98, 20)}" for _, text in items
    ]
    result_df = find_contamination(
        make_documents_df(session, texts),
        make_df(session, items, ITEMS_SCHEMA),
        automaton_bytes=2_400,
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_id(result_df)
    ] == reference_hits(texts, items)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
