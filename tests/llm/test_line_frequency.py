"""Test text metrics against a Python reference, and frequent-line removal against hand-computed cases."""

import re
from collections import Counter

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_df,
    random_text,
    load_sample_and_edge_case_texts,
    read_sample_table,
    write_corpus,
)
from wickline.llm import queries
from wickline.llm.line_frequency import LineThresholds, remove_frequent_lines

SCHEMA = "doc_id long, source string, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_measures(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference(session, data_dir, tmp_path):
    texts = load_sample_and_edge_case_texts(data_dir)
    rows = collect_sorted_by_id(
        queries.line_frequency_verdicts(session, write_corpus(tmp_path, texts))
    )
    expected = [reference_measures(text or "") for text in texts]
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert sum(row["kept"] for row in rows) > 0.98 * sum(
        not row["base_failed"] for row in rows
    )


def test_filter_results_match_reference_on_sample_corpus(session, data_dir):
    def normalize_lines(text: str) -> list[tuple]:
        lines = [
            (re.sub("[0-9]", "0", line.lower()), len(WORD_PATTERN.findall(line)))
            for line in text.split("\n")
        ]
        return [
            (tuple(re.findall(r"[0a-z\x80-\U0010ffff]+", line)), n_words)
            for line, n_words in lines
            if n_words
        ]

    docs = [
        (row["source"], row["text"] or "")
        for row in read_sample_table(data_dir, "documents")
    ]
    docs_per_host = Counter(host for host, _ in set(docs))
    doc_freqs = Counter(
        (host, line) for host, text in set(docs) for line in dict(normalize_lines(text))
    )
    frequent_lines = {
        (host, line)
        for (host, line), n in doc_freqs.items()
        if n > 10 or (n >= 3 and 2 * n > docs_per_host[host])
    }
    expected = []
    for host, text in docs:
        metrics, n_removed = reference_measures(text), sum(
            n_words
            for line, n_words in normalize_lines(text)
            if (host, line) in frequent_lines
        )
        expected.append(
            (
                n_removed,
                not metrics["base_failed"]
                and metrics["n_words"] - n_removed >= max(20, n_removed),
            )
        )
    assert any(n_removed for n_removed, _ in expected)
    actual = collect_sorted_by_id(queries.line_frequency_verdicts(session, data_dir))
    assert [(row["n_removed_words"], row["kept"]) for row in actual] == expected


def test_removes_lines_by_per_host_frequency(session):
    def make_body(seed: int) -> str:
        return random_text(seed, 25)

    cases = [
        # The same normalized line appears in four documents, which exceeds the absolute threshold.
        ("big", f"Page 1 of 9\n{make_body(1)}", make_body(1), True),
        (
            "big",
            f"{make_body(2)}\n\n PAGE 2, of 9!\npage 3 of 9",
            f"{make_body(2)}\n",
            True,
        ),
        ("big", f"{random_text(3, 17)}\nPage 4 of 9", random_text(3, 17), False),
        ("big", "Page 5 of 9", "", False),
        # Three documents are within the threshold, and five duplicates count as one document.
        *[
            (
                "big",
                f"See also\n{make_body(seed)}",
                f"See also\n{make_body(seed)}",
                True,
            )
            for seed in (4, 5, 6)
        ],
        *[("big", make_body(7), make_body(7), True)] * 5,
        # Three of a host's four documents exceed the relative threshold. The other host's frequent line is kept.
        *[
            (None, f"See also\n{make_body(seed)}", make_body(seed), True)
            for seed in (8, 9, 10)
        ],
        (None, f"Page 1 of 9\n{make_body(11)}", f"Page 1 of 9\n{make_body(11)}", True),
    ]
    docs_df = make_df(
        session, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], SCHEMA
    )
    rows = collect_sorted_by_id(
        remove_frequent_lines(docs_df, limits=LineThresholds(max_documents=3))
    )
    assert [(row["text"], row["kept"]) for row in rows] == [case[2:] for case in cases]
    assert (rows[1]["n_removed_lines"], rows[1]["n_removed_words"]) == (2, 8)


def test_rejects_document_when_most_words_are_removed(session):
    rows = [
        (seed, "host", f"{random_text(0, 30)}\n{random_text(seed, length)}")
        for seed, length in [(1, 29), (2, 30), (3, 31)]
    ]
    actual = collect_sorted_by_id(remove_frequent_lines(make_df(session, rows, SCHEMA)))
    assert [row["kept"] for row in actual] == [False, True, True]
