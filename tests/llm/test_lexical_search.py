"""Test ranked search against reference implementations in Python and SQL. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    run_corpus_sql,
    make_documents_df,
    make_df,
    random_text,
)
from wickline.llm.lexical_search import (
    TILE_TERMS,
    RankingConfig,
    build_item_tiles,
    rank_documents,
)
from wickline.llm.queries import BEST_DOCUMENTS_SQL, best_documents


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_ranking(docs, items, ranking=RankingConfig()):
    doc_term_counts = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    impacts = []
    for doc_id, counts in doc_term_counts:
        norm = ranking.k1_tenths * (
            100
            - ranking.b_percent
            + ranking.b_percent * counts.total() * n_docs // total_length
        )
        term_scores = {
            term: idf[term] * (10**9 * tf // (1000 * tf + norm))
            for term, tf in counts.items()
        }
        impacts.append((doc_id, term_scores))
    rows = []
    for item_id, text in items:
        query_terms = Counter(terms(text)).items()
        ranked = sorted(
            (-sum(scores.get(term, 0) * count for term, count in query_terms), doc_id)
            for doc_id, scores in impacts
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[: ranking.top], 1)
            if neg_score
        ]
    return Counter(rows)


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_query_matches_reference_sql(session, data_dir):
    result = best_documents(session, data_dir)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result.toArrow(), run_corpus_sql(BEST_DOCUMENTS_SQL, data_dir))


@pytest.mark.parametrize(
    ("ranking", "block_bytes"),
    [(RankingConfig(), 2**20), (RankingConfig(3, 12, 100), 4_000)],
)
def test_breaks_ties_by_lowest_id_across_tiles_and_tasks(spark, ranking, block_bytes):
    # Duplicates arrive in descending ID order, so each later tile must replace the current top-k results.
    docs = [(1_000 - i, random_text(i % 3, 30)) for i in range(1_200)]
    docs += [(2_000 + i, random_text(i, 5 + i)) for i in range(60)]
    items = [(i, random_text(i, 8)) for i in range(150)]
    dfs = make_df(spark, docs, "doc_id long, text string"), make_df(
        spark, items, "item_id int, text string"
    )
    assert collect_row_counts(
        rank_documents(*dfs, ranking, block_bytes)
    ) == reference_ranking(docs, items, ranking)


def test_handles_edge_cases_in_documents_and_items(session):
    many_terms = " ".join(f"t{i}" for i in range(TILE_TERMS + 50))
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, many_terms, "ab cd " * 800_000 + "last"]),
        (3, "word"),
        (None, "word"),
        (-5, "Word été"),
    ]
    items = [
        (f"item {i}", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, many_terms, "LAST", "unknown"])
    ]
    item_rows = [*items, *items[:4], (None, "word"), (None, "line")]
    conflicting_columns = {
        "score": "mine",
        "rank": "mine",
        "terms": "mine",
        "n_terms": "mine",
    }
    dfs = make_df(session, docs, "doc_id long, text string"), make_df(
        session, item_rows, "item_id string, text string"
    )
    dfs = [
        df.selectExpr(
            "*",
            *(f"'{value}' AS {name}" for name, value in conflicting_columns.items()),
        )
        for df in dfs
    ]
    assert collect_row_counts(rank_documents(*dfs)) == reference_ranking(
        docs, [*items, (None, "word line")]
    )


def test_returns_no_rows_when_either_input_is_empty(session):
    docs_df = make_documents_df(session, WORDS[:3])
    items_df = make_df(session, [(1, WORDS[0])], "item_id long, text string")
    assert (
        rank_documents(docs_df.limit(0), items_df).collect()
        == rank_documents(docs_df, items_df.limit(0)).collect()
        == []
    )


def test_scores_are_exact_beyond_double_precision():
    term_ids = np.arange(2 * TILE_TERMS, dtype=np.int32)
    weights = 2**29 + 7 * term_ids.astype(np.int64) + 1
    impacts = 10**6 - term_ids.astype(np.int64)
    [tile] = build_item_tiles(np.zeros(len(term_ids), np.int64), term_ids, weights)
    expected = sum(
        int(weight) * int(impact) for weight, impact in zip(weights, impacts)
    )
    assert expected > 2**61
    assert tile.scores(
        np.zeros(len(term_ids), np.int64), term_ids, impacts, 1
    ).tolist() == [[expected]]
