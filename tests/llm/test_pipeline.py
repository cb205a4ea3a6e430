"""Test that each stage's filtering and edits reach the pipeline output. The credential used here is fake."""

import tiktoken

import corpus_pipeline
from tests.llm.corpora import collect_sorted_by_id, random_text, write_corpus
from wickline.llm.byte_pairs import SPLIT_PATTERN
from wickline.llm.groups import stored
from wickline.llm.tables import DOCUMENT_COLUMNS, read_table
from wickline.llm.tokenizer_files import read_ranks

BENCHMARK_TEXT = random_text(100, 15)
BENCHMARK = [{"item_id": 1, "text": BENCHMARK_TEXT}]


def test_stages_filter_clean_and_tokenize_documents(session, tmp_path):
    cases = [
        (random_text(1, 200), random_text(1, 200)),
        (random_text(2, 20_000), random_text(2, 20_000)),
        (None, None),
        ("", None),
        ("1 2 3", None),
        (random_text(1, 200), None),
        (random_text(1, 200).upper() + " bababa", None),
        (f"{random_text(3, 50)} {BENCHMARK_TEXT}", None),
        (f"{random_text(4, 400)} {BENCHMARK_TEXT}.", f"{random_text(4, 400)} ."),
        (f"{random_text(5, 50)} token=bakomi", f"{random_text(5, 50)} token=[SECRET]"),
    ]
    corpus_dir = write_corpus(
        tmp_path, [text for text, _ in cases], benchmark=BENCHMARK
    )
    docs_df = read_table(session, corpus_dir, "documents")
    docs_df = docs_df.union(docs_df).selectExpr(
        "*", "1 AS language", "1 AS contaminated"
    )
    *cleaning_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = stored(stage(session, docs_df, corpus_dir), name)
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS

    expected = {doc_id: text for doc_id, (_, text) in enumerate(cases) if text}
    assert [
        (row["doc_id"], row["text"], row["n_chars"])
        for row in collect_sorted_by_id(docs_df)
    ] == [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    encoded = [
        (row["ids"], row["round_trip"])
        for row in collect_sorted_by_id(tokenize_stage(session, docs_df, corpus_dir))
    ]
    assert encoded == [
        (encoding.encode_ordinary(text), True) for text in expected.values()
    ]


def test_language_filter_keeps_all_documents_when_corpus_is_unlabelled(
    session, tmp_path
):
    corpus_dir = write_corpus(tmp_path, [random_text(seed, 50) for seed in range(5)])
    docs_df = (
        read_table(session, corpus_dir, "documents")
        .drop("lang")
        .selectExpr("*", "string(NULL) AS lang")
    )
    filtered_df = corpus_pipeline.keep_known_languages(session, docs_df, corpus_dir)
    assert (tuple(filtered_df.columns), filtered_df.count()) == (DOCUMENT_COLUMNS, 5)


def test_empty_corpus_returns_no_rows(session, tmp_path):
    assert (
        corpus_pipeline.run(
            session, write_corpus(tmp_path, [], benchmark=BENCHMARK)
        ).collect()
        == []
    )
