"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    random_text,
    read_sample_table,
)
from wickline.llm import overlap_tiles, queries
from wickline.llm.jaccard_join import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    find_jaccard_components,
)


def brute_force_components(
    texts: list, similarity: SimilarityConfig = SimilarityConfig()
) -> list[dict]:
    shingle_sets = []
    shingle_size = similarity.shingle_words
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    rows = zip(range(len(texts)), map(len, shingle_sets), components, link_counts)
    return [
        dict(zip(("doc_id", "n_shingles", "component_id", "n_links"), row))
        for row in rows
    ]


def make_text_families() -> list:
    """Generate incrementally edited texts of varying length, templated texts, and texts with a shared passage."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS) * 2
    for seed, length in enumerate([1, 4, 5, 6, 8, 9, 12, 14, 20, 30, 45, 70, 150, 400]):
        words = random_text(seed, length).split()
        for _ in range(9):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words = (
                words[:position]
                + rng.choices(WORDS, k=rng.randrange(3))
                + words[position + rng.randrange(2) :]
            )
            texts.append(
                rng.choice([str, str.upper])(rng.choice([" ", "\n "]).join(words))
            )
    texts += [
        f"{random_text(50, length)} slot{i}" for length in (8, 11, 60) for i in range(8)
    ]
    texts += [
        random_text(50, 8),
        *(
            f"{random_text(60, 55)} {random_text(70 + suffix_length, suffix_length)}"
            for suffix_length in range(20)
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(), 0),
        (SimilarityConfig(), 9),
        (SimilarityConfig(), 500),
        (SimilarityConfig(2, 45), 12),
    ],
)
def test_finds_all_links_regardless_of_size_boundary_and_tiling(
    session, monkeypatch, similarity, boundary
):
    monkeypatch.setattr(overlap_tiles, "TILE_SETS", 3)
    monkeypatch.setattr(overlap_tiles, "_LANE_TILES", 2)
    result_df = find_jaccard_components(
        make_documents_df(session, make_text_families()), similarity, boundary
    )
    assert collect_sorted_by_id(result_df) == brute_force_components(
        make_text_families(), similarity
    )


def make_near_duplicates(count: int) -> list[str]:
    """Generate near duplicates with two substituted words each.

    Every substitution also occurs in other texts, so no text can be collapsed into another.
    """
    words = random_text(80, 200).split()
    edit_positions = random.Random(0).sample(
        list(combinations(range(5, 200, 6), 2)), count
    )
    return [
        " ".join("changed" if i in positions else word for i, word in enumerate(words))
        for positions in edit_positions
    ]


def test_skipping_link_counts_preserves_components_and_scales_linearly(
    session, monkeypatch
):
    comparison_counts = []
    original_links = overlap_tiles._links

    def spy_links(sets, assignments, pairs, percent):
        comparison_counts[-1] += (
            assignments.select("tile").distinct().count() + pairs.count()
        )
        return original_links(sets, assignments, pairs, percent)

    monkeypatch.setattr(overlap_tiles, "TILE_SETS", 4)
    monkeypatch.setattr(overlap_tiles, "_links", spy_links)
    for texts in (
        make_near_duplicates(100),
        make_near_duplicates(400),
        make_text_families(),
    ):
        comparison_counts.append(0)
        actual = collect_sorted_by_id(
            find_jaccard_components(
                make_documents_df(session, texts), count_links=False
            )
        )
        assert [row["component_id"] for row in actual] == [
            row["component_id"] for row in brute_force_components(texts)
        ]
    assert comparison_counts[1] < 5 * comparison_counts[0]


def test_handles_nulls_duplicates_column_collisions_long_texts_and_empty_input(session):
    long_text = " ".join(f"word{i}" for i in range(150_000))
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, None),
        (3, None),
        (4, ""),
        (None, long_text),
        (5, "a b"),
        (6, "A  b"),
    ]
    docs = make_df(session, rows, "doc_id long, text string").selectExpr(
        "*", "0 AS n_links", "0 AS content", "0 AS node"
    )
    result_df = find_jaccard_components(docs)
    expected = [
        (1, 149_996, 1, 1),
        (2, 149_997, 1, 1),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 1, 5, 1),
        (6, 1, 5, 1),
    ]
    assert sorted(result_df.collect()) == expected
    empty_result_df = find_jaccard_components(docs.limit(0))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


def test_near_duplicate_classes_matches_brute_force_on_sample_corpus(session, data_dir):
    texts = [row["text"] for row in read_sample_table(data_dir, "documents")]
    assert collect_sorted_by_id(
        queries.near_duplicate_classes(session, data_dir)
    ) == brute_force_components(texts)


def test_size_boundary_is_cost_crossover_of_posting_lists_and_subsets(session):
    def compute_boundary(*doc_frequencies: int) -> int:
        rows = [
            (size, [(count, 0)] * (size // 5 + 2))
            for size, count in zip((10, 100, 1_000), doc_frequencies)
        ]
        nodes_df = make_df(
            session,
            rows,
            "n_shingles long, prefix array<struct<holders long, shingle long>>",
        )
        return choose_size_boundary(nodes_df)

    assert [
        compute_boundary(2, 2, 2),
        compute_boundary(5_000, 2, 2),
        compute_boundary(5_000, 5_000, 2),
    ] == [0, 10, 100]


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_column_collisions(
    session,
):
    text = random_text(1, 100)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text + " x", "b"),
        (None, text, "c"),
        (3, None, None),
        (4, "", "d"),
    ]
    rows += [(5, random_text(2, 30), "e"), (5, random_text(3, 30), "e")]
    deduplicated_df = drop_near_duplicates(
        make_df(session, rows, "doc_id long, text string, component_id string")
    )
    assert [
        (row["doc_id"], row["component_id"])
        for row in collect_sorted_by_id(deduplicated_df)
    ] == [
        (1, "a"),
        (3, None),
        (4, "d"),
        (5, "e"),
        (None, "c"),
    ]
