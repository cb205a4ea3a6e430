"""Test embedding near-duplicate detection against a brute-force all-pairs comparison. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import run_corpus_sql, make_df
from wickline.llm import embedding_dedup
from wickline.llm.cosine_tiles import Block, find_candidate_rows
from wickline.llm.embedding_dedup import MAX_ROTATED_DIMENSIONS, find_cosine_components
from wickline.llm.queries import EMBEDDING_CLASSES_SQL, embedding_classes

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(seed, count, dim):
    """Generate clusters with cosine similarities around the threshold, a chain, and a group of exact duplicates.

    The leading dimensions have the highest variance.
    """
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 20, dim)) / (1 + np.arange(dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        rng.choice(centroids, count) + rng.normal(size=(count, dim)) * 0.27 / dim**0.5
    )
    vectors[:12] = 0
    vectors[:12, -2:] = [
        (math.cos(0.3 * step), math.sin(0.3 * step)) for step in range(12)
    ]
    vectors[12 : count // 3] = vectors[-1]
    labels = np.where(np.arange(count) < count // 2, 0, rng.integers(3, size=count))
    return list(
        zip(
            rng.permutation(count).tolist(),
            vectors.astype(np.float32).tolist(),
            labels.tolist(),
        )
    )


def brute_force_components(rows, threshold=0.93):
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


@pytest.mark.parametrize(
    ("width", "tile_values", "threshold"),
    [(48, 2**20, 0.93), (48, 2_000, 0.93), (3, 300, 0.99)],
)
def test_links_and_components_match_brute_force(
    splitting_spark, width, tile_values, threshold
):
    rows = make_clustered_vectors(width, 1_200, width)
    result_df = find_cosine_components(
        make_df(splitting_spark, rows, SCHEMA), threshold, tile_values=tile_values
    )
    expected = brute_force_components(rows, threshold)
    assert len({n_links for _, n_links, _, _ in expected}) > 8
    assert sorted(result_df.collect()) == expected


def test_embedding_classes_matches_reference_sql(session, data_dir, tmp_path):
    sample = pq.read_table(f"{data_dir}/embeddings.parquet")
    near_duplicates = [
        dict(zip(sample.column_names, (-1 - vec_id, *rest)))
        for vec_id, *rest in make_clustered_vectors(1, 200, 64)
    ]
    pq.write_table(
        pa.concat_tables(
            [sample, pa.Table.from_pylist(near_duplicates, sample.schema)]
        ),
        tmp_path / "embeddings.parquet",
    )
    assert_same_rows(
        embedding_classes(session, str(tmp_path)).toArrow(),
        run_corpus_sql(EMBEDDING_CLASSES_SQL, tmp_path),
    )


def test_invalid_vectors_have_no_links_and_long_vectors_are_not_truncated(session):
    shared_prefix = [0.01] * MAX_ROTATED_DIMENSIONS
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], "b"),
        (23, [1.0, 0.0, 0.0], "a"),
    ]
    rows += [
        (30, [1.0, 0.0], "a"),
        (31, [1e300, 1e299], "a"),
        (32, [1e-300, 0.0], "a"),
        (33, [-1.0, 0.0], "a"),
    ]
    rows += [
        (40, [*shared_prefix, 5.0, 0.0], "a"),
        (41, [*shared_prefix, 5.0, 0.1], "a"),
        (42, [*shared_prefix, 0.0, 5.0], "a"),
    ]
    duplicate_or_null_id_rows = [
        (30, [1.0, 0.0], "a"),
        (31, None, "a"),
        (None, [1.0, 0.0], "a"),
    ]
    df = make_df(
        session,
        rows + duplicate_or_null_id_rows,
        "vec_id long, embedding array<double>, label string",
    )
    df = df.selectExpr(
        "*", "'mine' AS vector", "'mine' AS pool", "'mine' AS kept", "'mine' AS node"
    )
    linked_by_id = {30: (2, 30), 31: (2, 30), 32: (2, 30), 40: (1, 40), 41: (1, 40)}
    expected = [
        (vec_id, *linked_by_id.get(vec_id, (0, vec_id))) for vec_id, _, _ in rows
    ]
    result_df = find_cosine_components(df)
    assert sorted(result_df.collect()) == [(*row, row[0] == row[2]) for row in expected]
    empty_result_df = find_cosine_components(df.limit(0))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


def test_prunes_distant_tile_pairs(session, monkeypatch):
    counts = []
    original_tile_pairs = embedding_dedup.tile_pairs

    def spy_tile_pairs(assignments, radius):
        counts.extend(
            [
                assignments.select("tile").distinct().count(),
                original_tile_pairs(assignments, radius).count(),
            ]
        )
        return original_tile_pairs(assignments, radius)

    monkeypatch.setattr(embedding_dedup, "tile_pairs", spy_tile_pairs)
    vectors = (
        np.random.default_rng(0).normal(size=(2_000, 3)).astype(np.float32).tolist()
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    assert sorted(
        find_cosine_components(
            make_df(session, rows, SCHEMA), tile_values=220
        ).collect()
    ) == brute_force_components(rows)
    num_tiles, num_pairs = counts
    assert num_tiles == 100
    assert num_pairs < num_tiles * (num_tiles - 1) / 2 / 3


def test_bounds_prune_all_but_near_duplicate_pair_using_leading_dimensions():
    rng = np.random.default_rng(0)
    left, right = rng.normal(size=(2, 200, 128))
    right[7] = left[3] + rng.normal(size=128) / 10
    blocks = [
        Block.of(0, pa.array(side.tolist()), np.eye(128)[:, :64])
        for side in (left, right)
    ]
    assert [rows.tolist() for rows in find_candidate_rows(*blocks, 0.93)] == [[3], [7]]
