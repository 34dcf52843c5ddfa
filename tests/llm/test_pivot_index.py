from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_row_counts,
    compute_component_ids,
    with_conflicting_columns,
)
from tillwatch.llm.pivot_index import PivotIndex
from tillwatch.llm.vector_sketches import dequantize_vectors, quantize_vectors
from tillwatch.sources.scratch import create_local_dataframe


def table(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_local_dataframe(
        spark, records, "vec_id long, embedding array<double>"
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_similar_pairs(vectors):
    return np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95, 1)
    )


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:600], 0.9501),
            rotate_to_cosine(rng, originals[600:1200], 0.9499),
        ]
    )
    result = (
        PivotIndex()
        .near_duplicates(table(spark, enumerate(vectors.tolist())))
        .orderBy("vec_id")
        .toArrow()
    )
    degrees = np.bincount(
        brute_force_similar_pairs(vectors).ravel(), minlength=len(vectors)
    )
    n_links = result["n_links"].to_numpy()
    assert (n_links <= degrees).all() and n_links.sum() >= 0.98 * degrees.sum() > 0


@pytest.mark.parametrize("tile_rows", [4096, 90], ids=["whole lists", "tiles"])
def test_large_near_and_exact_duplicate_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(500, 48)))
    dense_cluster = rotate_to_cosine(rng, originals[[0] * 350], 0.995)
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                dense_cluster,
                dense_cluster[:20],
                originals[[1] * 150],
                7 * originals[2:30],
            ]
        )
    )
    edges = brute_force_similar_pairs(vectors)
    degrees = np.bincount(edges.ravel(), minlength=len(vectors))
    component_ids = compute_component_ids(range(len(vectors)), edges)
    result_df = PivotIndex(tile_rows=tile_rows).near_duplicates(
        table(spark, enumerate(vectors.tolist()))
    )
    expected = [
        (vec_id, degrees[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    assert collect_row_counts(result_df.drop("embedding")) == Counter(expected)


@pytest.mark.parametrize("width", [1, 2, 63, 768])
def test_quantization_error_is_within_reported_bound(width):
    rng = np.random.default_rng(width)
    vectors = l2_normalize(
        np.vstack(
            [
                rng.normal(size=(200, width)),
                rng.standard_cauchy((200, width)),
                np.eye(width),
            ]
        )
    )
    quantized, error_bounds = quantize_vectors(vectors)
    assert len(quantized[0].as_py()) == (width + 1) // 2
    assert (
        np.linalg.norm(dequantize_vectors(quantized)[:, :width] - vectors, axis=1)
        < error_bounds.to_numpy()
    ).all()


def test_shortlist_assigns_only_matching_vectors_to_one_pivot_each(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(1000, 64)))
    vectors_df = table(
        spark,
        enumerate(
            np.vstack([originals, rotate_to_cosine(rng, originals[:50], 0.99)]).tolist()
        ),
    )
    shortlist_df = (
        PivotIndex()
        ._shortlist(vectors_df.toDF("node", "key"))
        .selectExpr("node", "size(pivots)")
    )
    assert collect_row_counts(shortlist_df) == Counter(
        (node, 1) for node in [*range(50), *range(1000, 1050)]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (30, [1.0, -1.0]),
        (30, [1.0, -1.0]),
        (None, [2.0, -2.0]),
        (None, [-1.0, 0.0]),
    ]
    result_df = PivotIndex().near_duplicates(
        with_conflicting_columns(table(spark, rows), "kept", "leader")
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert collect_row_counts(
        result_df.filter("leader = key").select(
            "vec_id", "n_links", "component_id", "kept"
        )
    ) == Counter(expected)


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    result_df = (
        PivotIndex()
        .near_duplicates(table(spark, [(1, [-0.0, 1.0]), (2, [0.0, 1.0])]))
        .drop("embedding")
    )
    assert collect_row_counts(result_df) == Counter([(1, 1, 1, True), (2, 1, 1, False)])


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [3.0])]],
    ids=["no rows", "no direction", "one vector"],
)
def test_keeps_all_rows_when_there_are_no_pairs(spark, rows):
    assert [
        row.kept for row in PivotIndex().near_duplicates(table(spark, rows)).collect()
    ] == [True] * len(rows)
