"""Test the cell-based nearest neighbour search against a brute-force pairwise comparison."""

import numpy as np
import pytest

from touchline.operators import neighbours


def search(spark, points, **options):
    """Return each point's top-five similarities from the search and from brute force, in descending order."""
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id bigint, vector array<double>"
    )
    actual_pdf = (
        neighbours.find_nearest_neighbours(vectors_df, 5, **options)
        .toPandas()
        .sort_values(["id", "rank_no"])
    )
    similarities = points @ points.T
    np.fill_diagonal(similarities, -np.inf)
    assert not actual_pdf.duplicated(["id", "neighbour"]).any()
    assert actual_pdf.similarity.to_numpy() == pytest.approx(
        similarities[actual_pdf.id, actual_pdf.neighbour]
    )
    expected = -np.sort(-similarities)[:, : min(5, len(points) - 1)]
    return actual_pdf.similarity.to_numpy().reshape(expected.shape), expected


def test_returns_all_other_vectors_when_fewer_than_k(spark):
    actual, expected = search(spark, np.array([[1.0, 0], [1, 1], [0, 1]]))
    assert actual == pytest.approx(expected)


def test_meets_recall_target_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(2).random((3000, 12))
    points[:1000] = points[0]
    actual, expected = search(spark, points)
    assert (actual[1000:] >= expected[1000:, -1:] - 1e-9).mean() >= 0.95
    assert actual[:1000] == pytest.approx(1)


def test_full_recall_is_exact_when_cells_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", 60)
    actual, expected = search(
        spark, np.random.default_rng(3).random((600, 6)), recall=1
    )
    assert actual == pytest.approx(expected)
