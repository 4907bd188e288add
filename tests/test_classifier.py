"""Learned filters against a plain covariance, and the classifier jobs against what they promise."""

import os

import numpy as np
import pytest
from profilelab.plans import images as IM


def test_filters_are_the_main_directions_of_all_patches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    patches = []
    for row in IM.normalize_channels(spark, folder).collect():
        image = np.array(row["values"], dtype=float).reshape(3, row.height, row.width)
        for y in range(row.height - 4):
            for x in range(row.width - 4):
                patches.append(image[:, y:y + 5, x:x + 5].ravel())
    covariance = np.cov(np.array(patches), rowvar=False, bias=True)
    found = sorted(IM.learn_photo_filters(spark, folder).collect())
    weights = np.array([row.weights for row in found])
    assert [row.filter_index for row in found] == [0, 1, 2, 3, 4] and {row.n_patches for row in found} == {len(patches)}
    assert np.allclose([row.variance for row in found], np.sort(np.linalg.eigvalsh(covariance))[:-6:-1], rtol=1e-6)
    assert np.allclose(weights @ weights.T, np.eye(5), atol=1e-6)
    assert np.allclose(covariance @ weights.T, weights.T * [row.variance for row in found], atol=1e-6 * found[0].variance)


@pytest.fixture(scope="module")
def least_accuracy(spark, sf001):
    """The share of the most frequent label among test photos, and ten points more."""
    counts = [row["count"] for row in IM.split_labelled(spark, sf001).where("split = 'test'").groupBy("label").count().collect()]
    return 100 * max(counts) / sum(counts) + 10
