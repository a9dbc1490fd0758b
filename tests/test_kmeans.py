"""k-means segments are given at the fixed point or not at all."""

import pytest

from clvforge.plans import models


def test_unsettled_centres_are_an_error(spark):
    scores = spark.createDataFrame([(k, k * k, k % 3 + 1, 10.0 * k) for k in range(12)], "customer_id long, recency_days int, frequency long, monetary_exact double")
    assert models.customer_kmeans_segments(scores, k=2).count() == 12
    with pytest.raises(RuntimeError, match="after 0 rounds"):
        models.customer_kmeans_segments(scores, k=2, max_rounds=0)
