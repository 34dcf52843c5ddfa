import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from tillwatch.models.preparation import MedianImputer, FeaturePreprocessor
from tillwatch.models.random_forest import RandomForest
from tillwatch.models.training import TrainingSet
from tillwatch.models.voting_trees import DecisionTree


@pytest.mark.parametrize("max_depth", [0, 14])
def test_batch_scoring_matches_mllib_probabilities_exactly(
    spark, monkeypatch, max_depth
):
    """Random labels yield trees with hundreds of leaves. Half-integers fall exactly on ``whole``'s split thresholds."""
    train_df = spark.range(9_001, numPartitions=2).selectExpr(
        "id AS row_id",
        "int(hash(id) > 0) AS isfraud",
        "sin(id) AS x",
        "nullif(id % 97, 0) AS y",
        "id % 7 AS whole",
    )
    preprocessor = FeaturePreprocessor(
        MedianImputer({"x": 0.0, "y": 48.0, "whole": 3.0}), {}, {}
    )
    training_set = TrainingSet(train_df, {0: 4_400, 1: 4_601}, preprocessor)
    forest = RandomForest.fit(
        training_set, trees=3, max_depth=max_depth, min_leaf_rows=1
    )
    test_df = train_df.withColumn("whole", col("row_id") % 14 / 2)
    mllib_df = forest.model.transform(
        test_df.withColumn("_inputs", array_to_vector(array(*preprocessor.filled())))
    )
    expected = {
        row_id: probabilities[1]
        for row_id, probabilities in mllib_df.select(
            "row_id", "_probabilities"
        ).collect()
    }

    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("walked row by row"),
    )
    assert (
        dict(
            forest.transform(test_df)
            .select("row_id", "predicted_probability")
            .collect()
        )
        == expected
    )


def test_tree_routes_rows_within_preallocated_buffer():
    """Each level tests one bit of the row index, so rows are assigned round-robin to the 1,024 leaves."""
    node_ids = np.arange(2047)
    row_ids = np.arange(10_240)
    left_children = np.where(node_ids < 1023, 2 * node_ids + 1, -2)
    depths = np.log2(node_ids + 1).astype(np.int64)
    tree = DecisionTree(
        left_children,
        left_children + 1,
        depths,
        np.stack([node_ids, node_ids - 1023], axis=1),
    )
    goes_left = np.stack(
        [np.packbits(row_ids & 512 >> bit == 0).view(np.uint64) for bit in range(10)]
    )
    bitset_buffer = np.empty((tree.sets_needed, goes_left.shape[1]), np.uint64)
    tracemalloc.start()
    votes = tree.votes(goes_left, bitset_buffer)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert votes[:, 1].tolist() == (row_ids % 1024).tolist()
    assert peak_bytes < bitset_buffer.nbytes / 4
