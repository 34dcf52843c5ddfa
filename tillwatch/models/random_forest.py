"""A class-balanced random forest, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, struct

from tillwatch.models import voting_trees
from tillwatch.models.preparation import FeaturePreprocessor
from tillwatch.models.training import TrainingSet
from tillwatch.sources import files
from tillwatch.sources.scratch import cached, create_scratch_folder

# Pickle the tree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(voting_trees)

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 50_000


def _assemble_features(preprocessor: FeaturePreprocessor) -> Column:
    return array_to_vector(array(*preprocessor.filled()))


def _broadcast_trees(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the trees of a saved MLlib forest for scoring. Tree count and depth bound the broadcast size."""
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.impurityStats[0] AS others",
        "nodeData.impurityStats[1] AS frauds",
    )
    columns = {
        name: column.to_numpy()
        for name, column in zip(nodes_df.columns, nodes_df.toArrow().columns)
    }
    return spark.sparkContext.broadcast(
        cloudpickle.dumps(voting_trees.VotingForest(columns))
    )


@dataclass(frozen=True)
class RandomForest:
    """A fitted random forest. Its features are imputed but not scaled."""

    preparation: FeaturePreprocessor
    model: RandomForestClassificationModel
    trees: Broadcast

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        trees: int = 250,
        max_depth: int = 14,
        min_leaf_rows: int = 20,
        seed: int = 42,
    ) -> RandomForest:
        """Train the trees on bootstrap samples, considering the square root of the number of features at each split."""
        spark = training_set.rows.sparkSession
        # MLlib seeds its bootstrap per partition, so partition and sort by row_id to keep the fit deterministic.
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(training_set.row_count / _ROWS_PER_PARTITION)
        )
        train_df = (
            training_set.rows.repartition(num_partitions, "row_id")
            .sortWithinPartitions("row_id")
            .select(
                _assemble_features(training_set.preparation).alias("_inputs"),
                "isfraud",
                training_set.weight.alias("_weight"),
            )
        )
        classifier = RandomForestClassifier(
            featuresCol="_inputs",
            labelCol="isfraud",
            weightCol="_weight",
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=seed,
        )
        with cached(train_df):
            model = classifier.fit(train_df)
        # The training summary references the session, which is not serializable once it has observed any metrics.
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
        # Saving the model is the only way to access MLlib's tree nodes from Python.
        folder = create_scratch_folder(spark, "forest")
        try:
            model.save(f"{folder}/trees")
            return cls(
                training_set.preparation,
                model,
                _broadcast_trees(spark, f"{folder}/trees"),
            )
        finally:
            files.remove_own(spark, folder)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability``. The result matches MLlib's, but rows are scored in batches, not one by one."""
        pickled_trees = self.trees

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            forest = cloudpickle.loads(pickled_trees.value)
            for batch in batches:
                yield pa.array(
                    forest.probabilities(
                        np.stack([column.to_numpy() for column in batch.flatten()])
                    )
                )

        return df.withColumn(
            "predicted_probability",
            predict_probability(struct(*self.preparation.filled())),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.write().overwrite().save(f"{folder}/trees")
        self.preparation.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RandomForest:
        preprocessor = FeaturePreprocessor.load(spark, folder)
        path = f"{folder}/trees"
        return cls(
            preprocessor,
            RandomForestClassificationModel.load(path),
            _broadcast_trees(spark, path),
        )
