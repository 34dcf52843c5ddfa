"""An unsupervised isolation forest, with sampling, training and scoring distributed on Spark."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.arithmetic import is_true
from tillwatch.models import isolation_trees
from tillwatch.models.preparation import FeaturePreprocessor
from tillwatch.operators.quantiles import compute_exact_quantiles

# Pickle the tree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

NODE_SCHEMA = "tree_id int, node_id int, depth int, sample_count int, split_feature string, split_value double"
CONTAMINATION = 0.01
# The forest is broadcast for scoring. It has fewer than two nodes per sampled row, so this bounds its size.
MAX_SAMPLED_ROWS = 2_000_000


@dataclass(frozen=True)
class ForestSettings:
    """The forest size and the random seed for sampling and splits."""

    trees: int = 300
    rows_per_tree: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.rows_per_tree) < 1
            or self.trees * self.rows_per_tree > MAX_SAMPLED_ROWS
        ):
            raise ValueError(
                f"trees times rows per tree must lie between 1 and {MAX_SAMPLED_ROWS}"
            )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest: its feature preprocessor and a table with one row per tree node."""

    preparation: FeaturePreprocessor
    nodes: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        row_count: int | None = None,
    ) -> IsolationForest:
        """Fit a forest on ``df``. The result depends on the seed and the data, but not on the partitioning.

        Pass ``row_count``, if known, to avoid an extra scan.
        """
        row_count = df.count() if row_count is None else row_count
        if not row_count:
            raise ValueError("an isolation forest cannot be fitted without rows")
        preprocessor = FeaturePreprocessor.fit(df, features)
        samples_df = draw_tree_samples(
            df.select("row_id", *features), row_count, settings
        ).select("tree_id", array(*preprocessor.standardized()).alias("inputs"))
        feature_names = list(features)
        seed = settings.seed
        schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))

        def grow_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree_id"][0].as_py()
            matrix = (
                sample["inputs"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(feature_names))
            )
            nodes = isolation_trees.grow(matrix, np.random.default_rng([seed, tree_id]))
            node_ids, depths, sample_counts, feature_indices, split_values = zip(*nodes)
            split_features = [
                None if index is None else feature_names[index]
                for index in feature_indices
            ]
            return pa.table(
                [
                    [tree_id] * len(node_ids),
                    node_ids,
                    depths,
                    sample_counts,
                    split_features,
                    split_values,
                ],
                schema=schema,
            )

        return cls(
            preprocessor,
            samples_df.groupBy("tree_id")
            .applyInArrow(grow_tree, NODE_SCHEMA)
            .toArrow(),
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the tree nodes for inspection. Split values are on the standardized scale; values ``<=`` go left."""
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    @cached_property
    def _trees(self) -> Broadcast:
        feature_to_index = {
            name: index for index, name in enumerate(self.preparation.features)
        }
        nodes_by_tree = defaultdict(dict)
        for tree_id, node_id, _, sample_count, feature, split_value in zip(
            *self.nodes.to_pydict().values()
        ):
            nodes_by_tree[tree_id][node_id] = (
                sample_count,
                feature_to_index.get(feature),
                split_value,
            )
        trees = [
            isolation_trees.IsolationTree(nodes_by_tree[tree_id])
            for tree_id in sorted(nodes_by_tree)
        ]
        return SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(trees))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` without a shuffle. The feature columns are left unchanged."""
        pickled_trees = self._trees

        @arrow_udf("double")
        def anomaly_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = cloudpickle.loads(pickled_trees.value)
            for batch in batches:
                columns = np.stack([column.to_numpy() for column in batch.flatten()])
                yield pa.array(isolation_trees.score(trees, columns))

        return df.withColumn(
            "anomaly_score", anomaly_score(struct(*self.preparation.standardized()))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees as Parquet, and the feature list, medians and scaling parameters as JSON."""
        self.node_table(spark).write.mode("overwrite").parquet(f"{folder}/nodes")
        self.preparation.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IsolationForest:
        return cls(
            FeaturePreprocessor.load(spark, folder), read_nodes(spark, folder).toArrow()
        )


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the node table of a saved forest."""
    return spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes")


def draw_tree_samples(
    df: DataFrame, row_count: int, settings: ForestSettings
) -> DataFrame:
    """Draw a uniform sample without replacement for each ``tree_id``, in a single scan.

    A seeded hash assigns rows to buckets that are safely larger than the sample size, and each tree takes
    the first rows of one bucket, ordered by a second hash. A large table has far more buckets than trees, and
    the unused ones are filtered out before the shuffle. A small table is rehashed in multiple rounds (the
    ``deal`` column) until every tree has a bucket.
    """
    sample_size = min(settings.rows_per_tree, row_count)
    # Ten standard deviations above the sample size, so a bucket is too small with probability below 1e-20.
    num_buckets = max(
        1, row_count // (sample_size + 10 * math.isqrt(sample_size) + 100)
    )
    num_rounds = math.ceil(settings.trees / num_buckets)

    seed = lit(settings.seed)
    bucket = pmod(xxhash64(seed, "deal", "row_id"), num_buckets)
    sample_window = Window.partitionBy("tree_id").orderBy(
        xxhash64(seed, "deal", "tree_id", "row_id")
    )
    return (
        df.withColumn("deal", explode(sequence(lit(0), lit(num_rounds - 1))))
        .withColumn("tree_id", col("deal") * num_buckets + bucket)
        .where(col("tree_id") < settings.trees)
        .withColumn("draw", row_number().over(sample_window))
        .where(col("draw") <= sample_size)
        .drop("deal", "draw")
    )


def with_anomaly_flag(
    scored_df: DataFrame, scored_fit_df: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add ``cutoff``, the ``1 - contamination`` quantile of the fit rows' scores, and the ``is_anomaly`` flag."""
    quantile_row = compute_exact_quantiles(
        scored_fit_df, ["anomaly_score"], {"cutoff": 1 - contamination}
    ).first()
    cutoff = lit(quantile_row.cutoff if quantile_row else None).cast("double")
    return scored_df.withColumns(
        {"cutoff": cutoff, "is_anomaly": is_true(col("anomaly_score") > cutoff)}
    )
