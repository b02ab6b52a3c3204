"""Shared wrapper for training and scoring random forests on named numeric columns."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wakeline.sources import files

_MISSING_SENTINEL = -1e9
_SEED = 7
# Partitioning affects the fitted model, so derive it from the row count alone, not from the cluster size.
_ROWS_PER_TASK = (5_000, 2_000_000)
_DEFAULT_NUM_TASKS = 8


@dataclass(frozen=True)
class Forest:
    """A random forest classifier for labels 0 to ``classes`` - 1, or a regressor if ``classes`` is None."""

    features: tuple[str, ...]
    classes: int | None = None
    trees: int = 16
    depth: int = 7
    min_leaf_rows: int = 5

    def train(self, train_df: DataFrame, folder: str) -> None:
        """Fit the model on a materialized DataFrame with ``label`` and an optional ``weight``, and save it.

        Nothing is saved if the input is empty. The result is deterministic regardless of row order.
        """
        row_count = train_df.count()
        if not row_count:
            return
        max_partitions, min_partitions = (
            math.ceil(row_count / rows_per_task) for rows_per_task in _ROWS_PER_TASK
        )
        repartitioned = train_df.repartition(
            max(min_partitions, min(max_partitions, _DEFAULT_NUM_TASKS)),
            *train_df.columns,
        )
        assembled = self._assembled(
            repartitioned.sortWithinPartitions(*train_df.columns)
        )
        if self.classes:
            assembled = assembled.withMetadata(
                "label", {"ml_attr": {"type": "nominal", "num_vals": self.classes}}
            )
        estimator = (RandomForestClassifier if self.classes else RandomForestRegressor)(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="0.6",
            seed=_SEED,
        )
        if "weight" in train_df.columns:
            estimator.setWeightCol("weight")
        estimator.fit(assembled).write().overwrite().save(f"{folder}/forest")

    def apply(self, df: DataFrame, folder: str) -> DataFrame:
        """Add ``estimate``: the predicted value or an array of class probabilities, or null if no model is saved."""
        if not files.exists(df.sparkSession, f"{folder}/forest"):
            return df.withColumn(
                "estimate",
                lit(None).cast("array<double>" if self.classes else "double"),
            )
        model_cls = (
            RandomForestClassificationModel
            if self.classes
            else RandomForestRegressionModel
        )
        scored = model_cls.load(f"{folder}/forest").transform(self._assembled(df))
        estimate = (
            vector_to_array(col("probability")) if self.classes else col("prediction")
        )
        return scored.select(*df.columns, estimate.alias("estimate"))

    def _assembled(self, df: DataFrame) -> DataFrame:
        """Add the feature vector, filling nulls with a sentinel below all real values so trees can split on them."""
        inputs = {
            f"_{name}": coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL))
            for name in self.features
        }
        return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
            df.withColumns(inputs)
        )
