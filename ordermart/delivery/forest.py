"""Random forest model and feature encoding for late-delivery prediction."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.delivery.features import FEATURES, LABEL, NUMERIC_FEATURES, STATE
from ordermart.delivery.sampling import SEED
from ordermart.operators.ranking import rank_totals
from ordermart.sources import files
from ordermart.sources.scratch import create_scratch_folder

DEFAULT_THRESHOLD = 0.5
MODEL_FOLDER = "late_delivery_model"

# Every model embeds the state indexer. A higher cardinality means the column holds free text.
MAX_STATES = 10_000

# Each training task shuffles split statistics for all active nodes (about 100 MB at full depth)
# regardless of its row count, so prefer a few large partitions.
_ROWS_PER_TRAINING_TASK = 500_000
_MIN_TRAINING_TASKS = 8

# Tree traversal is memory-bound. Sorting by these columns sends adjacent rows down the same paths,
# which improves CPU cache locality.
_SCORING_SORT_COLUMNS = (STATE, "total_weight_g", "total_freight")

# Declaring the classes avoids a scan to infer them and works even if a small sample lacks one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 150
    depth: int = 10
    seed: int = SEED


def fit_state_encoding(features: DataFrame) -> StringIndexerModel:
    """Index states from 0 by descending frequency; null and unseen states share the next index."""
    counts = features.dropna(subset=STATE).groupBy(STATE).count()
    ranked = counts.orderBy(F.desc("count"), STATE).limit(MAX_STATES + 1).collect()
    if len(ranked) > MAX_STATES:
        raise ValueError(
            f"There are over {MAX_STATES} distinct values of {STATE}; clean them."
        )
    states = [row[STATE] for row in ranked]
    return StringIndexerModel.from_labels(
        states, STATE, "state_index", handleInvalid="keep"
    )


def index_states(features: DataFrame) -> DataFrame:
    """Return each state's order count and the index the model would assign to it."""
    counts = features.groupBy(STATE).agg(F.count("*").alias("total_orders"))
    indexed = fit_state_encoding(features).transform(counts)
    return indexed.selectExpr(
        STATE, "total_orders", "CAST(state_index AS INT) AS state_index"
    )


def assemble_features(features: DataFrame) -> DataFrame:
    """Return each order's feature vector as a five-element array, along with its label."""
    encoded = _assemble_features(features, fit_state_encoding(features))
    return encoded.select(
        "order_id", vector_to_array("features").alias("features"), LABEL
    )


@dataclass(frozen=True)
class LateDeliveryModel:
    """A fitted state indexer and random forest."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: ForestSettings | None = None,
        indexer: StringIndexerModel | None = None,
        row_count: int | None = None,
    ) -> LateDeliveryModel:
        """Fit on ``train_df``, which is read several times and should be materialized.

        The state ``indexer`` and ``row_count`` are computed from ``train_df`` unless provided.
        Rows are partitioned by order ID, so the model depends only on the data and the seed.
        """
        settings = settings or ForestSettings()
        row_count = train_df.count() if row_count is None else row_count
        if not row_count:
            raise ValueError("There are no orders to learn from.")
        indexer = indexer or fit_state_encoding(train_df)
        classifier = _LazyForestClassifier(
            labelCol=LABEL,
            numTrees=settings.trees,
            maxDepth=settings.depth,
            seed=settings.seed,
            cacheNodeIds=True,
            checkpointInterval=-1,  # Lineage length is bounded by the tree depth.
        )
        num_partitions = max(
            _MIN_TRAINING_TASKS, math.ceil(row_count / _ROWS_PER_TRAINING_TASK)
        )
        partitioned = train_df.withMetadata(LABEL, _BINARY_LABEL_METADATA).repartition(
            num_partitions, "order_id"
        )
        sorted_df = partitioned.sortWithinPartitions(*_SCORING_SORT_COLUMNS, "order_id")
        return cls(
            PipelineModel(
                [indexer, classifier.fit(_assemble_features(sorted_df, indexer))]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LateDeliveryModel:
        """Load the latest committed model version under ``path``."""
        model_path = _find_latest_model_path(spark, path)
        if model_path is None:
            raise FileNotFoundError(f"There is no saved model under {path}.")
        return cls(PipelineModel.load(model_path))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a committed model exists under ``path``."""
        return _find_latest_model_path(spark, path) is not None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its state indexer as a new version, retaining earlier versions."""
        version = (
            max(files.list_partition_values(spark, path, "version"), default=0) + 1
        )
        self.pipeline.save(f"{path}/version={version}")
        files.write_text(spark, f"{path}/version={version}/_SUCCESS")

    @property
    def encoding(self) -> StringIndexerModel:
        """The state indexer used during training."""
        return self.pipeline.stages[0]

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return self.pipeline.stages[-1].getNumTrees

    def score(
        self, features: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add ``late_probability`` and ``prediction`` (1 above ``threshold``, otherwise 0)."""
        probability = vector_to_array("probability")[1].alias("late_probability")
        assembled = _assemble_features(
            features.sortWithinPartitions(*_SCORING_SORT_COLUMNS), self.encoding
        )
        scored = (
            self.pipeline.stages[-1]
            .transform(assembled)
            .select(*features.columns, probability)
        )
        return scored.withColumn(
            "prediction", (F.col("late_probability") > threshold).cast("int")
        )

    def cut_to(
        self, spark: SparkSession, depths: Collection[int]
    ) -> dict[int, LateDeliveryModel]:
        """Return a copy of this model pruned to each of ``depths``, keyed by depth.

        Trees grow level by level, so pruning is equivalent to fitting with that maximum depth.
        """
        if not depths:
            return {}
        scratch_dir = create_scratch_folder(spark, "forests")
        self.pipeline.stages[-1].save(unpruned_path := f"{scratch_dir}/whole")
        loader = (
            spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel
        )

        def prune_model(depth: int) -> LateDeliveryModel:
            path = f"{scratch_dir}/depth-{depth}"
            spark.read.text(f"{unpruned_path}/metadata").write.text(f"{path}/metadata")
            spark.read.parquet(f"{unpruned_path}/treesMetadata").write.parquet(
                f"{path}/treesMetadata"
            )
            _prune_trees(
                spark.read.parquet(f"{unpruned_path}/data"), depth
            ).write.parquet(f"{path}/data")
            return LateDeliveryModel(
                PipelineModel([self.encoding, _LazyForestModel(loader.load(path))])
            )

        return {depth: prune_model(depth) for depth in depths}

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the forest's decrease in Gini impurity."""
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        importances_df = spark.tvf.explode(
            F.map_from_arrays(F.lit(FEATURES), F.lit(importances))
        )
        ranked = rank_totals(
            importances_df.toDF("feature", "importance"), "importance", "feature"
        )
        return ranked.select("feature", "importance", "place")


class _LazyForestModel(RandomForestClassificationModel):
    """A forest model that wraps its trees lazily, as PySpark's eager wrapping takes seconds."""

    @property
    def trees(self) -> list:
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def _assemble_features(df: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Add the ``features`` vector, clearing the state index metadata to treat it as continuous."""
    indexed = indexer.transform(df).withMetadata("state_index", {})
    assembler = VectorAssembler(
        inputCols=["state_index", *NUMERIC_FEATURES], outputCol="features"
    )
    return assembler.transform(indexed)


def _prune_trees(saved_nodes: DataFrame, depth: int) -> DataFrame:
    """Prune saved trees to ``depth``, merging sibling leaves of the same class as training does."""
    trees = saved_nodes.groupBy("treeID").agg(F.collect_list("nodeData").alias("nodes"))

    @F.udf(returnType=trees.schema["nodes"].dataType, useArrow=False)
    def prune_tree(nodes):
        nodes_by_id = {node.id: node for node in nodes}

        def prune_subtree(node, new_id, remaining_depth):
            fields = node.asDict() | {"id": new_id}
            if remaining_depth and node.leftChild >= 0:
                left = prune_subtree(
                    nodes_by_id[node.leftChild], new_id + 1, remaining_depth - 1
                )
                right = prune_subtree(
                    nodes_by_id[node.rightChild],
                    new_id + 1 + len(left),
                    remaining_depth - 1,
                )
                if (
                    len(left) + len(right) > 2
                    or left[0]["prediction"] != right[0]["prediction"]
                ):
                    children = {
                        "leftChild": left[0]["id"],
                        "rightChild": right[0]["id"],
                    }
                    return [fields | children, *left, *right]
            return [fields | {"leftChild": -1, "rightChild": -1}]

        return prune_subtree(nodes_by_id[0], 0, depth)

    return trees.select(
        "treeID", F.explode_outer(prune_tree("nodes")).alias("nodeData")
    )


def _find_latest_model_path(spark: SparkSession, path: str) -> str | None:
    folders = [
        f"{path}/version={n}"
        for n in files.list_partition_values(spark, path, "version")
    ]
    return next(
        (folder for folder in reversed(folders) if files.is_committed(spark, folder)),
        None,
    )
