"""MLlib logistic regression and decision tree pipelines with feature encoding, for 0/1 labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.errors import EmptyTrainingSetError
from foldwood.functions.expressions import array_literal
from foldwood.operators.encoding import SCORED, FeatureEncoder, FeatureEncoderModel
from foldwood.operators.prepare import SEED
from foldwood.operators.trees.binning import BINS, MAX_DEPTH
from foldwood.runtime import create_local_dataframe

INTERCEPT = "(intercept)"
INTERCEPT_POSITION = -1
# Each solver iteration and tree level runs a job, so smaller partitions are coalesced first.
ROWS_PER_PARTITION = 40_000


def logistic_regression(
    max_iterations: int = 100, tolerance: float = 1e-7
) -> LogisticRegression:
    """Create an unregularised logistic regression estimator with an intercept."""
    return LogisticRegression(family="binomial", maxIter=max_iterations, tol=tolerance)


def binned_tree(
    max_depth: int = MAX_DEPTH, bins: int = BINS, seed: int = SEED
) -> DecisionTreeClassifier:
    """Create a Gini tree that splits on the edges of ``bins`` equal-frequency bins per feature."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=bins, seed=seed
    )


def with_class_count(df: DataFrame, n_classes: int = 2) -> DataFrame:
    """Set the class count in label metadata, so MLlib skips a scan and includes absent classes."""
    return df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


class TrainingSet:
    """Training data with no missing values and its fitted encoder, for fitting classifiers.

    Every category keeps its one-hot indicator. Dropping the rarest leaves the rest nearly collinear
    with the intercept, and L-BFGS then needs more than twice as many passes to reach the same fit.
    """

    def __init__(self, df: DataFrame, features: Sequence[str]):
        self.n_rows = df.count()
        if self.n_rows == 0:
            raise EmptyTrainingSetError()
        self.encoder = FeatureEncoder(inputCols=list(features), dropLast=False).fit(df)
        self._rows = df.select("label", *features).coalesce(
            self.n_rows // ROWS_PER_PARTITION + 1
        )

    def fit(
        self, classifier: Estimator, overrides: dict[str, Column] | None = None
    ) -> PipelineModel:
        """Fit the classifier with any column ``overrides`` and return it behind the encoder."""
        encoded_df = self.encoder.transform(self._rows.withColumns(overrides or {}))
        return PipelineModel(
            [self.encoder, classifier.fit(with_class_count(encoded_df))]
        )


def fit_pipeline(
    df: DataFrame, features: Sequence[str], classifier: Estimator
) -> PipelineModel:
    """Fit the encoder and classifier as a saveable pipeline. Rows must have no missing values."""
    return TrainingSet(df, features).fit(classifier)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``status``, ``log_odds`` or a tree's ``leaf_id``, ``probability`` and ``prediction``.

    The last three are null for rows that cannot be encoded. Results match ``model.transform``,
    but are computed with column expressions to avoid building a vector per row.
    """
    encoder, classifier = model.stages
    if isinstance(classifier, LogisticRegressionModel):
        weights = array_literal(classifier.coefficients.toArray().tolist(), "double")
        output_col = "log_odds"
        output_expr = classifier.intercept + encoder.weighted_sum(weights)
        probability = F.expr("1 / (1 + exp(-log_odds))")
    else:
        nodes = _extract_tree_nodes(classifier)
        leaf_paths = [path for path, node in nodes.items() if node.position is None]
        leaf_probabilities = (
            nodes[path].n_positive / nodes[path].n for path in leaf_paths
        )
        output_col = "leaf_id"
        output_expr = F.expr(_build_leaf_index_sql("", nodes, leaf_paths, encoder))
        probability = F.get(array_literal(leaf_probabilities, "double"), "leaf_id")
    indexed_df = encoder.indexed(df)
    return (
        indexed_df.withColumn("status", encoder.status(indexed_df))
        .select(
            *df.columns,
            "status",
            F.when(F.col("status") == SCORED, output_expr).alias(output_col),
        )
        .withColumn("probability", probability)
        .withColumn("prediction", F.expr("int(probability > 0.5)"))
    )


def get_training_loss(classifier: LogisticRegressionModel) -> float:
    """Return the final objective of a freshly fitted model: mean log loss plus any penalty."""
    return classifier.summary.objectiveHistory[-1]


def get_named_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic pipeline's ``(term, position, coefficient)`` on the original scale.

    Each feature's rarest category is the reference level: its weight is absorbed into the intercept
    and the others are expressed relative to it, which makes the coefficients identifiable.
    """
    encoder, classifier = model.stages
    weights = classifier.coefficients.toArray()
    intercept = classifier.intercept
    coefficients = []
    for name, span in encoder.spans.items():
        feature_weights = weights[span.start : span.stop]
        if name not in encoder.number_positions:
            feature_weights, intercept = (
                feature_weights[:-1] - feature_weights[-1],
                intercept + feature_weights[-1],
            )
        coefficients.append(feature_weights)
    values = np.concatenate([[intercept], *coefficients])
    positions = np.arange(len(values), dtype=np.int32) + INTERCEPT_POSITION
    coefficients_df = spark.createDataFrame(
        pa.table({"position": positions, "coefficient": values})
    )
    terms_df = encoder.copy({encoder.dropLast: True}).term_table(spark)
    return coefficients_df.join(terms_df, "position", "left").select(
        F.coalesce("term", F.lit(INTERCEPT)).alias("term"), "position", "coefficient"
    )


def binned_tree_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the tree's nodes with training row counts. A ``T`` child has ``term > threshold``."""
    encoder, tree = model.stages
    nodes_df = create_local_dataframe(
        spark,
        [(path, *node) for path, node in _extract_tree_nodes(tree).items()],
        "node_path string, position int, threshold double, n bigint, n_positive bigint",
    )
    return nodes_df.join(encoder.term_table(spark), "position", "left").selectExpr(
        "node_path",
        "term",
        "threshold",
        "n",
        "n_positive",
        "int(2 * n_positive > n) AS prediction",
    )


class _Node(NamedTuple):
    position: int | None
    threshold: float | None
    n: int
    n_positive: int


def _extract_tree_nodes(tree: DecisionTreeClassificationModel) -> dict[str, _Node]:
    """Return nodes keyed by path, read from the JVM model because PySpark does not expose them."""
    nodes = {}
    stack = [("", tree._java_obj.rootNode())]
    while stack:
        path, node = stack.pop()
        n_negative, n_positive = map(int, node.impurityStats().stats())
        split = None, None
        if node.numDescendants() > 0:
            split = node.split().featureIndex(), node.split().threshold()
            stack += [(path + "T", node.rightChild()), (path + "F", node.leftChild())]
        nodes[path] = _Node(*split, n_negative + n_positive, n_positive)
    return nodes


def _build_leaf_index_sql(
    path: str,
    nodes: dict[str, _Node],
    leaf_paths: list[str],
    encoder: FeatureEncoderModel,
) -> str:
    """Build SQL for the index in ``leaf_paths`` of the leaf that a row reaches from ``path``."""
    node = nodes[path]
    if node.position is None:
        return str(leaf_paths.index(path))
    true_sql, false_sql = (
        _build_leaf_index_sql(path + branch, nodes, leaf_paths, encoder)
        for branch in "TF"
    )
    return f"IF({encoder.term(node.position)} > {node.threshold!r}D, {true_sql}, {false_sql})"
