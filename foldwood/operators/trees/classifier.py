"""A ``pyspark.ml`` estimator and model for exact decision trees."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.sql import DataFrame

from foldwood.operators.prepare import select_labelled
from foldwood.operators.trees.growth import grow_trees
from foldwood.operators.trees.leaves import build_majority_router
from foldwood.runtime import checkpoint


class ExactTreeClassifier(Estimator, HasInputCols, HasLabelCol):
    """Fits one exact Gini tree on the numeric ``inputCols``; labels may be strings or numbers."""

    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "depth of the deepest leaves, if limited",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxDepth=None)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ExactTreeModel:
        features = self.getInputCols()
        train_df = select_labelled(dataset, self.getLabelCol(), features)
        nodes = grow_trees(
            train_df, features, max_depth=self.getOrDefault(self.maxDepth)
        )
        return ExactTreeModel(checkpoint(nodes), features)


class ExactTreeModel(Model, HasInputCols):
    """Appends the ``leaf_path``, ``prediction``, ``n_leaf`` and ``n_majority`` columns.

    An unpruned tree can be as large as its training set, so it stays distributed: ``nodes`` is a
    node table. To save the model, write that table; to load it, pass the table to the constructor.
    """

    def __init__(self, nodes: DataFrame, inputCols: list[str]):
        super().__init__()
        self._set(inputCols=inputCols)
        self.nodes = nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_majority_router(self.nodes, self.getInputCols()).route(dataset)
